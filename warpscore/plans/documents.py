"""Exported JSON documents: rows of every document's data array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpscore.sources.json_envelope import envelope_quarantine, envelope_rows
from warpscore.sources.tables import read_table


def json_envelope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, position, field, value)`` for every parseable document."""
    return envelope_rows(read_table(spark, data_dir, "json_docs"))


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that do not parse or lack a data array, with their doc_id."""
    return envelope_quarantine(read_table(spark, data_dir, "json_docs")).select("doc_id", "file_name")


# --- Equivalent SQL (DuckDB) ---

QUARANTINE_SQL = """
SELECT doc_id, file_name FROM json_docs
WHERE NOT coalesce(json_valid(body), false)
   OR json_type(json_extract(body, '$.data')) IS DISTINCT FROM 'ARRAY'
   OR json_type(body) IS DISTINCT FROM 'OBJECT'
"""

ENVELOPE_ROWS_SQL = """
WITH docs AS (
    SELECT doc_id, body FROM json_docs
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_type(json_extract(body, '$.data')) = 'ARRAY'
),
elements AS (
    SELECT doc_id, unnest(range(CAST(json_array_length(json_extract(body, '$.data')) AS BIGINT))) AS position,
           unnest(json_extract(body, '$.data[*]')) AS element
    FROM docs
),
array_items AS (
    SELECT doc_id, position, unnest(range(CAST(json_array_length(element) AS BIGINT))) AS i, unnest(json_extract(element, '$[*]')) AS item
    FROM elements WHERE json_type(element) = 'ARRAY'
),
object_items AS (
    SELECT doc_id, position, unnest(json_keys(element)) AS field, element
    FROM elements WHERE json_type(element) = 'OBJECT'
),
items AS (
    SELECT doc_id, position, '_' || CAST(i + 1 AS VARCHAR) AS field, item FROM array_items
    UNION ALL
    SELECT doc_id, position, field, json_extract(element, '$."' || replace(field, '"', '\\"') || '"') FROM object_items
)
SELECT doc_id, CAST(position AS INTEGER) AS position, field,
       CASE WHEN json_type(item) = 'NULL' THEN NULL
            WHEN json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$')
            ELSE CAST(item AS VARCHAR) END AS value
FROM items
"""
