"""JSON export envelopes: one document per body, rows in its ``data`` array.

Each document is parsed with the JVM's JSON reader.  Every element of
``data`` becomes rows of ``(position, field, value)``: an array element
gives fields ``_1``, ``_2``, ... in item order, an object element one row
per member.  Values are text: strings decoded, numbers and booleans as
they are written, JSON null as SQL null.  Documents that are not strict JSON, that
have text after their end, or that lack a ``data`` array, go to a quarantine
instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _data(body: Column, element: str) -> Column:
    """The document's ``data`` array, or null.

    The body is read as the first item of an array that an empty object ends,
    so a body that is not exactly one document gives another number of items.
    """
    wrapped = F.concat(F.lit("["), body, F.lit("\n,{}]"))
    items = F.from_json(wrapped, f"array<struct<data: array<{element}>>>", _STRICT)
    return F.when(F.size(items) == 2, items[0]["data"])


#: A character that no text may hold; it marks numbers that are read as strings.
_NUMBER = "\ufdd0"


def _kept_numbers(body: Column) -> Column:
    """The document with each number as a marked string, since Spark's reader prints numbers anew.

    Escapes are hidden first, so that a string ends at the next quote.  Raw
    control characters stand for them: no valid document holds any.
    """
    hidden = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    # Strings match the first group and end in an empty mark, numbers the second.
    marked = F.regexp_replace(hidden, '("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\x03$2\x04")
    quoted = F.replace(F.replace(F.replace(marked, F.lit("\x03\x04"), F.lit("")), F.lit("\x03"), F.lit(f'"{_NUMBER}')), F.lit("\x04"), F.lit('"'))
    return F.replace(F.replace(quoted, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def _as_written(value: Column) -> Column:
    """A value's text with its numbers as they stand in the document, also within nested values."""
    return F.replace(F.regexp_replace(value, f'"{_NUMBER}([^"]*)"', "$1"), F.lit(_NUMBER), F.lit(""))


def _members(element: Column, kind: Column) -> Column:
    """``(field, value)`` of each item or member of an element; null for other elements."""
    items = F.transform(
        F.from_json(element, "array<string>"),
        lambda value, i: F.struct(F.concat(F.lit("_"), (i + 1).cast("string")).alias("field"), _as_written(value).alias("value")),
    )
    members = F.transform(
        F.map_entries(F.from_json(element, "map<string,string>")), lambda e: F.struct(e["key"].alias("field"), _as_written(e["value"]).alias("value"))
    )
    return F.when(kind.startswith("ARRAY"), items).when(kind.startswith("OBJECT"), members)


def envelope_rows(docs: DataFrame, key: str = "doc_id", body: str = "body") -> DataFrame:
    """Long rows ``(key, position, field, value)`` for every document that parses."""
    # Strings lose their quotes when read as text, so the types are read beside it,
    # from the document as it is: they are null where it isn't valid.
    kinds = F.transform(_data(F.col(body), "variant"), F.schema_of_variant)
    parsed = docs.select(key, F.arrays_zip(_data(_kept_numbers(F.col(body)), "string").alias("text"), kinds.alias("kind")).alias("data"))
    elements = parsed.select(key, F.posexplode("data").alias("position", "element"))
    return elements.select(key, "position", F.inline(_members(F.col("element.text"), F.col("element.kind"))))


def envelope_quarantine(docs: DataFrame, key: str = "doc_id", body: str = "body") -> DataFrame:
    """Documents that are not valid JSON or have no ``data`` array."""
    return docs.filter(_data(F.col(body), "string").isNull())
