"""311 service requests: creation hours, status split and keyword categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.functions.buckets import day_bucket, hour_bucket
from warpscore.functions.parse import REQUEST_TIME_LAYOUTS, parse_wallclock
from warpscore.functions.text import classify_keywords, contains_ci, contains_flag
from warpscore.sources.series_text import format_series_line, write_series_text
from warpscore.sources.tables import read_table

# Complaint keyword rules, first match wins.  Keywords are matched as
# lower-case substrings of the complaint type; the misspelt 'sanitiation'
# occurs in the published rules and is kept beside the correct spelling.
CATEGORY_RULES = (
    ("noise", ("noise",)),
    ("heat_water", ("heat", "hot water", "water leak", "water system", "plumbing")),
    ("street", ("traffic signal", "street sign", "sidewalk condition", "curb condition")),
    ("sanitation", ("sanitiation", "sanitation", "missed collection", "overflowing")),
    ("derelict_vehicle", ("derelict vehicle",)),
    ("snow_water", ("snow", "standing water")),
    ("animal", ("animal",)),
    ("lead", ("lead",)),
    ("school", ("school",)),
)
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")
CATEGORIES = tuple(label for label, _ in CATEGORY_RULES)

# A request is closed when its status holds this token, case-sensitively.
CLOSED_TOKEN = "Close"


def with_request_time(requests: DataFrame) -> DataFrame:
    """Add ``created_at``; rows whose creation time cannot be read are dropped."""
    created = parse_wallclock("created_date", REQUEST_TIME_LAYOUTS)
    return requests.withColumn("created_at", created).filter(F.col("created_at").isNotNull())


def categorise(requests: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """Add ``category``: the first rule whose keyword occurs in the complaint type."""
    return requests.withColumn("category", classify_keywords("complaint_type", rules))


def request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's category (null when no rule matches)."""
    requests = read_table(spark, data_dir, "service_requests")
    return categorise(requests).select(F.col("unique_key").cast("bigint"), "category")


def hourly_status_counts(requests: DataFrame, token: str = CLOSED_TOKEN) -> DataFrame:
    """Closed and other requests per creation hour, from typed requests."""
    closed = contains_flag("status", token)
    return (
        requests.groupBy(hour_bucket("created_at").alias("hour"))
        .agg(F.count_if(closed).alias("closed"), F.count_if(~closed).alias("other"))
    )


def requests_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and not-closed requests per creation hour."""
    requests = with_request_time(read_table(spark, data_dir, "service_requests").select("created_date", "status"))
    return hourly_status_counts(requests)


def requests_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation hour in each keyword category (zero where none)."""
    requests = read_table(spark, data_dir, "service_requests").select("created_date", "complaint_type")
    typed = categorise(with_request_time(requests))
    counts = [F.count_if(F.col("category") == label).alias(label) for label in CATEGORIES]
    return typed.groupBy(hour_bucket("created_at").alias("hour")).agg(*counts)


def borough_name() -> Column:
    """The first borough whose name occurs in the request's borough text, or null."""
    return F.coalesce(*[F.when(contains_ci("borough", name), F.lit(name)) for name in BOROUGHS])


def requests_hourly_borough_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation hour and borough in each keyword category; unnamed boroughs are null."""
    requests = read_table(spark, data_dir, "service_requests").select("created_date", "complaint_type", "borough")
    typed = categorise(with_request_time(requests))
    counts = [F.count_if(F.col("category") == label).alias(label) for label in CATEGORIES]
    return typed.groupBy(hour_bucket("created_at").alias("hour"), borough_name().alias("borough")).agg(*counts)


def publish_borough_categories(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one text series per borough, ordered by hour."""
    hourly = requests_hourly_borough_categories(spark, data_dir).persist()
    for name in BOROUGHS:
        key = F.substring(F.col("hour").cast("string"), 1, 13)
        line = format_series_line(key, [], *[F.col(c) for c in CATEGORIES])
        write_series_text(hourly.where(F.col("borough") == name).select("hour", line.alias("line")), f"{out_dir}/{name.replace(' ', '_')}")
    hourly.unpersist()


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per category and creation day; the series the similarity jobs compare."""
    requests = read_table(spark, data_dir, "service_requests").select("created_date", "complaint_type")
    typed = categorise(with_request_time(requests)).filter(F.col("category").isNotNull())
    return typed.groupBy("category", day_bucket("created_at").alias("day")).agg(F.count(F.lit(1)).alias("requests"))


# --- Equivalent SQL (DuckDB) ---

_CREATED = r"""CASE
    WHEN regexp_full_match(created_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
        THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p')
    WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
        THEN try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g')
END"""


def _category_sql(text: str = "complaint_type") -> str:
    branches = []
    for label, keywords in CATEGORY_RULES:
        test = " OR ".join(f"contains(lower({text}), '{k}')" for k in keywords)
        branches.append(f"WHEN {test} THEN '{label}'")
    return "CASE " + " ".join(branches) + " END"


REQUEST_CATEGORIES_SQL = f"SELECT unique_key, {_category_sql()} AS category FROM service_requests"

HOURLY_STATUS_SQL = f"""
WITH typed AS (SELECT {_CREATED} AS created_at, coalesce(contains(status, 'Close'), false) AS closed FROM service_requests)
SELECT date_trunc('hour', created_at) AS hour,
       CAST(count(*) FILTER (WHERE closed) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE NOT closed) AS BIGINT) AS other
FROM typed WHERE created_at IS NOT NULL GROUP BY 1
"""

_BOROUGH = "CASE " + " ".join(f"WHEN contains(upper(borough), '{b}') THEN '{b}'" for b in BOROUGHS) + " END"

HOURLY_BOROUGH_CATEGORIES_SQL = f"""
WITH typed AS (SELECT {_CREATED} AS created_at, {_BOROUGH} AS borough, {_category_sql()} AS category FROM service_requests)
SELECT date_trunc('hour', created_at) AS hour, borough,
       {", ".join(f"CAST(count(*) FILTER (WHERE category = '{c}') AS BIGINT) AS {c}" for c in CATEGORIES)}
FROM typed WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

HOURLY_CATEGORIES_SQL = f"""
WITH typed AS (SELECT {_CREATED} AS created_at, {_category_sql()} AS category FROM service_requests)
SELECT date_trunc('hour', created_at) AS hour,
       {", ".join(f"CAST(count(*) FILTER (WHERE category = '{c}') AS BIGINT) AS {c}" for c in CATEGORIES)}
FROM typed WHERE created_at IS NOT NULL GROUP BY 1
"""

DAILY_CATEGORY_COUNTS_SQL = f"""
WITH typed AS (SELECT {_CREATED} AS created_at, {_category_sql()} AS category FROM service_requests)
SELECT category, CAST(created_at AS DATE) AS day, count(*) AS requests
FROM typed WHERE created_at IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""
