"""How many different bikes and stations are in use, from small stored daily summaries.

A day's summary holds its trips and two sketches, of the bikes and of the
stations seen.  Sketches of several days or deliveries merge into what one
sketch of all their trips would be, so months and years never read trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.plans.bike import bike_trips_ingest
from warpscore.session import new_state_dir

#: 2^14 registers: a standard error below 1 %, in at most 16 KB a sketch.
SKETCH_SIZE = 14
GRAINS = ("day", "month", "year")


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One row per start day of ``start_at``, ``bike_id`` and ``start_station_id`` rows; nulls are not counted."""
    return trips.groupBy(F.col("start_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg("bike_id", SKETCH_SIZE).alias("bikes"),
        F.hll_sketch_agg("start_station_id", SKETCH_SIZE).alias("stations"),
    )


def merged_days(summaries: DataFrame) -> DataFrame:
    """One summary per day, from those of any number of deliveries."""
    return summaries.groupBy("day").agg(F.sum("trips").alias("trips"), *[F.hll_union_agg(c).alias(c) for c in ("bikes", "stations")])


def add_delivery(trips: DataFrame, folder: str, delivery: str) -> None:
    """Store a delivery's daily summaries beside the earlier ones; a delivery can't be added twice."""
    daily_summaries(trips).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/delivery={delivery}")


def distinct_use(summaries: DataFrame) -> DataFrame:
    """Trips, bikes and stations per day, month and year of stored summaries."""
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period") if g != "day" else F.col("day").alias("period")) for g in GRAINS])
    spread = merged_days(summaries).withColumn("at", F.explode(starts))
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
    return spread.groupBy("at.grain", "at.period").agg(F.sum("trips").alias("trips"), estimate("bikes"), estimate("stations"))


def bike_distinct_use(spark: SparkSession, data_dir: str, folder: str | None = None, delivery: str = "all") -> DataFrame:
    """Add the accepted trips to the stored summaries and report the use of bikes and stations.

    By default the summaries start afresh in a new folder of the shared storage.
    """
    folder = folder or new_state_dir(spark, "bike_use")
    add_delivery(bike_trips_ingest(spark, data_dir).select("start_at", "bike_id", "start_station_id"), folder, delivery)
    return distinct_use(spark.read.parquet(folder))
