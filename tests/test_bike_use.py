"""Stored daily summaries of bike use against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from warpscore.plans import bike_use


def made_up_trips(spark, n: int):
    """Trips invented for the test: 90,000 bikes over 70 days, some ids missing."""
    days = F.expr("timestampadd(HOUR, cast(id % 1680 as int), timestamp_ntz'2016-12-01 00:00:00')").alias("start_at")
    bike = F.when(F.col("id") % 50 != 0, F.pmod(F.xxhash64("id"), F.lit(90_000))).alias("bike_id")
    return spark.range(n).select("id", days, bike, F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(700)).cast("int").alias("start_station_id"))


def test_deliveries_merge_into_exact_trips_and_close_estimates(spark, scratch_dir):
    trips = made_up_trips(spark, 400_000)
    for part in range(3):
        bike_use.add_delivery(trips.where(F.col("id") % 3 == part), f"{scratch_dir}/use", str(part))
    stored = spark.read.parquet(f"{scratch_dir}/use")
    found = {(r.grain, r.period): r for r in bike_use.distinct_use(stored).collect()}
    direct = {(r.grain, r.period): r for r in bike_use.distinct_use(bike_use.daily_summaries(trips)).collect()}
    assert {k: r.trips for k, r in found.items()} == {k: r.trips for k, r in direct.items()} and len(found) == 70 + 3 + 2
    for grain in bike_use.GRAINS:
        period = F.date_trunc(grain, "start_at").cast("date").alias("period")
        for r in trips.groupBy(period).agg(F.count("*").alias("trips"), F.countDistinct("bike_id").alias("bikes"), F.countDistinct("start_station_id").alias("stations")).collect():
            own = found[grain, r.period]
            assert own.trips == r.trips and own.bikes == pytest.approx(r.bikes, rel=0.05, abs=1) and own.stations == pytest.approx(r.stations, rel=0.05, abs=1)
            assert own.bikes == pytest.approx(direct[grain, r.period].bikes, rel=0.03)
    with pytest.raises(Exception, match="(?i)exists"):
        bike_use.add_delivery(trips, f"{scratch_dir}/use", "0")
