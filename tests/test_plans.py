"""Plan shape and conservation checks."""

from __future__ import annotations

from warpscore.plans import categories, crime, taxi, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_python_node_in_a_warping_job(spark, small_dir):
    plan = _plan(categories.dtw_score(spark, small_dir))
    assert plan.count("FlatMapCoGroupsInPandas") == 1 and "ArrowEvalPython" not in plan
    for job in (taxi.taxi_hourly_profile, crime.crime_monthly_count_by_offense, weather.weather_monthly_means):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_taxi_jobs_find_copies_without_sorting(spark, small_dir):
    jobs = [
        taxi.taxi_hourly_profile, taxi.taxi_trips_ingest, taxi.taxi_zone_hourly_trips, taxi.field_prefix_distribution,
        taxi.taxi_line_rejects, crime.borough_year_crime_counts, crime.borough_crime_panel,
    ]
    for job in jobs:
        assert "SortAggregate" not in _plan(job(spark, small_dir)), job.__name__
    assert _plan(taxi.taxi_line_rejects(spark, small_dir)).count("FileScan") == 1


def test_scans_read_only_what_they_use(spark, small_dir):
    plan = crime.crime_monthly_count_by_offense(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cmplnt_num:bigint,cmplnt_fr_dt:string,ky_cd:int>" in plan
    assert "In(ky_cd" in plan or "ky_cd IN" in plan or "isnotnull(ky_cd" in plan


def test_finer_counts_sum_to_coarser(spark, mid_dir):
    daily = sum(r["complaints"] for r in crime.crime_daily_count(spark, mid_dir).collect())
    monthly = sum(r["complaints"] for r in crime.crime_monthly_count(spark, mid_dir).collect())
    assert daily == monthly
    in_2016 = sum(r["complaints"] for r in crime.crime_monthly_count(spark, mid_dir).collect() if r["year"] == 2016)
    assert in_2016 == sum(r["complaints"] for r in crime.crime_month_of_year_count(spark, mid_dir, 2016).collect())
    boroughs = crime.borough_year_crime_counts(spark, mid_dir).collect()
    in_range = sum(r["complaints"] for r in crime.crime_monthly_count(spark, mid_dir).collect() if 2011 <= r["year"] <= 2016)
    assert sum(r["total"] for r in boroughs) == in_range
    assert all(r["murder"] + r["burglary"] + r["assault"] + r["traffic"] <= r["total"] for r in boroughs)
