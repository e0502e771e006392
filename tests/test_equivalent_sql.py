"""Each query against equivalent SQL stating the same result, run by DuckDB.

Runs over the sf0.01 tables and over the odd tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from tests.sql_check import assert_same_rows
from warpscore.plans import (
    bike,
    categories,
    city_catalogue,
    collision_context,
    collisions,
    crime,
    crime_similarity,
    documents,
    indicators,
    offense_weather,
    poverty,
    requests,
    screening,
    taxi,
    unusual_hours,
    weather,
)

CASES = [
    (taxi.taxi_hourly_trip_count, taxi.HOURLY_TRIP_COUNT_SQL),
    (taxi.taxi_daily_trip_count, taxi.DAILY_TRIP_COUNT_SQL),
    (taxi.taxi_hourly_mean_fare, taxi.HOURLY_MEAN_FARE_SQL),
    (taxi.taxi_hourly_mean_toll, taxi.HOURLY_MEAN_TOLL_SQL),
    (taxi.taxi_hourly_mean_distance, taxi.HOURLY_MEAN_DISTANCE_SQL),
    (taxi.taxi_hourly_profile, taxi.HOURLY_PROFILE_SQL),
    (taxi.taxi_line_rejects, taxi.LINE_REJECTS_SQL),
    (taxi.taxi_trips_ingest, taxi.TRIPS_INGEST_SQL),
    (taxi.field_prefix_distribution, taxi.PREFIX_DISTRIBUTION_SQL),
    (taxi.taxi_zone_hourly_trips, taxi.ZONE_HOURLY_TRIPS_SQL),
    (taxi.hourly_series_text, taxi.SERIES_TEXT_SQL),
    (requests.request_categories, requests.REQUEST_CATEGORIES_SQL),
    (requests.requests_hourly_status, requests.HOURLY_STATUS_SQL),
    (requests.requests_hourly_categories, requests.HOURLY_CATEGORIES_SQL),
    (requests.requests_hourly_borough_categories, requests.HOURLY_BOROUGH_CATEGORIES_SQL),
    (requests.daily_category_counts, requests.DAILY_CATEGORY_COUNTS_SQL),
    (categories.series_zscore, categories.SERIES_ZSCORE_SQL),
    (categories.series_pack, categories.SERIES_PACK_SQL),
    (categories.dtw_zero_baseline, categories.ZERO_BASELINE_SQL),
    (categories.dtw_distance, categories.DISTANCE_SQL),
    (categories.dtw_score, categories.SCORE_SQL),
    (categories.dtw_score_sum_baseline, categories.SCORE_SUM_BASELINE_SQL),
    (categories.category_nearest_neighbour, categories.NEAREST_NEIGHBOUR_SQL),
    (collisions.collisions_hourly_casualties, collisions.HOURLY_CASUALTIES_SQL),
    (weather.weather_hourly_temperature, weather.HOURLY_TEMPERATURE_SQL),
    (weather.weather_daily_mean_temperature, weather.DAILY_MEAN_TEMPERATURE_SQL),
    (weather.weather_monthly_means, weather.MONTHLY_MEANS_SQL),
    (weather.weather_null_profile, weather.NULL_PROFILE_SQL),
    (weather.series_scale_unit, weather.SCALE_UNIT_SQL),
    (crime.crime_daily_count, crime.DAILY_COUNT_SQL),
    (crime.crime_monthly_count, crime.MONTHLY_COUNT_SQL),
    (crime.crime_month_of_year_count, crime.MONTH_OF_YEAR_COUNT_SQL),
    (crime.crime_monthly_count_by_offense, crime.MONTHLY_COUNT_BY_OFFENSE_SQL),
    (crime.borough_year_crime_counts, crime.BOROUGH_YEAR_COUNTS_SQL),
    (crime.borough_crime_panel, crime.BOROUGH_PANEL_SQL),
    (crime.crime_top_days, crime.TOP_DAYS_SQL),
    (crime.crime_top_months, crime.TOP_MONTHS_SQL),
    (crime.crime_null_profile, crime.NULL_PROFILE_SQL),
    (crime.crime_null_report_lines, crime.NULL_REPORT_LINES_SQL),
    (poverty.poverty_year_rows, poverty.YEAR_ROWS_SQL),
    (poverty.poverty_counts_by_borough, poverty.COUNTS_BY_BOROUGH_SQL),
    (poverty.poverty_rates, poverty.RATES_SQL),
    (poverty.borough_year_panel, poverty.PANEL_SQL),
    (poverty.complete_borough_panel, poverty.COMPLETE_PANEL_SQL),
    (indicators.indicator_long, indicators.INDICATOR_LONG_SQL),
    (crime_similarity.crime_vs_indicators_similarity, crime_similarity.VS_INDICATORS_SQL),
    (crime_similarity.crime_weather_similarity, crime_similarity.WEATHER_SIMILARITY_SQL),
    (crime_similarity.poverty_crime_similarity, crime_similarity.POVERTY_SIMILARITY_SQL),
    (crime_similarity.crime_weather_overlay, crime_similarity.OVERLAY_SQL),
    (offense_weather.offense_weather_monthly_similarity, offense_weather.MONTHLY_SIMILARITY_SQL),
    (offense_weather.crime_by_temperature_band, offense_weather.TEMPERATURE_BAND_SQL),
    (city_catalogue.city_hourly_series, city_catalogue.CITY_HOURLY_SERIES_SQL),
    (bike.bike_hourly_duration_volume, bike.HOURLY_DURATION_VOLUME_SQL),
    (bike.bike_trips_ingest, bike.TRIPS_INGEST_SQL),
    (bike.bike_rejected_lines, bike.REJECTED_LINES_SQL),
    (bike.bike_station_hourly_starts, bike.STATION_HOURLY_STARTS_SQL),
    (collisions.collisions_rejects, collisions.REJECTS_SQL),
    (collision_context.collisions_weather_before, collision_context.WEATHER_BEFORE_SQL),
    (collision_context.collisions_bikes_under_way, collision_context.BIKES_UNDER_WAY_SQL),
    (crime.crime_subtotals, crime.SUBTOTALS_SQL),
    (weather.daily_city_means, weather.DAILY_CITY_MEANS_SQL),
    (documents.json_quarantine, documents.QUARANTINE_SQL),
    (documents.json_envelope_rows, documents.ENVELOPE_ROWS_SQL),
    (taxi.taxi_quarantine, taxi.QUARANTINE_SQL),
    # Exact here: every day has fewer trips than the quantile sketch's accuracy.
    (taxi.taxi_daily_fare_median_approx, taxi.DAILY_FARE_QUANTILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql(spark, data_root, folder, query, sql):
    data_dir = str(data_root / folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_upsert_matches_equivalent_sql(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    merged = crime.complaints_upsert(spark, data_dir, target_dir=f"{scratch_dir}/target")
    assert_same_rows(merged, data_dir, crime.UPSERT_VIEW_SQL)


def test_text_roundtrip_matches_equivalent_sql(spark, data_root, scratch_dir):
    data_dir = str(data_root / "sf0.01")
    back = taxi.series_text_roundtrip(spark, data_dir, path=f"{scratch_dir}/series")
    assert_same_rows(back, data_dir, taxi.SERIES_TEXT_ROUNDTRIP_SQL)


def test_unusual_hours_match_equivalent_sql(spark, mid_dir):
    # More places than a mean of few short decimals has, so that none is a tie.
    assert_same_rows(unusual_hours.city_unusual_hours(spark, mid_dir), mid_dir, unusual_hours.UNUSUAL_HOURS_SQL, places=9)


# The hourly screens' SQL warps series of thousands of points inside DuckDB;
# it is checked on the smallest tables only.
HOURLY_SCREENS = [
    (screening.dtw_measure_matrix, screening.MEASURE_MATRIX_SQL),
    (screening.all_series_screening, screening.ALL_SERIES_SCREENING_SQL),
    (screening.dtw_screen_datasets, screening.SCREEN_DATASETS_SQL),
]


@pytest.mark.parametrize("query,sql", HOURLY_SCREENS, ids=[q.__name__ for q, _ in HOURLY_SCREENS])
def test_hourly_screens_match_equivalent_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)
