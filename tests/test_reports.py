import pytest
from pyspark.sql import functions as F

from metroflux.plans import reports
from tests.oracle import assert_matches_duckdb

CASES = [
    (reports.ride_hail_value_counts, reports.RIDE_HAIL_VALUE_COUNTS_SQL),
    (reports.daily_trip_volume, reports.DAILY_TRIP_VOLUME_SQL),
    (reports.hail_demand_matrix, reports.HAIL_DEMAND_MATRIX_SQL),
    (reports.top_borough_fare_per_mile, reports.TOP_BOROUGH_FARE_PER_MILE_SQL),
    (reports.top_pickup_zones, reports.TOP_PICKUP_ZONES_SQL),
    (reports.time_dimension, reports.TIME_DIMENSION_SQL),
    (reports.lane_installs_by_year, reports.LANE_INSTALLS_BY_YEAR_SQL),
    (reports.bus_lane_stats_by_borough, reports.BUS_LANE_STATS_BY_BOROUGH_SQL),
    (reports.longest_bus_lanes, reports.LONGEST_BUS_LANES_SQL),
    (reports.subway_distinct_by_borough, reports.SUBWAY_DISTINCT_BY_BOROUGH_SQL),
    (reports.subway_daily_trips, reports.SUBWAY_DAILY_TRIPS_SQL),
    (reports.subway_avg_daily_by_borough, reports.SUBWAY_AVG_DAILY_BY_BOROUGH_SQL),
    (reports.subway_weekday_vs_weekend, reports.SUBWAY_WEEKDAY_VS_WEEKEND_SQL),
    (reports.dwell_by_hour_vs_overall, reports.DWELL_BY_HOUR_VS_OVERALL_SQL),
    (reports.longest_dwell_stations, reports.LONGEST_DWELL_STATIONS_SQL),
    (reports.busiest_stations, reports.BUSIEST_STATIONS_SQL),
    (reports.station_labels, reports.STATION_LABELS_SQL),
    (reports.trip_stop_lookup, reports.TRIP_STOP_LOOKUP_SQL),
    (reports.subway_headways, reports.SUBWAY_HEADWAYS_SQL),
    (reports.zone_pair_travel_times, reports.ZONE_PAIR_TRAVEL_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_matches_duckdb(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_duckdb(query(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_is_close(spark, sf001):
    exact = {r["borough"]: r for r in reports.subway_distinct_by_borough(spark, sf001).collect()}
    for r in reports.approx_distinct_trips_by_borough(spark, sf001).collect():
        e = exact[r["borough"]]
        assert abs(r["trips"] - e["trips"]) <= 0.15 * e["trips"]
        assert abs(r["stations"] - e["stations"]) <= 0.15 * e["stations"]


def test_approx_speed_median_rank_within_one_percent(spark, sf001):
    t = spark.read.parquet(f"{sf001}/hail_trips.parquet")
    speed = F.when(F.col("trip_time") > 0, F.col("trip_miles") / (F.col("trip_time") / 3600.0)).otherwise(0.0)
    rows = t.select("PULocationID", F.hour("pickup_datetime").alias("hour"), speed.alias("s"))
    approx = reports.approx_speed_medians(spark, sf001)
    joined = rows.join(approx, ["PULocationID", "hour"])
    ranks = joined.groupBy("PULocationID", "hour", "rows", "approx_median").agg(
        F.count_if(F.col("s") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("s") <= F.col("approx_median")).alias("upto"))
    for r in ranks.collect():
        target = (r["rows"] + 1) / 2.0
        slack = max(1.0, 0.01 * r["rows"])
        assert r["below"] + 1 - slack <= target <= r["upto"] + slack


def test_cleaning_funnel_shares(spark, sf001):
    rows = {r["stage"]: r for r in reports.cleaning_funnel(spark, sf001).collect()}
    assert list(sorted(rows, key=lambda s: rows[s]["position"])) == [
        "input", "dedup", "date_floor", "zero_fare", "negative_fare", "zero_distance"]
    assert rows["input"]["share_first"] == 1.0 and rows["input"]["share_prev"] == 1.0
    counts = [rows[s]["rows"] for s in sorted(rows, key=lambda s: rows[s]["position"])]
    assert counts == sorted(counts, reverse=True)
    assert abs(sum(r["share_total"] for r in rows.values()) - 1.0) < 1e-12


def test_quality_checks_pass_on_cleaned_output(spark, sf001):
    result = {r["check"]: r for r in reports.quality_checks(spark, sf001).collect()}
    assert len(result) == 11
    assert all(r["passed"] for r in result.values())
