import pytest

from pyspark.sql import functions as F

from metroflux.plans import drift, mobility
from metroflux.streaming import subway_stream
from tests.oracle import assert_matches_duckdb

CASES = [
    (mobility.mobility_by_borough_month, mobility.MOBILITY_BY_BOROUGH_MONTH_SQL),
    (mobility.bus_service_year_over_year, mobility.BUS_SERVICE_YEAR_OVER_YEAR_SQL),
    (mobility.pickup_wait_levels, mobility.PICKUP_WAIT_LEVELS_SQL),
    (mobility.warehouse_integrity_report, mobility.WAREHOUSE_INTEGRITY_REPORT_SQL),
    (mobility.demand_comovement, mobility.DEMAND_COMOVEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_report_matches_duckdb(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_duckdb(job(spark, folder), folder, sql)


def test_orphans_are_set_aside(spark, tmp_path):
    child = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "id int, k string")
    parent = spark.createDataFrame([("b",), (None,)], "k string")
    lost = mobility.orphan_rows(child, child["k"], parent, "k")
    assert sorted((r["id"], r["missing_key"]) for r in lost.collect()) == [(1, "a"), (2, "a")]


def test_late_corrections_replace_stored_times(spark, tmp_path):
    schema = "trip_uid string, stop_id string, track string, arrival_time long, departure_time long, last_observed long, marked_past long, date string"
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")

    def land(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        current = subway_stream.store_current_stop_times(spark, landing, spark.createDataFrame([], schema).schema, store, max_files_per_trigger=1)
        return sorted(tuple(r) for r in current.collect())

    # Observations made up for the test.
    first, other = ("t", "1N", "A", 10, 11, 100, None, "2024-01-01"), ("u", "1N", "A", 20, 21, 100, None, "2024-01-01")
    newer = ("t", "1N", "B", None, 12, 200, None, "2024-01-01")
    assert land(first, other) == [first, other]
    assert land(newer) == [newer, other]
    assert land(first) == [newer, other]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_drift_matches_duckdb(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = drift.trip_drift_by_month(spark, folder).cache()
    assert_matches_duckdb(found.withColumn("drift", F.round("drift", 10)), folder, drift.TRIP_DRIFT_BY_MONTH_SQL, digits=7)
    assert found.filter("drift < 0 OR drift > 1 OR (month = DATE '2024-01-01' AND drift <> 0)").isEmpty()


def test_drift_without_baseline(spark):
    counts = spark.createDataFrame([("yellow", "2024-02-01", "tip_amount", 1.0, 2), ("yellow", "2024-02-01", "payment_type", None, 2)],
                                   "source string, month string, column_name string, value double, n long").withColumn("month", F.to_date("month"))
    assert [(r["trips"], r["drift"]) for r in drift.distribution_drift(counts, "2024-01-01").collect()] == [(2, None)] * 2


def encloses(rings, x, y):
    """Whether an odd number of rings enclose the point."""
    crossed = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
            crossed += (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return crossed % 2 == 1
