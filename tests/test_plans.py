"""Plan properties: dimension lookups broadcast, no Python in relational jobs, filters reach the
scan, and results that do not depend on how the input is partitioned."""

import pytest

from metroflux.plans import dashboards, reports, taxi
from tests.oracle import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [taxi.congestion_share_by_borough_hour, reports.top_pickup_zones,
                                   reports.busiest_stations, dashboards.dashboard_metric_query])
def test_dimension_lookups_are_broadcast(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("query", [taxi.congestion_share_by_borough_hour, dashboards.rolling_window,
                                   dashboards.time_shift_comparison, reports.subway_distinct_by_borough])
def test_no_python_in_relational_jobs(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(dashboards.drill_detail(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line and "yellow_trips" in line][0]
    assert "PushedFilters: [" in scan and "In(payment_type" in scan and "GreaterThan(fare_amount" in scan


@pytest.mark.parametrize("partitions", [1, 13])
def test_cleaning_does_not_depend_on_partitioning(spark, sf001, partitions):
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    z = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    base = taxi.clean_yellow(y, z, stage=False).toPandas()
    shuffled = taxi.clean_yellow(y.repartition(partitions), z, stage=False).toPandas()
    assert rows_of(base, base.columns, 12) == rows_of(shuffled, shuffled.columns, 12)
