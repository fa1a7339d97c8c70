import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflux.operators import charts, dashboard
from metroflux.plans import dashboards as d
from tests.oracle import assert_matches_duckdb, duckdb_frame

CASES = [
    (d.revenue_waterfall, d.REVENUE_WATERFALL_SQL),
    (d.latest_change, d.LATEST_CHANGE_SQL),
    (d.hierarchy_totals, d.HIERARCHY_TOTALS_SQL),
    (d.series_order, d.SERIES_ORDER_SQL),
    (d.flow_nodes, d.FLOW_NODES_SQL),
    (d.dashboard_metric_query, d.DASHBOARD_METRIC_QUERY_SQL),
    (d.filter_operator_counts, d.FILTER_OPERATOR_COUNTS_SQL),
    (d.time_grain_buckets, d.TIME_GRAIN_BUCKETS_SQL),
    (d.top_series_limit, d.TOP_SERIES_LIMIT_SQL),
    (d.time_shift_comparison, d.TIME_SHIFT_COMPARISON_SQL),
    (d.normalize_epoch_times, d.NORMALIZE_EPOCH_TIMES_SQL),
    (d.drill_detail, d.DRILL_DETAIL_SQL),
    (d.row_policy_filter, d.ROW_POLICY_FILTER_SQL),
    (d.threshold_alert, d.THRESHOLD_ALERT_SQL),
    (d.aggregate_stats, d.AGGREGATE_STATS_SQL),
    (d.pivot_with_totals, d.PIVOT_WITH_TOTALS_SQL),
    (d.bus_service_pivot, d.BUS_SERVICE_PIVOT_SQL),
    (d.rolling_window, d.ROLLING_WINDOW_SQL),
    (d.cumulative_totals, d.CUMULATIVE_TOTALS_SQL),
    (d.period_diff, d.PERIOD_DIFF_SQL),
    (d.rank_percentile, d.RANK_PERCENTILE_SQL),
    (d.compare_columns, d.COMPARE_COLUMNS_SQL),
    (d.contribution_shares, d.CONTRIBUTION_SHARES_SQL),
    (d.resample_daily, d.RESAMPLE_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_dashboard_matches_sql(spark, sf001, query, sql):
    assert_matches_duckdb(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_dashboard_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_duckdb(query(spark, odd_dir), odd_dir, sql)


def test_trips_in_time_range_bounds(spark, sf001):
    rows = {r["range_name"]: r for r in d.trips_in_time_range(spark, sf001).collect()}
    assert rows["last_day"]["since"] == dt.datetime(2024, 6, 30)
    assert rows["previous_calendar_week"]["since"] == dt.datetime(2024, 6, 24)
    assert rows["previous_calendar_week"]["until"] == dt.datetime(2024, 7, 1)
    assert rows["last_quarter"]["since"] == dt.datetime(2024, 4, 1)
    assert rows["previous_calendar_year"]["since"] == dt.datetime(2023, 1, 1)
    assert rows["current_month"]["until"] == dt.datetime(2024, 8, 1)
    for name, r in rows.items():
        n = duckdb_frame(sf001, f"SELECT count(*) AS n FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '{r['since']}' "
                                f"AND tpep_pickup_datetime < TIMESTAMP '{r['until']}'")["n"][0]
        assert r["trips"] == n, name


def test_page_rows_matches_sorted_slice(spark, sf001):
    page = d.page_rows(spark, sf001).orderBy("position").toPandas()
    sql = ("SELECT route_id, month, period, borough, trip_type, average_speed FROM bus_metrics ORDER BY average_speed DESC NULLS LAST, "
           "month, route_id, borough, trip_type, period, additional_travel_time, wait_assessment, scheduled_number_of_buses, "
           "actual_number_of_buses, service_delivered LIMIT 50 OFFSET 100")
    exp = duckdb_frame(sf001, sql)
    assert page["position"].tolist() == list(range(101, 101 + len(exp)))
    assert page["route_id"].tolist() == exp["route_id"].tolist()
    assert (page["total"] == duckdb_frame(sf001, "SELECT count(*) n FROM bus_metrics")["n"][0]).all()


def test_boxplot_midpoint_brute_force(spark, sf001):
    got = {r["borough"]: r for r in d.boxplot_summary(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/bus_metrics.parquet").select("borough", "average_speed").toPandas().dropna()
    for b, g in pdf.groupby("borough"):
        v = np.sort(g["average_speed"].to_numpy())
        q1, med, q3 = (np.quantile(v, p, method="midpoint") for p in (0.25, 0.5, 0.75))
        r = got[b]
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        assert r["whisker_low"] == inside.min() and r["whisker_high"] == inside.max()
        assert r["outliers"] == sorted(v[(v < lo) | (v > hi)].tolist())
        assert r["count"] == len(v)


def test_histogram_brute_force(spark, sf001):
    got = d.histogram_bins(spark, sf001).toPandas()
    pdf = spark.read.parquet(f"{sf001}/hail_trips.parquet").select("hvfhs_license_num", "trip_miles").toPandas()
    edges = np.linspace(pdf.trip_miles.min(), pdf.trip_miles.max(), 11)
    for lic, g in pdf.groupby("hvfhs_license_num"):
        counts, _ = np.histogram(g.trip_miles, bins=edges)
        mine = got[got.hvfhs_license_num == lic].sort_values("bin")
        assert mine["rows"].tolist() == counts.tolist()
    labels = got[got.hvfhs_license_num == "HV0003"].sort_values("bin")["label"].tolist()
    assert labels == [f"{int(edges[i])} - {int(edges[i + 1])}" for i in range(10)]


def test_histogram_reference_example(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v double")
    from metroflux.operators import series
    out = series.histogram(df, "v", [], 5).orderBy("bin").collect()
    assert [r["rows"] for r in out] == [2, 2, 2, 2, 2]
    assert [r["label"] for r in out] == ["1 - 2", "2 - 4", "4 - 6", "6 - 8", "8 - 10"]


def test_histogram_null_fails(spark):
    from metroflux.operators import series
    df = spark.createDataFrame([(1.0,), (None,)], "v double")
    with pytest.raises(Exception):
        series.histogram(df, "v", [], 5).collect()


def test_paired_t_test_matches_numpy(spark, sf001):
    r = d.paired_t_test(spark, sf001).collect()[0]
    s = d._series(spark, sf001).toPandas()
    a = s[s.hvfhs_license_num == "HV0005"].set_index("day")["trips"]
    b = s[s.hvfhs_license_num == "HV0003"].set_index("day")["trips"]
    common = a.index.intersection(b.index)
    a, b = a[common].astype(float), b[common].astype(float)
    dd = a - b
    t = dd.mean() / (dd.std(ddof=1) / math.sqrt(len(dd)))
    assert r["days"] == len(dd)
    assert math.isclose(r["t"], t, rel_tol=1e-9)
    assert math.isclose(r["lift_pct"], (a.mean() - b.mean()) / b.mean() * 100, rel_tol=1e-9)
    assert 0.0 <= r["p_value"] <= 1.0


def test_student_t_p_values_known():
    # Two-sided p of t=2.0 with 10 degrees of freedom is 0.07338803477074...
    assert math.isclose(charts._student_t_two_sided(2.0, 10.0), 0.0733880347707404, rel_tol=1e-9)
    assert math.isclose(charts._student_t_two_sided(0.0, 5.0), 1.0)
    assert math.isclose(charts._student_t_two_sided(-1.0, 1.0), 0.5, rel_tol=1e-12)


def test_subtree_small(spark):
    edges = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "a"), ("e", "x")], "node string, parent string")
    got = sorted((r["node"], r["depth"]) for r in charts.subtree(edges, "a").collect())
    assert got == [("b", 1), ("c", 2), ("d", 1)]


def test_subtree_of_a_deep_hierarchy(spark):
    # A chain of 10,000 levels with a twig at each, and a circle beside it.
    chain = [(str(i + 1), str(i)) for i in range(10_000)] + [(f"twig{i}", str(i)) for i in range(10_000)]
    edges = spark.createDataFrame([*chain, *chain[:5], ("0", None), ("x", "y"), ("y", "x")], "node string, parent string")
    got = {r["node"]: r["depth"] for r in charts.subtree(edges, "100").collect()}
    assert got == {str(i): i - 100 for i in range(101, 10_001)} | {f"twig{i}": i - 99 for i in range(100, 10_000)}


def test_filter_predicates_null_semantics(spark):
    df = spark.createDataFrame([("N",), ("Y",), (None,)], "f string")
    assert df.filter(dashboard.filter_predicate("f", "!=", "N")).count() == 1
    assert df.filter(dashboard.filter_predicate("f", "==", None)).count() == 1
    assert df.filter(dashboard.filter_predicate("f", "NOT IN", ["N"])).count() == 1


def test_waterfall_small(spark):
    df = spark.createDataFrame([(1, 10.0), (2, None), (3, -4.0)], "m int, v double")
    rows = charts.waterfall(df, "m", "v").collect()
    got = sorted([(r["m"] if r["m"] is not None else 99, r["start"], r["end"], r["is_total"]) for r in rows])
    assert got == [(1, 0.0, 10.0, False), (2, 10.0, 10.0, False), (3, 10.0, 6.0, False), (99, 0.0, 6.0, True)]


def test_network_filters(spark):
    df = spark.createDataFrame([("10.1.2.3", 80), ("192.168.0.1", 22), ("bad", 443)], "ip string, port int")
    df = df.withColumn("addr", dashboard.ipv4_to_int("ip"))
    assert df.filter(dashboard.cidr_filter("addr", ["10.0.0.0/8"])).count() == 1
    assert df.filter(dashboard.cidr_filter("addr", ["10.0.0.0/8"], negate=True)).count() == 1
    assert df.filter(dashboard.port_filter("port", ["http", "ssh"])).count() == 2
