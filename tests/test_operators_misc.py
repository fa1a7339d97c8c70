import datetime as dt

from pyspark.sql import functions as F

from metroflux.functions.time import calendar_labels
from metroflux.operators import dashboard, series


def test_normalize_time(spark):
    df = spark.createDataFrame([(1704067200.0, 1704067200000.0, "2024-01-01 05:00"), (float("inf"), None, "bad")],
                               "s double, ms double, t string")
    out = df.select(dashboard.normalize_time("s", unit="s").alias("a"),
                    dashboard.normalize_time("ms", unit="ms", offset_hours=-5).alias("b"),
                    dashboard.normalize_time("t", fmt="yyyy-MM-dd HH:mm").alias("c")).collect()
    assert out[0]["a"] == dt.datetime(2024, 1, 1) and out[0]["b"] == dt.datetime(2023, 12, 31, 19)
    assert out[0]["c"] == dt.datetime(2024, 1, 1, 5)
    assert out[1]["a"] is None and out[1]["b"] is None and out[1]["c"] is None


def test_pivot_with_fill_and_margins(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", None, 2.0), ("b", "x", 3.0)], "k string, c string, v double")
    out = series.pivot(df, ["k"], "c", {"sum_v": F.sum("v")}, metric_fill_value=0.0, margins=True)
    rows = {r["k"]: r.asDict() for r in out.collect()}
    assert rows["a"]["sum_v, x"] == 1.0 and rows["a"]["sum_v, <NULL>"] == 2.0 and rows["b"]["sum_v, <NULL>"] == 0.0
    assert rows["a"]["sum_v, All"] == 3.0


def test_column_values_and_calendar_labels(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string")
    assert [r["v"] for r in dashboard.column_values(df, "v").collect()] == ["a", "b", None]
    t = spark.createDataFrame([(dt.datetime(2024, 3, 16, 10),)], "t timestamp_ntz")
    r = t.select(*[e.alias(n) for n, e in calendar_labels("t").items()]).first()
    assert (r["year"], r["day_name"], r["day_type"]) == (2024, "Saturday", "Weekend")


def test_aggregate_reference_values(spark):
    # Sum and 75th percentile of 0..100 are 5050 and 75.
    df = spark.createDataFrame([(i,) for i in range(101)], "x int")
    r = series.aggregate(df, [], {"s": ("sum", "x"), "p75": ("percentile", "x", 75), "m": ("median", "x")}).first()
    assert r["s"] == 5050 and r["p75"] == 75.0 and r["m"] == 50.0


def test_resample_aggregate_weekly(spark):
    rows = [("a", dt.datetime(2024, 1, d), float(d)) for d in range(1, 15)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    out = {(r["k"], r["t"]): r["v"] for r in series.resample_aggregate(df, ["k"], "t", "P1W", "v", "sum").collect()}
    assert out[("a", dt.datetime(2024, 1, 1))] == sum(range(1, 8))
    med = {r["t"]: r["v"] for r in series.resample_aggregate(df, ["k"], "t", "P1W", "v", "median").collect()}
    assert med[dt.datetime(2024, 1, 8)] == 11.0


def test_rank_pct_matches_pandas(spark):
    import random

    import pandas as pd
    rnd = random.Random(9)
    rows = [(i, float(rnd.randint(0, 400)) if i % 17 else None, rnd.choice("xy")) for i in range(2500)]
    df = spark.createDataFrame(rows, "i int, v double, g string").repartition(5)
    pdf = pd.DataFrame(rows, columns=["i", "v", "g"])
    got = {r["i"]: r["p"] for r in series.rank_pct(df, "v", out="p").collect()}
    exp = pdf.v.rank(method="average", pct=True)
    for i, e in zip(pdf.i, exp):
        assert (got[i] is None and pd.isna(e)) or abs(got[i] - e) < 1e-12
    got_g = {r["i"]: r["p"] for r in series.rank_pct(df, "v", ["g"], out="p").collect()}
    exp_g = pdf.groupby("g").v.rank(method="average", pct=True)
    for i, e in zip(pdf.i, exp_g):
        assert (got_g[i] is None and pd.isna(e)) or abs(got_g[i] - e) < 1e-12
