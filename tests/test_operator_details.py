"""Cases on rows made up for the test: names with underscores, small samples, sizes and partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metroflux.operators import joins, series


def test_pivot_names_keep_underscores(spark):
    df = spark.createDataFrame([(1, "a_b", 2), (1, "c", 3)], "k int, kind string, v int")
    out = series.pivot(df, ["k"], "kind", {"total": F.sum("v"), "sub_total": F.max("v")})
    assert out.columns == ["k", "total, a_b", "sub_total, a_b", "total, c", "sub_total, c"]
    assert tuple(out.first()) == (1, 2, 2, 3, 3)


def test_rolling_shape_matches_pandas(spark):
    values = [1.0, 4.0, 2.0, 9.0, 3.0, 3.5, 8.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "s string, i int, v double")
    for how in ("skew", "kurt"):
        out = series.rolling(df, ["s"], ["i"], "v", 5, how).orderBy("i").toPandas()[f"v_{how}"]
        np.testing.assert_allclose(out.astype(float), getattr(pd.Series(values).rolling(5), how)())


@pytest.mark.parametrize("block_rows", [1, 1_000_000])
def test_frames_across_blocks_match_pandas(spark, block_rows):
    random = np.random.default_rng(1)
    found = pd.DataFrame({"s": ["a"] * 150 + [None] * 40 + ["b"] * 5, "i": [*range(150), *range(40), *range(5)],
                          "v": random.integers(0, 9, 195).astype(float), "w": random.normal(size=195)})
    found.loc[60:70, "v"] = 3.0
    df = spark.createDataFrame([tuple(r) for r in found.itertuples(index=False)], "s string, i int, v double, w double").repartition(7)
    out = series.rolling_frame(df, ["s"], ["i"], 4, 3, {"q": ("quantile", "v", 0.3), "corr": ("corr", "v", "w"), "cov": ("cov", "v", "w"),
                                                        "median": ("median", "w"), "sum": ("sum", "v")}, min_periods=5, block_rows=block_rows)
    out = {(r["s"], r["i"]): r for r in out.collect()}
    assert len(out) == 195
    for key, g in found.groupby("s", dropna=False):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            near, row = g.iloc[max(0, i - 4):i + 4], out[key if isinstance(key, str) else None, i]
            expected = [None] * 5 if len(near) < 5 else [near.v.quantile(0.3), near.v.corr(near.w) if near.v.nunique() > 1 else None,
                                                         near.v.cov(near.w), near.w.median(), near.v.sum()]
            assert [row[c] for c in ("q", "corr", "cov", "median", "sum")] == [e if e is None else pytest.approx(e, abs=1e-9) for e in expected]


def test_wide_dimension_is_not_broadcast(spark):
    dim = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    hint = "ResolvedHint"
    assert hint in joins.bounded_broadcast(dim)._jdf.queryExecution().analyzed().toString()
    assert hint not in joins.bounded_broadcast(dim, max_size=5000)._jdf.queryExecution().analyzed().toString()
    assert hint not in joins.bounded_broadcast(dim, max_rows=5)._jdf.queryExecution().analyzed().toString()
