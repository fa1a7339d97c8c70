"""The bounded-memory exact quantiles against numpy's linear quantiles."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metroflux.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]


def _check(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g int, v double")
    got = exact_quantiles(df, ["g"], "v", PROBS, accuracy=accuracy).toPandas().set_index("g")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got.index) == set(groups)
    for g, vals in groups.items():
        expected = np.quantile(np.array(vals), PROBS)
        assert np.allclose([got.loc[g, f"q{i}"] for i in range(len(PROBS))], expected, rtol=0, atol=1e-9), g


def test_hot_group_uses_bracket(spark):
    rng = np.random.default_rng(3)
    # One group holds most rows, with heavy ties, beside many small groups and a NULL-only group.
    rows = [(0, float(x)) for x in rng.integers(0, 50, 30000)]
    rows += [(0, float(x)) for x in rng.normal(size=20000).round(4)]
    rows += [(g, float(rng.integers(0, 5))) for g in range(1, 40) for _ in range(int(rng.integers(1, 12)))]
    rows += [(99, None)]
    _check(spark, rows, accuracy=500)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=300))
def test_random_groups(spark, rows):
    _check(spark, rows, accuracy=20)


def test_global_quantiles(spark):
    rng = np.random.default_rng(5)
    vals = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    got = exact_quantiles(df, [], "v", PROBS, accuracy=100).first()
    assert np.allclose([got[f"q{i}"] for i in range(len(PROBS))], np.quantile(vals, PROBS), rtol=0, atol=1e-12)


def test_null_keys_form_groups(spark):
    df = spark.createDataFrame([(None, "a", 1.0), (None, "a", 2.0), (None, None, 5.0), (1, None, 7.0), (1, None, None)], "g int, h string, v double")
    got = {(r["g"], r["h"]): r["m"] for r in exact_quantiles(df, ["g", "h"], "v", [0.5], ["m"]).collect()}
    assert got == {(None, "a"): 1.5, (None, None): 5.0, (1, None): 7.0}
    assert exact_quantiles(df.limit(0), [], "v", [0.5], ["m"]).collect() == [(None,)]
