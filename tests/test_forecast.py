"""Forecasts of series with lasting changes of trend."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from metroflux.operators.forecast import forecast, forecast_values
from metroflux.plans import mobility


@pytest.mark.parametrize("grain,steps", [("month", 60), ("week", 200), ("day", 1500)])
def test_follows_the_last_of_two_lines(grain, steps):
    t, bend = np.arange(steps, dtype=float), steps * 0.5
    later = np.arange(steps, steps * 1.2)
    for first, second in ((0.2, -0.1), (-0.05, 0.15), (0.0, 0.1)):
        def line(x, a=first * 60 / steps, b=second * 60 / steps):
            return 20 + a * np.minimum(x, bend) + b * np.maximum(x - bend, 0)
        yhat, half = forecast_values(t, line(t), later, grain)
        assert np.allclose(yhat, line(later), rtol=0.05) and (half >= 0).all()
        noisy = line(t) + np.random.default_rng(1).normal(0, 0.3, steps) + np.sin(2 * np.pi * t / 12 if grain == "month" else t * 0)
        straight = np.polyval(np.polyfit(t, noisy, 1), later)
        assert np.abs(forecast_values(t, noisy, later, grain)[0] - line(later)).mean() < np.abs(straight - line(later)).mean()


def test_gaps_short_series_and_null_keys(spark):
    rows = [("a", f"20{20 + m // 12}-{m % 12 + 1:02d}-01", None if m == 7 else 10.0 + m) for m in range(30) if m != 5]
    rows += [("one", "2024-01-01", 4.0), ("none", "2024-01-01", None), (None, "2024-01-01", 1.0), (None, "2024-02-01", 3.0)]
    df = spark.createDataFrame(rows, "k string, m string, v double").withColumn("m", F.to_date("m"))
    out = forecast(df, "k", "m", "v", 3).toPandas()
    sizes = out.groupby("k", dropna=False).size()
    assert sizes["a"] == 33 and sizes["one"] == 4 and len(out) == 33 + 4 + 5
    assert out[out.k == "a"].v.isna().sum() == 5
    assert np.allclose(out[out.k == "a"].sort_values("m").yhat, 10.0 + np.arange(33))
    assert (out[out.k == "one"].yhat == 4.0).all() and (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()


def test_bus_speeds_beat_the_year_before(spark, data_root):
    speeds = mobility.bus_speed_outlook(spark, f"{data_root}/sf0.1").toPandas()
    known = speeds[speeds.speed.notna()]
    held = known.month > known.groupby("borough").month.transform("max").map(lambda d: d.replace(year=d.year - 1))
    train = spark.createDataFrame(known[~held][["borough", "month", "speed"]])
    ahead = forecast(train, "borough", "month", "speed", 12).toPandas()[["borough", "month", "yhat"]]
    before = known.assign(month=known.month.map(lambda d: d.replace(year=d.year + 1)))[["borough", "month", "speed"]].rename(columns={"speed": "naive"})
    test = known[held].drop(columns="yhat").merge(ahead, on=["borough", "month"]).merge(before, on=["borough", "month"])
    assert len(test) >= 48
    assert (test.speed - test.yhat).abs().mean() < (test.speed - test.naive).abs().mean()
