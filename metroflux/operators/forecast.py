"""Forecasts of regular series whose trend may change for good."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps in a year and the cycles of each grain, as (steps in the cycle, sine and cosine pairs).
GRAINS = {"month": (12, ((12, 3),)), "week": (52, ((365.25 / 7, 3),)), "day": (365, ((7, 3), (365.25, 3)))}


def _bends(t: np.ndarray, places: Sequence[float]) -> np.ndarray:
    """One column per place: 0 before it, then rising by 1 per step."""
    return np.maximum(t[:, None] - np.asarray(places, dtype=float)[None, :], 0.0)


def _solve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    return coef, float(((y - x @ coef) ** 2).sum())


def find_bends(t: np.ndarray, y: np.ndarray, fixed: np.ndarray, year: int, most: int = 8) -> list[float]:
    """Steps at which the slope changes, added one at a time while the Bayesian information criterion improves.

    A change counts as lasting when a year of values lies on either side of it.
    """
    chosen: list[float] = []
    options = [k for k in np.arange(t[0] + year - 1, t[-1] - year + 2, max(1, year // 12)) if (t <= k).sum() >= year / 2 <= (t > k).sum()]
    # Below this sum of squares only rounding is left to explain.
    least = 1e-18 * float(y @ y) + 1e-300
    error = max(_solve(fixed, y)[1], least)
    while options and len(chosen) < most and fixed.shape[1] + len(chosen) + 2 < len(y):
        errors = [max(_solve(np.hstack([fixed, _bends(t, [*chosen, k])]), y)[1], least) for k in options]
        best = int(np.argmin(errors))
        if len(y) * np.log(error / errors[best]) <= 3 * np.log(len(y)):
            break
        error = errors[best]
        chosen.append(float(options.pop(best)))
    return chosen


def forecast_values(t: np.ndarray, y: np.ndarray, steps: np.ndarray, grain: str = "month", interval: float = 0.8) -> tuple[np.ndarray, np.ndarray]:
    """Forecast at ``steps`` and half the width of its band, from the values ``y`` at the rising steps ``t``.

    The model is a line with bends plus the grain's cycles; a cycle needs two full turns of values.
    The band widens where the known values say less about the line.
    """
    year, cycles = GRAINS[grain]
    turns = [(length, k) for length, pairs in cycles if t[-1] - t[0] + 1 >= 2 * length for k in range(1, pairs + 1)]
    while turns and 2 + 2 * len(turns) > len(t) / 2:
        turns.pop()

    def fixed(at: np.ndarray) -> np.ndarray:
        waves = [f(2 * np.pi * k * at / length) for length, k in turns for f in (np.sin, np.cos)]
        return np.column_stack([np.ones(len(at)), *([at / year] if len(t) > 2 else []), *waves])

    bends = find_bends(t, y, fixed(t), year)
    known, wanted = (np.hstack([fixed(at), _bends(at, bends) / year]) for at in (t, steps))
    coef, error = _solve(known, y)
    spread = np.sqrt(error / max(1, len(y) - known.shape[1]))
    lever = np.einsum("ij,jk,ik->i", wanted, np.linalg.pinv(known.T @ known), wanted)
    return wanted @ coef, NormalDist().inv_cdf((1 + interval) / 2) * spread * np.sqrt(1 + np.maximum(lever, 0))


def forecast(series: DataFrame, key: str, time: str, value: str, periods: int, grain: str = "month", interval: float = 0.8) -> DataFrame:
    """(``key``, ``time``, ``value``, ``yhat``, ``yhat_lower``, ``yhat_upper``) from each series' first value to ``periods`` steps after its last.

    ``series`` holds one row per key and step, ``time`` being a step's first day; its size is that of the calendar.
    Rows with a NULL time or value are gaps, which are forecast like future steps. A NULL key is a series of its own.
    """
    code = {"month": "M", "week": "W-SUN", "day": "D"}[grain]
    schema = T.StructType([series.schema[key], T.StructField(time, T.DateType()), *[T.StructField(c, T.DoubleType()) for c in (value, "yhat", "yhat_lower", "yhat_upper")]])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        at = pd.PeriodIndex(pd.to_datetime(pdf[time]), freq=code)
        t = np.array([(p - at[0]).n for p in at], dtype=float)
        steps = np.arange(t[-1] + periods + 1)
        yhat, half = forecast_values(t, pdf[value].to_numpy(dtype=float), steps, grain, interval)
        known = pd.Series(pdf[value].to_numpy(dtype=float), index=t).reindex(steps).to_numpy()
        days = [p.start_time.date() for p in pd.period_range(at[0], periods=len(steps), freq=code)]
        return pd.DataFrame({key: pdf[key].iloc[0], time: days, value: known, "yhat": yhat, "yhat_lower": yhat - half, "yhat_upper": yhat + half})

    rows = series.select(key, time, F.col(value).cast("double").alias(value)).filter(F.col(time).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    return rows.groupBy(key).applyInPandas(fit, schema)
