"""Evaluation reports over a predictions table (y_true, y_pred plus trip features).

Each report is an aggregate over the predictions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflux.functions.codes import right_closed_bins
from metroflux.operators import ml
from metroflux.operators.stats import group_quantiles, quantile_scalar

INF = float("inf")

# Absolute percentage error bands.
APE_EDGES = [0, 5, 10, 20, 30, 50, 100, INF]
APE_LABELS = ["0-5%", "5-10%", "10-20%", "20-30%", "30-50%", "50-100%", "100%+"]

# Segment bands for the error spread report (minutes and miles).
SPREAD_DURATION_EDGES = [0, 15, 30, 45, 60, 90, INF]
SPREAD_DURATION_LABELS = ["0-15", "15-30", "30-45", "45-60", "60-90", "90+"]
SPREAD_DISTANCE_EDGES = [0, 1, 2, 3, 5, 8, 10, 15, 20, INF]
SPREAD_DISTANCE_LABELS = ["0-1", "1-2", "2-3", "3-5", "5-8", "8-10", "10-15", "15-20", "20+"]

# Segment bands for the bias report.
BIAS_DURATION_EDGES = [0, 15, 30, 45, 60, INF]
BIAS_DURATION_LABELS = ["0-15", "15-30", "30-45", "45-60", "60+"]
BIAS_DISTANCE_EDGES = [0, 1, 2, 5, 10, 20, INF]
BIAS_DISTANCE_LABELS = ["0-1", "1-2", "2-5", "5-10", "10-20", "20+"]


def error_band_table(pred: DataFrame) -> DataFrame:
    """Count and share of predictions per absolute percentage error band (actual > 0; all bands listed)."""
    return ml.error_bands(pred, "y_true", "y_pred", APE_EDGES, APE_LABELS)


def _open_bins(col: str, edges, labels):
    # (lo, hi] bins: the first bin excludes its lower edge as well.
    return right_closed_bins(col, edges, labels, include_lowest=False)


def _segments(pred: DataFrame, kinds: dict) -> DataFrame:
    """Rows expanded to one (kind, segment) pair per kind; rows outside every band of a kind are left out."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), expr.cast("string").alias("segment")) for k, expr in kinds.items()])
    return pred.select("*", F.inline(pairs)).filter(F.col("segment").isNotNull())


def error_spread_table(pred: DataFrame) -> DataFrame:
    """MAE and population deviation of the absolute error by hour, duration band and distance band."""
    err = pred.withColumn("err", F.abs(F.col("y_true") - F.col("y_pred")))
    seg = _segments(err, {
        "hour": F.col("hour"),
        "duration": _open_bins("duration", SPREAD_DURATION_EDGES, SPREAD_DURATION_LABELS),
        "distance": _open_bins("trip_distance", SPREAD_DISTANCE_EDGES, SPREAD_DISTANCE_LABELS),
    })
    return seg.groupBy("kind", "segment").agg(F.count(F.lit(1)).alias("rows"), F.avg("err").alias("mae"),
                                              F.stddev_pop("err").alias("err_std"))


def bias_table(pred: DataFrame) -> DataFrame:
    """Mean and median signed error (actual - predicted) and counts by hour, weekday, duration, distance and overall."""
    e = pred.withColumn("e", F.col("y_true") - F.col("y_pred"))
    seg = _segments(e, {
        "hour": F.col("hour"),
        "weekday": F.col("weekday"),
        "duration": _open_bins("duration", BIAS_DURATION_EDGES, BIAS_DURATION_LABELS),
        "distance": _open_bins("trip_distance", BIAS_DISTANCE_EDGES, BIAS_DISTANCE_LABELS),
        "all": F.lit("all"),
    })
    stats = seg.groupBy("kind", "segment").agg(F.count(F.lit(1)).alias("rows"), F.avg("e").alias("bias"))
    medians = group_quantiles(seg, ["kind", "segment"], "e", [0.5], ["median_e"])
    return stats.join(medians, ["kind", "segment"], "left")


def worst_error_rows(pred: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Rows whose absolute error is at or above its linear ``quantile`` (ties included)."""
    err = pred.withColumn("err", F.abs(F.col("y_true") - F.col("y_pred")))
    cut = quantile_scalar(err, "err", [quantile])["q0"]
    return err.filter(F.col("err") >= cut)
