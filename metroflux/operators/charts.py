"""Chart calculations as Spark jobs: waterfall steps, latest change, hierarchy totals, subtrees,
flow nodes, paired t-tests and series ordering."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from metroflux.sources.sinks import materialize


def waterfall(df: DataFrame, step_col: str, value_col: str) -> DataFrame:
    """Change per step with the running total before and after it, plus a final total row.

    Input is one row per step (already aggregated); NULL values count as 0.
    """
    steps = df.select(F.col(step_col), F.coalesce(F.col(value_col), F.lit(0.0)).alias("change"))
    running = Window.orderBy(step_col).rowsBetween(Window.unboundedPreceding, -1)
    out = steps.withColumns({"is_total": F.lit(False), "start": F.coalesce(F.sum("change").over(running), F.lit(0.0))})
    out = out.withColumn("end", F.col("start") + F.col("change"))
    total = steps.agg(F.coalesce(F.sum("change"), F.lit(0.0)).alias("change")).select(
        F.lit(None).cast(df.schema[step_col].dataType).alias(step_col), F.lit(True).alias("is_total"), "change",
        F.lit(0.0).alias("start"), F.col("change").alias("end"))
    return out.select(step_col, "is_total", "change", "start", "end").unionByName(total)


def latest_change(daily: DataFrame, day_col: str, value_col: str, lag_days: int = 7) -> DataFrame:
    """Latest day's value and its relative change against ``lag_days`` before (0 when that value is 0)."""
    latest = daily.agg(F.max(day_col).alias("latest_day"))
    lagged = daily.select(F.col(day_col).alias("__d"), F.col(value_col).alias("__then"))
    cur = daily.select(F.col(day_col).alias("latest_day"), F.col(value_col).alias("latest"))
    row = latest.join(cur, "latest_day", "left").join(
        lagged, F.col("__d") == F.date_sub(F.col("latest_day"), lag_days), "left")
    then = F.coalesce(F.col("__then"), F.lit(0)).cast("long")
    change = F.when(then == 0, F.lit(0.0)).otherwise((F.col("latest") - then) / F.abs(then))
    return row.select("latest_day", "latest", then.alias("then"), change.alias("change"))


def hierarchy_totals(df: DataFrame, levels: Sequence[str], metrics: dict) -> DataFrame:
    """Metric totals at each level of a path: the root (level 0), every prefix, and full paths.

    NULL path values are kept as values; ``grouping_id`` tells a roll-up row from a real NULL.
    """
    aggs = [expr.alias(name) for name, expr in metrics.items()]
    rolled = df.rollup(*levels).agg(*aggs, F.grouping_id(*levels).alias("__gid"))
    n = len(levels)
    # grouping_id has one bit per level, set when that level is rolled up.
    depth = F.lit(n)
    for i in range(n):
        depth = depth - F.shiftright(F.col("__gid"), i).bitwiseAND(F.lit(1))
    return rolled.select(depth.cast("int").alias("level"), *levels, *metrics.keys())


def subtree(edges: DataFrame, root: str, node_col: str = "node", parent_col: str = "parent") -> DataFrame:
    """All descendants of ``root`` in an (id, parent) table, with depth (children are depth 1).

    Every node points at an ancestor, first its parent. Each round moves the pointer on to where that ancestor
    points, which doubles its reach, until it stands at ``root``; nodes that pass a top on the way are dropped.
    A hierarchy of a million levels takes twenty rounds, each a stored table. Repeated rows count once, and a
    circle that ``root`` is not part of has no descendants of it.
    """
    spark, name = edges.sparkSession, F.lit(root)
    known = edges.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent")).distinct()
    known = known.filter(F.col("parent").isNotNull() & ~F.col("node").eqNullSafe(name))
    now = materialize(spark, known.withColumns({"up": F.col("parent"), "depth": F.lit(1)}), "subtree")
    for _ in range(now.count().bit_length() + 1):
        if now.filter(F.col("up") != name).isEmpty():
            break
        above = now.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more")).distinct()
        moved = now.filter(F.col("up") != name).join(above, "up").select("node", "parent", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        now = materialize(spark, now.filter(F.col("up") == name).union(moved).distinct(), "subtree")
    return now.filter(F.col("up") == name).select("node", "parent", "depth")


def flow_nodes(links: DataFrame, source: str, target: str, value: str) -> DataFrame:
    """Weight of each node: total value of its links as source plus as target (a self link counts twice).

    Links whose value is 0 or NULL are skipped. ``links`` is the number of link ends at the node.
    """
    kept = links.filter(F.col(value).isNotNull() & (F.col(value) != 0))
    ends = kept.select(F.explode(F.array(F.col(source), F.col(target))).alias("node"), F.col(value).alias("v"))
    return ends.groupBy("node").agg(F.sum("v").alias("weight"), F.count(F.lit(1)).alias("links"))


def _student_t_two_sided(t: float, df_: float) -> float:
    """Two-sided p-value of Student's t via the regularized incomplete beta function."""
    if t is None or df_ is None or df_ <= 0 or (isinstance(t, float) and math.isnan(t)):
        return float("nan")
    if math.isinf(t):
        return 0.0
    x = df_ / (df_ + t * t)
    return _betainc(df_ / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) by Lentz's continued fraction (Numerical Recipes 6.4)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny, eps = 1e-300, 1e-15
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return math.exp(ln_front) * h / a


@pandas_udf(T.DoubleType())
def student_t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided Student t p-values, vectorised over Arrow batches."""
    return pd.Series([_student_t_two_sided(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan
                      for a, b in zip(t, dof)], dtype="float64")


def paired_t_test(series: DataFrame, key_col: str, time_col: str, value_col: str, test: str, control: str) -> DataFrame:
    """Lift and paired t-test of one series against a control over the times both have.

    The moments come from one aggregate over the joined pairs; only the final p-value (one row)
    is evaluated in Python.
    """
    a = series.filter(F.col(key_col) == test).select(time_col, F.col(value_col).cast("double").alias("v"))
    b = series.filter(F.col(key_col) == control).select(time_col, F.col(value_col).cast("double").alias("c"))
    pairs = a.join(b, time_col, "inner").withColumn("d", F.col("v") - F.col("c"))
    stats = pairs.agg(F.count(F.lit(1)).alias("days"), F.avg("v").alias("mv"), F.avg("c").alias("mc"),
                      F.avg("d").alias("md"), F.stddev_samp("d").alias("sd"))
    t = F.try_divide(F.col("md"), F.col("sd") / F.sqrt(F.col("days").cast("double")))
    out = stats.select(F.lit(test).alias("series"), F.lit(control).alias("control"), "days",
                       (F.try_divide(F.col("mv") - F.col("mc"), F.col("mc")) * 100.0).alias("lift_pct"), t.alias("t"))
    return out.withColumn("p_value", student_t_p_value(F.col("t"), (F.col("days") - 1).cast("double")))


def series_order(series: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Series ordered by total (descending, ties by key) with min, max and mean of their values."""
    per = series.groupBy(key_col).agg(F.sum(value_col).alias("total"), F.min(value_col).alias("min"),
                                      F.max(value_col).alias("max"), F.avg(value_col).alias("mean"))
    pos = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col(key_col).asc()))
    return per.select(pos.cast("int").alias("position"), key_col, "total", "min", "max", "mean")


def funnel(stages: DataFrame, stage_col: str, order_col: str, value_col: str) -> DataFrame:
    """Each stage's value as a share of the first stage, the previous stage and all stages.

    Input is one row per stage (already aggregated), so the windows run over a handful of rows.
    """
    ordered = Window.orderBy(order_col)
    first = F.first(value_col).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.coalesce(F.lag(value_col).over(ordered), F.col(value_col))
    total = F.sum(value_col).over(Window.partitionBy(F.lit(0)))
    return stages.select(stage_col, order_col, value_col,
                         F.try_divide(F.col(value_col).cast("double"), first).alias("share_first"),
                         F.try_divide(F.col(value_col).cast("double"), prev).alias("share_prev"),
                         F.try_divide(F.col(value_col).cast("double"), total).alias("share_total"))
