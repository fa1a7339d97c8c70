"""Grouped counts, shares, top-k and multi-level aggregates over fact tables.

All of these are aggregates with partial (map-side) aggregation; the only windows run over the
small aggregated results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Counts and shares per (dimension, value) for several dimensions in one pass.

    Each row is expanded into one (dimension, value) pair per dimension, then counted; NULL values
    are left out, and a share is the count over the non-NULL rows of its dimension.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value"))
                      for name, expr in dimensions.items()])
    counted = (df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("trips")))
    per_dim = Window.partitionBy("dimension")
    return counted.withColumn("share", F.col("trips") / F.sum("trips").over(per_dim))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end in a unique tie-break), numbered from 1.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by one small merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def two_level_mean(df: DataFrame, group: Sequence[str], period: str, inner: Column, out: str) -> DataFrame:
    """Mean over observed periods of a per-(group, period) aggregate, and the number of periods."""
    daily = df.groupBy(*group, period).agg(inner.alias("__v"))
    return daily.groupBy(*group).agg(F.count(F.lit(1)).alias("days"), F.avg("__v").alias(out))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of every stage of a chain, as one plan (shared prefixes are reused)."""
    out = None
    for position, (name, frame) in enumerate(stages, start=1):
        part = frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), F.lit(position).alias("position"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
