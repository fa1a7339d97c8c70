"""Statistics used by many operators: exact quantiles, modes and broadcast-free stat joins.

Statistics are computed as small aggregate tables and joined back to the facts; nothing is
collected to the driver. Aggregates use partial (map-side) aggregation, so a hot key is combined
within each input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_percentile(col, p: float | Sequence[float]) -> Column:
    """Exact linear-interpolation percentile(s), as pandas ``quantile`` and DuckDB ``quantile_cont``.

    Spark's ``percentile`` buffers a value -> count map per group and merges it map-side, so its
    memory follows the number of distinct values in a group, not its row count.
    """
    if isinstance(p, (list, tuple)):
        return F.percentile(_c(col), F.array(*[F.lit(float(x)) for x in p]))
    return F.percentile(_c(col), F.lit(float(p)))


def group_quantiles(df: DataFrame, keys: Sequence[str], value, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Exact linear quantiles per group in bounded memory per task (see ``operators.quantiles``)."""
    from metroflux.operators.quantiles import exact_quantiles
    return exact_quantiles(df, keys, value, probs, names)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], names: Sequence[str],
                     keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several columns at once: one row per (keys..., column_name).

    The columns are stacked into (column_name, value) pairs so one quantile job serves them all.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("__value")) for c in columns])
    long = df.select(*keys, F.inline(pairs))
    return group_quantiles(long, [*keys, "column_name"], "__value", probs, names)


def quantile_scalar(df: DataFrame, value, probs: Sequence[float]) -> Column:
    """Exact linear quantiles over all rows as a scalar struct column with fields q0, q1, ..."""
    names = [f"q{i}" for i in range(len(probs))]
    return scalar_stat(group_quantiles(df, [], value, probs, names), F.struct(*names))


def approx_percentile(col, p, accuracy: int = 10_000) -> Column:
    """Bounded-memory percentile for very large groups (rank error about 1/accuracy)."""
    if isinstance(p, (list, tuple)):
        return F.percentile_approx(_c(col), [float(x) for x in p], accuracy)
    return F.percentile_approx(_c(col), float(p), accuracy)


def mode_smallest(col) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value."""
    return F.mode(_c(col), True)


def pearson(a, b) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL for a constant side or n < 2.

    Written with ``try_divide`` so that ANSI mode does not raise on a zero deviation.
    """
    a, b = _c(a), _c(b)
    both = a.isNotNull() & b.isNotNull()
    aa = F.when(both, a)
    bb = F.when(both, b)
    sd = F.stddev_samp(aa) * F.stddev_samp(bb)
    return F.when(sd > 0, F.try_divide(F.covar_samp(aa, bb), sd))


def attach_group_stat(facts: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-group statistics table back onto the facts.

    The statistics are stored first, so Spark plans the join from their real size: small ones are
    broadcast and the facts stay where they are, large ones meet the facts in a sort-merge join.
    """
    return facts.join(materialize(facts.sparkSession, stats, "group_stats"), on=list(keys), how="left")


def scalar_stat(df: DataFrame, expr: Column) -> Column:
    """A global aggregate of ``df`` as a scalar subquery column.

    The aggregate runs once (partial aggregation per partition, then one tiny merge) and its single
    value is substituted wherever the column is used; no join with the facts is needed.
    """
    return df.select(expr.alias("value")).scalar()
