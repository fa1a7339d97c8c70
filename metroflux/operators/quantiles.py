"""Exact quantiles in bounded memory per task, for groups of any size.

``F.percentile`` is exact but keeps every distinct value of a group in one task when partial
results merge, so a group holding a third of a very large table would be sorted in one place.
Here each quantile is found in three steps:

1. A mergeable sketch (``percentile_approx``, rank error at most n / accuracy) gives, per group
   and quantile, a value bracket sure to contain the needed order statistics.
2. One pass places each value once among its group's brackets: it counts the distinct values inside
   any bracket, and all values between two brackets together (partial aggregation before the shuffle).
3. A running count over these few rows picks the two order statistics around each quantile's
   position, which are interpolated linearly as pandas and DuckDB do.

A group of n values keeps about 6 n / accuracy values per quantile in step 3 (all of them when n is
at most the accuracy), so no task ever holds an unbounded share of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize

DEFAULT_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column, probs: Sequence[float],
                    names: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group (``keys``; no keys: one row) with the exact linear quantiles as columns.

    NULL and NaN values are ignored; a group without values is absent; NULL keys form groups like any
    others. Columns are named ``names`` (default ``q0``, ``q1``, ...).
    """
    keys, probs = list(keys), [float(p) for p in probs]
    names = list(names or [f"q{i}" for i in range(len(probs))])
    col = F.col(value) if isinstance(value, str) else value
    # As one struct, keys that are NULL are equal to each other.
    group = F.struct(*keys) if keys else F.lit(0)
    v = df.select(group.alias("__g"), col.cast("double").alias("__v")).filter(F.col("__v").isNotNull() & ~F.isnan("__v"))

    margins = [max(0.0, p - 3 / accuracy) for p in probs] + [min(1.0, p + 3 / accuracy) for p in probs]
    sketch = v.groupBy("__g").agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
                                  F.percentile_approx("__v", margins, accuracy).alias("__a"))
    whole = F.array(F.struct(F.col("__min").alias("lo"), F.col("__max").alias("hi")))
    parts = F.array(*[F.struct(F.col("__a")[i].alias("lo"), F.col("__a")[len(probs) + i].alias("hi")) for i in range(len(probs))])
    brackets = sketch.select("__g", "__n", F.when(F.col("__n") <= accuracy, whole).otherwise(F.array_sort(parts)).alias("__b"))
    # Stored first, so that Spark knows their size and need not shuffle the values to meet them.
    brackets = materialize(df.sparkSession, brackets, "quantile_brackets")
    if keys:
        met = v.join(brackets, "__g")
    else:
        one = brackets.first()
        n, bounds = (one["__n"], one["__b"]) if one else (0, [])
        met = v.withColumns({"__n": F.lit(n), "__b": F.array(*[F.struct(F.lit(b["lo"]).alias("lo"), F.lit(b["hi"]).alias("hi")) for b in bounds or [{"lo": 0.0, "hi": 0.0}]])})

    begun = F.filter("__b", lambda b: b["lo"] <= F.col("__v"))
    outside = ~F.exists(begun, lambda b: F.col("__v") <= b["hi"])
    placed = met.select("__g", "__n", F.size(begun).alias("__k"), outside.alias("__out"), "__v")
    counts = placed.groupBy("__g", "__n", "__k", "__out", F.when(~F.col("__out"), F.col("__v")).alias("__x")).count()
    upto = F.sum("count").over(Window.partitionBy("__g").orderBy("__k", "__out", "__x"))
    ranked = counts.withColumn("__upto", upto)

    def at(rank: Column) -> Column:
        """The row whose running count first passes the 0-based rank."""
        return F.min(F.when(F.col("__upto") > rank, F.struct("__upto", "__out", "__x")))

    places = [F.lit(p) * (F.col("__n") - 1) for p in probs]
    picked = (ranked.groupBy("__g") if keys else ranked.groupBy()).agg(
        F.max("__n").alias("__n"), *[a for i, p in enumerate(places) for a in (at(F.floor(p)).alias(f"__lo{i}"), at(F.ceil(p)).alias(f"__hi{i}"))])
    out = []
    for i, (name, p) in enumerate(zip(names, places, strict=True)):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        q = lo["__x"] + (p - F.floor(p)) * (hi["__x"] - lo["__x"])
        out.append(F.when(lo["__out"] | hi["__out"], F.raise_error(F.lit("quantile bracket missed its order statistic"))).otherwise(q).alias(name))
    return picked.select(*[F.col("__g")[k].alias(k) for k in keys], *out)
