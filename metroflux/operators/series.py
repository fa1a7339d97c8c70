"""Result transforms over long-form tables: rolling and cumulative windows, differences, ranks,
comparisons, contributions, resampling, pivots, box plots and histograms.

Every window is partitioned by the series key and ordered by an explicit column, so row order
never comes from the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.operators.stats import attach_group_stat, exact_percentile, group_quantiles
from metroflux.sources.sinks import materialize


def _over_deviation(frame, value: Column, *columns: Column) -> Column:
    """``value`` where every column varies in the frame, else NULL."""
    varies = [F.min(c).over(frame) < F.max(c).over(frame) for c in columns]
    return F.when(varies[0] & varies[-1], value)


def _sample_skewness(c: Column, frame) -> Column:
    n = F.count(c).over(frame)
    return _over_deviation(frame, F.when(n > 2, F.skewness(c).over(frame) * F.sqrt(n * (n - 1)) / (n - 2)), c)


def _sample_kurtosis(c: Column, frame) -> Column:
    n = F.count(c).over(frame)
    return _over_deviation(frame, F.when(n > 3, ((n + 1) * F.kurtosis(c).over(frame) + 6) * (n - 1) / ((n - 2) * (n - 3))), c)


def _correlation(a: Column, b: Column, frame) -> Column:
    # Spark's own function stops the job where a column does not vary.
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    value = F.try_divide(F.covar_samp(a, b).over(frame), F.stddev_samp(a).over(frame) * F.stddev_samp(b).over(frame))
    return _over_deviation(frame, value, a, b)


#: Statistics of a column in a frame. ``quantile`` also takes a share (linear), ``corr`` and ``cov`` another column.
#: Skewness, kurtosis and covariance are estimates for a sample.
ROLLING_FUNCTIONS = {
    "sum": lambda c, f: F.sum(c).over(f), "mean": lambda c, f: F.avg(c).over(f), "min": lambda c, f: F.min(c).over(f),
    "max": lambda c, f: F.max(c).over(f), "count": lambda c, f: F.count(c).over(f), "std": lambda c, f: F.stddev_samp(c).over(f),
    "var": lambda c, f: F.var_samp(c).over(f), "median": lambda c, f: F.percentile(c, F.lit(0.5)).over(f),
    "skew": _sample_skewness, "kurt": _sample_kurtosis,
    "quantile": lambda c, f, share: F.percentile(c, F.lit(float(share))).over(f),
    "corr": lambda c, f, other: _correlation(c, F.col(other), f),
    "cov": lambda c, f, other: F.covar_samp(c, F.col(other)).over(f),
}


def _window(partition_by: Sequence[str], order_by: Sequence[str]):
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def row_positions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], out: str) -> DataFrame:
    """Add the 0-based position of every row in its series, without gathering a series in one task.

    Rows are dealt to ranges of series and order, numbered inside each range and moved on by the rows that the
    series has in earlier ranges. The result is a stored table.
    """
    ranged = df.repartitionByRange(*partition_by, *order_by).withColumn("__range", F.spark_partition_id())
    local = F.row_number().over(_window(["__range", *partition_by], order_by)) - 1
    stored = materialize(df.sparkSession, ranged.withColumns({out: local.cast("long"), "__series": F.struct(F.lit(0), *partition_by)}), "series_rows")
    earlier = Window.partitionBy("__series").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("__series", "__range").count().select("__series", "__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    moved = stored.join(materialize(df.sparkSession, sizes, "series_ranges"), ["__series", "__range"])
    return moved.withColumn(out, F.col(out) + F.col("__before")).select(*df.columns, out)


def rolling_frame(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], before: int, after: int,
                  statistics: Mapping[str, tuple], min_periods: int | None = None, block_rows: int = 1_000_000) -> DataFrame:
    """Statistics ``{out: (function, column[, option])}`` over each row, the ``before`` rows ahead of it and the ``after`` behind.

    NULL until at least ``min_periods`` (default: the whole frame) non-NULL values of the column are in the frame.
    A series is cut into blocks that also carry the rows their neighbours' frames reach into, so a long one
    is spread over many tasks.
    """
    least = before + 1 + after if min_periods is None else min_periods
    size, at = max(block_rows, before + after + 1), F.col("__at")
    rows = row_positions(df, partition_by, order_by, "__at")
    reached = F.sequence(F.floor(F.greatest(at - after, F.lit(0)) / size), F.floor((at + before) / size))
    rows = rows.withColumn("__block", F.explode(reached))
    frame = _window([*partition_by, "__block"], ["__at"]).rowsBetween(-before, after)
    found = {}
    for out, (how, column, *option) in statistics.items():
        c = F.col(column)
        found[out] = F.when(F.count(c).over(frame) >= least, ROLLING_FUNCTIONS[how](c, frame, *option).cast("double"))
    return rows.withColumns(found).filter(F.floor(at / size) == F.col("__block")).drop("__at", "__block")


def rolling(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], column: str, window: int,
            how: str = "sum", min_periods: int | None = None, out: str | None = None) -> DataFrame:
    """One rolling statistic over the current row and the ``window - 1`` rows before it (see ``rolling_frame``)."""
    return rolling_frame(df, partition_by, order_by, window - 1, 0, {out or f"{column}_{how}": (how, column)}, min_periods)


def cumulative(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], column: str,
               how: str = "sum", out: str | None = None) -> DataFrame:
    """Running sum, product, min or max from the first row, NULL counted as 0."""
    frame = _window(partition_by, order_by).rowsBetween(Window.unboundedPreceding, 0)
    x = F.coalesce(F.col(column), F.lit(0))
    fn = {"sum": F.sum, "min": F.min, "max": F.max, "prod": F.product}[how]
    return df.withColumn(out or f"cum_{how}", fn(x).over(frame))


def diff(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], column: str, periods: int = 1,
         out: str | None = None) -> DataFrame:
    """Value minus the value ``periods`` rows earlier (negative periods look ahead); NULL at the edges."""
    w = _window(partition_by, order_by)
    other = F.lag(column, periods).over(w) if periods >= 0 else F.lead(column, -periods).over(w)
    return df.withColumn(out or f"{column}_diff", F.col(column) - other)


def _rows_before(counts: DataFrame, keys: Sequence[str], column: str, weight: str, out: str) -> DataFrame:
    """Add the total ``weight`` of rows with a smaller ``column`` value in the same group.

    With group keys this is a window per group. Without keys the values are range-partitioned
    and each partition's running total is shifted by the totals of the partitions before it, so
    no single task orders every value. The partitions are stored, as both totals must come from the
    same partitioning.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)))
    ranged = counts.repartitionByRange(column).withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn("__local", F.coalesce(F.sum(weight).over(
        Window.partitionBy("__pid").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = materialize(counts.sparkSession, local, "sorted_values")
    sizes = local.groupBy("__pid").agg(F.sum(weight).alias("__size"))
    offsets = sizes.select("__pid", F.coalesce(F.sum("__size").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    joined = local.join(F.broadcast(offsets), "__pid")
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop("__pid", "__local", "__offset")


def rank_pct(df: DataFrame, column: str, group_by: Sequence[str] = (), out: str = "pct_rank") -> DataFrame:
    """Average ascending rank (ties share the mean of their ranks) over the non-NULL count.

    Counts are taken per distinct value first, so ranks are computed over distinct values, not
    over every row.
    """
    keys = list(group_by)
    counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("__ties"))
    before = _rows_before(counts, keys, column, "__ties", "__before")
    totals = counts.groupBy(*keys).agg(F.sum("__ties").alias("__n"))
    ranked = before.join(totals, keys, "inner") if keys else before.withColumn("__n", totals.select("__n").scalar())
    ranks = ranked.select(*keys, column, ((F.col("__before") + (F.col("__ties") + 1) / 2.0) / F.col("__n")).alias(out))
    return df.join(ranks, on=[*keys, column], how="left")


def compare(df: DataFrame, source: str, other: str, how: str, precision: int = 4) -> DataFrame:
    """``difference`` s - c, ``percentage`` (s - c) / c or ``ratio`` s / c, named ``how__s__c``.

    Percentage and ratio are rounded half-even; division by zero gives NULL.
    """
    s, c = F.col(source), F.col(other)
    expr = {"difference": s - c,
            "percentage": F.bround(F.try_divide(s - c, c), precision),
            "ratio": F.bround(F.try_divide(s, c), precision)}[how]
    return df.withColumn(f"{how}__{source}__{other}", expr)


def contribution(df: DataFrame, column: str, within: Sequence[str], out: str) -> DataFrame:
    """Share of ``column`` in the total of its ``within`` group (NULL counted as 0 in the total)."""
    total = F.sum(F.coalesce(F.col(column), F.lit(0))).over(Window.partitionBy(*within))
    return df.withColumn(out, F.try_divide(F.col(column).cast("double"), total))


def resample_daily(df: DataFrame, partition_by: Sequence[str], day_col: str, value_col: str) -> DataFrame:
    """Put each series on a daily grid from its first to its last day.

    Adds NULL rows for missing days, ``<value>_ffill`` (last observed value), ``<value>_bfill``
    (next observed value) and ``<value>_linear`` (linear interpolation in days between the
    neighbouring observed days).
    """
    keys = list(partition_by)
    span = df.groupBy(*keys).agg(F.min(day_col).alias("__a"), F.max(day_col).alias("__b"))
    grid = span.select(*keys, F.explode(F.sequence("__a", "__b")).alias(day_col))
    filled = grid.join(df.select(*keys, day_col, value_col), on=[*keys, day_col], how="left")
    past = Window.partitionBy(*keys).orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy(*keys).orderBy(day_col).rowsBetween(0, Window.unboundedFollowing)
    observed_day = F.when(F.col(value_col).isNotNull(), F.col(day_col))
    filled = filled.withColumns({
        "__pv": F.last(value_col, ignorenulls=True).over(past),
        "__pd": F.last(observed_day, ignorenulls=True).over(past),
        "__nv": F.first(value_col, ignorenulls=True).over(future),
        "__nd": F.first(observed_day, ignorenulls=True).over(future),
    })
    span_days = F.datediff("__nd", "__pd")
    linear = F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("double")).otherwise(
        F.col("__pv") + (F.col("__nv") - F.col("__pv")) * F.try_divide(F.datediff(day_col, "__pd").cast("double"),
                                                                        span_days.cast("double")))
    return filled.withColumns({f"{value_col}_ffill": F.col("__pv"), f"{value_col}_bfill": F.col("__nv"),
                               f"{value_col}_linear": linear}) \
                 .drop("__pv", "__pd", "__nv", "__nd")


def pivot_with_totals(df: DataFrame, rows: str, columns: str, value: str, total_label: str = "Total") -> DataFrame:
    """Cell sums per (rows, columns) plus row, column and grand totals, all computed from the cells."""
    cells = df.groupBy(rows, columns).agg(F.sum(value).alias("__v"))
    cube = cells.cube(rows, columns).agg(F.sum("__v").alias(value), F.grouping(rows).alias("__gr"),
                                         F.grouping(columns).alias("__gc"))
    return cube.select(F.when(F.col("__gr") == 1, F.lit(total_label)).otherwise(F.col(rows)).alias(rows),
                       F.when(F.col("__gc") == 1, F.lit(total_label)).otherwise(F.col(columns)).alias(columns),
                       value)


def boxplot_midpoint(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot summary per group with midpoint quartiles and Tukey whiskers.

    A midpoint quantile is the mean of the two order statistics around the quantile position. With
    L the linear quantile, those are the largest value <= L and the smallest value >= L, which a
    second aggregate finds after the linear quantiles are joined back.
    """
    v = df.select(group, F.col(value).alias("v")).filter(F.col("v").isNotNull())
    lin = v.groupBy(group).agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"))
    lin = lin.join(group_quantiles(v, [group], "v", [0.25, 0.5, 0.75], ["__l0", "__l1", "__l2"]), group, "left")
    j = attach_group_stat(v, lin, [group])
    aggs = []
    for i in range(3):
        lo = F.max(F.when(F.col("v") <= F.col(f"__l{i}"), F.col("v")))
        hi = F.min(F.when(F.col("v") >= F.col(f"__l{i}"), F.col("v")))
        aggs.append(((lo + hi) / 2.0).alias(f"__m{i}"))
    mids = j.groupBy(group, "count", "mean").agg(*aggs)
    mids = mids.select(group, "count", "mean", F.col("__m1").alias("median"), F.col("__m0").alias("q1"),
                       F.col("__m2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = mids.withColumns({"__lo": F.col("q1") - 1.5 * iqr, "__hi": F.col("q3") + 1.5 * iqr})
    j2 = attach_group_stat(v, fences, [group])
    inside = (F.col("v") >= F.col("__lo")) & (F.col("v") <= F.col("__hi"))
    out = j2.groupBy(group, "count", "mean", "median", "q1", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.array_sort(F.collect_list(F.when(~inside, F.col("v")))).alias("outliers"))
    return out


def histogram(df: DataFrame, column: str, group_by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins shared by every group (edges from the global min and max).

    Bins are left-closed and the last one is also right-closed. Labels are ``'a - b'`` with both
    edges truncated to integers. Every (group, bin) appears, empty bins with 0. A NULL value fails
    the job.
    """
    keys = list(group_by)
    x = F.col(column).cast("double")
    checked = df.select(*keys, F.when(x.isNull(), F.raise_error(F.lit(f"NULL value in {column}"))).otherwise(x).alias("__x"))
    bounds = checked.agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    lo = bounds.select("__lo").scalar()
    hi = bounds.select("__hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.least(F.coalesce(F.floor(F.try_divide(F.col("__x") - lo, width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = checked.groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    series = checked.select(*keys).distinct() if keys else df.sparkSession.range(1).select()
    grid = series.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    label = F.concat((lo + F.col("bin") * width).cast("long").cast("string"), F.lit(" - "),
                     (lo + (F.col("bin") + 1) * width).cast("long").cast("string"))
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    return out.select(*keys, "bin", label.alias("label"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def aggregate(df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, tuple]) -> DataFrame:
    """Named aggregates: ``{out: (operator, column[, option])}``.

    Operators: mean/average, median, min, max, sum, count, count_nonzero, std and var (population),
    percentile (option = 0-100, linear), prod, argmin/argmax (option = column returned; ties go to
    the smallest returned value). Medians and percentiles use the bounded-memory exact method, so a
    group holding most of the rows is not sorted inside one task.
    """
    exprs, quantiles = [], {}
    for out, spec in aggregates.items():
        op, col = spec[0], spec[1]
        x = F.col(col)
        if op in ("median", "percentile"):
            p = 0.5 if op == "median" else float(spec[2]) / 100.0
            quantiles.setdefault(col, []).append((out, p))
            continue
        if op in ("mean", "average"):
            e = F.avg(x)
        elif op in ("min", "max", "sum", "count"):
            e = getattr(F, op)(x)
        elif op == "count_nonzero":
            e = F.count_if(x != 0)
        elif op == "std":
            e = F.stddev_pop(x)
        elif op == "var":
            e = F.var_pop(x)
        elif op == "prod":
            e = F.product(x)
        elif op in ("argmin", "argmax"):
            ret = F.col(spec[2])
            # Smallest (value, returned) pair for argmin, (-value, returned) for argmax.
            key = F.struct(x if op == "argmin" else -x, ret)
            e = F.min_by(ret, F.when(x.isNotNull(), key))
        else:
            raise ValueError(f"unknown aggregate {op!r}")
        exprs.append(e.alias(out))
    keys = list(group_by)
    out_df = df.groupBy(*keys).agg(*exprs) if exprs else df.select(*keys).distinct()
    for col, wanted in quantiles.items():
        q = group_quantiles(df, keys, col, [p for _, p in wanted], [name for name, _ in wanted])
        if keys:
            out_df = out_df.join(q, keys, "left")
        else:
            out_df = out_df.withColumns({name: q.select(name).scalar() for name, _ in wanted})
    return out_df.select(*keys, *aggregates.keys())


def sort_nulls_last(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Multi-key sort with NULL last in both directions."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, flags)])


def select_rename(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = (),
                  rename: Mapping[str, str] | None = None) -> DataFrame:
    """Choose, exclude and rename columns."""
    out = df.select(*columns) if columns else df
    out = out.drop(*[c for c in exclude if c in out.columns])
    return out.withColumnsRenamed(dict(rename or {}))


def flatten_names(levels: Sequence[Sequence[str]]) -> list[str]:
    """Flat names for multi-level headers: levels joined with ', ', commas inside a level escaped."""
    return [", ".join(str(x).replace(",", "\\,") for x in level) for level in levels]


def pivot(df: DataFrame, index: Sequence[str], columns: str, aggregates: Mapping[str, Column],
          values: Sequence | None = None, metric_fill_value=None, null_label: str = "<NULL>",
          margins: bool = False, margin_label: str = "All") -> DataFrame:
    """Multi-metric pivot: one row per index, one column per (metric, column value).

    NULL column values become ``null_label``; empty cells take ``metric_fill_value``; with
    ``margins`` each metric also gets a column over all column values. Output names are
    ``metric, value``. Listing ``values`` avoids the extra pass that finds them.
    """
    keyed = df.withColumn("__col", F.coalesce(F.col(columns).cast("string"), F.lit(null_label)))
    grouped = keyed.groupBy(*index).pivot("__col", list(values) if values is not None else None)
    aggs = [expr.alias(name) for name, expr in aggregates.items()]
    out = grouped.agg(*aggs)
    if len(aggs) == 1:
        name = next(iter(aggregates))
        out = out.toDF(*index, *[f"{name}, {c}" for c in out.columns[len(index):]])
    else:
        # Spark names a cell column "value_metric", with the metrics in order for each value.
        names = list(aggregates)
        cells = [(names[i % len(names)], c) for i, c in enumerate(out.columns[len(index):])]
        out = out.toDF(*index, *[f"{name}, {c.removesuffix(f'_{name}')}" for name, c in cells])
    if margins:
        totals = df.groupBy(*index).agg(*[expr.alias(f"{name}, {margin_label}") for name, expr in aggregates.items()])
        out = out.join(totals, list(index), "left")
    if metric_fill_value is not None:
        out = out.fillna(metric_fill_value)
    return out


def resample_aggregate(df: DataFrame, keys: Sequence[str], ts_col: str, grain: str, value_col: str,
                       how: str = "sum") -> DataFrame:
    """Values summed, averaged or medianed per time-grain bucket of each series (downsampling)."""
    from metroflux.functions.time import floor_to_grain
    bucketed = df.withColumn("__bucket", floor_to_grain(ts_col, grain))
    if how == "median":
        q = group_quantiles(bucketed, [*keys, "__bucket"], value_col, [0.5], [value_col])
        return q.withColumnRenamed("__bucket", ts_col)
    fn = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count}[how]
    return bucketed.groupBy(*keys, F.col("__bucket").alias(ts_col)).agg(fn(value_col).alias(value_col))
