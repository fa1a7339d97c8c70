"""Pivot tables in long form with subtotals at every level, for any of the aggregates a dashboard offers.

A table cell is one combination of the row and column fields. Totals apply the aggregate again to finished
cells: first each row across its columns, then each column (the row totals too) down its rows. Only the cells
are computed from the data; they are stored, and all totals come from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.operators.joins import null_safe_join
from metroflux.operators.stats import group_quantiles, scalar_stat
from metroflux.sources.sinks import materialize


def _basic(value: str, order: Column) -> dict[str, Column]:
    """The aggregates that a set of values has by itself; ``first`` and ``last`` follow ``order``."""
    v = F.col(value)
    return {
        "count": F.count(v), "count_unique": F.count_distinct(v), "sum": F.sum(v), "average": F.avg(v), "minimum": F.min(v), "maximum": F.max(v),
        "variance": F.coalesce(F.var_samp(v), F.lit(0.0)), "deviation": F.coalesce(F.stddev_samp(v), F.lit(0.0)),
        "first": F.min_by(v, order), "last": F.max_by(v, order),
    }


#: Aggregates that divide a cell by the sum over all cells, its row or its column: what is divided.
FRACTIONS = {f"{part}_of_{whole}": (part, whole) for part in ("sum", "count") for whole in ("total", "row", "column")}
AGGREGATES = ("count", "count_unique", "list_unique", "sum", "average", "median", "variance", "deviation", "minimum", "maximum",
              "first", "last", *FRACTIONS)


def pivot_levels(df: DataFrame, rows: Sequence[str], columns: Sequence[str], value: str, aggregates: Sequence[str],
                 order_by: str | None = None) -> DataFrame:
    """(``aggregate``, ``row_level``, ``col_level``, rows, columns, ``value``): cells and totals of every aggregate.

    The levels count the row and column fields in force; fields that a total spans are NULL. NULL values are
    skipped, and a cell without a value is absent. ``list_unique`` fills ``items`` instead of ``value``, and
    ``first`` and ``last`` need ``order_by``.
    """
    rows, columns = list(rows), list(columns)
    keys, wanted = rows + columns, set(aggregates)
    if unknown := wanted - set(AGGREGATES):
        raise ValueError(f"unknown aggregates: {sorted(unknown)}")
    if wanted & {"first", "last"} and order_by is None:
        raise ValueError("first and last need order_by")
    data = df.select(*keys, F.col(value).cast("double").alias("v"), F.struct(*([order_by] if order_by else []), value).alias("o")).filter("v IS NOT NULL")
    cells = data.groupBy(*keys).agg(*[e.alias(f"_{n}") for n, e in _basic("v", F.col("o")).items() if n in wanted or n in ("sum", "count")],
                                    F.array_sort(F.collect_set("v") if "list_unique" in wanted else F.array().cast("array<double>")).alias("items"))
    if "median" in wanted:
        cells = null_safe_join(cells, group_quantiles(data, keys, "v", [0.5], ["_median"]), keys)
    cells = materialize(df.sparkSession, cells, "pivot_cells")
    for name in wanted & FRACTIONS.keys():
        part, whole = FRACTIONS[name]
        over = rows if whole == "row" else columns
        total = scalar_stat(cells, F.sum(f"_{part}")) if whole == "total" else F.sum(f"_{part}").over(Window.partitionBy(*over))
        cells = cells.withColumn(f"_{name}", F.try_divide(F.col(f"_{part}").cast("double"), total))
    nothing = F.lit(None)
    each = F.array(*[F.struct(F.lit(a).alias("aggregate"), (nothing if a == "list_unique" else F.col(f"_{a}")).cast("double").alias("value"),
                              (F.col("items") if a == "list_unique" else nothing).cast("array<double>").alias("items")) for a in aggregates])
    cells = materialize(df.sparkSession, cells.select(*keys, F.lit(len(rows)).alias("row_level"), F.lit(len(columns)).alias("col_level"), F.inline(each)), "pivot_cells")

    def totals(table: DataFrame, kept: list[str], level: str, number: int) -> DataFrame:
        """The aggregates applied to ``table``'s values per ``kept`` fields."""
        group = ["aggregate", "row_level" if level == "col_level" else "col_level", *kept]
        again = _basic("value", F.struct(*keys)) | {"median": F.percentile("value", F.lit(0.5))}
        found = table.groupBy(*group).agg(*[e.cast("double").alias(f"_{n}") for n, e in again.items()], F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        by_name = F.coalesce(*[F.when(F.col("aggregate") == a, F.col(f"_{FRACTIONS[a][0] if a in FRACTIONS else a}")) for a in aggregates if a != "list_unique"], nothing.cast("double"))
        return found.select(*[(F.col(k) if k in kept else nothing.cast(cells.schema[k].dataType)).alias(k) for k in keys],
                            *[(F.lit(number) if c == level else F.col(c)).alias(c) for c in ("row_level", "col_level")], "aggregate", by_name.alias("value"),
                            F.when(F.col("aggregate") == "list_unique", F.col("items")).alias("items"))

    across = reduce(DataFrame.unionByName, [cells, *[totals(cells, rows + columns[:n], "col_level", n) for n in range(len(columns))]])
    down = reduce(DataFrame.unionByName, [across, *[totals(across, rows[:n] + columns, "row_level", n) for n in range(len(rows))]])
    return down.select("aggregate", "row_level", "col_level", *keys, "value", *(["items"] if "list_unique" in wanted else []))
