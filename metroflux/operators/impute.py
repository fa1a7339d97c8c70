"""Imputation and repair of trip, bus and subway records.

Every statistic (mode, median, mean, flag) is an aggregate over the rows the caller passes in,
kept lazy and joined back (group statistics) or substituted as a scalar subquery (global
statistics). Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflux.functions.codes import null_safe_flag
from metroflux.functions.time import seconds_between
from metroflux.operators.stats import (attach_group_stat, column_quantiles, group_quantiles, mode_smallest,
                                       quantile_scalar, scalar_stat)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant per column (e.g. rate code 99, payment type 5, colour Red)."""
    return df.fillna(dict(values))


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """NULL ``target`` takes the value of ``source`` in the same row."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def fill_mutual(df: DataFrame, a: str, b: str, drop_both_null: bool = True) -> DataFrame:
    """``a`` and ``b`` fill each other; rows where both are NULL are dropped."""
    out = df.withColumns({a: F.coalesce(F.col(a), F.col(b)), b: F.coalesce(F.col(b), F.col(a))})
    return out.filter(F.col(a).isNotNull()) if drop_both_null else out


def fill_global_mode(df: DataFrame, col: str) -> DataFrame:
    """NULL takes the most frequent value of the column (ties: smallest)."""
    mode = scalar_stat(df, mode_smallest(col))
    return df.withColumn(col, F.coalesce(F.col(col), mode))


def fill_domain_mode(df: DataFrame, col: str, domain: Sequence, default) -> DataFrame:
    """Values outside ``domain`` (or NULL) take the mode of the valid values, else ``default``."""
    valid = F.col(col).isin(*domain)
    mode = scalar_stat(df, mode_smallest(F.when(valid, F.col(col))))
    return df.withColumn(col, F.when(null_safe_flag(valid), F.col(col)).otherwise(F.coalesce(mode, F.lit(default))))


def fill_group_mode_valid(df: DataFrame, col: str, group: str, lo: float, hi: float, default) -> DataFrame:
    """Values outside [lo, hi] or NULL take the mode of the valid values of their group, else ``default``."""
    valid = F.col(col).between(lo, hi)
    stat_col = f"__mode_{col}"
    stats = df.filter(valid).groupBy(group).agg(mode_smallest(col).alias(stat_col))
    out = attach_group_stat(df, stats, [group])
    fixed = F.when(null_safe_flag(valid), F.col(col)).otherwise(F.coalesce(F.col(stat_col), F.lit(default)))
    return out.withColumn(col, fixed.cast(df.schema[col].dataType)).drop(stat_col)


def fill_group_mode(df: DataFrame, col: str, group: str, skip_groups: Sequence = ()) -> DataFrame:
    """NULL takes the most frequent non-NULL value of its group (ties: smallest); no fallback.

    Rows of ``skip_groups`` are never filled (sentinel zones that carry no real label).
    """
    stat_col = f"__mode_{col}"
    stats = df.filter(F.col(col).isNotNull()).groupBy(group).agg(mode_smallest(col).alias(stat_col))
    out = attach_group_stat(df, stats, [group])
    fill = F.col(stat_col)
    if skip_groups:
        fill = F.when(~F.col(group).isin(*skip_groups), fill)
    return out.withColumn(col, F.coalesce(F.col(col), fill)).drop(stat_col)


def fill_group_median(df: DataFrame, cols: Sequence[str], group: Sequence[str]) -> DataFrame:
    """NULL takes the median of its group, else the median over all rows."""
    long = column_quantiles(df, cols, [0.5], ["__m"], keys=list(group))
    stats = long.groupBy(*group).agg(*[F.max(F.when(F.col("column_name") == c, F.col("__m"))).alias(f"__med_{c}")
                                       for c in cols])
    out = attach_group_stat(df, stats, list(group))
    whole = scalar_stat(column_quantiles(df, cols, [0.5], ["__m"]),
                        F.struct(*[F.max(F.when(F.col("column_name") == c, F.col("__m"))).alias(c) for c in cols]))
    overall = {c: whole[c] for c in cols}
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__med_{c}"), overall[c]) for c in cols}) \
              .drop(*[f"__med_{c}" for c in cols])


def fill_group_mean(df: DataFrame, cols: Sequence[str], group: Sequence[str]) -> DataFrame:
    """NULL takes the mean of its group, else the mean over all rows."""
    stats = df.groupBy(*group).agg(*[F.avg(c).alias(f"__avg_{c}") for c in cols])
    overall = {c: scalar_stat(df, F.avg(c)) for c in cols}
    out = attach_group_stat(df, stats, list(group))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__avg_{c}"), overall[c]) for c in cols}) \
              .drop(*[f"__avg_{c}" for c in cols])


def fill_positive_mean(df: DataFrame, col: str, fill_null: bool = True, default: float = 0.0) -> DataFrame:
    """Zero (and optionally NULL) takes the mean of the positive values, or ``default`` if none."""
    mean = scalar_stat(df, F.avg(F.when(F.col(col) > 0, F.col(col))))
    target = (F.col(col) == 0) | F.col(col).isNull() if fill_null else null_safe_flag(F.col(col) == 0)
    return df.withColumn(col, F.when(target, F.coalesce(mean, F.lit(default))).otherwise(F.col(col)))


def fill_route_distance(df: DataFrame, dist: str = "trip_distance", pu: str = "PULocationID",
                        do: str = "DOLocationID") -> DataFrame:
    """Zero distance between different zones takes the median positive distance of that ordered pair.

    Pairs with no positive distance drop those rows; same-zone zeros stay as they are.
    """
    stats = group_quantiles(df.filter(F.col(dist) > 0), [pu, do], dist, [0.5], ["__pair_median"])
    needs = null_safe_flag((F.col(dist) == 0) & (F.col(pu) != F.col(do)))
    out = attach_group_stat(df, stats, [pu, do])
    out = out.filter(~needs | F.col("__pair_median").isNotNull())
    return out.withColumn(dist, F.when(needs, F.col("__pair_median")).otherwise(F.col(dist))).drop("__pair_median")


def fill_timestamp_offset(df: DataFrame, target: str, base: str, lo_s: float = 0.0, hi_s: float = 1800.0) -> DataFrame:
    """NULL ``target`` takes ``base`` plus the median delay (seconds strictly between lo and hi)."""
    delay = seconds_between(base, target)
    median = quantile_scalar(df, F.when((delay > lo_s) & (delay < hi_s), delay), [0.5])["q0"]
    shifted = F.timestamp_add("MICROSECOND", F.round(median * F.lit(1e6)).cast("long"), F.col(base))
    return df.withColumn(target, F.coalesce(F.col(target), shifted))


def repair_surcharge(df: DataFrame, col: str = "congestion_surcharge", pu: str = "PULocationID",
                     do: str = "DOLocationID", value: float = 2.5) -> DataFrame:
    """Every row becomes ``value`` if any row of the same ordered zone pair has it, else 0."""
    stats = df.groupBy(pu, do).agg(F.bool_or(null_safe_flag(F.col(col) == F.lit(value))).alias("__has"))
    out = attach_group_stat(df, stats, [pu, do])
    fixed = F.when(null_safe_flag(F.col("__has")), F.lit(value)).otherwise(F.lit(0.0))
    return out.withColumn(col, fixed.cast("double")).drop("__has")


def repair_airport_fee(df: DataFrame, col: str = "Airport_fee", zone: str = "PULocationID",
                       airports: Sequence[int] = (132, 138), fee: float = 1.75) -> DataFrame:
    """0 and ``fee`` stay; anything else (NULL, negative, other amounts) becomes ``fee`` at an airport, else 0."""
    keep = F.col(col).isin(0.0, fee)
    at_airport = F.col(zone).isin(*airports)
    fixed = (F.when(null_safe_flag(keep), F.col(col))
             .when(null_safe_flag(at_airport), F.lit(fee))
             .otherwise(F.lit(0.0)))
    return df.withColumn(col, fixed)


def repair_negated_fares(df: DataFrame, parts: Sequence[str], total: str = "total_amount",
                         fare: str = "fare_amount") -> DataFrame:
    """Repair refunds recorded with every money part negated.

    For rows with a negative fare: if no part and not the total is NULL, the total is negative and
    the absolute parts add up to the absolute total (to the cent), every money column is made
    positive; otherwise the row is dropped. Other rows pass unchanged.
    """
    money = list(parts) + [total]
    no_null = F.lit(True)
    for c in money:
        no_null = no_null & F.col(c).isNotNull()
    abs_sum = sum((F.abs(F.col(c)) for c in parts), F.lit(0.0))
    matches = no_null & (F.col(total) < 0) & (F.round(abs_sum, 2) == F.round(F.abs(F.col(total)), 2))
    negative = null_safe_flag(F.col(fare) < 0)
    repaired = null_safe_flag(matches)
    out = df.filter(~negative | repaired)
    return out.withColumns({c: F.when(negative & repaired, F.abs(F.col(c))).otherwise(F.col(c)) for c in money})


def repair_negative_pay(df: DataFrame, fare: str = "base_passenger_fare", pay: str = "driver_pay",
                        tips: str = "tips", fee_cols: Sequence[str] = ("tolls", "sales_tax", "bcf",
                                                                       "congestion_surcharge", "airport_fee")) -> DataFrame:
    """A negative base fare becomes the sum of its fees (NULL as 0); then negative pay becomes fare + tips."""
    fees = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in fee_cols), F.lit(0.0))
    out = df.withColumn(fare, F.when(null_safe_flag(F.col(fare) < 0), fees).otherwise(F.col(fare)))
    return out.withColumn(pay, F.when(null_safe_flag(F.col(pay) < 0), F.col(fare) + F.col(tips)).otherwise(F.col(pay)))


def relabel_sentinels(df: DataFrame, key_col: str, label_cols: Sequence[str], labels: Mapping[int, str]) -> DataFrame:
    """Rows whose key is a sentinel id take a fixed label in every listed column."""
    exprs = {}
    for c in label_cols:
        e: Column = F.col(c)
        for key, label in labels.items():
            e = F.when(F.col(key_col) == F.lit(key), F.lit(label)).otherwise(e)
        exprs[c] = e
    return df.withColumns(exprs)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str], null_value: str | None = None) -> DataFrame:
    """Replace listed values; NULL becomes ``null_value`` when given."""
    e: Column = F.col(col)
    for src, dst in mapping.items():
        e = F.when(F.col(col) == F.lit(src), F.lit(dst)).otherwise(e)
    if null_value is not None:
        e = F.coalesce(e, F.lit(null_value))
    return df.withColumn(col, e)
