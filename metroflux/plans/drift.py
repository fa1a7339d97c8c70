"""How far trips have moved away from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.time import minutes_between
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

NUMBERS = ("trip_distance", "fare_amount", "tip_amount", "total_amount", "duration_min")
CATEGORIES = ("passenger_count", "RatecodeID", "payment_type", "PULocationID", "DOLocationID", "pickup_hour")


def distribution_drift(counts: DataFrame, baseline: str) -> DataFrame:
    """(``source``, ``month``, ``column_name``, ``trips``, ``drift``) from the number ``n`` of trips per value.

    ``drift`` is the greatest difference of the cumulative shares for ``NUMBERS``, and half the summed difference of
    the shares for all other columns, where NULL is a value of its own. It is NULL without trips in the ``baseline`` month.
    """
    first = F.col("month") == F.lit(baseline).cast("date")
    # Each month meets the baseline's values too; both are far fewer than the trips.
    before = counts.filter(first).select("source", "column_name", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("base"))
    months = counts.select("source", "month").distinct()
    both = counts.withColumn("base", F.lit(0).cast("long")).unionByName(before.join(months, "source"))
    both = both.groupBy("source", "month", "column_name", "value").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    group = Window.partitionBy("source", "month", "column_name")
    known, upto = F.col("value").isNotNull(), group.orderBy("value")
    numeric = F.col("column_name").isin(*NUMBERS)
    seen = both.select("source", "month", "column_name", "n", "base", *[F.sum(F.when(known, F.col(c)).otherwise(0)).over(upto).alias(f"{c}_upto") for c in ("n", "base")])
    sizes = seen.groupBy("source", "month", "column_name").agg(F.sum("n").alias("trips"), F.sum("base").alias("base_trips"))
    gap = [F.abs(F.try_divide(F.col(f"n{s}"), F.col("trips")) - F.try_divide(F.col(f"base{s}"), F.col("base_trips"))) for s in ("", "_upto")]
    return (seen.join(sizes, ["source", "month", "column_name"]).groupBy("source", "month", "column_name", "trips")
            .agg(F.when(numeric, F.max(gap[1])).otherwise(F.sum(gap[0]) / 2).alias("drift")))


def trip_drift_by_month(spark: SparkSession, tables_dir: str, baseline: str = "2024-01-01") -> DataFrame:
    """How far each month's taxi trips have drifted from the ``baseline`` month, per taxi colour and column."""
    def values(table: str, source: str, prefix: str) -> DataFrame:
        start, end = F.col(f"{prefix}_pickup_datetime"), F.col(f"{prefix}_dropoff_datetime")
        made = {"duration_min": minutes_between(start, end), "pickup_hour": F.hour(start)}
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), made.get(c, F.col(c)).cast("double").alias("value")) for c in (*NUMBERS, *CATEGORIES)])
        return read_table(spark, tables_dir, table).select(F.lit(source).alias("source"), F.trunc(F.to_date(start), "month").alias("month"), F.inline(pairs))

    pairs = values("yellow_trips", "yellow", "tpep").union(values("green_trips", "green", "lpep"))
    counts = pairs.groupBy("source", "month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return distribution_drift(materialize(spark, counts, "value_counts"), baseline)


_PAIRS = ", ".join(f"{{'column_name': '{c}', 'value': {c}::DOUBLE}}" for c in (*NUMBERS, *CATEGORIES))
_TRIPS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, date_trunc('month', {p}_pickup_datetime)::DATE AS month, date_diff('microsecond', {p}_pickup_datetime, {p}_dropoff_datetime) / 6e7 AS duration_min, "
    f"hour({p}_pickup_datetime) AS pickup_hour, {', '.join(c for c in (*NUMBERS[:4], *CATEGORIES[:5]))} FROM {source}_trips" for source, p in (("yellow", "tpep"), ("green", "lpep")))
TRIP_DRIFT_BY_MONTH_SQL = f"""
WITH t AS ({_TRIPS}), v AS (SELECT source, month, unnest([{_PAIRS}], recursive := true) FROM t),
c AS (SELECT source, month, column_name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY source, month, column_name) AS trips FROM v GROUP BY source, month, column_name, value),
g AS (SELECT DISTINCT m.source, m.month, m.column_name, m.trips, x.value FROM c m JOIN c x USING (source, column_name) WHERE x.month IN (m.month, DATE '2024-01-01')),
s AS (SELECT g.*, coalesce(a.n, 0) / g.trips AS now, coalesce(b.n, 0) / (SELECT max(trips) FROM c WHERE c.source = g.source AND month = DATE '2024-01-01') AS base
      FROM g LEFT JOIN c a ON a.source = g.source AND a.month = g.month AND a.column_name = g.column_name AND a.value IS NOT DISTINCT FROM g.value
      LEFT JOIN c b ON b.source = g.source AND b.month = DATE '2024-01-01' AND b.column_name = g.column_name AND b.value IS NOT DISTINCT FROM g.value),
r AS (SELECT *, abs(sum(now - base) OVER (PARTITION BY source, month, column_name ORDER BY value)) AS apart FROM s)
SELECT source, month, column_name, trips::BIGINT AS trips,
  round(CASE WHEN column_name IN {NUMBERS} THEN max(apart) ELSE sum(abs(now - base)) / 2 END, 10) AS drift
FROM r GROUP BY source, month, column_name, trips
"""
