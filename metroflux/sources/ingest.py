"""Loading of daily batches, each date wholly or not at all.

A load writes the rows of its dates to a folder of its own and then adds one small file to the store's log:
which dates it holds, and in which version. Readers take each date from the load that the log names last for its
highest version, so rows of a load that stopped on the way never show, and running it again is safe.

    <store>/<table>/load=<load>/date=<date>/...     rows
    <store>/log/...                                 (date, version, load, complete)
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflux.sources.sinks import materialize

LOG_SCHEMA = "date string, version int, load string, complete boolean"


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str], date_col: str = "date") -> DataFrame:
    """Read a date-partitioned table back in the given column order, with the date as text."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) if c == date_col else F.col(c) for c in columns])


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """(``date``, ``version``, ``load``, ``complete``): the load that counts for every stored date."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy("date").agg(F.max(F.struct("version", "load", "complete")).alias("newest")).select("date", "newest.*")


def store_days(spark: SparkSession, store: str, tables: dict[str, DataFrame], version: int = 1, complete_by: str | None = None) -> None:
    """Store the dates of ``tables`` that the store lacks or has in a lower version; the tables share their dates.

    Each table has a text column ``date``; NULL is a date like any other. With ``complete_by``, a date counts as
    stored only once that table has rows of it; until then a later load of the date replaces it.
    """
    dates = [t.groupBy("date").agg(F.lit(complete_by in (None, name)).alias("complete")) for name, t in tables.items()]
    found = reduce(DataFrame.union, dates).groupBy("date").agg(F.max("complete").alias("complete"))
    stored = stored_days(spark, store).select(F.col("date").alias("stored"), "version", F.col("complete").alias("closed"))
    wanted = F.col("version").isNull() | (F.col("version") < version) | ((F.col("version") == version) & ~F.col("closed"))
    found = found.join(stored, found["date"].eqNullSafe(stored["stored"]), "left").filter(wanted)
    days = materialize(spark, found.select("date", F.lit(version).alias("version"), "complete"), "days_to_store")
    if days.isEmpty():
        return
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        rows = table.join(days.select(F.col("date").alias("wanted")), table["date"].eqNullSafe(F.col("wanted")), "left_semi")
        # Rebalanced by date: rows of a date meet in few files, and adaptive execution spreads a very large date over tasks.
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{store}/{name}/load={load}")
    log_days(days.select("date", "version", F.lit(load).alias("load"), "complete"), store)


def log_days(days: DataFrame, store: str) -> None:
    """Make a load's dates count. One file holds a row per date, so they appear together or not at all."""
    days.coalesce(1).write.mode("append").parquet(f"{store}/log")


def read_days(spark: SparkSession, store: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of a stored table, each date from the load that counts."""
    days = stored_days(spark, store)
    if days.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(f"{store}/{table}")
    days = days.select(F.col("date").alias("day"), F.col("load").alias("counts"))
    return rows.join(days, (rows["load"] == days["counts"]) & rows["date"].eqNullSafe(days["day"]), "left_semi").select(*schema.names)
