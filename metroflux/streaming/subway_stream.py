"""Streaming ingest of subway stop files: a date-partitioned table of all rows, and a table of current records.

Spark's file sink stores each micro-batch and records it in the table's own log. A micro-batch that is
replayed after a stop, even one in the middle of its commit, counts once, and files of one date may
arrive in any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflux.sources import ingest
from metroflux.sources.sinks import materialize


def stream_daily_files(spark: SparkSession, source_dir: str, schema: T.StructType, store_path: str,
                       checkpoint_path: str, date_col: str | None = "date", max_files_per_trigger: int | None = None,
                       file_format: str = "parquet") -> None:
    """Process every file available in ``source_dir`` now (``availableNow``) and stop."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.load(source_dir).writeStream.format("parquet").partitionBy(*[date_col] if date_col else [])
             .option("path", store_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream stopped with an error: {failure}")


def stream_subway_stop_files(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_path: str,
                             schema: T.StructType, columns: list[str]) -> DataFrame:
    """Run the stop-file stream to completion and return the stored stop rows."""
    stream_daily_files(spark, landing_dir, schema, store_path, checkpoint_path)
    return ingest.read_partitioned(spark, store_path, columns)


#: What decides which observation of a train at a stop is current, most important first.
NEWEST_BY = ("last_observed", "arrival_time", "departure_time", "marked_past", "date", "track")


def newest_observations(stops: DataFrame) -> DataFrame:
    """The newest row of each train and stop, whole; NULL ranks below every value.

    Taking the greatest row gives the same result in any order, for any split into batches and for
    rows that arrive twice. It is combined within each partition before the shuffle.
    """
    newest = stops.groupBy("trip_uid", "stop_id").agg(F.max(F.struct(*NEWEST_BY)).alias("newest"))
    return newest.select("trip_uid", "stop_id", "newest.*").select(*stops.columns)


def store_current_stop_times(spark: SparkSession, source_dir: str, schema: T.StructType, store_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the files that are new in ``source_dir``, then store and return the current records.

    ``store_path`` keeps all observations, the stream's checkpoint beside them, and a new table of
    current records per run, so corrections count however late they come. A stopped run is simply
    started again.
    """
    seen = f"{store_path}/observations"
    stream_daily_files(spark, source_dir, schema, seen, f"{store_path}/checkpoint", None, max_files_per_trigger)
    return materialize(spark, newest_observations(spark.read.schema(schema).parquet(seen)), "current_stop_times")
