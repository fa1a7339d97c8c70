"""Writing results: Parquet and CSV folders, and write-then-read to cut long plans."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflux.session import output_path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                  compression: str = "snappy") -> str:
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> str:
    """CSV with a header. Array, map and struct columns are written as JSON text."""
    out = df.withColumns({f.name: F.to_json(F.col(f.name)) for f in df.schema.fields
                          if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))})
    if single_file:
        # One output file is a format requirement here, not a performance choice.
        out = out.coalesce(1)
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return a fresh scan of it.

    Used where a job's output is a stored table, and to cut a long chain of statistics into
    separately planned stages (the written table is the checkpoint; it survives lost executors).
    """
    target = path or output_path(spark, name)
    write_parquet(df, target, partition_by=partition_by)
    return spark.read.parquet(target)


def spread(df: DataFrame, few: int = 10_000, many: int = 250_000) -> DataFrame:
    """Deal the rows out evenly, so that every core has a share in the steps that follow.

    A well compressed file holds millions of rows in one block, which a single task reads. Steps that
    keep their rows where they are would all run in that task. Partitions get between ``few`` and
    ``many`` rows, and their number is a multiple of the cores unless there are too few rows for that.
    """
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(math.ceil(rows / few), cores * math.ceil(rows / (cores * many)))))
