"""Reading the transit tables that a job works on.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``. Jobs read only
the columns they use; Spark prunes the rest at the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSIT_TABLES = (
    "hail_trips", "yellow_trips", "green_trips", "taxi_zones", "zone_shapes", "countries",
    "bus_metrics", "bus_stops", "bus_lanes", "subway_trips", "subway_stops", "stations",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, nan_as_null: bool = False) -> DataFrame:
    """Scan one table.

    ``nan_as_null`` turns floating-point NaN into NULL for feeds that write NaN for missing values.
    It is off by default because a rewritten column no longer takes part in Parquet filter pushdown.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return nan_to_null(df) if nan_as_null else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column (a projection; no extra pass)."""
    fixes = {
        f.name: F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df
