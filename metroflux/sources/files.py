"""File sources and sinks: CSV scans with a declared schema, CSV to Parquet conversion, loading a
file into a named table, and spreadsheet-safe CSV export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflux.functions.text import escape_formula, escape_formula_text
from metroflux.sources.sinks import write_csv, write_parquet


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None,
             header: bool = True, delimiter: str = ",", encoding: str = "UTF-8",
             null_values: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Read delimited text with a header and a declared schema (empty fields are NULL)."""
    reader = spark.read.option("header", header).option("sep", delimiter).option("encoding", encoding)
    reader = reader.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if null_values:
        df = df.replace(list(null_values), None, subset=[f.name for f in df.schema.fields
                                                         if isinstance(f.dataType, T.StringType)])
    return df.select(*columns) if columns else df


def csv_to_parquet(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str, out_path: str,
                   **csv_options) -> DataFrame:
    """Convert a named set of delimited files to one Parquet table; returns the written rows.

    Paths may hold wildcards; Spark lists them, so they can lie in any store. No path is an error.
    """
    if not paths:
        raise ValueError("no files to convert")
    df = scan_csv(spark, paths, schema, **csv_options)
    write_parquet(df, out_path)
    return spark.read.parquet(out_path)


class TableExistsError(RuntimeError):
    """Raised when loading into a table that exists and replacing was not asked for."""


def load_file_to_table(spark: SparkSession, path: str, table: str, location: str, file_format: str = "csv",
                       delimiter: str = ",", dtypes: Mapping[str, str] | None = None,
                       date_columns: Mapping[str, str] | None = None, null_values: Sequence[str] = (),
                       decimal: str = ".", if_exists: str = "fail", columns: Sequence[str] | None = None) -> DataFrame:
    """Load a delimited or columnar file into a named table.

    Delimiter, column types (``dtypes``), date columns with their formats, NULL markers and the
    decimal mark are options. With ``if_exists='fail'`` an existing table is an error; ``replace``
    overwrites it and ``append`` adds to it. Values that do not convert become NULL.
    """
    if file_format == "csv":
        df = spark.read.option("header", True).option("sep", delimiter).csv(path)
        if null_values:
            df = df.replace(list(null_values), None)
    elif file_format == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {file_format!r}")
    if columns:
        df = df.select(*columns)
    casts = {}
    for name, dtype in (dtypes or {}).items():
        col = F.col(name).cast("string")
        if decimal != "." and (dtype in ("double", "float") or dtype.startswith("decimal")):
            col = F.replace(col, F.lit(decimal), F.lit("."))
        casts[name] = col.try_cast(dtype)
    for name, fmt in (date_columns or {}).items():
        casts[name] = F.try_to_timestamp(F.col(name).cast("string"), F.lit(fmt))
    df = df.withColumns(casts) if casts else df
    exists = spark.catalog.tableExists(table)
    if exists and if_exists == "fail":
        raise TableExistsError(f"table {table} already exists")
    mode = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}[if_exists]
    df.write.mode(mode).option("path", location).saveAsTable(table)
    return spark.table(table)


def export_safe_csv(df: DataFrame, path: str) -> DataFrame:
    """Write one CSV with header in which no value or header can run as a spreadsheet formula.

    Text starting with - @ + | = % (also after two double quotes or leading white space) gets a
    leading single quote and escaped pipes; negative numbers stay. Returns the escaped rows.
    """
    escaped = df.select(*[escape_formula(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                          else F.col(f.name) for f in df.schema.fields])
    headers = [escape_formula_text(c) for c in df.columns]
    write_csv(escaped.toDF(*headers), path, single_file=True)
    return escaped
