"""Warehouse sinks: replace a named table with a job's output, through the Spark catalog or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(spark: SparkSession, df: DataFrame, table: str, location: str | None = None,
                  jdbc_url: str | None = None, jdbc_properties: dict | None = None, batch_size: int = 10_000) -> int:
    """Replace ``table`` whole (never append) and return the number of rows it now holds.

    With ``jdbc_url`` the rows go to a database table in batches of ``batch_size``; otherwise the
    table is a catalog table stored at ``location``.
    """
    if jdbc_url:
        props = dict(jdbc_properties or {})
        props.setdefault("batchsize", str(batch_size))
        df.write.jdbc(jdbc_url, table, mode="overwrite", properties=props)
        return spark.read.jdbc(jdbc_url, table, properties=props).count()
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table).count()
