"""Warehouse loading and the taxi job runner.

Each warehouse table is replaced whole by the output of its cleaning job. The runner executes a
chosen chain of taxi jobs in order; every stage writes its output before the next stage reads it,
and a failing stage stops its chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.plans import bus, profiling, subway, taxi
from metroflux.session import shared_dir
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table
from metroflux.sources.warehouse import replace_table

WAREHOUSE_DATABASE = "metroflux_warehouse"


def _warehouse_location(spark: SparkSession, table: str) -> str:
    return f"{shared_dir(spark)}/warehouse/{table}"


def ensure_database(spark: SparkSession, database: str = WAREHOUSE_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/warehouse/{database}.db'")
    return database


def warehouse_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Target table -> the cleaning job whose output replaces it."""
    return {
        "yellow": taxi.clean_yellow_trips,
        "green": taxi.clean_green_trips,
        "fhvhv": taxi.clean_ride_hail_trips,
        "bus": bus.bus_performance_table,
        "bus_lanes": bus.clean_bus_lanes,
        "trips": subway.clean_subway_trips,
        "stops": subway.clean_subway_stops,
    }


def load_table(spark: SparkSession, df: DataFrame, table: str, database: str = WAREHOUSE_DATABASE,
               jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> int:
    """Replace one warehouse table with ``df``; returns its row count."""
    if jdbc_url:
        return replace_table(spark, df, table, jdbc_url=jdbc_url, jdbc_properties=jdbc_properties)
    ensure_database(spark, database)
    return replace_table(spark, df, f"{database}.{table}", location=_warehouse_location(spark, f"{database}/{table}"))


def load_warehouse_tables(spark: SparkSession, tables_dir: str, database: str = WAREHOUSE_DATABASE,
                          jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Replace the seven warehouse tables with the cleaned outputs; one row per table with rows written."""
    rows = []
    for table, job in warehouse_jobs().items():
        rows.append((table, load_table(spark, job(spark, tables_dir), table, database, jdbc_url, jdbc_properties)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def _chains(spark: SparkSession, tables_dir: str) -> dict[str, list[tuple[str, Callable[[DataFrame | None], DataFrame]]]]:
    zones = read_table(spark, tables_dir, "taxi_zones")

    def write(name: str, df: DataFrame) -> DataFrame:
        return materialize(spark, df, name)

    def loader(table: str):
        def run(prev: DataFrame) -> DataFrame:
            load_table(spark, prev, table)
            return spark.table(f"{WAREHOUSE_DATABASE}.{table}")
        return run

    yellow = [
        ("clean_yellow_trips", lambda _: write("yellow_clean", taxi.clean_yellow(read_table(spark, tables_dir, "yellow_trips"), zones))),
        ("yellow_trip_features", lambda prev: write("yellow_features", taxi.taxi_feature_table(prev, *taxi.YELLOW_TIMES))),
        ("load_yellow", loader("yellow")),
    ]
    green = [
        ("clean_green_trips", lambda _: write("green_clean", taxi.clean_green(read_table(spark, tables_dir, "green_trips"), zones))),
        ("green_trip_features", lambda prev: write("green_features", taxi.taxi_feature_table(prev, *taxi.GREEN_TIMES))),
        ("load_green", loader("green")),
    ]
    fhvhv = [
        ("clean_ride_hail_trips", lambda _: write("fhvhv_clean", taxi.clean_ride_hail(read_table(spark, tables_dir, "hail_trips"), zones))),
        ("load_fhvhv", loader("fhvhv")),
    ]
    ml = [
        ("yellow_trip_features", lambda _: write("yellow_features", taxi.taxi_feature_table(
            read_table(spark, tables_dir, "yellow_trips"), *taxi.YELLOW_TIMES))),
        ("outlier_log_transform", lambda prev: _log_transform_from(spark, prev)),
    ]
    return {"yellow": yellow, "green": green, "fhvhv": fhvhv, "ml": ml}


def _log_transform_from(spark: SparkSession, feats: DataFrame) -> DataFrame:
    cols = profiling.LOG_CANDIDATE_COLUMNS
    base = materialize(spark, feats.select(*cols), "yellow_log_input")
    flags = materialize(spark, profiling.outlier_log_flags(base, cols), "yellow_log_flags")
    return materialize(spark, profiling.apply_log_flags(base, flags, cols), "yellow_model_ready")


def run_transit_jobs(spark: SparkSession, tables_dir: str, switch: str = "all") -> DataFrame:
    """Run the taxi jobs chosen by ``switch``: yellow, green, fhvhv, ml, or anything else for yellow and green.

    Returns one row per job run, in run order, with the rows it wrote. A failing stage raises and
    stops its chain; the stages already run keep their written output.
    """
    chains = _chains(spark, tables_dir)
    chosen = [chains[switch]] if switch in chains else [chains["yellow"], chains["green"]]
    log = []
    for chain in chosen:
        prev = None
        for job, step in chain:
            prev = step(prev)
            log.append((len(log) + 1, job, prev.count()))
    return spark.createDataFrame(log, "position int, job string, rows_out bigint").orderBy(F.col("position"))
