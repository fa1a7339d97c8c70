"""Subway jobs: cleaning trips and stop events, stop-time repair, date-stratified sampling,
route and vehicle codes, and incremental daily ingest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.time import epoch_to_local
from metroflux.operators import impute, joins
from metroflux.operators.ranks import cut_by_rank, random_order
from metroflux.session import output_path
from metroflux.sources import ingest
from metroflux.sources.sinks import materialize, write_parquet
from metroflux.sources.tables import read_table

FARE_PER_TRIP = 2.90

TRIP_COLUMNS = ["trip_uid", "trip_id", "route_id", "vehicle_id", "direction_id", "start_time", "date",
                "last_observed", "marked_past", "num_updates", "num_schedule_changes", "num_schedule_rewrites"]
STOP_COLUMNS = ["trip_uid", "stop_id", "track", "arrival_time", "departure_time", "last_observed", "marked_past", "date"]


def _format_date(col: str = "date"):
    return F.date_format(F.to_date(F.col(col)), "yyyy-MM-dd")


def clean_trips(trips: DataFrame, stops: DataFrame, fare: float = FARE_PER_TRIP) -> DataFrame:
    """Local times, filled end marks, flat fare and trip duration in hours from the stop events.

    The duration is taken from the epoch values (so it is right across clock changes): latest
    departure minus earliest arrival of the trip's stop rows.
    """
    df = impute.fill_from_column(trips, "marked_past", "last_observed")
    df = joins.join_child_span(df, stops.select("trip_uid", "arrival_time", "departure_time"), "trip_uid",
                               "arrival_time", "departure_time", "trip_duration", 3600.0)
    return df.select(
        "trip_uid", "trip_id", "route_id", "vehicle_id", "direction_id",
        epoch_to_local("start_time").alias("start_time"), _format_date().alias("date"),
        epoch_to_local("last_observed").alias("last_observed"), epoch_to_local("marked_past").alias("marked_past"),
        "num_updates", "num_schedule_changes", "num_schedule_rewrites",
        F.lit(fare).alias("fare_per_trip"), "trip_duration")


def clean_subway_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean subway trips and write the trips table (Parquet); returns the stored rows."""
    out = clean_trips(read_table(spark, tables_dir, "subway_trips"), read_table(spark, tables_dir, "subway_stops"))
    return materialize(spark, out, "subway_trips_clean", out_path)


CLEAN_SUBWAY_TRIPS_SQL = """
WITH s AS (SELECT trip_uid, (max(departure_time) - min(arrival_time)) / 3600.0 AS trip_duration FROM subway_stops GROUP BY 1)
SELECT t.trip_uid, trip_id, route_id, vehicle_id, direction_id,
  timezone('America/New_York', to_timestamp(start_time)) AS start_time, strftime(CAST(date AS DATE), '%Y-%m-%d') AS date,
  timezone('America/New_York', to_timestamp(last_observed)) AS last_observed,
  timezone('America/New_York', to_timestamp(coalesce(marked_past, last_observed))) AS marked_past,
  num_updates, num_schedule_changes, num_schedule_rewrites, 2.90 AS fare_per_trip, s.trip_duration
FROM subway_trips t LEFT JOIN s ON t.trip_uid = s.trip_uid
"""


def clean_stops(stops: DataFrame) -> DataFrame:
    """Local times, dwell seconds with zero and missing dwell imputed, missing track filled per stop."""
    df = stops.withColumn("stop_duration", (F.col("departure_time") - F.col("arrival_time")).cast("double"))
    df = impute.fill_positive_mean(df, "stop_duration", fill_null=True, default=0.0)
    df = impute.fill_group_mode(df, "track", "stop_id")
    return df.select("trip_uid", "stop_id", "track", *[epoch_to_local(c).alias(c) for c in
                                                       ("arrival_time", "departure_time", "last_observed", "marked_past")],
                     _format_date().alias("date"), "stop_duration")


def clean_subway_stops(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean subway stop events and write the stops table (Parquet); returns the stored rows."""
    return materialize(spark, clean_stops(read_table(spark, tables_dir, "subway_stops")), "subway_stops_clean", out_path)


CLEAN_SUBWAY_STOPS_SQL = """
WITH d AS (SELECT *, (departure_time - arrival_time)::DOUBLE AS dur FROM subway_stops),
m AS (SELECT coalesce(avg(dur) FILTER (WHERE dur > 0), 0) AS m FROM d),
k AS (SELECT stop_id, track AS mode_track FROM (
        SELECT stop_id, track, row_number() OVER (PARTITION BY stop_id ORDER BY count(*) DESC, track) AS rn
        FROM subway_stops WHERE track IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT d.trip_uid, d.stop_id, coalesce(d.track, k.mode_track) AS track,
  timezone('America/New_York', to_timestamp(arrival_time)) AS arrival_time,
  timezone('America/New_York', to_timestamp(departure_time)) AS departure_time,
  timezone('America/New_York', to_timestamp(last_observed)) AS last_observed,
  timezone('America/New_York', to_timestamp(marked_past)) AS marked_past,
  strftime(CAST(date AS DATE), '%Y-%m-%d') AS date,
  CASE WHEN dur = 0 OR dur IS NULL THEN m.m ELSE dur END AS stop_duration
FROM d CROSS JOIN m LEFT JOIN k ON d.stop_id = k.stop_id
"""


def fill_stop_times_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a missing arrival or departure from the other one and drop events with neither."""
    stops = read_table(spark, tables_dir, "subway_stops")
    return impute.fill_mutual(stops, "arrival_time", "departure_time").select(*STOP_COLUMNS)


FILL_STOP_TIMES_MUTUAL_SQL = """
SELECT trip_uid, stop_id, track, coalesce(arrival_time, departure_time) AS arrival_time,
       coalesce(departure_time, arrival_time) AS departure_time, last_observed, marked_past, date
FROM subway_stops WHERE arrival_time IS NOT NULL OR departure_time IS NOT NULL
"""


def sample_by_stratum(df: DataFrame, stratum: str, target: int, seed: int = 42) -> DataFrame:
    """A seeded sample of about ``target`` rows spread over strata in proportion to their size.

    With f = target / rows, each stratum keeps min(size, round-half-even(f x size)) rows: the first of a
    random order of the stratum (see ``operators.ranks``). The same seed gives the same sample.
    """
    rows = random_order(df, seed)
    total = max(1, rows.count())
    keep = [lambda n: F.least(n, F.bround(F.lit(float(target)) * n / F.lit(float(total)), 0))]
    return cut_by_rank(rows, [stratum], keep, "__past", seed).filter("__past = 0").drop("__past")


def sample_subway_trips_by_date(spark: SparkSession, tables_dir: str, n: int = 625_000, seed: int = 42,
                                stops_out: str | None = None) -> DataFrame:
    """Date-stratified sample of subway trips toward ``n`` rows; the sampled trips' stop events are written."""
    trips = read_table(spark, tables_dir, "subway_trips")
    sample = sample_by_stratum(trips.select(*TRIP_COLUMNS), "date", n, seed)
    sample = materialize(spark, sample, "subway_trip_sample")
    stops = joins.semi_join(read_table(spark, tables_dir, "subway_stops"), sample, ["trip_uid"])
    write_parquet(stops, stops_out or output_path(spark, "subway_stop_sample"))
    return sample


def ordinal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route and vehicle ids replaced by zero-based codes in sorted order (NULL gives -1)."""
    trips = read_table(spark, tables_dir, "subway_trips").select("trip_uid", "route_id", "vehicle_id")
    from metroflux.operators.ml import ordinal_encode
    out = ordinal_encode(trips, "route_id", "route_code")
    out = ordinal_encode(out, "vehicle_id", "vehicle_code")
    return out.select("trip_uid", "route_code", "vehicle_code")


ORDINAL_CODES_SQL = """
WITH r AS (SELECT route_id, (row_number() OVER (ORDER BY route_id) - 1)::INTEGER AS c FROM (SELECT DISTINCT route_id FROM subway_trips WHERE route_id IS NOT NULL)),
v AS (SELECT vehicle_id, (row_number() OVER (ORDER BY vehicle_id) - 1)::INTEGER AS c FROM (SELECT DISTINCT vehicle_id FROM subway_trips WHERE vehicle_id IS NOT NULL))
SELECT t.trip_uid, coalesce(r.c, -1) AS route_code, coalesce(v.c, -1) AS vehicle_code
FROM subway_trips t LEFT JOIN r ON t.route_id = r.route_id LEFT JOIN v ON t.vehicle_id = v.vehicle_id
"""


def ingest_subway_days(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append daily subway trips and stops for service dates not yet stored; returns the stored stop rows.

    Pointing ``store_dir`` at an existing store continues it: dates already stored are skipped, so a
    rerun, or a run after a stop at any moment, neither duplicates nor loses rows.
    """
    store = store_dir or output_path(spark, "subway_store")
    trips = read_table(spark, tables_dir, "subway_trips").select(*TRIP_COLUMNS)
    stops = read_table(spark, tables_dir, "subway_stops").select(*STOP_COLUMNS)
    ingest.store_days(spark, store, {"trips": trips, "stops": stops}, complete_by="stops")
    return ingest.read_days(spark, store, "stops", stops.schema)


def replace_stop_days(spark: SparkSession, deliveries: Iterable[tuple[int, DataFrame]], store_dir: str) -> DataFrame:
    """Take in deliveries of whole days of stop events, (version, rows) each; returns the stored rows.

    A day is replaced by a higher version of it and otherwise left as it is, whatever the order of deliveries.
    """
    schema = None
    for version, stops in deliveries:
        schema = stops.select(*STOP_COLUMNS).schema
        ingest.store_days(spark, store_dir, {"stops": stops.select(*STOP_COLUMNS)}, version)
    return ingest.read_days(spark, store_dir, "stops", schema)
