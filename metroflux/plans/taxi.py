"""Taxi and ride-hail jobs: cleaning, trip features, trimming and headline reports.

Each job is one lazy plan over the raw tables. Statistics that a rule needs (modes, medians,
flags, percentiles) are taken over the rows left by the earlier steps, exactly in rule order,
and joined back as small tables; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.codes import distance_class, license_brand, null_safe_flag
from metroflux.functions.time import minutes_between, seconds_between
from metroflux.operators import clean, features, impute, joins
from metroflux.operators.stats import quantile_scalar
from metroflux.sources.sinks import materialize, spread
from metroflux.sources.tables import read_table

# Zone attributes joined for taxi trips, and the output suffix of each.
TAXI_ZONE_ATTRIBUTES = {"Borough": "Borough", "Zone": "Zone", "service_zone": "service_zone"}
RIDE_HAIL_ZONE_ATTRIBUTES = {"Borough": "Borough", "Zone": "Zone", "service_zone": "ServiceZone"}

# Labels for the two sentinel zones: 264 (unknown) and 265 (outside the city).
TAXI_SENTINEL_LABELS = {264: "Undefined", 265: "Outside NYC"}
RIDE_HAIL_SENTINEL_LABELS = {264: "Unknown", 265: "Outside NYC"}

# Money columns of a taxi trip that make up the total (the airport fee exists for yellow only).
TAXI_MONEY_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "congestion_surcharge"]

# Ride-hail fees added to a negative base fare, and to the fare-components total.
RIDE_HAIL_FEES = ["tolls", "sales_tax", "bcf", "congestion_surcharge", "airport_fee"]

AIRPORT_ZONES = (132, 138)
DATE_FLOOR = "2024-01-01"

YELLOW_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_TIMES = ("lpep_pickup_datetime", "lpep_dropoff_datetime")


def _relabel_roles(df: DataFrame, suffixes, labels) -> DataFrame:
    for role, key in (("PU", "PULocationID"), ("DO", "DOLocationID")):
        df = impute.relabel_sentinels(df, key, [f"{role}_{s}" for s in suffixes], labels)
    return df


# --- yellow and green cleaning -----------------------------------------------------------------

def yellow_cleaning_stages(trips: DataFrame, zones: DataFrame, stage: bool = True) -> list[tuple[str, DataFrame]]:
    """The yellow cleaning chain as named stages; each stage's frame is the input of the next.

    With ``stage`` the de-duplicated rows are stored once (in the shared folder) before the
    statistics are taken.
    """
    stages = [("input", trips)]
    # Zone IDs are unique in the zone table, so the lookup is one-to-one: de-duplicating the raw
    # rows before it gives the same rows with a narrower shuffle, and the date floor is applied
    # before the join so that it can reach the scan.
    df = clean.dedup_rows(trips)
    stages.append(("dedup", df))
    df = clean.filter_date_floor(df, YELLOW_TIMES[0], DATE_FLOOR)
    stages.append(("date_floor", df))
    df = joins.join_zone_roles(df, zones, TAXI_ZONE_ATTRIBUTES)
    df = _relabel_roles(df, TAXI_ZONE_ATTRIBUTES.values(), TAXI_SENTINEL_LABELS)
    df = impute.fill_constant(df, {"RatecodeID": 99})
    if stage:
        # Every later statistic reads this stored stage (with column pruning) instead of re-running
        # the scan, the zone join and the de-duplication shuffle once per statistic.
        df = materialize(df.sparkSession, df, "yellow_stage")
    df = impute.fill_group_mode_valid(df, "passenger_count", "PULocationID", 1, 6, 1)
    df = impute.repair_surcharge(df, "congestion_surcharge", value=2.5)
    df = impute.repair_airport_fee(df, "Airport_fee", airports=AIRPORT_ZONES, fee=1.75)
    df = impute.fill_domain_mode(df, "store_and_fwd_flag", ["Y", "N"], "N")
    df = clean.filter_zero_fares(df)
    stages.append(("zero_fare", df))
    df = impute.repair_negated_fares(df, TAXI_MONEY_PARTS + ["Airport_fee"])
    stages.append(("negative_fare", df))
    df = impute.fill_route_distance(df)
    stages.append(("zero_distance", df))
    return stages


def clean_yellow(trips: DataFrame, zones: DataFrame, stage: bool = True) -> DataFrame:
    """Cleaned yellow trips with pickup and dropoff zone labels, in the raw column order."""
    out = yellow_cleaning_stages(trips, zones, stage)[-1][1]
    zone_cols = [f"{r}_{s}" for r in ("PU", "DO") for s in TAXI_ZONE_ATTRIBUTES.values()]
    return out.select(*trips.columns, *zone_cols)


def clean_green(trips: DataFrame, zones: DataFrame, stage: bool = True) -> DataFrame:
    """Cleaned green trips: as yellow, without a date floor or airport fee, plus trip type and payment fills."""
    df = joins.join_zone_roles(clean.dedup_rows(trips), zones, TAXI_ZONE_ATTRIBUTES)
    df = _relabel_roles(df, TAXI_ZONE_ATTRIBUTES.values(), TAXI_SENTINEL_LABELS)
    df = clean.project_columns(df, drop=["ehail_fee"])
    if stage:
        df = materialize(df.sparkSession, df, "green_stage")
    df = impute.fill_global_mode(df, "trip_type")
    df = impute.fill_domain_mode(df, "store_and_fwd_flag", ["Y", "N"], "N")
    df = impute.fill_constant(df, {"RatecodeID": 99})
    df = impute.fill_group_mode_valid(df, "passenger_count", "PULocationID", 1, 6, 1)
    df = impute.repair_surcharge(df, "congestion_surcharge", value=2.5)
    df = impute.fill_constant(df, {"payment_type": 5})
    df = clean.filter_zero_fares(df)
    df = impute.repair_negated_fares(df, TAXI_MONEY_PARTS)
    df = impute.fill_route_distance(df)
    zone_cols = [f"{r}_{s}" for r in ("PU", "DO") for s in TAXI_ZONE_ATTRIBUTES.values()]
    return df.select(*[c for c in trips.columns if c != "ehail_fee"], *zone_cols)


def clean_yellow_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean raw yellow trips and write the cleaned trip table (Parquet); returns the stored rows."""
    out = clean_yellow(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "taxi_zones"))
    return materialize(spark, out, "yellow_clean", out_path)


def clean_green_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean raw green trips and write the cleaned trip table (Parquet); returns the stored rows."""
    out = clean_green(read_table(spark, tables_dir, "green_trips"), read_table(spark, tables_dir, "taxi_zones"))
    return materialize(spark, out, "green_clean", out_path)


# --- trip features -------------------------------------------------------------------------

def trip_features(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Duration, calendar parts, speed, zone-hour median speed, congestion flag and fare efficiency."""
    df = features.add_duration(trips, pickup, dropoff)
    df = features.add_time_columns(df, pickup, dropoff)
    df = features.add_average_speed(df)
    df = features.add_group_median(df, "average_speed", ["PULocationID", "pickup_hour"], "median_speed")
    df = features.add_congestion_flag(df)
    return features.add_fare_efficiency(df)


_FEATURE_COLUMNS = ["duration_inMin", "pickup_hour", "pickup_dayofweek", "pickup_month", "dropoff_hour",
                    "is_weekend", "average_speed", "median_speed", "is_congestion", "fare_per_mile",
                    "fare_per_minute"]


def taxi_feature_table(trips: DataFrame, pickup: str, dropoff: str, stage: bool = True) -> DataFrame:
    """Features, then trimming of extremes (p99 bounds over the untrimmed feature rows).

    With ``stage`` the trips are stored in even parts first, and the untrimmed features once, so the
    percentile job and the final filter read that table instead of recomputing the zone-hour medians.
    """
    base_cols = [c for c in trips.columns if c != "ehail_fee"]
    trips = trips.select(*base_cols)
    if stage:
        trips = materialize(trips.sparkSession, spread(trips), "trips_stage")
    df = trip_features(trips, pickup, dropoff)
    if stage:
        df = materialize(df.sparkSession, df, "trip_features_stage")
    df = features.trim_extremes(df)
    return df.select(*base_cols, *_FEATURE_COLUMNS)


def yellow_trip_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Add trip features to yellow trips, trim extremes and write the feature table."""
    out = taxi_feature_table(read_table(spark, tables_dir, "yellow_trips"), *YELLOW_TIMES)
    return materialize(spark, out, "yellow_features", out_path)


def green_trip_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Add trip features to green trips, trim extremes and write the feature table."""
    out = taxi_feature_table(read_table(spark, tables_dir, "green_trips"), *GREEN_TIMES)
    return materialize(spark, out, "green_features", out_path)


def congestion_share(trips: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Share of trips flagged congested per (pickup borough, pickup hour), without trimming."""
    df = trip_features(trips.select("PULocationID", "trip_distance", "fare_amount", pickup, dropoff), pickup, dropoff)
    df = joins.join_dimension(df, zones, "PULocationID", "LocationID", {"Borough": "pickup_borough"})
    return (df.groupBy("pickup_borough", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("is_congestion")).alias("congested"))
            .withColumn("congested_share", F.col("congested") / F.col("trips")))


# Cross-check SQL (DuckDB) for the congestion share over the raw yellow trips.
CONGESTION_SHARE_SQL = """
WITH f AS (
  SELECT PULocationID, hour(tpep_pickup_datetime) AS pickup_hour, trip_distance,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS dur
  FROM yellow_trips),
s AS (
  SELECT *, CASE WHEN dur > 0 AND trip_distance > 0 THEN trip_distance / (dur / 60.0) ELSE 0.0 END AS speed
  FROM f),
m AS (SELECT PULocationID, pickup_hour, quantile_cont(speed, 0.5) AS med FROM s GROUP BY ALL),
j AS (
  SELECT s.*, m.med FROM s LEFT JOIN m USING (PULocationID, pickup_hour))
SELECT z.Borough AS pickup_borough, j.pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE ((speed < 5) OR (speed >= 5 AND speed < med * 0.5)) AND speed <= 70) AS congested,
       count(*) FILTER (WHERE ((speed < 5) OR (speed >= 5 AND speed < med * 0.5)) AND speed <= 70) / count(*) AS congested_share
FROM j LEFT JOIN taxi_zones z ON j.PULocationID = z.LocationID
GROUP BY ALL
"""


def congestion_share_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of yellow trips flagged congested, by pickup borough and pickup hour."""
    return congestion_share(read_table(spark, tables_dir, "yellow_trips"),
                            read_table(spark, tables_dir, "taxi_zones"), *YELLOW_TIMES)


# --- ride-hail -----------------------------------------------------------------------------

def clean_ride_hail(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned ride-hail trips with fare and pay repairs and service, speed, fare and class features."""
    df = joins.join_zone_roles(trips, zones, RIDE_HAIL_ZONE_ATTRIBUTES)
    df = impute.fill_timestamp_offset(df, "on_scene_datetime", "request_datetime", 0.0, 1800.0)
    df = clean.project_columns(df, drop=["originating_base_num"])
    df = _relabel_roles(df, RIDE_HAIL_ZONE_ATTRIBUTES.values(), RIDE_HAIL_SENTINEL_LABELS)
    df = clean.filter_time_mismatch(df, "trip_time", "pickup_datetime", "dropoff_datetime", 300.0)
    df = impute.repair_negative_pay(df, fee_cols=RIDE_HAIL_FEES)
    df = clean.filter_tiny_trips(df, "trip_miles", "base_passenger_fare", 0.05)
    fees_total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in ["base_passenger_fare"] + RIDE_HAIL_FEES), F.lit(0.0))
    speed = F.when(null_safe_flag(F.col("trip_time") > 0),
                   F.col("trip_miles") / (F.col("trip_time") / F.lit(3600.0))).otherwise(F.lit(0.0))
    df = df.withColumns({
        "fhvhv_type": license_brand("hvfhs_license_num"),
        "average_speed": speed,
    })
    df = df.withColumns({
        "fare_per_mile": F.when(F.col("trip_miles") != 0, F.col("base_passenger_fare") / F.col("trip_miles")),
        "total_fare_components": fees_total,
        "pickup_hour": F.hour("pickup_datetime"),
        "dropoff_hour": F.hour("dropoff_datetime"),
        "trip_category": F.when(null_safe_flag(F.col("shared_match_flag") == "Y"), F.lit("Shared")).otherwise(F.lit("Solo")),
        "is_congested": null_safe_flag(F.col("average_speed") < 5),
        "trip_distance_class": distance_class("trip_miles"),
    })
    zone_cols = [f"{r}_{s}" for r in ("PU", "DO") for s in RIDE_HAIL_ZONE_ATTRIBUTES.values()]
    base = [c for c in trips.columns if c != "originating_base_num"]
    extra = ["fhvhv_type", "average_speed", "fare_per_mile", "total_fare_components", "pickup_hour",
             "dropoff_hour", "trip_category", "is_congested", "trip_distance_class"]
    return df.select(*base, *zone_cols, *extra)


def clean_ride_hail_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean ride-hail trips, derive features and write the table; returns the stored rows."""
    out = clean_ride_hail(read_table(spark, tables_dir, "hail_trips"), read_table(spark, tables_dir, "taxi_zones"))
    return materialize(spark, out, "fhvhv_clean", out_path)


def ride_hail_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators of the ride-hail month in one aggregate pass."""
    t = read_table(spark, tables_dir, "hail_trips")
    fpm = F.when(F.col("trip_miles") > 0, F.col("base_passenger_fare") / F.col("trip_miles"))
    return t.agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(fpm).alias("mean_fare_per_mile"),
        F.lit(None).cast("double").alias("median_fare_per_mile"),
        (F.avg("trip_time") / 60.0).alias("mean_trip_time_min"),
        (F.max("trip_time") / 60.0).alias("max_trip_time_min"),
        F.max("trip_miles").alias("max_trip_miles"),
        F.max("base_passenger_fare").alias("max_fare"),
        (F.lit(100.0) * F.count_if(null_safe_flag(F.col("shared_match_flag") == "Y")) / F.count(F.lit(1))).alias("shared_pct"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("active_days"),
    ).withColumn("median_fare_per_mile", quantile_scalar(t, fpm, [0.5])["q0"])


# --- union ---------------------------------------------------------------------------------

def union_common(frames: dict[str, DataFrame]) -> DataFrame:
    """Append frames by column name, keeping the columns all share in the first frame's order.

    Each row carries a ``source`` tag with its frame's name.
    """
    names = list(frames)
    first = frames[names[0]]
    shared = [c for c in first.columns if all(c in f.columns for f in frames.values())]
    out = None
    for name in names:
        part = frames[name].select(F.lit(name).alias("source"), *shared)
        out = part if out is None else out.unionByName(part)
    return out


def union_taxi(yellow: DataFrame, green: DataFrame) -> DataFrame:
    renamed = {
        "yellow": yellow.withColumnsRenamed({YELLOW_TIMES[0]: "pickup_datetime", YELLOW_TIMES[1]: "dropoff_datetime"}),
        "green": green.withColumnsRenamed({GREEN_TIMES[0]: "pickup_datetime", GREEN_TIMES[1]: "dropoff_datetime"}),
    }
    return union_common(renamed)


def union_taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips in one table by column name, tagged with their source."""
    return union_taxi(read_table(spark, tables_dir, "yellow_trips"), read_table(spark, tables_dir, "green_trips"))
