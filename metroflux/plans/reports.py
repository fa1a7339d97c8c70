"""Analytical reports over trips, bus lanes and subway events: volumes, shares, top-k, per-day means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.codes import distance_class, license_brand, null_safe_flag, station_id
from metroflux.functions.time import epoch_to_local, minutes_between, weekday_monday0
from metroflux.operators import analytics, charts, joins
from metroflux.operators.stats import approx_percentile, group_quantiles, scalar_stat
from metroflux.plans import taxi
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table


# --- ride-hail -----------------------------------------------------------------------------

def ride_hail_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of ride-hail trips by service brand and by distance class."""
    t = read_table(spark, tables_dir, "hail_trips")
    return analytics.value_counts(t, {"service": license_brand("hvfhs_license_num"),
                                      "distance_class": distance_class("trip_miles")})


RIDE_HAIL_VALUE_COUNTS_SQL = """
WITH p AS (
  SELECT 'service' AS dimension,
         CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS value
  FROM hail_trips
  UNION ALL
  SELECT 'distance_class',
         CASE WHEN trip_miles >= 0 AND trip_miles <= 2 THEN 'short'
              WHEN trip_miles > 2 AND trip_miles <= 7 THEN 'medium'
              WHEN trip_miles > 7 THEN 'long' END
  FROM hail_trips),
c AS (SELECT dimension, value, count(*) AS trips FROM p WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, trips, trips / sum(trips) OVER (PARTITION BY dimension) AS share FROM c
"""


def daily_trip_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride-hail trips per pickup date."""
    t = read_table(spark, tables_dir, "hail_trips")
    return t.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))


DAILY_TRIP_VOLUME_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM hail_trips GROUP BY 1
"""


def hail_demand_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride-hail pickups by hour of day (24 rows, always) and weekday (mon ... sun columns)."""
    t = read_table(spark, tables_dir, "hail_trips")
    days = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    counts = (t.select(F.hour("pickup_datetime").alias("hour"), weekday_monday0("pickup_datetime").alias("wd"))
              .groupBy("hour").pivot("wd", list(range(7))).agg(F.count(F.lit(1))))
    counts = counts.withColumnsRenamed({str(i): d for i, d in enumerate(days)})
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(counts, "hour", "left").fillna(0, subset=days)
            .select("hour", *[F.col(d).cast("long").alias(d) for d in days]))


HAIL_DEMAND_MATRIX_SQL = """
WITH h AS (SELECT range::INTEGER AS hour FROM range(24)),
c AS (SELECT hour(pickup_datetime) AS hour, isodow(pickup_datetime) AS d, count(*) AS n FROM hail_trips GROUP BY ALL)
SELECT h.hour,
  coalesce(sum(n) FILTER (WHERE d = 1), 0)::BIGINT AS mon, coalesce(sum(n) FILTER (WHERE d = 2), 0)::BIGINT AS tue,
  coalesce(sum(n) FILTER (WHERE d = 3), 0)::BIGINT AS wed, coalesce(sum(n) FILTER (WHERE d = 4), 0)::BIGINT AS thu,
  coalesce(sum(n) FILTER (WHERE d = 5), 0)::BIGINT AS fri, coalesce(sum(n) FILTER (WHERE d = 6), 0)::BIGINT AS sat,
  coalesce(sum(n) FILTER (WHERE d = 7), 0)::BIGINT AS sun
FROM h LEFT JOIN c USING (hour) GROUP BY h.hour
"""


def _pickup_borough(spark: SparkSession, tables_dir: str, trips: DataFrame, out: str = "borough") -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    return joins.join_dimension(trips, zones, "PULocationID", "LocationID", {"Borough": out})


def top_borough_fare_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup borough with the highest mean ride-hail fare per mile (ties: alphabetically first)."""
    t = read_table(spark, tables_dir, "hail_trips").filter(F.col("trip_miles") > 0)
    t = t.select("PULocationID", (F.col("base_passenger_fare") / F.col("trip_miles")).alias("fpm"))
    means = (_pickup_borough(spark, tables_dir, t).filter(F.col("borough").isNotNull())
             .groupBy("borough").agg(F.avg("fpm").alias("mean_fare_per_mile")))
    return means.orderBy(F.col("mean_fare_per_mile").desc(), F.col("borough").asc()).limit(1)


TOP_BOROUGH_FARE_PER_MILE_SQL = """
SELECT z.Borough AS borough, avg(base_passenger_fare / trip_miles) AS mean_fare_per_mile
FROM hail_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE trip_miles > 0 AND z.Borough IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest ride-hail pickup zones with their names and boroughs."""
    t = read_table(spark, tables_dir, "hail_trips")
    counts = t.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    top = analytics.top_k(counts, k, [F.col("trips").desc(), F.col("PULocationID").asc()])
    zones = read_table(spark, tables_dir, "taxi_zones")
    named = joins.join_dimension(top, zones, "PULocationID", "LocationID", {"Zone": "Zone", "Borough": "Borough"})
    return named.select(F.col("rank").cast("int"), "PULocationID", "Zone", "Borough", "trips")


TOP_PICKUP_ZONES_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS trips FROM hail_trips GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY trips DESC, PULocationID) AS rank FROM c)
SELECT rank::INTEGER AS rank, r.PULocationID, z.Zone, z.Borough, trips
FROM r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID WHERE rank <= 10
"""


def time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension of the distinct pickup (date, hour) pairs of ride-hail trips."""
    t = read_table(spark, tables_dir, "hail_trips")
    dh = t.select(F.to_date("pickup_datetime").alias("date"), F.hour("pickup_datetime").alias("hour")).distinct()
    return dh.select("date", "hour",
                     F.when(F.col("hour") < 12, F.lit("AM")).otherwise(F.lit("PM")).alias("am_pm"),
                     F.month("date").alias("month"), F.quarter("date").alias("quarter"), F.year("date").alias("year"))


TIME_DIMENSION_SQL = """
SELECT DISTINCT CAST(pickup_datetime AS DATE) AS date, hour(pickup_datetime)::INTEGER AS hour,
  CASE WHEN hour(pickup_datetime) < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
  month(pickup_datetime)::INTEGER AS month, quarter(pickup_datetime)::INTEGER AS quarter, year(pickup_datetime)::INTEGER AS year
FROM hail_trips
"""


def approx_speed_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median ride-hail speed per pickup zone and hour, in bounded memory per group."""
    t = read_table(spark, tables_dir, "hail_trips")
    speed = F.when(null_safe_flag(F.col("trip_time") > 0),
                   F.col("trip_miles") / (F.col("trip_time") / F.lit(3600.0))).otherwise(F.lit(0.0))
    return (t.select("PULocationID", F.hour("pickup_datetime").alias("hour"), speed.alias("speed"))
            .groupBy("PULocationID", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), approx_percentile("speed", 0.5, accuracy).alias("approx_median")))


# --- yellow cleaning reports -----------------------------------------------------------------

def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each yellow cleaning stage as shares of the first, previous and all stages."""
    stages = taxi.yellow_cleaning_stages(read_table(spark, tables_dir, "yellow_trips"),
                                         read_table(spark, tables_dir, "taxi_zones"))
    counts = analytics.stage_counts(stages)
    return charts.funnel(counts, "stage", "position", "rows").select(
        "stage", F.col("position").cast("int").alias("position"), "rows", "share_first", "share_prev", "share_total")


def quality_rules() -> dict:
    """Rule name -> predicate that marks a violating row of the cleaned yellow table."""
    return {
        "null_passenger_count": F.col("passenger_count").isNull(),
        "null_ratecode": F.col("RatecodeID").isNull(),
        "passenger_outside_1_6": ~F.col("passenger_count").between(1, 6),
        "flag_outside_YN": ~F.col("store_and_fwd_flag").isin("Y", "N") | F.col("store_and_fwd_flag").isNull(),
        "pickup_before_2024": F.col("tpep_pickup_datetime") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"),
        "zero_fare_not_payment_3": (F.col("fare_amount") == 0) & ~F.col("payment_type").eqNullSafe(F.lit(3)),
        "negative_fare": F.col("fare_amount") < 0,
        "zero_distance_between_zones": (F.col("trip_distance") == 0) & (F.col("PULocationID") != F.col("DOLocationID")),
        "surcharge_not_0_or_2_5": ~F.col("congestion_surcharge").isin(0.0, 2.5) | F.col("congestion_surcharge").isNull(),
        "airport_fee_not_0_or_1_75": ~F.col("Airport_fee").isin(0.0, 1.75) | F.col("Airport_fee").isNull(),
    }


class QualityCheckError(RuntimeError):
    """Raised when a validated table breaks one of its rules."""


def quality_checks(spark: SparkSession, tables_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Validate the cleaned yellow trips: no remaining NULL or out-of-rule value, and no row growth.

    All checks are counted in one aggregate over the stored cleaned table. The job fails when any
    check has failures.
    """
    rules = quality_rules()
    raw = read_table(spark, tables_dir, "yellow_trips")
    cleaned = taxi.clean_yellow_trips(spark, tables_dir)
    counts = cleaned.agg(*[F.count_if(null_safe_flag(cond)).alias(name) for name, cond in rules.items()],
                         F.count(F.lit(1)).alias("__out"))
    grew = F.when(F.col("__out") > scalar_stat(raw, F.count(F.lit(1))), F.lit(1)).otherwise(F.lit(0)).cast("long")
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failures")) for n in rules],
                    F.struct(F.lit("rows_grew").alias("check"), grew.alias("failures")))
    result = counts.select(F.inline(pairs)).withColumn("passed", F.col("failures") == 0)
    result = materialize(spark, result, "yellow_quality_checks")
    if fail_on_error:
        failed = result.filter(~F.col("passed")).select("check").collect()  # at most eleven rows
        if failed:
            raise QualityCheckError("failed checks: " + ", ".join(r["check"] for r in failed))
    return result


# --- bus lanes -----------------------------------------------------------------------------

def lane_installs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus-lane segments per installation year (NULL years left out)."""
    lanes = read_table(spark, tables_dir, "bus_lanes")
    return lanes.filter(F.col("Year1").isNotNull()).groupBy("Year1").agg(F.count(F.lit(1)).alias("lanes"))


LANE_INSTALLS_BY_YEAR_SQL = "SELECT Year1, count(*) AS lanes FROM bus_lanes WHERE Year1 IS NOT NULL GROUP BY 1"


def bus_lane_stats_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane count, total and mean lane length per borough, largest total first."""
    lanes = read_table(spark, tables_dir, "bus_lanes").filter(F.col("Boro").isNotNull())
    stats = lanes.groupBy("Boro").agg(F.count(F.lit(1)).alias("lanes"), F.sum("Shape_Leng").alias("total_length"),
                                      F.avg("Shape_Leng").alias("mean_length"))
    return stats.orderBy(F.col("total_length").desc(), F.col("Boro").asc())


BUS_LANE_STATS_BY_BOROUGH_SQL = """
SELECT Boro, count(*) AS lanes, sum(Shape_Leng) AS total_length, avg(Shape_Leng) AS mean_length
FROM bus_lanes WHERE Boro IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1
"""


def longest_bus_lanes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five longest bus-lane segments."""
    lanes = read_table(spark, tables_dir, "bus_lanes").select("Street", "Boro", "Facility", "Shape_Leng")
    order = [F.col("Shape_Leng").desc_nulls_last(), F.col("Street").asc_nulls_last(),
             F.col("Boro").asc_nulls_last(), F.col("Facility").asc_nulls_last()]
    top = analytics.top_k(lanes, k, order)
    return top.select(F.col("rank").cast("int"), "Street", "Boro", "Facility", "Shape_Leng")


LONGEST_BUS_LANES_SQL = """
SELECT row_number() OVER (ORDER BY Shape_Leng DESC NULLS LAST, Street NULLS LAST, Boro NULLS LAST, Facility NULLS LAST)::INTEGER AS rank,
       Street, Boro, Facility, Shape_Leng
FROM bus_lanes ORDER BY rank LIMIT 5
"""


# --- subway --------------------------------------------------------------------------------

def _events_with_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop events with their station and the station's borough (unmatched and NULL left out)."""
    stops = read_table(spark, tables_dir, "subway_stops").select("trip_uid", "stop_id", "date")
    stations = read_table(spark, tables_dir, "stations")
    events = stops.withColumn("station", station_id("stop_id"))
    events = joins.join_dimension(events, stations, "station", "stop_id", {"Borough": "borough"}, how="inner")
    return events.filter(F.col("borough").isNotNull())


def subway_distinct_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips and stations per borough, their sum over boroughs, and the citywide distinct counts."""
    events = _events_with_borough(spark, tables_dir)
    rolled = (events.rollup("borough")
              .agg(F.count_distinct("trip_uid").alias("trips"), F.count_distinct("station").alias("stations"),
                   F.grouping("borough").alias("g")))
    per = rolled.filter(F.col("g") == 0).select("borough", "trips", "stations")
    total = rolled.filter(F.col("g") == 1).select(F.lit("__all__").alias("borough"), "trips", "stations")
    summed = per.agg(F.lit("__sum__").alias("borough"), F.sum("trips").alias("trips"), F.sum("stations").alias("stations"))
    return per.unionByName(summed).unionByName(total)


_SUBWAY_EVENTS_SQL = """
e AS (
  SELECT s.trip_uid, regexp_replace(s.stop_id, '[NS]$', '') AS station, s.date, st.Borough AS borough
  FROM subway_stops s JOIN stations st ON regexp_replace(s.stop_id, '[NS]$', '') = st.stop_id
  WHERE st.Borough IS NOT NULL)
"""

SUBWAY_DISTINCT_BY_BOROUGH_SQL = "WITH " + _SUBWAY_EVENTS_SQL + """,
p AS (SELECT borough, count(DISTINCT trip_uid) AS trips, count(DISTINCT station) AS stations FROM e GROUP BY 1)
SELECT * FROM p
UNION ALL SELECT '__sum__', sum(trips)::BIGINT, sum(stations)::BIGINT FROM p
UNION ALL SELECT '__all__', count(DISTINCT trip_uid), count(DISTINCT station) FROM e
"""


def approx_distinct_trips_by_borough(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct trips and stations per borough (HyperLogLog++, relative error ``rsd``)."""
    events = _events_with_borough(spark, tables_dir)
    return events.groupBy("borough").agg(F.approx_count_distinct("trip_uid", rsd).alias("trips"),
                                         F.approx_count_distinct("station", rsd).alias("stations"))


def subway_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subway trips per service date, with the mean over dates on every row."""
    stops = read_table(spark, tables_dir, "subway_stops")
    daily = stops.groupBy("date").agg(F.count_distinct("trip_uid").alias("trips"))
    return daily.withColumn("mean_daily", scalar_stat(daily, F.avg("trips")))


SUBWAY_DAILY_TRIPS_SQL = """
WITH d AS (SELECT date, count(DISTINCT trip_uid) AS trips FROM subway_stops GROUP BY 1)
SELECT date, trips, avg(trips) OVER () AS mean_daily FROM d
"""


def subway_avg_daily_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily distinct subway trips per borough over the days the borough was observed."""
    events = _events_with_borough(spark, tables_dir)
    return analytics.two_level_mean(events, ["borough"], "date", F.count_distinct("trip_uid"), "avg_daily_trips")


SUBWAY_AVG_DAILY_BY_BOROUGH_SQL = "WITH " + _SUBWAY_EVENTS_SQL + """,
d AS (SELECT borough, date, count(DISTINCT trip_uid) AS n FROM e GROUP BY ALL)
SELECT borough, count(*) AS days, avg(n) AS avg_daily_trips FROM d GROUP BY 1
"""


def subway_weekday_vs_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily distinct trips per borough on weekdays and on weekends, side by side (0 if none)."""
    events = _events_with_borough(spark, tables_dir)
    daily = events.groupBy("borough", "date").agg(F.count_distinct("trip_uid").alias("n"))
    typed = daily.withColumn("day_type", F.when(weekday_monday0(F.to_date("date")) >= 5, F.lit("Weekend"))
                             .otherwise(F.lit("Weekday")))
    pivoted = typed.groupBy("borough").pivot("day_type", ["Weekday", "Weekend"]).agg(F.avg("n"))
    return pivoted.select("borough", F.coalesce(F.col("Weekday"), F.lit(0.0)).alias("weekday_avg"),
                          F.coalesce(F.col("Weekend"), F.lit(0.0)).alias("weekend_avg"))


SUBWAY_WEEKDAY_VS_WEEKEND_SQL = "WITH " + _SUBWAY_EVENTS_SQL + """,
d AS (SELECT borough, date, count(DISTINCT trip_uid) AS n FROM e GROUP BY ALL)
SELECT borough,
  coalesce(avg(n) FILTER (WHERE isodow(CAST(date AS DATE)) < 6), 0) AS weekday_avg,
  coalesce(avg(n) FILTER (WHERE isodow(CAST(date AS DATE)) >= 6), 0) AS weekend_avg
FROM d GROUP BY 1
"""


def _dwell(stops: DataFrame) -> DataFrame:
    both = F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull()
    return stops.filter(both).withColumn("dwell", (F.col("departure_time") - F.col("arrival_time")).cast("double"))


def dwell_by_hour_vs_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dwell per local arrival hour beside the overall mean dwell."""
    d = _dwell(read_table(spark, tables_dir, "subway_stops"))
    d = d.withColumn("hour", F.hour(epoch_to_local("arrival_time")))
    per = d.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), F.avg("dwell").alias("mean_dwell"))
    return per.withColumn("overall_mean", scalar_stat(d, F.avg("dwell")))


DWELL_BY_HOUR_VS_OVERALL_SQL = """
WITH d AS (
  SELECT hour(timezone('America/New_York', to_timestamp(arrival_time)))::INTEGER AS hour,
         (departure_time - arrival_time)::DOUBLE AS dwell
  FROM subway_stops WHERE arrival_time IS NOT NULL AND departure_time IS NOT NULL)
SELECT hour, count(*) AS rows, avg(dwell) AS mean_dwell, (SELECT avg(dwell) FROM d) AS overall_mean FROM d GROUP BY 1
"""


def longest_dwell_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten stop ids (direction kept) with the longest mean dwell."""
    d = _dwell(read_table(spark, tables_dir, "subway_stops"))
    per = d.groupBy("stop_id").agg(F.avg("dwell").alias("mean_dwell"), F.count(F.lit(1)).alias("rows"))
    top = analytics.top_k(per, k, [F.col("mean_dwell").desc(), F.col("stop_id").asc()])
    return top.select(F.col("rank").cast("int"), "stop_id", "mean_dwell", "rows")


LONGEST_DWELL_STATIONS_SQL = """
WITH p AS (SELECT stop_id, avg((departure_time - arrival_time)::DOUBLE) AS mean_dwell, count(*) AS rows
           FROM subway_stops WHERE arrival_time IS NOT NULL AND departure_time IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY mean_dwell DESC, stop_id)::INTEGER AS rank, stop_id, mean_dwell, rows
FROM p ORDER BY rank LIMIT 10
"""


def busiest_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten stations with the most stop events per observed day, with name and borough."""
    stops = read_table(spark, tables_dir, "subway_stops").select("stop_id", "date")
    events = stops.withColumn("station", station_id("stop_id"))
    per = analytics.two_level_mean(events, ["station"], "date", F.count(F.lit(1)), "avg_daily")
    top = analytics.top_k(per, k, [F.col("avg_daily").desc(), F.col("station").asc()])
    stations = read_table(spark, tables_dir, "stations")
    named = joins.join_dimension(top, stations, "station", "stop_id", {"stop_name": "stop_name", "Borough": "Borough"})
    return named.select(F.col("rank").cast("int"), "station", "stop_name", "Borough", "avg_daily")


BUSIEST_STATIONS_SQL = """
WITH d AS (SELECT regexp_replace(stop_id, '[NS]$', '') AS station, date, count(*) AS n FROM subway_stops GROUP BY ALL),
a AS (SELECT station, avg(n) AS avg_daily FROM d GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY avg_daily DESC, station) AS rank FROM a)
SELECT rank::INTEGER AS rank, r.station, s.stop_name, s.Borough, avg_daily
FROM r LEFT JOIN stations s ON r.station = s.stop_id WHERE rank <= 10
"""


def station_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station key and display label ``station (Borough)`` for every stop id seen in stop events."""
    ids = read_table(spark, tables_dir, "subway_stops").select("stop_id").distinct()
    ids = ids.withColumn("station", station_id("stop_id"))
    stations = read_table(spark, tables_dir, "stations")
    out = joins.join_dimension(ids, stations, "station", "stop_id", {"Borough": "Borough"})
    return out.select("stop_id", "station", "Borough",
                      F.concat(F.col("station"), F.lit(" ("), F.col("Borough"), F.lit(")")).alias("label"))


STATION_LABELS_SQL = """
WITH i AS (SELECT DISTINCT stop_id, regexp_replace(stop_id, '[NS]$', '') AS station FROM subway_stops)
SELECT i.stop_id, i.station, s.Borough, i.station || ' (' || s.Borough || ')' AS label
FROM i LEFT JOIN stations s ON i.station = s.stop_id
"""


def trip_stop_lookup(spark: SparkSession, tables_dir: str, trip_uid: str | None = None) -> DataFrame:
    """All stop events of one subway trip in time order (exact match on ``trip_uid``).

    Without a ``trip_uid`` the lookup uses the smallest trip id present in the stop table.
    """
    stops = read_table(spark, tables_dir, "subway_stops")
    key = F.lit(trip_uid) if trip_uid is not None else scalar_stat(stops, F.min("trip_uid"))
    return stops.filter(F.col("trip_uid") == key).orderBy(F.col("arrival_time").asc_nulls_last(), F.col("stop_id"))


TRIP_STOP_LOOKUP_SQL = """
SELECT * FROM subway_stops WHERE trip_uid = (SELECT min(trip_uid) FROM subway_stops)
ORDER BY arrival_time NULLS LAST, stop_id
"""


def subway_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive trains calling at each stop (direction kept), per local arrival hour.

    Repeated event rows are counted once. Consecutive calls are taken within one stop and service
    date, so a window never spans more than one day of one platform. One row per (stop_id, hour):
    headways counted, their mean and exact median in seconds.
    """
    stops = read_table(spark, tables_dir, "subway_stops").select("trip_uid", "stop_id", "date", "arrival_time")
    calls = stops.filter(F.col("arrival_time").isNotNull()).dropDuplicates()
    w = Window.partitionBy("stop_id", "date").orderBy("arrival_time", "trip_uid")
    gaps = calls.withColumn("headway", (F.col("arrival_time") - F.lag("arrival_time").over(w)).cast("double"))
    gaps = gaps.filter(F.col("headway").isNotNull()).withColumn("hour", F.hour(epoch_to_local("arrival_time")))
    stats = gaps.groupBy("stop_id", "hour").agg(F.count(F.lit(1)).alias("headways"), F.avg("headway").alias("mean_headway_s"))
    medians = group_quantiles(gaps, ["stop_id", "hour"], "headway", [0.5], ["median_headway_s"])
    return stats.join(medians, ["stop_id", "hour"], "left")


SUBWAY_HEADWAYS_SQL = """
WITH c AS (SELECT DISTINCT trip_uid, stop_id, date, arrival_time FROM subway_stops WHERE arrival_time IS NOT NULL),
g AS (SELECT stop_id, hour(timezone('America/New_York', to_timestamp(arrival_time)))::INTEGER AS hour,
             (arrival_time - lag(arrival_time) OVER (PARTITION BY stop_id, date ORDER BY arrival_time, trip_uid))::DOUBLE AS headway
      FROM c)
SELECT stop_id, hour, count(*) AS headways, avg(headway) AS mean_headway_s, quantile_cont(headway, 0.5) AS median_headway_s
FROM g WHERE headway IS NOT NULL GROUP BY 1, 2
"""


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile trip minutes per pickup zone, dropoff zone and pickup hour.

    Yellow and ride-hail trips are pooled; durations come from pickup and dropoff times, and only
    positive durations count. Exact quantiles in bounded memory per group, so a busy zone pair is
    never sorted inside one task.
    """
    yellow = read_table(spark, tables_dir, "yellow_trips").select(
        "PULocationID", "DOLocationID", F.col("tpep_pickup_datetime").alias("pickup"),
        F.col("tpep_dropoff_datetime").alias("dropoff"))
    hail = read_table(spark, tables_dir, "hail_trips").select(
        "PULocationID", "DOLocationID", F.col("pickup_datetime").alias("pickup"), F.col("dropoff_datetime").alias("dropoff"))
    trips = yellow.unionByName(hail).select(
        "PULocationID", "DOLocationID", F.hour("pickup").alias("hour"),
        minutes_between("pickup", "dropoff").alias("minutes")).filter(F.col("minutes") > 0)
    counts = trips.groupBy("PULocationID", "DOLocationID", "hour").agg(F.count(F.lit(1)).alias("trips"))
    q = group_quantiles(trips, ["PULocationID", "DOLocationID", "hour"], "minutes", [0.5, 0.9],
                        ["median_minutes", "p90_minutes"])
    return counts.join(q, ["PULocationID", "DOLocationID", "hour"], "left")


ZONE_PAIR_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, hour(tpep_pickup_datetime) AS hour,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS minutes FROM yellow_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, hour(pickup_datetime), date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7
  FROM hail_trips)
SELECT PULocationID, DOLocationID, hour::INTEGER AS hour, count(*) AS trips, quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes
FROM t WHERE minutes > 0 GROUP BY 1, 2, 3
"""
