"""Reports across all transport modes: monthly use per borough, bus service over the years, waiting
times, and the links between the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.codes import station_id
from metroflux.functions.time import seconds_between
from metroflux.operators import geo, series
from metroflux.operators.forecast import forecast
from metroflux.operators.joins import bounded_broadcast, join_dimension
from metroflux.session import output_path
from metroflux.sources.sinks import materialize, write_parquet
from metroflux.sources.tables import read_table

SYSTEMWIDE = "Systemwide"


def first_of_month(when) -> Column:
    return F.trunc(F.to_date(when), "month")


def bus_rows(metrics: DataFrame) -> DataFrame:
    """Rows of single routes; those that sum up the whole system are left out."""
    total = F.lit(False)
    for c in ("borough", "route_id", "trip_type"):
        total = total | F.col(c).eqNullSafe(F.lit(SYSTEMWIDE))
    return metrics.filter(~total)


# --- use of every mode ------------------------------------------------------------------------

def _taxi_use(trips: DataFrame, pickup: str, mode: str, zones: DataFrame) -> DataFrame:
    """Trips per month and borough; they are counted per zone first, so the zone join meets few rows."""
    counts = trips.groupBy(first_of_month(pickup).alias("month"), F.col("PULocationID").alias("LocationID")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return counts.join(zones, "LocationID").select("month", F.col("Borough").alias("borough"), F.lit(mode).alias("mode"), "n")


def mobility_by_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of each taxi service, subway trips calling and buses run, per month and borough.

    A subway trip counts once in each borough and month where it calls. Modes without rows show 0.
    """
    zones = bounded_broadcast(read_table(spark, tables_dir, "taxi_zones").select("LocationID", "Borough"))
    stations = bounded_broadcast(read_table(spark, tables_dir, "stations").select(F.col("stop_id").alias("station"), F.col("Borough").alias("borough")))
    calls = read_table(spark, tables_dir, "subway_stops").filter(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z")).select(
        F.trunc(F.col("date").try_cast("date"), "month").alias("month"), station_id("stop_id").alias("station"), "trip_uid")
    subway = calls.join(stations, "station").groupBy("month", "borough").agg(F.count_distinct("trip_uid").cast("double").alias("n"))
    buses = bus_rows(read_table(spark, tables_dir, "bus_metrics")).groupBy(first_of_month("month").alias("month"), "borough").agg(F.sum("actual_number_of_buses").alias("n"))
    use = (_taxi_use(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime", "yellow", zones)
           .union(_taxi_use(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", "green", zones))
           .union(_taxi_use(read_table(spark, tables_dir, "hail_trips"), "pickup_datetime", "hail", zones))
           .union(subway.select("month", "borough", F.lit("subway"), "n"))
           .union(buses.select("month", "borough", F.lit("buses"), "n"))
           .filter(F.col("borough").isNotNull() & F.col("month").isNotNull()))

    def of(mode: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("mode") == mode, F.col("n"))), F.lit(0.0))

    out = use.groupBy("month", "borough").agg(*[of(m).cast("long").alias(m) for m in ("yellow", "green", "hail", "subway")], of("buses").alias("buses"))
    street = F.col("yellow") + F.col("green")
    return out.withColumn("street_share", F.try_divide(street.cast("double"), street + F.col("hail")))


MOBILITY_BY_BOROUGH_MONTH_SQL = """
WITH u AS (
  SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month, Borough AS borough, 'yellow' AS mode, count(*)::DOUBLE AS n
  FROM yellow_trips JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', lpep_pickup_datetime)::DATE, Borough, 'green', count(*)
  FROM green_trips JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', pickup_datetime)::DATE, Borough, 'hail', count(*)
  FROM hail_trips JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', TRY_CAST(date AS DATE))::DATE, s.Borough, 'subway', count(DISTINCT trip_uid)
  FROM subway_stops c JOIN stations s ON regexp_replace(c.stop_id, '[NS]$', '') = s.stop_id
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', month)::DATE, borough, 'buses', sum(actual_number_of_buses) FROM bus_metrics
  WHERE borough IS DISTINCT FROM 'Systemwide' AND route_id IS DISTINCT FROM 'Systemwide' AND trip_type IS DISTINCT FROM 'Systemwide' GROUP BY 1, 2),
p AS (SELECT month, borough, coalesce(sum(n) FILTER (mode = 'yellow'), 0)::BIGINT AS yellow, coalesce(sum(n) FILTER (mode = 'green'), 0)::BIGINT AS green,
  coalesce(sum(n) FILTER (mode = 'hail'), 0)::BIGINT AS hail, coalesce(sum(n) FILTER (mode = 'subway'), 0)::BIGINT AS subway,
  coalesce(sum(n) FILTER (mode = 'buses'), 0)::DOUBLE AS buses
  FROM u WHERE borough IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT *, (yellow + green) / nullif(yellow + green + hail, 0) AS street_share FROM p
"""


# --- bus service over the years ----------------------------------------------------------------

def bus_service_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buses run per month and borough beside the month and the year before, with shares of each month's total.

    The shares of earlier values divide by their total over the current month's boroughs.
    """
    buses = bus_rows(read_table(spark, tables_dir, "bus_metrics")).groupBy(first_of_month("month").alias("month"), "borough").agg(
        F.sum("actual_number_of_buses").alias("buses"))
    # A single column holds all months of a borough, so the earlier values need no further join.
    history = F.map_from_entries(F.collect_list(F.struct("month", "buses")).over(Window.partitionBy("borough")))
    out = buses.withColumn("history", history)
    for name, months in (("1_month", 1), ("1_year", 12)):
        out = out.withColumn(f"buses__{name}_ago", F.try_element_at("history", F.add_months("month", -months)))
    out = out.withColumn("change_1_year", F.col("buses") - F.col("buses__1_year_ago"))
    for after in ("", "__1_month_ago", "__1_year_ago"):
        out = out.withColumn(f"share{after}", F.try_divide(F.col(f"buses{after}"), F.sum(f"buses{after}").over(Window.partitionBy("month"))))
    return out.drop("history")


BUS_SERVICE_YEAR_OVER_YEAR_SQL = """
WITH b AS (
  SELECT date_trunc('month', month)::DATE AS month, borough, sum(actual_number_of_buses) AS buses FROM bus_metrics
  WHERE borough <> 'Systemwide' AND route_id <> 'Systemwide' AND trip_type <> 'Systemwide' GROUP BY 1, 2),
j AS (
  SELECT b.*, m.buses AS buses__1_month_ago, y.buses AS buses__1_year_ago FROM b
  LEFT JOIN b m ON m.borough = b.borough AND m.month = b.month - INTERVAL 1 MONTH
  LEFT JOIN b y ON y.borough = b.borough AND y.month = b.month - INTERVAL 1 YEAR)
SELECT *, buses - buses__1_year_ago AS change_1_year, buses / nullif(sum(buses) OVER w, 0) AS share,
  buses__1_month_ago / nullif(sum(buses__1_month_ago) OVER w, 0) AS share__1_month_ago,
  buses__1_year_ago / nullif(sum(buses__1_year_ago) OVER w, 0) AS share__1_year_ago
FROM j WINDOW w AS (PARTITION BY month)
"""


def zone_mobility_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups of each taxi service, subway stations with their train calls, and bus stops inside the shape, for every taxi zone.

    Where shapes overlap, a station or stop counts in each of them.
    """
    zones = read_table(spark, tables_dir, "taxi_zones").select("LocationID", "Borough", "Zone")
    shapes = read_table(spark, tables_dir, "zone_shapes").select("LocationID", geo.reproject_geometry(F.col("geometry")).alias("shape"))
    calls = read_table(spark, tables_dir, "subway_stops").groupBy(station_id("stop_id").alias("stop_id")).agg(F.count(F.lit(1)).alias("calls"))
    stations = read_table(spark, tables_dir, "stations").join(calls, "stop_id", "left").select(
        F.col("stop_lon").alias("x"), F.col("stop_lat").alias("y"), F.lit(1).alias("stations"), F.coalesce("calls", F.lit(0)).alias("subway_calls"), F.lit(0).alias("bus_stops"))
    stops = read_table(spark, tables_dir, "bus_stops").select(F.col("Longitude").alias("x"), F.col("Latitude").alias("y"), F.lit(0), F.lit(0), F.lit(1))
    inside = ["stations", "subway_calls", "bus_stops"]
    places = materialize(spark, stations.union(stops).groupBy("x", "y").agg(*[F.sum(c).alias(c) for c in inside]), "located_stops")
    hits = geo.polygon_hits(places, "x", "y", shapes, "shape", ["LocationID"], cell=0.01)
    out = zones.join(hits.join(places, ["x", "y"]).groupBy("found.LocationID").agg(*[F.sum(c).alias(c) for c in inside]), "LocationID", "left")
    fleets = {"yellow": "yellow_trips", "green": "green_trips", "hail": "hail_trips"}
    for name, table in fleets.items():
        out = out.join(read_table(spark, tables_dir, table).groupBy(F.col("PULocationID").alias("LocationID")).agg(F.count(F.lit(1)).alias(name)), "LocationID", "left")
    return out.select("LocationID", "Borough", "Zone", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*fleets, *inside)])


def bus_speed_outlook(spark: SparkSession, tables_dir: str, periods: int = 12) -> DataFrame:
    """Mean monthly bus speed per borough, forecast ``periods`` months ahead with an 80% band; lasting changes of the trend are followed."""
    speeds = bus_rows(read_table(spark, tables_dir, "bus_metrics")).groupBy("borough", first_of_month("month").alias("month")).agg(F.avg("average_speed").alias("speed"))
    return forecast(speeds, "borough", "month", "speed", periods)


# --- waiting times -----------------------------------------------------------------------------

def pickup_wait_levels(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Share of ride-hail passengers picked up within a given wait, per licence, over equal-width bins.

    All licences share the bins, which run from the smallest to the largest wait; empty bins are listed.
    """
    waits = read_table(spark, tables_dir, "hail_trips").select(
        "hvfhs_license_num", seconds_between("request_datetime", "pickup_datetime").cast("double").alias("wait")).filter("wait >= 0")
    low, high = waits.agg(F.min("wait"), F.max("wait")).first()
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + (high - low) * i / bins for i in range(bins)] + [high] if low is not None else [0.0] * (bins + 1)
    place = sum(((F.col("wait") >= F.lit(e)).cast("int") for e in edges[1:-1]), F.lit(0))
    counts = waits.groupBy("hvfhs_license_num", place.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
    per_bin = F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == i, F.col("trips"))), F.lit(0)) for i in range(bins)])
    rows = counts.groupBy("hvfhs_license_num").agg(F.sum("trips").alias("own"), per_bin.alias("levels"))
    rows = rows.withColumn("all", F.sum("own").over(Window.partitionBy(F.lit(1))))  # one row per licence
    so_far = F.aggregate(F.slice("levels", 1, F.col("bin") + 1), F.lit(0).cast("long"), lambda total, n: total + n)
    limits = F.array(*[F.lit(float(e)) for e in edges])
    return (rows.select("*", F.posexplode("levels").alias("bin", "trips")).withColumn("trips_so_far", so_far)
            .select("hvfhs_license_num", "bin", F.get(limits, F.col("bin")).alias("from_s"), F.get(limits, F.col("bin") + 1).alias("to_s"), "trips", "trips_so_far",
                    (F.col("trips") / F.col("all")).alias("share"), (F.col("trips_so_far") / F.col("own")).alias("share_so_far")))


PICKUP_WAIT_LEVELS_SQL = """
WITH w AS (SELECT hvfhs_license_num, date_diff('microsecond', request_datetime, pickup_datetime) / 1e6 AS wait FROM hail_trips
           WHERE pickup_datetime >= request_datetime),
r AS (SELECT CASE WHEN min(wait) = max(wait) THEN min(wait) - 0.5 ELSE min(wait) END AS low,
             CASE WHEN min(wait) = max(wait) THEN max(wait) + 0.5 ELSE max(wait) END AS high FROM w),
e AS (SELECT i::INTEGER AS bin, low + (high - low) * i / 20 AS from_s, CASE WHEN i = 19 THEN high ELSE low + (high - low) * (i + 1) / 20 END AS to_s
      FROM r, range(20) t(i)),
g AS (SELECT l.hvfhs_license_num, e.*, (SELECT count(*) FROM w WHERE w.hvfhs_license_num = l.hvfhs_license_num AND wait >= from_s
             AND (wait < to_s OR bin = 19)) AS trips
      FROM (SELECT DISTINCT hvfhs_license_num FROM w) l, e)
SELECT hvfhs_license_num, bin, from_s, to_s, trips, (sum(trips) OVER s)::BIGINT AS trips_so_far, trips / sum(trips) OVER () AS share,
  sum(trips) OVER s / sum(trips) OVER (PARTITION BY hvfhs_license_num) AS share_so_far
FROM g WINDOW s AS (PARTITION BY hvfhs_license_num ORDER BY bin)
"""


# --- links between tables ------------------------------------------------------------------------

#: (child table, child column, parent table, parent column)
TABLE_LINKS = (
    *((trips, key, "taxi_zones", "LocationID") for trips in ("yellow_trips", "green_trips", "hail_trips") for key in ("PULocationID", "DOLocationID")),
    ("taxi_zones", "LocationID", "zone_shapes", "LocationID"),
    ("subway_stops", "trip_uid", "subway_trips", "trip_uid"),
    ("subway_trips", "trip_uid", "subway_stops", "trip_uid"),
    ("subway_stops", "stop_id", "stations", "stop_id"),
    ("bus_metrics", "route_id", "bus_stops", "route_id"),
)


def orphan_rows(child: DataFrame, key: Column, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is no value of the parent column, with the key as ``missing_key``."""
    known = parent.select(F.col(parent_column).alias("missing_key")).distinct()
    return child.withColumn("missing_key", key).filter(F.col("missing_key").isNotNull()).join(known, "missing_key", "left_anti")


def warehouse_integrity_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per link between two tables: rows with a key, those whose key the other table lacks, and how many keys that are.

    The rows without a partner are written to ``quarantine_dir``, one folder per link.
    """
    quarantine_dir = quarantine_dir or output_path(spark, "quarantine")
    found = []
    for table, column, parent, parent_column in TABLE_LINKS:
        child = read_table(spark, tables_dir, table)
        key = station_id(column) if parent == "stations" else F.when(F.col(column) != SYSTEMWIDE, F.col(column)) if table == "bus_metrics" else F.col(column)
        path = write_parquet(orphan_rows(child, key, read_table(spark, tables_dir, parent), parent_column), f"{quarantine_dir}/{table}.{column}")
        rows = child.agg(F.count(key)).first()[0]
        orphans, missing = spark.read.parquet(path).agg(F.count("missing_key"), F.count_distinct("missing_key")).first()
        found.append((f"{table}.{column}", f"{parent}.{parent_column}", rows, orphans, missing))
    return spark.createDataFrame(found, "child string, parent string, rows bigint, orphans bigint, missing_keys bigint")


def _link_sql(table: str, column: str, parent: str, parent_column: str) -> str:
    key = f"regexp_replace({column}, '[NS]$', '')" if parent == "stations" else f"nullif({column}, '{SYSTEMWIDE}')" if table == "bus_metrics" else column
    lost = f"k NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)"
    return (f"SELECT '{table}.{column}' AS child, '{parent}.{parent_column}' AS parent, count(k) AS rows, count(k) FILTER ({lost}) AS orphans, "
            f"count(DISTINCT k) FILTER ({lost}) AS missing_keys FROM (SELECT {key} AS k FROM {table})")


WAREHOUSE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_link_sql(*link) for link in TABLE_LINKS)


def demand_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How yellow-taxi and ride-hail demand move together over time in each pickup borough.

    Per borough and day from 2024 on: trips of both, smoothed levels over a centred week of rows, and the
    correlation, covariance and shape of the distribution over the last 28 rows.
    """
    zones = read_table(spark, tables_dir, "taxi_zones").filter(F.col("Borough").isNotNull())

    def trips(table: str, time: str, yellow: int) -> DataFrame:
        days = read_table(spark, tables_dir, table).select("PULocationID", F.to_date(time).alias("day")).filter("day >= DATE '2024-01-01'")
        located = join_dimension(days, zones, "PULocationID", "LocationID", {"Borough": "borough"}, how="inner")
        return located.groupBy("borough", "day").agg(F.count(F.lit(1)).alias("n")).select("borough", "day", (F.col("n") * yellow).alias("y"), (F.col("n") * (1 - yellow)).alias("h"))

    days = trips("yellow_trips", "tpep_pickup_datetime", 1).union(trips("hail_trips", "pickup_datetime", 0))
    days = days.groupBy("borough", "day").agg(F.sum("y").alias("yellow"), F.sum("h").alias("hail"))
    smooth = series.rolling_frame(days, ["borough"], ["day"], 3, 3, {"yellow_median": ("median", "yellow"), "hail_p90": ("quantile", "hail", 0.9)})
    shape = {"corr": ("corr", "yellow", "hail"), "cov": ("cov", "yellow", "hail"), "hail_skew": ("skew", "hail"), "hail_kurt": ("kurt", "hail")}
    # Rounded, so that a symmetric month has a skewness of 0 and not of what rounding leaves.
    return series.rolling_frame(smooth, ["borough"], ["day"], 27, 0, shape).withColumns({c: F.round(c, 12) for c in shape})


DEMAND_COMOVEMENT_SQL = """
WITH t AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, 1 AS y, 0 AS h FROM yellow_trips
           UNION ALL SELECT PULocationID, CAST(pickup_datetime AS DATE), 0, 1 FROM hail_trips),
d AS (SELECT Borough AS borough, day, sum(y)::BIGINT AS yellow, sum(h)::BIGINT AS hail FROM t JOIN taxi_zones ON PULocationID = LocationID
      WHERE Borough IS NOT NULL AND day >= DATE '2024-01-01' GROUP BY ALL)
SELECT borough, day, yellow, hail, CASE WHEN count(*) OVER near = 7 THEN median(yellow) OVER near END AS yellow_median,
  CASE WHEN count(*) OVER near = 7 THEN quantile_cont(hail, 0.9) OVER near END AS hail_p90,
  CASE WHEN count(*) OVER past = 28 AND stddev_pop(yellow) OVER past > 0 AND stddev_pop(hail) OVER past > 0 THEN round(corr(yellow, hail) OVER past, 12) END AS corr,
  CASE WHEN count(*) OVER past = 28 THEN round(covar_samp(yellow, hail) OVER past, 12) END AS cov,
  CASE WHEN count(*) OVER past = 28 AND stddev_pop(hail) OVER past > 0 THEN round(skewness(hail) OVER past, 12) END AS hail_skew,
  CASE WHEN count(*) OVER past = 28 AND stddev_pop(hail) OVER past > 0 THEN round(kurtosis(hail) OVER past, 12) END AS hail_kurt
FROM d WINDOW near AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
              past AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""
