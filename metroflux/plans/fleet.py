"""How vehicles are used: trips under way at once, trips that could share a car, and waiting times per base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.time import seconds_between
from metroflux.operators.quantiles import exact_quantiles
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

#: Zone numbers that stand for no place in the city: unknown, and outside it.
NO_ZONE = (264, 265)


# --- trips under way -----------------------------------------------------------------------------

def busiest_moments(trips: DataFrame) -> DataFrame:
    """(``fleet``, ``day``, ``peak``, ``peak_at``, ``vehicle_hours``) from trips with ``fleet``, ``start`` and ``end``.

    Trips are cut at midnight. Starts and ends are added up per moment first, so the running count over a day
    meets each moment once, however many trips there are.
    """
    day = F.explode(F.sequence(F.to_date("start"), F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))))
    pieces = trips.filter(F.col("end") > F.col("start")).select("fleet", "start", "end", day.alias("day"))
    midnight, length = F.col("day").cast("timestamp_ntz"), 86_400_000_000

    def place(time: str) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(length), F.timestamp_diff("MICROSECOND", midnight, F.col(time))))

    pieces = pieces.select("fleet", "day", place("start").alias("a"), place("end").alias("b"))
    changes = F.inline(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n"), (F.col("b") - F.col("a")).alias("used")),
                               F.struct(F.col("b").alias("at"), F.lit(-1).alias("n"), F.lit(0).cast("long").alias("used"))))
    moments = pieces.select("fleet", "day", changes).groupBy("fleet", "day", "at").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))
    now = moments.withColumn("now", F.sum("n").over(Window.partitionBy("fleet", "day").orderBy("at")))
    top = F.max(F.struct("now", (-F.col("at")).alias("early")))
    return now.groupBy("fleet", "day").agg(top.alias("top"), F.sum("used").alias("used")).select(
        "fleet", "day", F.col("top.now").alias("peak"), F.timestamp_add("MICROSECOND", -F.col("top.early"), midnight).alias("peak_at"), (F.col("used") / 3.6e9).alias("vehicle_hours"))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest number of trips under way at once per fleet and day: the fewest vehicles that could have served them."""
    def trips(table: str, fleet: Column, start: str, end: str) -> DataFrame:
        return read_table(spark, tables_dir, table).distinct().select(fleet.alias("fleet"), F.col(start).alias("start"), F.col(end).alias("end"))

    return busiest_moments(trips("yellow_trips", F.lit("yellow"), "tpep_pickup_datetime", "tpep_dropoff_datetime")
                           .union(trips("green_trips", F.lit("green"), "lpep_pickup_datetime", "lpep_dropoff_datetime"))
                           .union(trips("hail_trips", F.col("hvfhs_license_num"), "pickup_datetime", "dropoff_datetime")))


TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT 'yellow' AS fleet, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM (SELECT DISTINCT * FROM yellow_trips)
           UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_trips)
           UNION ALL SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM hail_trips)),
d AS (SELECT fleet, a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM t WHERE b > a),
p AS (SELECT fleet, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
e AS (SELECT fleet, day, moment, sum(n) AS n FROM (SELECT fleet, day, a AS moment, 1 AS n FROM p UNION ALL SELECT fleet, day, b, -1 FROM p) GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY fleet, day ORDER BY moment) AS now FROM e),
m AS (SELECT fleet, day, max(now) AS peak FROM r GROUP BY ALL)
SELECT fleet, day::DATE AS day, peak::BIGINT AS peak, (SELECT min(moment) FROM r WHERE r.fleet = m.fleet AND r.day = m.day AND now = peak) AS peak_at,
  (SELECT sum(date_diff('microsecond', a, b)) / 3.6e9 FROM p WHERE p.fleet = m.fleet AND p.day = m.day) AS vehicle_hours
FROM m
"""


# --- shared vehicles -----------------------------------------------------------------------------

def pooling_potential(spark: SparkSession, tables_dir: str, window: float = 10.0) -> DataFrame:
    """Ride-hail trips each pickup zone could save if two parties with the same way, at most ``window`` minutes apart, shared a car.

    In a row of trips that each follow the last one within the window, neighbours pair up: half of the row, rounded down, is saved.
    """
    trips = read_table(spark, tables_dir, "hail_trips").distinct().filter(
        ~F.col("shared_match_flag").eqNullSafe("Y") & ~F.col("PULocationID").isin(*NO_ZONE) & ~F.col("DOLocationID").isin(*NO_ZONE))
    way = ["PULocationID", "DOLocationID"]
    moments = trips.groupBy(*way, "pickup_datetime").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*way).orderBy("pickup_datetime")
    gap = seconds_between(F.lag("pickup_datetime").over(order), "pickup_datetime")
    rows = moments.withColumn("breaks", F.coalesce(gap > window * 60, F.lit(True)).cast("long")).withColumn("row", F.sum("breaks").over(order))
    saved = rows.groupBy(*way, "row").agg(F.sum("n").alias("n"))
    return saved.groupBy("PULocationID").agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("saved")).withColumn("saved_share", F.col("saved") / F.col("trips"))


# --- waiting times per base ----------------------------------------------------------------------

def wait_percentiles_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles of the seconds between request and pickup per originating base, and the waits outside the middle 90%.

    Trips without a base form one group, which may be far larger than any other; a base without any wait has no percentiles.
    """
    base, names = "originating_base_num", ["p05", "p25", "p50", "p75", "p95"]
    waits = read_table(spark, tables_dir, "hail_trips").select(base, seconds_between("request_datetime", "pickup_datetime").alias("wait"))
    levels = materialize(spark, exact_quantiles(waits, [base], "wait", [0.05, 0.25, 0.5, 0.75, 0.95], names), "wait_percentiles").withColumnRenamed(base, "of")
    outside = F.count_if((F.col("wait") < F.col("p05")) | (F.col("wait") > F.col("p95")))
    # Only the two limits travel with the waits; adding up before the shuffle keeps the large group spread out.
    counts = waits.join(levels.select("of", "p05", "p95"), F.col(base).eqNullSafe(F.col("of")), "left").groupBy(base).agg(
        F.count("wait").alias("trips"), F.min("wait").alias("min_s"), F.max("wait").alias("max_s"), outside.alias("outside"))
    return counts.join(levels, F.col(base).eqNullSafe(F.col("of")), "left").select(base, "trips", "min_s", *names, "max_s", "outside")


WAIT_PERCENTILES_BY_BASE_SQL = """
WITH w AS (SELECT originating_base_num AS b, date_diff('microsecond', request_datetime, pickup_datetime) / 1e6 AS s FROM hail_trips),
q AS (SELECT b, count(s) AS trips, min(s) AS lo, max(s) AS hi, quantile_cont(s, [0.05, 0.25, 0.5, 0.75, 0.95]) AS p FROM w GROUP BY b)
SELECT q.b AS originating_base_num, trips, lo AS min_s, p[1] AS p05, p[2] AS p25, p[3] AS p50, p[4] AS p75, p[5] AS p95, hi AS max_s,
  (SELECT count(*) FROM w WHERE w.b IS NOT DISTINCT FROM q.b AND (s < p[1] OR s > p[5])) AS outside
FROM q
"""
