"""The subway as a network: observed running times between stations and what can be reached in which time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.codes import station_id
from metroflux.operators.quantiles import exact_quantiles
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table


def station_runs(stops: DataFrame) -> DataFrame:
    """(``from_station``, ``to_station``, ``seconds``) for every run of a train from one station to the next.

    A missing arrival or departure takes the other's value. Repeated rows count once; runs within a station
    and runs that take no time are left out.
    """
    arrival, departure = F.coalesce("arrival_time", "departure_time"), F.coalesce("departure_time", "arrival_time")
    calls = stops.select("trip_uid", "stop_id", arrival.alias("arrival"), departure.alias("departure")).filter(F.col("arrival").isNotNull()).distinct()
    trip = Window.partitionBy("trip_uid").orderBy("arrival", "departure", "stop_id")
    runs = calls.select(station_id("stop_id").alias("from_station"), station_id(F.lead("stop_id").over(trip)).alias("to_station"),
                        (F.lead("arrival").over(trip) - F.col("departure")).cast("double").alias("seconds"))
    return runs.filter((F.col("from_station") != F.col("to_station")) & (F.col("seconds") > 0))


def subway_segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical (median) and slow (90th percentile) running seconds between consecutive stations, per direction."""
    ends = ["from_station", "to_station"]
    runs = materialize(spark, station_runs(read_table(spark, tables_dir, "subway_stops")), "station_runs")
    counts = runs.groupBy(*ends).agg(F.count(F.lit(1)).alias("runs"))
    return counts.join(exact_quantiles(runs, ends, "seconds", [0.5, 0.9], ["median_s", "p90_s"]), ends)


SUBWAY_SEGMENT_TIMES_SQL = """
WITH c AS (SELECT DISTINCT trip_uid, stop_id, coalesce(arrival_time, departure_time) AS a, coalesce(departure_time, arrival_time) AS d FROM subway_stops),
r AS (SELECT regexp_replace(stop_id, '[NS]$', '') AS from_station, regexp_replace(lead(stop_id) OVER t, '[NS]$', '') AS to_station, lead(a) OVER t - d AS s
      FROM c WHERE a IS NOT NULL WINDOW t AS (PARTITION BY trip_uid ORDER BY a, d, stop_id))
SELECT from_station, to_station, count(*) AS runs, quantile_cont(s::DOUBLE, 0.5) AS median_s, quantile_cont(s::DOUBLE, 0.9) AS p90_s
FROM r WHERE from_station <> to_station AND s > 0 GROUP BY 1, 2
"""


def shortest_times(links: DataFrame, origin: str, steps: int = 6) -> DataFrame:
    """(``station``, ``seconds``, ``links``) of every station that can be reached from ``origin``.

    ``links`` has ``from_station``, ``to_station`` and ``seconds`` (above 0). Stations reached sooner than before pass
    that on along their links, ``steps`` links per stored round, until no time falls any more. ``links`` of the result is
    the smallest number of links among the quickest ways.
    """
    spark = links.sparkSession
    ends = links.select(F.explode(F.array("from_station", "to_station")).alias("from_station")).distinct()
    # A link from each station to itself keeps what is known beside what is new.
    stay = ends.select("from_station", F.col("from_station").alias("to_station"), F.lit(0.0).alias("seconds"), F.lit(0).alias("n"))
    hops = materialize(spark, links.select("from_station", "to_station", "seconds", F.lit(1).alias("n")).union(stay), "station_hops")
    best = spark.createDataFrame([(origin, (0.0, 0))], "station string, way struct<seconds: double, links: int>")
    fresh = best
    while not fresh.isEmpty():
        ways = fresh
        for _ in range(steps):
            onward = ways.join(hops, F.col("station") == F.col("from_station")).select(
                F.col("to_station").alias("station"), F.struct((F.col("way.seconds") + F.col("seconds")).alias("seconds"), (F.col("way.links") + F.col("n")).alias("links")).alias("way"))
            ways = onward.groupBy("station").agg(F.min("way").alias("way"))
        old = best.select("station", F.col("way").alias("old"))
        moved = ways.join(old, "station", "full").select("station", F.least("way", "old").alias("way"), (F.col("old").isNull() | (F.col("way") < F.col("old"))).alias("fresh"))
        stored = materialize(spark, moved, "shortest_times")
        best, fresh = stored.select("station", "way"), stored.filter("fresh").select("station", "way")
    return best.select("station", "way.seconds", "way.links")


def station_reach(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Shortest riding time from one station to all that can be reached; by default from the one with the most stop events."""
    if origin is None:
        events = read_table(spark, tables_dir, "subway_stops").groupBy(station_id("stop_id").alias("station")).count()
        busiest = events.filter(F.col("station").isNotNull()).orderBy(F.desc("count"), "station").first()
        if busiest is None:
            return spark.createDataFrame([], "station string, seconds double, links int")
        origin = busiest["station"]
    links = materialize(spark, subway_segment_times(spark, tables_dir).select("from_station", "to_station", F.col("median_s").alias("seconds")), "station_links")
    return shortest_times(links, origin)
