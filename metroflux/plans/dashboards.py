"""Dashboard and chart reports over the trip and bus tables.

Daily licence series (ride-hail trips per licence and pickup date in 2024) feed the series
transforms; the yellow trips feed metric queries, filters, time ranges and time shifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.geohash import geohash_encode
from metroflux.functions.text import money_text
from metroflux.functions.time import epoch_with_offset, floor_to_grain, ntz_literal
from metroflux.operators import charts, dashboard, joins, pivots, series
from metroflux.operators.stats import group_quantiles
from metroflux.sources.tables import read_table

YEAR_START, YEAR_END = "2024-01-01", "2025-01-01"

# Dashboard filters of the yellow metric query.
METRIC_QUERY_FILTERS = [{"col": "payment_type", "op": "IN", "val": [1, 2]},
                        {"col": "fare_amount", "op": ">", "val": 0}]


def daily_licence_series(trips: DataFrame) -> DataFrame:
    """Trips per (hvfhs_license_num, pickup date) for pickups within 2024; repeats counted."""
    in_year = (F.col("pickup_datetime") >= ntz_literal(YEAR_START)) & (F.col("pickup_datetime") < ntz_literal(YEAR_END))
    return (trips.filter(in_year).groupBy("hvfhs_license_num", F.to_date("pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips")))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_licence_series(read_table(spark, tables_dir, "hail_trips").select("hvfhs_license_num", "pickup_datetime"))


DAILY_SERIES_SQL = """
s AS (SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS day, count(*) AS trips FROM hail_trips
      WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01' GROUP BY ALL)
"""


def _with_borough(spark: SparkSession, tables_dir: str, trips: DataFrame, out: str = "borough") -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    return joins.join_dimension(trips, zones, "PULocationID", "LocationID", {"Borough": out})


# --- chart calculations ----------------------------------------------------------------------

def revenue_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly yellow revenue as waterfall steps with running totals and a total row."""
    y = read_table(spark, tables_dir, "yellow_trips")
    monthly = y.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0.0))).alias("revenue"))
    return charts.waterfall(monthly, "month", "revenue")


REVENUE_WATERFALL_SQL = """
WITH m AS (SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month, sum(coalesce(total_amount, 0)) AS change
           FROM yellow_trips GROUP BY 1)
SELECT month, false AS is_total, change,
       coalesce(sum(change) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
       coalesce(sum(change) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + change AS "end"
FROM m
UNION ALL SELECT NULL, true, sum(change), 0, sum(change) FROM m
"""


def latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest daily yellow trip count (2024) and its change against seven days before."""
    y = read_table(spark, tables_dir, "yellow_trips")
    t = F.col("tpep_pickup_datetime")
    daily = (y.filter((t >= ntz_literal(YEAR_START)) & (t < ntz_literal(YEAR_END)))
             .groupBy(F.to_date(t).alias("day")).agg(F.count(F.lit(1)).alias("trips")))
    return charts.latest_change(daily, "day", "trips", 7)


LATEST_CHANGE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM yellow_trips
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01' GROUP BY 1),
l AS (SELECT max(day) AS latest_day FROM d)
SELECT l.latest_day, d1.trips AS latest, coalesce(d7.trips, 0) AS "then",
  CASE WHEN coalesce(d7.trips, 0) = 0 THEN 0.0 ELSE (d1.trips - d7.trips) / abs(d7.trips) END AS change
FROM l LEFT JOIN d d1 ON d1.day = l.latest_day LEFT JOIN d d7 ON d7.day = l.latest_day - 7
"""


def hierarchy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride-hail trips and fares summed at each level of pickup borough and zone."""
    t = read_table(spark, tables_dir, "hail_trips").select("PULocationID", "base_passenger_fare")
    zones = read_table(spark, tables_dir, "taxi_zones")
    t = joins.join_dimension(t, zones, "PULocationID", "LocationID", {"Borough": "Borough", "Zone": "Zone"})
    return charts.hierarchy_totals(t, ["Borough", "Zone"], {"trips": F.count(F.lit(1)),
                                                           "fare": F.sum("base_passenger_fare")})


HIERARCHY_TOTALS_SQL = """
WITH t AS (SELECT z.Borough, z.Zone, base_passenger_fare FROM hail_trips h LEFT JOIN taxi_zones z ON h.PULocationID = z.LocationID)
SELECT 2 AS level, Borough, Zone, count(*) AS trips, sum(base_passenger_fare) AS fare FROM t GROUP BY Borough, Zone
UNION ALL SELECT 1, Borough, NULL, count(*), sum(base_passenger_fare) FROM t GROUP BY Borough
UNION ALL SELECT 0, NULL, NULL, count(*), sum(base_passenger_fare) FROM t
"""


def paired_t_test(spark: SparkSession, tables_dir: str, test: str = "HV0005", control: str = "HV0003") -> DataFrame:
    """Lift and paired t-test of one licence's daily trips against a control licence."""
    return charts.paired_t_test(_series(spark, tables_dir), "hvfhs_license_num", "day", "trips", test, control)


def series_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences ordered by total daily trips, with per-series summary values."""
    return charts.series_order(_series(spark, tables_dir), "hvfhs_license_num", "trips")


SERIES_ORDER_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT row_number() OVER (ORDER BY sum(trips) DESC, hvfhs_license_num)::INTEGER AS position, hvfhs_license_num,
       sum(trips)::BIGINT AS total, min(trips) AS min, max(trips) AS max, avg(trips) AS mean
FROM s GROUP BY hvfhs_license_num
"""


def flow_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tip flow through each zone, counting tips of trips leaving and arriving there."""
    t = read_table(spark, tables_dir, "hail_trips")
    links = t.groupBy("PULocationID", "DOLocationID").agg(F.sum("tips").alias("value"))
    return charts.flow_nodes(links, "PULocationID", "DOLocationID", "value").select(
        F.col("node").alias("zone"), "weight", "links")


FLOW_NODES_SQL = """
WITH l AS (SELECT PULocationID, DOLocationID, sum(tips) AS v FROM hail_trips GROUP BY ALL),
k AS (SELECT * FROM l WHERE v IS NOT NULL AND v <> 0),
e AS (SELECT PULocationID AS zone, v FROM k UNION ALL SELECT DOLocationID, v FROM k)
SELECT zone, sum(v) AS weight, count(*) AS links FROM e GROUP BY 1
"""


def map_cell_stats(spark: SparkSession, tables_dir: str, precision: int = 5) -> DataFrame:
    """Fare statistics of ride-hail pickups per map cell (geohash prefix of the pickup zone centre)."""
    t = read_table(spark, tables_dir, "hail_trips").select("PULocationID", "base_passenger_fare")
    zones = read_table(spark, tables_dir, "taxi_zones")
    cells = zones.select("LocationID", F.substring(geohash_encode("Latitude", "Longitude"), 1, precision).alias("cell"))
    located = joins.join_dimension(t, cells, "PULocationID", "LocationID", {"cell": "cell"}, how="inner")
    located = located.filter(F.col("cell").isNotNull())
    out = located.groupBy("cell").agg(F.count(F.lit(1)).alias("trips"), F.avg("base_passenger_fare").alias("mean_fare"))
    q = group_quantiles(located, ["cell"], "base_passenger_fare", [0.01, 0.05, 0.95, 0.99], ["p1", "p5", "p95", "p99"])
    return out.join(q, "cell", "left").select("cell", "trips", "mean_fare", "p1", "p5", "p95", "p99")


# --- dashboard queries -----------------------------------------------------------------------

def _yellow_with_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_borough(spark, tables_dir, read_table(spark, tables_dir, "yellow_trips"))


def dashboard_metric_query(spark: SparkSession, tables_dir: str, min_trips: int = 5) -> DataFrame:
    """Daily yellow-trip metrics per pickup borough under dashboard filters and a having clause."""
    y = _yellow_with_borough(spark, tables_dir)
    return dashboard.metric_query(
        y, groupby=[F.to_date("tpep_pickup_datetime").alias("day"), F.col("borough")],
        metrics={"trips": "COUNT(*)", "revenue": ("SUM", "total_amount"), "avg_distance": ("AVG", "trip_distance"),
                 "zones": ("COUNT_DISTINCT", "PULocationID"), "max_fare": ("MAX", "fare_amount")},
        filters=METRIC_QUERY_FILTERS, having=F.col("trips") >= min_trips)


_YELLOW_BOROUGH_SQL = """
y AS (SELECT t.*, z.Borough AS borough FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID)
"""

DASHBOARD_METRIC_QUERY_SQL = "WITH " + _YELLOW_BOROUGH_SQL + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, borough, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance, count(DISTINCT PULocationID) AS zones, max(fare_amount) AS max_fare
FROM y WHERE payment_type IN (1, 2) AND fare_amount > 0 GROUP BY 1, 2 HAVING count(*) >= 5
"""


def filter_operator_filters() -> dict:
    """The dashboard filters counted by filter_operator_counts."""
    return {
        "eq": ("store_and_fwd_flag", "==", "N"), "ne": ("store_and_fwd_flag", "!=", "N"),
        "gt": ("fare_amount", ">", 20), "lt": ("fare_amount", "<", 5), "gte": ("fare_amount", ">=", 20),
        "lte": ("fare_amount", "<=", 5), "like": ("store_and_fwd_flag", "LIKE", "Y%"),
        "not_like": ("store_and_fwd_flag", "NOT LIKE", "Y%"), "ilike": ("store_and_fwd_flag", "ILIKE", "n%"),
        "is_null": ("passenger_count", "IS NULL", None), "is_not_null": ("passenger_count", "IS NOT NULL", None),
        "in": ("payment_type", "IN", [1, 2]), "not_in": ("payment_type", "NOT IN", [1, 2]),
        "is_true": ("tip_amount > 0", "IS TRUE", None), "is_false": ("tip_amount > 0", "IS FALSE", None),
        "eq_none": ("passenger_count", "==", None),
    }


def filter_operator_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of yellow trips under each dashboard filter operator (NULL is not a match), in one pass."""
    y = read_table(spark, tables_dir, "yellow_trips")
    filters = filter_operator_filters()
    counts = y.agg(*[F.count_if(F.coalesce(dashboard.filter_predicate(c, op, v), F.lit(False))).alias(name)
                     for name, (c, op, v) in filters.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("filter"), F.col(n).alias("matches"))
                                            for n in filters])))


FILTER_OPERATOR_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS filter, count(*) FILTER (WHERE {cond}) AS matches FROM yellow_trips" for name, cond in [
        ("eq", "store_and_fwd_flag = 'N'"), ("ne", "store_and_fwd_flag <> 'N'"), ("gt", "fare_amount > 20"),
        ("lt", "fare_amount < 5"), ("gte", "fare_amount >= 20"), ("lte", "fare_amount <= 5"),
        ("like", "store_and_fwd_flag LIKE 'Y%'"), ("not_like", "store_and_fwd_flag NOT LIKE 'Y%'"),
        ("ilike", "store_and_fwd_flag ILIKE 'n%'"), ("is_null", "passenger_count IS NULL"),
        ("is_not_null", "passenger_count IS NOT NULL"), ("in", "payment_type IN (1, 2)"),
        ("not_in", "payment_type NOT IN (1, 2)"), ("is_true", "(tip_amount > 0) IS TRUE"),
        ("is_false", "(tip_amount > 0) IS FALSE"), ("eq_none", "passenger_count IS NULL")])

TIME_RANGE_NAMES = ["last_day", "last_week", "last_month", "last_quarter", "last_year", "previous_calendar_week",
                    "previous_calendar_month", "previous_calendar_year", "current_month", "next_week"]


def trips_in_time_range(spark: SparkSession, tables_dir: str, anchor: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Yellow trips within named dashboard time ranges relative to an anchor, counted in one pass."""
    y = read_table(spark, tables_dir, "yellow_trips")
    ranges = {n: dashboard.time_range(n, anchor) for n in TIME_RANGE_NAMES}
    counts = y.agg(*[F.count_if(dashboard.in_time_range("tpep_pickup_datetime", a, b)).alias(n)
                     for n, (a, b) in ranges.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("range_name"), ntz_literal(a).alias("since"), ntz_literal(b).alias("until"),
                 F.col(n).alias("trips")) for n, (a, b) in ranges.items()])))


GRAINS = ["PT1H", "P1D", "P1W", "P1M", "P3M", "P1Y"]


def time_grain_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride-hail pickups per time-grain bucket at hour, day, week, month, quarter and year grains."""
    t = read_table(spark, tables_dir, "hail_trips").select("pickup_datetime")
    buckets = F.array(*[F.struct(F.lit(g).alias("grain"), floor_to_grain("pickup_datetime", g).alias("bucket"))
                        for g in GRAINS])
    return t.select(F.inline(buckets)).groupBy("grain", "bucket").agg(F.count(F.lit(1)).alias("trips"))


TIME_GRAIN_BUCKETS_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, date_trunc('{u}', pickup_datetime) AS bucket, count(*) AS trips FROM hail_trips GROUP BY 2"
    for g, u in [("PT1H", "hour"), ("P1D", "day"), ("P1W", "week"), ("P1M", "month"), ("P3M", "quarter"), ("P1Y", "year")])


def top_series_limit(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Daily yellow pickups for only the busiest pickup zones (ties: smaller id)."""
    y = read_table(spark, tables_dir, "yellow_trips").select("PULocationID", "tpep_pickup_datetime")
    kept = dashboard.series_limit(y, ["PULocationID"], F.count(F.lit(1)), limit)
    return kept.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))


TOP_SERIES_LIMIT_SQL = """
WITH top AS (SELECT PULocationID FROM yellow_trips GROUP BY 1 ORDER BY count(*) DESC, PULocationID LIMIT 5)
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips
FROM yellow_trips WHERE PULocationID IN (SELECT PULocationID FROM top) GROUP BY 1, 2
"""

PAGE_COLUMNS = ["route_id", "month", "period", "borough", "trip_type", "average_speed"]


def page_rows(spark: SparkSession, tables_dir: str, row_offset: int = 100, row_limit: int = 50) -> DataFrame:
    """One sorted page of bus metric rows (position counted over the whole order) and the total row count."""
    b = read_table(spark, tables_dir, "bus_metrics")
    order = [F.col("average_speed").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in b.columns if c != "average_speed"]
    page = dashboard.page_rows(b, order, row_offset, row_limit)
    total = b.select(F.count(F.lit(1))).scalar()
    return page.select(F.col("position").cast("int"), *PAGE_COLUMNS, total.alias("total"))


def time_shift_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily yellow trips per pickup borough beside the value one week earlier."""
    y = _yellow_with_borough(spark, tables_dir)
    daily = y.groupBy(F.to_date("tpep_pickup_datetime").alias("day"), "borough").agg(F.count(F.lit(1)).alias("trips"))
    return dashboard.time_shift_join(daily, "day", ["borough"], ["trips"], 7, "1_week_ago")


TIME_SHIFT_COMPARISON_SQL = "WITH " + _YELLOW_BOROUGH_SQL + """,
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, borough, count(*) AS trips FROM y GROUP BY 1, 2)
SELECT a.day, a.borough, a.trips, b.trips AS trips__1_week_ago
FROM d a LEFT JOIN d b ON b.day = a.day - 7 AND a.borough IS NOT DISTINCT FROM b.borough
"""


def normalize_epoch_times(spark: SparkSession, tables_dir: str, offset_hours: float = -5) -> DataFrame:
    """Subway epoch-second times as timestamps (UTC wall clock plus an hour offset)."""
    s = read_table(spark, tables_dir, "subway_trips")
    return s.select("trip_uid", epoch_with_offset("start_time", offset_hours).alias("start_ts"),
                    epoch_with_offset("last_observed", offset_hours).alias("last_ts"))


NORMALIZE_EPOCH_TIMES_SQL = """
SELECT trip_uid, (TIMESTAMP '1970-01-01' + to_seconds(start_time) - INTERVAL 5 HOUR) AS start_ts,
       (TIMESTAMP '1970-01-01' + to_seconds(last_observed) - INTERVAL 5 HOUR) AS last_ts
FROM subway_trips
"""


def drill_detail(spark: SparkSession, tables_dir: str, day: str = "2024-03-15", borough: str = "Northbury",
                 row_limit: int = 100) -> DataFrame:
    """Raw yellow trips behind one dashboard cell (day, pickup borough), first page."""
    y = _yellow_with_borough(spark, tables_dir)
    cell = (dashboard.combine_filters(METRIC_QUERY_FILTERS)
            & (F.to_date("tpep_pickup_datetime") == F.lit(day).cast("date")) & (F.col("borough") == borough))
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "total_amount"]
    return y.filter(cell).select(*cols).orderBy(*cols).limit(row_limit)


DRILL_DETAIL_SQL = "WITH " + _YELLOW_BOROUGH_SQL + """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, total_amount FROM y
WHERE payment_type IN (1, 2) AND fare_amount > 0 AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-03-15'
  AND borough = 'Northbury'
ORDER BY 1, 2, 3, 4, 5, 6 LIMIT 100
"""


def row_policy_rules() -> list[dict]:
    """Row-level rules of the yellow trip dashboard."""
    return [
        {"clause": "PULocationID IN (132, 138)", "group_key": "zone", "filter_type": "Regular", "roles": ["analyst"]},
        {"clause": "PULocationID = 161", "group_key": "zone", "filter_type": "Regular", "roles": ["analyst"]},
        {"clause": "payment_type = 1", "group_key": "pay", "filter_type": "Regular", "roles": ["analyst"]},
        {"clause": "fare_amount >= 0", "group_key": "base", "filter_type": "Base", "roles": ["admin"]},
    ]


def row_policy_filter(spark: SparkSession, tables_dir: str, role: str = "analyst") -> DataFrame:
    """Yellow trips visible to a role under row-level rules."""
    y = read_table(spark, tables_dir, "yellow_trips")
    visible = dashboard.row_policy_filter(y, row_policy_rules(), role)
    return visible.select("tpep_pickup_datetime", "PULocationID", "payment_type", "fare_amount")


ROW_POLICY_FILTER_SQL = """
SELECT tpep_pickup_datetime, PULocationID, payment_type, fare_amount FROM yellow_trips
WHERE coalesce(PULocationID IN (132, 138) OR PULocationID = 161, false) AND coalesce(payment_type = 1, false)
  AND coalesce(fare_amount >= 0, false)
"""

AD_HOC_SQL = """
SELECT source, to_date(pickup) AS day, count(*) AS trips, sum(fare) AS fares
FROM (
  SELECT 'yellow' AS source, tpep_pickup_datetime AS pickup, fare_amount AS fare FROM {yellow}
  UNION ALL SELECT 'green', lpep_pickup_datetime, fare_amount FROM {green}
  UNION ALL SELECT 'fhvhv', pickup_datetime, base_passenger_fare FROM {fhvhv}
)
WHERE fare >= :min_fare
GROUP BY source, to_date(pickup)
ORDER BY day, source
"""


def ad_hoc_sql(spark: SparkSession, tables_dir: str, sql: str = AD_HOC_SQL, args: dict | None = None,
               row_limit: int | None = 10_000, create_view: str | None = None) -> DataFrame:
    """Run a user's SQL text with bound arguments over the trip tables, with a row limit.

    Tables are referenced as ``{yellow}``, ``{green}`` and ``{fhvhv}``. With ``create_view`` the
    result is also registered as a temporary view of that name.
    """
    tables = {"yellow": read_table(spark, tables_dir, "yellow_trips"),
              "green": read_table(spark, tables_dir, "green_trips"),
              "fhvhv": read_table(spark, tables_dir, "hail_trips")}
    out = dashboard.run_sql(spark, sql, tables, args if args is not None else {"min_fare": 0.0}, row_limit)
    if create_view:
        out.createOrReplaceTempView(create_view)
    return out


def threshold_alert(spark: SparkSession, tables_dir: str, operator: str = ">", threshold: float = 0.0,
                    service_floor: float = 0.8) -> DataFrame:
    """Alert when too many bus route-months deliver under the service floor."""
    b = read_table(spark, tables_dir, "bus_metrics")
    value = F.count_if(F.col("service_delivered") < service_floor).cast("double")
    row = b.agg(value.alias("value"))
    return row.select("value", F.lit(operator).alias("operator"), F.lit(float(threshold)).alias("threshold"),
                      dashboard.threshold_alert(F.col("value"), operator, threshold).alias("triggered"))


THRESHOLD_ALERT_SQL = """
SELECT count(*) FILTER (WHERE service_delivered < 0.8)::DOUBLE AS value, '>' AS operator, 0.0 AS threshold,
       count(*) FILTER (WHERE service_delivered < 0.8) > 0 AS triggered
FROM bus_metrics
"""


# --- series transforms -----------------------------------------------------------------------

def aggregate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-licence statistics of ride-hail base fare, with pickup times of the extremes."""
    t = read_table(spark, tables_dir, "hail_trips").filter(F.col("base_passenger_fare").isNotNull())
    return series.aggregate(t, ["hvfhs_license_num"], {
        "mean": ("mean", "base_passenger_fare"), "median": ("median", "base_passenger_fare"),
        "p75": ("percentile", "base_passenger_fare", 75), "min": ("min", "base_passenger_fare"),
        "max": ("max", "base_passenger_fare"), "sum": ("sum", "base_passenger_fare"),
        "count": ("count", "base_passenger_fare"), "count_nonzero": ("count_nonzero", "base_passenger_fare"),
        "std": ("std", "base_passenger_fare"), "var": ("var", "base_passenger_fare"),
        "argmin": ("argmin", "base_passenger_fare", "pickup_datetime"),
        "argmax": ("argmax", "base_passenger_fare", "pickup_datetime"),
    })


AGGREGATE_STATS_SQL = """
SELECT hvfhs_license_num, avg(f) AS mean, quantile_cont(f, 0.5) AS median, quantile_cont(f, 0.75) AS p75, min(f) AS min,
  max(f) AS max, sum(f) AS sum, count(f) AS count, count(*) FILTER (WHERE f <> 0) AS count_nonzero,
  stddev_pop(f) AS std, var_pop(f) AS var, arg_min(pickup_datetime, (f, pickup_datetime)) AS argmin,
  arg_min(pickup_datetime, (-f, pickup_datetime)) AS argmax
FROM (SELECT hvfhs_license_num, base_passenger_fare AS f, pickup_datetime FROM hail_trips WHERE base_passenger_fare IS NOT NULL)
GROUP BY 1
"""


def pivot_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual buses by borough and trip type with row, column and grand totals."""
    b = read_table(spark, tables_dir, "bus_metrics")
    return series.pivot_with_totals(b, "borough", "trip_type", "actual_number_of_buses").withColumnRenamed(
        "actual_number_of_buses", "actual_buses")


PIVOT_WITH_TOTALS_SQL = """
WITH c AS (SELECT borough, trip_type, sum(actual_number_of_buses) AS v FROM bus_metrics GROUP BY ALL)
SELECT borough, trip_type, v AS actual_buses FROM c
UNION ALL SELECT borough, 'Total', sum(v) FROM c GROUP BY borough
UNION ALL SELECT 'Total', trip_type, sum(v) FROM c GROUP BY trip_type
UNION ALL SELECT 'Total', 'Total', sum(v) FROM c
"""


SERVICE_AGGREGATES = ("count", "count_unique", "sum", "average", "median", "minimum", "maximum", "variance", "deviation",
                      "sum_of_total", "sum_of_row", "sum_of_column")


def bus_service_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buses run by borough, trip type and period under every common aggregate, with subtotals at each level."""
    metrics = read_table(spark, tables_dir, "bus_metrics")
    return pivots.pivot_levels(metrics, ["borough", "trip_type"], ["period"], "actual_number_of_buses", SERVICE_AGGREGATES)


def _service_pivot_sql() -> str:
    """One block per aggregate: cells, row totals over them, then totals of both down the rows."""
    plain = {"count": "count(v)", "count_unique": "count(DISTINCT v)", "sum": "sum(v)", "average": "avg(v)", "median": "median(v)", "minimum": "min(v)",
             "maximum": "max(v)", "variance": "coalesce(var_samp(v), 0)", "deviation": "coalesce(stddev_samp(v), 0)"}
    shares = {"sum_of_total": "", "sum_of_row": "PARTITION BY borough, trip_type", "sum_of_column": "PARTITION BY period"}
    blocks = []
    for name in SERVICE_AGGREGATES:
        how = plain.get(name, "sum(v)")
        share = f"v / nullif(sum(v) OVER ({shares[name]}), 0)" if name in shares else "v"
        blocks.append(f"""
SELECT * FROM (WITH c AS (SELECT borough, trip_type, period, {how}::DOUBLE AS v FROM
                            (SELECT *, actual_number_of_buses AS v FROM bus_metrics WHERE actual_number_of_buses IS NOT NULL) GROUP BY ALL),
  f AS (SELECT 2 AS row_level, 1 AS col_level, borough, trip_type, period, {share} AS v FROM c),
  a AS (SELECT * FROM f UNION ALL SELECT 2, 0, borough, trip_type, NULL, {how} FROM f GROUP BY borough, trip_type)
  SELECT '{name}' AS aggregate, * FROM a
  UNION ALL SELECT '{name}', 1, col_level, borough, NULL, period, {how} FROM a GROUP BY col_level, borough, period
  UNION ALL SELECT '{name}', 0, col_level, NULL, NULL, period, {how} FROM a GROUP BY col_level, period)""")
    return "SELECT aggregate, row_level, col_level, borough, trip_type, period, v::DOUBLE AS value FROM (" + " UNION ALL ".join(blocks) + ")"


BUS_SERVICE_PIVOT_SQL = _service_pivot_sql()


def rolling_window(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    """Seven-row rolling sum and mean of daily ride-hail trips per licence."""
    s = _series(spark, tables_dir)
    s = series.rolling_frame(s, ["hvfhs_license_num"], ["day"], window - 1, 0, {"roll_sum": ("sum", "trips"), "roll_mean": ("mean", "trips")})
    return s.select("hvfhs_license_num", "day", "trips", "roll_sum", "roll_mean")


ROLLING_WINDOW_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT hvfhs_license_num, day, trips,
  CASE WHEN count(trips) OVER w >= 7 THEN sum(trips) OVER w END::DOUBLE AS roll_sum,
  CASE WHEN count(trips) OVER w >= 7 THEN avg(trips) OVER w END AS roll_mean
FROM s WINDOW w AS (PARTITION BY hvfhs_license_num ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def cumulative_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total, maximum and minimum of daily ride-hail trips per licence."""
    s = _series(spark, tables_dir)
    for how in ("sum", "max", "min"):
        s = series.cumulative(s, ["hvfhs_license_num"], ["day"], "trips", how, out=f"cum_{how}")
    return s.select("hvfhs_license_num", "day", "trips", "cum_sum", "cum_max", "cum_min")


CUMULATIVE_TOTALS_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT hvfhs_license_num, day, trips, sum(trips) OVER w::BIGINT AS cum_sum, max(trips) OVER w AS cum_max,
       min(trips) OVER w AS cum_min
FROM s WINDOW w AS (PARTITION BY hvfhs_license_num ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def period_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of daily ride-hail trips from the previous and to the next series row per licence."""
    s = _series(spark, tables_dir)
    s = series.diff(s, ["hvfhs_license_num"], ["day"], "trips", 1, out="diff_prev")
    s = series.diff(s, ["hvfhs_license_num"], ["day"], "trips", -1, out="diff_next")
    return s.select("hvfhs_license_num", "day", "trips", "diff_prev", "diff_next")


PERIOD_DIFF_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT hvfhs_license_num, day, trips, trips - lag(trips) OVER w AS diff_prev, trips - lead(trips) OVER w AS diff_next
FROM s WINDOW w AS (PARTITION BY hvfhs_license_num ORDER BY day)
"""


def rank_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank (average rank over the number of zones) of each pickup zone by ride-hail trips."""
    t = read_table(spark, tables_dir, "hail_trips")
    per = t.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    return series.rank_pct(per, "trips").select("PULocationID", "trips", "pct_rank")


RANK_PERCENTILE_SQL = """
WITH p AS (SELECT PULocationID, count(*) AS trips FROM hail_trips GROUP BY 1)
SELECT PULocationID, trips,
  (rank() OVER (ORDER BY trips) + (count(*) OVER (PARTITION BY trips) - 1) / 2.0) / count(*) OVER () AS pct_rank
FROM p
"""


def compare_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled versus actual buses per bus metric row as difference, percentage and ratio."""
    b = read_table(spark, tables_dir, "bus_metrics").select(
        "route_id", "month", "period", F.col("scheduled_number_of_buses").alias("s"),
        F.col("actual_number_of_buses").alias("c"))
    for how in ("difference", "percentage", "ratio"):
        b = series.compare(b, "s", "c", how)
    return b.drop("s", "c")


COMPARE_COLUMNS_SQL = """
SELECT route_id, month, period, scheduled_number_of_buses - actual_number_of_buses AS difference__s__c,
  CASE WHEN actual_number_of_buses <> 0 THEN round_even((scheduled_number_of_buses - actual_number_of_buses) / actual_number_of_buses, 4) END AS percentage__s__c,
  CASE WHEN actual_number_of_buses <> 0 THEN round_even(scheduled_number_of_buses / actual_number_of_buses, 4) END AS ratio__s__c
FROM bus_metrics
"""


def contribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each licence's share of the day's ride-hail trips, and each day's share of the licence's total."""
    s = _series(spark, tables_dir)
    s = series.contribution(s, "trips", ["day"], "day_share")
    s = series.contribution(s, "trips", ["hvfhs_license_num"], "licence_share")
    return s.select("hvfhs_license_num", "day", "trips", "day_share", "licence_share")


CONTRIBUTION_SHARES_SQL = "WITH " + DAILY_SERIES_SQL + """
SELECT hvfhs_license_num, day, trips, trips / sum(trips) OVER (PARTITION BY day) AS day_share,
       trips / sum(trips) OVER (PARTITION BY hvfhs_license_num) AS licence_share
FROM s
"""


def resample_daily(spark: SparkSession, tables_dir: str, licence: str = "HV0004") -> DataFrame:
    """A sparse licence's daily trips on a regular daily grid with forward fill and linear interpolation."""
    s = _series(spark, tables_dir).filter(F.col("hvfhs_license_num") == licence)
    out = series.resample_daily(s, ["hvfhs_license_num"], "day", "trips")
    return out.select("day", "trips", "trips_ffill", "trips_linear")


RESAMPLE_DAILY_SQL = "WITH " + DAILY_SERIES_SQL + """,
v AS (SELECT day, trips FROM s WHERE hvfhs_license_num = 'HV0004'),
g AS (SELECT unnest(generate_series((SELECT min(day) FROM v), (SELECT max(day) FROM v), INTERVAL 1 DAY))::DATE AS day),
j AS (SELECT g.day, v.trips FROM g LEFT JOIN v USING (day)),
k AS (SELECT day, trips,
        last_value(trips IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last_value(CASE WHEN trips IS NOT NULL THEN day END IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
        first_value(trips IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(CASE WHEN trips IS NOT NULL THEN day END IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
      FROM j)
SELECT day, trips, pv AS trips_ffill,
  CASE WHEN trips IS NOT NULL THEN trips::DOUBLE ELSE pv + (nv - pv) * (day - pd)::DOUBLE / (nd - pd)::DOUBLE END AS trips_linear
FROM k
"""


def boxplot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot summary of bus average speed per borough with midpoint quartiles and Tukey whiskers."""
    b = read_table(spark, tables_dir, "bus_metrics")
    out = series.boxplot_midpoint(b, "borough", "average_speed")
    return out.select("borough", "count", "mean", "median", "q1", "q3", "whisker_low", "whisker_high", "outliers")


def histogram_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Counts of ride-hail trip distances in ten shared equal-width bins per licence."""
    t = read_table(spark, tables_dir, "hail_trips").select("hvfhs_license_num", "trip_miles")
    return series.histogram(t, "trip_miles", ["hvfhs_license_num"], bins)


def format_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily yellow revenue with an export text form (2 decimals, half-up, comma separators)."""
    y = read_table(spark, tables_dir, "yellow_trips")
    daily = y.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(F.sum("total_amount").alias("revenue"))
    return daily.withColumn("revenue_text", money_text("revenue"))
