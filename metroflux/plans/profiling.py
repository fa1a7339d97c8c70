"""Profiling reports over the transit tables: summaries, missing values, duplicates, outliers,
correlations, distributions and box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflux.operators import profile
from metroflux.operators.stats import attach_group_stat, group_quantiles, scalar_stat
from metroflux.plans import taxi
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

# Numeric ride-hail columns summarised by describe_columns.
RIDE_HAIL_DESCRIBE_COLUMNS = ["trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
                              "congestion_surcharge", "airport_fee", "tips", "driver_pay", "PULocationID",
                              "DOLocationID"]

# Ride-hail money and distance columns correlated pairwise.
RIDE_HAIL_CORRELATION_COLUMNS = ["trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
                                 "congestion_surcharge", "airport_fee", "tips", "driver_pay"]

# Numeric subway trip columns checked for IQR outliers.
SUBWAY_OUTLIER_COLUMNS = ["direction_id", "start_time", "last_observed", "marked_past", "num_updates",
                          "num_schedule_changes", "num_schedule_rewrites"]

# Yellow feature columns that get log1p when they have IQR outliers.
LOG_CANDIDATE_COLUMNS = ["trip_distance", "fare_amount", "extra", "tip_amount", "tolls_amount", "total_amount",
                         "duration_inMin", "average_speed", "median_speed"]


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric ride-hail column (one aggregate pass)."""
    return profile.describe(read_table(spark, tables_dir, "hail_trips"), RIDE_HAIL_DESCRIBE_COLUMNS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM hail_trips"
    for c in RIDE_HAIL_DESCRIBE_COLUMNS)


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max (as text) of numeric and date columns, distinct count of text columns, of bus metrics."""
    df = read_table(spark, tables_dir, "bus_metrics")
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            parts.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("text").alias("kind"),
                                  F.lit(None).cast("string").alias("min"), F.lit(None).cast("string").alias("max"),
                                  F.count_distinct(c).alias("distinct")))
        else:
            kind = "date" if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) else "numeric"
            parts.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(kind).alias("kind"),
                                  F.min(c).cast("string").alias("min"), F.max(c).cast("string").alias("max"),
                                  F.lit(None).cast("long").alias("distinct")))
    return df.agg(F.array(*parts).alias("a")).select(F.inline("a"))


def missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and percentage of every yellow-trip column that has any, highest first."""
    return profile.missing_summary(read_table(spark, tables_dir, "yellow_trips"))


def missing_summary_sql(columns: list[str]) -> str:
    """Cross-check SQL (DuckDB) for the missing summary of ``yellow_trips`` with the given columns."""
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS n FROM yellow_trips"
        for c in columns)
    return (f"SELECT column_name, nulls, round(100.0 * nulls / n, 2) AS pct FROM ({parts}) "
            "WHERE nulls > 0 ORDER BY nulls DESC, column_name")


MISSING_SUMMARY_SQL = missing_summary_sql(
    ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
     "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
     "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"])


def missing_times_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop: events lacking an arrival or departure time, and events lacking both."""
    return profile.missing_by_group(read_table(spark, tables_dir, "subway_stops"), "stop_id",
                                    "arrival_time", "departure_time")


MISSING_TIMES_BY_STOP_SQL = """
SELECT stop_id, count(*) AS either_missing,
       count(*) FILTER (WHERE arrival_time IS NULL AND departure_time IS NULL) AS both_missing
FROM subway_stops WHERE arrival_time IS NULL OR departure_time IS NULL GROUP BY 1
"""


def missing_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation between the missing-value patterns of the bus metric columns."""
    return profile.missing_correlation(read_table(spark, tables_dir, "bus_metrics"))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many subway trip and stop rows repeat an earlier identical row."""
    return profile.duplicate_summary({"subway_trips": read_table(spark, tables_dir, "subway_trips"),
                                      "subway_stops": read_table(spark, tables_dir, "subway_stops")})


DUPLICATE_SUMMARY_SQL = """
SELECT 'subway_trips' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subway_trips)) AS duplicates,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subway_trips))) / count(*) AS pct FROM subway_trips
UNION ALL
SELECT 'subway_stops', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subway_stops)),
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subway_stops))) / count(*) FROM subway_stops
"""


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric subway trip column: values outside the 1.5 IQR fences, their share, min and max."""
    return profile.outlier_summary(read_table(spark, tables_dir, "subway_trips"), SUBWAY_OUTLIER_COLUMNS)


OUTLIER_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH q AS (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM subway_trips)
  SELECT '{c}' AS column_name,
    count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers,
    100.0 * count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) / count(*) AS pct,
    min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
  FROM subway_trips, q) WHERE outliers > 0""" for c in SUBWAY_OUTLIER_COLUMNS)


OUTLIER_ROW_COLUMNS = ["hvfhs_license_num", "pickup_datetime", "PULocationID", "DOLocationID", "trip_miles",
                       "trip_time", "base_passenger_fare"]


def outlier_rows(spark: SparkSession, tables_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Ride-hail trips whose distance lies outside the IQR fences, largest first."""
    t = read_table(spark, tables_dir, "hail_trips").select(*OUTLIER_ROW_COLUMNS)
    return profile.outlier_rows(t, "trip_miles", multiplier)


OUTLIER_ROWS_SQL = """
WITH q AS (SELECT quantile_cont(trip_miles, 0.25) AS q1, quantile_cont(trip_miles, 0.75) AS q3 FROM hail_trips)
SELECT hvfhs_license_num, pickup_datetime, PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare
FROM hail_trips, q WHERE trip_miles < q1 - 1.5 * (q3 - q1) OR trip_miles > q3 + 1.5 * (q3 - q1)
ORDER BY trip_miles DESC
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the ride-hail money and distance columns."""
    return profile.correlation_matrix(read_table(spark, tables_dir, "hail_trips"), RIDE_HAIL_CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN stddev_samp({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS corr FROM hail_trips"
    for a in RIDE_HAIL_CORRELATION_COLUMNS for b in RIDE_HAIL_CORRELATION_COLUMNS)


def histogram_with_density(values: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram (last bin closed) with a Gaussian kernel density at each bin centre.

    Bandwidth h = 1.06 * s * n^(-1/5) (Silverman's rule, s the sample deviation). The density sums
    over distinct values weighted by their counts, so identical values are combined map-side
    first; each distinct value then contributes to every bin centre inside one partial aggregate.
    """
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = scalar_stat(v, F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"),
                                    F.stddev_samp("v").alias("s")))
    width = (stats["hi"] - stats["lo"]) / F.lit(float(bins))
    h = F.lit(1.06) * stats["s"] * F.pow(stats["n"].cast("double"), F.lit(-0.2))
    distinct = v.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    bin_idx = F.least(F.floor(F.try_divide(F.col("v") - stats["lo"], width)), F.lit(bins - 1))
    counts = distinct.groupBy(F.coalesce(bin_idx, F.lit(0)).cast("int").alias("bin")).agg(F.sum("w").alias("rows"))
    centres = F.array(*[F.lit(i + 0.5) for i in range(bins)])
    # Subqueries cannot appear inside a lambda, so the global values become columns first.
    params = distinct.withColumns({"__lo": stats["lo"], "__width": width, "__h": h})
    kernel = F.transform(centres, lambda k: F.exp(-0.5 * F.pow((F.col("__lo") + k * F.col("__width") - F.col("v"))
                                                              / F.col("__h"), 2))
                         / (F.lit((2 * 3.141592653589793) ** 0.5) * F.col("__h")) * F.col("w"))
    dens = (params.select(F.posexplode(kernel).alias("bin", "k"))
            .groupBy("bin").agg((F.sum("k") / stats["n"]).alias("density")))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").join(dens, "bin", "left")
    return out.select("bin", (stats["lo"] + F.col("bin") * width).alias("lower"),
                      (stats["lo"] + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "density")


def fare_distribution(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ride-hail base fares with a Gaussian density estimate at each bin centre."""
    return histogram_with_density(read_table(spark, tables_dir, "hail_trips"), "base_passenger_fare", bins)


def fare_box_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics (linear quartiles, 1.5 IQR whiskers, outlier count) of base fare per licence."""
    t = (read_table(spark, tables_dir, "hail_trips").select("hvfhs_license_num", F.col("base_passenger_fare").alias("v"))
         .filter(F.col("v").isNotNull()))
    q = group_quantiles(t, ["hvfhs_license_num"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumns({"lo_f": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "hi_f": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = attach_group_stat(t, q, ["hvfhs_license_num"])
    agg = joined.groupBy("hvfhs_license_num", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("lo_f")) | (F.col("v") > F.col("hi_f"))).alias("outliers"))
    return agg.select("hvfhs_license_num", "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


FARE_BOX_BY_SERVICE_SQL = """
WITH t AS (SELECT hvfhs_license_num, base_passenger_fare AS v FROM hail_trips WHERE base_passenger_fare IS NOT NULL),
q AS (SELECT hvfhs_license_num, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM t GROUP BY 1)
SELECT t.hvfhs_license_num, count(*) AS rows, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM t JOIN q ON t.hvfhs_license_num IS NOT DISTINCT FROM q.hvfhs_license_num GROUP BY t.hvfhs_license_num, q1, median, q3
"""


def outlier_log_flags(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """One row per column: ``transformed`` is true when it has more than one distinct value and an IQR outlier."""
    fences = profile.iqr_fences(df, columns, multiplier)
    aggs = []
    for c in columns:
        fence = scalar_stat(fences.filter(F.col("column_name") == c), F.struct("low", "high"))
        x = F.col(c)
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             ((F.min(x) < F.max(x)) & (F.count_if((x < fence["low"]) | (x > fence["high"])) > 0))
                             .alias("transformed")).alias(c))
    flags = df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in columns])))
    return flags.withColumn("transformed", F.coalesce(F.col("transformed"), F.lit(False)))


def apply_log_flags(df: DataFrame, flags: DataFrame, columns: list[str], inverse: bool = False) -> DataFrame:
    """Apply log1p (or its inverse expm1) to the columns whose stored flag is true; no row removed."""
    applied = {c: scalar_stat(flags.filter(F.col("column_name") == c), F.bool_or("transformed")) for c in columns}
    fn = F.expm1 if inverse else F.log1p
    return df.withColumns({c: F.when(F.coalesce(applied[c], F.lit(False)), fn(F.col(c))).otherwise(F.col(c))
                           for c in columns})


def outlier_log_transform(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Log-transform the yellow feature columns that have IQR outliers and write the model-ready table.

    The per-column flags are stored first (a small table) and the transform reads them back, so the
    stored flags are exactly the ones used and can invert predictions later.
    """
    feats = (spark.read.parquet(features_path) if features_path else
             taxi.taxi_feature_table(read_table(spark, tables_dir, "yellow_trips"), *taxi.YELLOW_TIMES))
    feats = materialize(spark, feats.select(*LOG_CANDIDATE_COLUMNS), "yellow_log_input")
    flags = materialize(spark, outlier_log_flags(feats, LOG_CANDIDATE_COLUMNS), "yellow_log_flags")
    return materialize(spark, apply_log_flags(feats, flags, LOG_CANDIDATE_COLUMNS), "yellow_model_ready")
