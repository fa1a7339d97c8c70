"""The taxi cleaning jobs against straightforward pandas versions of the same rules."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metroflux.plans import taxi
from metroflux.sources.sinks import spread
from tests.oracle import rows_of

ZONE_ATTRS = ["Borough", "Zone", "service_zone"]


def _mode_smallest(s: pd.Series):
    counts = s.value_counts()
    if counts.empty:
        return np.nan
    return min(counts[counts == counts.max()].index)


def _with_zones(df, zones, suffixes):
    z = zones[["LocationID", *ZONE_ATTRS]]
    for role, key in (("PU", "PULocationID"), ("DO", "DOLocationID")):
        zz = z.rename(columns={"LocationID": key, **{a: f"{role}_{s}" for a, s in zip(ZONE_ATTRS, suffixes)}})
        df = df.merge(zz, on=key, how="left")
    return df


def _relabel(df, suffixes, labels):
    for role, key in (("PU", "PULocationID"), ("DO", "DOLocationID")):
        for zone_id, label in labels.items():
            df.loc[df[key] == zone_id, [f"{role}_{s}" for s in suffixes]] = label
    return df


def _common_tail(df, money_parts):
    valid = df.passenger_count.between(1, 6)
    modes = df[valid].groupby("PULocationID").passenger_count.agg(_mode_smallest)
    df.loc[~valid, "passenger_count"] = df.loc[~valid, "PULocationID"].map(modes).fillna(1.0)
    has = df.assign(h=df.congestion_surcharge == 2.5).groupby(["PULocationID", "DOLocationID"]).h.any()
    df["congestion_surcharge"] = np.where(pd.Series(list(zip(df.PULocationID, df.DOLocationID))).map(has).to_numpy(), 2.5, 0.0)
    return df


def _fare_repairs(df, money_parts):
    df = df[~((df.fare_amount == 0) & (df.payment_type != 3))].copy()
    neg = df.fare_amount < 0
    fields = money_parts + ["total_amount"]
    no_null = df[fields].notna().all(axis=1)
    abs_sum = df[money_parts].abs().sum(axis=1).round(2)
    ok = no_null & (df.total_amount < 0) & (abs_sum == df.total_amount.abs().round(2))
    df = df[~neg | ok].copy()
    fix = (df.fare_amount < 0)
    df.loc[fix, fields] = df.loc[fix, fields].abs()
    need = (df.trip_distance == 0) & (df.PULocationID != df.DOLocationID)
    med = df[df.trip_distance > 0].groupby(["PULocationID", "DOLocationID"]).trip_distance.median()
    fill = pd.Series(list(zip(df.PULocationID, df.DOLocationID)), index=df.index).map(med)
    df = df[~need | fill.notna()].copy()
    need = need[df.index]
    df.loc[need, "trip_distance"] = fill[df.index][need]
    return df


def _flag_mode(df):
    valid = df.store_and_fwd_flag.isin(["Y", "N"])
    m = _mode_smallest(df.loc[valid, "store_and_fwd_flag"])
    df.loc[~valid, "store_and_fwd_flag"] = "N" if pd.isna(m) else m
    return df


def pandas_clean_yellow(y, zones):
    df = _with_zones(y, zones, ZONE_ATTRS).drop_duplicates()
    df = df[df.tpep_pickup_datetime.isna() | (df.tpep_pickup_datetime >= pd.Timestamp("2024-01-01"))].copy()
    df = _relabel(df, ZONE_ATTRS, {264: "Undefined", 265: "Outside NYC"})
    df["RatecodeID"] = df.RatecodeID.fillna(99)
    df = _common_tail(df, None)
    keep = df.Airport_fee.isin([0.0, 1.75])
    df["Airport_fee"] = np.where(keep, df.Airport_fee, np.where(df.PULocationID.isin([132, 138]), 1.75, 0.0))
    df = _flag_mode(df)
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge", "Airport_fee"]
    return _fare_repairs(df, parts)


def pandas_clean_green(g, zones):
    df = _with_zones(g, zones, ZONE_ATTRS).drop_duplicates()
    df = _relabel(df, ZONE_ATTRS, {264: "Undefined", 265: "Outside NYC"}).drop(columns=["ehail_fee"])
    df["trip_type"] = df.trip_type.fillna(_mode_smallest(df.trip_type.dropna()))
    df = _flag_mode(df)
    df["RatecodeID"] = df.RatecodeID.fillna(99)
    df = _common_tail(df, None)
    df["payment_type"] = df.payment_type.fillna(5)
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    return _fare_repairs(df, parts)


def _compare(spark_df, expected):
    actual = spark_df.toPandas()
    expected = expected[list(actual.columns)]
    a, e = rows_of(actual, actual.columns, 9), rows_of(expected, expected.columns, 9)
    assert len(a) == len(e)
    assert a == e


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_clean_yellow_matches_pandas(spark, request, folder):
    d = request.getfixturevalue(folder)
    y = spark.read.parquet(f"{d}/yellow_trips.parquet")
    z = spark.read.parquet(f"{d}/taxi_zones.parquet")
    _compare(taxi.clean_yellow(y, z), pandas_clean_yellow(y.toPandas(), z.toPandas()))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_clean_green_matches_pandas(spark, request, folder):
    d = request.getfixturevalue(folder)
    g = spark.read.parquet(f"{d}/green_trips.parquet")
    z = spark.read.parquet(f"{d}/taxi_zones.parquet")
    _compare(taxi.clean_green(g, z), pandas_clean_green(g.toPandas(), z.toPandas()))


def test_trip_features_match_pandas(spark, sf001):
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    got = taxi.taxi_feature_table(y, *taxi.YELLOW_TIMES)
    df = y.toPandas()
    df["duration_inMin"] = (df.tpep_dropoff_datetime - df.tpep_pickup_datetime).dt.total_seconds() / 60
    df["pickup_hour"] = df.tpep_pickup_datetime.dt.hour
    df["pickup_dayofweek"] = df.tpep_pickup_datetime.dt.weekday
    df["pickup_month"] = df.tpep_pickup_datetime.dt.month
    df["dropoff_hour"] = df.tpep_dropoff_datetime.dt.hour
    df["is_weekend"] = df.pickup_dayofweek >= 5
    ok = (df.duration_inMin > 0) & (df.trip_distance > 0)
    df["average_speed"] = np.where(ok, df.trip_distance / (df.duration_inMin / 60), 0.0)
    df["median_speed"] = df.groupby(["PULocationID", "pickup_hour"]).average_speed.transform("median")
    s, m = df.average_speed, df.median_speed
    df["is_congestion"] = (((s < m * 0.5) & (s >= 5)) | (s < 5)) & (s <= 70)
    df["fare_per_mile"] = np.where(df.trip_distance > 0, df.fare_amount / df.trip_distance, 0.0)
    df["fare_per_minute"] = np.where(df.duration_inMin > 0, df.fare_amount / df.duration_inMin, 0.0)
    q = {c: df[c].quantile(0.99) for c in ("duration_inMin", "trip_distance", "fare_amount")}
    df["extra"] = df.extra.abs()
    keep = (df.duration_inMin.between(0.1, q["duration_inMin"]) & df.trip_distance.between(0.01, q["trip_distance"])
            & df.fare_amount.between(1.0, q["fare_amount"]) & (df.total_amount >= 0) & (df.average_speed <= 70))
    _compare(got, df[keep])


def pandas_clean_ride_hail(t, zones):
    z = zones[["LocationID", "Borough", "Zone", "service_zone"]]
    df = t.copy()
    for role, key in (("PU", "PULocationID"), ("DO", "DOLocationID")):
        zz = z.rename(columns={"LocationID": key, "Borough": f"{role}_Borough", "Zone": f"{role}_Zone",
                               "service_zone": f"{role}_ServiceZone"})
        df = df.merge(zz, on=key, how="left")
    delay = (df.on_scene_datetime - df.request_datetime).dt.total_seconds()
    med = delay[(delay > 0) & (delay < 1800)].median()
    fill = df.request_datetime + pd.to_timedelta(round(med * 1e6), unit="us")
    df["on_scene_datetime"] = df.on_scene_datetime.fillna(fill)
    df = df.drop(columns=["originating_base_num"])
    for role, key in (("PU", "PULocationID"), ("DO", "DOLocationID")):
        cols = [f"{role}_Borough", f"{role}_Zone", f"{role}_ServiceZone"]
        df.loc[df[key] == 264, cols] = "Unknown"
        df.loc[df[key] == 265, cols] = "Outside NYC"
    calc = (df.dropoff_datetime - df.pickup_datetime).dt.total_seconds()
    df = df[(df.trip_time - calc).abs() <= 300].copy()
    fees = ["tolls", "sales_tax", "bcf", "congestion_surcharge", "airport_fee"]
    m = df.base_passenger_fare < 0
    df.loc[m, "base_passenger_fare"] = df.loc[m, fees].sum(axis=1)
    m = df.driver_pay < 0
    df.loc[m, "driver_pay"] = df.loc[m, "base_passenger_fare"] + df.loc[m, "tips"]
    df = df[~((df.trip_miles <= 0.05) & (df.base_passenger_fare > 0))].copy()
    df["fhvhv_type"] = df.hvfhs_license_num.map({"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"})
    df["average_speed"] = np.where(df.trip_time > 0, df.trip_miles / (df.trip_time / 3600), 0.0)
    fpm = df.base_passenger_fare / df.trip_miles
    df["fare_per_mile"] = fpm.replace([np.inf, -np.inf], np.nan).where(df.trip_miles != 0)
    df["total_fare_components"] = df[["base_passenger_fare"] + fees].sum(axis=1)
    df["pickup_hour"] = df.pickup_datetime.dt.hour
    df["dropoff_hour"] = df.dropoff_datetime.dt.hour
    df["trip_category"] = np.where(df.shared_match_flag == "Y", "Shared", "Solo")
    df["is_congested"] = df.average_speed < 5
    df["trip_distance_class"] = pd.cut(df.trip_miles, bins=[0, 2, 7, np.inf], labels=["short", "medium", "long"],
                                       right=True, include_lowest=True).astype(object)
    return df


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_clean_ride_hail_matches_pandas(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = spark.read.parquet(f"{d}/hail_trips.parquet")
    z = spark.read.parquet(f"{d}/taxi_zones.parquet")
    _compare(taxi.clean_ride_hail(t, z), pandas_clean_ride_hail(t.toPandas(), z.toPandas()))


def test_trip_features_of_one_packed_file_use_all_cores(spark, tmp_path):
    day = F.lit("2024-03-04 08:00:00").cast("timestamp_ntz")
    trips = spark.range(0, 60_000, 1, 1).select(
        day.alias("tpep_pickup_datetime"), (day + F.make_dt_interval(mins=F.col("id") % 20 + 5)).alias("tpep_dropoff_datetime"),
        (F.col("id") % 50).cast("int").alias("PULocationID"), (F.col("id") % 7 + 1.0).alias("trip_distance"),
        F.lit(12.0).alias("fare_amount"), F.lit(15.0).alias("total_amount"), F.lit(0.5).alias("extra"))
    trips.write.parquet(f"{tmp_path}/trips")
    out = taxi.taxi_feature_table(spark.read.parquet(f"{tmp_path}/trips"), *taxi.YELLOW_TIMES)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_spread_keeps_every_row(spark):
    rows = spark.range(0, 50_000, 1, 1).select((F.col("id") % 9).alias("a"))
    dealt = spread(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) <= 10_001
    assert sorted(dealt.groupBy("a").count().collect()) == sorted(rows.groupBy("a").count().collect())
    assert spread(rows.limit(0)).count() == 0
