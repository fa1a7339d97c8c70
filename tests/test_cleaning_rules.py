"""Edge cases of the cleaning and repair rules on small hand-built frames."""

import datetime as dt

from pyspark.sql import functions as F

from metroflux.functions.time import epoch_to_local
from metroflux.operators import  impute


def _col(df, name, order="i"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_group_mode_of_valid_counts(spark):
    df = spark.createDataFrame([(1, 1, 2.0), (2, 1, 3.0), (3, 1, 0.0), (4, 1, 9.0), (5, 1, None), (6, 2, None)],
                               "i int, zone int, pc double")
    out = impute.fill_group_mode_valid(df, "pc", "zone", 1, 6, 1)
    assert _col(out, "pc") == [2.0, 3.0, 2.0, 2.0, 2.0, 1.0]


def test_surcharge_by_zone_pair(spark):
    df = spark.createDataFrame([(1, 1, 2, 2.5), (2, 1, 2, 0.0), (3, 1, 2, None), (4, 3, 4, 2.75)],
                               "i int, PULocationID int, DOLocationID int, congestion_surcharge double")
    assert _col(impute.repair_surcharge(df), "congestion_surcharge") == [2.5, 2.5, 2.5, 0.0]


def test_airport_fee(spark):
    df = spark.createDataFrame([(1, 132, None), (2, 132, -1.75), (3, 138, 1.25), (4, 132, 0.0), (5, 10, 1.25), (6, 10, 1.75)],
                               "i int, PULocationID int, Airport_fee double")
    assert _col(impute.repair_airport_fee(df), "Airport_fee") == [1.75, 1.75, 1.75, 0.0, 0.0, 1.75]


def test_negated_fares(spark):
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    df = spark.createDataFrame([(1, -10.0, 0.0, -0.5, 0.0, 0.0, 0.0, 0.0, -10.5), (2, -10.0, 0.0, -0.5, 0.0, 0.0, 0.0, 0.0, -11.0),
                                (3, 5.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 5.5), (4, -10.0, None, -0.5, 0.0, 0.0, 0.0, 0.0, -10.5)],
                               "i int, " + ", ".join(f"{p} double" for p in parts) + ", total_amount double")
    out = impute.repair_negated_fares(df, parts)
    assert _col(out, "i") == [1, 3]
    assert _col(out, "fare_amount") == [10.0, 5.0] and _col(out, "total_amount") == [10.5, 5.5]


def test_route_distance(spark):
    df = spark.createDataFrame([(1, 1, 2, 2.0), (2, 1, 2, 4.0), (3, 1, 2, 0.0), (4, 1, 3, 0.0), (5, 1, 1, 0.0)],
                               "i int, PULocationID int, DOLocationID int, trip_distance double")
    out = impute.fill_route_distance(df)
    assert _col(out, "i") == [1, 2, 3, 5]
    assert _col(out, "trip_distance") == [2.0, 4.0, 3.0, 0.0]


def test_positive_mean_dwell(spark):
    df = spark.createDataFrame([(1, 30.0), (2, 60.0), (3, 0.0), (4, None), (5, -5.0)], "i int, d double")
    assert _col(impute.fill_positive_mean(df, "d"), "d") == [30.0, 60.0, 45.0, 45.0, -5.0]


def test_on_scene_offset(spark):
    base = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = [(i, base, base + dt.timedelta(seconds=s)) for i, s in enumerate([60, 120, 0, 1800])]
    rows.append((9, base, None))
    df = spark.createDataFrame(rows, "i int, request timestamp_ntz, scene timestamp_ntz")
    out = impute.fill_timestamp_offset(df, "scene", "request", 0, 1800)
    assert out.filter("i = 9").first()["scene"] == base + dt.timedelta(seconds=90)


def test_domain_and_global_modes(spark):
    df = spark.createDataFrame([(1, "Y", 2), (2, "n", None), (3, None, 1), (4, "N", 2), (5, "Y", None), (6, "N", 1)],
                               "i int, flag string, tt int")
    out = impute.fill_domain_mode(df, "flag", ["Y", "N"], "N")
    assert _col(out, "flag") == ["Y", "N", "N", "N", "Y", "N"]
    assert _col(impute.fill_global_mode(df, "tt"), "tt") == [2, 1, 1, 2, 1, 1]


def test_epoch_to_local_repeated_hour(spark):
    df = spark.createDataFrame([(1730611800,), (1730615400,)], "e long")
    got = [r[0] for r in df.select(epoch_to_local("e")).collect()]
    assert got == [dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30)]


def test_distance_classes(spark):
    from metroflux.functions.codes import distance_class
    df = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 7.0), (4, 7.1), (5, -1.0)], "i int, m double")
    assert _col(df.select("i", distance_class("m").alias("c")), "c") == ["short", "short", "medium", "long", None]
