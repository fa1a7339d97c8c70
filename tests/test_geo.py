import math
import random

import pytest
from pyspark.sql import functions as F

from metroflux.functions.geohash import geohash_decode, geohash_encode
from metroflux.functions.projection import NEW_YORK_LONG_ISLAND


def test_known_state_plane_point():
    x, y = NEW_YORK_LONG_ISLAND.forward(-73.9855, 40.758)
    assert abs(x - 988267) < 5 and abs(y - 215437) < 5


def _py_centroid(rings):
    def area(r):
        return sum(r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1] for i in range(len(r) - 1)) / 2

    def cen(r):
        a = area(r)
        cx = sum((r[i][0] + r[i + 1][0]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]) for i in range(len(r) - 1)) / (6 * a)
        cy = sum((r[i][1] + r[i + 1][1]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1]) for i in range(len(r) - 1)) / (6 * a)
        return cx, cy

    def inside(pt, r):
        c = False
        for i in range(len(r) - 1):
            (x1, y1), (x2, y2) = r[i], r[i + 1]
            if (y1 > pt[1]) != (y2 > pt[1]) and pt[0] < (x2 - x1) * (pt[1] - y1) / (y2 - y1) + x1:
                c = not c
        return c

    tw = tx = ty = 0.0
    for i, r in enumerate(rings):
        depth = sum(1 for j, s in enumerate(rings) if j != i and inside(r[0], s))
        w = abs(area(r)) * (-1 if depth % 2 else 1)
        cx, cy = cen(r)
        tw, tx, ty = tw + w, tx + w * cx, ty + w * cy
    return tx / tw, ty / tw


def test_geohash_known_value(spark):
    df = spark.createDataFrame([(40.71277496, -74.00597306)], "lat double, lon double")
    g = df.select(geohash_encode("lat", "lon").alias("g")).collect()[0]["g"]
    assert g == "dr5regw3pg6f"
    lat, lon = geohash_decode(F.lit("dr5regw"), 7)
    r = spark.range(1).select(lat.alias("lat"), lon.alias("lon")).collect()[0]
    # The cell of dr5regw spans 0.001373 deg of latitude and longitude; the point lies inside it.
    assert abs(r["lat"] - 40.71277496) < 0.0014 and abs(r["lon"] + 74.00597306) < 0.0014
