"""Subway network times and vehicle use, against SQL and plain versions."""

import heapq
import random
from datetime import datetime, timedelta

import pytest

from metroflux.plans import fleet, network
from tests.oracle import assert_matches_duckdb, duckdb_frame

CASES = [
    (network.subway_segment_times, network.SUBWAY_SEGMENT_TIMES_SQL),
    (fleet.trips_under_way, fleet.TRIPS_UNDER_WAY_SQL),
    (fleet.wait_percentiles_by_base, fleet.WAIT_PERCENTILES_BY_BASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_report_matches_duckdb(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_duckdb(job(spark, folder), folder, sql)


def quickest(links, origin):
    best, heap = {}, [(0.0, 0, origin)]
    while heap:
        seconds, n, station = heapq.heappop(heap)
        if station not in best:
            best[station] = (seconds, n)
            for to, length in links.get(station, []):
                heapq.heappush(heap, (seconds + length, n + 1, to))
    return best


def test_shortest_times_on_a_random_network(spark):
    rng = random.Random(4)
    rows = [(f"s{i}", f"s{i + 1}", float(rng.randint(50, 90))) for i in range(25)]
    rows += [(f"s{rng.randint(0, 25)}", f"s{rng.randint(0, 25)}", float(rng.randint(60, 900))) for _ in range(40)] + [("x", "s0", 1.0)]
    links = {}
    for a, b, s in rows:
        links.setdefault(a, []).append((b, s))
    got = network.shortest_times(spark.createDataFrame(rows, "from_station string, to_station string, seconds double"), "s0", steps=3)
    assert {r["station"]: (r["seconds"], r["links"]) for r in got.collect()} == quickest(links, "s0")


def test_station_reach_matches_plain_search(spark, sf001):
    links = {}
    for a, b, _, s, _ in duckdb_frame(sf001, network.SUBWAY_SEGMENT_TIMES_SQL).itertuples(index=False):
        links.setdefault(a, []).append((b, s))
    got = {r["station"]: (r["seconds"], r["links"]) for r in network.station_reach(spark, sf001).collect()}
    origin = next(s for s, way in got.items() if way == (0.0, 0))
    assert got == quickest(links, origin)


def test_pairs_of_trips_that_could_share(spark, tmp_path):
    rng, start = random.Random(2), datetime(2024, 1, 1)
    trips = [(rng.randint(1, 3), rng.randint(1, 2), start + timedelta(minutes=rng.randint(0, 900)), rng.choice(["N", None, "Y"]), i) for i in range(300)]
    trips += [trips[0], (264, 1, start, "N", 0), (1, 265, start, "N", 0)]
    spark.createDataFrame(trips, "PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz, shared_match_flag string, trip int").write.parquet(f"{tmp_path}/hail_trips.parquet")
    expected = {}
    for zone in (1, 2, 3):
        total = saved = 0
        for to in (1, 2):
            times = sorted(t[2] for t in set(trips) if t[:2] == (zone, to) and t[3] != "Y")
            total, k = total + len(times), 0
            while k + 1 < len(times):
                near = times[k + 1] - times[k] <= timedelta(minutes=10)
                saved, k = saved + near, k + 1 + near
        expected[zone] = (total, saved)
    assert {r["PULocationID"]: (r["trips"], r["saved"]) for r in fleet.pooling_potential(spark, str(tmp_path)).collect()} == expected
