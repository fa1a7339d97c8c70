"""Subway jobs: SQL cross-checks, restart-safe ingest, sampling and codes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from metroflux.plans import subway
from metroflux.sources import ingest
from tests.oracle import assert_matches_duckdb

CASES = [
    (subway.clean_subway_trips, subway.CLEAN_SUBWAY_TRIPS_SQL),
    (subway.clean_subway_stops, subway.CLEAN_SUBWAY_STOPS_SQL),
    (subway.fill_stop_times_mutual, subway.FILL_STOP_TIMES_MUTUAL_SQL),
    (subway.ordinal_codes, subway.ORDINAL_CODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_subway_matches_sql(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_matches_duckdb(query(spark, d), d, sql)


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_is_idempotent_and_restartable(spark, sf001, monkeypatch):
    store = tempfile.mkdtemp(prefix="ingest-")
    trips = spark.read.parquet(f"{sf001}/subway_trips.parquet").select(*subway.TRIP_COLUMNS)
    stops = spark.read.parquet(f"{sf001}/subway_stops.parquet").select(*subway.STOP_COLUMNS)
    dates = sorted(r[0] for r in stops.select("date").distinct().collect())
    first = F.col("date").isin(dates[: len(dates) // 2])
    ingest.store_days(spark, store, {"trips": trips.filter(first), "stops": stops.filter(first)}, complete_by="stops")

    # A run that is stopped after it wrote all rows, before its dates count.
    def stopped(days, store):
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(ingest, "log_days", stopped)
        with pytest.raises(KeyboardInterrupt):
            subway.ingest_subway_days(spark, sf001, store_dir=store)
    assert _multiset(ingest.read_days(spark, store, "stops", stops.schema)) == _multiset(stops.filter(first))
    out = subway.ingest_subway_days(spark, sf001, store_dir=store)
    again = subway.ingest_subway_days(spark, sf001, store_dir=store)
    assert _multiset(out) == _multiset(stops) == _multiset(again)
    assert _multiset(ingest.read_days(spark, store, "trips", trips.schema)) == _multiset(trips)
    assert all(name.startswith("date=") for load in os.listdir(f"{store}/stops") for name in os.listdir(f"{store}/stops/{load}")
               if not name.startswith(("_", ".")))


def test_stored_dates_stay_until_a_higher_version(spark):
    store, schema = tempfile.mkdtemp(prefix="ingest-"), "v int, date string"

    def rows(*found):
        return spark.createDataFrame(list(found), schema)

    def stored(table="a"):
        return sorted(map(tuple, ingest.read_days(spark, store, table, rows().schema).collect()), key=str)

    assert stored() == []
    ingest.store_days(spark, store, {"a": rows((1, "x"), (1, "x"), (2, None)), "b": rows((5, "x"), (6, "z"))}, complete_by="a")
    ingest.store_days(spark, store, {"a": rows((3, "x"), (4, None), (5, "y")), "b": rows((7, "x"), (8, "z"))}, complete_by="a")
    # Dates with rows in the first table stay as they are, NULL too; "z" had none there and is loaded anew.
    assert stored() == [(1, "x"), (1, "x"), (2, None), (5, "y")] and stored("b") == [(5, "x"), (8, "z")]
    ingest.store_days(spark, store, {"a": rows((9, "x"))}, version=3)
    ingest.store_days(spark, store, {"a": rows((0, "x"), (0, "y"))}, version=2)
    assert stored() == [(0, "y"), (2, None), (9, "x")]


def test_archives_are_read_in_blocks_or_rejected_whole(spark):
    import io
    import tarfile

    from metroflux.sources import archives
    folder = tempfile.mkdtemp(prefix="archives-")

    def archive(date, members, cut=None):
        raw = io.BytesIO()
        with tarfile.open(fileobj=raw, mode="w:xz") as tar:
            for name, text in members.items():
                info = tarfile.TarInfo(name)
                info.size = len(text.encode())
                tar.addfile(info, io.BytesIO(text.encode()))
        with open(f"{folder}/subway_{date}_csv.tar.xz", "wb") as f:
            f.write(raw.getvalue()[:cut])

    lines = [f"t{i},Straße {i * i}" for i in range(900)]
    archive("d1", {"d1/trips.csv": "id,name\r\n" + "\r\n".join(lines), "d1/other.txt": "x"})
    archive("d2", {"d2/trips.csv": "id,name\n" + "\n".join(lines)}, cut=-200)  # A file cut short, made up for this test.
    archive("d3", {"d3/readme": "nothing of use"})
    members = archives.read_archive_members(spark, folder, block_bytes=101)
    assert members.filter("kind = 'trips'").count() > 50
    rows = archives.parse_member_rows(members, "trips", spark.createDataFrame([], "id string, name string, date string").schema)
    assert sorted(map(tuple, rows.collect())) == sorted((*line.split(","), "d1") for line in lines)
    assert {r["date"] for r in archives.rejected_archives(members).collect()} == {"d2", "d3"}


def test_stratified_sample_sizes(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/subway_trips.parquet").select(*subway.TRIP_COLUMNS)
    n = 100
    sample = subway.sample_by_stratum(trips, "date", n, seed=7)
    total = trips.count()
    sizes = {r["date"]: r["count"] for r in trips.groupBy("date").count().collect()}
    got = {r["date"]: r["count"] for r in sample.groupBy("date").count().collect()}
    for date, size in sizes.items():
        expected = min(size, round(n * size / total))
        assert got.get(date, 0) == expected
    again = subway.sample_by_stratum(trips, "date", n, seed=7)
    assert _multiset(sample) == _multiset(again)
    assert sample.join(trips.select("trip_uid").distinct(), "trip_uid", "left_anti").count() == 0


def test_sample_query_writes_stops_of_sampled_trips(spark, sf001):
    out = tempfile.mkdtemp(prefix="sample-") + "/stops"
    sample = subway.sample_subway_trips_by_date(spark, sf001, n=120, stops_out=out)
    stops = spark.read.parquet(out)
    all_stops = spark.read.parquet(f"{sf001}/subway_stops.parquet")
    expected = all_stops.join(sample.select("trip_uid").distinct(), "trip_uid", "left_semi")
    assert stops.count() == expected.count()


def test_stratified_sample_exact_with_copies(spark):
    # Every row appears five times; strata of different sizes.
    rows = [(f"d{i % 4}", i % 37) for i in range(370)] * 5
    df = spark.createDataFrame(rows, "date string, v int")
    total = df.count()
    sizes = {r["date"]: r["count"] for r in df.groupBy("date").count().collect()}
    for n in (7, 100, 1000, 5000):
        got = {r["date"]: r["count"] for r in subway.sample_by_stratum(df, "date", n, seed=1).groupBy("date").count().collect()}
        for d, size in sizes.items():
            assert got.get(d, 0) == min(size, round(n * size / total))
