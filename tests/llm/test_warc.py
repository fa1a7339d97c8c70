"""WARC round trips, revisit records, and damaged archives."""

import gzip
import hashlib

from metroflux.llm import warc
from metroflux.session import output_path


def expected(rows):
    first = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000:
            first[html] = max(first.get(html, i), i)
    return sorted((i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                   "revisit" if first.get(h, i) != i else "response", first[h] if first.get(h, i) != i else None) for i, _, h in rows)


def test_round_trip_with_copies_and_odd_rows(spark):
    big, long = "<p>é" * 400, "<html>" * 60000
    rows = [(1, "http://a/1", big), (7, "http://a/2", big), (3, None, big), (4, "http://a/3", "short"), (5, "x\r\ny", "short"),
            (6, "", None), (8, "http://a/8", ""), (9, "http://a/9", long), (9, "http://a/9", long), (10, "u", "a\r\n\r\nb\0\0")]
    path = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), output_path(spark, "warc"))
    got = warc.read_archives(spark, path).collect()
    assert all(r["problem"] is None for r in got)
    assert sorted(tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in got) == expected(rows)
    payloads = {r["page_id"]: bytes(r["payload"]).decode() for r in got if r["record_type"] == "response"}
    assert payloads[7] == big and payloads[9] == long and payloads[10] == "a\r\n\r\nb\0\0" and payloads[6] == ""


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(df, output_path(spark, "warc"))).count() == 0


def members(texts):
    return [warc.record_member(i, "http://a", t, hashlib.sha1(t).hexdigest(), None) for i, t in enumerate(texts)]


def test_members_are_plain_gzip_and_pieces_may_be_any_size():
    archive = b"\0".join(members([b"one", b"two" * 1000, b""])) + b"\0"
    assert gzip.decompress(archive).count(b"WARC/1.1") == 3
    for size in (1, 7, 100000):
        found = list(warc.read_records(archive[i:i + size] for i in range(0, len(archive), size)))
        assert [r["payload"] for r in found] == [b"one", b"two" * 1000, b""]


def test_damage_is_reported():
    # Archives damaged on purpose for the test.
    good = members([b"one", b"two"])
    wrong = warc.record_member(5, "http://a", b"text", hashlib.sha1(b"other").hexdigest(), None)
    assert [r["problem"] for r in warc.read_records([good[0], wrong])] == [None, "the payload does not match its digest"]
    assert [bool(r["problem"]) for r in warc.read_records([good[0] + good[1][:-12]])] == [False, True]
    assert [bool(r["problem"]) for r in warc.read_records([b"not gzip"])] == [True]


def test_reading_goes_on_after_other_and_damaged_records():
    # An archive made up for the test: its description first, then a record with a wrong digest.
    note = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
    wrong = warc.record_member(5, "http://a", b"text", hashlib.sha1(b"other").hexdigest(), None)
    found = list(warc.read_records([gzip.compress(note), wrong, *members([b"one", b"two"])]))
    assert [r.get("record_type") for r in found] == ["warcinfo", None, "response", "response"]
    assert [r.get("payload") for r in found] == [b"software:", None, b"one", b"two"]
