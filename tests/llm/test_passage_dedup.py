"""Removed bytes against a table of every string of the corpus."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metroflux.llm import passage_dedup as dedup


def brute_force(docs):
    first = {}
    for i, t in docs:
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(first.get(b[k:k + 50], i), i)
    out = []
    for i, t in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not p for g, p in zip(gone, b"\0" + gone, strict=False))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return sorted(out)


def corpus():
    rng = random.Random(9)
    words = [f"{rng.choice('aéxyz')}{k}" for k in range(40)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(30) for _ in range(8)]
    docs = [(i, prose(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 20):] + prose(rng.randint(0, 40))) for i in range(150)]
    docs += [(200 + i, shared[0][i:i + 50 + i % 3]) for i in range(12)]
    docs += [(300, None), (301, ""), (302, "a" * 49), (303, "a" * 50), (304, "a" * 400), (305, "ab" * 300), (306, "a\0" * 80), (307, docs[3][1]), (308, docs[3][1])]
    docs += [(50, docs[50][1]), (302, "short"), (400, " ".join(t or "" for _, t in docs[:60]))]
    rng.shuffle(docs)
    return docs


def test_matches_brute_force(spark, monkeypatch):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, block string").repartition(3)
    want = brute_force(docs)
    for size in (8_000_000, 2000):
        monkeypatch.setattr(dedup, "BLOCK_BYTES", size)
        monkeypatch.setattr(dedup, "SLICE", size // 50)
        got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in dedup.remove_repeated_passages(df).collect())
        assert got == want
        got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in dedup.remove_repeated_passages(df, hot_rows=5).collect())
        assert got == want
    assert dedup.remove_repeated_passages(df.limit(0)).count() == 0


def test_missing_ids_stay_missing_and_come_last(spark):
    docs = corpus()[:60]
    docs += [(None, docs[5][1]), (None, None), (None, "only here, twice, and never in a document that has an id " * 2), (None, "only here, twice, and never in a document that has an id")]
    last = 2**63 - 1
    want = brute_force([(last if i is None else i, t) for i, t in docs])
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    rows = dedup.remove_repeated_passages(df).collect()
    assert sorted((last if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows) == want
    assert sum(r["doc_id"] is None for r in dedup.remove_repeated_passages(df.where("doc_id is null")).collect()) == 4


def test_no_task_gets_all_surroundings_of_a_hot_passage(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(60)
    docs = dedup.pack_blocks(spark.createDataFrame([(i, prose(60) + passage + prose(60)) for i in range(2000)], "doc_id long, text string").coalesce(1), "doc_id", "text").first()
    block = dedup.Block(docs["ids"], docs["ends"], docs["data"], 12)
    sent = pa.table(dict(zip(("bucket", "block", "anchors"), map(list, zip(*dedup._send_anchors(1, block, {}), strict=True)), strict=True)))
    marks = [m for b in range(12) for m in dedup._repeated_anchors(500)(sent.filter(pc.equal(sent["bucket"], b))).to_pylist()]
    rows = [(b, len(owners) // 8) for b, _, owners, _ in dedup._send_surroundings(12)(1, block, {"marks": marks})]
    assert all(n < 500 for b, n in rows if b >= 0)
    strings = [n for b, n in rows if b < 0]
    assert len(strings) == 12 and max(strings) < 1.2 * sum(strings) / 12


def test_shards_merge_to_the_same_answer():
    rng = np.random.default_rng(1)
    around = rng.integers(97, 99, (400, dedup.AROUND), dtype=np.uint8)
    around[200:300] = around[:100]
    around[300:, 20:] = around[100:200, 20:]
    around[50:60, 70:] = dedup.OUTSIDE
    owner = rng.permutation(400)
    assert (dedup.covered_places(around, owner, 1000) == dedup.covered_places(around, owner, 37)).all()


def test_suffix_order():
    text = np.frombuffer(b"abracadabra" * 30 + b"\0\0ab" * 9, np.uint8)
    raw = text.tobytes()
    order = dedup.refine_suffixes(text, 50)
    keys = [raw[i:i + 50] for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(len(raw)))
