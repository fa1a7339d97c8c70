"""Leaks of benchmark items, exact and edited, against known places."""

import random

import numpy as np

from pyspark.sql import functions as F

from metroflux.llm import decontaminate as leaks

LETTERS = "abcdefghijklmnop qrstuvwxyz"


def prose(rng, n):
    return "".join(rng.choice(LETTERS) for _ in range(n))


def edit(text, rng, n):
    for _ in range(n):
        k = rng.randrange(len(text))
        text = rng.choice([text[:k] + "#" + text[k:], text[:k] + text[k + 1:], text[:k] + "é" + text[k + 1:]])
    return text


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_finds_items_within_the_budget_and_nothing_else(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randint(90, 300))) for i in range(12)]
    docs, planted = [], set()
    for d in range(60):
        i, text = items[d % 12]
        kind = d % 5
        inside = [text, text.upper().replace(" ", "\n"), edit(text, rng, len(text) // 12), edit(text, rng, len(text) // 3), ""][kind]
        before = "日本é" + prose(rng, rng.choice([0, 7, 900]))
        docs.append((d, before + inside + prose(rng, rng.choice([0, 300])), "clash"))
        if kind < 3:
            planted.add((d, i))
    docs += [(100, None, ""), (101, "", ""), (102, "the " * 3000, ""), (103, items[0][1][:40], "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (50, None), (51, ""), (52, "short"), items[3]], "item_id long, text string")
    for block in (4_000_000, 700):
        found = leaks.find_leaks(df, bench, block_chars=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == planted
    texts, item = {d: t for d, t, _ in docs}, dict(items)
    for r in found:
        piece = texts[r["doc_id"]][r["start"]:r["end"]].lower().replace("\n", " ")
        assert edits(item[r["item_id"]], piece) == r["edits"] <= 0.1 * len(item[r["item_id"]])
    kept = leaks.drop_leaking_documents(spark, df, bench)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {d for d, *_ in docs} - {d for d, _ in planted}
    unnamed = df.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["text"] or "" for r in leaks.drop_leaking_documents(spark, unnamed, bench).collect()) == sorted(r["text"] or "" for r in kept.collect())
    assert leaks.find_leaks(df.limit(0), bench).count() == 0 and leaks.find_leaks(df, bench.limit(0)).count() == 0


def within(item, text, most):
    """Whether a stretch of ``text`` is at most ``most`` edits from ``item``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row) <= most


def test_short_items_match_a_plain_search(spark):
    rng = random.Random(8)
    items = [(m, prose(rng, m)) for m in range(8, 48)] + [(200, prose(rng, 200)), (3, "abc")]
    docs = [(d, prose(rng, rng.choice([0, 3, 40])) + edit(items[d % 40][1], rng, d // 40 % 6) + prose(rng, rng.choice([0, 50]))) for d in range(400)]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, i) for d, text in docs for i, item in items if i >= 8 and within(item, text, len(item) // 10)}
    assert len(expected) > 150 and {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_alignment_matches_full_table():
    rng = random.Random(1)
    for _ in range(40):
        item = edit(prose(rng, 40), rng, 3)
        text = prose(rng, 10) + edit(item, rng, rng.randint(0, 5)) + prose(rng, 10)
        a, b = (leaks.characters(x.encode()) for x in (item, text))
        best = min(edits(list(a), list(b[i:j])) for i in range(0, 21) for j in range(i + 20, len(b) + 1))
        assert leaks.align(a, b, -5, 30, 99)[0] == best
    assert leaks.whole_copy(a, np.concatenate([b, a])) >= 0
