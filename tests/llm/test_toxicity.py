"""Segments against brute force, and accuracy on held-out documents."""

import random

from metroflux.llm import toxicity


def brute_segments(scores):
    """Maximal scoring segments by their recursive definition: the best one, then both sides of it."""
    best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    total, _, i, j = best
    if total <= 1e-9:
        return []
    return [*brute_segments(scores[:i]), (i, j, total), *((a + j, b + j, s) for a, b, s in brute_segments(scores[j:]))]


def test_segments_match_definition():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-0.25] * 5 + [0.3 + rng.random(), 2 * rng.random() + 0.1]) for _ in range(rng.randint(0, 30))]
        got = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0])
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in brute_segments(scores)]


def test_held_out_documents_are_told_apart(spark):
    # Made-up insults mark the toxic documents of this test.
    rng = random.Random(4)
    words, insults = [f"word{i}" for i in range(300)], ["zorgface", "blatherskunk", "mudbrain"]
    rows, labels = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        if i % 6 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), "clash"))
        labels.append((i, int(i % 6 == 0)))
    rows += [(1000, None, ""), (1001, "", ""), (1002, "!!! ...", ""), (1003, "word1 " * 50000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (7000, None)], "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.train_scorer(docs, marks.filter(~toxicity.held_out())))
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i < 600 and i % 6 == 0) for i in got)
    plain = toxicity.score_texts(docs, toxicity.train_scorer(docs, marks.limit(0)))
    assert {r["score"] >= 0.5 for r in plain.collect()} == {False}
