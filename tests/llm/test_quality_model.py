"""The co-trained quality classifier on documents kept out of training."""

import random

from pyspark.sql import functions as F

from metroflux.llm import quality_model as model


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(500):
        words = [f"w{rng.randint(0, 2000)}" for _ in range(rng.randint(30, 200))]
        good = i % 4 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!! %%" for w in words), rng.choice(["en", "de", None]), None if i % 50 == 0 else f"s{i % 9}", 0, "clash"))
        labels.append((i, int(good)))
    rows += [(900, None, None, None, None, ""), (901, "", "en", "s1", 0, ""), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    described = model.describe_documents(docs)
    got = model.score_quality(described, marks.filter(F.col("doc_id") % 5 != 0)).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] < 500 and r["doc_id"] % 5 == 0]
    assert sum(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in held) >= 0.97 * len(held)
    assert {r["score"] for r in model.score_quality(described, marks.limit(0)).collect()} == {0.5}
    assert model.score_quality(model.describe_documents(docs.limit(0)), marks).count() == 0
