"""The whole pipeline on a small corpus built here; its personal data is made up."""

import random

import corpus_pipeline
from metroflux.session import output_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 900)}" for _ in range(n))
    item = prose(40)
    texts = [prose(120) for _ in range(20)]
    texts += [texts[3], texts[4] + " end", prose(60) + " " + item + " " + prose(60), "too short", None, prose(80) + " mail me@home.example.org now"]
    folder = output_path(spark, "pipeline_input")
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) - {21} == {*range(20), 25}
    assert kept[25]["text"].endswith("mail <email> now") and kept[25]["n_chars"] == len(kept[25]["text"])
    out = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in out.collect()} == set(kept) and out.filter("n_tokens = 0").count() == 0
