"""Toxic passages as maximum-scoring segments of token log-odds.

The labelled documents that hold a word give it a log-odds score with a Dirichlet prior taken from both classes
together; words without significant odds share one small negative score. A linear scan finds every
maximal segment of positive score in a text. The best segment is judged against what chance gives in a
text of that length (an extreme-value law whose scale solves the score's moment equation), and a
one-variable logistic fit turns that into a probability.

Defined results: NULL and empty texts have no segment and get the score of a text without any; repeated
rows score alike; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.logistic import fit_logistic, probability
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

WORD = re.compile(r"\w+")
NEUTRAL = -0.25


def maximal_segments(hits: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first word, end word, score), in linear time.

    ``hits`` are (position, score) of the words with a positive score; every other word scores ``neutral``.
    """
    kept: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
    total, last = 0.0, 0
    for at, score in hits:
        total += neutral * (at - last)
        segment = (at, at + 1, total, total + score)
        total, last = total + score, at + 1
        while True:
            k = len(kept) - 1
            # Segments that begin above this one's start can't be joined to it.
            while k >= 0 and kept[k][2] >= segment[2]:
                k -= 1
            if k < 0 or kept[k][3] >= segment[3]:
                kept.append(segment)
                break
            segment = (kept[k][0], segment[1], kept[k][2], segment[3])
            del kept[k:]
    return [(a, b, after - before) for a, b, before, after in kept]


class SegmentScorer:
    """Scores texts with a lexicon of positive word scores, a scale and a logistic calibration."""

    def __init__(self, lexicon: dict[str, float], scale: float, calibration: tuple[float, float] | None = None):
        self.lexicon, self.scale, self.calibration = lexicon, scale, calibration

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        words, get = WORD.findall((text or "").lower()), self.lexicon.get
        return len(words), maximal_segments([(i, s) for i, s in enumerate(map(get, words)) if s])

    def surprise(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far the segments together exceed what chance gives in a text of this many words.

        By the extreme-value law a chance segment reaches score s with odds n exp(-scale s).
        """
        return math.log(1 + sum(math.exp(min(self.scale * s, 300.0)) for _, _, s in segments)) - math.log(words + 1)

    def score(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        slope, level = self.calibration or (0.0, -35.0)
        return float(probability(np.float64(slope * self.surprise(words, segments) + level)))


def word_scores(counts: DataFrame, min_z: float = 3.0, min_odds: float = 1.0, prior_share: float = 0.02) -> tuple[dict[str, float], float]:
    """Positive log-odds by word, and the scale of chance segment scores, from (``word``, ``toxic``, ``clean``) counts."""
    total = counts.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).first()
    t, c = float(total["t"] or 0), float(total["c"] or 0)
    if not t or not c:
        return {}, 1.0
    prior, prior_words = prior_share * (F.col("toxic") + F.col("clean")), prior_share * (t + c)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (t + prior_words - a)) - F.log(b / (c + prior_words - b))
    rows = counts.select("word", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"), (F.col("clean") / c).alias("share")).filter((F.col("z") >= min_z) & (F.col("odds") >= min_odds)).collect()
    lexicon = {r["word"]: r["odds"] for r in rows}
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        moment = sum(max(r["share"], 1 / c) * (math.exp(middle * lexicon[r["word"]]) - 1) for r in rows) + math.exp(middle * NEUTRAL) - 1
        low, high = (middle, high) if moment < 0 else (low, middle)
    return lexicon, low


def train_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_labelled: int = 20_000) -> SegmentScorer:
    """Fit on at most ``max_labelled`` rows of ``labels`` (``key``, ``toxic`` 0/1), chosen by a hash of their key."""
    spark = docs.sparkSession
    chosen = labels.filter(F.col("toxic").isNotNull()).select(F.col(key).alias("key"), "toxic").orderBy(F.xxhash64("key"), "key", "toxic").limit(max_labelled)
    chosen = materialize(spark, chosen, "toxicity_labels")
    sample = materialize(spark, docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(chosen), "key").select("text", "toxic").distinct(), "toxicity_sample")
    # Of near copies, most share their least window hash: one of them is counted, so that words of a copied text gain no odds.
    texts = sample.select("toxic", F.expr(r"regexp_extract_all(lower(text), '(?U)\\w+', 0)").alias("words"))
    least = F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    words = texts.withColumn("least", least).dropDuplicates(["least", "toxic"]).select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    counts = words.groupBy("word").agg(F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("toxic") == 1, 0).otherwise(1)).alias("clean"))
    scorer = SegmentScorer(*word_scores(materialize(spark, counts, "toxicity_words")))
    found = score_texts(sample, scorer, "toxic", measure="surprise").toPandas()
    if found["toxic"].nunique() == 2:
        y = found["toxic"].to_numpy(dtype=float)
        scorer.calibration = tuple(fit_logistic(found[["score"]].to_numpy(), y, np.where(y == 1, (1 - y).sum() / y.sum(), 1.0), ridge=0.1).tolist())
    return scorer


def score_texts(docs: DataFrame, scorer: SegmentScorer, key: str = "doc_id", text: str = "text", measure: str = "score") -> DataFrame:
    """(``key``, ``score``, ``segments``): the text's score and its positive passages as word ranges with their scores."""
    shared = docs.sparkSession.sparkContext.broadcast((scorer.lexicon, scorer.scale, scorer.calibration))
    spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = SegmentScorer(*shared.value)
        for batch in batches:
            texts = [judge.segments(t.as_py()) for t in batch.column(1)]
            found = [[dict(zip(("first", "end", "score"), s, strict=True)) for s in segments] for _, segments in texts]
            scores = [getattr(judge, measure)(*t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, spans)], ["key", "score", "segments"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double, segments array<struct<first:int,end:int,score:double>>").withColumnRenamed("key", key)


def held_out(key: str = "doc_id", folds: int = 5):
    """True for the one in ``folds`` keys that is kept out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    scorer = train_scorer(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = score_texts(docs, scorer)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("segments").alias("n_segments"))
