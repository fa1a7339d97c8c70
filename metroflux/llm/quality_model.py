"""Quality classifier by co-training over two views of a document.

One view sees the text's own statistics, the other the page's metadata (language, stated size, and how
many documents of which sizes its source has). In each of several rounds both views' classifiers score all
documents, and each labels some of those that it is sure of for the other one; both are then calibrated on
labelled documents that neither was trained on, and their calibrated odds are added. Only labelled rows are
bounded in number; statistics, source profiles, pseudo-labels and scores cover every document.

Defined results: NULL and empty texts are scored by the statistics of an empty text; a NULL source or
language forms a class of its own; without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.logistic import fit_logistic
from metroflux.llm.quality_rules import text_statistics
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

TEXT_VIEW = ("log_words", "word_length", "symbols", "repeated", "dup_lines", "capitals", "marks", "digits", "bars")
PAGE_VIEW = ("log_chars", "source_size", "source_spread", "source_log_docs", "is_en", "is_de", "is_fr", "is_es")


def describe_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source", chars: str = "n_chars") -> DataFrame:
    """``key``, the numbers of both views and a stored random ``draw``, for every row."""
    spark, filled = docs.sparkSession, F.coalesce(docs[text], F.lit(""))
    size = F.length(filled) + 1

    def share(pattern: str) -> Column:
        return F.regexp_count(filled, F.lit(pattern)) / size

    measured = docs.select(docs[key].alias("key"), docs[lang].alias("lang"), docs[source].alias("source"), text_statistics(docs[text]).alias("s"),
                           F.log1p(F.greatest(F.coalesce(docs[chars], F.lit(0)), F.lit(0))).alias("log_chars"), F.rand(11).alias("draw"), share(r"\p{Lu}").alias("capitals"), share(r"[!?]").alias("marks"), share("[0-9]").alias("digits"), share("[|]").alias("bars"))
    words = F.col("s.n_words") + 1
    flat = materialize(spark, measured.select("key", "draw", "lang", "source", "log_chars", "capitals", "marks", "digits", "bars", F.log(words).alias("log_words"),
                                              (F.col("s.word_chars") / words).alias("word_length"), F.least(F.col("s.n_symbols") / words, F.lit(2.0)).alias("symbols"),
                                              (F.col("s.n_repeat_words") / words).alias("repeated"), (F.col("s.n_dup_lines") / words).alias("dup_lines")), "document_views")
    sources = materialize(spark, flat.groupBy(F.coalesce("source", F.lit("")).alias("site")).agg(
        F.avg("log_chars").alias("source_size"), F.stddev_pop("log_chars").alias("source_spread"), F.log(F.count(F.lit(1)) + 1.0).alias("source_log_docs")), "source_profiles")
    langs = {f"is_{code}": F.coalesce((F.col("lang") == code).cast("double"), F.lit(0.0)) for code in ("en", "de", "fr", "es")}
    both = flat.withColumn("site", F.coalesce("source", F.lit(""))).join(sources, "site").withColumns(langs)
    # Stored, as every round of training reads it.
    return materialize(spark, both.select("key", "draw", *TEXT_VIEW, *PAGE_VIEW), "document_numbers")


def odds(fit: np.ndarray, names: tuple[str, ...], middle: np.ndarray, width: np.ndarray) -> Column:
    """Log-odds of a view's classifier, fitted on its numbers less ``middle`` over ``width``."""
    terms = [(F.col(c) - float(m)) * float(b / w) for c, b, m, w in zip(names, fit, middle, width, strict=False)]
    return reduce(Column.__add__, terms, F.lit(float(fit[-1])))


def co_train(described: DataFrame, x: np.ndarray, y: np.ndarray, middle: np.ndarray, width: np.ndarray, rounds: int = 5, sure: float = 0.95) -> list[np.ndarray]:
    """Coefficients of both views' classifiers after ``rounds`` of exchanging sure pseudo-labels.

    ``x`` holds the labelled rows' numbers, less ``middle`` over ``width``. Each round, both views score all of
    ``described``. Each hands over about twice as many rows as have true labels, drawn evenly from all it is sure of.
    """
    cut, limit = len(TEXT_VIEW), float(np.log(sure / (1 - sure)))
    views = ((TEXT_VIEW, slice(0, cut)), (PAGE_VIEW, slice(cut, None)))
    fits = [fit_logistic(x[:, part], y) for _, part in views]
    for step in range(rounds):
        scores = [odds(fit, names, middle[part], width[part]) for fit, (names, part) in zip(fits, views, strict=True)]
        counts = described.agg(*[F.count_if(F.abs(z) > limit) for z in scores]).first()
        draw, given = F.pmod(F.col("draw") + step / rounds, F.lit(1.0)), []
        for z, n, (names, part) in zip(scores, counts, reversed(views), strict=True):
            rows = described.filter((F.abs(z) > limit) & (draw < 2 * len(y) / max(n, 1))).select(*names, (z > 0).cast("double").alias("mark")).toPandas().to_numpy(dtype=float)
            given.append(((rows[:, :-1] - middle[part]) / width[part], rows[:, -1]))
        fits = [fit_logistic(np.concatenate([x[:, part], rows]), np.concatenate([y, marks]), np.concatenate([np.ones(len(y)), np.full(len(rows), 0.25)]))
                for (_, part), (rows, marks) in zip(views, reversed(given), strict=True)]
    return fits


def score_quality(described: DataFrame, labels: DataFrame, key: str = "doc_id", max_labelled: int = 20_000) -> DataFrame:
    """(``key``, ``text_score``, ``page_score``, ``score``, ``predicted``): chances that a document is good.

    ``labels`` has ``key`` and ``quality`` (0/1). At most ``max_labelled`` labelled rows are used for fitting,
    chosen by a hash of their key.
    """
    names, spark = [*TEXT_VIEW, *PAGE_VIEW], described.sparkSession
    chosen = materialize(spark, labels.filter(F.col("quality").isNotNull()).select(F.col(key).alias("key"), "quality").orderBy(F.xxhash64("key"), "key", "quality").limit(max_labelled), "quality_labels")
    known = described.join(F.broadcast(chosen), "key").select("quality", F.pmod(F.xxhash64("key"), F.lit(4)).alias("part"), *names).toPandas()
    total: dict[str, Column] = {"text": F.lit(0.0), "page": F.lit(0.0)}
    level = 0.0
    if known["quality"].nunique() == 2:
        x, y = known[names].to_numpy(dtype=float), known["quality"].to_numpy(dtype=float)
        middle, width, cut = x.mean(0), x.std(0) + 1e-9, len(TEXT_VIEW)
        x = (x - middle) / width
        held = known["part"].to_numpy() == 0
        if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
            held = np.zeros(len(y), dtype=bool)
        test = held if held.any() else ~held
        fits = co_train(described, x[~held], y[~held], middle, width)
        sides = np.column_stack([v[test] @ f[:-1] + f[-1] for v, f in zip((x[:, :cut], x[:, cut:]), fits, strict=True)])
        joint = fit_logistic(sides, y[test])
        level = float(joint[-1])
        total = {"text": odds(fits[0] * joint[0], TEXT_VIEW, middle[:cut], width[:cut]), "page": odds(fits[1] * joint[1], PAGE_VIEW, middle[cut:], width[cut:])}
    chance = {name: 1 / (1 + F.exp(-z)) for name, z in (("text_score", total["text"] + level), ("page_score", total["page"] + level), ("score", total["text"] + total["page"] + level))}
    return described.select(F.col("key").alias(key), *[c.alias(n) for n, c in chance.items()]).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from its text and its metadata."""
    return score_quality(describe_documents(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))
