"""Document quality rules with a verdict per host.

Each text is measured once (words, symbols, repeated lines, repeated word windows). The rules'
failures are counted per host, each host's failure rate is shrunk towards the corpus with a beta
prior fitted to the hosts themselves, and hosts whose shrunk rate is too high lose all their
documents. Everything runs as built-in column functions.

Defined results: a NULL text counts as empty and fails the length rule; a NULL host has no host
verdict; repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
POSITION_BITS = 17
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows that begin at the sorted positions ``starts``."""
    reach = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
    return F.aggregate(reach, F.lit(0), lambda total, x: total + x)


def _window_hash(words: Column, word: Column, i: Column) -> Column:
    return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))


def _repeats_by_struct(words: Column) -> Column:
    """Start positions of repeated windows, for texts of any length."""
    windows = F.transform(words, lambda w, i: F.struct(_window_hash(words, w, i).alias("h"), i.alias("i")))

    def repeated(x: Column) -> Column:
        found = F.filter(x, lambda w, k: w["h"].eqNullSafe(F.get(x, k - 1)["h"]) | w["h"].eqNullSafe(F.get(x, k + 1)["h"]))
        return F.transform(found, lambda w: w["i"])

    return _let(F.sort_array(F.slice(windows, 1, F.size(words) - 2)), repeated)


def _repeats_by_number(words: Column) -> Column:
    """The same for texts under ``2 ** POSITION_BITS`` words: hash and position share one number, which sorts faster.

    Neighbours whose hash parts agree are compared word by word.
    """
    mask = (1 << POSITION_BITS) - 1
    numbers = F.transform(words, lambda w, i: _window_hash(words, w, i).bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(mask)).cast("int")

    def same(a: Column, b: Column) -> Column:
        words_agree = [F.get(words, place(a) + k) == F.get(words, place(b) + k) for k in range(3)]
        return a.bitwiseXOR(b).between(0, mask) & words_agree[0] & words_agree[1] & words_agree[2]

    def repeated(x: Column) -> Column:
        pairs = F.transform(x, lambda a, k: F.when(same(a, F.get(x, k + 1)), F.array(place(a), place(F.get(x, k + 1)))))
        return F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))

    return _let(F.sort_array(F.slice(numbers, 1, F.size(words) - 2)), repeated)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text."""
    starts = F.when(F.size(words) < 1 << POSITION_BITS, _repeats_by_number(words)).otherwise(_repeats_by_struct(words))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(F.sort_array(starts), _covered))


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` for one text."""
    filled = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(filled, WORD_BREAK), "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(filled, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _repeated_lines(filled).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def measure_documents(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
                      max_repeat_pct: int = 50, max_symbol_pct: int = 20, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with ``host_key``, the text statistics and the failed rules.

    ``base_failed``: too short, or too many repeated words. ``rule_failed``: that, or more than
    ``max_symbol_pct`` symbols per hundred words.
    """
    stats = docs.select(*[F.col(c) for c in carry], F.col(host).alias("host_key"),
                        text_statistics(F.col(text)).alias("_statistics"))
    flat = stats.select(*[c for c in carry], "host_key", *[F.col("_statistics")[s].alias(s) for s in STATISTICS])
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return flat.withColumn("base_failed", base).withColumn(
        "rule_failed", F.col("base_failed") | (100 * F.col("n_symbols") > max_symbol_pct * F.col("n_words")))


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is rejected.

    The beta prior comes from the hosts' own rates by the method of moments: its mean is the corpus
    rate, its strength falls as the hosts differ by more than chance alone explains.
    """
    hosts = measured.filter(F.col("host_key").isNotNull()).groupBy("host_key").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failures"))
    hosts = materialize(measured.sparkSession, hosts, "host_failures")
    n, f = F.col("host_docs"), F.col("host_failures")
    row = hosts.agg(F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(f * f / n).alias("ff"), F.count(n).alias("k")).first()
    total = row["n"] or 1
    mean = min(max((row["f"] or 0) / total, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    spread = (row["ff"] or 0) / total - mean * mean - chance * (row["k"] or 0) / total
    strength = min(max(chance / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    rate = (f + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.select("host_key", "host_docs", "host_failures", rate.alias("host_rate"), (rate > max_rate).alias("host_rejected"))


def judge_documents(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``measured`` with the host's rate and verdict and ``kept``.

    The host table is stored first, so that Spark plans the join from its real size.
    """
    hosts = materialize(measured.sparkSession, host_verdicts(measured, max_rate), "host_verdicts")
    joined = measured.join(hosts.select("host_key", "host_rate", "host_rejected"), "host_key", "left")
    return joined.withColumn("kept", ~F.col("rule_failed") & ~F.coalesce(F.col("host_rejected"), F.lit(False)))


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass the document rules and whose host passes, with their own columns."""
    columns = docs.columns
    packed = docs.select(F.struct(*[F.col(c) for c in columns]).alias("_row"), F.col("text").alias("_text"), F.col("source").alias("_host"))
    measured = materialize(spark, measure_documents(packed, "_text", "_host", carry=("_row",)), "measured_documents")
    return judge_documents(measured).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep verdict of every document."""
    measured = materialize(spark, measure_documents(read_table(spark, tables_dir, "documents")), "document_statistics")
    return judge_documents(measured).select("doc_id", *STATISTICS, "base_failed", "kept", "rule_failed", "host_rate")
