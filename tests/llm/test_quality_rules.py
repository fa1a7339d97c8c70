"""Text statistics against plain Python, and the host verdicts."""

import re
from collections import Counter

import pytest

from metroflux.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def brute_force(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


TEXTS = [
    None, "", "   \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "a b a b a b x", "x\ny\nx\n\n \nx ",
    "é ü é ü é ü z # * $ & | < > %%", " lead and trail ", "to be or not to be or not",
    "\n".join(["the same line again"] * 40), " ".join(f"w{i % 97}" for i in range(3000)),
    " ".join(f"w{i}" for i in range(1200)) + " w5 w6 w7 w8",
]


@pytest.mark.parametrize("bits", [17, 2])
def test_statistics_match_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(rules, "POSITION_BITS", bits)
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r["doc_id"]: tuple(r[s] for s in rules.STATISTICS) for r in rules.measure_documents(df).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(TEXTS)}


def clean(n, seed):
    return " ".join(f"w{seed}x{i}" for i in range(n))


def test_bad_host_loses_all_documents_and_good_hosts_keep_theirs(spark):
    rows = [(i, clean(60, i), "en", f"good{i % 5}", 0) for i in range(100)]
    rows += [(100 + i, "spam " * 80 if i else clean(60, 100), "en", "bad", 0) for i in range(40)]
    rows += [(200, clean(60, 200), "en", None, 0), (201, None, "en", "good0", 0), (0, clean(60, 0), "en", "good0", 0)]
    judged = rules.judge_documents(rules.measure_documents(spark.createDataFrame(rows, SCHEMA)))
    kept = [r["doc_id"] for r in judged.filter("kept").collect()]
    assert sorted(kept) == sorted([*range(100), 200, 0])


def test_kept_documents_keep_their_columns(spark):
    schema = SCHEMA + ", host_key string, n_words string, kept string"
    rows = [(1, clean(60, 1), "en", "s", 5, "a", "b", "c"), (2, "short", "en", "s", 5, "a", "b", "c")]
    df = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in rules.keep_good_documents(spark, df).collect()] == rows[:1]
    assert rules.keep_good_documents(spark, df.limit(0)).columns == df.columns
