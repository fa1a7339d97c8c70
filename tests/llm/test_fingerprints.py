"""Fingerprints against texts compared character by character."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metroflux.llm import fingerprints
from metroflux.llm.fingerprints import PRIME, likeness, spacing

HASHES = fingerprints.PrefixHashes(block=50)
WORDS = " ".join(f"word{i * i % 97}" for i in range(300))


def plain_likeness(a, b):
    """Equal spans between kept places over the longer length."""
    longest, step = max(len(a), len(b), 1), spacing(max(len(a), len(b)))
    cuts = [*range(0, min(len(a), len(b)) + 1, step)]
    if len(a) == len(b) and cuts[-1] < len(a):
        cuts.append(len(a))
    return 1.0 if a == b else sum(k - i for i, k in zip(cuts, cuts[1:], strict=False) if a[i:k] == b[i:k]) / longest


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab\x00😀é", max_size=150), min_size=1, max_size=4), st.integers(0, 60))
def test_likeness_is_the_share_of_equal_spans(texts, cut):
    texts = [*texts, texts[0][:cut] + "b" + texts[0][cut + 1:]]
    made = HASHES.fingerprints(texts)
    assert made == [HASHES.fingerprints([t])[0] for t in texts]
    for one, a in zip(made, texts, strict=True):
        for other, b in zip(made, texts, strict=True):
            assert (one == other) == (a == b)
            assert likeness(one, other) == pytest.approx(plain_likeness(a, b))


def test_hash_is_the_polynomial():
    value = sum((ord(c) + 1) * pow(fingerprints.BASES[0], i, PRIME) for i, c in enumerate(WORDS)) % PRIME
    assert HASHES.fingerprints(["x", WORDS])[1].split(".")[2].startswith(f"{value:08x}")


@pytest.mark.parametrize("rows_per_range", [2, 1000])
def test_edited_with_the_next_document(spark, rows_per_range):
    texts = {9: WORDS, -4: WORDS[::-1], 2: None, 3: "", 5: "abc", 6: "abcd", 7: "😀é" * 40, 8: WORDS, 30: WORDS * 50, None: "no id at all", 2**60: "x" * 7}
    order = [None, *sorted(k for k in texts if k is not None)]
    df = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, part string").repartition(4)
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(df, rows_per_range=rows_per_range).collect()}
    assert len(rows) == len(texts)
    for k, after in zip(order, [*order[1:], None], strict=True):
        text, following = texts[k] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        row, (own, changed, other) = rows[k], HASHES.fingerprints([text, edited, following])
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == (own, changed)
        assert (row["near_edited"], row["near_next"]) == (likeness(own, changed), likeness(own, other))


def test_few_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")
    (row,) = fingerprints.edited_fingerprints(df).collect()
    assert row["near_next"] == 1.0 and row["edited_sha256"] == hashlib.sha256(b"abcdefab").hexdigest()
    assert fingerprints.edited_fingerprints(df.limit(0)).collect() == []
    many = df.union(df).union(df).union(spark.createDataFrame([(2, "z")], df.schema))
    assert [r["n_chars"] for r in fingerprints.edited_fingerprints(many, rows_per_range=1).orderBy("doc_id").collect()] == [8, 8, 8, 1]
