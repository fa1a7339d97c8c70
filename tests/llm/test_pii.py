"""Personal data: patterns against a plain scan, and labels that carry over. All values are made up for the tests."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metroflux.llm import pii

CARD, PHONE = "4539 1488 0343 6467", "+1 (214) 555-0909"
TEXTS = {
    1: f"Call {PHONE} today, or (214) 555-0909 after six.", 2: "Write to jo.doe+x@mail.example.com. Or a@b", 3: f"Paid with {CARD}, not 4539 1488 0343 6468! Room 1488.",
    4: "Host 10.0.0.255 and 10.0.0.256, version 1.2.3", 5: None, 6: "", 7: "plain words only", 8: "order 555-0909 and 2024-01-02 and 12345678901234567890123",
    9: f"é日本 {PHONE} x@y.zz", 10: "7 " * 30000, 11: f"{CARD.replace(' ', '')} a@b.cc 1.1.1.1",
}
BASE = {1: "phone:5:22", 2: "email:9:34", 3: "card:10:29", 4: "ip:5:15", 9: "phone:4:21,email:22:28", 11: "card:0:16,email:17:23,ip:24:31"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in TEXTS.items()], "doc_id long, text string, spans string")


def test_patterns_and_carried_labels(spark, docs):
    field = pii.train_field(docs)
    got = {r["doc_id"]: r for r in pii.find_personal_data(docs, field).collect()}
    assert {i: r["base_sha256"] for i, r in got.items()} == {i: hashlib.sha256(BASE.get(i, "").encode()).hexdigest() for i in TEXTS}
    assert got[1]["spans"] == "phone:5:22,phone:33:47"
    assert got[3]["spans"] == "card:10:29,card:35:49"  # most of the same card, mistyped at its end
    assert all(r["spans"] == BASE.get(i, "") for i, r in got.items() if i not in (1, 3))
    assert (got[11]["n_email"], got[11]["n_ip"], got[11]["n_card"], got[11]["n_phone"]) == (1, 1, 1, 0)
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs, field).collect()}
    assert masked[1] == "Call <phone> today, or <phone> after six." and masked[5] is None and masked[7] == TEXTS[7]
    assert pii.find_personal_data(docs.limit(0), pii.train_field(docs.limit(0))).count() == 0


def test_beliefs_match_enumeration_on_a_tree():
    import itertools

    import numpy as np
    rng = np.random.default_rng(0)
    unary, edges = rng.normal(size=(4, 5)), [(0, 1, rng.normal(size=(5, 5))), (1, 2, rng.normal(size=(5, 5))), (1, 3, rng.normal(size=(5, 5)))]
    exact = np.zeros((4, 5))
    for labels in itertools.product(range(5), repeat=4):
        weight = np.exp(sum(unary[i, k] for i, k in enumerate(labels)) + sum(p[labels[a], labels[b]] for a, b, p in edges))
        for i, k in enumerate(labels):
            exact[i, k] += weight
    got = pii.SkipChainField({}, np.zeros((5, 5)).tolist()).beliefs(unary, edges, rounds=100)
    assert np.allclose(got, exact / exact.sum(axis=1, keepdims=True), atol=1e-2)


@pytest.mark.parametrize("text, value", [
    ("Call +12145550909 now, later 214-555-0909 too", "214-555-0909"), ("Call +1 214 555 0909 now, later 2145550909 too", "2145550909"),
    ("Call +12145550909 now, later 214 555 0909 too", "214 555 0909"), ("Ask jo.doe@example.com or jo_doe@example-com now", "jo_doe@example-com"),
])
def test_equal_values_in_another_form_share_their_label(docs, text, value):
    base = pii.pattern_spans(text)
    assert [text[a:b] for a, _, b in pii.train_field(docs).added_spans(text, base)] == [value]


def test_labels_reach_neighbours_without_repeated_tokens(spark):
    rows = [f"Call {PHONE} now", "Rows 12 13 14 15 16", "Hosts 10.0.0.1 10.0.0.2 10.0.0.3", "To a@b.cc c@d.ee e@f.gg", f"Cards {CARD}, {CARD}"]
    field = pii.train_field(spark.createDataFrame([(r,) for r in rows * 100], "text string"))
    text = f"{PHONE}, (972) 555-0910"
    assert [text[a:b] for a, _, b in field.added_spans(text, pii.pattern_spans(text))] == ["(972) 555-0910"]
    # Repeating a mistyped card doesn't make it one.
    assert field.added_spans("Rows 4539148803436468! 4539148803436468! 4539148803436468!", []) == []


#: The plain patterns, which need a pass for every character of a long word.
PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[^\s@0-9]*[@0-9]\S*")


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab1250@@..%- \né", max_size=50))
def test_spans_are_those_of_the_plain_patterns(text):
    mail, ip, token = ([m.span() for m in re.finditer(p, text)] for p in PLAIN)
    spans = pii.pattern_spans(text)
    assert [(a, b) for a, kind, b in spans if kind == 0] == mail
    assert [(a, b) for a, kind, b in spans if kind == 1] == [(a, b) for a, b in ip if all(int(p) <= 255 for p in text[a:b].split("."))]
    assert [m.span() for m in pii.TOKEN.finditer(text)] == token


def test_very_long_words_take_one_pass():
    start = time.perf_counter()
    for text in ("1." * 3 + "9" * 5000, "9" * 1_000_000 + ".1", "\u8a9e" * 1_000_000, "a" * 1_000_000 + " me@example.org", "a@" * 200_000 + "b.c"):
        spans = pii.pattern_spans(text)
        pii.tokens(text, spans)
        assert len(spans) == ("." in text and "@" in text)
    assert time.perf_counter() - start < 60
