"""Token alignment against a plain comparison of all token ranges."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metroflux.llm import bpe, token_alignment

A_PATH, B_PATH = bpe.tokenizer_file(), bpe.tokenizer_file(name="piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "  two  spaces \n\n lines\t tab\r\n", "it's we'll, unbelievably 12345!", "日本語のテキスト と 空白　x", "é è  x\x85y\xa0z", "a▁b and more",
         "<|endoftext|> <s> <0x41>", "internationalisation of words " * 40, "internationalisation of words", "x" * 3000, " " * 300, "\n \n" * 200 + "a", "😀 " * 90 + "\x1c!"]


@pytest.fixture(scope="module")
def library():
    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=B_PATH)


def tokens(library, text):
    """(ids, byte ends) of both sides, or None where the pieces do not give the text back."""
    a, b = library
    letters, sides = bpe.byte_letters(), []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    sides.append((ids, [bytes(letters[c] for c in a.id_to_token(i)) for i in ids]))
    ids = b.encode(text)
    sides.append((ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]))
    if not text or any(b"".join(pieces) != (" " + text).encode() for _, pieces in sides):
        return None
    return [(ids, np.cumsum([len(p) for p in pieces]).tolist()) for ids, pieces in sides]


def plain(library, texts):
    """Expected columns per text."""
    found, counts = [], Counter()
    for text in texts:
        both = tokens(library, text or "")
        links, groups = [], []
        if both:
            (a, ends_a), (b, ends_b) = both
            starts_a, starts_b = [0, *ends_a], [0, *ends_b]
            j = 0
            for i, x in enumerate(a):
                while ends_b[j] <= starts_a[i]:
                    j += 1
                k = j
                while k < len(b) and starts_b[k] < ends_a[i]:
                    links.append((x, b[k]))
                    k += 1
            start = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in both))
                start = end
        counts.update(links)
        found.append((len(both[0][0]) if both else 0, len(both[1][0]) if both else 0, links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(na, nb, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for na, nb, links, groups in found]


@pytest.mark.parametrize("options", [{}, {"most_sent": 60}, {"most_sent": 0, "store_bytes": 0}])
def test_matches_plain_comparison(spark, library, options):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "a", 0)], "doc_id long, text string, n_a int").repartition(3)
    rows = sorted(token_alignment.align_tokenizers(df, A_PATH, B_PATH, **options).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [tuple(r)[1:] for r in rows] == plain(library, [*TEXTS, "a"])
    assert token_alignment.align_tokenizers(df.limit(0), A_PATH, B_PATH, **options).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 7))
def test_merge_path_pieces(a, b, work):
    a, b = sorted(a | {61}), sorted(b | {61})
    link_a, link_b, last_a, last_b = token_alignment.merge_path(np.array(a), np.array(b), work=work, together=2)
    overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
    assert sorted(zip(link_a.tolist(), link_b.tolist(), strict=True)) == overlaps
    assert [a[i] for i in last_a] == [b[j] for j in last_b] == sorted(set(a) & set(b))


@pytest.fixture(scope="module")
def aligner():
    with open(A_PATH, encoding="utf-8") as f, open(B_PATH, "rb") as g:
        return token_alignment.Aligner(f.read(), g.read())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 \n\t\r'.é<|>s　\xa0\x1c;)", max_size=60))
def test_stretches_have_the_tokens_of_the_whole_text(library, aligner, text):
    parts = token_alignment.STRETCH.findall(" " + text)[:-1]
    assert "".join(parts) == " " + text
    assert [i for p in parts for i in aligner.encode_a(p)] == library[0].encode(" " + text, add_special_tokens=False).ids
    if text:
        assert [i for ids in aligner.tokens_b(parts) for i in ids] == library[1].encode(text)
