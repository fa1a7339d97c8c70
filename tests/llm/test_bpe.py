"""Chunked encoding against the tokenizers library on whole texts."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metroflux.llm import bpe
from metroflux.llm.arrow import text_slices

import pyarrow as pa

SHARED = " ".join(f"word{i % 37} and, 'tis {i}!" for i in range(400))
TEXTS = [None, "", " ", "a", "  two  spaces \n\n lines\t", "it's we'll", "日本語のテキスト と 空白", "é è  x\x85y", "<|endoftext|>", "a <|endoftext|> b<|endof",
         SHARED, "intro " + SHARED + " end", SHARED[:5000] + "\n" + SHARED[:7000], "x" * 5000, " " * 5000, "\n \n" * 2000 + "a", "😀 " * 900]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


def test_ids_and_text_match_the_library(spark, library):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    for row in bpe.encode_documents(df, bpe.tokenizer_file()).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_documents(df.limit(0), bpe.tokenizer_file()).count() == 0


@pytest.fixture(scope="module")
def codec():
    with open(bpe.tokenizer_file(), encoding="utf-8") as f:
        return bpe.Codec(f.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab1 \n\t'.é <|>s", max_size=60), max_size=5))
def test_cuts_anywhere_leave_the_ids_unchanged(codec, texts):
    chunks = bpe.ChunkEncoder(codec.encode, mean_chunk=3, store_bytes=50)
    if texts:
        (_, data, offsets), = text_slices(pa.array(texts))
        assert list(chunks.texts(data, offsets)) == [codec.encode(t.encode()) for t in texts]


def test_shared_chunks_are_encoded_once(codec):
    chunks = bpe.ChunkEncoder(codec.encode)
    (_, data, offsets), = text_slices(pa.array(["one " + SHARED, "another start " + SHARED]))
    list(chunks.texts(data, offsets))
    assert chunks.reused >= 3
