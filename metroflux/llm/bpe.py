"""Byte-pair encoding of a corpus with reuse of chunks that documents share.

Texts are cut into chunks where a rolling hash of eight bytes says so, so shared passages give equal
chunks wherever they stand. A task encodes each chunk once and keeps the result in a bounded store.
A cut may fall inside a word, so each join is repaired: the text around it is encoded again, out to
the first places on both sides where encoding the parts and encoding the whole must agree (a space
or newline after a printed ASCII character, which always begins a new pre-token).

Defined results: a NULL text encodes as the empty text; repeated rows are encoded one by one;
special tokens that stand in a text are recognised, as the tokenizer file asks.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metroflux.llm.arrow import rolling_words, text_slices
from metroflux.sources.tables import read_table

#: The byte-level split pattern of the tokenizer files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printed, else one above 255."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder built from the text of a byte-level tokenizer file."""

    def __init__(self, spec: str):
        import tiktoken

        parsed, letters = json.loads(spec), byte_letters()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._model = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.special = bool(special)

    def encode(self, text: bytes) -> list[int]:
        text = text.decode("utf-8", "replace")
        return self._model.encode(text, allowed_special="all") if self.special and "<" in text else self._model.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


class ChunkEncoder:
    """Encodes texts from chunks, each chunk once while it stays in a store of ``store_bytes``."""

    def __init__(self, encode: Callable[[bytes], list[int]], mean_chunk: int = 1024, store_bytes: int = 16_000_000):
        self.encode, self.mean_chunk, self.store_bytes = encode, mean_chunk, store_bytes
        self.store: dict[bytes, list[int]] = {}
        self.stored = self.reused = 0

    def _chunk(self, chunk: bytes) -> list[int]:
        ids = self.store.get(chunk)
        if ids is None:
            ids = self.store[chunk] = self.encode(chunk)
            self.stored += len(chunk)
            while self.stored > self.store_bytes and len(self.store) > 1:
                oldest = next(iter(self.store))
                self.stored -= len(oldest)
                del self.store[oldest]
        else:
            self.reused += 1
        return ids

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Token ids of each text in ``data``."""
        mixed = rolling_words(data) * np.uint64(0x9E3779B97F4A7C15)
        cuts = np.flatnonzero(mixed < np.uint64(2**64 // self.mean_chunk)) + 4
        before, here = data[:-1], data[1:]
        safe = np.flatnonzero(((here == 32) | (here == 10)) & (before > 32) & (before < 127)) + 1
        # Around each cut: the last safe place at or before it and the first one after it.
        at = np.searchsorted(safe, cuts, side="right")
        low = np.concatenate([[0], safe])[at]
        high = np.concatenate([safe, [len(data)]])[at]
        raw, first = data.tobytes(), np.searchsorted(cuts, offsets)
        for k in range(len(offsets) - 1):
            start, end = int(offsets[k]), int(offsets[k + 1])
            ids: list[int] = []
            for a, b in zip(low[first[k]:first[k + 1]].tolist(), high[first[k]:first[k + 1]].tolist(), strict=True):
                if a > start and b < end and a >= start:
                    ids += self._chunk(raw[start:a])
                    ids += self.encode(raw[a:b])
                    start = b
            ids += self._chunk(raw[start:end])
            yield ids


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Per row: key, ``n_tokens``, ``ids`` (unless ``keep_ids`` is off), ``ids_sha256`` and ``decoded_sha256``.

    The tokenizer file is read here and sent to the tasks; its size is that of one vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(spec.value)
        chunks, numbers = ChunkEncoder(codec.encode), {i: str(i) for i in codec.pieces}
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found: list[tuple] = []
                for ids in chunks.texts(data, offsets):
                    listed = ",".join(map(numbers.__getitem__, ids)).encode()
                    found.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest(), *([ids] if keep_ids else [])))
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), *columns], ["key", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + keep_ids])

    out = rows.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids)
    return out.withColumnRenamed("key", key)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), keep_ids=False)
