"""Alignment of two tokenizers' tokens on the same texts.

Both tokenizers begin a new token where a space or line end follows text, so texts are cut there and each
distinct stretch is encoded and aligned once while a task remembers it. The byte ends of the A and B tokens of
many stretches are merged as two sorted lists by merge path: a binary search on evenly spaced diagonals of the
merge divides it into pieces of equal work, and all pieces advance together, one step at a time. A step inside
a token of both sides is an overlap (a link); a step onto an end that both share closes a group, which may have
begun in an earlier piece.

A first pass counts every linked pair of ids over the corpus. The second one scores documents: counts of the
most frequent pairs, a table of bounded size, go to every task, and links of all others meet their counts in a
join.

Defined results: texts that are NULL, empty or not given back exactly by both tokenizers' pieces have zeros and
an empty digest. Repeated rows count each time and keep a row each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.arrow import text_slices
from metroflux.llm.bpe import Codec, tokenizer_file
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

#: White space other than the space and the line end.
OTHER_SPACE = r"\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A stretch: white space, text, and more of both as long as the white space does not begin with a space or line end.
STRETCH = re.compile(f"[ \n{OTHER_SPACE}]*+[^ \n{OTHER_SPACE}]*+(?:[{OTHER_SPACE}][ \n{OTHER_SPACE}]*+[^ \n{OTHER_SPACE}]*+)*+")


def merge_path(a: np.ndarray, b: np.ndarray, work: int = 64, together: int = 16_384) -> tuple[np.ndarray, ...]:
    """Merge two rising lists of byte ends that close on the same end.

    Returns the token numbers of every overlap, (A numbers, B numbers), and those of the last A and last B token
    of every group. A piece takes ``work`` steps; ``together`` pieces advance at once.
    """
    total = len(a) + len(b)
    start = np.arange(0, total, work)
    low, high = np.maximum(0, start - len(b)), np.minimum(start, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        earlier = (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(start - 1 - middle, 0, len(b) - 1)]) & (low < high)
        low, high = np.where(earlier, middle + 1, low), np.where(earlier, high, np.minimum(middle, high))
    over = np.full(work + 1, np.iinfo(np.int64).max)
    before, a, b = np.concatenate([[-1], a, over]), np.concatenate([a, over]), np.concatenate([b, over])
    found = []
    for first in range(0, len(start), together):
        i = low[first:first + together].copy()
        j = start[first:first + together] - i
        steps = np.empty((3, len(i), work), np.int64)
        for k in range(work):
            here = b[j]
            steps[:, :, k] = i, j, before[i] == here
            of_a = a[i] <= here
            i += of_a
            j += ~of_a
        found.append(steps.reshape(3, -1)[:, :total - int(start[first])])
    i, j, shared = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    shared = shared.astype(bool)
    return i[~shared], j[~shared], i[shared] - 1, j[shared]


class Numbers(dict):
    """Numbers keys in the order they are first asked for and lists them in ``fresh``."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.fresh.append(key)
        return number


class Aligner:
    """Aligns stretches of text and remembers them; ``totals`` are the counts of known pairs, if any.

    Per stretch: ``sizes`` holds the number of A tokens, B tokens, groups and links, the links that are the best
    of their B id, and the sum of the links' counts. A stretch that a tokenizer does not give back has no A tokens.
    """

    def __init__(self, spec: str, model: bytes, totals: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        from sentencepiece import SentencePieceProcessor

        codec = Codec(spec)
        self.encode_a, pieces_a = codec._model.encode_ordinary, codec.pieces
        self.model_b, self.totals = SentencePieceProcessor(model_proto=model), totals
        names = [self.model_b.id_to_piece(i) for i in range(self.model_b.vocab_size())]
        self.pieces_b = [bytes([int(p[3:5], 16)]) if self.model_b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        if any(re.search("[^ ] |.\n|\n.", piece.decode()) for i, piece in enumerate(self.pieces_b) if not self.model_b.is_byte(i)):
            raise ValueError("a piece holds text before a space or line end, so texts cannot be cut there")
        self.space = self.model_b.piece_to_id("▁")
        self.lengths_a = np.zeros(max(pieces_a) + 1, np.int64)
        self.lengths_a[list(pieces_a)] = [len(p) for p in pieces_a.values()]
        self.lengths_b = np.array([len(p) for p in self.pieces_b])
        # Each id as text with the mark that follows it: within a group, at the end of its A side, at its end.
        written = [f"{i}{mark}" for side, end in ((self.lengths_a, "|"), (self.lengths_b, ";")) for mark in (",", end) for i in range(len(side))]
        self.written = np.array(written, "S").view(np.uint8).reshape(len(written), -1)
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.groups: list[bytes] = []
        self.sizes = np.zeros((0, 6), np.int64)
        self.pairs, self.rest, self.stored = [], {}, 0

    def tokens_b(self, stretches: list[str]) -> list[list[int]]:
        """B tokens of each stretch as they are within a text; the model puts a space before what it is given."""
        found = self.model_b.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        return [(ids or [self.space]) if s[0] == " " else ids[1:] for s, ids in zip(stretches, found, strict=True)]

    def numbers(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The numbers of each text's stretches, after aligning those not known yet."""
        found = []
        for text in texts:
            stretches = STRETCH.findall(" " + text)[:-1] if text else []
            found.append(np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches)))
        fresh, self.known.fresh = self.known.fresh, []
        if fresh:
            self.align(fresh)
            self.stored += sum(map(len, fresh)) * 8 + 300 * len(fresh)
        return found

    def align(self, stretches: list[str]) -> None:
        tokens_a, tokens_b = list(map(self.encode_a, stretches)), self.tokens_b(stretches)
        for k, s in enumerate(stretches):
            # Byte-level tokens always give the text back.
            if b"".join(map(self.pieces_b.__getitem__, tokens_b[k])) != s.encode():
                tokens_a[k], tokens_b[k] = [], []
        sizes = np.zeros((len(stretches), 6), np.int64)
        sizes[:, 0], sizes[:, 1] = list(map(len, tokens_a)), list(map(len, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (tokens_a, tokens_b))
        link_a, link_b, last_a, last_b = merge_path(self.lengths_a[a].cumsum(), self.lengths_b[b].cumsum())
        ends = sizes[:, 0].cumsum()
        closed = np.searchsorted(last_a, ends)
        sizes[:, 2] = np.diff(closed, prepend=0)
        sizes[:, 3] = sizes[:, 0] + sizes[:, 1] - sizes[:, 2]
        pairs = a[link_a] * len(self.pieces_b) + b[link_b]
        if self.totals:
            self.score(pairs, sizes, len(self.groups))
            self.groups += self.listed(a, b, last_a, last_b, (sizes[:, 0] + sizes[:, 1]).cumsum())
        else:
            self.pairs.append(pairs)
        self.sizes = np.concatenate([self.sizes, sizes])

    def listed(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The groups written out, as one text for every stretch; ``ends`` counts the tokens of both sides up to its end."""
        rows, before = np.empty(len(a) + len(b), np.int64), np.concatenate([[0], last_b + 1])
        a, b = a.copy(), b + 2 * len(self.lengths_a)
        a[last_a] += len(self.lengths_a)
        b[last_b] += len(self.lengths_b)
        rows[np.arange(len(a)) + np.repeat(before[:-1], np.diff(last_a, prepend=-1))] = a
        rows[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(before))] = b
        letters = self.written[rows]
        cuts = np.concatenate([[0], (letters != 0).sum(axis=1).cumsum()])[ends].tolist()
        text = letters[letters != 0].tobytes()
        return [text[i:max(i, k - 1)] for i, k in zip([0, *cuts], cuts, strict=False)]

    def score(self, pairs: np.ndarray, sizes: np.ndarray, first: int) -> None:
        """Add the links' counts to ``sizes``; pairs that the totals lack are kept in ``rest``."""
        ids, counts, best = self.totals
        at = np.minimum(np.searchsorted(ids, pairs), max(0, len(ids) - 1))
        there = ids[at] == pairs if len(ids) else np.zeros(len(pairs), bool)
        ends = sizes[:, 3].cumsum()
        for column, values in ((4, best), (5, counts)):
            upto = np.concatenate([[0], np.where(there, values[at] if len(ids) else 0, 0).cumsum()])
            sizes[:, column] = upto[ends] - upto[ends - sizes[:, 3]]
        owner = np.searchsorted(ends, np.flatnonzero(~there), side="right")
        for k, pair in zip((owner + first).tolist(), pairs[~there].tolist(), strict=True):
            self.rest.setdefault(k, []).append(pair)


def pair_totals(docs: DataFrame, text: str, spec, model, store_bytes: int = 192_000_000) -> DataFrame:
    """(``pair``, ``links``, ``best``) for every pair of ids linked anywhere; ``best``: no pair of its B id has more links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, uses = Aligner(spec.value, model.value), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            pairs, at = np.unique(np.concatenate([np.zeros(0, np.int64), *aligner.pairs]), return_inverse=True)
            links = np.zeros(len(pairs), np.int64)
            np.add.at(links, at, np.repeat(uses, aligner.sizes[:, 3]))
            return pa.RecordBatch.from_arrays([pa.array(pairs[links > 0]), pa.array(links[links > 0])], ["pair", "links"])

        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = aligner.numbers(bytes(data[i:k]).decode() for i, k in zip(offsets[:-1], offsets[1:], strict=True))
                whole = [n for n in found if aligner.sizes[n, 0].all()]
                uses = np.concatenate([uses, np.zeros(len(aligner.sizes) - len(uses), np.int64)])
                uses += np.bincount(np.concatenate([np.zeros(0, np.int64), *whole]), minlength=len(uses))
                if aligner.stored > store_bytes:
                    yield counted()
                    aligner.forget()
                    uses = np.zeros(0, np.int64)
        yield counted()

    width = len_of_b(model.value)
    links = docs.select(text).mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    links = materialize(docs.sparkSession, links, "token_pairs").withColumn("b", F.col("pair") % width)
    # One row per B id: the vocabulary bounds the size of this table.
    most = links.groupBy("b").agg(F.max("links").alias("most"))
    return materialize(docs.sparkSession, links.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "token_pairs")


def len_of_b(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).vocab_size()


def frequent(totals: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs with the most links, sorted by pair: all with at least 2^k links, for the least k that leaves ``most`` or fewer."""
    level = F.floor(F.log2("links")).cast("int")
    least, kept = 63, 0
    for k, count in sorted(map(tuple, totals.groupBy(level).count().collect()), reverse=True):
        kept += count
        if kept > most:
            break
        least = k
    table = totals.filter(level >= least).toArrow().sort_by("pair")
    return tuple(table.column(c).to_numpy().astype(np.int64) for c in ("pair", "links", "best"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text", most_sent: int = 1_000_000,
                     store_bytes: int = 192_000_000) -> DataFrame:
    """Per row: key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``a_path`` is a byte-level tokenizer file, given a space and the text; ``b_path`` a piece model, which puts the space
    there itself. At most ``most_sent`` pair counts go to every task.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    with open(a_path, encoding="utf-8") as f, open(b_path, "rb") as g:
        spec, model = spark.sparkContext.broadcast(f.read()), spark.sparkContext.broadcast(g.read())
    totals = pair_totals(docs, text, spec, model, store_bytes)
    sent = spark.sparkContext.broadcast(frequent(totals, most_sent))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(spec.value, model.value, sent.value)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                sums, digests, rest = [], [], []
                for n in aligner.numbers(bytes(data[i:k]).decode() for i, k in zip(offsets[:-1], offsets[1:], strict=True)):
                    sizes = aligner.sizes[n]
                    whole = len(n) > 0 and sizes[:, 0].all()
                    sums.append(sizes.sum(axis=0) * whole)
                    digests.append(hashlib.sha256(b";".join(map(aligner.groups.__getitem__, n.tolist()))).hexdigest() if whole else "")
                    rest.append([p for k in n.tolist() if k in aligner.rest for p in aligner.rest[k]] if whole and aligner.rest else [])
                columns = [*map(pa.array, np.array(sums).T), pa.array(digests), pa.array(rest, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sums)), *columns], ["key", *numbers, "groups_sha256", "rest"])
                if aligner.stored > store_bytes:
                    aligner.forget()

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    out = rows.mapInArrow(run, f"key {kind}, {', '.join(f'{c} long' for c in numbers)}, groups_sha256 string, rest array<long>")
    if len(sent.value[0]) < totals.count():
        out = materialize(spark, out.withColumn("row", F.monotonically_increasing_id()), "aligned_documents")
        more = (out.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").count().join(totals, "pair").groupBy("row")
                .agg(F.sum(F.when(F.col("best"), F.col("count")).otherwise(0)).alias("more_best"), F.sum(F.col("count") * F.col("links")).alias("more_sum")))
        out = out.join(more, "row", "left").withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                                                         "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
    return out.select(F.col("key").alias(key), *numbers, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"))
