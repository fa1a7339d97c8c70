"""Removal of passages that an earlier document already holds, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a smaller id.
Comparing every string of the corpus would move the corpus many times over, so strings meet by anchors:
local minima of a rolling hash, of which every string of ``LENGTH`` bytes holds at least one, chosen by
the string alone.

1. Documents are packed into compressed blocks, stored once.
2. Anchor hashes meet in buckets; an anchor that occurs once can't lie in a repeated string.
3. Around each repeated anchor, its block sends the surrounding bytes, equal surroundings once with
   their smallest document. An anchor of very many documents has too many different surroundings for
   one task; there the block finds the distinct strings itself and sends their 64-bit hashes, which
   spread over all buckets, so that a string in a third of all documents costs an entry per block.
4. A bucket splits its surroundings into shards of bounded size. Each shard gets a suffix array by
   Larsson-Sadakane refinement and common prefixes of its neighbours, which give its distinct strings
   and their first documents; shards are merged by binary search. Hashed strings only need the
   smallest of their first documents.
5. Each block marks the covered bytes of its documents.

Defined results: NULL texts are empty; rows that repeat a doc id are one document's copies and don't
remove each other; rows without a doc id keep their NULL and count as copies of one document after all
others (with the largest possible id); an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.arrow import rolling_words, text_slices
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
#: Strings of LENGTH bytes that can hold one anchor, and the bytes around an anchor that they cover.
PLACES = LENGTH - ANCHOR + 1
AROUND = LENGTH + PLACES - 1
OUTSIDE = 0xFF  # never occurs in UTF-8
LAST_ID = np.iinfo(np.int64).max
BLOCK_BYTES = 2_000_000
SHARD_ROWS = 30_000
SLICE = 20_000  # anchors whose surroundings are cut out at once


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(``block``, ``ids``, ``missing``, ``ends``, ``data``): runs of whole documents with their bytes compressed.

    ``missing`` has a byte per document: whether its id is NULL, in place of which ``ids`` has the last one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(row, len(offsets) - 1).cast(pa.int64())
                missing = ids.is_null().to_numpy(zero_copy_only=False)
                parts = [ids.fill_null(LAST_ID).to_numpy().tobytes(), missing.tobytes(), np.ascontiguousarray(offsets).tobytes(), _squeeze(data.tobytes())]
                name = int.from_bytes(hashlib.sha1(b"".join(parts)).digest()[:7], "little")
                yield pa.RecordBatch.from_arrays([pa.array([name]), *(pa.array([p], pa.binary()) for p in parts)], ["block", "ids", "missing", "ends", "data"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, "block long, ids binary, missing binary, ends binary, data binary")


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = pick(values[:-step], values[step:]), reach + step
    return values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of documents that end at ``ends[1:]``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = rolling_words(data)
    count = len(data) - ANCHOR + 1
    mixed = word[:count] * np.uint64(0x9E3779B97F4A7C15)
    for k, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        mixed = (mixed ^ mixed >> np.uint64(29)) + word[k:k + count] * np.uint64(factor)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed |= np.uint64(1)
    least = _slide(mixed, PLACES, np.minimum)
    # Strings that reach into the next document choose nothing.
    for end in ends[1:-1]:
        least[max(0, end - LENGTH + 1):end] = 0
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint64), least, np.zeros(PLACES - 1, np.uint64)])
    at = np.flatnonzero(_slide(padded, PLACES, np.maximum) == mixed)
    return at, mixed[at]


def _row_hash(around: np.ndarray, start: int, end: int) -> np.ndarray:
    """A number for the bytes from ``start`` to ``end`` of each row."""
    words, rows = rolling_words(np.ascontiguousarray(around).ravel()), np.arange(len(around)) * around.shape[1]
    key = np.zeros(len(around), np.uint64)
    for k in (*range(start, end - 8, 8), end - 8):
        key = ((key ^ key >> np.uint64(31)) + words[rows + k]) * np.uint64(0x9E3779B97F4A7C15)
    return key


def distinct_rows(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stand for equal surroundings, and which of them each row equals."""
    key = _row_hash(around, 0, AROUND)
    order = np.argsort(key, kind="stable")
    ranked, key = np.ascontiguousarray(around[order]).view("<u4"), key[order]
    new = np.ones(len(around), bool)
    new[1:] = (key[1:] != key[:-1]) | (ranked[1:] != ranked[:-1]).any(axis=1)
    which = np.empty(len(around), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def may_share_strings(around: np.ndarray) -> np.ndarray:
    """False for distinct surroundings that share no string with another one.

    A string holds half of what is beside its anchor on one side at least, so a shared string repeats the
    anchor together with that many bytes to its left or to its right.
    """
    first, half = PLACES - 1, (PLACES - 1) // 2
    keep = np.zeros(len(around), bool)
    for start in (first - half, first):
        key = _row_hash(around, start, start + half + ANCHOR)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        keep[order[1:][same]] = keep[order[:-1][same]] = True
    return keep


def inside_places(around: np.ndarray) -> np.ndarray:
    """Per (row, place), whether the string that starts there lies inside its document."""
    return ~_slide((around == OUTSIDE).T, LENGTH, np.logical_or)[:PLACES].T if len(around) else np.zeros((0, PLACES), bool)


class Block:
    """One stored block: its documents, anchors and, once known, its repeated anchors."""

    def __init__(self, ids: bytes, ends: bytes, data: bytes, buckets: int):
        self.ids, self.ends = np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64)
        self.data = np.frombuffer(_expand(data), np.uint8)
        self.at, self.hash = anchors(self.data, self.ends)
        self.bucket = (self.hash >> np.uint64(40)) % np.uint64(buckets)

    def by_bucket(self, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each bucket with the places of its entries in ``bucket``, in order."""
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        return ((int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part))

    def surroundings(self, marks: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Around the repeated anchors that ``marks`` names: positions and owners of all, then the distinct
        surroundings as (which one each anchor has, their first documents, their bytes, whether their anchor is hot)."""
        flags = {m["bucket"]: [np.unpackbits(np.frombuffer(m[k], np.uint8)).astype(bool) for k in ("marks", "hot")] for m in marks}
        keep, hot = np.zeros(len(self.at), bool), np.zeros(len(self.at), bool)
        for bucket, part in self.by_bucket(self.bucket):
            if bucket in flags:
                keep[part], hot[part] = (f[:len(part)] for f in flags[bucket])
        at = self.at[keep]
        doc = np.searchsorted(self.ends, at, side="right") - 1
        # A run of one character has an anchor at every byte, nearly all with equal surroundings: only distinct ones are kept.
        texts, firsts, known = [np.zeros((0, AROUND), np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a in range(0, len(at), SLICE):
            part = slice(a, a + SLICE)
            place = at[part, None] + np.arange(-(PLACES - 1), AROUND - PLACES + 1)[None, :]
            inside = (place >= self.ends[doc[part]][:, None]) & (place < self.ends[doc[part] + 1][:, None])
            around = np.where(inside, self.data[np.clip(place, 0, len(self.data) - 1)], OUTSIDE).astype(np.uint8)
            rows, of = distinct_rows(around)
            known.append(of + sum(map(len, firsts)))
            texts.append(around[rows])
            firsts.append(rows + a)
        bytes_, which = np.concatenate(texts), np.concatenate(known)
        rows, of = distinct_rows(bytes_)
        bytes_, first, which = bytes_[rows], np.concatenate(firsts)[rows], of[which]
        owner = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(owner, which, self.ids[doc])
        return at, self.ids[doc], which, owner, bytes_, hot[keep][first]


def refine_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes, by Larsson-Sadakane refinement."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = rolling_words(padded)[:len(text)].byteswap()
    order = np.argsort(key)
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    reach = 8
    while True:
        starts = np.flatnonzero(new)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.repeat(starts, np.diff(np.append(starts, len(text))))
        if reach >= depth:
            return order
        # Only suffixes that still share their rank are sorted again, by the rank of what follows.
        open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(open_):
            return order
        members = order[open_]
        follow = np.where(members + reach < len(text), rank[np.minimum(members + reach, len(text) - 1)] + 1, 0)
        pair = rank[members] * (len(text) + 1) + follow
        sorted_ = np.argsort(pair)
        order[open_], pair = members[sorted_], pair[sorted_]
        new[open_] = np.concatenate([[True], pair[1:] != pair[:-1]])
        reach *= 2


def first_owners(around: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One shard's distinct strings in order, their first documents, and which string starts at each
    (row, place) of ``around``, or -1 where it would leave the document."""
    text, size = np.ascontiguousarray(around).ravel(), AROUND
    inside = inside_places(around)
    order = refine_suffixes(text, LENGTH)
    row, place = order // size, order % size
    good = (place < PLACES) & inside[row, np.minimum(place, PLACES - 1)]
    order, row, place = order[good], row[good], place[good]
    which = np.full((len(around), PLACES), -1)
    if not len(order):
        return np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64), which
    # Neighbours with a common prefix of LENGTH bytes are the same string.
    words = rolling_words(text)
    same = np.ones(len(order) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same &= words[order[1:] + k] == words[order[:-1] + k]
    starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
    which[row, place] = np.cumsum(np.concatenate([[0], ~same]))
    strings = np.ndarray((len(text) - LENGTH + 1,), f"S{LENGTH}", text.data, strides=(1,))[order[starts]]
    return strings, np.minimum.reduceat(owner[row], starts), which


def _earliest(around: np.ndarray, owner: np.ndarray, shard_rows: int) -> np.ndarray:
    """Per (row, place), the first document of the string that starts there, by suffix arrays of shards."""
    never = np.iinfo(np.int64).max
    shards = [(a, *first_owners(around[a:a + shard_rows], owner[a:a + shard_rows])) for a in range(0, len(around), shard_rows)]
    earliest = np.full((len(around), PLACES), never)
    for a, strings, firsts, which in shards:
        firsts = firsts.copy()
        for b, others, theirs, _ in shards:
            if a != b and len(others) and len(strings):
                found = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                firsts = np.where(others[found] == strings, np.minimum(firsts, theirs[found]), firsts)
        earliest[a:a + len(which)] = np.append(firsts, never)[which]
    return earliest


def hashed_strings(around: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct strings of each shard, their first documents, and which string starts at each
    (row, place), or -1 where it would leave the document."""
    hashes, firsts, places, count = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, PLACES), np.int64)], 0
    for a in range(0, len(around), SHARD_ROWS):
        strings, first, which = first_owners(around[a:a + SHARD_ROWS], owner[a:a + SHARD_ROWS])
        key = _row_hash(np.frombuffer(strings.tobytes(), np.uint8).reshape(-1, LENGTH), 0, LENGTH)
        hashes.append((key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93))
        firsts.append(first)
        places.append(np.where(which < 0, -1, which + count))
        count += len(first)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(places)


def covered_places(around: np.ndarray, owner: np.ndarray, shard_rows: int = SHARD_ROWS) -> np.ndarray:
    """Per surrounding, a bit for each place whose string also starts in a document before ``owner``.

    Equal surroundings are judged once, and only those that may share a string with a different one are sorted.
    """
    rows, which = distinct_rows(around)
    texts, first = around[rows], np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(first, which, owner)
    shared = np.flatnonzero(may_share_strings(texts))
    earliest = np.repeat(first[:, None], PLACES, axis=1)
    earliest[shared] = _earliest(texts[shared], first[shared], shard_rows)
    inside = inside_places(texts)
    bits = np.zeros(len(around), np.uint32)
    for k in range(PLACES):
        bits |= (inside[which, k] & (earliest[which, k] < owner)).astype(np.uint32) << np.uint32(k)
    return bits


def _each_block(blocks: DataFrame, buckets: int, work, schema: str) -> DataFrame:
    """Run ``work(block name, block, the row's other columns)``, which yields output rows, on every block."""
    names, kinds = zip(*(f.split() for f in schema.split(", ")), strict=True)
    types = [{"long": pa.int64(), "binary": pa.binary()}[k] for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                rows = list(work(row["block"], Block(row["ids"], row["ends"], row["data"], buckets), row))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list(names))

    return blocks.mapInArrow(run, schema)


def _send_anchors(name: int, block: Block, _: dict):
    for bucket, part in block.by_bucket(block.bucket):
        yield bucket, name, block.hash[part].astype(np.uint32).tobytes()


def _repeated_anchors(hot_rows: int):
    """Marks the anchors that occur more than once, and those that occur more than ``hot_rows`` times."""

    def work(group: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_py(), np.uint32) for h in group["anchors"]]
        _, which, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        marks, hot = (np.split(n[which] > least, np.cumsum([len(h) for h in hashes])[:-1]) for least in (1, hot_rows))
        some = [i for i, m in enumerate(marks) if m.any()]
        return pa.table({"block": group["block"].take(pa.array(some, pa.int64())), "bucket": group["bucket"].take(pa.array(some, pa.int64())),
                         **{name: pa.array([np.packbits(m[i]).tobytes() for i in some], pa.binary()) for name, m in (("marks", marks), ("hot", hot))}})
    return work


def _spread(around: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each surrounding, by its anchor."""
    word = rolling_words(np.ascontiguousarray(around).ravel())[PLACES - 1::AROUND] if len(around) else np.zeros(0, np.uint64)
    return (word * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(buckets)


def _spread_strings(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hashed string: a negative number, to tell them from surroundings."""
    return -1 - ((hashes >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64)


def _send_surroundings(buckets: int):
    def work(name: int, block: Block, row: dict):
        *_, owner, around, hot = block.surroundings(row["marks"] or [])
        hashes, firsts, _ = hashed_strings(around[hot], owner[hot])
        for bucket, part in block.by_bucket(_spread_strings(hashes, buckets)):
            yield bucket, name, firsts[part].tobytes(), _squeeze(hashes[part].tobytes())
        owner, around = owner[~hot], around[~hot]
        for bucket, part in block.by_bucket(_spread(around, buckets)):
            yield bucket, name, owner[part].tobytes(), _squeeze(around[part].tobytes())
    return work


def _judge_surroundings(group: pa.Table) -> pa.Table:
    """The covered places of surroundings, or the first documents of hashed strings."""
    owners = [np.frombuffer(o.as_py(), np.int64) for o in group["owners"]]
    if group["bucket"][0].as_py() < 0:
        hashes = np.concatenate([np.frombuffer(_expand(a.as_py()), np.uint64) for a in group["around"]])
        distinct, which = np.unique(hashes, return_inverse=True)
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, which, np.concatenate(owners))
        firsts = np.split(first[which], np.cumsum([len(o) for o in owners])[:-1])
        return pa.table({"block": group["block"], "bucket": group["bucket"], "bits": pa.array([f.tobytes() for f in firsts], pa.binary())})
    around = np.concatenate([np.frombuffer(_expand(a.as_py()), np.uint8).reshape(-1, AROUND) for a in group["around"]])
    bits = np.split(covered_places(around, np.concatenate(owners)), np.cumsum([len(o) for o in owners])[:-1])
    return pa.table({"block": group["block"], "bucket": group["bucket"], "bits": pa.array([b.tobytes() for b in bits], pa.binary())})


def _clean_documents(buckets: int):
    def work(name: int, block: Block, row: dict):
        at, doc, which, owner, around, hot = block.surroundings(row["marks"] or [])
        bits = np.zeros(len(owner), np.uint32)
        sent = {b["bucket"]: b["bits"] for b in row["judged"] or []}
        cold = np.flatnonzero(~hot)
        for bucket, part in block.by_bucket(_spread(around[cold], buckets)):
            bits[cold[part]] = np.frombuffer(sent[bucket], np.uint32)
        hashes, firsts, string = hashed_strings(around[hot], owner[hot])
        for bucket, part in block.by_bucket(_spread_strings(hashes, buckets)):
            firsts[part] = np.frombuffer(sent[bucket], np.int64)
        earlier = np.append(firsts, np.iinfo(np.int64).max)[string] < owner[hot][:, None]
        bits[hot] = (earlier << np.arange(PLACES)).sum(axis=1).astype(np.uint32)
        # A later document with equal surroundings repeats every string in them that lies inside the document.
        every = (inside_places(around) << np.arange(PLACES)).sum(axis=1).astype(np.uint32)
        mine = np.where(doc > owner[which], every[which], bits[which]) if len(at) else bits
        change = np.zeros(len(block.data) + 1, np.int64)
        for k in range(PLACES):
            start = at[(mine >> np.uint32(k) & np.uint32(1)).astype(bool)] - (PLACES - 1) + k
            np.add.at(change, start, 1)
            np.add.at(change, start + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        missing = np.frombuffer(row["missing"], bool)
        for i, doc_id in enumerate(block.ids.tolist()):
            a, b = int(block.ends[i]), int(block.ends[i + 1])
            lost, kept = gone[a:b], block.data[a:b][~gone[a:b]].tobytes()
            spans = int(np.count_nonzero(np.diff(lost.astype(np.int8), prepend=0) == 1))
            yield None if missing[i] else doc_id, b - a, int(lost.sum()), spans, kept
    return work


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = 1_500_000, hot_rows: int = SHARD_ROWS) -> DataFrame:
    """(``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) per row; ``kept`` are the bytes that stay.

    No task gets the surroundings of an anchor that occurs more than ``hot_rows`` times.
    """
    spark = docs.sparkSession
    blocks = materialize(spark, pack_blocks(docs, key, text), "text_blocks")
    size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = 12 + size // bucket_bytes
    sent = _each_block(blocks, buckets, _send_anchors, "bucket long, block long, anchors binary")
    repeated = sent.groupBy("bucket").applyInArrow(_repeated_anchors(hot_rows), "block long, bucket long, marks binary, hot binary")
    marks = materialize(spark, repeated.groupBy("block").agg(F.collect_list(F.struct("bucket", "marks", "hot")).alias("marks")), "repeated_anchors")
    marked = blocks.join(marks, "block", "left")
    around = _each_block(marked, buckets, _send_surroundings(buckets), "bucket long, block long, owners binary, around binary")
    judged = around.groupBy("bucket").applyInArrow(_judge_surroundings, "block long, bucket long, bits binary")
    verdicts = materialize(spark, judged.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("judged")), "covered_places")
    return _each_block(marked.join(verdicts, "block", "left"), buckets, _clean_documents(buckets),
                       f"{key} long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
