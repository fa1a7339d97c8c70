"""Benchmark items that leaked into documents, found by the q-gram lemma.

An item of m characters that stands in a text with at most k edits leaves m - q + 1 - kq of its
character q-grams intact, all within k diagonals of each other. Shared q-grams are counted in
overlapping diagonal bands; bands that reach the bound are verified by banded alignment. Case of ASCII
letters and the kind of white space don't count. Short items take shorter q-grams, so that the bound is at
least one for every item. Items go to the tasks in blocks of bounded size, one pass over the documents per
block.

Defined results: NULL or empty texts match nothing, nor do items shorter than ``min_chars``, which are
everyday words and no sign of a leak; repeated rows and repeated items are each reported; empty tables give
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.arrow import rolling_words, text_slices
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

Q = 8
LEAK = "item_id long, start long, end long, edits int"


def characters(data: bytes) -> np.ndarray:
    """Code points with ASCII letters in lower case and white space as spaces."""
    points = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32).copy()
    points[(points >= 65) & (points <= 90)] += 32
    points[(points >= 9) & (points <= 13)] = 32
    return points


def grams(points: np.ndarray, q: int) -> np.ndarray:
    """A number per q-gram, q being at most 8; equal q-grams have equal numbers."""
    data = (points ^ (points >> 8) * 31 ^ (points >> 16) * 57).astype(np.uint8)
    words = rolling_words(np.concatenate([data, np.zeros(Q - q, np.uint8)]), Q)
    return words & np.uint64(256 ** q - 1)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``text``, within diagonals low to high, and where it ends.

    Stops early, with more than ``most`` edits, once no stretch can be within ``most``.
    """
    diagonals = np.arange(low, high + 1)
    steps, far = np.arange(len(diagonals)), len(item) + len(text)
    row = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    for i, c in enumerate(item):
        at = i + diagonals
        inside = (at >= 0) & (at < len(text))
        change = row + np.where(inside, text[np.clip(at, 0, len(text) - 1)] != c, far)
        drop = np.append(row[1:], far) + 1
        row = np.minimum(change, drop)
        row = np.minimum.accumulate(row - steps) + steps
        row[(at + 1 < 0) | (at + 1 > len(text))] = far
        if i % 8 == 7 and row.min() > most:
            break
    best = int(np.argmin(row))
    return int(row[best]), len(item) + int(diagonals[best])


def whole_copy(item: np.ndarray, text: np.ndarray) -> int:
    """Where ``item`` stands in ``text`` without edits, or -1."""
    raw, wanted, at = text.tobytes(), item.tobytes(), -1
    while (at := raw.find(wanted, at + 1)) % 4 and at > 0:
        pass
    return at // 4 if at >= 0 else -1


def leak_finders(items: list[tuple[int, str]], max_edit_share: float, min_chars: int) -> list[LeakFinder]:
    """Finders for all ``items``, given as (id, text), each for those that take the same q-grams."""
    groups: dict[tuple[int, int], list[tuple[int, np.ndarray, int]]] = {}
    for name, text in items:
        points = characters((text or "").encode("utf-8", "replace"))
        if len(points) >= max(1, min_chars):
            edits = int(max_edit_share * len(points))
            # Short items are kept apart by their edits, so that their bands stay narrower than they are.
            kind = (min(Q, len(points) // (edits + 1)), edits if len(points) < 5 * Q else -1)
            groups.setdefault(kind, []).append((name, points, edits))
    return [LeakFinder(q, group) for (q, _), group in sorted(groups.items(), key=lambda g: g[0])]


class LeakFinder:
    """Finds items, given as (id, characters, most edits), in documents by the q-grams they share."""

    def __init__(self, q: int, items: list[tuple[int, np.ndarray, int]]):
        self.q, self.items = q, [(name, points) for name, points, _ in items]
        self.edits = np.array([edits for *_, edits in items], dtype=np.int64)
        sizes = np.array([len(p) for _, p in self.items], dtype=np.int64)
        self.least = np.maximum(1, sizes - q + 1 - q * self.edits)
        self.width = int(self.edits.max(initial=0)) + 1
        keys = [grams(p, q) for _, p in self.items]
        key = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(key, kind="stable")
        self.key = key[order]
        self.owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[order] if keys else order
        self.place = np.concatenate([*(np.arange(len(k)) for k in keys), np.zeros(0, np.int64)])[order].astype(np.int64)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self._slot(self.key)] = True

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)

    def candidates(self, points: np.ndarray) -> set[tuple[int, int]]:
        """(item, first diagonal of its band) where enough q-grams are shared."""
        text = grams(points, self.q)
        at = np.flatnonzero(self.known[self._slot(text)])
        first, last = (np.searchsorted(self.key, text[at], side=s) for s in ("left", "right"))
        counts = last - first
        at, which = np.repeat(at, counts), np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, band = self.owner[which], (at - self.place[which]) // self.width
        span = len(points) // self.width + 4
        base = 1 + max(0, int(-band.min(initial=0)))
        code = item * (span + base) + band + base
        found, n = np.unique(np.concatenate([code, code - 1]), return_counts=True)
        keep = found[n >= self.least[found // (span + base)]] if len(found) else found
        if len(keep):
            # The bound counts places in the item, so a q-gram that the text repeats counts once.
            code, place = np.concatenate([code, code - 1]), np.tile(self.place[which], 2)
            near = np.isin(code, keep)
            pairs = np.unique(np.stack([code[near], place[near]]), axis=1)[0]
            found, n = np.unique(pairs, return_counts=True)
            keep = found[n >= self.least[found // (span + base)]]
        return {(int(c // (span + base)), int(c % (span + base) - base) * self.width) for c in keep}

    def find(self, points: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every leak in the characters ``points``."""
        seen = set()
        for k, diagonal in sorted(self.candidates(points)):
            name, item = self.items[k]
            most = int(self.edits[k])
            begin = max(0, diagonal - most)
            region = points[begin:max(0, diagonal + 2 * self.width + len(item) + most)]
            if not len(region):
                continue
            start, edits = whole_copy(item, region), 0
            end = start + len(item)
            if start < 0:
                edits, end = align(item, region, diagonal - most - begin, diagonal + 2 * self.width + most - begin, most)
                start = end - align(item[::-1], region[:end][::-1], -most, most, most)[1] if edits <= most else 0
            if edits <= most:
                leak = (name, begin + start, begin + end, edits)
                if leak not in seen:
                    seen.add(leak)
                    yield leak


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.1, block_chars: int = 4_000_000,
               key: str = "doc_id", text: str = "text", min_chars: int = Q) -> DataFrame:
    """(``key``, ``item_id``, ``start``, ``end``, ``edits``) for every benchmark item found in a document.

    ``start`` and ``end`` count characters; an item may differ by ``max_edit_share`` of its length.
    Items of fewer than ``min_chars`` characters are not looked for.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finders = leak_finders(shared.value, max_edit_share, min_chars)
            for batch in batches:
                found: list[tuple] = []
                for row, data, offsets in text_slices(batch.column(1), 2_000_000):
                    points = characters(data.tobytes())
                    starts = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
                    if len(points) != starts[-1]:
                        points, starts = None, starts
                    for k in range(len(offsets) - 1):
                        own = points[starts[k]:starts[k + 1]] if points is not None else characters(data[offsets[k]:offsets[k + 1]].tobytes())
                        found += [(row + k, *leak) for finder in finders for leak in finder.find(own)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], [pa.int64()] * 3 + [pa.int32()], strict=True))],
                                                 ["key", "item_id", "start", "end", "edits"])

        return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, {LEAK}")

    # One block at a time is on the driver.
    parts = ([tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()] for b in range(blocks))
    return reduce(DataFrame.union, map(search, parts)).withColumnRenamed("key", key)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item stands."""
    # The text's hash tells documents without an id apart; within a struct, NULL ids are equal.
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    leaks = find_leaks(docs.select(row.alias("row"), "text"), benchmark, key="row")
    leaking = materialize(spark, leaks.select("row").distinct(), "leaking_documents")
    return docs.join(leaking, row == leaking["row"], "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
