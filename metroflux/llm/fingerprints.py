"""Document fingerprints from prefix polynomial hashes, and what an edited ending does to them.

The prefix array of a text holds, for every length, the polynomial hash of its first code points. The difference
of two entries is the hash of the span between them, so equal spans at one place in two texts show as equal
differences. A fingerprint keeps up to 32 evenly spaced entries, the length and a second hash of the whole text.
Two fingerprints alone then tell how much the texts share: from each place a binary search finds the longest
common extension, and the search goes on behind the first span that differs.

Each document is edited with the start of the next one. Rows are dealt to ranges of ids, and the first row of a
range is also sent to the end of the range before it, so whole texts move once.

Defined results: a NULL text counts as empty; two empty texts are alike (1), an empty and another one are not
(0). Rows without an id come first; rows with the same id follow each other in the order of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.arrow import text_slices
from metroflux.sources.tables import read_table

PRIME = 2**31 - 1
#: Bases of the two hashes; both are high powers of 7, which generates all remainders of the prime.
BASES = (pow(7, 1_234_567, PRIME), pow(7, 7_654_321, PRIME))
MARKS = 32


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo the prime, by doubling."""
    table = np.ones(1, np.int64)
    while len(table) < count:
        table = np.concatenate([table, table * pow(base, len(table), PRIME) % PRIME])
    return table[:count]


class PrefixHashes:
    """Entries of the prefix arrays of many texts, made block by block so that long texts need little memory."""

    def __init__(self, block: int = 1 << 20):
        self.block = block
        self.tables = [powers(base, block) for base in BASES]

    def sums(self, codes: np.ndarray, at: np.ndarray, which: int) -> np.ndarray:
        """The prefix array of all ``codes`` as one text, at the rising places ``at``."""
        found, total = np.zeros(len(at), np.int64), 0
        for start in range(0, len(codes), self.block):
            part = codes[start:start + self.block]
            terms = (part + 1) * self.tables[which][:len(part)] % PRIME
            if start:
                terms = terms * pow(BASES[which], start, PRIME) % PRIME
            array = np.concatenate([[total], terms]).cumsum()
            low, high = np.searchsorted(at, [start, start + len(part)], side="left")
            high = len(at) if start + len(part) == len(codes) else high
            found[low:high] = array[at[low:high] - start] % PRIME
            total = int(array[-1]) % PRIME
        return found

    def spans(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        """Hashes of spans, wherever they stand in ``codes``."""
        places, back = np.unique(np.concatenate([starts, ends]), return_inverse=True)
        at = self.sums(codes, places, which)[back]
        first, where = np.unique(starts, return_inverse=True)
        shift = np.array([pow(BASES[which], -s, PRIME) for s in first.tolist()], np.int64)[where]
        return (at[len(starts):] - at[:len(starts)]) % PRIME * shift % PRIME

    def fingerprints(self, texts: Sequence[str]) -> list[str]:
        """Each text's fingerprint: its length, the hash entries at every 2^k code points, and both hashes of the whole."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array(list(map(len, texts)), np.int64)
        starts = sizes.cumsum() - sizes
        counts = np.array([n // spacing(n) for n in sizes.tolist()], np.int64)
        number = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts) + 1
        ends = np.repeat(starts, counts) + number * np.repeat([spacing(n) for n in sizes.tolist()], counts)
        marks = self.spans(codes, np.repeat(starts, counts), ends, 0).astype(">u4").tobytes().hex()
        whole = [self.spans(codes, starts, starts + sizes, k).tolist() for k in (0, 1)]
        cuts = (counts.cumsum() * 8).tolist()
        return [f"{n:x}.{marks[i:k]}.{a:08x}{b:08x}" for n, i, k, a, b in zip(sizes.tolist(), [0, *cuts], cuts, *whole, strict=False)]


def spacing(size: int) -> int:
    """Code points between kept entries: the least power of two that leaves at most ``MARKS`` of them."""
    return 1 << max(0, (max(1, size) - 1) // MARKS).bit_length()


def likeness(one: str, other: str) -> float:
    """Share of the longer text that stands at the same place in the other, from two fingerprints: 0 to 1."""
    if one == other:
        return 1.0
    (n, a, whole_a), (m, b, whole_b) = one.split("."), other.split(".")
    n, m = int(n, 16), int(m, 16)
    step = spacing(max(n, m))
    differences = [0]
    for k in range(1, min(n, m) // step + 1):
        i, j = (k * step // spacing(size) * 8 for size in (n, m))
        differences.append((int(a[i - 8:i], 16) - int(b[j - 8:j], 16)) % PRIME)
    places = [k * step for k in range(len(differences))]
    if n == m and places[-1] < n:
        places.append(n)
        differences.append((int(whole_a[:8], 16) - int(whole_b[:8], 16)) % PRIME)
    shared = at = 0
    while at < len(places) - 1:
        low, high = at, len(places) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if differences[middle] == differences[at] else (low, middle - 1)
        shared += places[low] - places[at]
        at = low + 1
    return min(shared, max(n, m) - 1) / max(n, m)


def with_next(docs: DataFrame, key: str, text: str, rows_per_range: int) -> DataFrame:
    """(``part``, ``closing``, key, text) in the order of ids per part; a ``closing`` row starts the part after this one."""
    place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), place.alias("place"))
    parts = max(1, -(-rows.count() // rows_per_range))
    firsts = sorted(set(rows.approxQuantile("place", [k / parts for k in range(parts)], 1 / (4 * parts)))) or [0.0]
    rows = rows.withColumn("part", F.lit(0.0))
    if len(firsts) > 1:
        rows = Bucketizer(splits=[float("-inf"), *firsts[1:], float("inf")], inputCol="place", outputCol="part").transform(rows.drop("part"))
    part = F.col("part").cast("int")
    opens = F.array(*map(F.lit, firsts))[part] == F.col("place")
    own, before = F.struct(part.alias("part"), F.lit(False).alias("closing")), F.struct(F.pmod(part - 1, F.lit(len(firsts))).alias("part"), F.lit(True).alias("closing"))
    sent = rows.select("key", "text", F.inline(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    return sent.select("part", "closing", "key", "text").repartitionById(len(firsts), "part").sortWithinPartitions("part", "closing", "key", "text")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 10_000) -> DataFrame:
    """Per row: key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.

    The edited text has its last quarter replaced by as much of the next row's text, in the order of ids; the first
    row follows the last. ``near_edited`` and ``near_next`` compare fingerprints with the edited and the next text's.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = PrefixHashes(), None
        for batch in batches:
            parts, closing, keys = (batch.column(k).to_pylist() for k in range(3))
            for row, data, offsets in text_slices(batch.column(3), 1_000_000):
                pairs = []
                for k, (i, j) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), row):
                    here = bytes(data[i:j]).decode()
                    if held and held[0] == parts[k]:
                        pairs.append((held[1], held[2], here))
                    held = None if closing[k] else (parts[k], keys[k], here)
                if pairs:
                    yield compared(hashes, pairs)

    def compared(hashes: PrefixHashes, pairs: list[tuple]) -> pa.RecordBatch:
        ids, texts, following = zip(*pairs, strict=True)
        edited = [t[:len(t) - len(t) // 4] + f[:len(t) // 4] for t, f in zip(texts, following, strict=True)]
        different = list(dict.fromkeys([*texts, *edited, *following]))
        made = dict(zip(different, hashes.fingerprints(different), strict=True))
        own, changed, after = (list(map(made.__getitem__, t)) for t in (texts, edited, following))
        columns = [list(map(len, texts)), [hashlib.sha256(t.encode()).hexdigest() for t in edited], own, changed,
                   list(map(likeness, own, changed)), list(map(likeness, own, after))]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(ids, key_type), *map(pa.array, columns, types)], ["key", *names])

    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    key_type = docs.select(key).limit(0).toArrow().schema.field(0).type
    out = with_next(docs, key, text, rows_per_range).mapInArrow(
        run, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return out.withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
