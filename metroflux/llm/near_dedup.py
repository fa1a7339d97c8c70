"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints within three bits meet in the middle: with one of three bit blocks left out, at
most two bits differ, so turning at most one bit of each gives the same variant. Every distinct
fingerprint emits its variants, Spark shuffles on them, and fingerprints that share a variant are
verified by their full distance. Copies are folded into one fingerprint first, and inside a variant's
group only a spanning tree of its links is kept, so neither copies nor large groups multiply rows.

Defined results: a text without words (NULL or empty too) has fingerprint zero and links like any other;
repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.components import connected_components
from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

#: The bit blocks, as (first bit, bits).
BLOCKS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: majority of the XXH64 bits of its word shingles, repeats included."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, ``fp``): the fingerprint of every row as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["key", "fp"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, fp long")


def _flips() -> list[tuple[np.uint64, np.ndarray]]:
    """For each block left out: the mask of the other bits, and what turns at most one of them."""
    out = []
    for first, bits in BLOCKS:
        rest = [b for b in range(64) if not first <= b < first + bits]
        out.append((np.uint64(sum(1 << b for b in rest)), np.array([0, *(1 << b for b in rest)], dtype=np.uint64)))
    return out


def variants(fps: DataFrame) -> DataFrame:
    """(``variant``, ``fp``) rows for a table of distinct fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                fp = batch.column(0).slice(start, 2000).to_numpy(zero_copy_only=False).view(np.uint64)
                for mask, flips in _flips():
                    keys = (fp & mask)[:, None] ^ flips[None, :]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(fp, len(flips)).view(np.int64))], ["variant", "fp"])

    return fps.mapInArrow(run, "variant long, fp long")


def spanning_links(group: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the group's fingerprints exactly as all links within ``max_bits`` would."""
    links, left = [], group
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= max_bits
            links += [(int(node), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def _links_of_sorted(variant: np.ndarray, fp: np.ndarray) -> np.ndarray:
    """Links within runs of equal variants, as rows of two fingerprints."""
    starts = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(variant)]]))
    two = starts[sizes == 2]
    close = np.bitwise_count(fp[two] ^ fp[two + 1]) <= MAX_BITS
    found = [np.stack([fp[two][close], fp[two + 1][close]], axis=1)]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        found.append(np.array(spanning_links(np.unique(fp[start:start + size])), dtype=np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def linked_fingerprints(fps: DataFrame) -> DataFrame:
    """(``u``, ``v``) links that connect exactly the fingerprints within ``MAX_BITS`` of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variant = fp = np.zeros(0, np.uint64)
        for batch in batches:
            v, f = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
            variant, fp = np.concatenate([variant, v]), np.concatenate([fp, f])
            whole = int(np.flatnonzero(variant != variant[-1])[-1]) + 1 if len(variant) and variant[0] != variant[-1] else 0
            if whole:
                yield link_batch(_links_of_sorted(variant[:whole], fp[:whole]))
                variant, fp = variant[whole:], fp[whole:]
        if len(variant):
            yield link_batch(_links_of_sorted(variant, fp))

    def link_batch(links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(links[:, k]).view(np.int64)) for k in (0, 1)], ["u", "v"])

    return variants(fps).repartition("variant").sortWithinPartitions("variant").mapInArrow(run, "u long, v long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` and ``component_id``, the smallest key reachable by links."""
    spark = docs.sparkSession
    marked = materialize(spark, fingerprints(docs, key, text, shingle), "fingerprints")
    classes = materialize(spark, marked.groupBy("fp").agg(F.min("key").alias("first_key")), "fingerprint_classes")
    roots = connected_components(linked_fingerprints(classes.select("fp")))
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    groups = materialize(spark, rooted.join(firsts, "root").select("fp", "component_id"), "fingerprint_groups")
    return marked.join(groups, "fp").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, one row each. Rows without an id all stay."""
    groups = near_duplicate_groups(docs.filter(F.col("doc_id").isNotNull()))
    firsts = materialize(spark, groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct(), "first_documents")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.filter(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
