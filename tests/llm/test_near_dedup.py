"""Fingerprints, links and groups against brute force over all pairs."""

import random

import numpy as np
import xxhash

from metroflux.llm import near_dedup
from metroflux.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(values, linked):
    """Smallest index reachable for each of the values."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def flip(x, rng, n):
    for b in rng.sample(range(64), n):
        x ^= 1 << b
    return x


def test_links_connect_what_all_pairs_within_three_bits_connect(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for x in values[:40]:
        values += [flip(x, rng, rng.randint(1, 5)) for _ in range(rng.randint(1, 6))]
    values += [values[0] ^ 7, values[1] ^ 7 << 30, values[2] ^ 7 << 61, values[3] ^ 3 << 42]
    values = sorted(set(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = near_dedup.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = brute_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    groups = {}
    for v, r in zip(signed, want, strict=True):
        groups.setdefault(r, set()).add(found.get(v, v))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_documents(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice(["ant", "bee", "cat", "dog", "Éel", "fox"]) + str(rng.randint(0, 40)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "one two", *base, *[b + " tail" for b in base], base[0].upper(), base[1]]
    rows = [(100 - i, t, "clash", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_dedup.near_duplicate_groups(df).collect()}
    ids, prints = [r[0] for r in rows][::-1], [slow_fingerprint(r[1]) for r in rows][::-1]
    root = brute_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert got == {i: (f"{p:016x}", ids[r]) for i, p, r in zip(ids, prints, root, strict=True)}
    kept = near_dedup.keep_first_of_groups(spark, df.union(df.limit(3)))
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in got.values()})
    assert near_dedup.near_duplicate_groups(df.limit(0)).count() == 0


def test_chain_has_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (500, 501), (501, 500)], "x long, y long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}
