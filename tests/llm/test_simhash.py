"""SimHash groups against all pairs of fingerprints compared one by one."""

import random
import re
from collections import Counter

import numpy as np
import xxhash
from waypoint.llm.simhash import near_duplicates, near_links, simhash, within_radius


def _plain(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64(s.encode(), 42).intdigest() >> b & 1)
    return sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles))


def _groups(prints, radius):
    label = {i: i for i in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in prints}


def test_fingerprint_follows_its_definition():
    for text in ("", " \t\n", "One", "a b c", "Éa B c D e F", "x " * 5000, "A b\x0bc d e f g a b c d"):
        assert simhash(text.encode(), 4) == _plain(text)


def test_bit_slices_find_every_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 5, np.uint64)
    prints = np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) ^
                             (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for b in base])
    for radius in (0, 1, 3, 4, 7):
        found = set(zip(*(x.tolist() for x in within_radius(prints[:70], prints, radius)), strict=True))
        assert found == {(i, j) for i in range(70) for j in range(len(prints))
                         if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_groups_match_all_pairs_also_with_small_tiles(spark):
    from waypoint.operators.components import connected_components

    rng = random.Random(2)
    prints = {}
    for i in range(600):
        far = rng.getrandbits(64) if i % 3 == 0 else prints[rng.randrange(i)] ^ (1 << rng.randrange(64))
        prints[i] = far ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    unique = {v: k for k, v in reversed(prints.items())}
    rows = [(int(np.uint64(v).astype(np.int64)), k) for v, k in unique.items()]
    df = spark.createDataFrame(rows, "fingerprint long, id long")
    want = _groups({k: v for v, k in unique.items()}, 4)
    for tile_rows in (4096, 7):
        links = near_links(df, 4, tile_rows)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert {i: got.get(i, i) for i in want} == want


def test_documents_with_copies_nulls_and_clashing_columns(spark, make_docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    long = [rng.choice(words) for _ in range(3000)]
    near = long[:1500] + ["changed"] + long[1501:]
    texts = [None, " ".join(long), "", " ".join(near), " ".join(long).upper(), "other words here now", "\n\t"]
    docs = make_docs(texts, component_id=["x"] * 7, fingerprint=["y"] * 7, key=["z"] * 7)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: _plain(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == _groups(prints, 4)
    assert got[0].component_id == got[2].component_id == got[6].component_id == 0
    assert near_duplicates(docs.limit(0)).count() == 0
    twice = near_duplicates(docs.unionByName(docs))
    assert twice.count() == 14
