"""Groups of similar texts against all pairs of n-gram sets compared one by one."""

import random
import re

import numpy as np
from waypoint.llm.jaccard import Bands, shingles, similar_groups


def _set(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1)))


def _groups(rows, percent):
    sets = [_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (one, _), x in zip(rows, label, strict=True):
        least[x] = min(least.get(x, one), one)
    return sorted((one, len(s), least[x]) for (one, _), s, x in zip(rows, sets, label, strict=True))


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] if rng.random() < 0.8 else []
    return words


def test_similar_sets_share_a_part():
    rng = random.Random(3)
    for percent in (90, 75):
        bands = Bands(percent)
        for _ in range(3000):
            size = int(1.5 ** rng.uniform(0, 17))
            base = rng.sample(range(2**62), size + size // 2)
            a = set(base[:size])
            kept = rng.randint(max(1, size * percent // 100), size)
            b = set(base[:kept]) | set(base[size:size + rng.randint(0, size // 8)])
            if 100 * len(a & b) >= percent * len(a | b):
                keys = [set(bands.keys(np.array(sorted(s), np.uint64)).tolist()) for s in (a, b)]
                assert keys[0] & keys[1], (size, len(b))


def test_ngrams_follow_their_definition():
    for text in ("", " \t\n", "One", "one two", "ONE two", "a b c a b c a b c", "É é É é", "x " * 5000):
        assert len(shingles(text.encode(), 3)) == len(_set(text))
    assert (shingles(b"One  two", 3) == shingles(b"one\ttwo", 3)).all()


def test_groups_match_all_pairs_also_with_small_tiles(spark):
    rng = random.Random(4)
    texts = []
    for size in (8, 12, 40, 150, 400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        # A chain of edits, whose ends differ by more than neighbours do, and many copies of one text.
        for _ in range(30):
            words = _edited(rng, words, rng.choice([0, 1, 1 + size // 60]))
            texts.append(" ".join(words))
        texts += [" ".join(_edited(rng, words, rng.randint(0, 1 + size // 50))) for _ in range(40)]
    texts += [None, "", "\n\t", "One", "one ", "one two", "One two three", "one two three four"] + texts[:9]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, id string, size string")
    for tile_elements in (2_000_000, 1500):
        got = similar_groups(docs.repartition(5), tile_elements=tile_elements).collect()
        assert sorted(tuple(r) for r in got) == _groups(rows, 90)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "A b c d"), (5, "a b c d"), (None, "x"), (None, None), (3, "")],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 1, None), (None, 0, None), (3, 0, 3)], key=str)
    assert similar_groups(docs.limit(0)).count() == 0
