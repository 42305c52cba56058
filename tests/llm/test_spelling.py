"""Near words against all pairs of words compared one by one."""

import random
from collections import Counter

import numpy as np
from waypoint.llm.spelling import letter_runs, variants, with_one_error


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts, times):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= times * n else None, n, len(near))
    roots = {}
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {(w, f, roots[w], n, k, counts[f] if f else None) for w, (f, n, k) in out.items()}


def test_search_finds_each_word_once():
    rng = random.Random(1)
    for _ in range(150):
        words = sorted({"".join(rng.choice("abé"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 6)))
                        for _ in range(rng.randint(1, 50))})
        exact = np.array([rng.randint(0, len(w)) for w in words])
        got = sorted(zip(*(x.tolist() for x in with_one_error(words, np.arange(len(words)), exact)), strict=True))
        assert got == [(i, j) for i, w in enumerate(words) for j, u in enumerate(words)
                       if len(u) >= len(w) and _near(w, u) and u.endswith(w[len(w) - exact[i]:])]


def test_variants_match_all_pairs_also_with_small_parts(spark):
    rng = random.Random(2)
    counts = Counter()
    for i in range(300):
        # Half of the words share their beginning, so that it is dealt to several tasks.
        word = ("same" if i % 2 else "") + "".join(rng.choice("abñ") for _ in range(rng.randint(2, 7)))
        counts[word] += rng.choice([1, 2, 3, 40, 900])
    rows = [(w, "clash", "clash") for w, n in counts.items() for _ in range(n)] + [(None, None, None), ("", "", "")]
    words = spark.createDataFrame(rows, "word string, form string, n string").repartition(6)
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    for part_words in (50_000, 20):
        got = variants(words, min_length=4, times=10, part_words=part_words).select(
            "word", "form", "root", "n", "n_near", "form_n").collect()
        assert len(got) == len(kept)
        assert {tuple(r) for r in got} == _plain(kept, 10)


def test_runs_of_letters(spark, make_docs):
    docs = make_docs(["Été's 3x ÀB_c ß÷ 日本abc", None, "", "a" * 30_000])
    got = [(r.doc_id, r.word) for r in letter_runs(docs).collect()]
    assert got == [(0, w) for w in ("Été", "s", "x", "Àb", "c", "ß÷", "abc")] + [(3, "a" * 30_000)]
    assert variants(letter_runs(docs.limit(0))).count() == 0
