"""Source divergence against dense arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

from waypoint.llm.divergence import source_divergence

COLUMNS = "text string, lang string, source string, part string, rank string, term string"


def _plain(rows, min_docs, most_terms):
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        seen[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in seen[lang].items() if n >= min_docs)
        sources = sorted(s for g, s in groups if g == lang)
        own = {s: [counts[lang, s][t] for t in kept] for s in sources}

        def shares(ns):
            return [1 + 10**9 * (n + 5) // (sum(ns) + 5 * len(kept)) for n in ns]

        overall = shares([sum(c) for c in zip(*own.values(), strict=True)])
        p = {s: shares(own[s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(x - y) for x, y in zip(p[s], p[o], strict=True)), o) for o in sources if o != s]
            terms = [(q - x, t) for x, q, t, n in zip(p[s], overall, kept, own[s], strict=True) if n and x > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)}
    return out


def test_sources_match_dense_arithmetic(spark):
    rng = random.Random(5)
    words = ["Éa", "éa", "the", "THE", "x1y", "日本", "straße", "don't", "und", "zz-top", "über"] + [f"{a}{b}" for a in "abcde" for b in "klmno"]
    rows = [(" ".join(rng.choice(words[:rng.randint(3, len(words))]) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "S2", "é", None, ""])) for _ in range(400)]
    # Repeated rows, a null text, a language too small to keep a term, and one whose texts have no word.
    rows += rows[:30] + [(None, "en", "silent"), ("rare words", "xx", "s1"), (None, "xx", "s2")] + [("12 34", "yy", "s1")] * 9
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], COLUMNS).repartition(5)
    got = source_divergence(docs, min_docs=8, most_terms=6).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _plain(rows, 8, 6)


def test_empty_table_has_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0
