"""Text statistics against regular expressions."""

import random
import re
from collections import Counter

from waypoint.llm.rules import COUNTS, text_statistics


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1
             for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def test_counts(spark, make_docs):
    rng = random.Random(5)
    texts = ["", "a b c a b c", "a b c b c a", "x x x x", "x\n\nx\n \nx", "é é 日本\x0b# <b>"]
    texts += ["".join(rng.choice("ab#é \n\t日|\x85\x1f") for _ in range(rng.randrange(200))) for _ in range(300)]
    got = make_docs(texts).select("doc_id", text_statistics("text").alias("c")).collect()
    assert set(COUNTS) <= set(got[0].c.asDict())
    for row in got:
        want = _plain(texts[row.doc_id])
        assert {k: row.c[k] for k in want} == want
