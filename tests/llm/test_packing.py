"""Packing: token ids survive as a whole, windows are gapless and nearly full."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F
from tests.llm.texts import sentence
from tokenizers import Tokenizer
from waypoint.llm.packing import balanced, pack, pack_documents


def test_every_token_has_one_place(spark, make_docs):
    rng = random.Random(6)
    letters = "aAbé'É!.,-<|> \n\t19ß—’½'sSlLtT日"
    texts = [None, "", sentence(rng, "north", 30_000)]
    texts += [sentence(rng, "south", rng.randint(1, 900)) for _ in range(150)]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(200)]
    texts += ["before <|startoftext|>After<|endoftext|> x", "<|ENDOFTEXT|>", "<|endoftext|>" * 3, "< |endoftext|>"]
    docs = make_docs(texts, length=["clash"] * len(texts), group=["clash"] * len(texts))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = pack_documents(docs, group_windows=8).collect()
    for doc, pieces in groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), lambda r: r.doc_id):
        at = 0
        for p in pieces:
            assert p.start == at and p.doc_tokens == len(ids[doc])
            assert p.ids_crc32 == zlib.crc32(np.array(ids[doc][at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids[doc])
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    sequences = 0
    for _, pieces in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for p in pieces:
            assert p.offset == at
            at += p.length
        assert at <= 4096
        sequences += 1
    assert sequences * 4096 < 1.1 * sum(map(len, ids)) + 4096
    assert pack_documents(docs.limit(0)).count() == 0


def test_differencing_balances_and_respects_the_capacity():
    rng = np.random.default_rng(7)
    sizes = rng.integers(1, 500, 400)
    sums = np.bincount(balanced(sizes, 20), sizes)
    assert len(sums) == 20 and sums.max() - sums.min() <= 20
    lengths = np.array([60, 60, 60, 100, 1])
    number, offset = pack(lengths, 100)
    assert np.bincount(number, lengths).max() <= 100 and len(set(number)) == 4
    assert len(pack(np.zeros(0, np.int64), 100)[0]) == 0


def test_copies_of_one_row_spread_over_groups(spark):
    docs = spark.createDataFrame([(1, "the same short text " * 20)], "doc_id long, text string")
    copies = docs.crossJoin(spark.range(4000)).select("doc_id", "text")
    rows = pack_documents(copies, group_windows=8).groupBy((F.col("sequence_id") / 2**32).cast("int").alias("g")).agg(
        F.sum("length").alias("tokens")).collect()
    total = sum(r.tokens for r in rows)
    assert len(rows) > 5 and max(r.tokens for r in rows) < 1.5 * total / len(rows)
