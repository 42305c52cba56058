"""Packing tokenised documents into training windows by multiway differencing.

Documents are tokenised once and cut into pieces: whole windows first, the
rest into pieces of at most ``piece`` tokens.  Only the pieces' lengths move
on.  They are dealt into groups of a bounded number of tokens by a hash, and
each group is packed by Karmarkar-Karp differencing: partial partitions with
the largest imbalances are merged, the fullest window of one with the
emptiest of the other, until one partition with near-equal windows is left.
Whenever a window exceeds the capacity, the group gets one window more and
is packed anew.

A null text counts as empty and consists of its end token.  Rows with the
same id are packed as documents of their own.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from waypoint.llm.textarrays import joined, text_blocks
from waypoint.session import materialize

PIECE = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")])
KNOWN_RUNS = 2_000_000
JOINED_RUNS = 500

#: What a byte can start or end: 0 blank or newline, 1 letter, 2 ASCII mark, 3 digit, 4 not known by itself.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[[10, 32]] = 0
_CLASS[65:91] = _CLASS[97:123] = 1
_CLASS[33:127][_CLASS[33:127] == 4] = 2
_CLASS[48:58], _CLASS[ord("'")] = 3, 4
#: By the kinds of two neighbours (5 * first + second): whether a run ends between them.
_PARTS = np.array([a != b and 4 not in (a, b) or a == b == 3 or (a == 0) != (b == 0)
                   for a in range(5) for b in range(5)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begins, ends, kinds of all bytes) of the runs that make up lower-case bytes.

    A run ends at a blank or newline, and where letters, marks and digits
    meet.  Tokenizers of the word-end kind always part words there, so runs
    can be tokenised one by one.  Apostrophes and characters that may not be
    letters stay with what is beside them.
    """
    kind = _CLASS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[(data[accented + 1] >= 0xA0) & (data[accented + 1] != 0xB7)]
    kind[accented] = kind[accented + 1] = 1
    cuts = np.flatnonzero(_PARTS[kind[:-1] * np.uint8(5) + kind[1:]]) + 1
    return cuts[kind[cuts] != 0], cuts[kind[cuts - 1] != 0], kind


def run_keys(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit keys of byte runs; ``data`` has eight bytes to spare at both ends."""
    length = end - begin
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    key = length.astype(np.uint64) * np.uint64(_ODD[0])
    for i in range(3):
        part = np.clip(length - 8 * i, 0, 8)
        word = eight[np.minimum(begin + 8 * i, len(eight) - 1)] & _LOW[part]
        key = (key ^ word) * np.uint64(_ODD[i + 1])
        key ^= key >> np.uint64(31)
    key = (key ^ np.where(length > 24, eight[end - 8], 0)) * np.uint64(_ODD[4])
    key ^= key >> np.uint64(29)
    for i in np.flatnonzero(length > 32):
        key[i] = xxhash.xxh64_intdigest(data[begin[i]:end[i]].tobytes())
    return key


class RunTokens:
    """Token ids of texts by way of their distinct runs (see :func:`runs`).

    For tokenizers that read text in lower case, drop white space and mark
    the last token of each word with ``</w>``.  A text that holds the string of
    a special token is tokenised as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        added = [re.escape(t.content.encode()) for t in self.plain.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of the keys
        self.ids, self.begin, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _tokenise(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str], plain: np.ndarray) -> None:
        """Plain runs are one word each, so many go into one text and part at their last tokens."""
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        n_plain = int(plain.sum())
        groups = [order[i:min(i + JOINED_RUNS, n_plain)] for i in range(0, n_plain, JOINED_RUNS)]
        found = self._tokenise([" ".join([words[i] for i in g]) for g in groups])
        found += self._tokenise([words[i] for i in order[n_plain:]])
        ids = np.concatenate(found)
        ends = np.flatnonzero(self.last[ids[:sum(map(len, found[:len(groups)]))]]) + 1
        count = np.concatenate([np.diff(ends, prepend=0), [len(x) for x in found[len(groups):]]]).astype(np.int32)
        if len(count) != len(words):
            raise ValueError("the tokenizer does not end each word with a </w> token")
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids])
        number = np.empty(len(keys), np.int32)
        number[order] = np.arange(len(self.keys), len(self.keys) + len(keys))
        place = np.searchsorted(self.keys, keys)
        self.keys, self.number = np.insert(self.keys, place, keys), np.insert(self.number, place, number)

    def encode(self, block: list[bytes]) -> list[np.ndarray]:
        """uint32 ids of each text."""
        found = self._encode_runs(block)
        for i, text in enumerate(block):
            if self.special.search(text):
                found[i] = np.array(self.plain.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        return found

    def _encode_runs(self, block: list[bytes]) -> list[np.ndarray]:
        if len(self.keys) > KNOWN_RUNS:
            self._forget()
        data, starts = joined(block)
        data = _LOWER[data]
        begin, end, kind = runs(data)
        if not len(begin):
            return [np.zeros(0, np.uint32) for _ in block]
        keys, first, which = np.unique(run_keys(data, begin, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, ~keys[-1:])[place] != keys)
        if len(new):
            spans = list(zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True))
            self._learn(keys[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans],
                        np.array([4 not in kind[a:b] for a, b in spans]))
        number = self.number[np.searchsorted(self.keys, keys)]
        count = self.count[number][which]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.begin[number][which] - ends + count, count) + np.arange(ends[-1])]
        return np.split(ids, np.concatenate([[0], ends])[np.searchsorted(begin, starts[1:-1])])


@lru_cache(maxsize=1)
def run_tokens(definition: str) -> RunTokens:
    """The worker process's tokenizer, which keeps the runs it knows from task to task."""
    return RunTokens(definition)


def cut(n_tokens: int, window: int, piece: int) -> list[int]:
    """Lengths of a document's pieces: whole windows, then near-equal pieces of at most ``piece``."""
    whole, rest = divmod(n_tokens, window)
    parts = -(-rest // piece)
    return [window] * whole + [rest * (i + 1) // parts - rest * i // parts for i in range(parts)]


def balanced(sizes: np.ndarray, k: int) -> np.ndarray:
    """Part 0..k-1 of each size, with near-equal sums (Karmarkar-Karp differencing)."""
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    # A partial partition: sums in falling order and the tree node of each; empty parts are left out.
    heap = [(-int(s), i, np.array([s], np.int64), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, a, a_node = heapq.heappop(heap)
        _, _, b, b_node = heapq.heappop(heap)
        both = max(0, len(a) + len(b) - k)  # parts that hold something in either
        b, b_node = b[::-1], b_node[::-1]
        joined = np.arange(len(left), len(left) + both)
        left += a_node[len(a) - both:].tolist()
        right += b_node[:both].tolist()
        total = np.concatenate([a[:len(a) - both], a[len(a) - both:] + b[:both], b[both:]])
        node = np.concatenate([a_node[:len(a) - both], joined, b_node[both:]])
        order = np.argsort(-total, kind="stable")
        total, node = total[order], node[order]
        least = total[-1] if len(total) == k else 0
        heapq.heappush(heap, (-int(total[0] - least), turn, total, node))
        turn += 1
    part = np.zeros(len(sizes), np.int64)
    for number, root in enumerate(heap[0][3].tolist() if heap else []):
        open_nodes = [root]
        while open_nodes:
            node = open_nodes.pop()
            if node < len(sizes):
                part[node] = number
            else:
                open_nodes += [left[node], right[node]]
    return part


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset in it) of each piece; no window holds more than ``window`` tokens."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = lengths == window
    number[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    if len(rest):
        sizes = lengths[rest]
        k = max(1, math.ceil(sizes.sum() / window))
        part = balanced(sizes, k)
        while np.bincount(part, sizes).max() > window:
            k += 1
            part = balanced(sizes, k)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(part[order], part[order])
        begin = ends - sizes[order]
        offset[rest[order]] = begin - begin[first]
        number[rest] = part + full.sum()
    return number, offset


def tokenised_pieces(docs: DataFrame, definition: str, window: int, piece: int, end_id: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every piece of ``docs``."""

    @F.arrow_udf(T.ArrayType(PIECE))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = run_tokens(definition)
        for texts in batches:
            rows, counts = [], []
            for block in text_blocks(texts):
                for ids in tokens.encode(block):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    at = 0
                    lengths = cut(len(ids), window, piece)
                    for n in lengths:
                        rows.append((at, n, zlib.crc32(ids[at:at + n]), len(ids)))
                        at += n
                    counts.append(len(lengths))
            table = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=PIECE.names))

    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 4096, piece: int = 512,
                   end_id: int = 2, group_windows: int = 256) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text.  ``tokenizer`` is the path of a tokenizer
    definition; by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    Groups hold about ``group_windows`` windows, so at most one in so many
    windows is mostly padding.  Pieces are dealt to groups by a number of their
    own, so repeated rows spread like any others.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    # The numbers are written with the pieces, so a repeated task deals them as before.
    pieces = materialize(tokenised_pieces(docs, definition, window, piece, end_id)
                         .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (window * group_windows)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32", "doc_tokens"], ignore_index=True)
        number, offset = pack(rows["length"].to_numpy(), window)
        rows["sequence_id"] = rows.pop("group") * (1 << 32) + number
        rows["offset"] = offset
        return rows

    out = T.StructType([*pieces.drop("piece").schema.fields, T.StructField("sequence_id", T.LongType()),
                        T.StructField("offset", T.LongType())])
    spread = F.pmod(F.xxhash64("piece"), F.lit(groups))
    return pieces.withColumn("group", spread).drop("piece").groupBy("group").applyInPandas(packed, out)
