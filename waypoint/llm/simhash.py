"""Near-duplicate groups by SimHash fingerprints compared in bit slices.

A text's fingerprint has a bit set where most of its word shingles' hashes
have it set.  Texts whose fingerprints differ in at most ``max_bits`` bits
are linked, and links are followed to whole groups.

Candidates: the 64 bits are cut into ``max_bits + 2`` slices.  Two
fingerprints within the radius agree in two slices at least, so rows are
dealt out by every pair of slices, and no link is lost.  A bucket with more
than ``tile_rows`` fingerprints is dealt as pairs of tiles, which spread over
the cluster.  Only distinct fingerprints take part, so exact copies cost one.

Comparison: the fingerprints of a run of buckets are stored as vertical bit
planes, 64 fingerprints to a machine word.  The planes' differences from a
block of queries are added up in carry-save counters, all distances at once,
and the block is given up as soon as every one of them is over the radius.
Each task joins what it finds into stars, so that a dense bucket yields no
more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from waypoint.llm.textarrays import text_blocks
from waypoint.operators.components import connected_components
from waypoint.session import materialize

QUERIES = 256
PLANES_BETWEEN_CHECKS = 8
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 without a word."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(begins[:last].tolist(), ends[-last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    if last < 2000:
        votes = np.unpackbits(lanes, axis=1, bitorder="little").sum(0)
    else:
        votes = np.concatenate([np.bincount(lane, minlength=256) @ _BYTE_BITS for lane in lanes.T])
    return int(np.packbits(2 * votes > last, bitorder="little").view("<u8")[0])


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long; a null text has no words, so 0."""

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [simhash(t, shingle_words) for block in text_blocks(texts) for t in block]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return column(text)


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the distances that are over the radius."""
    greater, equal = over.copy(), np.full_like(over, _ONES)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            greater |= equal & counters[k]
            equal &= ~counters[k]
    return greater


def within_radius(queries: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, member) of fingerprints that differ in at most ``radius`` bits."""
    words = -(-len(members) // 64)
    bits = np.unpackbits(members.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    upright = np.zeros((64, words * 64), np.uint8)
    upright[:, :len(members)] = bits.T
    planes = np.packbits(upright, axis=1, bitorder="little").view("<u8")
    counters = [np.zeros((len(queries), words), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros((len(queries), words), np.uint64)
    for bit in range(64):
        own = (queries >> np.uint64(bit) & np.uint64(1)) * _ONES
        carry = planes[bit] ^ own[:, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        over |= carry
        if bit % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
            far = _beyond(counters, over, radius)
            if (far == _ONES).all():
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
    query, word = np.nonzero(~far)
    near = np.unpackbits((~far)[query, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, at = np.nonzero(near)
    member = word[which] * 64 + at
    real = member < len(members)
    return query[which][real], member[real]


def _join_stars(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest index of each group) after the links a-b."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _links(group: np.ndarray, prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of the same group; rows are sorted by group."""
    ends = np.searchsorted(group, group, "right")
    label = np.arange(len(group))
    for at in range(0, len(group), QUERIES):
        stop = min(at + QUERIES, len(group))
        query, member = within_radius(prints[at:stop], prints[at:ends[stop - 1]], radius)
        real = (member > query) & (group[at + query] == group[at + member])
        label = _join_stars(label, at + query[real], at + member[real])
    moved = label != np.arange(len(label))
    return ids[moved], ids[label[moved]]


def near_links(prints: DataFrame, max_bits: int = 4, tile_rows: int = 4096) -> DataFrame:
    """(a, b) ids whose links give the same groups as all pairs within ``max_bits``.

    ``prints`` has one row (fingerprint long, id long) per distinct fingerprint.
    """
    slices = max_bits + 2
    cuts = [64 * i // slices for i in range(slices + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = np.array([x | y for x, y in combinations(parts, 2)], np.uint64).view(np.int64)
    keyed = prints.select("fingerprint", "id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(int(mask))).alias("value"))
        for i, mask in enumerate(masks)])).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / tile_rows).cast("int")
    dealt = (keyed.join(sizes, "key")
             .select("fingerprint", "id", "key", tiles.alias("tiles"),
                     F.pmod(F.xxhash64("fingerprint"), tiles).cast("int").alias("tile"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("fingerprint", "id", F.xxhash64(
                 "key", F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _with_end(batches):
            if batch is not None:
                now = [batch[c].to_numpy() for c in ("bucket", "fingerprint", "id")]
                now = now if kept is None else [np.concatenate(x) for x in zip(kept, now, strict=True)]
                whole = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
                kept, now = [x[whole:] for x in now], [x[:whole] for x in now]
            else:
                now = kept
            if now is not None and len(now[0]):
                a, b = _links(now[0], now[1].view(np.uint64), now[2], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id reachable over links, its own included.  Texts without a
    word have fingerprint 0 and are linked like any other.  Rows with the
    same id stay apart.  A null id is never a ``component_id``: such a row
    gets its fingerprint's group, or null if no row there has an id.
    """
    hashed = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                     fingerprint(F.col(text), shingle_words).alias("fingerprint")), "simhash")
    prints = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    groups = connected_components(near_links(prints.filter("id is not null"), max_bits))
    named = (prints.join(groups, prints["id"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
