"""Documents linked by the Jaccard similarity of their word n-grams.

1. A text becomes the set of its n-grams' hashes.  Similar sets are of
   similar size, so sets are handled in bands of size.
2. Within a band, similar sets differ in a bounded number of elements.  Their
   elements are dealt by value into two parts more than could differ by
   themselves; then two similar sets agree in two whole parts at least.  Texts
   that agree in a part become a group around the first of them.
3. Groups are compared in tiles.  Each set gets a bitmap with one hashed bit
   per element.  A bit that the other bitmap lacks stands for an element that
   the other set lacks, so bit counts bound the overlap from above.  Only
   where the bound suffices are the sorted arrays intersected.

Every text is compared with its group's first one to begin with.  Texts that
this links need no further comparison among each other, only with the rest.
So a large group of near copies costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from waypoint.llm.textarrays import text_blocks
from waypoint.operators.components import connected_components
from waypoint.session import materialize

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_HALF = np.uint64(32)

#: Elements in a tile of a group.
TILE_ELEMENTS = 2_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _HALF) * _MIX[1]
    return (x ^ x >> _HALF) * _MIX[2]


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct word n-grams, A-Z in lower case.

    A text with fewer words is a single n-gram; one without a word has none.
    """
    found = text.lower().split()  # of bytes: only A-Z and ASCII white space
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    each = min(words, len(found))
    folded = np.full(len(found) - each + 1, each, np.uint64)
    for i in range(each):
        folded = _mixed(folded * _MIX[0] + hashes[i:len(found) - each + 1 + i])
    return np.unique(folded)


class Bands:
    """Bands of set sizes, each with the number of parts that its sets are dealt into."""

    def __init__(self, percent: int, growth: float = 1.25, largest: int = 1 << 40):
        self.percent = percent
        edges = [1]
        while edges[-1] < largest:
            edges.append(max(edges[-1] + 1, int(edges[-1] * growth)))
        self.edges = np.array(edges)
        # The smaller of two similar sets, of size a, allows a * (100 - percent) / percent differing elements.
        differing = [(high - 1) * (100 - percent) // percent for _, high in pairwise(edges)]
        self.parts = [1 if d == 0 else d + 2 for d in differing]

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a set, in every band where it may meet a similar one."""
        size = len(elements)
        if size == 0:
            return np.zeros(0, np.uint64)
        least = -(-size * self.percent // 100)
        first, last = np.searchsorted(self.edges, [least, size], "right") - 1
        keys = []
        for band in range(first, last + 1):
            parts = self.parts[band]
            part = (elements >> _HALF) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            filled, start = np.unique(part[order], return_index=True)
            content = np.add.reduceat(_mixed(elements[order]), start)
            keys.append(_mixed(content + _mixed(filled + np.uint64(band << 40))))
            if parts - len(filled) > 1:  # all the parts that two sets agree in may be empty
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
                keys.append(_mixed(_mixed(empty + np.uint64(band << 40))))
        return np.concatenate(keys)


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _overlap_enough(overlap, size, sizes, percent: int):
    """Whether ``overlap`` common elements make sets of these sizes similar."""
    return (100 + percent) * overlap >= percent * (size + sizes)


def linked(ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(id, id) links that join what similar pairs with an asking set join.

    Sets that links have joined already are not compared again.
    """
    size = np.array([len(s) for s in sets])
    bits = max(64, 1 << int(2 * size.max() - 1).bit_length())
    marks = np.zeros((len(sets), bits), np.uint8)
    marks[np.repeat(np.arange(len(sets)), size), np.concatenate(sets) % np.uint64(bits)] = 1
    bitmap = np.packbits(marks, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    links = []
    for i in np.flatnonzero(asks):
        other = np.flatnonzero(group != group[i])
        lacks_mine = np.bitwise_count(bitmap[i] & ~bitmap[other]).sum(1, dtype=np.int64)
        lacks_theirs = np.bitwise_count(bitmap[other] & ~bitmap[i]).sum(1, dtype=np.int64)
        bound = np.minimum(size[i] - lacks_mine, size[other] - lacks_theirs)
        for j in other[_overlap_enough(bound, size[i], size[other], percent)]:
            if group[i] == group[j]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            common = np.count_nonzero(sets[i][np.minimum(at, size[i] - 1)] == sets[j])
            if _overlap_enough(common, size[i], size[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows (cell, id, asks, elements) come ordered by cell."""
    cell, rows = None, []

    def links() -> list[tuple[int, int]]:
        ids, asks, sets = zip(*rows, strict=True)
        return linked(np.array(ids), list(sets), np.array(asks), percent) if any(asks) and len(rows) > 1 else []

    found = []
    for batch in batches:
        elements = batch["elements"]
        values, ends = elements.values.to_numpy().view(np.uint64), elements.offsets.to_numpy()
        for i, (at, one, asks) in enumerate(zip(*(batch[c].to_pylist() for c in ("cell", "id", "asks")), strict=True)):
            if at != cell:
                found += links() if rows else []
                cell, rows = at, []
            rows.append((one, asks, values[ends[i]:ends[i + 1]].copy()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["a", "b"])
            found = []
    found = links() if rows else []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["a", "b"])


def _group_links(askers: DataFrame, members: DataFrame, sets: DataFrame, percent: int, tile_elements: int) -> DataFrame:
    """(a, b): links from comparing each group's askers with its members, tile by tile.

    ``askers`` and ``members`` have centre and id; ``sets`` has id, size and elements.
    """
    def tiled(rows: DataFrame, asks: bool) -> tuple[DataFrame, DataFrame]:
        counts = (rows.join(sets.select("id", "size"), "id").groupBy("centre")
                  .agg(F.ceil(F.sum("size") / tile_elements).cast("int").alias("tiles")))
        return rows.withColumn("asks", F.lit(asks)), counts

    (asking, ask_tiles), (asked, member_tiles) = tiled(askers, True), tiled(members, False)
    tiles = (ask_tiles.withColumnRenamed("tiles", "ask_tiles")
             .join(member_tiles.withColumnRenamed("tiles", "member_tiles"), "centre"))
    own, across = (F.when(F.col("asks"), F.col(x)).otherwise(F.col(y))
                   for x, y in (("ask_tiles", "member_tiles"), ("member_tiles", "ask_tiles")))
    tile = F.pmod(F.xxhash64("id"), own).cast("int")
    cells = (asking.unionByName(asked).join(tiles, "centre")
             .select("id", "asks", "centre", tile.alias("tile"), F.explode(F.sequence(F.lit(0), across - 1)).alias("other"))
             .select("id", "asks", F.xxhash64("centre", F.when(F.col("asks"), F.col("tile")).otherwise(F.col("other")),
                                              F.when(F.col("asks"), F.col("other")).otherwise(F.col("tile"))).alias("cell")))
    return (cells.join(sets.select("id", "elements"), "id").select("cell", "id", "asks", "elements")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _compare(batches, percent), "a long, b long"))


def similar_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 90,
                   tile_elements: int = TILE_ELEMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their distinct word n-grams have a Jaccard
    similarity of at least ``percent`` / 100, and links are followed to whole
    groups; ``component_id`` is the smallest doc_id of the group.  A text
    without a word has no n-grams and is linked with nothing, so it gets its
    own id.  Repeated rows stay apart.  A null id is never a ``component_id``:
    such a row gets its group's smallest id, or null if no row there has one.
    Texts and n-grams are told apart by 64-bit hashes.  Columns other than
    doc_id and text are not read.
    """
    bands = Bands(percent)

    @F.arrow_udf("struct<size: long, keys: array<long>>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shingles(t, shingle_words) for block in text_blocks(texts) for t in block]
            yield pa.StructArray.from_arrays([pa.array([len(s) for s in found], pa.int64()),
                                              _long_lists([bands.keys(s) for s in found])], ["size", "keys"])

    @F.arrow_udf("array<long>")
    def elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _long_lists([shingles(t, shingle_words) for block in text_blocks(texts) for t in block])

    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("id"))
    read = materialize(whole.select("doc_id", "id", parts("text").alias("parts")).select("doc_id", "id", "parts.*"), "parts")
    keyed = read.select("id", F.explode("keys").alias("key"))
    centres = materialize(keyed.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
                          .filter(F.col("centre") < F.col("last")).select("key", "centre"), "centres")
    members = materialize(keyed.join(centres, "key").select("centre", "id").distinct(), "members")
    wanted = materialize(members.select("id").distinct(), "wanted")
    sets = (whole.join(wanted, "id", "left_semi").select("id", elements("text").alias("elements"))
            .groupBy("id").agg(F.first("elements").alias("elements")))
    sets = materialize(sets.select("id", F.size("elements").alias("size"), "elements"), "sets")
    others = members.filter(F.col("id") != F.col("centre"))
    to_centre = materialize(_group_links(members.filter(F.col("id") == F.col("centre")), others, sets, percent, tile_elements),
                            "links")
    apart = materialize(others.join(to_centre.select(F.col("a").alias("centre"), F.col("b").alias("id")), ["centre", "id"],
                                    "left_anti"), "apart")
    links = to_centre.unionByName(_group_links(apart, others, sets, percent, tile_elements))
    groups = connected_components(links)
    named = (read.filter(F.col("size") > 0).groupBy("id").agg(F.min("doc_id").alias("least"))
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("id", "least", F.coalesce("component", "id").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "component").select("id", "component_id")
    return (read.join(labels, "id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
