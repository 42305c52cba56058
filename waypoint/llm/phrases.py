"""Document fingerprints by locally consistent parsing.

A text's bytes are parsed into phrases, phrases into longer phrases, and so
on.  Where a phrase ends is decided by deterministic coin tossing: each
symbol is compared with the one before it, which leaves a label from a tiny
alphabet, and phrases start where labels peak.  Cuts thus depend on a few
neighbours only, so equal substrings are cut alike wherever they stand, and
but for their rims get the same phrase names.

The fingerprint is a sketch of the set of phrase names at one level: names
are dealt into bins and each bin keeps its smallest hash.  Two fingerprints'
likeness estimates the share of phrases that the two texts have in common
(twice the common ones over the sum of both).  Equal texts have equal
fingerprints.  A null text counts as empty; all empty texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from waypoint.llm.textarrays import joined, text_blocks

LEVEL = 2
BINS = 64
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_ONE, _HALF = np.uint64(1), np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _HALF) * _B
    return x ^ x >> np.uint64(29)


def _toss(labels: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The lowest bit in which a label differs from the one before (the top one if none), and its value."""
    apart = labels ^ before
    place = np.minimum(np.bitwise_count((apart & (~apart + _ONE)) - _ONE), 63).astype(np.uint64)
    return (place << _ONE | labels >> place & _ONE).astype(np.uint8)


#: _toss of every two bytes, at 256 * the one before + the label.
_PAIRS = np.arange(1 << 16, dtype=np.uint64)
_BYTE_TOSS = _toss(_PAIRS & np.uint64(255), _PAIRS >> np.uint64(8))
#: A hash of each byte at each of the first 64 places of a phrase, at 256 * place + byte.
_BYTE_NAMES = _mixed((np.arange(1 << 14, dtype=np.uint64) + _ONE) * _A)


def _byte_toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    pair = labels.astype(np.uint16)
    pair[1:] |= pair[:-1] << 8  # the byte before is read before it is changed
    pair[first] = labels[first] | (~labels[first]).astype(np.uint16) << 8
    return _BYTE_TOSS[pair]


def _parsed(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(phrase names, texts' first phrases) one level up; ``first`` are the texts' first symbols.

    A long run of one symbol has no peak and stays in one phrase.
    """
    labels = symbols
    if symbols.dtype != np.uint8:
        before = np.roll(symbols, 1)
        before[first] = ~symbols[first]
        labels = _toss(symbols, before)
    labels = _byte_toss(_byte_toss(labels, first), first)
    peak = np.zeros(len(symbols), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    peak[np.minimum(first + 1, len(symbols) - 1)] = False
    peak[first[1:] - 1] = False  # what stands in the next text must not matter
    peak[first] = True
    begin = np.flatnonzero(peak)
    length = np.diff(begin, append=len(symbols))
    at = np.arange(len(symbols), dtype=np.int32) - np.repeat(begin.astype(np.int32), length)
    if symbols.dtype == np.uint8:
        hashes = _BYTE_NAMES[np.minimum(at, 63) << 8 | symbols]
    else:
        hashes = _mixed(symbols + at.astype(np.uint64) * _A)
    names = _mixed(np.add.reduceat(hashes, begin) + length.astype(np.uint64) * _A)
    return names, np.searchsorted(begin, first)


def phrase_names(block: list[bytes], level: int = LEVEL) -> tuple[np.ndarray, np.ndarray]:
    """(names, text number) of all phrases of the given level; each text has one at least."""
    data, starts = joined(block)
    symbols, first = data[8:starts[-1]], starts[:-1] - 8
    for _ in range(level):
        symbols, first = _parsed(symbols, first)
    return symbols, np.repeat(np.arange(len(block)), np.diff(first, append=len(symbols)))


def sketches(block: list[bytes], level: int = LEVEL, bins: int = BINS) -> np.ndarray:
    """uint16 sketch of each text; 0 marks a bin without a phrase."""
    names, owner = phrase_names(block, level)
    slot = owner * bins + (names % np.uint64(bins)).astype(np.int64)
    out = np.full(len(block) * bins, 0xFFFF, np.uint64)
    np.minimum.at(out, slot, _mixed(names) >> np.uint64(48))
    filled = np.zeros(len(out), bool)
    filled[slot] = True
    return np.where(filled, np.maximum(out, 1), 0).astype(np.uint16).reshape(-1, bins)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column: BINS groups of four hex digits."""

    @F.arrow_udf("string")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row.tobytes().hex() for block in text_blocks(texts)
                            for row in sketches(block).astype(">u2")], pa.string())

    return column(text)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness of two fingerprint columns, 0 to 1; null if either is null."""

    @F.arrow_udf("double")
    def column(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            a, b = (np.frombuffer(bytes.fromhex("".join(x or "0" * 4 * BINS for x in side.to_pylist())), ">u2")
                    .reshape(-1, BINS) for side in pair)
            same, either = ((a == b) & (a > 0)).sum(1), ((a > 0) | (b > 0)).sum(1)
            yield pa.array(2 * same / np.maximum(same + either, 1), pa.float64(),
                           mask=np.array([x is None or y is None for x, y in
                                          zip(*(side.to_pylist() for side in pair), strict=True)], bool))

    return column(one, other)
