"""Whole texts as flat numpy byte arrays, and the words in them.

Python tasks get texts in Arrow batches.  They are joined into blocks of
about a megabyte (a longer text is a block of its own), so that numpy works
on many short texts at once while memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Letters in lower case, bytes of non-ASCII characters as they are, 0 for everything else.
FOLDED = np.zeros(256, np.uint8)
FOLDED[128:] = np.arange(128, 256)
for _c in range(ord("a"), ord("z") + 1):
    FOLDED[_c] = FOLDED[_c - 32] = _c

_LOW = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The batch's texts in order as lists of UTF-8 bytes; a null is an empty text."""
    block, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield block


def joined(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, starts): text i is bytes[starts[i]:starts[i + 1] - 1]; a newline stands between texts.

    Eight newlines are put before the first text and after the last one.
    """
    data = np.frombuffer(b"\n" * 8 + b"\n".join(block) + b"\n" * 8, np.uint8)
    starts = np.full(len(block) + 1, 8, np.int64)
    starts[1:] += np.cumsum([len(t) + 1 for t in block])
    return data, starts


class Words:
    """Letter runs of a joined block: text number, byte range and 64-bit keys."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        folded = FOLDED[data]
        letter = folded != 0
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.begin, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(starts, self.begin, "right") - 1
        self.length = self.end - self.begin
        eight = np.ndarray(len(folded) - 7, "<u8", folded, strides=(1,))
        self.head = eight[self.begin] & _LOW[np.minimum(self.length, 8)]
        tail = eight[np.maximum(self.end - 8, 0)]
        self.tail = np.where(self.length > 8, tail, 0)

    def keys(self) -> np.ndarray:
        """A key of each word, from its length and its first and last eight bytes."""
        key = self.head * _MIX[0] ^ self.tail * _MIX[1] ^ self.length.astype(np.uint64) * _MIX[2]
        return (key ^ key >> np.uint64(32)) * _MIX[0]

    def stems(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(indexes of the words longer than k bytes, keys of their first k bytes), k up to 8."""
        longer = np.flatnonzero(self.length > k)
        key = (self.head[longer] & _LOW[k]) * _MIX[1] + np.uint64(k) * _MIX[2]
        return longer, (key ^ key >> np.uint64(29)) * _MIX[0]
