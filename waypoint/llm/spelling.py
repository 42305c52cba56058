"""Spelling variants: rare words next to a frequent one, found with a bidirectional FM-index.

Two words are near if they differ by one inserted, deleted or replaced
character.  Then one half of the shorter word stands unchanged in the other
word.  So every word is searched twice: one half is matched exactly, and the
search goes on across the other half with one error allowed.  The states of a
search are intervals of suffix ranks in the delimited vocabulary, so words
with a common beginning are followed together, and a search costs the same in
a large vocabulary as in a small one.

The index is bidirectional: one over the words, read from their ends, and one
over the reversed words, read from their beginnings.  With a single error no
search ever turns round, so each runs in one of the two.

Only words that share a half can meet.  They are dealt by that half, and each
task indexes a bounded part of the vocabulary.  A half shared by more words
than that is dealt to several tasks, each of which gets all its questions.
Tasks return counts and the best neighbour per word, not pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from waypoint.llm.words import lower_ascii, runs
from waypoint.session import materialize

#: Everything but Latin letters, accented ones included.  Searching for a negated class takes several times as long.
NO_LETTER = r"\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters of every text, A-Z in lower case; none for a null text."""
    return docs.select("doc_id", F.explode(runs(lower_ascii("text"), NO_LETTER)).alias("word"))


class SuffixRanks:
    """FM-index of distinct words in sorted order, each followed by a delimiter.

    A search reads its pattern backwards; ``before`` narrows an interval of
    suffix ranks to the suffixes that have ``symbol`` in front of them.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), "<u4")
        symbols, self.code = np.unique(text, return_inverse=True)
        self.size, self.symbols = len(text), len(symbols)
        self.ends = np.flatnonzero(self.code == 0)
        # Delimiters rank by their word's place, all letters after them; then ranks double their reach.
        rank = self.code + len(words)
        rank[self.ends] = np.arange(len(words))
        reach = 1
        while True:
            after = np.zeros(self.size, np.int64)
            after[:-reach] = rank[reach:] + 1
            key = rank * (self.size + self.symbols + 1) + after
            order = np.argsort(key)
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == self.size - 1:
                break
            reach *= 2
        self.preceding = self.code[order - 1]
        places = np.argsort(self.preceding, kind="stable")
        self._places = self.preceding[places] * (self.size + 1) + places

    def before(self, symbol, low, high):
        start = symbol * (self.size + 1)
        return np.searchsorted(self._places, start + low), np.searchsorted(self._places, start + high)

    def every_symbol_before(self, low, high):
        """(interval number, symbol, low, high) of every letter in front of each interval, by interval."""
        single = np.flatnonzero(high - low == 1)
        wide = np.flatnonzero(high - low > 1)
        which = np.concatenate([single, np.repeat(wide, self.symbols - 1)])
        symbol = np.concatenate([self.preceding[low[single]], np.tile(np.arange(1, self.symbols), len(wide))])
        new_low, new_high = self.before(symbol, low[which], high[which])
        real = np.flatnonzero((symbol > 0) & (new_low < new_high))
        real = real[np.argsort(which[real], kind="stable")]
        return which[real], symbol[real], new_low[real], new_high[real]


def with_one_error(words: list[str], asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked, found): word numbers of every near word that is as long or one longer.

    The last ``exact`` characters of an asked word must end the found word,
    too; each found word comes once.  ``words`` are distinct and sorted.
    """
    index = SuffixRanks(words)
    length = np.diff(index.ends, prepend=-1)[asked] - 1
    end = index.ends[asked]
    # Searches without an error so far, and those that have had theirs: (asked, low, high).
    whole = (np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), len(words)))
    changed = tuple(np.zeros(0, np.int64) for _ in range(3))
    found = []
    for read in range(int(length.max(initial=0)) + 1):
        who, low, high = whole
        may_err = np.flatnonzero(exact[who] <= read)
        spans, span_of = np.unique(np.stack([low[may_err], high[may_err]]), axis=1, return_inverse=True)
        span, symbol, below, above = index.every_symbol_before(*spans)
        starts = np.searchsorted(span, np.arange(spans.shape[1] + 1))
        times = (starts[1:] - starts[:-1])[span_of]
        which = np.repeat(np.arange(len(may_err)), times)
        pick = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + starts[:-1][span_of][which]
        asker = who[may_err][which]
        next_symbol = np.where(length[asker] > read, index.code[end[asker] - 1 - np.minimum(read, length[asker])], 0)
        differs = symbol[pick] != next_symbol
        error = (asker[differs], below[pick][differs], above[pick][differs])
        # An extra character leaves the next one still to be read; a replaced one takes its place.
        changed = tuple(np.concatenate(x) for x in zip(changed, error, strict=True))
        done = length[changed[0]] == read
        if done.any():
            first, last = index.before(0, changed[1][done], changed[2][done])
            hit = first < last
            found.append((changed[0][done][hit], first[hit]))
        going = length[error[0]] > read
        replaced = tuple(x[going] for x in error)
        changed = tuple(np.concatenate(x) for x in zip(
            _read_on(index, end, read, tuple(x[~done] for x in changed)), replaced, strict=True))
        whole = _read_on(index, end, read, tuple(x[length[who] > read] for x in whole))
    askers, hits = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return asked[askers], hits


def _read_on(index: SuffixRanks, end: np.ndarray, read: int, searches: tuple) -> tuple:
    who, low, high = searches
    low, high = index.before(index.code[end[who] - 1 - read], low, high)
    real = low < high
    return who[real], low[real], high[real]


def _neighbours(words: list[str], counts: np.ndarray, from_front: np.ndarray, from_back: np.ndarray,
                held: np.ndarray) -> pa.Table:
    """word, near, best_n, best: what the words ``held`` here add to each word's neighbours, both ways.

    ``from_front`` and ``from_back`` mark the words to search for by their first and their second half.
    """
    half = np.array([len(w) // 2 for w in words])
    length = np.array([len(w) for w in words])
    ends = np.flatnonzero(from_back)
    asked, found = with_one_error(words, ends, (length - half)[ends])
    # An extra character at the middle keeps both halves; the search from the front finds that word, too.
    whole_front = np.array([words[u].startswith(words[w][:half[w]]) for w, u in zip(asked, found, strict=True)], bool)
    asked, found = asked[~whole_front], found[~whole_front]
    mirrored = [w[::-1] for w in words]
    order = np.array(sorted(range(len(words)), key=mirrored.__getitem__), np.int64)
    begins = np.flatnonzero(from_front[order])
    asked_too, found_too = with_one_error([mirrored[i] for i in order], begins, half[order][begins])
    a = np.concatenate([asked, order[asked_too]])
    b = np.concatenate([found, order[found_too]])
    a, b = a[held[b]], b[held[b]]
    # The longer word of a pair never asks for the shorter one.
    longer = length[b] > length[a]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    best_first = np.lexsort((b, -counts[b], a))
    word, first, near = np.unique(a[best_first], return_index=True, return_counts=True)
    best = b[best_first][first]
    return pa.table({"word": pa.array([words[i] for i in word], pa.string()), "near": pa.array(near, pa.int64()),
                     "best_n": pa.array(counts[best], pa.int64()), "best": pa.array([words[i] for i in best], pa.string())})


def _search_part(part: pa.Table) -> pa.Table:
    """Neighbours within one part, whose rows say what each word is there for."""
    purposes: dict[str, list[int]] = {}
    for word, n, front, asks, holds in zip(*(part[c].to_pylist() for c in ("word", "n", "front", "asks", "holds")), strict=True):
        known = purposes.setdefault(word, [n, 0, 0, 0])
        known[1] |= asks and front
        known[2] |= asks and not front
        known[3] |= holds
    words = sorted(purposes)
    counts, from_front, from_back, held = np.array([purposes[w] for w in words], np.int64).reshape(-1, 4).T
    return _neighbours(words, counts, from_front > 0, from_back > 0, held > 0)


def near_words(vocabulary: DataFrame, part_words: int = 50_000) -> DataFrame:
    """(word, n_near, best_n, best): near words and the most frequent of them, for words that have any.

    ``vocabulary`` has distinct words and their counts (word string, n long).
    A task indexes about ``part_words`` of them.
    """
    length = F.char_length("word")
    half, short = F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")
    even = length % 2 == 0

    def place(front: Column, asks: bool, part: Column) -> Column:
        return F.struct(front.alias("front"), F.lit(asks).alias("asks"), part.alias("half"))

    # A word asks by each of its halves.  As the longer word of a pair it is found by the halves of a shorter
    # one; one of those two it has as its own half already.
    placed = vocabulary.select("word", "n", F.explode(F.array(
        place(F.lit(True), True, F.left("word", half)), place(F.lit(False), True, F.right("word", length - half)),
        place(even, False, F.when(even, F.left("word", short)).otherwise(F.right("word", short))))).alias("place")) \
        .select("word", "n", "place.*")
    parts = max(1, math.ceil(3 * vocabulary.count() / part_words))
    # At most one half for every part_words rows can be this frequent.
    frequent = (placed.groupBy("front", "half").agg(F.count(F.lit(1)).alias("_words"))
                .filter(F.col("_words") > part_words)
                .select("front", "half", F.ceil(F.col("_words") / part_words).cast("int").alias("tiles")))
    own_tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    tiles = (F.when(F.col("tiles").isNull(), F.array(F.lit(0)))
             .when(F.col("asks"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own_tile)))
    dealt = (placed.join(F.broadcast(frequent), ["front", "half"], "left").withColumn("tile", F.explode(tiles))
             .withColumn("holds", F.col("tiles").isNull() | (F.col("tile") == own_tile))
             .withColumn("part", F.when(F.col("tiles").isNull(), F.pmod(F.xxhash64("front", "half"), F.lit(parts))))
             .withColumn("alone", F.when(F.col("tiles").isNotNull(), F.struct("front", "half"))))
    found = dealt.groupBy("part", "alone", "tile").applyInArrow(
        _search_part, "word string, near long, best_n long, best string")
    merged = found.groupBy("word").agg(F.sum("near").alias("n_near"),
                                       F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("first"))
    return merged.select("word", "n_near", (-F.col("first.order")).alias("best_n"), "first.best")


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where at most ``steps`` links from word to form lead."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(1, math.ceil(math.log2(max(steps, 2))))):
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = (roots.join(further, F.col("root") == F.col("_word"), "left")
                 .select("word", F.coalesce("_root", "root").alias("root")))
        roots = materialize(roots, "roots")
    return roots


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10,
             part_words: int = 50_000) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word that is long and frequent enough.

    ``words`` has one row for each occurrence in its column ``word``; null and
    empty words are left out, other columns are not read.  ``n_near`` counts
    the words one character away, ``form`` is the most frequent of them (ties:
    the first in code-point order) if it occurs at least ``times`` (more than 1)
    as often as the word, and ``root`` is where following the forms ends: the word itself
    without one.  An empty table gives no rows.
    """
    vocabulary = materialize(
        words.filter(F.char_length("word") >= max(1, min_length)).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "vocabulary")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    near = near_words(vocabulary, part_words)
    fits = F.col("best_n") >= times * F.col("n")
    named = materialize(
        vocabulary.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(fits, F.col("best")).alias("form"), F.when(fits, F.col("best_n")).alias("form_n")), "variants")
    # Counts grow along the forms, so a chain has no more links than the largest count allows.
    links = math.ceil(math.log(most, times))
    roots = _follow(named.filter(F.col("form").isNotNull()), links)
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
