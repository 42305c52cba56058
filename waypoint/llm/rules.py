"""Quality rules: text statistics and a learned decision list over them.

:func:`text_statistics` counts what the usual hand-written filters look at.
:func:`learn_rules` then learns, from labelled documents, an ordered list of
threshold conjunctions by sequential covering: each rule is grown condition
by condition on two thirds of the rows still uncovered, pruned on the last
third, and kept only if nearly all that it covers there is bad.  The result
reads like a filter that a person wrote, and runs as one Spark conditional
expression.

A null text has no words; all its counts are 0, and every share of an empty
text is 0.  Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from waypoint.llm.samples import sample_ids, sampled_texts
from waypoint.llm.textarrays import joined, text_blocks

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks")

_KIND = np.zeros(256, np.int64)  # 1 other characters of words, 2 their following bytes, 3 upper case, 4 digits
_KIND[33:127], _KIND[128:192], _KIND[192:], _KIND[[*range(0, 9), *range(14, 32), 127]] = 1, 2, 1, 1
_KIND[65:91], _KIND[48:58] = 3, 4
_KIND[[*b"!\"'(),-./:;=?@[\\]^_`{}~+"]] = 5
_KIND[[*b"#*$%&|<>"]] = 6

#: What rules may look at: a name and how it is computed from the counts.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"), "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"), "mark_share": ("n_marks", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"), "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_chars": ("word_chars", "n_words"), "words_per_line": ("n_words", "n_lines"),
}


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 20:  # three numbers do not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(windows := pairs[:-1] * len(numbers) + ids[2:])
    same = np.diff(windows[order]) == 0
    hit = np.zeros(len(words), bool)
    for shift in range(3):
        hit[order[1:][same] + shift] = hit[order[:-1][same] + shift] = True
    return int(hit.sum())


def _count(block: list[bytes]) -> np.ndarray:
    """COUNTS of each text of a block."""
    data, starts = joined(block)
    owner = np.repeat(np.arange(len(block)), np.diff(starts))
    kinds = np.bincount(owner * 7 + _KIND[data[8:starts[-1]]], minlength=len(block) * 7).reshape(-1, 7)
    out = np.zeros((len(block), len(COUNTS)), np.int64)
    out[:, 1] = kinds[:, [1, 3, 4, 5, 6]].sum(1)
    out[:, 2], out[:, 6], out[:, 7], out[:, 8] = kinds[:, 6], kinds[:, 3], kinds[:, 4], kinds[:, 5]
    for i, text in enumerate(block):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[i, 0], out[i, 3], out[i, 5] = len(words), len(lines) - len(set(lines)), len(lines)
        out[i, 4] = _repeated(words)
    return out


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """struct of COUNTS of a text column; whole texts are read."""
    for texts in batches:
        found = [_count(block) for block in text_blocks(texts)]
        table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(COUNTS))


def share(name: str, counts: Column) -> Column:
    """One of SHARES from a struct of COUNTS; 0 where there is nothing to divide by."""
    over, under = SHARES[name]
    return F.coalesce(F.try_divide(counts[over].cast("double"), counts[under].cast("double")), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self, counts: Column) -> Column:
        x = share(self.feature, counts)
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction that marks a document as bad; others are good."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule_number(self, counts: Column) -> Column:
        """1 for documents that the first rule rejects, 2 for the second, ..., 0 for good ones."""
        out = F.lit(0)
        for i in range(len(self.rules), 0, -1):
            every = F.lit(True)
            for condition in self.rules[i - 1]:
                every = every & condition.column(counts)
            out = F.when(every, F.lit(i)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, rule)) for rule in self.rules) or "keep all"


def _covered(rule: tuple[Condition, ...], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> tuple[Condition, ...]:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        best, gain = None, 0.0
        base = np.log2(bad[inside].mean())
        for name, values in table.items():
            x, y = values[inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            cuts = np.flatnonzero(np.diff(x) > 0)
            if not len(cuts):
                continue
            low_bad, low = np.cumsum(y)[cuts], cuts + 1
            for above, hits, rows in ((False, low_bad, low), (True, y.sum() - low_bad, len(y) - low)):
                gains = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - base)
                i = int(gains.argmax())
                if gains[i] > gain:
                    best = Condition(name, above, float((x[cuts[i]] + x[cuts[i] + 1]) / 2))
                    gain = gains[i]
        if best is None:
            break
        # A tighter threshold takes the place of an earlier one on the same side.
        rule = [c for c in rule if (c.feature, c.above) != (best.feature, best.above)] + [best]
        inside &= best.holds(table)
    return tuple(rule)


def _prune(rule: tuple[Condition, ...], table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Condition, ...]:
    """The shortest beginning of the rule with the best balance of bad and good rows it covers."""
    def worth(k: int) -> float:
        hit = _covered(rule[:k], table, len(bad))
        return (bad[hit].sum() - 4 * (~bad[hit]).sum() + 1e-9) / max(1, bad.sum())

    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                max_rules: int = 12, max_conditions: int = 4, seed: int = 11) -> DecisionList:
    """Sequential covering over named statistics (equally long arrays) and labels (True: bad).

    Learning ends when no bad row is left, after ``max_rules`` rules, or when
    the share of bad rows under a new rule falls below ``min_precision`` on
    the rows that pruned it or on all uncovered rows.
    """
    rng = np.random.default_rng(seed)
    rules: list[tuple[Condition, ...]] = []
    left = np.arange(len(bad))
    while len(rules) < max_rules and bad[left].any():
        mixed = rng.permutation(left)
        grow, prune = mixed[:len(mixed) * 2 // 3], mixed[len(mixed) * 2 // 3:]
        if not bad[grow].any():
            break
        part = {k: v[prune] for k, v in table.items()}
        rule = _prune(_grow({k: v[grow] for k, v in table.items()}, bad[grow], max_conditions), part, bad[prune])
        hit = _covered(rule, {k: v[left] for k, v in table.items()}, len(left))
        unseen = _covered(rule, part, len(prune))
        if not rule or not hit.any() or bad[left][hit].mean() < min_precision or (
                unseen.any() and bad[prune][unseen].mean() < min_precision):
            break
        rules.append(rule)
        left = left[~hit]
    return DecisionList(tuple(rules))


def train_rules(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000) -> DecisionList:
    """Learn from ``labels`` (doc_id, quality 0/1) and the statistics of their texts in ``docs``.

    Statistics are taken on the executors; at most ``max_documents`` rows of
    them, chosen by a hash of the ids, go to the driver.
    """
    counts = text_statistics("text")
    found = sampled_texts(docs, sample_ids(labels, "quality", max_documents), counts.alias("counts"))
    counted = {c: found["counts"].combine_chunks().field(c).to_numpy().astype(float) if len(found)
               else np.zeros(0) for c in COUNTS}
    table = {name: np.where(counted[under] > 0, counted[over] / np.maximum(counted[under], 1), 0.0)
             for name, (over, under) in SHARES.items()}
    return learn_rules(table, found["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: DecisionList, text: str = "text", min_words: int = 50,
          max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with one more column ``verdict``: a struct of COUNTS, base_failed, rule and kept.

    A text fails the base checks with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them in repeated three-word windows.
    ``rule`` is the number of the learned rule that rejects it, or 0.  A
    column named ``verdict`` that ``docs`` already has is replaced.
    """
    counted = docs.withColumn("verdict", text_statistics(F.col(text)))
    counts = F.col("verdict")
    failed = ((counts["n_words"] < min_words)
              | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
    rule = rules.rule_number(counts)
    return counted.withColumn("verdict", F.struct(
        *[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"), rule.alias("rule"),
        (~failed & (rule == 0)).alias("kept")))
