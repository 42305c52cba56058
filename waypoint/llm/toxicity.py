"""Toxicity by non-negative positive-unlabelled learning.

Moderators confirm toxic texts; nobody confirms that the rest is clean.  So a
linear classifier is fitted on confirmed toxic texts against unlabelled ones
with the non-negative risk estimator

    R = p * R_pos(+1) + max(0, R_unl(-1) - p * R_pos(-1))

where ``p`` is the share of toxic texts among all.  When the second term
falls below zero the fit would learn to call hidden toxic texts clean, and
the step goes against its gradient instead.

A text is the set of its words and of their first 4 to 7 bytes, hashed, so
one insult counts alike in a short and in a very long text, and inflected
forms share weight.  Texts are scored whole.  A null text counts as empty;
an empty text gets the score of a text without any known feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from waypoint.llm.samples import sample_ids, sampled_texts
from waypoint.llm.textarrays import Words, joined, text_blocks

BITS = 20
STEMS = (4, 5, 6, 7)


def _features(block: list[bytes], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hashed feature) pairs of a block, of the features in ``keep`` only."""
    words = Words(*joined(block))
    shift = np.uint64(64 - BITS)
    found = []
    for which, keys in [(None, words.keys()), *(words.stems(k) for k in STEMS)]:
        slots = (keys >> shift).astype(np.int64)
        texts = words.text if which is None else words.text[which]
        if keep is not None:
            used = keep[slots]
            slots, texts = slots[used], texts[used]
        found.append(texts << BITS | slots)
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights by hashed feature; ``slots`` lists those that are not zero."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS, np.float32)
        table[self.slots] = self.weights
        keep, out = table != 0, []
        for block in text_blocks(texts):
            text, slot = _features(block, keep)
            out.append(np.bincount(text, table[slot], len(block)) + self.bias)
        return pa.array(_sigmoid(np.concatenate(out)) if out else np.zeros(0), pa.float64())

    def column(self, text: str | Column = "text") -> Column:
        """The score of a text column, 0 to 1; higher is likelier toxic."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield model.scores(texts)

        return score(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_nnpu(positive: list[bytes], unlabelled: list[bytes], prior: float,
             steps: int = 600, rate: float = 0.05, shrink: float = 1e-3,
             min_excess: float = 3.0) -> ToxicityModel:
    """Fit on confirmed toxic and unlabelled texts; ``prior`` is the toxic share among the unlabelled.

    Features stay out unless positive texts have them more often than texts in
    general by ``min_excess`` standard errors; rare words that a few toxic
    texts share by chance would blur the scores of long clean texts.  Without positives every score is ``prior``.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), start)
    pairs = []
    for texts in (positive, unlabelled):
        parts, base = [], 0
        for block in text_blocks(pa.array(texts, pa.binary())):
            text, slot = _features(block)
            parts.append((text + base, slot))
            base += len(block)
        pairs.append(tuple(np.concatenate(x) for x in zip(*parts, strict=True)))
    (pos_text, pos_slot), (unl_text, unl_slot) = pairs
    in_pos = np.bincount(pos_slot, minlength=1 << BITS) / len(positive)
    in_unl = np.bincount(unl_slot, minlength=1 << BITS) / len(unlabelled)
    # Standard errors by which toxic texts have a feature more often than texts in general.
    expected = in_unl * len(positive)
    excess = (in_pos * len(positive) - expected) / np.sqrt(expected + 1)
    slots = np.flatnonzero(excess >= min_excess)
    number = np.full(1 << BITS, -1)
    number[slots] = np.arange(len(slots))

    def kept(text, slot):
        col = number[slot]
        return text[col >= 0], col[col >= 0]

    pos, unl = kept(pos_text, pos_slot), kept(unl_text, unl_slot)
    w, b = np.zeros(len(slots)), start
    moment, square = np.zeros(len(slots) + 1), np.zeros(len(slots) + 1)

    def forward(rows, count):
        return np.bincount(rows[0], w[rows[1]], count) + b

    def gradient(rows, by_text):
        return np.append(np.bincount(rows[1], by_text[rows[0]], len(slots)), by_text.sum())

    for step in range(1, steps + 1):
        p, u = _sigmoid(forward(pos, len(positive))), _sigmoid(forward(unl, len(unlabelled)))
        clean_risk = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
        as_clean = gradient(unl, u / len(unlabelled)) - prior * gradient(pos, p / len(positive))
        if clean_risk >= 0:
            grad = prior * gradient(pos, (p - 1) / len(positive)) + as_clean
        else:
            grad = -as_clean
        moment = 0.9 * moment + 0.1 * grad
        square = 0.999 * square + 0.001 * grad ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - rate * shrink * 10, 0)
        b -= move[-1]
    strong = np.abs(w) > 0.02
    return ToxicityModel(slots[strong], w[strong].astype(np.float32), float(b))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 3000,
                   max_unlabelled: int = 9000, prior: float | None = None) -> ToxicityModel:
    """Fit from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    At most ``max_positive`` confirmed toxic and ``max_unlabelled`` other
    texts, chosen by a hash of their ids, go to the driver.  The labels of
    the unlabelled texts are not used but for ``prior``, which defaults to
    the toxic share among ``labels``.
    """
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = sample_ids(labels.filter("toxic = 1"), "toxic", max_positive)
    unlabelled = sample_ids(docs.select("doc_id", F.lit(-1).alias("toxic")), "toxic", max_unlabelled)
    found = sampled_texts(docs, toxic.unionByName(unlabelled))
    texts, kinds = found["text"].cast(pa.binary()).to_pylist(), found["label"].to_pylist()
    return fit_nnpu([t for t, k in zip(texts, kinds, strict=True) if k == 1],
                    [t for t, k in zip(texts, kinds, strict=True) if k != 1], prior)
