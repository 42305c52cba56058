"""Language identification by a byte convolutional network.

A text is cut into windows of a fixed number of bytes, the whole of it.  In
each window, filters of several widths slide over embedded bytes, each
filter keeps its highest answer (max pooling), and a softmax names the
language.  A text's answer is the mean over its windows, weighed by their
letters.  Bytes other than letters are read as blanks, so that numbers,
marks and case tell nothing.  Its certainty is the mean of what each window
gives its own best language, so a text in several languages can be certain
although none of them has a high score.

A text that is null or without a letter is ``und`` with score and certainty 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from waypoint.llm.samples import sample_ids, sampled_texts
from waypoint.llm.textarrays import FOLDED, joined, text_blocks

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
_ANY_LETTER = regex.compile(r"\p{L}")


def has_letter(text: bytes) -> bool:
    """Whether the text has a letter of any script."""
    return text.upper() != text.lower() or bool(_ANY_LETTER.search(text.decode("utf-8", "replace")))


def windows(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes by window, text number); windows cover each text and are filled up with zeros."""
    data, starts = joined(block)
    lengths = np.diff(starts) - 1
    counts = np.maximum(1, -(-lengths // WINDOW))
    owner = np.repeat(np.arange(len(block)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + nth * WINDOW
    here = at[:, None] + np.arange(WINDOW)
    inside = here < (starts[owner] + lengths[owner])[:, None]
    return np.where(inside, FOLDED[data[np.minimum(here, len(data) - 1)]], 0), owner


@dataclass
class LanguageModel:
    """Byte embedding, convolution filters (rows: width x embedding) and softmax weights."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(unfolded input, highest answers, their positions) of a batch of windows."""
        n, size, widest = len(rows), self.embedding.shape[1], max(WIDTHS)
        padded = np.zeros((n, WINDOW + widest - 1), np.uint8)
        padded[:, :WINDOW] = rows
        x = self.embedding[padded]
        spread = np.lib.stride_tricks.as_strided(
            x, (n, WINDOW, widest * size), (x.strides[0], x.strides[1], x.itemsize)).copy()
        y = (spread.reshape(-1, widest * size) @ self.filters).reshape(n, WINDOW, -1)
        return spread, y, padded

    def window_posteriors(self, rows: np.ndarray, step: int = 64) -> np.ndarray:
        out = np.empty((len(rows), len(self.languages)), np.float32)
        for at in range(0, len(rows), step):
            top = np.maximum(self.pooled(rows[at:at + step])[1].max(1) + self.bias, 0)
            out[at:at + step] = _softmax(top @ self.out[:-1] + self.out[-1])
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        names, scores, certain = [], [], []
        for block in text_blocks(texts):
            rows, owner = windows(block)
            weight = (rows != 0).sum(1) + 1e-3
            mean = np.zeros((len(block), len(self.languages)))
            posteriors, total = self.window_posteriors(rows), np.bincount(owner, weight, len(block))
            np.add.at(mean, owner, posteriors * weight[:, None])
            mean /= total[:, None]
            sure = np.bincount(owner, posteriors.max(1) * weight, len(block)) / total
            known = np.array([has_letter(text) for text in block])
            best = mean.argmax(1)
            names += [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip(mean.max(1), 0, 1), 0))
            certain.append(np.where(known, np.clip(sure, 0, 1), 0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), *[
                pa.array(np.concatenate(x) if x else np.zeros(0), pa.float64()) for x in (scores, certain)]],
            names=["language", "score", "certainty"])

    def column(self, text: str | Column = "text") -> Column:
        """struct(language, score, certainty) of a text column."""
        model = self

        @F.arrow_udf("language string, score double, certainty double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield model.predict(texts)

        return identify(text)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_network(texts: list[bytes], languages: list[str], per_text: int = 3, size: int = 8,
                filters: int = 12, epochs: int = 6, batch: int = 32, rate: float = 0.01,
                seed: int = 3) -> LanguageModel:
    """Fit by Adam on up to ``per_text`` windows, drawn at random, of each labelled text.

    Short texts are drawn too, and half of the windows are cut short, so that
    a few words are enough for an answer.
    """
    names = sorted(set(languages)) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    widest = max(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(widest)[:, None] < w, filters, 1) for w in WIDTHS], 1)
    mask = np.repeat(mask, size, 0).astype(np.float32)
    total = filters * len(WIDTHS)
    model = LanguageModel(names, rng.normal(0, 0.5, (256, size)).astype(np.float32),
                          (rng.normal(0, 0.3, (widest * size, total)) * mask).astype(np.float32),
                          np.zeros(total, np.float32),
                          rng.normal(0, 0.1, (total + 1, len(names))).astype(np.float32))
    rows, truth = [], []
    at = 0
    for block in text_blocks(pa.array(texts, pa.binary())):
        own, owner = windows(block)
        pick = np.argsort(owner + rng.random(len(owner)))
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        pick = pick[nth < per_text]
        rows.append(own[pick])
        truth += [names.index(languages[at + i]) for i in owner[pick]]
        at += len(block)
    if not rows:
        return model
    rows, truth = np.concatenate(rows), np.array(truth)
    useful = (rows != 0).any(1)
    rows, truth = rows[useful], truth[useful]
    short = rng.random(len(rows)) < 0.5
    cut = np.where(short, rng.integers(8, WINDOW, len(rows)), WINDOW)
    rows = np.where(np.arange(WINDOW) < cut[:, None], rows, 0)
    keys = ("embedding", "filters", "bias", "out")
    moment = {k: np.zeros_like(getattr(model, k)) for k in keys}
    square = {k: np.zeros_like(getattr(model, k)) for k in keys}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            n = len(chosen)
            spread, y, padded = model.pooled(rows[chosen])
            where = y.argmax(1)
            top = np.take_along_axis(y, where[:, None], 1)[:, 0] + model.bias
            hidden = np.maximum(top, 0)
            p = _softmax(hidden @ model.out[:-1] + model.out[-1])
            p[np.arange(n), truth[chosen]] -= 1
            p /= n
            dtop = (p @ model.out[:-1].T) * (top > 0)
            seen = spread[np.arange(n)[:, None], where]
            dx = (dtop[:, :, None] * model.filters.T).reshape(n, total, widest, size)
            dembed = np.zeros_like(model.embedding)
            np.add.at(dembed, padded[np.arange(n)[:, None, None], where[:, :, None] + np.arange(widest)], dx)
            grads = {"out": np.vstack([hidden.T @ p, p.sum(0)]), "bias": dtop.sum(0), "embedding": dembed,
                     "filters": np.einsum("nf,nfk->kf", dtop, seen) * mask}
            step += 1
            pace = rate * (1 - epoch / epochs)
            for k in keys:
                moment[k] = 0.9 * moment[k] + 0.1 * grads[k]
                square[k] = 0.999 * square[k] + 0.001 * grads[k] ** 2
                getattr(model, k)[...] -= pace * (moment[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_language(docs: DataFrame, max_each: int = 1000) -> LanguageModel:
    """Fit from the texts and languages of ``docs`` (doc_id, text, lang).

    At most ``max_each`` texts of each language, chosen by a hash of their
    ids, go to the driver.
    """
    ids = sample_ids(docs, "lang", max_each, each=True)
    found = sampled_texts(docs, ids)
    return fit_network(found["text"].cast(pa.binary()).to_pylist(), found["label"].to_pylist())
