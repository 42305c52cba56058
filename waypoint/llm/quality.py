"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, while junk may fill a part of one.  A
document is therefore a bag of passages: each passage is encoded, gated
attention weighs the passages, and the weighted sum is scored:

    h = relu(x A),  a = softmax_passages((tanh(h V) * sigmoid(h U)) w),
    score = sigmoid((sum a h) c)

Every passage of a text counts, however long the text is.  A passage is
described by the shares of its kinds of bytes (each ASCII punctuation mark
is a kind of its own) and of words equal to the word before.  A null text
counts as empty; an empty text has one empty passage.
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

PASSAGE_BYTES = 512

#: Kinds of bytes: 0 other control, 1 blank, 2 newline, 3 digit, 4 upper case, 5 lower case, 6 non-ASCII,
#: then one for each ASCII punctuation mark.
KINDS = np.zeros(256, np.int64)
KINDS[[32, 9]], KINDS[10] = 1, 2
KINDS[48:58], KINDS[65:91], KINDS[97:123], KINDS[128:] = 3, 4, 5, 6
_MARKS = [c for c in range(33, 127) if not KINDS[c]]
KINDS[_MARKS] = np.arange(7, 7 + len(_MARKS))
N_KINDS = 7 + len(_MARKS)
WIDTH = N_KINDS + 2


def passages(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(features, text number) of all passages of a block, in order."""
    data, starts = joined(block)
    lengths = np.diff(starts) - 1
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(block)), counts)
    body = data[8:starts[-1]]
    text_of = np.repeat(np.arange(len(block)), lengths + 1)
    at = np.arange(len(body)) - (starts[:-1] - 8)[text_of]
    inside = at < lengths[text_of]
    passage = first[text_of] + at // PASSAGE_BYTES
    hist = np.bincount(passage[inside] * N_KINDS + KINDS[body[inside]],
                       minlength=first[-1] * N_KINDS).reshape(-1, N_KINDS)
    words = Words(data, starts)
    where = first[words.text] + (words.begin - starts[words.text]) // PASSAGE_BYTES
    keys = words.keys()
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (words.text[1:] == words.text[:-1])
    n_words = np.bincount(where, minlength=first[-1])
    out = np.empty((first[-1], WIDTH), np.float32)
    out[:, :N_KINDS] = np.sqrt(hist / np.maximum(1, hist.sum(1, keepdims=True)))
    out[:, N_KINDS] = np.bincount(where, again, first[-1]) / np.maximum(1, n_words)
    out[:, N_KINDS + 1] = hist.sum(1) / PASSAGE_BYTES
    return out, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights A, V, U, w, c of the module's formula; the last row of A and entry of c are biases."""

    A: np.ndarray
    V: np.ndarray
    U: np.ndarray
    w: np.ndarray
    c: np.ndarray

    def forward(self, x: np.ndarray, owner: np.ndarray, n: int) -> tuple:
        h = np.maximum(x @ self.A[:-1] + self.A[-1], 0)
        t, g = np.tanh(h @ self.V), _sigmoid(h @ self.U)
        e = (t * g) @ self.w
        top = np.full(n, -np.inf)
        np.maximum.at(top, owner, e)
        a = np.exp(e - top[owner])
        a /= np.bincount(owner, a, n)[owner]
        z = np.zeros((n, h.shape[1]))
        np.add.at(z, owner, a[:, None] * h)
        return h, t, g, a, z, _sigmoid(z @ self.c[:-1] + self.c[-1])

    def scores(self, texts: pa.Array) -> pa.Array:
        out = [self.forward(*passages(block), len(block))[-1] for block in text_blocks(texts)]
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    def column(self, text: str | Column = "text") -> Column:
        """The score of a text column, 0 to 1; higher is likelier of good quality."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield model.scores(texts)

        return score(text)


def fit_attention(texts: list[bytes], good: np.ndarray, hidden: int = 16, gates: int = 8,
                  steps: int = 2000, batch: int = 64, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Fit by Adam on the log loss of document labels (1 good, 0 bad), in about ``steps`` batches."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.3, (WIDTH + 1, hidden)), rng.normal(0, 0.3, (hidden, gates)),
                         rng.normal(0, 0.3, (hidden, gates)), rng.normal(0, 0.3, gates),
                         rng.normal(0, 0.3, hidden + 1))
    if not texts:
        model.c[...] = 0  # every score is 0.5
        return model
    bags = []
    for block in text_blocks(pa.array(texts, pa.binary())):
        x, owner = passages(block)
        bags += np.split(x, np.flatnonzero(np.diff(owner)) + 1)
    names = ("A", "V", "U", "w", "c")
    moment = {k: np.zeros_like(getattr(model, k)) for k in names}
    square = {k: np.zeros_like(getattr(model, k)) for k in names}
    step, epochs = 0, max(1, round(steps * batch / len(bags)))
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.concatenate([bags[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
            h, t, g, a, z, p = model.forward(x, owner, len(chosen))
            dy = (p - good[chosen]) / len(chosen)
            dz = dy[:, None] * model.c[:-1]
            by_h = (dz[owner] * h).sum(1)
            de = a * (by_h - np.bincount(owner, a * by_h, len(chosen))[owner])
            dtg = de[:, None] * model.w
            dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
            dh = (a[:, None] * dz[owner] + dt @ model.V.T + dg @ model.U.T) * (h > 0)
            grads = {"A": np.vstack([x.T @ dh, dh.sum(0)]), "V": h.T @ dt, "U": h.T @ dg,
                     "w": (t * g).T @ de, "c": np.append(z.T @ dy, dy.sum())}
            step += 1
            pace = rate * (1 - epoch / epochs)
            for k in names:
                grad = grads[k] + 1e-5 * getattr(model, k)
                moment[k] = 0.9 * moment[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad ** 2
                getattr(model, k)[...] -= pace * (moment[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 5000) -> QualityModel:
    """Fit from ``labels`` (doc_id, quality 0/1) and the texts of ``docs`` (doc_id, text).

    At most ``max_documents`` labelled texts, chosen by a hash of their ids,
    go to the driver, which holds only their passages' features.
    """
    found = sampled_texts(docs, sample_ids(labels, "quality", max_documents))
    return fit_attention(found["text"].cast(pa.binary()).to_pylist(),
                         found["label"].to_numpy().astype(float))
