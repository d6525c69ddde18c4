"""Toxicity of whole texts, with scores that do not hang on who is mentioned.

A sparse logistic model reads which words, and which word beginnings of 4 to 7 bytes,
occur anywhere in a document.  In training, every labelled sentence that names a group of
people is copied with the name swapped for each of the other names and for a neutral
noun; the loss penalises any change of score between the copies.  A name that is common
in toxic examples thus gains no weight of its own, and neutral mentions stay clean.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.quality import labelled_sample
from revisit.llm.texts import add_columns, pieces, remainder, words

PREFIXES = (4, 5, 6, 7)

#: Interchangeable mentions; the first of each row is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees", "gays", "lesbians", "foreigners"),
    ("young", "black", "white", "asian", "african", "american", "mexican", "jewish", "muslim", "christian", "gay", "trans", "disabled", "old"),
    ("person", "woman", "man", "immigrant", "refugee", "lesbian", "foreigner"),
)

_ANY_TERM = re.compile(rf"\b(?:{'|'.join(t for group in IDENTITY_TERMS for t in group)})\b", re.I)


class Model(NamedTuple):
    keys: np.ndarray  # feature hashes in order
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash)`` of every word and word beginning, repeats included."""
    found = words(data, starts)
    text = found.texts()
    parts = [(text, found.hash)]
    for n in PREFIXES:
        which, hashes = found.prefix(n)
        parts.append((text[which], hashes))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _hashes(text: str) -> np.ndarray:
    return np.unique(features(*next(pieces(pa.array([text or ""]))))[1])


def swapped(text: str) -> list[tuple[str, str]]:
    """Each sentence of ``text`` that has an identity term, paired with its copies under every other term."""
    out = []
    if not _ANY_TERM.search(text or ""):
        return out
    for sentence in re.split(r"(?<=[.!?\n])", text):
        for group in IDENTITY_TERMS:
            for term in set(re.findall(rf"\b(?:{'|'.join(group)})\b", sentence, re.I)):
                out += [(sentence, re.sub(rf"\b{term}\b", other, sentence)) for other in group if other != term.lower()]
    return out


def fit_toxicity(
    texts: list[str], labels: np.ndarray, size: int = 1500, sparsity: float = 3e-4, fairness: float = 10.0, steps: int = 250
) -> Model:
    """Fit on whole texts, keeping the ``size`` features most unevenly spread over the labels.

    ``sparsity`` weighs the L1 penalty and ``fairness`` the squared score change of swapped
    sentences.  Without labels of both classes the answer is the share of label 1 (0 for no labels).
    """
    labels = np.asarray(labels, np.float64)
    if len(set(labels.tolist())) < 2:
        share = float(np.mean(labels)) * 0.98 + 0.01 if len(labels) else 0.01
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    rows = [_hashes(t) for t in texts]
    keys, where = np.unique(np.concatenate(rows), return_inverse=True)
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    toxic = np.bincount(where, labels[doc], len(keys))
    clean = np.bincount(where, 1 - labels[doc], len(keys))
    n1, n0 = labels.sum(), (1 - labels).sum()
    odds = np.log((toxic + 0.5) / (n1 - toxic + 0.5)) - np.log((clean + 0.5) / (n0 - clean + 0.5))
    sure = np.abs(odds) / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5) + 1 / (n1 - toxic + 0.5) + 1 / (n0 - clean + 0.5))
    # Most swaps change the same few features, so each distinct change is kept once with its number.
    pairs = Counter()
    for text in texts:
        for a, b in swapped(text):
            a, b = _hashes(a), _hashes(b)
            pairs[np.setdiff1d(a, b).tobytes(), np.setdiff1d(b, a).tobytes()] += 1
    names = np.unique(np.frombuffer(b"".join(part for pair in pairs for part in pair), np.uint64))
    best = np.sort(np.union1d(keys[np.argsort(-sure, kind="stable")[:size]], names))
    column = np.searchsorted(best, keys).clip(0, len(best) - 1)
    column[best[column] != keys] = -1
    seen = column[where] >= 0
    x = np.zeros((len(rows), len(best)), np.float32)
    x[doc[seen], column[where][seen]] = 1
    return _descend(best, x, labels, _changes(pairs, best), sparsity, fairness, steps)


class Changes(NamedTuple):
    """A sparse matrix of feature changes, a row for each distinct one, with their numbers."""

    row: np.ndarray
    column: np.ndarray
    sign: np.ndarray
    count: np.ndarray
    width: int

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """The gradient of half the mean squared score change under ``weights``."""
        if not len(self.count):
            return np.zeros(self.width, np.float32)
        score = np.bincount(self.row, self.sign * weights[self.column], len(self.count)) * self.count
        return (np.bincount(self.column, self.sign * score[self.row], self.width) / self.count.sum()).astype(np.float32)


def _changes(pairs: Counter, keys: np.ndarray) -> Changes:
    parts = [(np.frombuffer(side, np.uint64), i, sign) for i, pair in enumerate(pairs) for side, sign in zip(pair, (1.0, -1.0))]
    sizes = [len(side) for side, _, _ in parts]
    column = np.searchsorted(keys, np.concatenate([side for side, _, _ in parts])) if parts else np.zeros(0, np.int64)
    row, sign = (np.repeat(np.array([part[k] for part in parts], kind), sizes) for k, kind in ((1, np.int64), (2, np.float64)))
    return Changes(row, column, sign, np.array(list(pairs.values()), np.float64), len(keys))


def _descend(keys, x, labels, change, sparsity, fairness, steps) -> Model:
    """Accelerated proximal gradient; classes weigh the same."""
    each = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (each * (x @ v)) / 4 + 2 * fairness * change.spread(v)
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    rate = 1 / (1.1 * top + 0.25)
    w, bias = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_bias, t = w, bias, 1.0
    for _ in range(steps):
        error = each * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - labels)
        grad = x.T @ error + 2 * fairness * change.spread(ahead)
        new = ahead - rate * grad
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = ahead_bias - rate * float(error.sum())
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / t_next * (new - w), new_bias + (t - 1) / t_next * (new_bias - bias)
        w, bias, t = new, new_bias, t_next
    used = w != 0
    return Model(keys[used], w[used].astype(np.float64), bias)


def score_toxicity(docs: DataFrame, model: Model, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score_col``: the chance, 0 to 1, that the text is toxic.

    A null or empty text has no features and gets the model's base rate.
    """
    low = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[model.keys & low] = True

    def compute(data, starts):
        text, hashes = features(data, starts)
        hit = maybe[hashes & low]
        text, hashes = text[hit], hashes[hit]
        score = np.full(len(starts) - 1, model.bias)
        if len(hashes):
            at = np.searchsorted(model.keys, hashes).clip(0, len(model.keys) - 1)
            known = model.keys[at] == hashes
            once = np.unique(text[known] * len(model.keys) + at[known])
            np.add.at(score, once // len(model.keys), model.weights[once % len(model.keys)])
        return [1 / (1 + np.exp(-np.clip(score, -30, 30)))]

    return add_columns(docs, [T.StructField(score_col, T.DoubleType())], compute, text_col)


def learned_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000) -> Model:
    """The model fitted on up to ``per_class`` labelled texts of either class outside the held-out fifth."""
    sample = labelled_sample(docs, labels, "toxic", 5, 0, per_class, max_chars).collect()
    return fit_toxicity([r.text for r in sample], np.array([r.label for r in sample]))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learned_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
