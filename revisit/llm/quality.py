"""Document quality from raw bytes: a convolutional network over the whole text.

Learned filters read overlapping chunks of 32 bytes, 16 bytes apart, through a learned
8-number code for each byte value.  Each chunk also carries its repetition, the largest
share of its bytes that equal the byte a fixed distance earlier.  Every filter keeps its
largest response in the document, and one logistic unit joins these into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.texts import add_columns, per_text, pieces, remainder

BLOCK, CODE, FILTERS, LAGS = 16, 8, 16, range(3, 33)


class Network(NamedTuple):
    code: np.ndarray  # byte value -> CODE numbers
    filters: np.ndarray  # (2 * BLOCK * CODE, FILTERS)
    repeat: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, modulus: int, held_out: int, per_class: int, max_chars: int
) -> DataFrame:
    """Up to ``per_class`` labelled texts of either class, as ``(text, label)``.

    Documents whose id has CRC-32 remainder ``held_out`` are left out, as are texts longer
    than ``max_chars``, so the sample has a size bound of its own.  The choice follows a
    hash of the id, hence reruns agree.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~remainder("doc_id", modulus).isin(held_out, -1))
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(per_class)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id").orderBy("doc_id").drop("doc_id")


def _padded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in whole blocks, one empty block after each, and the first block of each text."""
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK) + 1
    blocks[sizes == 0] = 2
    first = np.concatenate([[0], np.cumsum(blocks)])
    out = np.zeros(first[-1] * BLOCK, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - starts[:-1], sizes)] = data
    return out, first


def _repetition(padded: np.ndarray) -> np.ndarray:
    """For each chunk, the largest share of bytes equal to the byte one fixed distance earlier."""
    best = np.zeros(len(padded) // BLOCK - 1, np.uint8)
    some = padded != 0
    same = np.zeros(len(padded), bool)
    for lag in LAGS:
        same[lag:] = (padded[lag:] == padded[:-lag]) & some[lag:]
        same[:lag] = False
        eight = same.view(np.uint64).reshape(-1, 2).sum(1)
        count = ((eight * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.uint8)
        np.maximum(best, count[:-1] + count[1:], out=best)
    return np.append(best, 0).astype(np.float32) / (2 * BLOCK)


def _responses(net: Network, padded: np.ndarray, first: np.ndarray, repetition: np.ndarray) -> np.ndarray:
    """Each filter's value at each chunk; a text's last block begins none."""
    rows = net.code[padded].reshape(-1, BLOCK * CODE)
    half = BLOCK * CODE
    out = rows @ net.filters[:half] + repetition[:, None] * net.repeat + net.bias
    out[:-1] += (rows @ net.filters[half:])[1:]
    out[first[1:] - 1] = -np.inf
    return out


def _probability(net: Network, peaks: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(peaks, 0) @ net.out + net.out_bias[0], -30, 30)))


def fit_network(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam on whole texts; a filter learns from the chunk where it peaks.

    Without labels of both classes the network answers the share of label 1 (0.5 for no labels).
    """
    rng = np.random.default_rng(seed)
    width = 2 * BLOCK * CODE
    net = Network(*(x.astype(np.float32) for x in (
        rng.normal(0, 0.5, (256, CODE)), rng.normal(0, 1 / np.sqrt(width), (width, FILTERS)), rng.normal(0, 0.5, FILTERS),
        np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1))))
    if len(set(np.asarray(labels).tolist())) < 2:
        share = float(np.mean(labels)) * 0.98 + 0.01 if len(labels) else 0.5
        return net._replace(out=np.zeros(FILTERS, np.float32), out_bias=np.array([np.log(share / (1 - share))], np.float32))
    labels = np.asarray(labels, np.float32)
    ready = []
    for text in texts:
        padded, first = _padded(*next(pieces(pa.array([text or ""]))))
        ready.append((padded, _repetition(padded)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net]
    step, spread = 0, np.arange(2 * BLOCK)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            padded = np.concatenate([ready[i][0] for i in chosen])
            repetition = np.concatenate([ready[i][1] for i in chosen])
            first = np.concatenate([[0], np.cumsum([len(ready[i][0]) // BLOCK for i in chosen])])
            values = _responses(net, padded, first, repetition)
            where = np.stack([a + values[a:b].argmax(0) for a, b in zip(first[:-1], first[1:])])
            peaks = np.take_along_axis(values, where, 0)
            error = (_probability(net, peaks) - labels[chosen]) / len(chosen)
            back = error[:, None] * net.out * (peaks > 0)
            seen = padded[where[:, :, None] * BLOCK + spread]
            codes = net.code[seen]
            to_code = np.zeros_like(net.code)
            np.add.at(to_code, seen, back[:, :, None, None] * net.filters.T.reshape(FILTERS, 2 * BLOCK, CODE))
            grads = (
                to_code, np.einsum("dk,dkw->wk", back, codes.reshape(len(chosen), FILTERS, -1)), (back * repetition[where]).sum(0),
                back.sum(0), np.maximum(peaks, 0).T @ error, error.sum(keepdims=True))
            step += 1
            for p, g, m in zip(net, grads, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                p -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-7)).astype(np.float32)
    return net


def score_quality(docs: DataFrame, net: Network, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score_col``: the chance, 0 to 1, that the text is of good quality.

    Null and empty texts get the network's answer for an empty document.
    """

    def compute(data, starts):
        padded, first = _padded(data, starts)
        peaks = per_text(_responses(net, padded, first, _repetition(padded)), first, np.maximum)
        return [_probability(net, peaks).astype(np.float64)]

    return add_columns(docs, [T.StructField(score_col, T.DoubleType())], compute, text_col)


def document_quality(spark, tables_dir: str, per_class: int = 1000, max_chars: int = 20_000) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third.

    The network is fitted on up to ``per_class`` labelled texts of either class of at most
    ``max_chars`` characters.  Returns ``doc_id, held_out, score, predicted``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sample = labelled_sample(docs, labels, "quality", 3, 1, per_class, max_chars).collect()
    net = fit_network([r.text for r in sample], np.array([r.label for r in sample]))
    scored = score_quality(docs.select("doc_id", "text"), net)
    return scored.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
