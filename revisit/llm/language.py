"""Language of whole texts by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier per position reads the
text's 4-byte sequences and predicts that bit; a language's loss is the sum of logistic
losses of its codeword under the predicted margins, so sure bits outvote unsure ones.
The least loss wins, and a text whose two best codewords are nearly level is ambiguous.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.texts import add_columns, folded, per_text, pieces, remainder

BUCKETS = 1 << 16
UNKNOWN = "und"


class Codes(NamedTuple):
    languages: list[str]
    words: np.ndarray  # (language, bit) of +1 and -1
    weights: np.ndarray  # (n-gram bucket, bit); the last row is zero
    scale: float


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """Codewords for ``n`` classes.

    Up to 6 classes use every distinct two-way split; more use the best of 200 random
    codes, by the smallest distance between two codewords.
    """
    if n <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, n - 1)) if -1 in rest]
        return np.array(splits or [(1,)], np.float32).T
    rng = np.random.default_rng(seed)
    bits = 8 * int(np.ceil(np.log2(n)))

    def worst(code):
        return (code @ code.T - 2 * bits * np.eye(n)).max()

    return min((rng.choice([-1.0, 1.0], (n, bits)).astype(np.float32) for _ in range(200)), key=worst)


def _buckets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bucket of the 4 bytes from each position; ``BUCKETS`` where they would leave the text."""
    small = folded(data).astype(np.uint32)
    out = np.full(len(data), BUCKETS, np.int64)
    if len(data) >= 4:
        four = small[:-3] | small[1:-2] << np.uint32(8) | small[2:-1] << np.uint32(16) | small[3:] << np.uint32(24)
        out[:-3] = (four * np.uint32(2654435761)) >> np.uint32(16)
    for back in (1, 2, 3):
        at = starts[1:] - back
        out[at[at >= starts[:-1]]] = BUCKETS
    return out


def fit_codes(texts: list[str], languages: list[str]) -> Codes:
    """Fit the bit classifiers: log ratios of smoothed n-gram shares on either side of each split."""
    names = sorted(set(languages))
    counts = np.ones((len(names), BUCKETS)) * 0.1
    rows = []
    for text, language in zip(texts, languages):
        at = _buckets(*next(pieces(pa.array([text or ""]))))
        rows.append(at)
        counts[names.index(language)] += np.bincount(at, minlength=BUCKETS + 1)[:-1]
    words = codewords(len(names))
    weights = np.zeros((BUCKETS + 1, words.shape[1] if len(names) else 1), np.float32)
    if len(names) > 1:
        shares = counts / counts.sum(1, keepdims=True)
        for bit, side in enumerate(words.T):
            weights[:-1, bit] = np.log(shares[side > 0].mean(0)) - np.log(shares[side < 0].mean(0))
    margins = [np.abs(weights[at].mean(0)).mean() for at in rows if len(at)]
    return Codes(names, words, weights, 4 / max(1e-6, float(np.mean(margins))) if margins else 1.0)


def identify(docs: DataFrame, codes: Codes, text_col: str = "text", level: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text.

    A text without a letter, or null, is ``und`` with score 0.  ``ambiguous`` marks a best
    score under ``level``.  Existing columns of these names are replaced.
    """
    names = np.array([*codes.languages, UNKNOWN], object)

    def compute(data, starts):
        at = _buckets(data, starts)
        sums = per_text(codes.weights[at], starts)
        count = np.maximum(per_text((at < BUCKETS).astype(np.int64), starts), 1)
        margins = codes.scale * sums / count[:, None]
        best, score = np.full(len(count), len(codes.languages)), np.zeros(len(count))
        if codes.languages:
            loss = np.logaddexp(0, -codes.words[None] * margins[:, None]).sum(2)
            chance = np.exp(loss.min(1, keepdims=True) - loss)
            best, score = loss.argmin(1), 1 / chance.sum(1)
        plain = per_text((folded(data) - np.uint8(97) < 26).astype(np.int64), starts)
        for i in np.flatnonzero(plain == 0):
            if not any(map(str.isalpha, data[starts[i] : starts[i + 1]].tobytes().decode("utf-8", "replace"))):
                best[i], score[i] = len(codes.languages), 0.0
        return [pa.array(names[best].tolist(), pa.string()), score.astype(np.float64), (score < level) & (best < len(codes.languages))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    return add_columns(docs, fields, compute, text_col)


def document_language(spark, tables_dir: str, per_language: int = 300, max_chars: int = 20_000) -> DataFrame:
    """Predicted language of every document.

    The codes are fitted on up to ``per_language`` texts of each language, of at most
    ``max_chars`` characters, outside the held-out quarter.  Returns ``doc_id, held_out,
    lang_pred, score, ambiguous``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    known = docs.where(F.col("lang").isNotNull() & ~remainder("doc_id", 4).isin(2, -1))
    # Ranked by ids only, so no text is shuffled; a hashed slice keeps one task's share of a language small.
    order = F.struct(F.xxhash64("doc_id").alias("h"), F.col("doc_id"))
    rank = Window.partitionBy("lang", "part").orderBy("h.h")
    short = known.where(F.length("text") <= max_chars).select("lang", order.alias("h"), F.pmod(F.hash("doc_id"), F.lit(64)).alias("part"))
    firsts = short.withColumn("n", F.row_number().over(rank)).where(F.col("n") <= per_language)
    final = Window.partitionBy("lang").orderBy("h.h")
    chosen = firsts.withColumn("n", F.row_number().over(final)).where(F.col("n") <= per_language)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select(F.col("h.doc_id").alias("doc_id"), "lang")), "doc_id")
    sample = sorted(sample.collect(), key=lambda r: r.doc_id)
    codes = fit_codes([r.text for r in sample], [r.lang for r in sample])
    return identify(docs.select("doc_id", "text"), codes).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
