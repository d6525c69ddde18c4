"""Whitened embeddings from leading principal components, by a block Jacobi-Davidson method.

The covariance matrix is never formed.  The method only asks for its product with a few
vectors, which is one Spark job over the distinct rows: every task centres its rows exactly,
multiplies, and returns a sum of fixed size.  The driver keeps a small subspace.  In each
step the Ritz pairs of that subspace are tested; pairs whose residual has reached double
precision are locked.  For the others a correction equation, projected away from everything
found so far, is solved by a few MINRES steps, all right-hand sides sharing each product.
The corrections widen the subspace.

Entries are whole numbers (embeddings are scaled and rounded first), so sums and distances
from the mean are exact however far the mean lies from zero.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.texts import saved

#: Residuals under this share of the largest eigenvalue, times the root of the dimension, are rounding.
ROUNDING = 32 * np.finfo(float).eps


class Population(NamedTuple):
    """The distinct vectors a whitening is fitted on: their number, sums per dimension and total variance."""

    rows: DataFrame
    n: int
    sums: np.ndarray
    variance: float

    def centred(self, x: pa.Array) -> np.ndarray:
        """``n * x - sums`` for each vector: the exact distance from the mean, times ``n``."""
        return np.array(x.flatten(), np.int64).reshape(-1, len(self.sums)) * self.n - self.sums

    def product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix (divisor ``n``) times the columns of ``vectors``."""
        n, centred = self.n, self._replace(rows=None).centred

        def run(batches):
            total = np.zeros(vectors.shape)
            for batch in batches:
                x = centred(batch.column(0)) / n
                total += x.T @ (x @ vectors)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "value"])

        parts = self.rows.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        out = np.zeros(vectors.size)
        for cell, value in parts:
            out[cell] = value / n
        return out.reshape(vectors.shape)


def population(vectors: DataFrame, size: int) -> Population:
    """The distinct ``x`` of ``vectors``, all of ``size`` entries, with exact totals."""
    rows = saved(vectors.select("x").distinct(), "distinct")
    entry = F.col("c").cast("decimal(38,0)")
    totals = rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.count("i").alias("n"), F.sum("c").cast("decimal(38,0)").alias("s"), F.sum(entry * entry).alias("q"))
    totals = {r.i: (r.n, int(r.s), int(r.q)) for r in totals.collect()}
    n = totals[0][0]
    variance = sum((n * q - s * s) / n**2 for _, s, q in totals.values())
    return Population(rows, n, np.array([totals[i][1] for i in range(size)], np.int64), variance)


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``b``; ``apply`` takes all columns at once."""
    beta, before, w, w_before = np.zeros(b.shape[1]), np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    left = np.linalg.norm(b, axis=0)
    v = b / np.where(left > 0, left, 1)
    c, c_before, s, s_before = np.ones_like(left), np.ones_like(left), np.zeros_like(left), np.zeros_like(left)
    x = np.zeros_like(b)
    for _ in range(steps):
        ahead = apply(v)
        alpha = (v * ahead).sum(0)
        ahead = ahead - alpha * v - beta * before
        beta_ahead = np.linalg.norm(ahead, axis=0)
        delta = c * alpha - c_before * s * beta
        rho = np.hypot(delta, beta_ahead)
        rho = np.where(rho > 0, rho, 1)
        w, w_before = (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / rho, w
        c, c_before, s, s_before = delta / rho, c, beta_ahead / rho, s
        x = x + c * left * w
        left = -s * left
        before, v, beta = v, ahead / np.where(beta_ahead > 0, beta_ahead, 1), beta_ahead
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner: int = 4, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns.  Raises ``RuntimeError`` when a
    residual stays above double precision for all ``rounds``.
    """
    rng = np.random.default_rng(7)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(rng.normal(size=(size, min(size, count + 4))))[0]
    image = product(basis)
    for _ in range(rounds):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        most = ROUNDING * np.sqrt(size) * max(theta[0], *values, 0)
        # Nothing is left to add once the subspace is the whole space.
        right = (np.linalg.norm(residual, axis=0) <= most) | (len(values) + basis.shape[1] >= size)
        new = wanted if right.all() else int(right.argmin())
        locked, values = np.hstack([locked, basis[:, :new]]), np.append(values, theta[:new])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, residual, theta = basis[:, new:], image[:, new:], residual[:, new:], theta[new:]
        open_ = ~right[new:]
        basis, image = basis[:, : 4 * count], image[:, : 4 * count]
        found = np.hstack([locked, basis])
        shift = theta[: len(open_)][open_]

        def away(x: np.ndarray) -> np.ndarray:
            x = x - found @ (found.T @ x)
            return x - found @ (found.T @ x)

        more = away(minres(lambda x: away(product(x) - x * shift), away(-residual[:, open_]), inner))
        more = np.linalg.qr(np.hstack([more, away(rng.normal(size=(size, 1)))]))[0][:, : size - found.shape[1]]
        more = np.linalg.qr(away(more))[0]
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
    raise RuntimeError(f"{count - len(values)} of {count} components did not reach double precision in {rounds} rounds")


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each of ``vectors(x, ...)`` by its leading components, scaled to unit variance.

    ``x`` holds whole numbers, none of them null.  The components are fitted on every distinct
    vector once.  Adds ``n`` (the distinct vectors), ``deviation`` (the exact sum of
    ``(n x - sums)**2``), the array ``whitened``, ``explained`` (each component's share of the
    variance) and ``identity_error`` (the largest entry by which the covariance of the whitened
    vectors misses the identity).  Components without variance are left out, so equal vectors
    have none.  Vectors of different lengths are populations of their own.  Empty vectors, and
    null ones, are dropped.
    """
    vectors = saved(vectors.where(F.size("x") > 0), "vectors")
    fields = "n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    added = T.StructType.fromDDL(fields)
    keep = [c for c in vectors.columns if c != "x" and c not in added.names]
    schema = T.StructType([vectors.schema[c] for c in keep] + added.fields)
    out = vectors.sparkSession.createDataFrame([], schema)
    for size in sorted(r[0] for r in vectors.select(F.size("x")).distinct().collect()):
        some = vectors.where(F.size("x") == size)
        fit = population(some, size)
        values, axes = leading_eigenpairs(fit.product, size, min(components, size))
        real = values > 1e-12 * max(fit.variance, 1e-300)
        values, scaled = values[real], axes[:, real] / np.sqrt(values[real])
        error = float(np.abs(scaled.T @ fit.product(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
        out = out.unionByName(some.select(*keep, "x").mapInArrow(_whitener(fit._replace(rows=None), scaled, values / (fit.variance or 1), error, keep), schema))
    return out


def _whitener(fit: Population, scaled: np.ndarray, explained: np.ndarray, error: float, keep: list[str]):
    def squares(centred: np.ndarray) -> list[Decimal]:
        wide = len(centred) and np.square(centred.astype(float)).sum(1).max() > 2.0**62
        exact = centred.astype(object) if wide else centred
        return [Decimal(int(x)) for x in (exact * exact).sum(1)]

    def run(batches):
        for batch in batches:
            centred, k = fit.centred(batch.column(len(keep))), len(explained)
            at = pa.array(np.arange(len(centred) + 1) * k, pa.int32())
            made = [
                pa.array(np.full(len(centred), fit.n)),
                pa.array(squares(centred), pa.decimal128(38)),
                pa.ListArray.from_arrays(at, pa.array((centred / fit.n @ scaled).ravel())),
                pa.ListArray.from_arrays(at, pa.array(np.tile(explained, len(centred)))),
                pa.array(np.full(len(centred), error)),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), *made], names=[*keep, "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def embedding_whitening(spark, tables_dir: str) -> DataFrame:
    """Every usable embedding by its 16 leading components, one row for each.

    Entries count in steps of 1/64.  Vectors that are null or hold null or non-finite entries
    are dropped.  Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``;
    ``deviation`` is null where it does not fit 64 bits.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    found = whitened(table.where(F.coalesce(finite, F.lit(False))).select("vec_id", steps.alias("x")))
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c"))
    return each.select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", F.col("deviation").try_cast("bigint").alias("deviation"), "c.whitened", "c.explained", "identity_error"
    )
