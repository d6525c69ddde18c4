"""Sampling, histogram checks and maximum-likelihood fitting of the BG/BB model.

A fit needs only the pattern histogram: one row per (recency, frequency, n) with a
client count.  Its size is bounded by the window length, not by the client count,
so the fit is a short loop of Spark aggregations over a checkpointed histogram.
Each step evaluates the count-weighted log-likelihood and its exact first and second
derivatives for every group (cohort) in one job; the driver only keeps four numbers per
group and takes a Newton step on their logarithms.  A thousand small groups are fitted in
as many jobs as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.functions.model import ModelParams
from revisit.operators.likelihood import GRAD, HESSIAN, PAIRS, PARAMS, likelihood_sums, pattern_likelihood
from revisit.sources.session import reliable_checkpoint

HIST_KEYS = ("recency", "frequency", "n")
START_VALUES = (0.387, 0.912, 0.102, 1.504)
DEFAULT_PENALTY = 0.01


# --- sampling and guards ----------------------------------------------------------


def sample_hash(client_id, seed) -> F.Column:
    """First 8 hex digits of md5(seed ':' client_id), as an unsigned 32-bit number."""
    text = F.concat(F.lit(f"{seed}:"), client_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def sample_clients(rfn: DataFrame, fraction: float = 0.1, seed=0) -> DataFrame:
    """Keep whole client histories whose hash falls below ``fraction * 2^32``.

    The choice depends only on client_id and seed, so reruns keep the same clients and
    both bucket rows of a client stay together, whatever the partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    return rfn.where(sample_hash(F.col("client_id"), seed) < F.lit(fraction * 2**32))


def training_population(histogram: DataFrame, minimum: int = 50000, count_col: str = "n_users") -> DataFrame:
    """One row: total clients, number of patterns, and whether the total is strictly above ``minimum``."""
    return histogram.agg(
        F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("n_users"),
        F.count(F.lit(1)).cast("long").alias("n_patterns"),
    ).withColumn("passed", F.col("n_users") > F.lit(int(minimum)))


class TooFewClients(ValueError):
    """The sampled population does not exceed the minimum of a fit."""


def too_few_clients(n_users: int, minimum: int) -> str:
    """Why a fit with so many clients is refused."""
    return f"not enough clients to fit: {n_users} sampled clients, need more than {int(minimum)}"


def check_population(histogram: DataFrame, minimum: int = 50000, count_col: str = "n_users") -> int:
    """Raise ``TooFewClients`` naming both numbers unless the population exceeds ``minimum``."""
    row = training_population(histogram, minimum, count_col).first()
    if not row["passed"]:
        raise TooFewClients(too_few_clients(row["n_users"], minimum))
    return int(row["n_users"])


# --- histograms -------------------------------------------------------------------


def valid_pattern(recency="recency", frequency="frequency", n="n") -> F.Column:
    """``0 <= x <= t <= n`` and ``x = 0`` exactly when ``t = 0``."""
    t, x, n = F.col(recency), F.col(frequency), F.col(n)
    return (x >= 0) & (x <= t) & (t <= n) & ((x == 0) == (t == 0))


def clean_histogram(counts: DataFrame, count_col: str = "n_custs", group_cols: Sequence[str] = ()) -> DataFrame:
    """Drop impossible patterns and add up repeated ones, per group.

    Output: ``*group_cols, recency, frequency, n, n_custs``.
    """
    return (
        counts.where(valid_pattern() & F.col(count_col).isNotNull())
        .groupBy(*group_cols, *HIST_KEYS)
        .agg(F.sum(count_col).cast("long").alias("n_custs"))
    )


def max_opportunities(histogram: DataFrame) -> int:
    """Largest ``n`` of a histogram (0 when empty): the size of the likelihood table it needs."""
    return int(histogram.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0])


def pattern_log_likelihood(histogram: DataFrame, params, count_col: str = "n_custs", max_n: int | None = None) -> DataFrame:
    """``ln L`` of each pattern (``ln_l``) and its count-weighted value (``weighted``)."""
    max_n = max_opportunities(histogram) if max_n is None else max_n
    out = pattern_likelihood(histogram, params, max_n, gradient=False)
    return out.withColumn("weighted", F.col(count_col) * F.col("ln_l"))


def log_likelihood(histogram: DataFrame, params, count_col: str = "n_custs", max_n: int | None = None) -> DataFrame:
    """One row: count-weighted log-likelihood ``ll``, ``n_users`` and the gradient of ``ll``."""
    max_n = max_opportunities(histogram) if max_n is None else max_n
    c = F.col(count_col)
    return pattern_likelihood(histogram, params, max_n).agg(
        F.coalesce(F.sum(c * F.col("ln_l")), F.lit(0.0)).alias("ll"),
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("n_users"),
        *[F.coalesce(F.sum(c * F.col(g)), F.lit(0.0)).alias(g) for g in GRAD],
    )


# --- fitting ----------------------------------------------------------------------


class FitNotConverged(RuntimeError):
    """A fit stopped before it reached the minimum of its objective."""


@dataclass
class _Point:
    """A group's objective, with derivatives by the logs of the parameters, all divided by its clients."""

    theta: np.ndarray
    value: float
    grad: np.ndarray
    hess: np.ndarray
    ll: float
    n_users: int
    information: np.ndarray

    def step(self) -> tuple[np.ndarray, bool]:
        """The Newton step, and whether the objective curves upwards here.

        Where it does not, the step is turned towards plain descent until it leads down.
        """
        values, axes = np.linalg.eigh(self.hess)
        least = 1e-12 * max(1e-12, float(np.abs(values).max()))
        convex = bool(values[0] > least)
        return -axes @ ((axes.T @ self.grad) / np.maximum(np.abs(values), least)), convex


def _evaluate(histogram: DataFrame, thetas: dict[int, np.ndarray], penalty: float) -> dict[int, _Point]:
    """Every group's objective at its own parameters, in one Spark job; groups without clients are absent."""
    groups, points = pa.array(thetas, pa.int32()), np.exp(np.array(list(thetas.values()))).T
    table = histogram.sparkSession.createDataFrame(pa.table({"group": groups} | dict(zip(PARAMS, points))))
    out = {}
    for row in likelihood_sums(histogram, table).collect():
        n, p = row["n_users"], np.exp(thetas[row["group"]])
        if not n:
            continue
        grad, second = np.array([row[g] for g in GRAD]), np.zeros((4, 4))
        for (i, j), name in zip(PAIRS, HESSIAN):
            second[i, j] = second[j, i] = row[name]
        value = (penalty * float(p @ p) - row["ll"]) / n
        slope = 2 * penalty * p * p - grad * p
        hess = np.diag(slope + 2 * penalty * p * p) - second * np.outer(p, p)
        out[row["group"]] = _Point(thetas[row["group"]], value, slope / n, hess / n, row["ll"], n, -second)
    return out


def fit_histograms(
    histogram: DataFrame,
    group_cols: Sequence[str] = (),
    penalty: float = DEFAULT_PENALTY,
    start=START_VALUES,
    count_col: str = "n_custs",
    max_steps: int = 100,
    accuracy: float = 1e-6,
) -> list[dict]:
    """Penalised maximum likelihood per group by damped Newton steps over log-parameters.

    Minimises ``-sum n_custs ln L + penalty * (alpha^2 + beta^2 + gamma^2 + delta^2)``.  Each
    Spark job evaluates every group still running.  A group is done when its next step
    would change no parameter by more than the share ``accuracy``.  Returns one dict per group
    with clients: its key, the parameters, the unpenalised ``ll``, ``n_users``, ``converged``
    and ``information``, the matrix of second derivatives of ``-ll`` by the parameters.
    """
    spark, keys = histogram.sparkSession, list(group_cols)
    rows = histogram.select(*keys, *HIST_KEYS, F.col(count_col).alias("n_custs"))
    names = [tuple(r) for r in rows.select(*keys).distinct().collect()] if keys else [()]
    if keys:
        schema = T.StructType([T.StructField(f"key_{c}", rows.schema[c].dataType) for c in keys] + [T.StructField("group", T.IntegerType())])
        numbers = spark.createDataFrame([(*name, i) for i, name in enumerate(names)], schema)
        same = [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in keys]
        rows = rows.join(numbers, reduce(and_, same))
    else:
        rows = rows.withColumn("group", F.lit(0))
    rows = rows.select("group", *HIST_KEYS, "n_custs").repartition(spark.sparkContext.defaultParallelism)
    hist = reliable_checkpoint(rows)
    theta = np.log(np.array(ModelParams.of(start).as_tuple()))
    at = _evaluate(hist, {i: theta for i in range(len(names))}, penalty)
    share, done = dict.fromkeys(at, 1.0), set()
    for _ in range(max_steps):
        trial = {}
        for group, point in at.items():
            if group in done:
                continue
            step, convex = point.step()
            largest = float(np.abs(step).max())
            if convex and largest < accuracy:
                done.add(group)
            else:
                trial[group] = point.theta + step * share[group] * min(1.0, 3.0 / largest)
        if not trial:
            break
        found = _evaluate(hist, trial, penalty)
        for group in trial:
            new, old = found[group], at[group]
            # Near the minimum the objective changes by less than its own rounding.
            if np.isfinite(new.value) and np.isfinite(new.hess).all() and new.value <= old.value + 1e-12 * abs(old.value):
                at[group], share[group] = new, min(1.0, 2 * share[group])
            else:
                share[group] /= 4
    hist.unpersist()
    return [
        dict(zip(keys, names[group]))
        | dict(zip(PARAMS, np.exp(point.theta).tolist()))
        | {"ll": point.ll, "n_users": point.n_users, "converged": group in done, "information": point.information}
        for group, point in sorted(at.items())
    ]


def converged(fits: list[dict], group_cols: Sequence[str] = ()) -> list[dict]:
    """``fits``, all of which reached their minimum; raises ``FitNotConverged`` naming those that did not."""
    stopped = [", ".join(str(fit[c]) for c in group_cols) or "the histogram" for fit in fits if not fit["converged"]]
    if stopped:
        raise FitNotConverged(f"{len(stopped)} of {len(fits)} fits did not reach the minimum, first: {'; '.join(stopped[:10])}")
    return fits


def fit_parameters(
    histogram: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    start=START_VALUES,
    count_col: str = "n_custs",
) -> DataFrame:
    """One row ``alpha, beta, gamma, delta, ll, n_users``: the penalised estimate from one histogram.

    Raises ``FitNotConverged`` when the fit stops before the minimum.
    """
    fits = converged(fit_histograms(histogram, (), penalty, start, count_col))
    if not fits:
        raise ValueError("cannot fit an empty histogram")
    return histogram.sparkSession.createDataFrame(
        [tuple(fits[0][c] for c in (*PARAMS, "ll", "n_users"))],
        "alpha double, beta double, gamma double, delta double, ll double, n_users bigint",
    )


def fit_cohorts(counts: DataFrame, cohort_col: str = "cohort", count_col: str = "n_custs", start=START_VALUES) -> DataFrame:
    """Unpenalised estimate per cohort; each cohort is fitted independently.

    Raises ``FitNotConverged`` naming the cohorts whose fit stops before the maximum.
    """
    spark = counts.sparkSession
    hist = clean_histogram(counts, count_col, [cohort_col])
    n_patterns = {r[cohort_col]: r["n_patterns"] for r in hist.groupBy(cohort_col).agg(F.count(F.lit(1)).alias("n_patterns")).collect()}
    fits = converged(fit_histograms(hist, [cohort_col], 0.0, start), [cohort_col])
    rows = [(*(fit[c] for c in (cohort_col, *PARAMS, "ll", "n_users")), n_patterns[fit[cohort_col]]) for fit in fits]
    return spark.createDataFrame(
        rows,
        f"{cohort_col} string, alpha double, beta double, gamma double, delta double, ll double, n_users bigint, n_patterns bigint",
    )


def cohort_param_errors(counts: DataFrame, cohort_col: str = "cohort", count_col: str = "n_custs", start=START_VALUES) -> DataFrame:
    """Standard errors of every cohort's unpenalised estimates, one row for each parameter.

    They are the roots of the diagonal of the inverse observed information, the second
    derivatives of ``-ll`` by the parameters themselves at the maximum.  A parameter that the
    cohort's histories do not determine has a null error.
    """
    hist = clean_histogram(counts, count_col, [cohort_col])
    rows = []
    for fit in converged(fit_histograms(hist, [cohort_col], 0.0, start, accuracy=1e-9), [cohort_col]):
        try:
            variance = np.diag(np.linalg.inv(fit["information"]))
        except np.linalg.LinAlgError:
            variance = np.full(4, np.nan)
        rows += [(fit[cohort_col], p, fit[p], float(np.sqrt(v)) if v > 0 else None) for p, v in zip(PARAMS, variance)]
    return counts.sparkSession.createDataFrame(rows, f"{cohort_col} string, parameter string, estimate double, std_error double")
