"""Likelihoods and scores of recency/frequency histories, as lookups of prefix sums.

For a history with frequency ``x``, ``A(x, k)`` is the chance of the observed
activity followed by ``k - x`` more inactive days while still active, and
``D(x, k) = A(x, k) gamma / (gamma + delta + k)`` the chance of the same history with
a leave right after day ``k``.  The likelihood of pattern ``(x, t, n)`` is

    L(x, t, n) = A(x, n) + sum_{k=t}^{n-1} D(x, k).

With the sums ``U(x, k) = sum_{k' >= k} D(x, k')`` this is ``(A - U)(x, n) + U(x, t)``: one
value looked up by the length of the history and one by its last active day.  The
same holds for the gradient and second derivatives of ``L`` and for every score, with
other weights in the sums.  ``D`` falls with ``k``, so the difference loses at most a
few digits, and each ``x`` is scaled by ``A(x, x)``, its largest term, so that long
histories do not underflow.

Every value follows from four parameters and the window length.  Clients join two
tables of about ``W^2 / 2`` rows for a ``W``-day window, whose exact size Spark knows
when it picks the join.  Fits look the values up inside the tasks that hold the
histogram, for any number of parameter sets at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.model import DEFAULT_HORIZONS, MAU_DAYS, ModelParams, expected_days_column

PARAMS = ("alpha", "beta", "gamma", "delta")
GRAD = tuple(f"d_{p}" for p in PARAMS)
PAIRS = tuple(combinations_with_replacement(range(4), 2))
HESSIAN = tuple(f"d_{PARAMS[i]}_{PARAMS[j]}" for i, j in PAIRS)

#: About how many values of one kind a task holds at a time.
CELLS = 200_000


def _rising(c: float, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ln(c (c+1) ... (c+m-1))`` for m = 0 .. top, and its first and second derivatives by ``c``."""
    steps = c + np.arange(top)
    return tuple(np.concatenate([[0.0], np.cumsum(v)]) for v in (np.log(steps), 1 / steps, -1 / steps**2))


def _from_last(values: np.ndarray) -> np.ndarray:
    """Sums over each column and all later ones."""
    return np.cumsum(values[:, ::-1], axis=1)[:, ::-1]


class Histories:
    """``A`` and ``D`` of some frequencies ``xs`` (rows) for k = 0 .. top (columns), scaled by ``A(x, x)``."""

    def __init__(self, params: ModelParams, xs: np.ndarray, top: int) -> None:
        alpha, beta, gamma, delta = self.params = params.as_tuple()
        self.k, self.x = np.arange(top + 1), xs[:, None]
        self.since = np.maximum(self.k - self.x, 0)
        self.seen, self.unseen, self.days = (_rising(c, top) for c in (alpha, beta, alpha + beta))
        self.stay, self.either = _rising(delta, top), _rising(gamma + delta, top)
        ln = self.seen[0][self.x] + self.unseen[0][self.since] - self.days[0] + self.stay[0] - self.either[0]
        self.scale = ln[np.arange(len(xs)), xs]
        self.active = np.where(self.k >= self.x, np.exp(np.minimum(ln - self.scale[:, None], 0)), 0.0)
        self.left = self.active * gamma / (gamma + delta + self.k)

    def sums(self, order: int) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """``(A - U, U)`` for ``L``, then its gradient (``order`` 1) and second derivatives (2)."""

        def pair(by_active, by_left):
            later = _from_last(self.left * by_left)
            return self.active * by_active - later, later

        yield pair(1.0, 1.0)
        if order == 0:
            return
        _, _, gamma, delta = self.params
        one = 1 / (gamma + delta + self.k)
        active = [
            self.seen[1][self.x] - self.days[1],
            self.unseen[1][self.since] - self.days[1],
            -self.either[1],
            self.stay[1] - self.either[1],
        ]
        left = [active[0], active[1], active[2] + 1 / gamma - one, active[3] - one]
        for a, b in zip(active, left):
            yield pair(a, b)
        if order == 1:
            return
        second = {
            (0, 0): self.seen[2][self.x] - self.days[2],
            (0, 1): -self.days[2],
            (1, 1): self.unseen[2][self.since] - self.days[2],
            (2, 2): -self.either[2],
            (2, 3): -self.either[2],
            (3, 3): self.stay[2] - self.either[2],
        }
        for i, j in PAIRS:
            more = one**2 if i >= 2 else 0.0
            if (i, j) == (2, 2):
                more = more - 1 / gamma**2
            h = second.get((i, j), 0.0)
            yield pair(h + active[i] * active[j], h + more + left[i] * left[j])


def _local(spark: SparkSession, columns: dict[str, np.ndarray]) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def _lookups(df: DataFrame, by_n: dict[str, np.ndarray], by_t: dict[str, np.ndarray], days: int) -> DataFrame:
    """``df`` with the columns of ``by_n`` at its ``(frequency, n)`` and those of ``by_t`` at ``(frequency, recency)``.

    Both hold matrices over frequency and day; only days below ``days`` are looked up.  Rows
    outside of them get nulls.
    """
    x, k = np.triu_indices(days)
    for key, columns in (("n", by_n), ("recency", by_t)):
        table = _local(df.sparkSession, {"at_x": x, "at_k": k} | {name: v[x, k] for name, v in columns.items()})
        df = df.join(table, (F.col("frequency") == F.col("at_x")) & (F.col(key) == F.col("at_k")), "left").drop("at_x", "at_k")
    return df


def pattern_likelihood(histogram: DataFrame, params, max_n: int, gradient: bool = True) -> DataFrame:
    """Add ``ln_l`` (and ``d_alpha .. d_delta``, the gradient of ``ln L``) to each histogram row.

    Every ``recency``, ``frequency`` and ``n`` must form a valid pattern with ``n <= max_n``.
    """
    top = int(max_n)
    cells = Histories(ModelParams.of(params), np.arange(top + 1), top)
    names = ["l", *(GRAD if gradient else ())]
    by_n, by_t = {"scale_n": np.repeat(cells.scale[:, None], top + 1, 1)}, {}
    for name, (at_n, at_t) in zip(names, cells.sums(int(gradient))):
        by_n[f"{name}_n"], by_t[f"{name}_t"] = at_n, at_t
    found = _lookups(histogram, by_n, by_t, top + 1)
    total = F.col("l_n") + F.col("l_t")
    grads = [((F.col(f"{g}_n") + F.col(f"{g}_t")) / total).alias(g) for g in names[1:]]
    return found.select(*histogram.columns, (F.col("scale_n") + F.log(total)).alias("ln_l"), *grads)


def _derivatives(params: ModelParams, x: np.ndarray, t: np.ndarray, n: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Count-weighted sums of ``ln L``, its gradient and second derivatives over some patterns."""
    out, top = np.zeros(1 + len(GRAD) + len(PAIRS)), int(n.max())
    order = np.argsort(x, kind="stable")
    x, t, n, count = x[order], t[order], n[order], count[order]
    xs, first = np.unique(x, return_index=True)
    width = max(1, CELLS // (top + 1))
    for low in range(0, len(xs), width):
        end = first[low + width] if low + width < len(xs) else len(x)
        some = slice(first[low], end)
        row = np.searchsorted(xs[low : low + width], x[some])
        cells = Histories(params, xs[low : low + width], top)
        values = [at_n[row, n[some]] + at_t[row, t[some]] for at_n, at_t in cells.sums(2)]
        total, c = values[0], count[some]
        grad = [v / total for v in values[1:5]]
        out[0] += c @ (cells.scale[row] + np.log(total))
        out[1:5] += [c @ g for g in grad]
        out[5:] += [c @ (v / total - grad[i] * grad[j]) for v, (i, j) in zip(values[5:], PAIRS)]
    return out


def likelihood_sums(histogram: DataFrame, points: DataFrame) -> DataFrame:
    """The log-likelihood of every group's histogram at the group's own parameters, with its derivatives.

    ``histogram`` has ``group, recency, frequency, n, n_custs`` and ``points`` one row ``group,
    alpha, beta, gamma, delta`` for each group wanted.  Returns one row per group: ``n_users``,
    ``ll`` and the columns of ``GRAD`` and ``HESSIAN``.  Tasks sum what they hold before anything
    is shuffled, so neither a large group nor many small ones end in one task.
    """
    sums = ("ll", *GRAD, *HESSIAN)

    def run(batches):
        for batch in batches:
            group, x, t, n, count, *params = (np.array(batch.column(i)) for i in range(9))
            order = np.argsort(group, kind="stable")
            found, first = np.unique(group[order], return_index=True)
            parts = np.split(order, first[1:])
            rows = np.array([_derivatives(ModelParams(*(p[at[0]] for p in params)), x[at], t[at], n[at], count[at].astype(float)) for at in parts])
            users = [int(count[at].sum()) for at in parts]
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(users, pa.int64()), *map(pa.array, rows.T)], names=["group", "n_users", *sums])

    rows = histogram.join(points, "group").select("group", "frequency", "recency", "n", "n_custs", *PARAMS)
    found = rows.mapInArrow(run, "group int, n_users bigint, " + ", ".join(f"{c} double" for c in sums))
    return found.groupBy("group").agg(F.sum("n_users").alias("n_users"), *(F.sum(c).alias(c) for c in sums))


def all_patterns(spark, window_days: int) -> DataFrame:
    """Every valid (frequency, recency, n) of a W-day window: ``0 <= x <= t <= n <= W-1``, x = 0 iff t = 0."""
    n = F.col("n")
    t = F.col("recency")
    return (
        spark.range(window_days)
        .select(F.col("id").alias("n"))
        .withColumn("recency", F.explode(F.sequence(F.lit(0).cast("long"), n)))
        .withColumn(
            "frequency",
            F.explode(F.when(t == 0, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(1).cast("long"), t))),
        )
        .select("frequency", "recency", "n")
    )


def score_sums(
    params, window_days: int, horizons: Iterable[int] = DEFAULT_HORIZONS, mau_days: int = MAU_DAYS, days_later: int = 0
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """What every score of a window is made of, as matrices over frequency and day.

    A score is a value of the first mapping at ``n``, plus by how much the second falls from
    ``recency`` to ``n`` if it is there, over the same sum for ``total``, the scaled likelihood.
    """
    horizons = tuple(int(h) for h in horizons)
    if any(h < 1 for h in horizons) or mau_days < 1 or days_later < 0:
        raise ValueError("horizons and mau_days must be >= 1 and days_later >= 0")
    days, reach = int(window_days), max(mau_days, days_later, *horizons, 1)
    cells = Histories(ModelParams.of(params), np.arange(days), days - 1 + reach)
    alpha, beta, gamma, delta = cells.params
    use = (alpha + cells.x) / (alpha + beta + cells.k)
    leave = gamma / (gamma + delta + cells.k)
    log_stay, n = cells.stay[0] - cells.either[0], np.arange(days)
    stays = [np.exp(log_stay[n + m] - log_stay[n]) for m in range(reach + 1)]
    later_use = _from_last(cells.left * use)
    later_leave = _from_last(cells.left * (gamma + 1) / (gamma + delta + cells.k + 1))
    seen_again = _from_last(cells.active * use * (delta + cells.k) / (gamma + delta + cells.k))
    active = cells.active[:, :days]
    by_n = {"total": cells.active, "scale": np.repeat(cells.scale[:, None], days, 1), "prob_active": active * stays[days_later]}
    for h in horizons:
        by_n[expected_days_column(h)] = active * use[:, :days] * sum(stays[1 : h + 1])
    by_n["prob_daily_usage"] = cells.active * use
    by_n["prob_daily_leave"] = cells.active * leave
    by_n["prob_mau"] = seen_again[:, :days] - seen_again[:, mau_days : mau_days + days]
    return by_n, {"total": _from_last(cells.left), "prob_daily_usage": later_use, "prob_daily_leave": later_leave}


def with_scores(
    df: DataFrame,
    params,
    window_days: int,
    scores: Iterable[str],
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    mau_days: int = MAU_DAYS,
    days_later: int = 0,
) -> DataFrame:
    """``df`` with the wanted ``scores`` of its ``frequency, recency, n``, one of which may be ``ln_l``.

    ``window_days`` is the window that ``df`` was summarised over; rows outside it get nulls.
    """
    scores = list(scores)
    by_n, by_t = score_sums(params, window_days, horizons, mau_days, days_later)
    parts = ["total", *("scale" if s == "ln_l" else s for s in scores)]
    later = {c: by_t[c] for c in parts if c in by_t}
    at_n = {f"{c}__n": by_n[c] for c in parts} | {f"{c}__later": v for c, v in later.items()}
    found = _lookups(df, at_n, {f"{c}__t": v for c, v in later.items()}, int(window_days))

    def whole(name: str) -> Column:
        # A client seen on the last day has equal terms here, which cancel exactly.
        return F.col(f"{name}__n") + (F.col(f"{name}__t") - F.col(f"{name}__later")) if name in later else F.col(f"{name}__n")

    def score(name: str) -> Column:
        return F.col("scale__n") + F.log(whole("total")) if name == "ln_l" else whole(name) / whole("total")

    return found.select(*df.columns, *(score(s).alias(s) for s in scores))


def score_table(spark, params, window_days: int, horizons=DEFAULT_HORIZONS, mau_days: int = MAU_DAYS, days_later: int = 0) -> DataFrame:
    """Every pattern of a ``window_days``-day window with ``ln_l`` and all scores."""
    names = ["ln_l", "prob_active", *map(expected_days_column, horizons), "prob_daily_usage", "prob_daily_leave", "prob_mau"]
    return with_scores(all_patterns(spark, window_days), params, window_days, names, horizons, mau_days, days_later)
