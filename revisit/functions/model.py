"""Column expressions for the beta-geometric/beta-Bernoulli (BG/BB) retention model.

The model (Fader, Hardie and Shang, 2010): at the start of each day an active client
leaves for good with probability ``theta``; a client who stays is seen that day with
probability ``p``.  Across clients ``p ~ Beta(alpha, beta)`` and
``theta ~ Beta(gamma, delta)``.  A client's history is summarised as ``x``
(frequency: active days after the first), ``t`` (recency: last active day minus
first) and ``n`` (opportunities: days after the first until the end of the window).

The closed form uses beta and gamma functions, which Spark does not have.  Because
``x``, ``t`` and ``n`` are whole numbers, every ratio of beta functions is a finite
product, so every quantity here is a fold over at most ``n + horizon`` days built
from Spark's higher-order ``aggregate`` function.  Nothing runs in Python workers.

Notation used below (all "scaled" quantities are divided by ``A(t)``):

* ``q(k) = (alpha + x) / (alpha + beta + k)``: chance of being seen on day ``k + 1``
* ``s(k) = (delta + k) / (gamma + delta + k)``: chance of staying for day ``k + 1``
* ``w(t) = 1``, ``w(k + 1) = w(k) (1 - q(k)) s(k)``
* ``d(k) = w(k) gamma / (gamma + delta + k)``
* ``S = w(n) + sum_{k=t}^{n-1} d(k)``, so that ``L(x, t, n) = A(t) S``.

Scaling by ``A(t)`` keeps every term at most one, so histories of thousands of days
neither underflow nor overflow.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HORIZONS = (7, 14, 21, 28)
MAU_DAYS = 28

# Output names of the eight published scores, in publication order.
SCORE_COLUMNS = (
    "prob_active",
    "e_total_days_in_next_7_days",
    "e_total_days_in_next_14_days",
    "e_total_days_in_next_21_days",
    "e_total_days_in_next_28_days",
    "prob_daily_usage",
    "prob_daily_leave",
    "prob_mau",
)


def expected_days_column(horizon: int) -> str:
    """Name of the expected-active-days column for a horizon."""
    return f"e_total_days_in_next_{horizon}_days"


@dataclass(frozen=True)
class ModelParams:
    """The four BG/BB parameters, in the order alpha, beta, gamma, delta."""

    alpha: float
    beta: float
    gamma: float
    delta: float

    def __post_init__(self):
        for name in ("alpha", "beta", "gamma", "delta"):
            value = getattr(self, name)
            if value is None or not (float(value) > 0.0):
                raise ValueError(f"model parameter {name} must be > 0, got {value!r}")

    @classmethod
    def of(cls, value) -> ModelParams:
        """Build from a ModelParams, a mapping or Row with the four names, or a 4-sequence."""
        if isinstance(value, ModelParams):
            return value
        if hasattr(value, "asDict"):
            value = value.asDict()
        if isinstance(value, Mapping):
            return cls(*(float(value[k]) for k in ("alpha", "beta", "gamma", "delta")))
        a, b, g, d = value
        return cls(float(a), float(b), float(g), float(d))

    def as_tuple(self) -> tuple[float, float, float, float]:
        return (self.alpha, self.beta, self.gamma, self.delta)


def _lits(params) -> tuple[Column, Column, Column, Column]:
    """Parameters as columns: literals for fixed values, or four given columns (per-row parameters)."""
    if isinstance(params, (tuple, list)) and len(params) == 4 and all(isinstance(v, Column) for v in params):
        return tuple(params)
    return tuple(F.lit(float(v)) for v in ModelParams.of(params).as_tuple())


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def history_fold(x, t, n, params) -> Column:
    """Fold over the days ``t..n`` of one history.

    Returns a struct of the scaled quantities ``w`` (= ``w(n)``), ``s`` (= ``S``),
    ``usage`` (numerator of the posterior mean of ``p``) and ``leave`` (numerator of
    the posterior mean of ``theta``).
    """
    x, t, n = _as_col(x), _as_col(t), _as_col(n)
    a, b, g, d = _lits(params)
    init = F.struct(
        F.lit(1.0).alias("w"), F.lit(0.0).alias("s"), F.lit(0.0).alias("usage"), F.lit(0.0).alias("leave")
    )

    def step(acc, k):
        w = acc["w"]
        q = (a + x) / (a + b + k)
        dk = w * g / (g + d + k)
        inner = F.struct(
            (w * (b + k - x) / (a + b + k) * (d + k) / (g + d + k)).alias("w"),
            (acc["s"] + dk).alias("s"),
            (acc["usage"] + dk * q).alias("usage"),
            (acc["leave"] + dk * (g + 1.0) / (g + d + k + 1.0)).alias("leave"),
        )
        last = F.struct(
            w.alias("w"),
            (acc["s"] + w).alias("s"),
            (acc["usage"] + w * q).alias("usage"),
            (acc["leave"] + w * g / (g + d + k)).alias("leave"),
        )
        return F.when(k < n, inner).otherwise(last)

    return F.aggregate(F.sequence(t, n), init, step)


def future_fold(x, n, w_n, params, horizons: Sequence[int], mau_days: int) -> Column:
    """Fold over the days after the window, ``m = 1..max(horizons, mau_days)``.

    Returns a struct with ``c{h}`` = sum over m <= h of the survival from day n to
    day n + m, and ``mau`` = scaled chance of at least one active day within
    ``mau_days`` days.
    """
    x, n = _as_col(x), _as_col(n)
    a, b, g, d = _lits(params)
    top = max(list(horizons) + [mau_days])
    fields = [F.lit(1.0).alias("surv"), w_n.alias("w"), F.lit(0.0).alias("mau")]
    fields += [F.lit(0.0).alias(f"c{h}") for h in horizons]
    init = F.struct(*fields)

    def step(acc, m):
        k = n + m - 1
        q = (a + x) / (a + b + k)
        s = (d + k) / (g + d + k)
        surv = acc["surv"] * s
        out = [
            surv.alias("surv"),
            (acc["w"] * (1.0 - q) * s).alias("w"),
            F.when(m <= mau_days, acc["mau"] + acc["w"] * s * q).otherwise(acc["mau"]).alias("mau"),
        ]
        out += [F.when(m <= h, acc[f"c{h}"] + surv).otherwise(acc[f"c{h}"]).alias(f"c{h}") for h in horizons]
        return F.struct(*out)

    return F.aggregate(F.sequence(F.lit(1), F.lit(top)), init, step)


def survival_product(n, days: int, params) -> Column:
    """Product of s(k) for k = n .. n + days - 1: the chance of staying ``days`` more days."""
    if days <= 0:
        return F.lit(1.0)
    n = _as_col(n)
    _, _, g, d = _lits(params)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(days - 1)), F.lit(1.0), lambda acc, i: acc * (d + n + i) / (g + d + n + i)
    )


def add_scores(
    df: DataFrame,
    params,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    mau_days: int = MAU_DAYS,
    days_later: int = 0,
    frequency: str = "frequency",
    recency: str = "recency",
    opportunities: str = "n",
    scores: Iterable[str] | None = None,
) -> DataFrame:
    """Add the model's scores for each row's (frequency, recency, n) history.

    Columns added (a subset may be chosen with ``scores``):

    * ``prob_active``: chance the client has not left ``days_later`` days after the
      window's last day.  With ``days_later = 0`` a client seen on that day scores 1.
    * ``e_total_days_in_next_{h}_days``: ``q(n)`` times the sum over ``m = 1..h`` of
      the chance of still being active ``m`` days later.
    * ``prob_daily_usage`` / ``prob_daily_leave``: posterior means of ``p`` / ``theta``.
    * ``prob_mau``: chance of at least one active day in the next ``mau_days`` days,
      ``1 - L(x, t, n + h) / L(x, t, n)``, computed as a sum so it does not cancel.
    """
    p = ModelParams.of(params)
    horizons = tuple(int(h) for h in horizons)
    if any(h < 1 for h in horizons) or mau_days < 1 or days_later < 0:
        raise ValueError("horizons and mau_days must be >= 1 and days_later >= 0")
    wanted = set(scores) if scores is not None else None

    def want(name):
        return wanted is None or name in wanted

    a, b, _, _ = _lits(p)
    x, n = F.col(frequency), F.col(opportunities)
    hist, fut = "__bgbb_history", "__bgbb_future"
    out = df.withColumn(hist, history_fold(frequency, recency, opportunities, p))
    need_future = any(want(expected_days_column(h)) for h in horizons) or want("prob_mau")
    if need_future:
        out = out.withColumn(fut, future_fold(frequency, opportunities, F.col(hist)["w"], p, horizons, mau_days))
    alive0 = F.col(hist)["w"] / F.col(hist)["s"]
    cols = {}
    if want("prob_active"):
        cols["prob_active"] = alive0 * survival_product(n, days_later, p)
    for h in horizons:
        name = expected_days_column(h)
        if want(name):
            cols[name] = (a + x) / (a + b + n) * alive0 * F.col(fut)[f"c{h}"]
    if want("prob_daily_usage"):
        cols["prob_daily_usage"] = F.col(hist)["usage"] / F.col(hist)["s"]
    if want("prob_daily_leave"):
        cols["prob_daily_leave"] = F.col(hist)["leave"] / F.col(hist)["s"]
    if want("prob_mau"):
        cols["prob_mau"] = F.col(fut)["mau"] / F.col(hist)["s"]
    out = out.withColumns(cols)
    return out.drop(hist, fut) if need_future else out.drop(hist)


def expected_active_on_day(x, n, params, day: int) -> Column:
    """Expected activity on the ``day``-th day after the window: q(n) times P(alive then)/P(alive now).

    Multiply by ``prob_active`` to get the chance of being active on that day.
    """
    p = ModelParams.of(params)
    a, b, _, _ = _lits(p)
    x, n = _as_col(x), _as_col(n)
    return (a + x) / (a + b + n) * survival_product(n, day, p)


def likelihood_fold(x, t, n, params, gradient: bool = True) -> Column:
    """Fold over days ``0..n`` giving ``ln L(x, t, n)`` and, optionally, its gradient.

    Days ``j < t`` build ``ln A(t)`` and the running gradient ``g(j)`` of ``ln A(j)``;
    days ``t <= j < n`` add the leave-after-day terms ``d(j)``; day ``n`` adds ``w(n)``.
    The struct holds ``ln_l`` and, with ``gradient``, ``d_alpha .. d_delta``, the
    partial derivatives of ``ln L`` with respect to alpha, beta, gamma and delta.
    """
    x, t, n = _as_col(x), _as_col(t), _as_col(n)
    a, b, g, d = _lits(params)
    names = ["ln_a", "w", "s"]
    grad = ["ga", "gb", "gg", "gd", "na", "nb", "ng", "nd"] if gradient else []
    init = F.struct(*[F.lit(0.0 if f != "w" else 1.0).alias(f) for f in names + grad])

    def step(acc, j):
        in_a = j < x
        inc_log = (
            F.when(in_a, F.log(a + j)).otherwise(F.log(b + j - x))
            - F.log(a + b + j)
            + F.log(d + j)
            - F.log(g + d + j)
        )
        ratio = (b + j - x) / (a + b + j) * (d + j) / (g + d + j)
        w = acc["w"]
        dj = w * g / (g + d + j)
        prefix = j < t
        body = j < n
        fields = {
            "ln_a": F.when(prefix, acc["ln_a"] + inc_log).otherwise(acc["ln_a"]),
            "w": F.when(prefix | ~body, w).otherwise(w * ratio),
            "s": F.when(prefix, acc["s"]).when(body, acc["s"] + dj).otherwise(acc["s"] + w),
        }
        if gradient:
            deltas = {
                "ga": F.when(in_a, 1.0 / (a + j)).otherwise(0.0) - 1.0 / (a + b + j),
                "gb": F.when(in_a, 0.0).otherwise(1.0 / (b + j - x)) - 1.0 / (a + b + j),
                "gg": -1.0 / (g + d + j),
                "gd": 1.0 / (d + j) - 1.0 / (g + d + j),
            }
            extra = {"ga": F.lit(0.0), "gb": F.lit(0.0), "gg": 1.0 / g - 1.0 / (g + d + j), "gd": -1.0 / (g + d + j)}
            for gname, nname in (("ga", "na"), ("gb", "nb"), ("gg", "ng"), ("gd", "nd")):
                fields[gname] = F.when(body, acc[gname] + deltas[gname]).otherwise(acc[gname])
                fields[nname] = (
                    F.when(prefix, acc[nname])
                    .when(body, acc[nname] + dj * (acc[gname] + extra[gname]))
                    .otherwise(acc[nname] + w * acc[gname])
                )
        return F.struct(*[fields[f].alias(f) for f in names + grad])

    def finish(acc):
        out = [(acc["ln_a"] + F.log(acc["s"])).alias("ln_l")]
        if gradient:
            out += [
                (acc["na"] / acc["s"]).alias("d_alpha"),
                (acc["nb"] / acc["s"]).alias("d_beta"),
                (acc["ng"] / acc["s"]).alias("d_gamma"),
                (acc["nd"] / acc["s"]).alias("d_delta"),
            ]
        return F.struct(*out)

    return F.aggregate(F.sequence(F.lit(0).cast("long"), n), init, step, finish)


def pattern_count_bound(window_days: int) -> int:
    """Number of valid (x, t, n) patterns of a ``window_days``-day window: (W^3 - W)/6 + W."""
    w = int(window_days)
    return (w**3 - w) // 6 + w
