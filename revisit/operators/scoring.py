"""Scoring clients with the BG/BB model.

Scores depend only on a client's ``(frequency, recency, n)`` pattern.  Each is a ratio of
two sums, and every sum has one part that follows from ``(frequency, n)`` and one from
``(frequency, recency)`` (see ``likelihood``).  So clients are scored where they are, by two
lookups, in the same way for windows of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.model import DEFAULT_HORIZONS, MAU_DAYS, ModelParams, expected_days_column
from revisit.operators.likelihood import score_sums, score_table, with_scores

PATTERN_KEYS = ("frequency", "recency", "n")


def score_names(horizons: Iterable[int] = DEFAULT_HORIZONS) -> list[str]:
    """Published score columns for a set of horizons."""
    return (
        ["prob_active"]
        + [expected_days_column(h) for h in horizons]
        + ["prob_daily_usage", "prob_daily_leave", "prob_mau"]
    )


def score_patterns(
    rfn: DataFrame,
    params,
    window_days: int,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    mau_days: int = MAU_DAYS,
    days_later: int = 0,
    scores: Iterable[str] | None = None,
) -> DataFrame:
    """One row per distinct (frequency, recency, n) with ``n_users`` and the scores."""
    patterns = rfn.groupBy(*PATTERN_KEYS).agg(F.count(F.lit(1)).alias("n_users"))
    return with_scores(patterns, params, window_days, scores or score_names(horizons), horizons, mau_days, days_later)


def score_clients(
    rfn: DataFrame,
    params,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    mau_days: int = MAU_DAYS,
    *,
    window_days: int,
    days_later: int = 0,
    scores: Iterable[str] | None = None,
    publish: bool = True,
) -> DataFrame:
    """Add the model's scores to an R/F/N table built with a ``window_days``-day window.

    Every client row stays: one outside the window (a window given shorter than the one the
    summary used) has null scores.  With ``publish``, ``n`` becomes ``num_opportunities``,
    names are lower case and ``n_holdout`` is dropped.
    """
    horizons = tuple(horizons)
    out = with_scores(rfn, params, window_days, scores or score_names(horizons), horizons, mau_days, days_later)
    return publish_columns(out) if publish else out


@lru_cache(maxsize=8)
def _recent_sums(params: ModelParams, window_days: int, horizons: tuple[int, ...]):
    """``score_sums``, kept by a worker for the parameter sets that it used last."""
    return score_sums(params, window_days, horizons)


def score_by_set(
    rfn: DataFrame, set_col: str, params: Mapping[int, ModelParams], horizons: Iterable[int] = DEFAULT_HORIZONS, *, window_days: int
) -> DataFrame:
    """``score_clients`` for clients that have different parameters: those of the number in ``set_col``.

    One pass over the clients, however many sets there are; each partition is sorted by set, so
    that a worker needs the sums of few sets at a time.  Every row must have a number of
    ``params`` and a history inside the window.
    """
    horizons, names = tuple(horizons), score_names(horizons)

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def scores(which: pd.Series, x: pd.Series, t: pd.Series, n: pd.Series) -> pd.DataFrame:
        out = np.empty((len(which), len(names)))
        for number, at in which.groupby(which).indices.items():
            by_n, by_t = _recent_sums(params[number], window_days, horizons)
            i, j, k = (v.to_numpy()[at] for v in (x, t, n))
            whole = lambda name: by_n[name][i, k] + (by_t[name][i, j] - by_t[name][i, k] if name in by_t else 0)
            out[at] = np.column_stack([whole(name) for name in names]) / whole("total")[:, None]
        return pd.DataFrame(out, columns=names)

    found = rfn.sortWithinPartitions(set_col).withColumn("scores", scores(set_col, "frequency", "recency", "n"))
    return publish_columns(found.select(*rfn.columns, "scores.*"))


def publish_columns(df: DataFrame) -> DataFrame:
    """Published names: ``n`` -> ``num_opportunities``, lower case, without ``n_holdout``."""
    cols = []
    for c in df.columns:
        if c.lower() == "n_holdout":
            continue
        target = "num_opportunities" if c == "n" else c.lower()
        cols.append(F.col(c).alias(target))
    return df.select(*cols)


def score_grid(spark: SparkSession, params, window_days: int = 120, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Log-likelihood and all scores for every possible pattern of a window."""
    return score_table(spark, params, window_days, horizons)
