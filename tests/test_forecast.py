"""The forecast of all active clients, newcomers included, against a plain count of small histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revisit.functions.dates import Windows
from revisit.operators import reports, scoring, summary

START, PARAMS = dt.date(2026, 1, 1), (0.8, 0.7, 0.1, 1.4)
SCHEMA = "client_id string, sample_id int, submission_date date"


def _activity(spark, days_of):
    rows = [(c, 1, START + dt.timedelta(days=d)) for c, days in days_of.items() for d in days]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)  # Some rows are there twice.


def test_forecast_and_outcome(spark):
    # Days are counted from the start of the forecast; "old" was seen before the last four days.
    days_of = {"old": [-10, -3, 0, 5], "new": [-2, 1, 2], "left": [-9, -8], "later": [3], "forgotten": [-40, -1]}
    windows, days, activity = Windows(START, 20, 4), 4, _activity(spark, days_of)
    rows = sorted(reports.total_active_forecast(activity, windows, PARAMS, days).collect())
    assert [(r.day_offset, r.day) for r in rows] == [(m, START + dt.timedelta(days=m - 1)) for m in range(1, 5)]
    for row in rows:
        day = row.day_offset - 1
        assert row.actual_dau == sum(day in seen for seen in days_of.values())
        assert row.actual_mau == sum(any(day - 4 < d <= day for d in seen) for seen in days_of.values())

    # "new" and "forgotten" are the only ones seen in the last four days and not in the 20 before.
    arrivals, (alpha, beta, gamma, delta) = 2 / 4, PARAMS
    rfn = summary.rfn_table(activity, windows, (), with_holdout=False)
    known = scoring.score_clients(rfn, PARAMS, horizons=(1, 2, 3, 4), window_days=20, publish=False).agg(
        *(F.sum(f"e_total_days_in_next_{m}_days").alias(f"d{m}") for m in (1, 2, 3, 4))
    ).first()
    stays, still = 1.0, 0.0
    for row in rows:
        m = row.day_offset
        expected = known[f"d{m}"] - (known[f"d{m - 1}"] if m > 1 else 0) + arrivals * (1 + alpha / (alpha + beta) * still)
        assert row.expected_dau == pytest.approx(expected, rel=1e-9)
        stays *= (delta + m - 1) / (gamma + delta + m - 1)
        still += stays


def test_forecast_of_the_month_ends_at_the_chance_to_return(spark):
    windows = Windows(START, 30, 28)
    activity = _activity(spark, {"a": [-30, -12, -3], "b": [-29, -28], "c": [-30, -1]})
    last = reports.total_active_forecast(activity, windows, PARAMS, 28).where("day_offset = 28").first()
    rfn = summary.rfn_table(activity, windows, (), with_holdout=False)
    chance = scoring.score_clients(rfn, PARAMS, window_days=30, publish=False).agg(F.sum("prob_mau")).first()[0]
    assert last.expected_mau == pytest.approx(chance, rel=1e-9)


def test_forecast_without_activity(spark):
    rows = reports.total_active_forecast(spark.createDataFrame([], SCHEMA), Windows(START, 20, 4), PARAMS, 4).collect()
    assert len(rows) == 4 and {tuple(r)[2:] for r in rows} == {(0.0, 0, 0.0, 0)}
    with pytest.raises(ValueError, match="between 1 and 31"):
        reports.total_active_forecast(spark.createDataFrame([], SCHEMA), Windows(START, 20, 4), PARAMS, 32)
