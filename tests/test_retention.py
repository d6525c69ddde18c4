"""Weekly reports, score changes, rolled activity and fits with a holdout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revisit.operators import retention
from revisit.operators.reports import score_drift
from revisit.plans import jobs, standard
from revisit.sources import store
from revisit.sources.session import scratch_root

MONDAY = dt.date(2025, 9, 1)


def _activity(spark, rows):
    return spark.createDataFrame([(c, MONDAY + dt.timedelta(days=d)) for c, d in rows], "client_id string, submission_date date")


def test_weekly_reports_follow_a_client_that_leaves_and_returns(spark):
    rows = _activity(spark, [("a", 0), ("a", 0), ("a", 6), ("a", 21), ("b", 7), ("b", 14), ("c", 28)])
    flows = [tuple(r)[1:] for r in retention.weekly_client_flows(rows, MONDAY, 4).orderBy("week_start").collect()]
    assert flows == [(1, 1, 0, 0, 0), (1, 1, 0, 0, 1), (1, 0, 1, 0, 0), (1, 0, 0, 1, 1)]
    kept = {(r.cohort_week, r.week_number): r.active_clients for r in retention.cohort_retention(rows, MONDAY, 4).collect()}
    second = MONDAY + dt.timedelta(days=7)
    assert kept == {(MONDAY, 0): 1, (MONDAY, 1): 0, (MONDAY, 2): 0, (MONDAY, 3): 1, (second, 0): 1, (second, 1): 1, (second, 2): 0}


def test_weekly_reports_of_no_activity(spark):
    rows = _activity(spark, [])
    assert retention.cohort_retention(rows, MONDAY, 3).count() == 0
    assert [r.active_clients for r in retention.weekly_client_flows(rows, MONDAY, 3).collect()] == [0, 0, 0]


def test_score_drift_keeps_segments_of_one_date(spark):
    schema = "country string, os string, s double"
    before = spark.createDataFrame([("GB", None, 0.2), ("GB", None, 0.4), ("FR", "x", 0.5)], schema)
    after = spark.createDataFrame([("GB", None, 0.6), ("DE", "x", 0.1)], schema)
    got = {r.country: tuple(r)[3:] for r in score_drift(before, after, ["s"]).collect()}
    assert got["GB"] == pytest.approx((2, 1, 0.3, 0.6, 2.0))
    assert got["FR"] == (1, 0, 0.5, None, None) and got["DE"] == (0, 1, None, 0.1, None)


def test_scores_of_a_date_never_written(spark):
    with pytest.raises(FileNotFoundError, match="2026-02-27"):
        store.stored_predictions(spark, scratch_root(spark, "predictions"), "2026-02-27")


def test_rolled_activity_resumes_and_replaces_single_days(spark, data_root):
    source = standard.catalog_input(f"{data_root}/sf0.001")
    root, first, last = scratch_root(spark, "last_seen"), dt.date(2026, 2, 22), dt.date(2026, 2, 25)
    whole = jobs.roll_last_seen(spark, source, scratch_root(spark, "last_seen"), first, last)
    jobs.roll_last_seen(spark, source, root, first, dt.date(2026, 2, 23))
    jobs.roll_last_seen(spark, source, root, dt.date(2026, 2, 23), dt.date(2026, 2, 23), redo=True)
    resumed = jobs.roll_last_seen(spark, source, root, first, last)
    assert whole.count() > 0
    assert whole.exceptAll(resumed).isEmpty() and resumed.exceptAll(whole).isEmpty()


def test_fit_with_a_holdout_counts_the_actual_activity(spark, data_root):
    tables = f"{data_root}/sf0.01"
    row = standard.fit_holdout_check(spark, tables).first()
    w = standard.Windows(dt.date(2026, 1, 26), 120, 28)
    actual = standard._rfn(spark, tables, w).agg(F.count("n"), F.sum("n_holdout"), F.count_if(F.col("n_holdout") > 0)).first()
    assert (row.n_users, row.actual_days, row.actual_active) == tuple(actual)
    assert min(row.alpha, row.beta, row.gamma, row.delta) > 0
    assert 0.5 < row.predicted_days / row.actual_days < 2
