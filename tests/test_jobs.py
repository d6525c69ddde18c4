"""The nightly jobs and their backfills on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revisit.plans import jobs, standard
from revisit.sources.store import PARAM_SCHEMA, params_frame


def test_a_run_without_clients_reads_back_no_rows(spark, workdir, data_root):
    source = standard.catalog_input(f"{data_root}/sf0.001")
    rows = jobs.predict_job(spark, "2020-01-01", spark.createDataFrame([(0.8, 0.7, 0.1, 1.4, dt.date(2019, 12, 1))], PARAM_SCHEMA), workdir, source)
    assert rows.count() == 0 and "prob_mau" in rows.columns


def test_backfill_reports_only_dates_with_too_few_clients(spark, workdir, data_root):
    source = standard.catalog_input(f"{data_root}/sf0.001")
    result = jobs.fit_backfill(spark, "2026-02-16", "2026-02-23", workdir, source)
    assert len(result.failed) == 2 and result.rows.count() == 0
    with pytest.raises(ValueError, match="outside the valid range"):
        jobs.fit_backfill(spark, "2026-02-16", "2026-02-23", workdir, source, buckets=[142])


def test_fit_over_the_whole_population(spark, data_root):
    row = standard.fit_job_typed(spark, f"{data_root}/sf0.001").first()
    assert row.n_users > 1 and min(row.alpha, row.beta, row.gamma, row.delta) > 0


def test_backfills_give_what_single_runs_give(spark, workdir, data_root):
    tables = f"{data_root}/sf0.001"
    source, params = standard.catalog_input(tables), standard.table(spark, tables, "model_params")
    days = [dt.date(2026, 2, 20), dt.date(2026, 2, 21), dt.date(2026, 2, 22)]
    jobs.predict_job(spark, days[1], params, f"{workdir}/scores", source)
    result = jobs.predict_backfill(spark, days[0], days[-1], params, f"{workdir}/scores", source)
    assert (result.ran, result.skipped) == ([days[0], days[2]], [days[1]])
    for day in days:
        single = jobs.predictions(spark, day, params, source)
        written = result.rows.where(F.col("submission_date_s3") == day).select(*single.columns)
        assert sorted(map(repr, written.collect())) == sorted(map(repr, single.collect()))
    options = standard.WHOLE_POPULATION
    fits = {r.submission_date_s3: r for r in jobs.fit_backfill(spark, "2026-02-09", "2026-02-23", f"{workdir}/fits", source, **options).rows.collect()}
    single = jobs.fit_job(spark, "2026-02-16", f"{workdir}/one", source, **options).first()
    assert len(fits) == 3 and fits[dt.date(2026, 2, 16)].n_users == single.n_users
    assert fits[dt.date(2026, 2, 16)].alpha == pytest.approx(single.alpha, rel=1e-5)


def test_a_backfill_reads_the_activity_once(spark, workdir, data_root, monkeypatch):
    reads, extract = [], jobs.ActivityInput.extract
    monkeypatch.setattr(jobs.ActivityInput, "extract", lambda self, *a, **k: reads.append(a) or extract(self, *a, **k))
    tables = f"{data_root}/sf0.001"
    jobs.predict_backfill(spark, "2026-02-22", "2026-02-24", standard.table(spark, tables, "model_params"), workdir, standard.catalog_input(tables))
    assert len(reads) == 1


def test_parameter_sets_are_judged_like_the_evaluation(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = sorted(standard.param_set_backtest(spark, tables).collect())
    summary = standard.holdout_error_summary(spark, tables).first()
    assert rows[-1].predicted_days == pytest.approx(summary.predicted_total, rel=1e-9) and rows[-1].mae == pytest.approx(summary.mae, rel=1e-9)
    assert {(r.n_clients, r.actual_days) for r in rows} == {(summary.n_clients, summary.actual_total)}
    assert max(r.submission_date_s3 for r in rows) <= standard.EVALUATION_RUN_DATE and all(0 <= r.brier <= 1 for r in rows)


def test_scores_by_country_use_the_fit_of_the_country(spark, workdir, data_root):
    source, day = standard.catalog_input(f"{data_root}/sf0.01"), standard.PREDICT_RUN_DATE
    rows = jobs.predict_by_country(spark, day, f"{workdir}/params", f"{workdir}/scores", source, minimum=30).cache()
    saved = {r.country if r.own_parameters else "common": r for r in spark.read.parquet(f"{workdir}/params").collect()}
    assert {r.country for r in rows.where("own_parameters").collect()} == set(saved) - {"common"} and len(saved) > 2
    assert all(r.n_users > 30 for r in saved.values())
    single = jobs.fit_job(spark, day, f"{workdir}/one", source, **standard.WHOLE_POPULATION).first()
    assert saved["common"].alpha == pytest.approx(single.alpha, rel=1e-4) and saved["common"].n_users == single.n_users

    key, scores = ("client_id", "sample_id"), ("prob_active", "prob_mau", "prob_daily_leave", "e_total_days_in_next_28_days")
    for name, part in (("common", rows.where("not own_parameters")), ("US", rows.where("own_parameters and country = 'US'"))):
        params = params_frame(spark, saved[name], day)
        plain = {tuple(r[c] for c in key): r for r in jobs.predictions(spark, day, params, source).collect()}
        assert len(plain) == rows.count()
        for row in part.collect():
            other = plain[tuple(row[c] for c in key)]
            assert [row[c] for c in scores] == pytest.approx([other[c] for c in scores], rel=1e-7, abs=1e-12)
            assert (row.country, row.recency, row.min_day) == (other.country, other.recency, other.min_day)
