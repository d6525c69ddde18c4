"""Standard runs of every job over a folder of tables, with the default parameters.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
file or folder per table (``clients_daily.parquet``, ``clients_daily_typed.parquet``,
``model_params.parquet``, ``pattern_counts.parquet``, ``events.parquet``,
``orders.parquet``, ``customer.parquet``, ``nation.parquet``), and returns a lazy
DataFrame.  Jobs that write (stores, stages, curated tables) write under a fresh
folder inside the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.dates import Windows, parse_compact_day
from revisit.functions.model import ModelParams
from revisit.operators import fitting, periods, quality, reports, retention, scoring, summary
from revisit.operators.merge import merge_in_batches
from revisit.plans import jobs
from revisit.sources import activity as act
from revisit.sources import erasure, store
from revisit.sources.session import scratch_root

# Fixed parameters used by the scoring examples (a typical desktop population).
EXAMPLE_PARAMS = ModelParams(0.825, 0.68, 0.0876, 1.385)
# Parameters used by the histogram likelihood examples.
LIKELIHOOD_PARAMS = ModelParams(0.62, 0.85, 0.28, 5.5)

SCORING_HOLDOUT_START = dt.date(2026, 3, 1)
FIT_RUN_DATE = dt.date(2026, 2, 23)
PREDICT_RUN_DATE = dt.date(2026, 2, 28)
EVALUATION_RUN_DATE = dt.date(2026, 2, 14)
SCAN_START, SCAN_END = dt.date(2025, 11, 1), dt.date(2026, 3, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def catalog(tables_dir: str) -> act.CatalogSource:
    return act.CatalogSource(f"{tables_dir.rstrip('/')}/clients_daily.parquet")


def warehouse(tables_dir: str, staging_root: str | None = None) -> act.WarehouseSource:
    return act.WarehouseSource(f"{tables_dir.rstrip('/')}/clients_daily_typed.parquet", staging_root=staging_root)


def catalog_input(tables_dir: str) -> jobs.ActivityInput:
    return jobs.ActivityInput("catalog", catalog=catalog(tables_dir))


def warehouse_input(tables_dir: str, **kw) -> jobs.ActivityInput:
    return jobs.ActivityInput("warehouse", warehouse=warehouse(tables_dir), **kw)


def _activity(spark, tables_dir, windows: Windows, dims=(), buckets=None) -> DataFrame:
    return act.scan_compact_dates(
        table(spark, tables_dir, "clients_daily"), windows.model_start, windows.extract_end, buckets, dims
    )


def _rfn(spark, tables_dir, windows: Windows, dims=(), buckets=None, with_holdout=True) -> DataFrame:
    return summary.rfn_table(_activity(spark, tables_dir, windows, dims, buckets), windows, dims, with_holdout)


# --- scans and windows -------------------------------------------------------------------


def scan_compact_dates(spark, tables_dir):
    """Population rows 2025-11-01 <= day < 2026-03-01 from the catalog form, all buckets."""
    return act.scan_compact_dates(table(spark, tables_dir, "clients_daily"), SCAN_START, SCAN_END)


def scan_typed_dates(spark, tables_dir):
    """The same extract from the warehouse form, after checking the source settings."""
    src = act.resolve_source("warehouse", warehouse=warehouse(tables_dir))
    return act.scan_typed_dates(src.read(spark), SCAN_START, SCAN_END)


def stage_activity(spark, tables_dir):
    """Stage the warehouse extract 2025-11-01..2026-03-07 (both included) and read it back."""
    root = scratch_root(spark, "stage")
    last = dt.date(2026, 3, 7)
    extract = act.scan_typed_dates(table(spark, tables_dir, "clients_daily_typed"), SCAN_START, last + dt.timedelta(days=1))
    return act.stage_activity(extract, root, SCAN_START, last)


def filter_sample_buckets(spark, tables_dir):
    """Rows of buckets 42 and 7 from the 2025-11-01..2026-02-28 extract."""
    return act.scan_compact_dates(table(spark, tables_dir, "clients_daily"), SCAN_START, SCAN_END, [42, "7"], ())


def split_windows(spark, tables_dir):
    """Row and client counts of the 120-day model window and 14-day holdout before/after 2026-03-01."""
    w = Windows(SCORING_HOLDOUT_START, 120, 14)
    return summary.split_windows(_activity(spark, tables_dir, w), w)


def filter_countries(spark, tables_dir):
    """R/F/N built only from GB rows (120 days before 2026-03-01)."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    rows = act.filter_countries(_activity(spark, tables_dir, w, ["country"]), ["GB"])
    return summary.rfn_table(rows, w, (), with_holdout=False)


# --- summaries -------------------------------------------------------------------------


def rfn_table(spark, tables_dir):
    """R/F/N with the five first-day dimensions and a 7-day holdout from 2026-03-01."""
    w = Windows(SCORING_HOLDOUT_START, 120, 7)
    return _rfn(spark, tables_dir, w, act.DEFAULT_DIMENSIONS)


def client_activity_span(spark, tables_dir):
    """First day, last day and distinct active days per client and bucket (120 days before 2026-03-01)."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    return summary.client_activity_span(_activity(spark, tables_dir, w), w)


def first_dimensions(spark, tables_dir):
    """First-day value of each of the five dimensions per client and bucket."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    dims = act.DEFAULT_DIMENSIONS
    return summary.first_dimensions(_activity(spark, tables_dir, w, dims), w, dims)


def holdout_counts(spark, tables_dir):
    """Distinct active days per client in the 14 days from 2026-02-15."""
    w = Windows(dt.date(2026, 2, 15), 120, 14)
    return summary.holdout_counts(_activity(spark, tables_dir, w), w)


def attach_holdout(spark, tables_dir):
    """R/F/N before 2026-02-23 with each client's 7-day holdout count over all its buckets."""
    w = Windows(FIT_RUN_DATE, 120, 7)
    return _rfn(spark, tables_dir, w).select(
        "client_id", "sample_id", "recency", "frequency", "n", "n_holdout"
    )


def pattern_histogram(spark, tables_dir):
    """Clients per (recency, frequency, n) in the 120 days before 2026-02-23, all buckets."""
    w = Windows(FIT_RUN_DATE, 120, 0)
    return summary.pattern_histogram(_rfn(spark, tables_dir, w, with_holdout=False))


def sample_clients(spark, tables_dir):
    """Hash sample (10%, seed 0) of the client summaries before 2026-02-23."""
    w = Windows(FIT_RUN_DATE, 120, 0)
    return fitting.sample_clients(_rfn(spark, tables_dir, w, with_holdout=False), 0.1, 0)


def training_population(spark, tables_dir):
    """Sampled clients and patterns available for a fit before 2026-02-23, against the 50,000 minimum."""
    w = Windows(FIT_RUN_DATE, 120, 0)
    sampled = fitting.sample_clients(_rfn(spark, tables_dir, w, with_holdout=False), 0.1, 0)
    return fitting.training_population(summary.pattern_histogram(sampled), 50000)


# --- model ----------------------------------------------------------------------------------


def _score_rfn(spark, tables_dir):
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    return _rfn(spark, tables_dir, w, with_holdout=False).select("client_id", "sample_id", "frequency", "recency", "n")


def prob_active(spark, tables_dir):
    """Chance each client is still active at the end of its window (fixed example parameters)."""
    return scoring.score_clients(
        _score_rfn(spark, tables_dir), EXAMPLE_PARAMS, (), window_days=120, scores=["prob_active"], publish=False
    )


def expected_active_days(spark, tables_dir):
    """Expected active days over the next 7, 14, 21 and 28 days per client."""
    names = [f"e_total_days_in_next_{h}_days" for h in (7, 14, 21, 28)]
    return scoring.score_clients(
        _score_rfn(spark, tables_dir), EXAMPLE_PARAMS, (7, 14, 21, 28), window_days=120, scores=names, publish=False
    )


def daily_usage_and_leave(spark, tables_dir):
    """Posterior mean daily usage and leave probabilities per client."""
    return scoring.score_clients(
        _score_rfn(spark, tables_dir),
        EXAMPLE_PARAMS,
        (),
        window_days=120,
        scores=["prob_daily_usage", "prob_daily_leave"],
        publish=False,
    )


def prob_mau(spark, tables_dir):
    """Chance each client is active at least once in the next 28 days."""
    return scoring.score_clients(
        _score_rfn(spark, tables_dir), EXAMPLE_PARAMS, (), mau_days=28, window_days=120, scores=["prob_mau"], publish=False
    )


def score_clients(spark, tables_dir):
    """All eight scores on the R/F/N table with dimensions, published names."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    rfn = _rfn(spark, tables_dir, w, act.DEFAULT_DIMENSIONS, with_holdout=False)
    return scoring.score_clients(rfn, EXAMPLE_PARAMS, window_days=120).select(
        *summary.KEYS, "recency", "frequency", "num_opportunities", "max_day", "min_day", *act.DEFAULT_DIMENSIONS, *scoring.score_names()
    )


def _params_as_of(spark, tables_dir, run_date) -> ModelParams:
    return store.latest_param_values(table(spark, tables_dir, "model_params"), run_date, f"{tables_dir}/model_params.parquet")


def score_distinct_patterns(spark, tables_dir):
    """Each distinct pattern of the 2026-02-28 summary with its count and scores, at that date's parameters."""
    params = _params_as_of(spark, tables_dir, PREDICT_RUN_DATE)
    w = Windows.ending_on(PREDICT_RUN_DATE, 120, 0)
    return scoring.score_patterns(_rfn(spark, tables_dir, w, with_holdout=False), params, window_days=120).select(
        "frequency", "recency", "n", "n_users", *scoring.score_names()
    )


def score_grid(spark, tables_dir):
    """Log-likelihood and scores of every pattern of a 120-day window at the 2026-02-28 parameters."""
    params = _params_as_of(spark, tables_dir, PREDICT_RUN_DATE)
    return scoring.score_grid(spark, params, 120).select("frequency", "recency", "n", "ln_l", *scoring.score_names())


def _clean_counts(spark, tables_dir, cohort: str) -> DataFrame:
    counts = table(spark, tables_dir, "pattern_counts").where(F.col("cohort") == cohort)
    return fitting.clean_histogram(counts)


def log_likelihood(spark, tables_dir):
    """Count-weighted log-likelihood and gradient of the release_120 histogram."""
    return fitting.log_likelihood(_clean_counts(spark, tables_dir, "release_120"), LIKELIHOOD_PARAMS)


def pattern_log_likelihood(spark, tables_dir):
    """Log-likelihood of each release_120 pattern."""
    return fitting.pattern_log_likelihood(_clean_counts(spark, tables_dir, "release_120"), LIKELIHOOD_PARAMS).select(
        "recency", "frequency", "n", "n_custs", "ln_l", "weighted"
    )


def fit_parameters(spark, tables_dir):
    """Penalised estimate from the release_120 histogram."""
    return fitting.fit_parameters(_clean_counts(spark, tables_dir, "release_120"))


def fit_cohorts(spark, tables_dir):
    """Unpenalised estimate for every cohort histogram."""
    return fitting.fit_cohorts(table(spark, tables_dir, "pattern_counts"))


def cohort_param_errors(spark, tables_dir):
    """Standard errors of every cohort's unpenalised parameters."""
    return fitting.cohort_param_errors(table(spark, tables_dir, "pattern_counts"))


def frequency_fit_check(spark, tables_dir):
    """Observed against expected clients per frequency for the panel_six cohort."""
    return reports.frequency_fit_check(_clean_counts(spark, tables_dir, "panel_six"), ModelParams(1.0, 1.0, 0.5, 3.0))


# --- example populations from other tables --------------------------------------------------


def entry_purchase_scores(spark, tables_dir):
    """Purchasers still active on 2024-01-23 and their expected purchase days over the next week."""
    events = table(spark, tables_dir, "events")
    rows = events.where(F.col("event_type") == "purchase").select(
        F.col("user_id").alias("client_id"),
        F.pmod(F.col("user_id"), F.lit(100)).cast("int").alias("sample_id"),
        F.to_date("ts").alias("submission_date"),
    )
    w = Windows(dt.date(2024, 1, 24), 21, 0)
    rfn = summary.rfn_table(rows, w, (), with_holdout=False)
    scored = scoring.score_clients(
        rfn, EXAMPLE_PARAMS, (7,), window_days=21, scores=["prob_active", "e_total_days_in_next_7_days"], publish=False
    )
    return scored.select("client_id", "sample_id", "frequency", "recency", "n", "prob_active", "e_total_days_in_next_7_days")


def order_client_scores(spark, tables_dir):
    """Shop customers scored from their order days, with segment and nation as dimensions."""
    orders = table(spark, tables_dir, "orders").select("o_custkey", "o_orderdate")
    customer = table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nation = table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    dims = customer.join(nation, customer.c_nationkey == nation.n_nationkey, "left").select(
        F.col("c_custkey").alias("client_id"), "c_mktsegment", F.col("n_name").alias("country")
    )
    rows = orders.select(
        F.col("o_custkey").alias("client_id"),
        F.pmod(F.col("o_custkey"), F.lit(100)).cast("int").alias("sample_id"),
        F.to_date("o_orderdate").alias("submission_date"),
    )
    w = Windows(dt.date(2001, 1, 1), 120, 7)
    rfn = summary.rfn_table(rows, w).join(dims, "client_id", "left")
    scored = scoring.score_clients(
        rfn, EXAMPLE_PARAMS, (28,), window_days=120, scores=["prob_active", "e_total_days_in_next_28_days", "prob_mau"], publish=False
    )
    return scored.select(
        "client_id",
        "sample_id",
        "recency",
        "frequency",
        F.col("n").alias("num_opportunities"),
        "n_holdout",
        "c_mktsegment",
        "country",
        "prob_active",
        "e_total_days_in_next_28_days",
        "prob_mau",
    )


# --- jobs and stores -------------------------------------------------------------------------


#: Fits on every client of every bucket instead of the nightly job's small sample.
WHOLE_POPULATION = {"buckets": range(100), "fraction": 1.0, "minimum": 1}


def fit_job(spark, tables_dir):
    """Fit for 2026-02-23 on all clients, saved under its date."""
    root = scratch_root(spark, "params")
    return jobs.fit_job(spark, FIT_RUN_DATE, root, catalog_input(tables_dir), **WHOLE_POPULATION)


def fit_job_typed(spark, tables_dir):
    """The same fit reading the warehouse form."""
    root = scratch_root(spark, "params")
    return jobs.fit_job(spark, FIT_RUN_DATE, root, warehouse_input(tables_dir), **WHOLE_POPULATION)


def fit_backfill(spark, tables_dir):
    """Weekly fits 2026-01-05..2026-02-23; dates failing the population guard give no row."""
    root = scratch_root(spark, "params")
    return jobs.fit_backfill(
        spark, dt.date(2026, 1, 5), FIT_RUN_DATE, root, catalog_input(tables_dir), **WHOLE_POPULATION
    ).rows


def _predict(spark, tables_dir, src: jobs.ActivityInput, run_date=PREDICT_RUN_DATE, root=None) -> DataFrame:
    root = root or scratch_root(spark, "predictions")
    return jobs.predict_job(spark, run_date, table(spark, tables_dir, "model_params"), root, src)


def predict_job(spark, tables_dir):
    """Nightly scoring for 2026-02-28 from the catalog form, written and read back."""
    return _predict(spark, tables_dir, catalog_input(tables_dir))


def predict_job_typed(spark, tables_dir):
    """Nightly scoring for 2026-02-28 from the warehouse form, written and read back."""
    return _predict(spark, tables_dir, warehouse_input(tables_dir))


def read_predictions(spark, tables_dir):
    """The five smallest (client_id, sample_id) rows of the 2026-02-28 scores as written."""
    root = scratch_root(spark, "predictions")
    _predict(spark, tables_dir, catalog_input(tables_dir), root=root)
    preview = store.preview_predictions(spark, root, PREDICT_RUN_DATE, 5)
    return preview.select(
        "client_id", "sample_id", "recency", "frequency", "num_opportunities", "prob_active", "e_total_days_in_next_28_days", "prob_mau"
    )


def predict_backfill(spark, tables_dir):
    """Scoring for each date 2026-02-22..2026-02-28, each with its own as-of parameters."""
    root = scratch_root(spark, "predictions")
    res = jobs.predict_backfill(
        spark, dt.date(2026, 2, 22), PREDICT_RUN_DATE, table(spark, tables_dir, "model_params"), root, catalog_input(tables_dir)
    )
    return res.rows.select(
        "submission_date_s3",
        "client_id",
        "sample_id",
        "recency",
        "frequency",
        "num_opportunities",
        "prob_active",
        "e_total_days_in_next_7_days",
        "e_total_days_in_next_28_days",
        "prob_mau",
    )


def predict_by_country(spark, tables_dir):
    """Nightly scoring for 2026-02-28 with parameters fitted to each country of more than 30 clients."""
    roots = [scratch_root(spark, name) for name in ("params", "predictions")]
    return jobs.predict_by_country(spark, PREDICT_RUN_DATE, *roots, catalog_input(tables_dir), minimum=30)


def erase_clients(spark, tables_dir):
    """Deletion requests carried out on a store of the activity and on that of a week's scores.

    The requests stand in for real ones: all clients whose id has an MD5 sum that begins with 0.
    """
    raw, root = table(spark, tables_dir, "clients_daily"), scratch_root(spark, "stores")
    erasure.write_days(raw.withColumn("day", parse_compact_day(F.col("submission_date_s3"))), f"{root}/activity", "day")
    params = table(spark, tables_dir, "model_params")
    jobs.predict_backfill(spark, dt.date(2026, 2, 22), PREDICT_RUN_DATE, params, f"{root}/predictions", catalog_input(tables_dir))
    requests = raw.where(F.md5("client_id").startswith("0"))
    records = (
        erasure.erase_clients(spark, f"{root}/activity", requests, "day", "submission_date_s3").withColumn("store", F.lit("activity")),
        erasure.erase_clients(spark, f"{root}/predictions", requests, store.DATE_COLUMN, subfolders=["sample_id"]).withColumn("store", F.lit("predictions")),
    )
    return records[0].unionByName(records[1]).select("store", "day", "n_before", "n_erased", "n_clients")


def asof_arrival_scores(spark, tables_dir):
    """Scores for 2026-02-28 from the warehouse rows that had arrived by 2026-03-01 06:00."""
    cutoff = dt.datetime(2026, 3, 1, 6, 0)
    src = warehouse_input(tables_dir, arrived_by=cutoff)
    scored = jobs.predictions(spark, PREDICT_RUN_DATE, table(spark, tables_dir, "model_params"), src, dimensions=())
    return scored.select(
        "client_id", "sample_id", "recency", "frequency", "num_opportunities", "prob_active", "e_total_days_in_next_28_days", "prob_mau"
    )


def latest_params(spark, tables_dir):
    """The newest parameter row dated on or before 2026-02-28."""
    return store.latest_params(table(spark, tables_dir, "model_params"), PREDICT_RUN_DATE, f"{tables_dir}/model_params.parquet")


def params_asof_dates(spark, tables_dir):
    """The parameter row each day 2025-01-01..2026-03-31 would score with."""
    return store.params_asof_dates(table(spark, tables_dir, "model_params"), dt.date(2025, 1, 1), dt.date(2026, 3, 31))


def param_history_changes(spark, tables_dir):
    """Relative change of each parameter between consecutive fits."""
    return reports.param_history_changes(table(spark, tables_dir, "model_params"))


# --- evaluation and reports ------------------------------------------------------------------


def _evaluation_rfn(spark, tables_dir, dims=()):
    w = Windows.ending_on(EVALUATION_RUN_DATE, 120, 28)
    return _rfn(spark, tables_dir, w, dims), w


def holdout_evaluation(spark, tables_dir):
    """Predicted against actual active days over the 28 days after 2026-02-14."""
    params = _params_as_of(spark, tables_dir, EVALUATION_RUN_DATE)
    rfn, _ = _evaluation_rfn(spark, tables_dir)
    return reports.holdout_evaluation(rfn, params, 28, window_days=120)


def holdout_error_summary(spark, tables_dir):
    """Totals, bias, MAE and RMSE of the 28-day holdout evaluation."""
    return reports.holdout_error_summary(holdout_evaluation(spark, tables_dir))


def param_set_backtest(spark, tables_dir):
    """The 28-day forecasts made on 2026-02-14 by every parameter set known then, against what happened."""
    rfn, _ = _evaluation_rfn(spark, tables_dir)
    return reports.param_set_backtest(rfn, table(spark, tables_dir, "model_params"), EVALUATION_RUN_DATE)


def conditional_expectations(spark, tables_dir):
    """Mean predicted against mean actual holdout days per past frequency."""
    return reports.conditional_expectations(holdout_evaluation(spark, tables_dir))


def recency_calibration(spark, tables_dir):
    """Mean predicted against mean actual holdout days per recency, after 2026-02-14."""
    return reports.conditional_expectations(holdout_evaluation(spark, tables_dir), "recency")


def mau_forecast_vs_actual(spark, tables_dir):
    """Expected against actual 28-day actives per first-day country after 2026-02-14."""
    params = _params_as_of(spark, tables_dir, EVALUATION_RUN_DATE)
    rfn, _ = _evaluation_rfn(spark, tables_dir, ["country"])
    return reports.mau_forecast_vs_actual(rfn, params, 28, window_days=120)


def expected_daily_active_forecast(spark, tables_dir):
    """Expected against observed active clients on each of the 28 days after 2026-02-14."""
    params = _params_as_of(spark, tables_dir, EVALUATION_RUN_DATE)
    w = Windows.ending_on(EVALUATION_RUN_DATE, 120, 28)
    return reports.expected_daily_active_forecast(_activity(spark, tables_dir, w), w, params, 28)


def total_active_forecast(spark, tables_dir):
    """Clients active daily and monthly over the 28 days after 2026-02-14, newcomers included: forecast and outcome."""
    params, w = _params_as_of(spark, tables_dir, EVALUATION_RUN_DATE), Windows.ending_on(EVALUATION_RUN_DATE, 120, 28)
    first = w.model_start - dt.timedelta(days=28)
    activity = act.scan_compact_dates(table(spark, tables_dir, "clients_daily"), first, w.extract_end, None, ())
    return reports.total_active_forecast(activity, w, params, 28)


def _predictions(spark, tables_dir, run_date=PREDICT_RUN_DATE) -> DataFrame:
    return jobs.predictions(spark, run_date, table(spark, tables_dir, "model_params"), catalog_input(tables_dir))


def segment_retention_summary(spark, tables_dir):
    """Client count and retention outlook per first-day country and OS."""
    return reports.segment_retention_summary(_predictions(spark, tables_dir))


def at_risk_top_clients(spark, tables_dir):
    """Per country, the ten heavy past users least likely to still be active."""
    return reports.at_risk_top_clients(_predictions(spark, tables_dir), 20, 10)


def prob_active_distribution(spark, tables_dir):
    """Clients per bucket and tenth of the chance still active."""
    return reports.prob_active_distribution(_predictions(spark, tables_dir))


def approx_score_quantiles(spark, tables_dir):
    """Approximate deciles 1, 5 and 9 of the chance still active per country."""
    return reports.approx_score_quantiles(_predictions(spark, tables_dir))


def sampled_population_totals(spark, tables_dir):
    """Bucket 42's scores scaled by 100 against the whole population."""
    return reports.sampled_population_totals(_predictions(spark, tables_dir), 42)


# --- data quality -------------------------------------------------------------------------------


def activity_quality_report(spark, tables_dir):
    """Rows rejected or merged by each validation rule of the catalog table."""
    return quality.activity_quality_report(table(spark, tables_dir, "clients_daily"))


def _curated(spark, tables_dir, name: str) -> DataFrame:
    root = scratch_root(spark, "curated")
    quality.curate_activity(table(spark, tables_dir, "clients_daily"), root)
    return spark.read.parquet(f"{root}/{name}")


def quarantine_bad_rows(spark, tables_dir):
    """Catalog rows failing validation, set aside by the job that curates the others."""
    return _curated(spark, tables_dir, "quarantine").select(*quality.CATALOG_COLUMNS, "reason")


def clean_client_days(spark, tables_dir):
    """Curated one-row-per-client-day table of the rows that pass validation, written by day and read back."""
    return _curated(spark, tables_dir, "client_days").select(
        "client_id", "sample_id", "submission_date", *act.DEFAULT_DIMENSIONS, "n_rows"
    )


def client_dimension_history(spark, tables_dir):
    """Validity periods of every client's dimensions, stored through 2026-02-28 and then extended by the days since."""
    days, root = _curated(spark, tables_dir, "client_days"), scratch_root(spark, "periods")
    last = days.agg(F.max("submission_date")).first()[0] or PREDICT_RUN_DATE
    for until in sorted({min(PREDICT_RUN_DATE, last), last}):
        periods.extend_history(days, root, until)
    return periods.read_history(spark, root)


def upsert_client_days(spark, tables_dir):
    """Warehouse rows merged month by month of arrival into a curated client-day table."""
    root = scratch_root(spark, "merged")
    typed = table(spark, tables_dir, "clients_daily_typed")
    return merge_in_batches(typed, f"{root}/client_days", "month")


def multi_bucket_clients(spark, tables_dir):
    """Client ids stored under more than one bucket."""
    return quality.multi_bucket_clients(quality.parsed_rows(table(spark, tables_dir, "clients_daily")))


def cloned_client_detection(spark, tables_dir):
    """Client ids with five or more rows on some day."""
    return quality.cloned_client_detection(quality.parsed_rows(table(spark, tables_dir, "clients_daily")), 5)


def dimension_changes(spark, tables_dir):
    """How often each dimension changes within clients' 120-day windows before 2026-03-01."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    rows = _activity(spark, tables_dir, w, act.DEFAULT_DIMENSIONS).where(w.in_model(F.col("submission_date")))
    return quality.dimension_changes(rows)


def late_arrival_report(spark, tables_dir):
    """Late and redelivered warehouse rows per activity day."""
    return quality.late_arrival_report(table(spark, tables_dir, "clients_daily_typed"))


def late_rows_rerun(spark, tables_dir):
    """Run dates 2025-12-01..2026-03-31 whose inputs received late rows after they were scored."""
    return quality.late_rows_rerun(table(spark, tables_dir, "clients_daily_typed"), dt.date(2025, 12, 1), dt.date(2026, 3, 31))


def _whole_span(spark, tables_dir) -> DataFrame:
    return act.scan_compact_dates(table(spark, tables_dir, "clients_daily"), None, None, dimensions=("country",))


def bucket_balance(spark, tables_dir):
    """Rows, clients and client share per sample bucket in the 120 days before 2026-03-01."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    return quality.bucket_balance(_activity(spark, tables_dir, w))


def daily_active_clients(spark, tables_dir):
    """Daily and trailing 28-day distinct active clients of the population."""
    return quality.daily_active_clients(_whole_span(spark, tables_dir))


def population_breakdown(spark, tables_dir):
    """Rows, clients and first/last day per product and raw channel."""
    raw = table(spark, tables_dir, "clients_daily")
    return quality.population_breakdown(quality.parsed_rows(raw))


def approx_daily_clients(spark, tables_dir):
    """Approximate distinct active clients per day over the whole span."""
    return quality.approx_daily_clients(_whole_span(spark, tables_dir))


def approx_country_clients(spark, tables_dir):
    """Approximate distinct clients per country in the 120 days before 2026-03-01."""
    w = Windows(SCORING_HOLDOUT_START, 120, 0)
    return quality.approx_country_clients(_activity(spark, tables_dir, w, ["country"]))


def fit_holdout_check(spark, tables_dir):
    """Fit for 2026-02-23 with its last 28 days held back, against the activity of those days."""
    return jobs.fit_holdout_check(spark, FIT_RUN_DATE, catalog_input(tables_dir))


def score_drift(spark, tables_dir):
    """Change of every mean score per country and OS from the stored scores of 2026-02-27 to those of 2026-02-28."""
    root = scratch_root(spark, "predictions")
    dates = PREDICT_RUN_DATE - dt.timedelta(days=1), PREDICT_RUN_DATE
    for day in dates:
        _predict(spark, tables_dir, catalog_input(tables_dir), day, root)
    before, after = (store.stored_predictions(spark, root, day) for day in dates)
    return reports.score_drift(before, after, scoring.score_names())


def roll_last_seen(spark, tables_dir):
    """The last 28 days of activity of every client on each day 2026-02-22..2026-02-28, rolled forward day by day."""
    root = scratch_root(spark, "last_seen")
    return jobs.roll_last_seen(spark, catalog_input(tables_dir), root, dt.date(2026, 2, 22), PREDICT_RUN_DATE)


#: The full weeks, Monday to Sunday, that the weekly reports cover.
FIRST_MONDAY, WEEKS = dt.date(2025, 9, 1), 30


def _weekly_activity(spark, tables_dir) -> DataFrame:
    end = FIRST_MONDAY + dt.timedelta(weeks=WEEKS)
    return act.scan_compact_dates(table(spark, tables_dir, "clients_daily"), FIRST_MONDAY, end, dimensions=())


def cohort_retention(spark, tables_dir):
    """Share of each week's new clients that is active in every later week, 2025-09-01..2026-03-29."""
    return retention.cohort_retention(_weekly_activity(spark, tables_dir), FIRST_MONDAY, WEEKS)


def weekly_client_flows(spark, tables_dir):
    """New, retained, returned and lapsed clients of each week, 2025-09-01..2026-03-29."""
    return retention.weekly_client_flows(_weekly_activity(spark, tables_dir), FIRST_MONDAY, WEEKS)
