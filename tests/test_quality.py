"""Validation, curation, merging and monitoring operators against brute-force results on small rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revisit.operators import merge

D = dt.date
T = dt.datetime
CATALOG_SCHEMA = (
    "client_id string, sample_id string, submission_date_s3 string, app_name string, channel string, "
    "locale string, normalized_channel string, os string, normalized_os_version string, country string"
)
TYPED_SCHEMA = (
    "client_id string, sample_id int, submission_date date, app_name string, channel string, locale string, "
    "normalized_channel string, os string, normalized_os_version string, country string, ingested_at timestamp_ntz"
)
GOOD = "1a1a1a1a-2222-4333-8444-55555555555f"
OTHER = "aaaaaaaa-bbbb-4ccc-8ddd-eeeeeeeeeeee"


def crow(cid=GOOD, bucket="5", day="20260105", app="Lumen", channel="release", locale="en-US", country="US"):
    return (cid, bucket, day, app, channel, locale, "release", "Linux", "6.1", country)


# Made-up rows for the tests: bad days, bad buckets, non-canonical ids, repeats.
RAW = [
    crow(),
    crow(),
    crow(locale="de"),
    crow(day="20260106", locale=None),
    crow(day="2026-01-07"),
    crow(day="20261301"),
    crow(bucket=None),
    crow(bucket="100"),
    crow(cid=GOOD.upper()),
    crow(cid="{" + GOOD + "}"),
    crow(cid=""),
    crow(cid=OTHER, app="Lumen Lite"),
    crow(cid=OTHER, channel=None),
    crow(cid=OTHER, day="20260108"),
]


def _before_shuffle(rows):
    """The plan of what each task does with its input split."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    return plan.rpartition("Exchange hashpartitioning")[2]


def _typed_rows():
    # Made-up arrivals: redeliveries, ties on arrival time, rows without a bucket.
    base = (GOOD, 5, D(2026, 1, 5), "Lumen", "release", "en-US", "release", "Linux", "6.1", "US")
    rows = [
        (*base, T(2026, 1, 6, 1)),
        (*base[:5], "fr", *base[6:], T(2026, 1, 9, 1)),
        (*base[:5], "de", *base[6:], T(2026, 1, 9, 1)),
        (*base, T(2026, 2, 20, 3)),
        (OTHER, 7, D(2026, 1, 20), "Quillpad", "beta", None, "beta", "Darwin", "23.4.0", "FR", T(2026, 1, 21, 2)),
        (OTHER, 7, D(2026, 1, 20), "Quillpad", "beta", None, "beta", "Darwin", "23.4.0", "FR", T(2026, 3, 5, 2)),
        (OTHER, None, D(2026, 1, 20), "Quillpad", "beta", None, "beta", "Darwin", "23.4.0", "FR", T(2026, 3, 6, 2)),
    ]
    return rows


def test_merge_keeps_latest_delivery_for_any_batching(spark, workdir):
    typed = spark.createDataFrame(_typed_rows(), TYPED_SCHEMA)
    whole = merge.merge_in_batches(typed, os.path.join(workdir, "one"), "year").collect()
    monthly = merge.merge_in_batches(typed, os.path.join(workdir, "two"), "month").collect()
    daily = merge.merge_in_batches(typed, os.path.join(workdir, "three"), "day").collect()
    assert sorted(whole) == sorted(monthly) == sorted(daily)
    by_key = {(r.client_id, r.submission_date): r for r in whole}
    good = by_key[(GOOD, D(2026, 1, 5))]
    assert (good.n_versions, good.ingested_at, good.locale) == (4, T(2026, 2, 20, 3), "en-US")
    other = by_key[(OTHER, D(2026, 1, 20))]
    assert (other.n_versions, other.ingested_at) == (2, T(2026, 3, 5, 2))


def test_merge_is_idempotent_and_resumes(spark, workdir):
    path = os.path.join(workdir, "target")
    typed = spark.createDataFrame(_typed_rows(), TYPED_SCHEMA)
    merge.merge_in_batches(typed.where(F.col("ingested_at") < T(2026, 1, 21)), path, "month")
    final = merge.merge_in_batches(typed, path, "month").collect()
    again = merge.merge_in_batches(typed, path, "month").collect()
    fresh = merge.merge_in_batches(typed, os.path.join(workdir, "fresh"), "month").collect()
    assert sorted(final) == sorted(again) == sorted(fresh)
    assert merge.last_merged(spark, path) == max(r.ingested_at for r in fresh)


def test_merge_keeps_rows_that_share_an_arrival_time_over_two_batches(spark, workdir):
    rows = [(c, 1, D(2026, 1, 5), *["x"] * 7, T(2026, 1, 6)) for c in ("a", "b")]
    for i, row in enumerate([*rows, rows[1]]):
        merge.merge_batch(spark.createDataFrame([row], TYPED_SCHEMA), workdir, f"delivery{min(i, 1)}")
    assert {(r.client_id, r.n_versions) for r in merge.merged_client_days(spark, workdir).collect()} == {("a", 1), ("b", 1)}


def test_merge_reads_only_new_batches(spark, workdir):
    typed = spark.createDataFrame(_typed_rows(), TYPED_SCHEMA)

    def read():
        return {f.rsplit("/", 2)[-2].split("=")[0 if "/merged=" in f else 1] for f in merge.merged_client_days(spark, workdir).inputFiles()}

    merge.merge_in_batches(typed.where(F.col("ingested_at") < T(2026, 3, 1)), workdir, "month")
    # More rows may still arrive in the newest month, so it is not stored yet.
    assert read() == {"merged", "month20260201000000"}
    merge.merge_in_batches(typed, workdir, "month")
    assert read() == {"merged", "month20260301000000"}
    merge.fold_batches(spark, workdir)
    assert read() == {"merged"}
    assert sorted(merge.merged_client_days(spark, workdir).collect()) == sorted(merge.merge_in_batches(typed, f"{workdir}/whole", "year").collect())


def test_merge_counts_only_committed_batches(spark, workdir):
    typed = spark.createDataFrame(_typed_rows(), TYPED_SCHEMA)
    whole = merge.merge_in_batches(typed, workdir, "month").collect()
    stopped = sorted(d for d in os.listdir(workdir) if d.startswith("batch="))[0]
    os.rename(os.path.join(workdir, stopped, "_SUCCESS"), os.path.join(workdir, stopped, "_stopped"))
    received = sum(r.n_versions for r in whole)
    assert sum(r.n_versions for r in merge.merged_client_days(spark, workdir).collect()) < received
    assert sorted(merge.merge_in_batches(typed, workdir, "month").collect()) == sorted(whole)


def test_tie_on_arrival_takes_smallest_values(spark, workdir):
    rows = [r for r in _typed_rows() if r[-1] == T(2026, 1, 9, 1)]
    out = merge.merge_in_batches(spark.createDataFrame(rows, TYPED_SCHEMA), os.path.join(workdir, "t"), "month").first()
    assert out.locale == "de" and out.n_versions == 2


def test_daily_forecast_matches_per_day_scores(spark, data_root):
    from revisit.functions.dates import Windows
    from revisit.functions.model import ModelParams, add_scores
    from revisit.operators import reports, summary
    from revisit.sources.activity import scan_compact_dates

    params = ModelParams(0.6, 0.9, 0.3, 5.0)
    w = Windows.ending_on(D(2026, 2, 14), 120, 28)
    raw = spark.read.parquet(f"{data_root}/sf0.01/clients_daily.parquet")
    rows = scan_compact_dates(raw, w.model_start, w.extract_end, dimensions=())
    rfn = summary.rfn_table(rows, w, (), with_holdout=False)
    holdout = rows.where(w.in_holdout(F.col("submission_date"))).select("client_id", "submission_date").distinct()
    got = {r.day_offset: r for r in reports.expected_daily_active_forecast(rows, w, params, 28).collect()}
    clients = rfn.select("client_id", "frequency", "recency", "n").collect()
    active = {}
    for r in holdout.collect():
        active.setdefault(r.submission_date, set()).add(r.client_id)
    for m in (1, 2, 7, 28):
        scored = add_scores(rfn, params, days_later=m, scores=["prob_active"])
        expected = scored.select(
            F.sum((F.lit(params.alpha) + F.col("frequency")) / (F.lit(params.alpha + params.beta) + F.col("n")) * F.col("prob_active"))
        ).first()[0]
        assert got[m].expected_active == pytest.approx(expected, rel=1e-9)
        day = w.holdout_start + dt.timedelta(days=m - 1)
        assert got[m].day == day
        assert got[m].actual_active == sum(1 for c in clients if c.client_id in active.get(day, set()))
