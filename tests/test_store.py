"""Parameter and prediction stores, and the jobs that use them."""

import datetime as dt
import os

import pytest
from revisit.plans import jobs
from revisit.sources import activity as act
from revisit.sources import store

D = dt.date


def params_rows(spark, rows):
    return spark.createDataFrame(rows, store.PARAM_SCHEMA)


def test_write_params_replaces_only_its_date(spark, workdir):
    root = os.path.join(workdir, "params")
    store.write_params(store.params_frame(spark, (1, 2, 3, 4)), root, D(2026, 1, 5))
    store.write_params(store.params_frame(spark, (5, 6, 7, 8)), root, "2026-01-12")
    store.write_params(store.params_frame(spark, (9, 9, 9, 9)), root, D(2026, 1, 12))
    rows = sorted(store.read_params(spark, root).collect())
    assert [(r.submission_date_s3, r.alpha) for r in rows] == [(D(2026, 1, 5), 1.0), (D(2026, 1, 12), 9.0)]
    assert len([f for f in os.listdir(store.date_dir(root, D(2026, 1, 12))) if f.endswith(".parquet")]) == 1


def test_missing_store_names_its_path(spark, workdir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        store.read_params(spark, os.path.join(workdir, "nowhere"))


def test_latest_params_as_of(spark):
    hist = params_rows(spark, [(1.0, 1.0, 1.0, 1.0, D(2026, 1, 5)), (2.0, 2.0, 2.0, 2.0, D(2026, 1, 12)), (3.0, 3.0, 3.0, 3.0, D(2026, 1, 26))])
    assert store.latest_params(hist, D(2026, 1, 12)).first().alpha == 2.0
    assert store.latest_params(hist, D(2026, 1, 25)).first().alpha == 2.0
    assert store.latest_params(hist, D(2027, 1, 1)).first().alpha == 3.0
    with pytest.raises(LookupError, match="2026-01-04 in test store"):
        store.latest_params(hist, D(2026, 1, 4), "test store")


def test_params_as_of_every_day(spark):
    hist = params_rows(spark, [(1.0, 1.0, 1.0, 1.0, D(2026, 1, 5)), (2.0, 2.0, 2.0, 2.0, D(2026, 1, 19))])
    out = {r.run_date: r.params_date for r in store.params_asof_dates(hist, D(2026, 1, 1), D(2026, 1, 25)).collect()}
    assert min(out) == D(2026, 1, 5) and max(out) == D(2026, 1, 25)
    assert len(out) == 21
    assert out[D(2026, 1, 18)] == D(2026, 1, 5) and out[D(2026, 1, 19)] == D(2026, 1, 19)


def test_store_roots():
    assert store.store_root("s3", "bucket", "prefix/params") == "s3a://bucket/prefix/params"
    assert store.store_root("gs", "bucket", "p") == "gs://bucket/p"
    assert store.store_root("file", "/tmp/x", "p") == "file:///tmp/x/p"
    with pytest.raises(ValueError):
        store.store_root("ftp", "b", "p")


def test_write_predictions_replaces_whole_date(spark, workdir):
    root = os.path.join(workdir, "preds")
    schema = "client_id string, sample_id int, prob_active double"
    store.write_predictions(spark.createDataFrame([("a", 1, 0.5), ("b", 2, 0.5), ("c", 3, 0.5)], schema), root, D(2026, 2, 28))
    store.write_predictions(spark.createDataFrame([("z", 9, 0.1)], schema), root, D(2026, 2, 27))
    store.write_predictions(spark.createDataFrame([("a", 1, 0.7)], schema), root, D(2026, 2, 28))
    rows = sorted((r.submission_date_s3, r.client_id, r.sample_id, r.prob_active) for r in store.read_predictions(spark, root).collect())
    assert rows == [(D(2026, 2, 27), "z", 9, 0.1), (D(2026, 2, 28), "a", 1, 0.7)]
    assert sorted(os.listdir(store.date_dir(root, D(2026, 2, 28)))) == ["._SUCCESS.crc", "_SUCCESS", "sample_id=1"]


def _catalog_file(spark, workdir, rows):
    path = os.path.join(workdir, "clients_daily.parquet")
    schema = (
        "client_id string, sample_id string, submission_date_s3 string, app_name string, channel string, locale string, "
        "normalized_channel string, os string, normalized_os_version string, country string"
    )
    spark.createDataFrame(rows, schema).write.parquet(path)
    return jobs.ActivityInput("catalog", catalog=act.CatalogSource(path))


def _history(n_clients=300, days=40):
    # Made-up activity: client i is active on days where (day * (i % 7 + 1)) % 5 < 2 + i % 3.
    rows = []
    start = D(2026, 1, 1)
    for i in range(n_clients):
        cid = f"{i:08x}-0000-4000-8000-000000000000"
        for d in range(days):
            if i % 11 == 0 and d > 10:
                break
            if (d * (i % 7 + 1)) % 5 < 2 + i % 3:
                day = (start + dt.timedelta(days=d)).strftime("%Y%m%d")
                rows.append((cid, str(i % 3), day, "Lumen", "release", "en-US", "release", "Linux", "6.1", "US"))
    return rows


def test_fit_guard_writes_nothing(spark, workdir):
    src = _catalog_file(spark, workdir, _history(30))
    root = os.path.join(workdir, "params")
    with pytest.raises(ValueError, match="need more than 50000"):
        jobs.fit_job(spark, D(2026, 2, 5), root, src, model_days=30, buckets=[], fraction=1.0)
    assert not os.path.exists(root)


def test_fit_then_predict_round_trip(spark, workdir):
    src = _catalog_file(spark, workdir, _history())
    params_root = os.path.join(workdir, "params")
    preds_root = os.path.join(workdir, "preds")
    fit = jobs.fit_job(spark, D(2026, 2, 5), params_root, src, model_days=30, buckets=[], fraction=1.0, minimum=10).first()
    assert fit.submission_date_s3 == D(2026, 2, 5) and fit.n_users == 300
    assert min(fit.alpha, fit.beta, fit.gamma, fit.delta) > 0
    out = jobs.predict_job(spark, D(2026, 2, 8), params_root, preds_root, src, model_days=30)
    rows = out.collect()
    assert len(rows) == 300
    assert len(out.columns) == 20
    assert all(0 <= r.prob_mau <= 1 and 0 <= r.prob_active <= 1 for r in rows)
    assert all(r.e_total_days_in_next_7_days <= r.e_total_days_in_next_28_days for r in rows)
    with pytest.raises(LookupError, match="2026-02-04"):
        jobs.predict_job(spark, D(2026, 2, 4), params_root, preds_root, src, model_days=30)


def test_predict_backfill_resumes(spark, workdir):
    src = _catalog_file(spark, workdir, _history(60))
    params = store.params_frame(spark, (0.8, 0.7, 0.1, 1.4), D(2026, 1, 1))
    root = os.path.join(workdir, "preds")
    first = jobs.predict_backfill(spark, D(2026, 2, 1), D(2026, 2, 3), params, root, src, model_days=30)
    assert first.ran == [D(2026, 2, 1), D(2026, 2, 2), D(2026, 2, 3)]
    full = sorted(first.rows.collect())
    # A stop in the middle of a date leaves it without its commit marker.
    os.remove(os.path.join(store.date_dir(root, D(2026, 2, 2)), "_SUCCESS"))
    again = jobs.predict_backfill(spark, D(2026, 2, 1), D(2026, 2, 3), params, root, src, model_days=30)
    assert again.ran == [D(2026, 2, 2)] and again.skipped == [D(2026, 2, 1), D(2026, 2, 3)]
    assert sorted(again.rows.collect()) == full
    day_one = len([r for r in full if r.submission_date_s3 == D(2026, 2, 1)])
    forced = jobs.predict_backfill(spark, D(2026, 2, 1), D(2026, 2, 1), params, root, src, model_days=30, force=True)
    assert forced.ran == [D(2026, 2, 1)]
    assert forced.rows.count() == day_one


def _typed_file(spark, workdir):
    # Made-up warehouse rows: one landing on time, one a week late, one without a bucket.
    path = os.path.join(workdir, "clients_daily_typed.parquet")
    rows = []
    for i in range(40):
        cid = f"{i:08x}-0000-4000-8000-000000000000"
        for d in range(0, 30, 1 + i % 4):
            day = D(2026, 1, 1) + dt.timedelta(days=d)
            late = dt.timedelta(days=7 if (i + d) % 9 == 0 else 0, hours=5)
            rows.append((cid, i % 4, day, "Lumen", "release", "en", "release", "Linux", "6", "US", dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) + late))
    rows.append(("ffffffff-0000-4000-8000-000000000000", None, D(2026, 1, 5), "Lumen", "release", "en", "release", "Linux", "6", "US", dt.datetime(2026, 1, 6)))
    schema = (
        "client_id string, sample_id int, submission_date date, app_name string, channel string, locale string, "
        "normalized_channel string, os string, normalized_os_version string, country string, ingested_at timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path, rows


def test_warehouse_source_with_stage_and_arrival_cutoff(spark, workdir):
    path, rows = _typed_file(spark, workdir)
    stage_root = os.path.join(workdir, "stage")
    params = store.params_frame(spark, (0.8, 0.7, 0.1, 1.4), D(2026, 1, 1))
    staged = jobs.ActivityInput("warehouse", warehouse=act.WarehouseSource(path, staging_root=stage_root), stage=True)
    plain = jobs.ActivityInput("warehouse", warehouse=act.WarehouseSource(path))
    a = sorted(jobs.predictions(spark, D(2026, 1, 30), params, staged, model_days=30, dimensions=()).collect())
    b = sorted(jobs.predictions(spark, D(2026, 1, 30), params, plain, model_days=30, dimensions=()).collect())
    assert a == b and len(a) == 40
    assert os.listdir(stage_root) == ["activity_20260101_20260130"]
    cutoff = dt.datetime(2026, 1, 31, 6)
    early = jobs.ActivityInput("warehouse", warehouse=act.WarehouseSource(path), arrived_by=cutoff)
    seen = jobs.predictions(spark, D(2026, 1, 30), params, early, model_days=30, dimensions=())
    arrived = {(r[0], r[1]) for r in rows if r[1] is not None and r[10] <= cutoff and r[2] <= D(2026, 1, 30)}
    assert {(r.client_id, r.sample_id) for r in seen.collect()} == arrived
    with pytest.raises(ValueError, match="incomplete"):
        jobs.predictions(spark, D(2026, 1, 30), params, jobs.ActivityInput("warehouse", warehouse=act.WarehouseSource("")))
