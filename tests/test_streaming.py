"""Streaming jobs: results equal a batch computation and survive a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revisit.streaming import arrivals

D = dt.date
T = dt.datetime


def _rows():
    # Made-up arrivals: clients active on various days, some redelivered, some late, some outside the population.
    rows = []
    for i in range(60):
        day = D(2026, 1, 1) + dt.timedelta(days=i % 12)
        delay = dt.timedelta(hours=6 + (i * 29) % (24 * 7))
        cid = f"{i % 7:08x}-0000-4000-8000-000000000000"
        app = "Lumen" if i % 11 else "Quillpad"
        bucket = None if i % 17 == 0 else i % 3
        rows.append((cid, bucket, day, app, "release", "en", "release", "Linux", "6", "US", T.combine(day, dt.time()) + delay))
        if i % 5 == 0:
            rows.append((cid, bucket, day, app, "release", "en", "release", "Linux", "6", "US", T.combine(day, dt.time()) + delay + dt.timedelta(hours=3)))
    return sorted(rows, key=lambda r: r[-1])


def _land(spark, folder, rows, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, arrivals.WAREHOUSE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _accepted(rows):
    return [
        r for r in rows
        if r[1] is not None and r[3] == "Lumen" and r[4] == "release" and r[-1] < T.combine(r[2] + dt.timedelta(days=4), dt.time())
    ]


def test_daily_counts_match_batch_and_survive_restart(spark, workdir):
    rows = _rows()
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, rows[: len(rows) // 2], 3)
    arrivals.run_daily_active_counts(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(spark, landing, rows[len(rows) // 2 :], 3)
    arrivals.run_daily_active_counts(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r.submission_date: (r.dau, r.late_dropped) for r in arrivals.read_daily_active_counts(spark, out).collect()}
    acc = _accepted(rows)
    pop = [r for r in rows if r[1] is not None and r[3] == "Lumen" and r[4] == "release"]
    want = {}
    for day in sorted({r[2] for r in acc}):
        late = len([r for r in pop if r[2] == day]) - len([r for r in acc if r[2] == day])
        want[day] = (len({r[0] for r in acc if r[2] == day}), late)
    assert got == want


def test_client_summary_matches_batch(spark, workdir):
    rows = _rows()
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, rows, 4)
    arrivals.run_client_summary(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r.client_id, r.sample_id): (r.min_day, r.max_day, r.n_days, r.last_ingested_at) for r in arrivals.read_client_summary(spark, out).collect()}
    acc = _accepted(rows)
    want = {}
    for key in {(r[0], r[1]) for r in acc}:
        mine = [r for r in acc if (r[0], r[1]) == key]
        want[key] = (min(r[2] for r in mine), max(r[2] for r in mine), len({r[2] for r in mine}), max(r[-1] for r in mine))
    assert got == want


def test_clean_client_days_and_late_side_table(spark, workdir):
    rows = _rows()
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, rows, 5)
    arrivals.run_clean_client_days(spark, landing, out, ckpt, max_files_per_trigger=2).awaitTermination()
    days = arrivals.read_clean_client_days(spark, out)
    acc = _accepted(rows)
    keys = {(r[0], r[1], r[2]) for r in acc}
    got = {(r.client_id, r.sample_id, r.submission_date): (r.n_rows, r.first_ingested_at) for r in days.collect()}
    assert set(got) == keys
    for key in keys:
        mine = [r for r in acc if (r[0], r[1], r[2]) == key]
        assert got[key] == (len(mine), min(r[-1] for r in mine))
    late = arrivals.read_late_rows(spark, out)
    pop = [r for r in rows if r[1] is not None and r[3] == "Lumen" and r[4] == "release"]
    assert late.count() == len(pop) - len(acc)
    assert late.where(F.col("ingested_at") < F.date_add("submission_date", 4).cast("timestamp_ntz")).count() == 0


def test_future_dated_rows_go_aside_and_close_no_day(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    row = lambda client, day, landed: (client, 1, day, "Lumen", "release", *["x"] * 5, landed)
    # Made-up arrivals: the second row is dated years ahead of its arrival.
    for rows in ([row("a", D(2026, 1, 1), T(2026, 1, 2))], [row("b", D(2031, 1, 1), T(2026, 1, 2))], [row("c", D(2026, 1, 1), T(2026, 1, 3))]):
        _land(spark, landing, rows, 1)
        queries = arrivals.run_clean_client_days(spark, landing, out, ckpt)
        queries.awaitTermination()
        assert not queries.accepted.isActive and not queries.rejected.isActive
    assert {r.client_id for r in arrivals.read_clean_client_days(spark, out).collect()} == {"a", "c"}
    assert [r.client_id for r in arrivals.read_late_rows(spark, out).collect()] == ["b"]
