"""Erasing clients from stored days: exact ids, days left alone, interrupted runs."""

import datetime as dt
from pathlib import Path

import pytest

from revisit.sources import erasure

ONE, TWO, THREE = (dt.date(2026, 1, d) for d in (1, 2, 3))
# Made-up ids; the same text in capitals is another client.
ROWS = [
    ("gone", "x", 1, ONE), ("gone", "x", 1, ONE), ("GONE", "x", 1, ONE), ("stays", "x", 2, ONE), ("stays", "x", 2, ONE),
    ("gone", None, None, TWO),
    ("stays", "y", 1, THREE), (None, "y", 1, THREE),
    ("gone", "odd day", 1, None), (None, "odd day", 3, None),
]
SCHEMA = "client_id string, label string, bucket int, day date"


def _stored(spark, root):
    return sorted(map(repr, spark.read.schema(SCHEMA).parquet(root).collect()))


def _left(spark):
    return sorted(map(repr, spark.createDataFrame([r for r in ROWS if r[0] != "gone"], SCHEMA).collect()))


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([("gone",), ("gone",), ("unknown",), (None,)], "client_id string")


def test_only_requested_clients_go(spark, workdir, requests):
    root = f"{workdir}/store"
    erasure.write_days(spark.createDataFrame(ROWS, SCHEMA), root, "day")
    files = lambda: {p.name: p.stat().st_mtime_ns for p in Path(root, "day=2026-01-03").iterdir()}
    before = files()
    record = erasure.erase_clients(spark, root, requests, "day")
    assert {tuple(r) for r in record.collect()} == {("2026-01-01", 5, 2, 1), ("2026-01-02", 1, 1, 1), (None, 2, 1, 1)}
    assert _stored(spark, root) == _left(spark) and files() == before
    assert erasure.erase_clients(spark, root, requests, "day").count() == 0 and _stored(spark, root) == _left(spark)


def test_a_store_can_be_emptied_below_subfolders(spark, workdir, requests):
    root = f"{workdir}/store"
    spark.createDataFrame([r for r in ROWS if r[3] == TWO], SCHEMA).write.partitionBy("day", "bucket").parquet(root)
    assert [tuple(r) for r in erasure.erase_clients(spark, root, requests, "day", subfolders=["bucket"]).collect()] == [("2026-01-02", 1, 1, 1)]
    assert _stored(spark, root) == []


def test_names_of_subfolders_stay_as_they_are(spark, workdir, requests):
    root = f"{workdir}/store"
    rows = spark.createDataFrame([("gone", "07", ONE), ("stays", "07", ONE), ("stays", None, ONE)], "client_id string, part string, day date")
    rows.write.partitionBy("day", "part").parquet(root)
    assert erasure.erase_clients(spark, root, requests, "day", subfolders=["part"]).count() == 1
    assert {p.name for p in Path(root, "day=2026-01-01").glob("part=*")} == {"part=07", "part=__HIVE_DEFAULT_PARTITION__"}


@pytest.mark.parametrize("days", [{ONE}, {ONE, TWO, THREE, None}])
def test_a_stopped_run_is_finished_by_the_next(spark, workdir, requests, monkeypatch, days):
    root, overwrite = f"{workdir}/store", erasure._overwrite
    rows = [r for r in ROWS if r[3] in days]
    erasure.write_days(spark.createDataFrame(rows, SCHEMA), root, "day")

    def stop(rows, path, folders=()):
        overwrite(rows, path, folders)
        if path.endswith("day=2026-01-01"):
            # What a run leaves that ends while it replaces a day: neither the old files nor the new ones.
            for file in Path(path).iterdir():
                file.unlink()
            raise OSError("stopped")

    monkeypatch.setattr(erasure, "_overwrite", stop)
    with pytest.raises(OSError, match="stopped"):
        erasure.erase_clients(spark, root, requests, "day")
    monkeypatch.setattr(erasure, "_overwrite", overwrite)
    if len(days) == 1:
        assert erasure.finish_erasure(spark, root, "day").count() == 1
    else:
        assert erasure.erase_clients(spark, root, requests, "day").count() == 3
    assert _stored(spark, root) == sorted(map(repr, spark.createDataFrame([r for r in rows if r[0] != "gone"], SCHEMA).collect()))


def test_rows_that_stay_are_not_shuffled(spark, workdir, requests, monkeypatch):
    root, overwrite, plans = f"{workdir}/store", erasure._overwrite, {}
    erasure.write_days(spark.createDataFrame(ROWS, SCHEMA), root, "day")

    def keep_plan(rows, path, folders=()):
        plans[path.removeprefix(root)] = plans.get(path.removeprefix(root)) or rows._jdf.queryExecution().optimizedPlan().toString()
        overwrite(rows, path, folders)

    monkeypatch.setattr(erasure, "_overwrite", keep_plan)
    assert erasure.erase_clients(spark, root, requests, "day").count() == 3
    assert "Rebalance" not in plans["/day=2026-01-01"]
    # Of the rows put aside, only those that share a hash with a requested id are dealt out anew.
    assert plans["/_pending/kept"].startswith("Union")
    assert _stored(spark, root) == _left(spark)


def test_ids_that_share_a_hash_are_told_apart(spark, workdir, requests, monkeypatch):
    monkeypatch.setattr(erasure, "SLOTS", 1)
    root = f"{workdir}/store"
    erasure.write_days(spark.createDataFrame(ROWS, SCHEMA), root, "day")
    assert erasure.erase_clients(spark, root, requests, "day").count() == 3
    assert _stored(spark, root) == _left(spark)
