"""Client summaries (R/F/N), windows and source parsing on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revisit.functions.dates import Windows
from revisit.operators import summary
from revisit.sources import activity as act

DAY1 = dt.date(2026, 1, 1)
POP = {"app_name": "Lumen", "channel": "release"}
CATALOG_SCHEMA = (
    "client_id string, sample_id string, submission_date_s3 string, app_name string, channel string, "
    "locale string, normalized_channel string, os string, normalized_os_version string, country string"
)
# Active days of made-up clients; the model window has days 1 to 12, the holdout days 13 and 14.
CLIENTS = {
    "single_visit": [6],
    "first_and_last_day": [1, 12],
    "also_outside": [0, 2, 5, 12, 15],
    "gap_then_holdout": [4, 5, 9, 13, 14],
    "last_day_then_holdout": [12, 14],
    "short_stay": [7, 8],
    "holdout_only": [13],
}
# client: frequency, recency, n, min day, max day, holdout days
EXPECTED = {
    "single_visit": (0, 0, 6, 6, 6, 0),
    "first_and_last_day": (1, 11, 11, 1, 12, 0),
    "also_outside": (2, 10, 10, 2, 12, 0),
    "gap_then_holdout": (2, 5, 8, 4, 9, 2),
    "last_day_then_holdout": (0, 0, 0, 12, 12, 1),
    "short_stay": (1, 1, 5, 7, 8, 0),
}
WINDOWS = Windows(dt.date(2026, 1, 13), 12, 2)


def day(i):
    return DAY1 + dt.timedelta(days=i - 1)


def row(client, i, bucket="1", app="Lumen", channel="release", locale="en-IN", os_="Linux", country="IN", text=None):
    text = day(i).strftime("%Y%m%d") if text is None else text
    return (client, bucket, text, app, channel, locale, "release", os_, "10", country)


def catalog_rows(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def clients(spark, extra=()):
    rows = [row(c, i) for c, days in CLIENTS.items() for i in days] + list(extra)
    return catalog_rows(spark, rows)


def extract(raw, windows=WINDOWS, dims=(), buckets=None):
    return act.scan_compact_dates(raw, windows.model_start, windows.extract_end, buckets, dims, POP)


def as_dict(df):
    return {r.client_id: r for r in df.collect()}


def test_clients_exact(spark):
    got = as_dict(summary.rfn_table(extract(clients(spark)), WINDOWS))
    assert set(got) == set(EXPECTED)
    for client, (x, t, n, lo, hi, ho) in EXPECTED.items():
        r = got[client]
        assert (r.frequency, r.recency, r.n, r.min_day, r.max_day, r.n_holdout) == (x, t, n, day(lo), day(hi), ho)
        assert r.sample_id == 1


def test_repeats_and_other_populations_do_not_count(spark):
    extra = [row("single_visit", 6)] * 3 + [row("short_stay", 8)] * 2
    extra += [row("single_visit", 5, app="lumen"), row("single_visit", 6, channel="beta"), row("single_visit", 7, app=None)]
    got = as_dict(summary.rfn_table(extract(clients(spark, extra)), WINDOWS))
    assert (got["single_visit"].frequency, got["single_visit"].recency) == (0, 0)
    assert got["short_stay"].frequency == 1


def test_malformed_days_and_buckets_are_dropped(spark):
    extra = [
        row("single_visit", 5, text="2026-01-05"),
        row("single_visit", 5, text="20261301"),
        row("single_visit", 5, text="2O260105"),
        row("single_visit", 5, text=""),
        row("single_visit", 8, bucket=None),
        row("single_visit", 8, bucket="100"),
        row("single_visit", 8, bucket="x"),
    ]
    got = as_dict(summary.rfn_table(extract(clients(spark, extra)), WINDOWS))
    assert (got["single_visit"].frequency, got["single_visit"].n) == (0, 6)


def test_first_day_dimension_rule(spark):
    rows = [
        row("a", 2, locale="fr", country="DE"),
        row("a", 2, locale="de", country=None),
        row("a", 3, locale="aa", country="AA"),
        row("b", 4, locale="zz", country="ZZ"),
        row("b", 5, locale=None, country="AA"),
    ]
    out = as_dict(summary.first_dimensions(extract(catalog_rows(spark, rows), dims=["locale", "country"]), WINDOWS, ["locale", "country"]))
    assert (out["a"].locale, out["a"].country) == ("de", None)
    assert (out["b"].locale, out["b"].country) == ("zz", "ZZ")


def test_client_in_two_buckets_gets_two_rows_with_shared_holdout(spark):
    rows = [row("c", 2, bucket="3"), row("c", 4, bucket="7"), row("c", 13, bucket="3"), row("only_holdout", 13)]
    out = summary.rfn_table(extract(catalog_rows(spark, rows)), WINDOWS).collect()
    assert sorted((r.sample_id, r.n_holdout) for r in out) == [(3, 1), (7, 1)]


def test_full_holdout_is_counted(spark):
    w = Windows(day(11), 10, 3)
    rows = [row("d", 5), row("d", 11), row("d", 12), row("d", 13), row("d", 14)]
    out = summary.rfn_table(extract(catalog_rows(spark, rows), w), w).first()
    assert out.n_holdout == 3


def test_result_does_not_depend_on_partitioning(spark):
    raw = clients(spark)
    a = sorted(summary.rfn_table(extract(raw), WINDOWS).collect())
    b = sorted(summary.rfn_table(extract(raw.repartition(7).sortWithinPartitions(F.rand(3))), WINDOWS).collect())
    assert a == b


def test_windows():
    w = Windows("2018-08-01", 90, 14)
    assert (w.model_start, w.holdout_end) == (dt.date(2018, 5, 3), dt.date(2018, 8, 14))
    w = Windows("2001-11-01", 120, 21)
    assert (w.model_start, w.holdout_end) == (dt.date(2001, 7, 4), dt.date(2001, 11, 21))
    assert Windows.ending_on("2026-02-28").holdout_start == dt.date(2026, 3, 1)
    assert Windows.from_today(1, today="2026-01-01").holdout_start == dt.date(2026, 1, 2)


def test_split_windows_without_holdout(spark):
    w = Windows(day(13), 12, 0)
    out = {r.window: r for r in summary.split_windows(extract(clients(spark), w), w).collect()}
    assert out["holdout"].last_day == day(12)
    assert (out["holdout"].n_rows, out["holdout"].n_clients) == (0, 0)
    assert out["model"].n_clients == 6


@pytest.mark.parametrize(
    "given, expected",
    [([42], (42,)), ([], None), (None, None), (["42"], (42,)), (["42", 1], (1, 42)), (range(3), (0, 1, 2)), (7, (7,))],
)
def test_bucket_selection(given, expected):
    assert act.normalize_buckets(given) == expected


@pytest.mark.parametrize("given", [[-1], [100], [5, 100], ["abc"]])
def test_bucket_selection_rejects_bad_values(given):
    with pytest.raises(ValueError, match="outside the valid range"):
        act.normalize_buckets(given)


def test_source_settings_are_checked_before_reading():
    with pytest.raises(ValueError, match="invalid source"):
        act.resolve_source("bigtable")
    with pytest.raises(ValueError, match="incomplete"):
        act.resolve_source("warehouse", warehouse=act.WarehouseSource(location=""))


def test_laws_on_generated_tables(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/clients_daily.parquet")
    w = Windows(dt.date(2026, 3, 1), 120, 7)
    rfn = summary.rfn_table(act.scan_compact_dates(raw, w.model_start, w.extract_end), w)
    bad = rfn.where(
        ~(
            (F.col("frequency") >= 0)
            & (F.col("frequency") <= F.col("recency"))
            & (F.col("recency") <= F.col("n"))
            & (F.col("n") <= 119)
            & ((F.col("frequency") == 0) == (F.col("recency") == 0))
            & F.col("n_holdout").between(0, 7)
        )
    )
    assert bad.count() == 0
    assert rfn.count() == rfn.select("client_id", "sample_id").distinct().count()
