"""Physical plans: no Python evaluation, filters reach the scan, scoring reads the activity once."""

import contextlib
import io

import pytest

from revisit.plans import standard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan; after a run, only the final adaptive plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def final_tree(df) -> str:
    """The operator tree of the final adaptive plan (without node details)."""
    return plan_text(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["rfn_table", "score_clients", "holdout_evaluation", "daily_active_clients", "activity_quality_report", "late_rows_rerun", "log_likelihood"],
)
def test_no_python_evaluation(spark, tables, name):
    text = plan_text(getattr(standard, name)(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_date_range_and_population_reach_the_scan(spark, tables):
    df = standard.rfn_table(spark, tables)
    df.collect()
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed
    for piece in ("GreaterThanOrEqual(submission_date_s3,20251101)", "LessThan(submission_date_s3,20260308)", "EqualTo(app_name,Lumen)", "EqualTo(channel,release)"):
        assert all(piece in line for line in pushed), piece


def test_scoring_scans_the_activity_once_and_broadcasts_patterns(spark, tables):
    df = standard.score_clients(spark, tables)
    df.collect()
    text = plan_text(df)
    tree = final_tree(df)
    assert tree.count("Scan parquet") == 1
    assert "BroadcastHashJoin" in tree


def test_summary_with_holdout_scans_the_activity_once(spark, tables):
    df = standard.rfn_table(spark, tables)
    df.collect()
    assert final_tree(df).count("Scan parquet") == 1


def test_pruned_columns(spark, tables):
    df = standard.prob_active(spark, tables)
    df.collect()
    text = plan_text(df)
    assert "ReadSchema: struct<client_id:string,sample_id:string,submission_date_s3:string,app_name:string,channel:string>" in text


def test_bucket_filter_prunes_bucket_partitions(spark, tables, workdir):
    import datetime as dt

    from revisit.sources.activity import scan_compact_dates

    path = f"{workdir}/by_bucket"
    spark.read.parquet(f"{tables}/clients_daily.parquet").write.partitionBy("sample_id").parquet(path)
    rows = scan_compact_dates(spark.read.parquet(path), dt.date(2025, 11, 1), dt.date(2026, 3, 1), [42], ())
    text = plan_text(rows)
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and all("sample_id" in line for line in partition_filters)
    whole = scan_compact_dates(spark.read.parquet(f"{tables}/clients_daily.parquet"), dt.date(2025, 11, 1), dt.date(2026, 3, 1), [42], ())
    assert sorted(rows.collect()) == sorted(whole.collect())
