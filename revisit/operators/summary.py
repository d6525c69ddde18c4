"""Per-client recency / frequency / opportunities (R/F/N) summaries of daily activity.

Input everywhere is the normalised activity form ``client_id, sample_id,
submission_date, *dims`` produced by :mod:`revisit.sources.activity`.

Definitions, for holdout start ``H`` and model window ``W`` days:

* a client is summarised per ``(client_id, sample_id)`` from its days ``H-W <= day < H``;
* ``frequency`` = distinct active days - 1, ``recency`` = last day - first day,
  ``n`` = ``H`` - first day - 1 (all in days);
* each dimension takes its value on the first active day: the smallest of several
  values, null before any value;
* ``n_holdout`` counts the client_id's distinct active days ``H <= day <= H+K-1`` in any
  bucket, 0 when none.

Every aggregation here is partial-then-final (map-side combine), so a client that
holds a large share of all rows still reaches the shuffle as one small row per task.
Distinct days are collected per client, bounded by the window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.functions.dates import Windows

KEYS = ("client_id", "sample_id")
PATTERN = ("recency", "frequency", "n")


def _model_rows(activity: DataFrame, windows: Windows) -> DataFrame:
    return activity.where(windows.in_model(F.col("submission_date")))


def _first_value(dim: str):
    # Structs compare field by field with nulls first, so this is the value on the
    # earliest day, the smallest of that day's values, and null if that day has one.
    return F.min(F.struct(F.col("submission_date"), F.col(dim).alias("v")))["v"].alias(dim)


def client_activity_span(activity: DataFrame, windows: Windows, dimensions: Iterable[str] = ()) -> DataFrame:
    """First day, last day and distinct active days per (client_id, sample_id) in the model window.

    With ``dimensions``, also each dimension's first-day value (see module docs).
    """
    dims = list(dimensions)
    return (
        _model_rows(activity, windows)
        .groupBy(*KEYS)
        .agg(
            F.min("submission_date").alias("min_day"),
            F.max("submission_date").alias("max_day"),
            F.size(F.collect_set("submission_date")).cast("long").alias("n_days"),
            *[_first_value(d) for d in dims],
        )
    )


def first_dimensions(activity: DataFrame, windows: Windows, dimensions: Sequence[str]) -> DataFrame:
    """One value per (client_id, sample_id) and dimension: the value seen on its first active day."""
    return (
        _model_rows(activity, windows)
        .groupBy(*KEYS)
        .agg(*[_first_value(d) for d in dimensions])
    )


def holdout_counts(activity: DataFrame, windows: Windows) -> DataFrame:
    """Distinct active days per client_id (buckets merged) inside the holdout window."""
    return (
        activity.where(windows.in_holdout(F.col("submission_date")))
        .groupBy("client_id")
        .agg(F.size(F.collect_set("submission_date")).cast("long").alias("n_holdout"))
    )


def recency_frequency(span: DataFrame, windows: Windows, dimensions: Iterable[str] = ()) -> DataFrame:
    """Turn a span table into R/F/N columns, keeping the days, dimensions and any holdout count."""
    extra = ["n_holdout"] if "n_holdout" in span.columns else []
    return span.select(
        *KEYS,
        F.datediff("max_day", "min_day").cast("long").alias("recency"),
        (F.col("n_days") - 1).cast("long").alias("frequency"),
        (F.datediff(F.lit(windows.holdout_start), F.col("min_day")) - 1).cast("long").alias("n"),
        "max_day",
        "min_day",
        *dimensions,
        *extra,
    )


def attach_holdout(rfn: DataFrame, holdout: DataFrame) -> DataFrame:
    """Left join holdout counts on client_id alone; a client not seen gets 0."""
    return rfn.join(holdout, "client_id", "left").withColumn(
        "n_holdout", F.coalesce(F.col("n_holdout"), F.lit(0).cast("long"))
    ).select(*rfn.columns, "n_holdout")


def rfn_table(
    activity: DataFrame,
    windows: Windows,
    dimensions: Iterable[str] = (),
    with_holdout: bool = True,
) -> DataFrame:
    """R/F/N summary per (client_id, sample_id) with first-day dimensions and holdout activity.

    Columns: client_id, sample_id, recency, frequency, n, max_day, min_day, *dimensions
    and, with ``with_holdout``, n_holdout.  A window without holdout days gives 0
    without joining.  Laws: ``0 <= frequency <= recency <= n <= W-1``.
    """
    dims = list(dimensions)
    if not with_holdout or windows.holdout_days == 0:
        rfn = recency_frequency(client_activity_span(activity, windows, dims), windows, dims)
        return rfn.withColumn("n_holdout", F.lit(0).cast("long")) if with_holdout else rfn
    return recency_frequency(span_with_holdout(activity, windows, dims), windows, dims).select(
        *KEYS, *PATTERN, "max_day", "min_day", *dims, "n_holdout"
    )


def client_histories(activity: DataFrame, dimensions: Iterable[str] = ()) -> DataFrame:
    """Every client's active days in order, one row per (client_id, sample_id).

    ``days`` is an array of structs: the day and, for each dimension, its smallest value that
    day (null before any value).  Rows of one client-day are merged before they meet, so an
    array holds at most one item for each day of the activity.
    """
    dims = list(dimensions)
    # A struct of one null compares below every other value, which a plain minimum would skip.
    days = activity.groupBy(*KEYS, "submission_date").agg(F.count("submission_date"), *[F.min(F.struct(d))[d].alias(d) for d in dims])
    return days.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("submission_date", *dims))).alias("days"))


def history_summary(
    histories: DataFrame, first: Column, end: Column, dimensions: Iterable[str] = (), keep: Iterable[str] = ()
) -> DataFrame:
    """What ``rfn_table`` gives for the window ``first <= day < end``, cut from ``client_histories``.

    The bounds may be columns of ``histories``, so one table yields the summaries of many run
    dates.  ``keep`` names further columns to carry along.
    """
    inside = F.filter("days", lambda d: (d["submission_date"] >= first) & (d["submission_date"] < end))
    span = histories.withColumn("inside", inside).where(F.size("inside") > 0)
    earliest, latest = F.element_at("inside", 1), F.element_at("inside", -1)["submission_date"]
    return span.select(
        *KEYS,
        F.datediff(latest, earliest["submission_date"]).cast("long").alias("recency"),
        (F.size("inside") - 1).cast("long").alias("frequency"),
        (F.datediff(end, earliest["submission_date"]) - 1).cast("long").alias("n"),
        latest.alias("max_day"),
        earliest["submission_date"].alias("min_day"),
        *[earliest[d].alias(d) for d in dimensions],
        *keep,
    )


def span_with_holdout(
    activity: DataFrame, windows: Windows, dimensions: Iterable[str] = (), keep_days: bool = False
) -> DataFrame:
    """``client_activity_span`` plus ``n_holdout``, from a single pass over the activity.

    Holdout days are collected per (client_id, sample_id) with the model-window
    statistics (at most ``K`` days each), then merged over the client's buckets with a
    window on client_id, whose partitions hold one row per bucket of a client.
    Clients seen only in the holdout are dropped.  With ``keep_days``, the merged
    holdout days are kept as ``holdout_days``.
    """
    dims = list(dimensions)
    day = F.col("submission_date")
    in_model = windows.in_model(day)
    in_holdout = windows.in_holdout(day)

    def first_value(dim: str):
        return F.min(F.when(in_model, F.struct(day, F.col(dim).alias("v"))))["v"].alias(dim)

    per_bucket = (
        activity.where(in_model | in_holdout)
        .groupBy(*KEYS)
        .agg(
            F.min(F.when(in_model, day)).alias("min_day"),
            F.max(F.when(in_model, day)).alias("max_day"),
            F.size(F.collect_set(F.when(in_model, day))).cast("long").alias("n_days"),
            *[first_value(d) for d in dims],
            F.collect_set(F.when(in_holdout, day)).alias("holdout_days"),
        )
    )
    client = Window.partitionBy("client_id")
    merged = F.array_distinct(F.flatten(F.collect_list("holdout_days").over(client)))
    out = (
        per_bucket.withColumn("holdout_days", merged)
        .withColumn("n_holdout", F.size("holdout_days").cast("long"))
        .where(F.col("min_day").isNotNull())
    )
    return out if keep_days else out.drop("holdout_days")


def pattern_histogram(rfn: DataFrame, columns: Sequence[str] = PATTERN) -> DataFrame:
    """Number of summarised rows per distinct pattern: the only input a fit needs.

    At most ``(W^3 - W)/6 + W`` rows for a W-day window, whatever the client count.
    """
    return rfn.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_users"))


def split_windows(activity: DataFrame, windows: Windows) -> DataFrame:
    """Rows and distinct clients falling in the model window and in the holdout.

    Two rows, ``model`` and ``holdout``, even when a window is empty (``K = 0`` gives a
    holdout row ending the day before it starts, with zero counts).
    """
    spark = activity.sparkSession
    bounds = spark.createDataFrame(
        [
            ("model", windows.model_start, windows.model_end),
            ("holdout", windows.holdout_start, windows.holdout_end),
        ],
        "window string, first_day date, last_day date",
    )
    day = F.col("submission_date")
    label = F.when(windows.in_model(day), F.lit("model")).when(windows.in_holdout(day), F.lit("holdout"))
    counts = (
        activity.select(label.alias("window"), "client_id")
        .where(F.col("window").isNotNull())
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("client_id").alias("n_clients"))
    )
    return bounds.join(F.broadcast(counts), "window", "left").select(
        "window",
        "first_day",
        "last_day",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_clients", F.lit(0)).cast("long").alias("n_clients"),
    )
