"""Structured Streaming jobs over arriving warehouse activity rows.

Rows of the warehouse form land as files in a folder, in arrival (``ingested_at``)
order.  A row is **accepted** when it has a bucket, belongs to the population and
landed before ``submission_date + lateness + 1`` days (00:00); later ones are **late** and
never change the curated results.  Neither do rows dated more than a day after they
landed: no client can have been active then, and one such row would move the watermark
past days that are still open.  Late and future-dated rows go to a side table.
Acceptance depends only on the row, so results do not depend on how arrivals are split
into batches.

Every query checkpoints its progress and state; sinks are written per micro-batch
into ``batch_id=N`` folders with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it.  Readers combine batch outputs
(latest batch per key, or sums of per-batch increments) into the final tables.

The event time is the activity day.  State of closed days is dropped once the
watermark, ``lateness + 1 + slack`` days behind the latest day seen, passes them;
``slack`` absorbs arrivals that are slightly out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisit.sources.activity import DEFAULT_DIMENSIONS, DEFAULT_POPULATION, population_filter
from revisit.sources.store import date_dir, is_complete, path_exists, write_predictions

WAREHOUSE_SCHEMA = (
    "client_id string, sample_id int, submission_date date, app_name string, channel string, locale string, "
    "normalized_channel string, os string, normalized_os_version string, country string, ingested_at timestamp_ntz"
)
KEY = ("client_id", "sample_id", "submission_date")


def arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of warehouse rows landing as Parquet files in ``folder``."""
    reader = spark.readStream.schema(WAREHOUSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def accept_before(lateness_days: int) -> Column:
    """Arrival deadline of a row: ``submission_date + lateness + 1`` days, 00:00."""
    return F.date_add(F.col("submission_date"), lateness_days + 1).cast("timestamp_ntz")


def classify(rows: DataFrame, lateness_days: int = 3, population: Mapping[str, str] | None = DEFAULT_POPULATION) -> DataFrame:
    """Keep population rows with a bucket and add ``late`` (landed after the deadline) and ``accepted``.

    A row dated more than a day after it landed is neither: the day allows for clocks ahead of ours.
    """
    late = F.col("ingested_at") >= accept_before(lateness_days)
    future = F.col("submission_date") > F.date_add(F.to_date("ingested_at"), 1)
    return rows.where(F.col("sample_id").isNotNull() & population_filter(population)).withColumns(
        {"late": late, "accepted": ~(late | future)}
    )


def _with_event_time(rows: DataFrame, lateness_days: int, slack_days: int) -> DataFrame:
    return rows.withColumn("event_day", F.col("submission_date").cast("timestamp")).withWatermark(
        "event_day", f"{lateness_days + 1 + slack_days} days"
    )


class ArrivalQueries(NamedTuple):
    """The query of accepted rows and that of rejected ones, which run side by side."""

    accepted: StreamingQuery
    rejected: StreamingQuery

    def awaitTermination(self) -> None:
        for query in self:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self:
            query.stop()


def _start(
    query_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str, available_now: bool
) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", root).parquet(root)


# --- curated client days ---------------------------------------------------------------

CLIENT_DAY_SCHEMA = (
    "client_id string, sample_id int, submission_date date, locale string, normalized_channel string, os string, "
    "normalized_os_version string, country string, first_ingested_at timestamp_ntz, n_rows bigint, "
    "last_ingested_at timestamp_ntz"
)


def client_day_updates(rows: DataFrame, lateness_days: int = 3, slack_days: int = 1, dimensions=DEFAULT_DIMENSIONS) -> DataFrame:
    """Streaming aggregation of accepted rows per client-day.

    Dimensions come from the earliest-landed accepted row of the key (ties: the
    smallest dimensions, nulls first).
    """
    dims = list(dimensions)
    accepted = _with_event_time(rows.where("accepted"), lateness_days, slack_days)
    first = F.min(F.struct(F.col("ingested_at"), *[F.col(d) for d in dims]))
    return accepted.groupBy(*KEY, "event_day").agg(
        first.alias("__first"), F.count(F.lit(1)).alias("n_rows"), F.max("ingested_at").alias("last_ingested_at")
    ).select(
        *KEY,
        *[F.col("__first")[d].alias(d) for d in dims],
        F.col("__first")["ingested_at"].alias("first_ingested_at"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "last_ingested_at",
    )


def run_clean_client_days(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    lateness_days: int = 3,
    slack_days: int = 1,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> ArrivalQueries:
    """Maintain the curated client-day table from arriving rows; late rows go to a side table.

    Sink layout: ``<out_root>/client_days/batch_id=N`` (keys updated by batch N, with
    their current values) and ``<out_root>/late/batch_id=N`` (rejected rows).
    """
    classified = classify(arrivals(spark, landing, max_files_per_trigger), lateness_days)
    late_rows = classified.where(~F.col("accepted")).drop("accepted", "late")
    updates = client_day_updates(classified, lateness_days, slack_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_root}/client_days", batch_id)
        if on_batch is not None:
            # What was written, so that the batch's aggregation does not run again.
            on_batch(spark.read.schema(CLIENT_DAY_SCHEMA).parquet(_batch_dir(f"{out_root}/client_days", batch_id)), batch_id)

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_root}/late", batch_id)

    late_query = _start(late_rows, f"{checkpoint}/late", handle_late, "append", available_now)
    return ArrivalQueries(_start(updates, f"{checkpoint}/client_days", handle, "update", available_now), late_query)


def read_clean_client_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The curated client-day table: for each key, its row from the latest batch that updated it."""
    batches = _read_batches(spark, f"{out_root}/client_days", CLIENT_DAY_SCHEMA)
    latest = F.max_by(F.struct(*[c for c in batches.columns if c not in KEY and c != "batch_id"]), "batch_id")
    cols = [c.split()[0] for c in CLIENT_DAY_SCHEMA.split(", ") if c.split()[0] not in KEY and c.split()[0] != "last_ingested_at"]
    return batches.groupBy(*KEY).agg(latest.alias("__v")).select(*KEY, *[F.col("__v")[c].alias(c) for c in cols])


def read_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.option("basePath", f"{out_root}/late").parquet(f"{out_root}/late").drop("batch_id")


# --- daily active counts ------------------------------------------------------------------


def run_daily_active_counts(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    lateness_days: int = 3,
    slack_days: int = 1,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> ArrivalQueries:
    """Count each day's distinct accepted clients and late rows as rows arrive.

    A client-day is counted the first time it is seen (streaming de-duplication,
    its state dropped once the day is closed); each batch writes its increments.
    """
    classified = classify(arrivals(spark, landing, max_files_per_trigger), lateness_days)
    firsts = _with_event_time(classified.where("accepted"), lateness_days, slack_days).dropDuplicates(
        ["submission_date", "client_id", "event_day"]
    )
    late = classified.where("late")

    def handle_new(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("submission_date").agg(F.count(F.lit(1)).cast("long").alias("dau"))
        _write_batch(counts, f"{out_root}/dau", batch_id)

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("submission_date").agg(F.count(F.lit(1)).cast("long").alias("late_dropped"))
        _write_batch(counts, f"{out_root}/late", batch_id)

    late_query = _start(late, f"{checkpoint}/late", handle_late, "append", available_now)
    return ArrivalQueries(_start(firsts, f"{checkpoint}/dau", handle_new, "append", available_now), late_query)


def read_daily_active_counts(spark: SparkSession, out_root: str, closed_through: dt.date | None = None) -> DataFrame:
    """Per day with an accepted row: distinct clients and rows dropped as late.

    With ``closed_through``, only days up to that day (those whose lateness has
    passed) are returned.
    """
    dau = _read_batches(spark, f"{out_root}/dau", "submission_date date, dau bigint").groupBy("submission_date").agg(
        F.sum("dau").alias("dau")
    )
    if path_exists(spark, f"{out_root}/late"):
        late = _read_batches(spark, f"{out_root}/late", "submission_date date, late_dropped bigint")
    else:
        late = spark.createDataFrame([], "submission_date date, late_dropped bigint")
    late = late.groupBy("submission_date").agg(F.sum("late_dropped").alias("late_dropped"))
    out = dau.join(late, "submission_date", "left").select(
        "submission_date",
        F.col("dau").cast("long").alias("dau"),
        F.coalesce("late_dropped", F.lit(0)).cast("long").alias("late_dropped"),
    )
    if closed_through is not None:
        out = out.where(F.col("submission_date") <= F.lit(closed_through))
    return out


# --- per-client running summary ------------------------------------------------------------


def run_client_summary(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    lateness_days: int = 3,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running first day, last day, distinct days and last arrival per (client_id, sample_id).

    The state per client is its set of distinct accepted days, so it stays bounded by
    the number of days.
    """
    classified = classify(arrivals(spark, landing, max_files_per_trigger), lateness_days)
    summary = (
        classified.where("accepted")
        .groupBy("client_id", "sample_id")
        .agg(
            F.min("submission_date").alias("min_day"),
            F.max("submission_date").alias("max_day"),
            F.size(F.collect_set("submission_date")).cast("long").alias("n_days"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_root}/clients", batch_id)

    return _start(summary, f"{checkpoint}/clients", handle, "update", available_now)


def read_client_summary(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "client_id string, sample_id int, min_day date, max_day date, n_days bigint, last_ingested_at timestamp_ntz"
    batches = _read_batches(spark, f"{out_root}/clients", schema)
    v = F.max_by(F.struct("min_day", "max_day", "n_days", "last_ingested_at"), "batch_id")
    return batches.groupBy("client_id", "sample_id").agg(v.alias("v")).select(
        "client_id", "sample_id", "v.min_day", "v.max_day", "v.n_days", "v.last_ingested_at"
    )


# --- scoring closed run dates ----------------------------------------------------------------


def closed_run_dates(max_arrival: dt.datetime | None, run_dates: Iterable[dt.date], lateness_days: int) -> list[dt.date]:
    """Run dates whose activity can no longer change: arrivals passed ``R + lateness + 1`` days."""
    if max_arrival is None:
        return []
    out = []
    for r in run_dates:
        deadline = dt.datetime.combine(r + dt.timedelta(days=lateness_days + 1), dt.time())
        if max_arrival >= deadline:
            out.append(r)
    return out


def run_rfn_scores(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    run_dates: Iterable[dt.date],
    score: Callable[[DataFrame, dt.date], DataFrame],
    lateness_days: int = 3,
    slack_days: int = 1,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> ArrivalQueries:
    """Keep the curated client-day table and score each run date once its activity is closed.

    ``score(client_days, run_date)`` turns the curated client-day rows into that
    date's scores; each date is written once, under
    ``<out_root>/scores/submission_date_s3=R``, and skipped if already complete.
    """
    run_dates = sorted(run_dates)
    arrivals_root = f"{out_root}/arrivals"

    def after_batch(batch: DataFrame, batch_id: int) -> None:
        seen = batch.agg(F.max("last_ingested_at")).first()[0]
        spark.createDataFrame([(seen,)], "max_arrival timestamp_ntz").write.mode("overwrite").parquet(
            _batch_dir(arrivals_root, batch_id)
        )
        max_arrival = _read_batches(spark, arrivals_root, "max_arrival timestamp_ntz").agg(F.max("max_arrival")).first()[0]
        for r in closed_run_dates(max_arrival, run_dates, lateness_days):
            target = date_dir(f"{out_root}/scores", r)
            if is_complete(spark, target):
                continue
            write_predictions(score(read_clean_client_days(spark, out_root), r), f"{out_root}/scores", r)

    return run_clean_client_days(
        spark, landing, out_root, checkpoint, lateness_days, slack_days, max_files_per_trigger, available_now, after_batch
    )


def read_rfn_scores(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/scores")

