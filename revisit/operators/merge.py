"""Merging arriving warehouse rows into a curated client-day table, latest delivery wins.

The curated table holds one row per ``(client_id, sample_id, submission_date)``: the row
with the latest ``ingested_at`` (ties broken by the smallest product, channel and
dimensions, nulls first) and ``n_versions``, the rows received for the key.

Each batch has an id and is stored on its own, reduced to one row per key, under
``<path>/batch=<id>``.  Applying a batch again replaces that folder, and only committed
folders count, so neither a repeat nor a stop can lose or double a row, whatever the
arrival times.  The curated table is the merge of all committed batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.sources.store import committed_at, committed_folders, is_complete

KEY = ("client_id", "sample_id", "submission_date")
VALUES = ("app_name", "channel", "locale", "normalized_channel", "os", "normalized_os_version", "country")
COLUMNS = (*KEY, *VALUES, "ingested_at", "n_versions")
SCHEMA = (
    "client_id string, sample_id int, submission_date date, app_name string, channel string, locale string, normalized_channel string, "
    "os string, normalized_os_version string, country string, ingested_at timestamp_ntz, n_versions bigint"
)


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per key of ``rows``, which have ``COLUMNS``.

    The minimum of (-arrival time, values...) is one partial-then-final aggregation, so a
    key with very many deliveries never reaches one task whole.
    """
    arrival = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ingested_at)")
    latest = F.min(F.struct((-arrival).alias("order"), *VALUES, "ingested_at")).alias("latest")
    merged = rows.groupBy(*KEY).agg(latest, F.sum("n_versions").cast("long").alias("n_versions"))
    return merged.select(*KEY, *(F.col("latest")[c].alias(c) for c in (*VALUES, "ingested_at")), "n_versions")


def merge_batch(batch: DataFrame, path: str, batch_id: str) -> None:
    """Add one batch of warehouse rows (any products; rows without a bucket are ignored)."""
    rows = batch.where(F.col("sample_id").isNotNull()).withColumn("n_versions", F.lit(1).cast("long")).select(*COLUMNS)
    latest_deliveries(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch_id}")


def _stored(spark: SparkSession, path: str, still_open: int = 0) -> tuple[str | None, list[str], str]:
    """The newest stored table that is still right, the batches it lacks, and where the complete one belongs.

    The last ``still_open`` batches are not looked at.
    """
    batches = [f for f in committed_folders(spark, path) if "/batch=" in f]
    batches = batches[: len(batches) - still_open]
    mark, tables = hashlib.sha256(), []
    for batch in batches:
        mark.update(f"{batch.rsplit('/', 1)[-1]} {committed_at(spark, batch)}\n".encode())
        tables.append(f"{path}/merged={mark.hexdigest()[:24]}")
    for known in range(len(batches), 0, -1):
        if is_complete(spark, tables[known - 1]):
            return tables[known - 1], batches[known:], tables[-1]
    return None, batches, tables[-1] if tables else ""


def fold_batches(spark: SparkSession, path: str, still_open: int = 0) -> None:
    """Fold the committed batches that the stored table lacks into it, but for the last ``still_open`` ones."""
    table, batches, complete = _stored(spark, path, still_open)
    if batches:
        merged = latest_deliveries(spark.read.schema(SCHEMA).parquet(*filter(None, [table]), *batches))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(complete)


def merged_client_days(spark: SparkSession, path: str) -> DataFrame:
    """The curated table: the latest delivery of every key over all committed batches."""
    table, batches, _ = _stored(spark, path)
    if not (table or batches):
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.schema(SCHEMA).parquet(*filter(None, [table]), *batches)
    return latest_deliveries(rows) if batches else rows


def last_merged(spark: SparkSession, path: str):
    """The latest arrival time in the committed batches, or None without any."""
    return merged_client_days(spark, path).agg(F.max("ingested_at")).first()[0]


def merge_in_batches(typed: DataFrame, path: str, unit: str = "month") -> DataFrame:
    """Apply the warehouse table in arrival order, one batch per ``unit`` of ``ingested_at``.

    Committed batches are skipped, except for the newest, in whose period more rows may
    have arrived since.  Returns the merged table.
    """
    spark = typed.sparkSession
    begin = F.date_trunc(unit, "ingested_at").cast("timestamp_ntz")
    periods = typed.select(begin.alias("begin")).distinct().where("begin is not null").select(
        F.date_format("begin", "yyyyMMddHHmmss").alias("id"),
        F.col("begin").cast("string").alias("begin"),
        F.expr(f"timestampadd({unit}, 1, begin)").cast("string").alias("end"),
    )
    periods = periods.orderBy("id").collect()
    done = [p.id for p in periods if is_complete(spark, f"{path}/batch={unit}{p.id}")]
    arrived = F.col("ingested_at")
    for period in periods:
        if period.id not in done[:-1]:
            within = (arrived >= F.lit(period.begin).cast("timestamp_ntz")) & (arrived < F.lit(period.end).cast("timestamp_ntz"))
            merge_batch(typed.where(within), path, f"{unit}{period.id}")
    fold_batches(spark, path, still_open=1)
    return merged_client_days(spark, path)
