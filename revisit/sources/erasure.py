"""Erasing clients from stored tables that keep one folder per day.

Only days that hold a requested client are written again.  What stays of them is first put
aside below ``<root>/_pending``, which readers of the store pass over, and a list of the days
then marks it as whole.  A run that stops while it replaces days thus loses no rows: the next
run on the store replaces them from there before it does anything else.  Nothing else may
write to the store in between.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from revisit.sources.session import reliable_checkpoint
from revisit.sources.store import is_complete

#: Days that are replaced at the same time.
PARALLEL_DAYS = 4

#: Hash values that ids are told apart by before they are compared: at most so many numbers are broadcast.
SLOTS = 1 << 22

#: The folder of rows whose day is null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def write_days(rows: DataFrame, root: str, day_col: str) -> None:
    """Store ``rows`` with one folder for each value of the date column ``day_col``, null included."""
    rows.hint("rebalance", day_col).write.partitionBy(day_col).parquet(root)


def _stored_rows(spark: SparkSession, root: str, day_col: str, subfolders: Sequence[str]) -> DataFrame:
    """The rows of a store, with the names of its subfolders as text, so that they are written back as they are."""
    types = {day_col: DateType(), **dict.fromkeys(subfolders, StringType())}
    fields = [StructField(f.name, types.get(f.name, f.dataType)) for f in spark.read.parquet(root).schema]
    return spark.read.schema(StructType(fields)).parquet(root)


def _overwrite(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    rows.write.partitionBy(*folders).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _candidates(rows: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may be of an ``asked`` client, all others), told apart by a hash of the id.

    Only the first, few where few clients are asked for, need a join by id, which may shuffle them.
    """
    slot = F.pmod(F.xxhash64("client_id"), F.lit(SLOTS))
    slots = F.broadcast(asked.select(slot.alias("slot")).distinct())
    same = slot == slots["slot"]
    return rows.join(slots, same, "left_semi"), rows.join(slots, same, "left_anti")


def finish_erasure(spark: SparkSession, root: str, day_col: str, subfolders: Sequence[str] = ()) -> DataFrame | None:
    """Replace the days put aside below ``root``, and return their record; None if there are none."""
    kept, listed = f"{root}/_pending/kept", f"{root}/_pending/record"
    if not is_complete(spark, listed):
        return None
    record = reliable_checkpoint(spark.read.parquet(listed))
    found = record.select("folder", "schema").distinct().collect()
    if not found:
        return None
    days = [r["folder"] for r in found]
    rows = spark.read.schema(StructType.fromJson(json.loads(found[0]["schema"]))).parquet(kept)

    def replace(day) -> None:
        path = f"{root}/{day_col}={NULL_FOLDER if day is None else day.isoformat()}"
        of_day = rows.where(F.col(day_col).eqNullSafe(F.lit(day).cast("date"))).drop(day_col)
        # Without subfolders, the files put aside are written again as they are read.
        _overwrite(of_day.hint("rebalance", *subfolders) if subfolders else of_day, path, subfolders)

    with ThreadPoolExecutor(PARALLEL_DAYS) as pool:
        list(pool.map(replace, days))
    # The list goes first: without it, the rows put aside mean nothing.
    for path in (listed, kept):
        _overwrite(spark.createDataFrame([], record.schema), path)
    return record.drop("schema")


def erase_clients(
    spark: SparkSession, root: str, requests: DataFrame, day_col: str, label_col: str | None = None, subfolders: Sequence[str] = ()
) -> DataFrame:
    """Erase every row of the requested ``client_id`` values from the store below ``root``.

    The store has a folder for each ``day_col``, a date, and in it those of ``subfolders``.  Ids
    are compared exactly; rows without one stay.  Returns the record, one row per day that held
    a requested id: ``day`` (the text in ``label_col``, or the folder's date), the rows
    ``n_before`` and ``n_erased``, and the distinct ids ``n_clients``.  It includes the days of
    a stopped run that this one finished.  Raises ``RuntimeError`` if the store, read back,
    still holds a requested id.
    """
    earlier = finish_erasure(spark, root, day_col, subfolders)
    rows = _stored_rows(spark, root, day_col, subfolders)
    asked = reliable_checkpoint(requests.select("client_id").where("client_id is not null").distinct())
    label = F.col(label_col or day_col).cast("string").alias("day")
    maybe, others = _candidates(rows.select("client_id", F.col(day_col).alias("folder"), label), asked)
    marked = maybe.join(asked.withColumn("asked", F.lit(True)), "client_id", "left").unionByName(others.withColumn("asked", F.lit(None).cast("boolean")))
    record = marked.groupBy("folder", "day").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if("asked").alias("n_erased"),
        F.count_distinct(F.when(F.col("asked"), F.col("client_id"))).alias("n_clients"),
    )
    record = reliable_checkpoint(record.where("n_erased > 0"))
    days = [r[0] for r in record.select("folder").distinct().collect()]
    if days:
        touched = F.col(day_col).isin([d for d in days if d is not None])
        touched = touched | F.col(day_col).isNull() if None in days else touched
        maybe, others = _candidates(rows.where(touched), asked)
        # The others are read day by day, as they are stored, and need no shuffle.
        kept = others.unionByName(maybe.join(asked, "client_id", "left_anti").hint("rebalance", day_col))
        _overwrite(kept, f"{root}/_pending/kept", [day_col])
        # The store alone may not tell its columns while a run replaces its only day.
        _overwrite(record.withColumn("schema", F.lit(rows.schema.json())), f"{root}/_pending/record")
        finish_erasure(spark, root, day_col, subfolders)
        maybe, _ = _candidates(spark.read.schema(rows.schema).parquet(root).select("client_id"), asked)
        if not maybe.join(asked, "client_id", "left_semi").isEmpty():
            raise RuntimeError(f"{root} still holds clients that were to be erased")
    record = record if earlier is None else earlier.unionByName(record)
    return record.drop("folder")
