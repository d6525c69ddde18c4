"""Shards of bounded size by extendible hashing.

A document's shard is named by the first bits of a hash of its id.  The directory starts
with as many bits as the total size asks for.  Only a bucket above the byte limit is split
on one more bit, again and again, until it fits; the other buckets keep their names.  A
shard therefore changes only when it overflows, as data is added.

Sizes are summed per hash cell, twelve bits finer than the directory, and buckets are
decided from these cells.  One decision thus never sees more than 4,096 rows, however
many documents a bucket holds.  The directory itself has one item for each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.llm.texts import saved

FINER = 12
HASH_BITS = 62


def _first_bits(bits: int) -> Column:
    """The first ``bits`` of a document's hash, as a number."""
    return F.shiftright("shard_hash", HASH_BITS - bits)


def _split(cells: DataFrame, start: int, limit: int) -> DataFrame:
    """``cell, depth, shard_bytes``: the bucket of each cell after the splits.

    ``cells(cell, bytes)`` are sums per ``start + FINER`` first bits.  A bucket begins with
    ``start`` bits and is split while it is above the limit and bits are left.
    """
    cells = cells.withColumn("root", F.shiftright("cell", FINER)).repartition("root")
    steps = []
    for more in range(FINER + 1):
        cells = cells.withColumn("bucket", F.shiftright("cell", FINER - more))
        cells = cells.withColumn(f"size{more}", F.sum("bytes").over(Window.partitionBy("root", "bucket")))
        step = F.struct(F.lit(start + more).alias("depth"), F.col(f"size{more}").alias("shard_bytes"))
        steps.append(step if more == FINER else F.when(F.col(f"size{more}") <= limit, step))
    return cells.select("cell", F.coalesce(*steps).alias("bucket")).select("cell", "bucket.*")


def _directory(sizes: DataFrame, start: int, limit: int) -> list[tuple[int, DataFrame]]:
    """``(bits, entry -> buckets)`` tables; each further one splits the cells that were still too large.

    An entry stands for the first ``bits`` of a hash and lists the shards that begin with them.
    """
    levels = []
    while True:
        bits = min(start + FINER, HASH_BITS)
        cells = sizes.groupBy(_first_bits(bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), (F.min("shard_hash") < F.max("shard_hash")).alias("divisible")
        )
        cells = saved(cells, "cells")
        buckets = _split(cells.select("cell", "bytes"), bits - FINER, limit).select(
            F.shiftright("cell", FINER).alias("entry"), "depth", F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix"), "shard_bytes"
        )
        buckets = buckets.distinct().groupBy("entry").agg(F.collect_list(F.struct("depth", "prefix", "shard_bytes")).alias("buckets"))
        levels.append((bits - FINER, saved(buckets, "buckets")))
        over = cells.where(F.col("divisible") & (F.col("bytes") > limit)).select("cell")
        if bits == HASH_BITS or over.isEmpty():
            return levels
        sizes = sizes.join(over, _first_bits(bits) == over["cell"], "left_semi")
        start = bits


def sharded(docs: DataFrame, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, named by the hash bits of its bucket, and ``shard_bytes``, the shard's UTF-8 size.

    No shard passes ``limit`` bytes, except one that cannot be split: a single longer
    document, or rows that repeat one id.  Null ids count as one id, null texts as empty.
    Existing columns of the new names are replaced.
    """
    docs = docs.drop("shard", "shard_bytes")
    columns = docs.columns
    docs = docs.withColumn("shard_hash", F.shiftrightunsigned(F.xxhash64(id_col), 64 - HASH_BITS))
    sizes = saved(docs.select("shard_hash", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")), "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, -(-total // limit) - 1).bit_length()
    found = F.lit(None)
    for level, (bits, buckets) in enumerate(_directory(sizes, start, limit)):
        rule = buckets.select(F.col("entry").alias(f"shard_entry{level}"), F.col("buckets").alias(f"shard_buckets{level}"))
        docs = docs.join(rule, _first_bits(bits) == F.col(f"shard_entry{level}"), "left")
        own = f"filter(shard_buckets{level}, b -> b.prefix = shiftright(shard_hash, {HASH_BITS} - b.depth))"
        found = F.coalesce(F.get(F.expr(own), F.lit(0)), found)
    bits = F.expr(f"bin(shiftright(shard_hash, {HASH_BITS} - int(shard_bucket.depth)))")
    name = F.when(F.col("shard_bucket.depth") > 0, F.lpad(bits, F.col("shard_bucket.depth"), F.lit("0"))).otherwise("")
    return docs.withColumn("shard_bucket", found).select(
        *columns, F.concat(F.lit("b"), name).alias("shard"), F.col("shard_bucket.shard_bytes").alias("shard_bytes")
    )


def document_shards(spark, tables_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MiB of text.

    Returns ``doc_id, shard, n_bytes, shard_bytes``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.octet_length("text").alias("n_bytes"), "text")
    return sharded(docs).select("doc_id", "shard", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), "shard_bytes")
