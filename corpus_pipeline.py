"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark questions go, the sources are mixed to their target weights, and the result is
dealt into shards.  Each stage reads what the one before it wrote.  All but the last
return the columns of ``documents``; the mix repeats a document's row for each copy taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.decontamination import contaminated
from revisit.llm.mixing import length_likelihood, mixed_sources
from revisit.llm.neardup import near_duplicates
from revisit.llm.sharding import sharded
from revisit.llm.texts import saved
from revisit.llm.toxicity import learned_toxicity, score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = learned_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model, "toxicity_score").where("toxicity_score < 0.5").select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    copies = saved(near_duplicates(docs).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    leaks = saved(contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it; longer ones are likelier to be sampled."""
    taken = mixed_sources(docs, likelihood=length_likelihood()).where("mix_copies > 0")
    return taken.withColumn("mix_copies", F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies"))).select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the name and size of their shard."""
    return sharded(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
