"""Mixing of sources to target weights by Pareto order sampling.

Each source has a target number of words.  A source that must grow first gets whole
copies of every document; the rest of its target is a sample without repeats.  For the
sample every document draws a random number u from its id, and documents are ranked by the
odds of u divided by the odds of their inclusion chance.  The lowest ranks are taken up to
the target, so the size is fixed although the chances differ.

Ranks are cut by a number per source.  It is found from sums over slices of the rank, so
no source is sorted in one task, and the documents themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.llm.texts import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space.  Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def length_likelihood(text: str = "text") -> Column:
    """Odds from 0.5 for an empty text to nearly 1.5 for a long one, so that samples favour connected text."""
    size = word_count(text)
    return 0.5 + size / (size + 200)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words each source should give: ``source, source_size, target`` from ``sizes(source, size)``.

    The sources in code point order, null last, take the ``weights`` in turn and share the
    total size by them.  No target passes ``most`` times its source's size; what is cut
    off is shared by weight among the others, until none is above.  The windows run over
    one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("n", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("n") % len(weights) + 1).cast("int"))
    listed = listed.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in order of cap per weight; level is what a unit of weight gets once those before are capped.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "n")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    listed = listed.withColumn("level", level).withColumn("open", F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level")))
    final = F.first("open", ignorenulls=True).over(every)
    return listed.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), "cap")).alias("target"))


def _rank(id_col: str, share: Column, likelihood: Column, seed: int) -> Column:
    """The Pareto rank, mapped from (0, infinity) to (0, 1) in the same order."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = (u / (1 - u)) / (share / (1 - share) * F.greatest(likelihood, F.lit(1e-9)))
    return ratio / (1 + ratio)


def mixed_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 17, likelihood: Column | None = None,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``mix_copies``, the number of times the mix takes each document.

    ``likelihood`` is an optional positive number per document, by which its odds of
    joining the sampled part are multiplied.  Further added columns: ``mix_size`` (words),
    ``mix_source_size`` and ``mix_target``; existing columns of these names are replaced.
    Rows that repeat an id, null included, are taken or left together.  Documents of a
    source without words are not taken.
    """
    liked = F.lit(1.0) if likelihood is None else F.coalesce(likelihood.cast("double"), F.lit(1.0))
    added = ("mix_key", "mix_size", "mix_source_size", "mix_target", "mix_copies")
    docs = docs.drop(*added).withColumn("mix_key", F.coalesce(F.concat(F.lit("="), source_col), F.lit("")))
    narrow = saved(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), "mix_key", word_count(text_col).alias("size"), liked.alias("liked")
        ),
        "sizes",
    )
    per_source = narrow.groupBy("mix_key").agg(F.ceil(F.sqrt(F.count("mix_key"))).alias("slices"))
    size = F.greatest(F.col("source_size"), F.lit(1))
    targets = source_targets(narrow, weights, most).withColumn("mix_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    targets = targets.join(per_source, "mix_key").withColumn("whole", F.floor(F.col("target") / size + 1e-9))
    targets = targets.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    share = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("rest") / size))
    targets = saved(targets.withColumn("share", share).drop("source"), "targets")

    # As many slices as the square root of a source's documents keep both the slices of a source and the rows of a slice few.
    ranked = narrow.join(targets, "mix_key").where("rest > 0")
    ranked = ranked.withColumn("rank", _rank("id", F.col("share"), F.col("liked"), seed))
    ranked = ranked.select("mix_key", "size", "rest", "rank", F.floor(F.col("rank") * F.col("slices")).alias("slice"))
    slices = ranked.groupBy("mix_key", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    passed = F.sum("words").over(Window.partitionBy("mix_key").orderBy("slice"))
    last = slices.withColumn("before", passed - F.col("words")).where("before < rest and before + words >= rest")
    last = saved(last.select("mix_key", "slice", "before"), "last_slices")
    within = F.sum("size").over(Window.partitionBy("mix_key").orderBy("rank"))
    edge = ranked.join(last, ["mix_key", "slice"]).withColumn("reached", F.col("before") + within - F.col("size") / 2)
    edge = edge.groupBy("mix_key").agg(
        F.coalesce(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("rank"))), F.min("rank") - 1e-15).alias("cut")
    )
    rules = saved(targets.join(edge, "mix_key", "left"), "rules")
    drawn = F.coalesce(_rank(id_col, F.col("share"), liked, seed) <= F.col("cut"), F.lit(False))
    columns = [c for c in docs.columns if c != "mix_key"]
    return docs.join(rules, "mix_key").select(
        *(docs[c] for c in columns),
        word_count(text_col).alias("mix_size"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        (F.col("whole") + drawn.cast("long")).alias("mix_copies"),
    )


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, with sources weighing 5, 2 and 1 in turn.

    Longer documents are likelier to join a source's sample.  Returns ``doc_id, size, source_size, target, taken``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixed_sources(docs, likelihood=length_likelihood()).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
