"""Lines that many documents share, dropped from all of them.

Boilerplate such as licence headers, menus and notices repeats line by line.  Each line is
compared by its key: the line without white space at its ends and with small Latin letters.
Keys are hashed to 128 bits, and the documents of each hash are counted.  Lines whose key
reaches the threshold leave every document, and the others are put together again in their
old order.

Only hashes and positions are shuffled.  Lines are first counted in slices of the documents,
so a line that a third of all documents hold is neither gathered in one task nor joined
there.  Exact numbers of documents are then needed only for lines with enough occurrences.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm.texts import saved

SPACE = " \t\n\x0b\x0c\r"
SLICES = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A to Z made small and other letters kept."""
    bare = F.btrim(line, F.lit(SPACE))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _common_lines(docs: DataFrame, documents: int, min_chars: int) -> DataFrame:
    """``doc, version, places``: the places (from 1) of the common lines of each document that has any."""
    keys = F.transform(F.split("text", "\n", -1), line_key)
    long_enough = F.filter(
        F.transform(keys, lambda key, i: F.when(F.length(key) >= min_chars, F.struct((i + 1).alias("place"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))),
        lambda line: line.isNotNull(),
    )
    hashed = saved(docs.select("doc", "version", long_enough.alias("lines")), "lines")
    lines = hashed.select("doc", "version", F.pmod(F.xxhash64("doc"), F.lit(SLICES)).cast("int").alias("slice"), F.inline("lines"))
    often = (
        lines.groupBy("a", "slice").agg(F.count("a").alias("n"))
        .groupBy("a").agg(F.sum("n").alias("n"), F.collect_list("slice").alias("slices"))
        .where(F.col("n") >= documents)
        .select("a", F.explode("slices").alias("slice"))
    )
    maybe = saved(lines.join(often, ["a", "slice"], "left_semi"), "maybe")
    common = (
        maybe.select("a", "b", "slice", "doc").distinct()
        .groupBy("a", "b", "slice").agg(F.count("a").alias("n"))
        .groupBy("a", "b").agg(F.sum("n").alias("n"), F.collect_list("slice").alias("slices"))
        .where(F.col("n") >= documents)
        .select("a", "b", F.explode("slices").alias("slice"))
    )
    return (
        maybe.join(common, ["a", "b", "slice"], "left_semi")
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )


def drop_common_lines(docs: DataFrame, documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``documents`` documents, with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before.  Lines end at a line feed; those whose key has fewer
    than ``min_chars`` code points always stay.  A null text is one empty line.  Rows that
    repeat an id are one document with several texts, and null ids are one id.  Existing
    columns named ``n_lines`` and ``n_dropped`` are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.coalesce(text_col, F.lit(""))
    # The other columns travel in a struct, so no name can clash.
    split = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    places = saved(_common_lines(split.select("doc", "version", "text"), documents, min_chars), "places")
    places = places.withColumnsRenamed({"doc": "of_doc", "version": "of_version"})
    split = split.join(places, F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version")), "left")
    split = split.select("row", "text", "places", F.split("text", "\n", -1).alias("lines"))
    # What stays are the stretches between one dropped line and the next.
    after = F.concat(F.array(F.lit(0)), "places")
    before = F.concat("places", F.array(F.size("lines") + 1))
    stretches = F.zip_with(after, before, lambda a, b: F.slice("lines", a + 1, b - a - 1))
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return split.select(
        *(kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark, tables_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share.

    Returns ``doc_id, n_lines, n_dropped`` and ``kept_sha256``, the digest of the text that stays.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
