"""Secrets in texts, including those that only their surroundings give away.

Three patterns are reported wherever they match: assignments to a secret's name, cloud
access keys and long hexadecimal strings.  A credential may also be split into parts that
mean little alone: an account name, a random-looking string, an address to log in to.
These weak parts are reported only where complementary ones stand together, within a
scope of a few lines: a random string with an identifier or address, or an identifier or
address with a secret of either strength.  A random-looking piece of an address is no secret
for addresses, or any two links would be reported.

Everything is DataFrame functions.  Positions come from splitting a text by the pattern
that found the matches, so that the lengths of gaps and matches add up to offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm.texts import saved

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Weak parts: an account's name, a random-looking string, and an address.
IDENTIFIER = r"""\b(?i:user|username|login|account|account_?id|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
#: The first group is the string.  It ends before an access key or hexadecimal string joined to it, and starts after one.
RANDOM = (
    r"(?:AKIA[A-Z0-9]{12,}|[0-9a-f]{32,})[_-]"
    r"|((?<![A-Za-z0-9+/])(?:(?![_-](?:AKIA[A-Z0-9]{12}|[0-9a-f]{32}))[A-Za-z0-9+/_-]){24,})"
)
ENDPOINT = r"""\b(?:https?|wss?|ftp|sftp|ssh|s3|redis|amqps?|mongodb|mysql|postgres|postgresql|jdbc:[a-z]+)://[^\s"'<>]+"""

SCOPE = 200

#: In the order in which kinds that start together are listed.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")


def spans(text: str, kind: str, pattern: str, group: int = 0, keep: Callable[[Column], Column] | None = None) -> Column:
    """The matches of ``pattern``, leftmost first, as ``array<struct<start, rank, stop, kind>>``.

    Offsets are code points, ``stop`` exclusive.  Matches whose ``group`` fails ``keep`` are
    dropped, but still use up their text.  ``rank`` is the kind's place in ``KINDS``.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"),
        found.alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"),
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        stop = start + F.length(x["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind")))
        spans = F.concat(state["spans"], span)
        return F.struct(stop.alias("at"), (spans if keep is None else F.when(keep(x["part"]), spans).otherwise(state["spans"])).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), _none().alias("spans"))
    walked = F.aggregate(parts, first, add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(_none())


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _marked(parts: Column, free: bool) -> Column:
    """``parts`` as ``array<struct<part, free>>``; ``free`` marks random strings outside addresses."""
    return F.transform(parts, lambda p: F.struct(p.alias("part"), F.lit(free).alias("free")))


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret of every text, as ``id_col, strong, linked``: two arrays of spans.

    ``linked`` has the weak parts with a complementary part that starts at most ``scope``
    code points away.  Parts inside a strong span are left out.  A null text is empty.
    """
    text = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    strong = F.concat(
        spans("text", "assign", ASSIGN, 2, lambda value: F.length(value) >= 8), spans("text", "access", ACCESS), spans("text", "hex", HEX)
    )
    mixed = lambda value: value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    weak = F.concat(spans("text", "identifier", IDENTIFIER), spans("text", "random", RANDOM, 1, mixed), spans("text", "endpoint", ENDPOINT))
    # Addresses use up their text here, so these random strings stand outside of them.
    outside = spans("text", "random", f"{ENDPOINT}|{RANDOM}", 1, mixed)
    # The number ties parts to their row, as ids may repeat; it is fixed once the table is written.
    row = F.monotonically_increasing_id().alias("row")
    found = saved(text.select(row, id_col, strong.alias("strong"), weak.alias("weak"), outside.alias("outside")), "spans")
    apart = lambda w: ~F.exists("strong", lambda s: (s["start"] < w["stop"]) & (w["start"] < s["stop"]))
    some = found.where(F.size("weak") > 0).select("row", "strong", F.filter("weak", apart).alias("weak"), "outside")
    weak = F.concat(_marked(F.array_intersect("weak", "outside"), True), _marked(F.array_except("weak", "outside"), False))
    some = some.select("row", _marked(F.col("strong"), False).alias("strong"), weak.alias("weak"))
    parts = some.select("row", F.explode(F.concat("strong", "weak")).alias("p")).select("row", F.col("p.part").alias("other"), F.col("p.free").alias("other_free"))
    parts = parts.withColumn("bin", F.floor(F.col("other.start") / scope))
    near = F.explode(F.array(*(F.floor(F.col("part.start") / scope) + i for i in (-1, 0, 1)))).alias("bin")
    asked = some.select("row", F.explode("weak").alias("p")).select("row", "p.part", "p.free").select("row", "part", "free", near)
    kind, other = F.col("part.kind"), F.col("other.kind")
    complete = (
        ((kind == "random") & other.isin("identifier", "access"))
        | ((kind == "identifier") & other.isin("assign", "hex", "random"))
        | ((kind == "random") & F.col("free") & (other == "endpoint"))
        | ((kind == "endpoint") & (other.isin("assign", "hex") | F.col("other_free")))
    )
    close = F.abs(F.col("part.start") - F.col("other.start")) <= scope
    linked = (
        asked.join(parts.withColumnRenamed("row", "of").withColumnRenamed("bin", "at"), (F.col("row") == F.col("of")) & (F.col("bin") == F.col("at")) & close & complete, "left_semi")
        .groupBy("row")
        .agg(F.collect_set("part").alias("linked"))
    )
    return found.join(linked, "row", "left").select(id_col, "strong", F.coalesce("linked", _none()).alias("linked"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document.

    Returns ``doc_id``, the numbers ``n_assign, n_access, n_hex`` of strong matches,
    ``base_sha256`` of their list, and ``spans``, the list with the linked weak parts.
    """
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"), _listed(F.concat("strong", "linked")).alias("spans")
    )
