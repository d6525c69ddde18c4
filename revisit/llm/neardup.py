"""Near copies of whole texts by weighted MinHash over five-word shingles.

A text is a multiset of shingles.  Each distinct shingle owns a hierarchy of Poisson
processes over its weight axis, one for each of the intervals (0, 1], (1, 2], (2, 4] and
so on.  A text reads the points that lie below its count of the shingle, in order of
time, and each signature place keeps its earliest point.  Two texts agree on a place with
a chance equal to their weighted Jaccard similarity, whatever the counts.

Bands of the signature bring likely pairs together, and the multiset overlap of the
shingles then decides.  Texts with the same words are one text throughout, so a page
copied a million times costs one signature.  Within a band, members are first compared
with the smallest id only; texts that these links leave in different groups follow in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.graph import components, spanning_links
from revisit.llm.texts import Words, add_columns, lists, mixed, per_text, saved, words

SHINGLE, BANDS, ROWS = 5, 24, 5
PLACES = BANDS * ROWS

#: About how many points of the Poisson processes are drawn in one step.
POINTS = 1 << 15

#: The most texts, and shingles, of one block when a cluster is compared.
BLOCK_TEXTS, BLOCK_ITEMS = 256, 4_000_000

_STEP, _PLACE, _ORDER, _NEXT = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, hash, count)`` of the distinct shingles, by text.

    Case and punctuation do not count.  A text of fewer than five words is one shingle.
    """
    text, n = found.texts(), len(found.hash)
    last = found.starts[1:][text]
    at = np.arange(n)
    whole = np.append(found.hash, np.zeros(SHINGLE, np.uint64))
    value = found.hash.copy()
    for k in range(1, SHINGLE):
        value = mixed(value * _ORDER + np.where(at + k < last, whole[k : k + n], 0).astype(np.uint64))
    begins = (at + SHINGLE <= last) | (at == found.starts[:-1][text])
    text, value = text[begins], value[begins]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(new)
    return text[first], value[first], np.diff(np.append(first, len(value)))


def signatures(text: np.ndarray, value: np.ndarray, count: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """The ``(n, places)`` signatures of texts 0 to ``n - 1``; zeros for a text without shingles."""
    level = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    element = np.repeat(np.arange(len(text)), level + 1)
    part = np.arange(len(element)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    low = np.where(part == 0, 0, 2.0 ** (part - 1))
    width = np.where(part == 0, 1, low)
    owner, top = text[element], count[element]
    key = mixed(value[element] + part.astype(np.uint64) * _NEXT)
    weight = np.bincount(text, count, n)
    out = np.zeros(n * places, np.uint64)
    best = np.full(n * places, np.inf)
    # Points later than this horizon hardly ever matter; a text with an open place gets a longer one.
    horizon = np.where(weight > 0, (np.log(places) + 5) / np.maximum(weight, 1), 0)
    todo = np.ones(len(element), bool)
    while todo.any():
        k, t, o, w, b, c = key[todo], np.zeros(todo.sum()), owner[todo], width[todo], low[todo], top[todo]
        seen, drawn = [], 0
        while len(k):
            # The fewer processes are still open, the more points of each are drawn at once.
            several = max(1, min(64, POINTS // len(k)))
            point = mixed(k[:, None] + np.arange(drawn + 1, drawn + several + 1, dtype=np.uint64) * _STEP)
            time = -np.log(((point >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (places * w)[:, None]
            time[:, 0] += t
            np.cumsum(time, axis=1, out=time)
            row, column = np.nonzero(time <= horizon[o][:, None])
            h, when = mixed(point[row, column] ^ _PLACE), time[row, column]
            below = b[row] + w[row] * ((h & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32) < c[row]
            h, when = h[below], when[below]
            slot = o[row[below]] * places + ((h >> np.uint64(32)) % np.uint64(places)).astype(np.int64)
            np.minimum.at(best, slot, when)
            seen.append((slot, when, h))
            drawn += several
            keep = time[:, -1] <= horizon[o]
            k, t, o, w, b, c = (x[keep] for x in (k, time[:, -1], o, w, b, c))
        for slot, t, h in seen:
            first = best[slot] == t
            out[slot[first]] = h[first]
        short = np.isinf(best).reshape(n, places).any(1) & (weight > 0)
        best[np.repeat(short, places)] = np.inf
        horizon[short] *= 2
        todo = short[owner]
    return out.reshape(n, places)


def _sketch(data: np.ndarray, starts: np.ndarray) -> list:
    """Two hashes of the text's words, two words of one bit per signature place, and the bands; nulls without words."""
    found = words(data, starts)
    n = len(starts) - 1
    none = np.diff(found.starts) == 0
    place = np.arange(len(found.hash)) - found.starts[:-1][found.texts()]
    ordered = mixed(found.hash + (place.astype(np.uint64) + np.uint64(1)) * _ORDER)
    same = [per_text(x, found.starts).view(np.int64) for x in (ordered, mixed(ordered ^ _NEXT))]
    sign = signatures(*shingles(found), n)
    bits = np.packbits((sign & np.uint64(1)).astype(np.uint8), axis=1)
    bits = np.pad(bits, ((0, 0), (0, 16 - bits.shape[1]))).copy().view(np.int64)
    band = np.zeros((n, BANDS), np.uint64)
    for r in range(ROWS):
        band = mixed(band * _ORDER + sign[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
    bands = lists(band.view(np.int64).ravel(), np.arange(n + 1) * BANDS, pa.int64())
    return [pa.array(x, mask=none) for x in (*same, bits[:, 0], bits[:, 1])] + [bands]


def _multiset(data: np.ndarray, starts: np.ndarray) -> list:
    """Each text's shingles as a set of ints: the i-th repeat of a shingle is an item of its own."""
    text, value, count = shingles(words(data, starts))
    repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    items = (mixed(np.repeat(value, count) + repeat.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return [lists(items, np.concatenate([[0], np.cumsum(np.bincount(text, count, len(starts) - 1))]).astype(np.int64), pa.int32())]


def _likely(a: str, b: str, similarity: float) -> Column:
    """Whether one-bit signatures differ by little enough for the similarity, with five standard deviations to spare."""
    share = (1 - similarity) / 2
    most = PLACES * share + 5 * (PLACES * share * (1 - share)) ** 0.5
    return sum(F.bit_count(F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}"))) for i in (0, 1)) <= int(most)


def _overlapping(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose shingle multisets have at least the similarity."""
    for side in "ab":
        pairs = pairs.join(items.select(F.col("id").alias(side), F.col("items").alias(f"items_{side}")), side)
    both = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.where(both >= similarity * (F.size("items_a") + F.size("items_b") - both) - 1e-9).select("a", "b")


def _links_between_groups(members: DataFrame, groups: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that join texts of one band which ``groups`` has apart; enough of them to connect all that are linked.

    Texts with a likely partner in another group are gathered with all they might be
    linked to.  Such a cluster is cut into blocks, and each pair of blocks is compared at
    once, so neither a task nor the output grows with the square of a cluster.
    """
    labelled = members.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "band", "text_id", "bits0", "bits1", F.coalesce("component", "text_id").alias("label")
    )
    split = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    apart = saved(labelled.join(split, "band"), "apart")
    other = apart.select(*(F.col(c).alias(f"other_{c}") for c in ("band", "bits0", "bits1", "label")))
    likely = (F.col("band") == F.col("other_band")) & (F.col("label") != F.col("other_label")) & _likely("bits", "other_bits", similarity)
    active = saved(apart.join(other, likely, "left_semi").select("band", "text_id", "label"), "active")
    least = saved(active.groupBy("band").agg(F.min("label").alias("least")), "least")
    clusters = components(active.join(least, "band").select(F.col("label").alias("a"), F.col("least").alias("b")))
    rows = active.select("text_id", "label").distinct().join(clusters.withColumnRenamed("id", "label"), "label")
    rows = saved(rows.join(items.withColumnRenamed("id", "text_id"), "text_id").select("text_id", "label", "component", "items"), "clustered")
    enough = F.greatest(F.count("label") / BLOCK_TEXTS, F.sum(F.size("items")) / BLOCK_ITEMS)
    blocks = saved(rows.groupBy("component").agg(F.ceil(enough).cast("int").alias("blocks")), "blocks")
    rows = rows.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("component", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "own", "text_id", "label", "items")

    def compare(table: pa.Table) -> pa.Table:
        left = np.array(table.column("own")) == table.column("i")[0].as_py()
        right = np.array(table.column("own")) == table.column("j")[0].as_py()
        ids, label = np.array(table.column("text_id")), np.array(table.column("label"))
        column = table.column("items").combine_chunks()
        size = np.diff(np.array(column.offsets))
        both = shared_items(np.array(column.flatten()), size, left, right)
        linked = both >= similarity * (size[left][:, None] + size[right][None] - both) - 1e-6
        linked &= label[left][:, None] != label[right][None]
        return pa.table(dict(zip("ab", spanning_links(linked, ids[left], ids[right]))))

    return rows.groupBy("component", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def shared_items(items: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray, width: int = 4000) -> np.ndarray:
    """The number of items that each ``left`` list shares with each ``right`` one.

    ``items`` holds the lists end to end.  Only items on both sides are laid out as a
    matrix, ``width`` of them at a time.
    """
    owner = np.repeat(np.arange(len(size)), size)
    row = [np.cumsum(side) - 1 for side in (left, right)]
    known = np.intersect1d(items[left[owner]], items[right[owner]])
    at = np.searchsorted(known, items).clip(0, max(0, len(known) - 1))
    out = np.zeros((left.sum(), right.sum()), np.float32)
    if not len(known):
        return out
    hit = known[at] == items
    for low in range(0, len(known), width):
        some = hit & (at >= low) & (at < low + width)
        sides = []
        for side, n in zip((left, right), row):
            mine = some & side[owner]
            matrix = np.zeros((side.sum(), min(width, len(known) - low)), np.float32)
            matrix[n[owner[mine]], at[mine] - low] = 1
            sides.append(matrix)
        out += sides[0] @ sides[1].T
    return out


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near copies.

    Returns one row per document: its id, ``text_id`` (the smallest id with the same
    words), ``group_id`` (the smallest id reachable over texts of at least ``similarity``)
    and ``kept``, true for one document of each group.  Texts that are null or have no
    word are in no group but their own.  Rows that repeat an id share its result.
    """
    fields = [T.StructField(c, T.LongType()) for c in ("same0", "same1", "bits0", "bits1")]
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = saved(
        add_columns(plain, [*fields, T.StructField("bands", T.ArrayType(T.LongType()))], _sketch, keep_text=False), "sketches"
    )
    texts = saved(
        sketches.where("same0 is not null and id is not null")
        .groupBy("same0", "same1")
        .agg(F.min("id").alias("text_id"), F.count("id").alias("copies"), *(F.first(c).alias(c) for c in ("bits0", "bits1", "bands"))),
        "texts",
    )
    placed = texts.select("text_id", "bits0", "bits1", F.explode("bands").alias("band"))
    tops = saved(
        placed.groupBy("band")
        .agg(F.min(F.struct("text_id", "bits0", "bits1")).alias("top"), F.count("band").alias("n"))
        .where("n > 1")
        .select("band", F.col("top.text_id").alias("top"), F.col("top.bits0").alias("top0"), F.col("top.bits1").alias("top1")),
        "tops",
    )
    members = saved(placed.join(tops, "band"), "members")
    wanted = members.select(F.col("text_id").alias("id")).distinct()
    items = saved(
        add_columns(plain.join(wanted, "id"), [T.StructField("items", T.ArrayType(T.IntegerType()))], _multiset, keep_text=False)
        .dropDuplicates(["id"]),
        "items",
    )
    first = members.where(F.col("top") < F.col("text_id")).where(_likely("top", "bits", similarity))
    first = first.groupBy(F.col("text_id").alias("b")).agg(F.min("top").alias("a"))
    links = saved(_overlapping(first, items, similarity), "links")
    groups = components(links)
    more = saved(_links_between_groups(members, groups, items, similarity), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    copied = texts.where("copies > 1").select("same0", "same1", "text_id")
    return (
        sketches.select("id", "same0", "same1")
        .join(copied, ["same0", "same1"], "left")
        .select("id", F.coalesce("text_id", "id").alias("text_id"))
        .join(groups.select(F.col("id").alias("text_id"), "component"), "text_id", "left")
        .select(F.col("id").alias(id_col), "text_id", F.coalesce("component", "text_id").alias("group_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("group_id"), F.lit(True)))
    )


def document_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents, by five-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
