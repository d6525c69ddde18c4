"""Near-equal embeddings by an inverted multi-index.

Vectors are cut in two halves, and each half has its own codebook.  The pairs of codewords
form a grid of cells, and each vector is stored in one.  A search ranks the codewords of
either half by distance and walks the pairs of ranks outwards from the nearest pair, as many
cells as the target recall needs, comparing the vector with everything stored there.  The
grid is never laid out: the v nearest cells have ranks whose product is at most v.

The number of visits is measured on vectors at just the wanted similarity, the hardest to
find.  Large cells are cut into blocks, and so are the searches that visit them; each pair
of blocks is one bounded matrix product, which returns counts and a spanning set of links
instead of pairs.  Equal vectors are one vector throughout, with its number of copies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.graph import components, spanning_links
from revisit.llm.texts import saved

STORED_BLOCK, SEARCH_BLOCK = 1000, 4000
LINKS = "a bigint, b bigint, n bigint"


class Index(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    visits: int


def _nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to the codewords, without the rows' own norm."""
    return (book**2).sum(1) - 2 * x @ book.T


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2 :]


def _home(x: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of either half."""
    return tuple(_nearest(h, book).argmin(1) for h, book in zip(_halves(x), books))


def nearest_cells(x: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """The ``visits`` nearest cells of each vector, in no order, and the distance of the farthest of them."""
    ranked = []
    for half, book in zip(_halves(x), index.books):
        away = _nearest(half, book)
        order = np.argsort(away, axis=1)[:, : index.visits]
        ranked.append((order, np.take_along_axis(away, order, 1)))
    (a, away_a), (b, away_b) = ranked
    i, j = _rank_pairs(a.shape[1], b.shape[1], index.visits)
    away = away_a[:, i] + away_b[:, j]
    n = min(index.visits, len(i))
    some = np.argpartition(away, n - 1, axis=1)[:, :n]
    cells = np.take_along_axis(a[:, i], some, 1) * len(index.books[1]) + np.take_along_axis(b[:, j], some, 1)
    return cells, np.take_along_axis(away, some, 1).max(1)


def _rank_pairs(a: int, b: int, visits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ranks that can be among the ``visits`` nearest: ``(i + 1) (j + 1)`` pairs are at least as near as ``(i, j)``."""
    width = np.minimum(visits // np.arange(1, a + 1), b)
    return np.repeat(np.arange(a), width), np.concatenate([np.arange(w) for w in width])


def fit_index(sample: np.ndarray, codewords: int, similarity: float, recall: float = 0.995, seed: int = 5) -> Index:
    """Codebooks by k-means on unit vectors, and the visits that find ``recall`` of neighbours at ``similarity``."""
    rng = np.random.default_rng(seed)
    if not len(sample):
        return Index((np.zeros((1, 1)), np.zeros((1, 1))), 1)
    books = []
    for half in _halves(sample):
        book = half[rng.choice(len(half), min(codewords, len(half)), replace=False)].copy()
        for _ in range(12):
            near = _nearest(half, book).argmin(1)
            size = np.bincount(near, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, near, half)
            book[size > 0] = sums[size > 0] / size[size > 0, None]
        books.append(book)
    x = sample[:2000]
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(1, keepdims=True) * x
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    home = _home(similarity * x + np.sqrt(1 - similarity**2) * noise, books)
    away = [_nearest(half, book) for half, book in zip(_halves(x), books)]
    limit = sum(d[np.arange(len(x)), h] for d, h in zip(away, home))
    second = np.sort(away[1], axis=1)
    place = [np.searchsorted(row, top - first).sum() + 1 for row, top, first in zip(second, limit, away[0])]
    return Index(tuple(books), int(np.quantile(place, recall, method="higher")))


def _unit(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _links(distinct: DataFrame, width: int, similarity: float, sample_rows: int) -> DataFrame:
    """Links of ``distinct(vec_id, copies, label, v)``, all unit vectors of ``width`` entries, by an index of their own.

    ``a`` and ``b`` are linked or reach each other by links; summed over ``a``, ``n`` is the number
    of other vectors that it is linked with, copies included.
    """
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("v").collect()
    codewords = int(np.clip(np.sqrt(distinct.count() / 1000), 4, 256))
    index = fit_index(np.array([r.v for r in sample]).reshape(-1, width), codewords, similarity)

    def place(batches):
        for batch in batches:
            v = np.array(batch.column("v").flatten()).reshape(-1, width)
            for at in range(0, len(v), 2000):
                part = v[at : at + 2000]
                near, reach = nearest_cells(part, index)
                first, second = _home(part, index.books)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(at, len(part)) for c in ("vec_id", "label", "copies")),
                        pa.array([row.tobytes() for row in part], pa.binary()),
                        pa.array(first * len(index.books[1]) + second, pa.int32()),
                        pa.array(reach),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * near.shape[1], pa.int32()), pa.array(near.ravel(), pa.int32())),
                    ],
                    names=["vec_id", "label", "copies", "v", "home", "reach", "near"],
                )

    label = distinct.schema["label"].dataType.simpleString()
    placed = saved(
        distinct.mapInArrow(place, f"vec_id bigint, label {label}, copies bigint, v binary, home int, reach double, near array<int>"),
        "placed",
    )
    searches = placed.select("vec_id", "label", "copies", "v", "home", F.explode("near").alias("cell"))
    stored = placed.select("vec_id", "label", "copies", "v", "reach", F.col("home").alias("cell"))
    blocks = lambda n, size: F.ceil(F.count("cell") / size).cast("int").alias(n)
    sizes = saved(
        stored.groupBy("label", "cell").agg(blocks("stored_blocks", STORED_BLOCK))
        .join(searches.groupBy("label", "cell").agg(blocks("search_blocks", SEARCH_BLOCK)), ["label", "cell"]), "cells",
    )
    slot = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    searches = searches.join(sizes, ["label", "cell"]).withColumn("q", slot("search_blocks")).withColumn("s", every("stored_blocks"))
    stored = stored.join(sizes, ["label", "cell"]).withColumn("s", slot("stored_blocks")).withColumn("q", every("search_blocks"))
    keys = ["label", "cell", "s", "q"]
    both = searches.select(*keys, "vec_id", "copies", "v", F.lit(True).alias("search"), "home", F.lit(0.0).alias("reach")).unionByName(
        stored.select(*keys, "vec_id", "copies", "v", F.lit(False).alias("search"), F.lit(0).alias("home"), "reach")
    )

    def compare(table: pa.Table) -> pa.Table:
        search = np.array(table.column("search"))
        ids, copies = np.array(table.column("vec_id")), np.array(table.column("copies"))
        v = _unit(table.column("v"), width)
        q, s = ids[search], ids[~search]
        linked = (v[search] @ v[~search].T >= similarity) & (q[:, None] != s[None])
        # A link counts for both its ends: here also for stored vectors whose own search misses the other's cell.
        i, j = np.nonzero(linked)
        first, second = np.divmod(np.array(table.column("home"))[search], len(index.books[1]))
        away = [_nearest(half, book) for half, book in zip(_halves(v[~search]), index.books)]
        missed = away[0][j, first[i]] + away[1][j, second[i]] > np.array(table.column("reach"))[~search][j] + 1e-12
        own = linked @ copies[~search]
        others = np.bincount(j[missed], copies[search][i[missed]], len(s)).astype(np.int64)
        a, b = spanning_links(linked, q, s)
        return pa.table({"a": a, "b": b, "n": np.concatenate([own[linked.any(1)], others[linked.any(0)]])})

    return saved(both.groupBy(*keys).applyInArrow(compare, LINKS), "found")


def linked_vectors(vectors: DataFrame, similarity: float = 0.93, sample_rows: int = 20_000) -> DataFrame:
    """Links between ``vectors(vec_id, embedding, label)`` of one label with at least the cosine ``similarity``.

    Returns one row per vector: ``vec_id, n_links, component_id, kept``.  A vector that is
    null or zero, or has a null or non-finite component, links with nothing, and neither does a
    null label.  Vectors of different lengths have an index each and never link.  Rows that
    repeat an id are one vector.  An index is fitted on ``sample_rows`` vectors and holds all.
    """
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    usable = usable.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).dropDuplicates(["vec_id"])
    usable = usable.withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
    usable = usable.select("vec_id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    same = [F.xxhash64(F.lit(i), "label", "v").alias(f"same{i}") for i in (0, 1)]
    usable = saved(usable.select("*", *same), "vectors")
    distinct = usable.groupBy("same0", "same1").agg(
        F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")
    )
    distinct = saved(distinct, "distinct")
    found = vectors.sparkSession.createDataFrame([], LINKS)
    for width in sorted(r[0] for r in distinct.select(F.size("v")).distinct().collect()):
        found = found.unionByName(_links(distinct.where(F.size("v") == width), width, similarity, sample_rows))
    groups = components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("least")).agg(F.sum("n").alias("n"))
    copied = distinct.where("copies > 1").select("same0", "same1", F.col("vec_id").alias("least"), "copies")
    least = usable.select("vec_id", "same0", "same1").join(copied, ["same0", "same1"], "inner").select("vec_id", "least", "copies")
    return (
        vectors.select("vec_id")
        .join(least, "vec_id", "left")
        .withColumn("least", F.coalesce("least", "vec_id"))
        .join(counts, "least", "left")
        .join(groups.withColumnRenamed("id", "least"), "least", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "least").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_links(spark, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings of one label with a cosine of at least 0.93."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
