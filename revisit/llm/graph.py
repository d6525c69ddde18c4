"""Connected components of a table of links, for groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.texts import saved


def _with_least(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` pairs with ``least``, the smallest ``v`` of each ``u``.

    The minima are a table of their own, so a ``u`` with very many pairs is joined in
    slices instead of being gathered in one task.
    """
    least = saved(pairs.groupBy("u").agg(F.min("v").alias("least")), "least")
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """The components of the undirected ``links(a, b)``.

    Returns one row ``(id, component)`` for each linked id; ``component`` is the smallest
    id reachable, itself included.  Alternates two steps until nothing changes: each node
    hands its larger neighbours to its smallest one, then its smaller neighbours.  Each
    step keeps the components, and the rounds grow with the logarithm of their size.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        smaller = _with_least(saved(larger, "large"))
        edges = saved(
            smaller.select("u", F.col("least").alias("v"))
            .unionByName(smaller.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")))
            .distinct(),
            "small",
        )


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the matrix ``linked``: one for each linked row, then column.

    Each is paired with the smallest id it reaches through the matrix.
    """
    has_row, has_column = linked.any(1), linked.any(0)
    linked, rows, columns = linked[np.ix_(has_row, has_column)], rows[has_row].astype(np.int64), columns[has_column].astype(np.int64)
    ids = np.concatenate([rows, columns])
    top = np.iinfo(np.int64).max
    while len(ids):
        columns_new = np.minimum(columns, np.where(linked, rows[:, None], top).min(0))
        rows_new = np.minimum(rows, np.where(linked, columns_new[None], top).min(1))
        if (columns_new == columns).all() and (rows_new == rows).all():
            break
        rows, columns = rows_new, columns_new
    return ids, np.concatenate([rows, columns])
