"""Benchmark questions in documents, also with other numbers, names and units.

Words become a template: numbers, names and units of measure are replaced by typed
placeholders, and a run of one kind counts as one.  A name is a capitalised word inside a
sentence; one that opens a sentence may be a name or not and is read both ways.  Windows of
eight template tokens are hashed and joined between benchmark and documents, and a window
is found if any of its readings is.  A matching window must also be consistent in its slots: values that are equal
in the question are equal in the document, and different ones differ.  A document is
contaminated by an item if it has at least a given share of the item's windows, or so many
in a row that it quotes the item at length.

Items too short or too full of values for such windows are looked up by their exact words.

Before the join, each document window is looked up in a bitmap of benchmark windows.  The
bitmap has a fixed size, so it may be sent to every task; a larger benchmark only lets
more windows through to the join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.texts import add_columns, lists, mixed, pieces, saved, words

WINDOW = 8
#: The fewest words of an item that is looked up by its exact words.
LEAST_WORDS = 4
#: So many of an item's windows in a row are a quotation, however long the item.
QUOTED = 12
BITMAP_WORDS = 1 << 17

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "metre", "metres", "meter", "meters",
    "mg", "g", "kg", "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "litre", "litres", "liter", "liters",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees", "mph", "kmh", "watts", "volts",
)

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_JOIN = np.uint64(0x8EBC6AF09C88C6E3)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:;\n"))


def _word_hashes(listed: tuple[str, ...]) -> np.ndarray:
    return np.unique(words(*next(pieces(pa.array([" ".join(listed)])))).hash)


def template_windows(data: np.ndarray, starts: np.ndarray, units: np.ndarray, bitmap: np.ndarray | None = None) -> np.ndarray:
    """Rows of ``text number, place, template hash, slot hash``, one for each window that is at least half literal words.

    The place is the window's first word.  Windows with capitalised words that open a
    sentence have a row for each reading; the first row of a place has them all literal.
    With a ``bitmap``, only windows whose bit is set are listed.
    """
    found = words(data, starts)
    if not len(found.hash):
        return np.zeros((0, 4), np.int64)
    text, head = found.texts(), data[found.begin]
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(text), bool)
    opens[1:] = (text[1:] != text[:-1]) | (ends[found.begin[1:]] > ends[found.end[:-1]])
    second = data[np.minimum(found.begin + 1, len(data) - 1)]
    title = (head >= 65) & (head <= 90) & (found.end - found.begin > 1) & ((second >= 97) | (second >= 128))
    kind = np.zeros(len(text), np.uint64)
    kind[title & ~opens] = _NAME
    kind[np.isin(found.hash, units)] = _UNIT
    kind[(head >= 48) & (head <= 57)] = _NUMBER
    openers = np.flatnonzero(title & opens & (kind == 0))
    rows = [_one_reading(found.hash, text, kind, bitmap)]
    # Every second opener is read alike, so that two neighbours are read in all four ways.
    for named in (openers[::2], openers[1::2], openers) if len(openers) else ():
        read = kind.copy()
        read[named] = _NAME
        rows.append(_one_reading(found.hash, text, read, bitmap))
    return np.concatenate(rows)


def _one_reading(hashes: np.ndarray, text: np.ndarray, kind: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    """The rows of ``template_windows`` for words of given kinds."""
    # One token for each literal word and for each run of placeholders of one kind.
    begins = np.ones(len(text), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 0) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    text, kind = text[first], kind[first]
    value = np.add.reduceat(hashes, first)
    token = np.where(kind == 0, value, kind)
    n = len(token) - WINDOW + 1
    if n <= 0:
        return np.zeros((0, 4), np.int64)
    template = token[:n].copy()
    for k in range(1, WINDOW):
        template *= _JOIN
        template += token[k : k + n]
    template = mixed(template)
    literal = np.concatenate([[0], np.cumsum(kind == 0)])
    good = (text[:n] == text[WINDOW - 1 :]) & (literal[WINDOW:] - literal[:n] >= WINDOW // 2)
    if bitmap is not None:
        good &= _in_bitmap(template, bitmap)
    at = np.flatnonzero(good)
    # A slot is known by the place of the first slot of the window with its value.
    slots = np.zeros(len(at), np.uint64)
    for j in range(WINDOW):
        same = np.full(len(at), j, np.uint64)
        for i in range(j - 1, -1, -1):
            same[(value[at + i] == value[at + j]) & (kind[at + i] > 0)] = i
        slots = slots * np.uint64(WINDOW + 1) + np.where(kind[at + j] > 0, same + np.uint64(1), np.uint64(0))
    return np.stack([text[at], first[at], template[at].view(np.int64), slots.view(np.int64)], 1)


def exact_windows(data: np.ndarray, starts: np.ndarray, sizes: list[int], bitmap: np.ndarray | None = None) -> np.ndarray:
    """Rows as of ``template_windows`` for every run of as many words as one of ``sizes``, none of them replaced.

    The slot hash is the size with a minus, which no template has.
    """
    rows = [np.zeros((0, 4), np.int64)]
    found = words(data, starts) if sizes else None
    for size in sizes:
        n = max(0, len(found.hash) - size + 1)
        text, value = found.texts(), np.full(n, size, np.uint64)
        for k in range(size):
            value = mixed(value * _JOIN + found.hash[k : k + n])
        good = text[:n] == text[size - 1 :][:n]
        if bitmap is not None:
            good &= _in_bitmap(value, bitmap)
        at = np.flatnonzero(good)
        rows.append(np.stack([text[at], at, value[at].view(np.int64), np.full(len(at), -size)], 1))
    return np.concatenate(rows)


def _in_bitmap(value: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (bitmap[(value >> np.uint64(6)) % np.uint64(BITMAP_WORDS)] >> (value & np.uint64(63))) & np.uint64(1) == 1


def _windows(rows: DataFrame, id_col: str, find: Callable[[np.ndarray, np.ndarray], np.ndarray], numbered: bool) -> DataFrame:
    """``id, window, template, slots`` for what ``find`` lists in ``rows(id, text)``.

    If ``numbered``, windows count from 0 by their place in the text, and readings of one window
    share its number.  Otherwise the number is zero and repeats are listed once.
    """

    def compute(data, starts):
        text, place, template, slots = np.unique(find(data, starts) * ([1, 1, 1, 1] if numbered else [1, 0, 1, 1]), axis=0).T
        at = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(starts) - 1))])
        window = np.searchsorted(np.unique(place), place)
        if len(text):
            window = window - np.repeat(window[at[:-1].clip(0, len(text) - 1)], np.diff(at))
        return [lists(c, at, pa.int64()) for c in (window, template, slots)]

    names = ("window", "template", "slots")
    fields = [T.StructField(c, T.ArrayType(T.LongType())) for c in names]
    found = add_columns(rows, fields, compute, keep_text=False).where(F.size("template") > 0)
    return found.select(id_col, F.explode(F.arrays_zip(*names)).alias("w")).select(id_col, *(f"w.{c}" for c in names))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.4, quoted: int = QUOTED) -> DataFrame:
    """The benchmark items found in documents: ``doc_id, item_id, matched``, the share of the item's windows.

    An item is found by ``share`` of its windows, or by ``quoted`` of them in a row.  One without
    a template window, such as a question of few words, is found by its exact words.
    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` may have other columns.  Null and empty
    texts, and items of fewer than four words, match nothing.  Rows that repeat an id count as
    one document or item.
    """
    units = _word_hashes(UNITS)

    def of_items(data, starts):
        templates, count = template_windows(data, starts, units), np.diff(words(data, starts).starts)
        short = np.setdiff1d(np.flatnonzero(count >= LEAST_WORDS), templates[:, 0])
        exact = exact_windows(data, starts, np.unique(count[short].clip(0, WINDOW)).tolist())
        own_size = -exact[:, 3] == count[exact[:, 0]].clip(0, WINDOW)
        return np.concatenate([templates, exact[own_size & np.isin(exact[:, 0], short)]])

    items = saved(_windows(benchmark.select("item_id", "text").where("item_id is not null"), "item_id", of_items, True).distinct(), "windows")
    spot = F.shiftrightunsigned("template", 6) % BITMAP_WORDS
    bit = F.expr("shiftleft(1L, cast(template & 63 as int))")
    bitmap = np.zeros(BITMAP_WORDS, np.uint64)
    for row in items.groupBy(spot.alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        bitmap[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF
    # At most one size for each number of words from the least to a whole window.
    sizes = [-r[0] for r in items.where("slots < 0").select("slots").distinct().collect()]

    def of_docs(data, starts):
        return np.concatenate([template_windows(data, starts, units, bitmap), exact_windows(data, starts, sizes, bitmap)])

    found = _windows(docs.select("doc_id", "text"), "doc_id", of_docs, False).drop("window")
    of_item = items.groupBy("item_id").agg(F.countDistinct("window").alias("windows"))
    in_a_row = F.exists(F.transform("at", lambda w, i: F.get("at", i + quoted - 1) - w), lambda d: d == quoted - 1)
    return (
        found.join(items, ["template", "slots"])
        .groupBy("doc_id", "item_id")
        .agg(F.array_sort(F.collect_set("window")).alias("at"))
        .join(of_item, "item_id")
        .select("doc_id", "item_id", (F.size("at") / F.col("windows")).alias("matched"), F.coalesce(in_a_row, F.lit(False)).alias("quotes"))
        .where((F.col("matched") >= share) | F.col("quotes"))
        .drop("quotes")
    )


def document_contamination(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, as ``doc_id, item_id, matched``."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(*tables)
