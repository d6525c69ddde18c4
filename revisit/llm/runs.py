"""Periodic runs of words: stretches that repeat themselves at least twice in a row.

Looping text, such as a sentence that a broken scraper or generator says over and over, is
a run: words a fixed period apart are identical.  All maximal runs of a text are found with
a suffix automaton whose link tree is kept as a link-cut tree.  Appending a word accesses
the node of the prefix that ends there.  The access recolours the path to the root, and
each path segment it meets holds the suffixes that last ended at one earlier word.  If that
word is a distance back that the segment's lengths cover, then the last two stretches of
that length are equal: a square, whose common suffix tells where its run begins.  Each
run is thus seen once for every word that prolongs it, with its smallest period.

Most words are in no run, and that shows without an automaton: every word of a long enough
run lies in a short word sequence that the same passage holds twice.  Passages without such
sequences are left out first, for many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.texts import Words, add_columns, lists, mixed, words

MIN_LENGTH = 12

_JOIN = np.uint64(0x8EBC6AF09C88C6E3)


def suffix_links(items: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``items``: the link and longest length of each state, and the state of each prefix.

    State 1 is the root; 0 stands for none.
    """
    ahead, link, length, ends = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for n, item in enumerate(items, 1):
        state = len(ahead)
        ahead.append({})
        link.append(1)
        length.append(n)
        at = last
        while at and item not in ahead[at]:
            ahead[at][item] = state
            at = link[at]
        if at:
            to = ahead[at][item]
            if length[to] != length[at] + 1:
                copy = len(ahead)
                ahead.append(ahead[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at and ahead[at].get(item) == to:
                    ahead[at][item] = copy
                    at = link[at]
                to = copy
            link[state] = to
        ends.append(state)
        last = state
    return link, length, ends


class PathColours:
    """A tree whose paths to the root are recoloured by accesses, as a link-cut tree.

    Each preferred path is a splay tree ordered by depth and has one colour, kept at the top
    of the splay tree.
    """

    def __init__(self, parent: list[int]) -> None:
        self.up = list(parent)
        self.higher, self.deeper = [0] * len(parent), [0] * len(parent)
        self.colour = [-1] * len(parent)

    def _splay(self, x: int) -> None:
        up, higher, deeper = self.up, self.higher, self.deeper
        while True:
            p = up[x]
            if not p or (higher[p] != x and deeper[p] != x):
                return
            g = up[p]
            inner = g and (higher[g] == p or deeper[g] == p)
            if inner and (higher[g] == p) == (higher[p] == x):
                self._rotate(p)
                self._rotate(x)
            elif inner:
                self._rotate(x)
                self._rotate(x)
            else:
                self._rotate(x)
                self.colour[x] = self.colour[p]
                return
            if not up[x] or (higher[up[x]] != x and deeper[up[x]] != x):
                self.colour[x] = self.colour[g]
                return

    def _rotate(self, x: int) -> None:
        up, higher, deeper = self.up, self.higher, self.deeper
        p = up[x]
        g = up[p]
        if higher[g] == p:
            higher[g] = x
        elif deeper[g] == p:
            deeper[g] = x
        if higher[p] == x:
            middle = higher[p] = deeper[x]
            deeper[x] = p
        else:
            middle = deeper[p] = higher[x]
            higher[x] = p
        if middle:
            up[middle] = p
        up[p], up[x] = x, g

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root a colour; returns its old segments as ``(deepest node, colour)``."""
        segments, below, x = [], 0, node
        while x:
            self._splay(x)
            old = self.colour[x]
            segments.append((x, old))
            if self.deeper[x]:
                self.colour[self.deeper[x]] = old
            self.deeper[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        return segments


def runs_of(items: list, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All maximal runs ``(start, length, period)`` of ``items`` by start and period.

    A run has the period as its smallest one, at least two periods and ``min_length`` items.
    """
    link, length, ends = suffix_links(items)
    paths, found = PathColours(link), {}
    for i, node in enumerate(ends):
        segments = paths.access(node, i)
        for k, (deepest, before) in enumerate(segments):
            # Suffixes longer than the next segment's, up to this length, last ended at item ``before``.
            shared = length[deepest]
            if before >= 0 and i - before <= shared and (k + 1 == len(segments) or i - before > length[segments[k + 1][0]]):
                found[before - shared + 1, i - before] = i
    return [(start, end - start + 1, period) for (start, period), end in sorted(found.items()) if end - start + 1 >= min_length]


def repetitive_passages(found: Words, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The first and last word (exclusive) of passages that together hold every run of ``min_length`` words.

    Every word of a run lies in a sequence of half the minimum length that occurs twice in
    the run.  Words without one are cut out, and what is left is searched again until no more go.
    """
    size = max(1, min_length // 2)
    n = len(found.hash)
    if n < min_length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = found.hash[: n - size + 1].copy()
    for k in range(1, size):
        grams = grams * _JOIN + found.hash[k : n - size + 1 + k]
    at, passage = np.arange(len(grams)), found.texts()
    at = at[passage[at] == passage[at + size - 1]]
    while True:
        key = mixed(grams[at] + mixed(passage[at].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        stay = at[twice]
        step = np.zeros(n + 1, np.int64)
        np.add.at(step, stay, 1)
        np.add.at(step, stay + size, -1)
        covered = np.cumsum(step[:-1]) > 0
        starts = covered.copy()
        starts[1:] &= ~covered[:-1] | (passage[1:] != passage[:-1])
        first = np.flatnonzero(starts)
        if twice.all():
            ends = np.flatnonzero(covered & np.append(~covered[1:] | starts[1:], True)) + 1
            long = ends - first >= min_length
            return first[long], ends[long]
        at, passage = stay, np.where(covered, np.cumsum(starts), 0)


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """``docs`` with the runs of each whole text and the text without their repeats.

    Words are what ASCII white space separates, compared exactly and numbered from 0.
    ``run_start``, ``run_length`` and ``run_period`` are arrays with an item for each maximal
    run of at least ``min_length`` words and two periods, by start and period.  ``collapsed``
    has the words that no run holds after its first period, joined by single spaces.  A null
    text has no words.  Existing columns of these names are replaced.  Memory grows with the
    longest repetitive passage of one text, by about a kilobyte a word.
    """

    def compute(data, starts):
        found = words(data, starts, exact=True)
        runs, owner = [], []
        dropped = np.zeros(len(found.hash) + 1, np.int64)
        for first, end in zip(*repetitive_passages(found, min_length)):
            text = int(np.searchsorted(found.starts, first, "right")) - 1
            tokens = data[found.begin[first] : found.end[end - 1]].tobytes().split()
            for start, length, period in runs_of(tokens, min_length):
                runs.append((first - found.starts[text] + start, length, period))
                owner.append(text)
                dropped[first + start + period] += 1
                dropped[first + start + length] -= 1
        dropped = np.cumsum(dropped[:-1]) > 0
        collapsed = []
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            tokens, gone = data[a:b].tobytes().split(), dropped[found.starts[i] : found.starts[i + 1]]
            collapsed.append(b" ".join([t for t, g in zip(tokens, gone) if not g] if gone.any() else tokens))
        at = np.concatenate([[0], np.cumsum(np.bincount(np.array(owner, np.int64), minlength=len(starts) - 1))])
        table = np.array(runs, np.int64).reshape(-1, 3)
        return [*(lists(table[:, k], at, pa.int64()) for k in range(3)), pa.array(collapsed, pa.binary()).cast(pa.string())]

    fields = [T.StructField(f"run_{c}", T.ArrayType(T.LongType())) for c in ("start", "length", "period")]
    return add_columns(docs, [*fields, T.StructField("collapsed", T.StringType())], compute, text_col, keep_text=False)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of ``docs(doc_id, text)`` in short: their number, the longest one and digests of all.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``.  Of equally long runs the first counts, then that of the smallest period.
    """
    runs = F.arrays_zip("run_start", "run_length", "run_period")
    found = find_runs(docs.select("doc_id", "text")).select("doc_id", "collapsed", runs.alias("runs"))
    order = F.transform("runs", lambda r: F.struct(r["run_length"].alias("length"), (-r["run_start"]).alias("start"), (-r["run_period"]).alias("period")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["run_start"], r["run_length"], r["run_period"]), F.lit("\n"))), "")
    longest = found.withColumn("longest", F.array_max(order))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
