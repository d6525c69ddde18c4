"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block is described by learned
vectors for the tags, classes and ids on its path and for its hashed words.  A
bidirectional LSTM runs over the whole sequence, so a block is judged by everything before
and after it, and labels it as main text or not.  The labeller is trained on pages made up
by ``layouts``.
"""

from __future__ import annotations

import random
import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.llm.layouts import MAIN, REST, page
from revisit.llm.texts import per_text, pieces, words

PATHS, TERMS, PATH_SIZE, TERM_SIZE, HIDDEN = 1024, 512, 16, 6, 16
DEPTH = 12

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("script style template noscript title svg object iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html label legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr ul".split()
)
#: What an opening tag closes, up to the nearest container that may hold both.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table select menu tbody thead".split())


@lru_cache(maxsize=100_000)
def _step(tag: str, names: str) -> tuple[int, ...]:
    """Buckets of a tag and the words in its class and id."""
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return tuple(zlib.crc32(x.encode()) % PATHS for x in (f"<{tag}>", *parts[:8]))


class _Reader(HTMLParser):
    """Collects ``(path buckets, text)`` of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[int, ...]]] = []
        self.blocks: list[tuple[tuple[int, ...], str]] = []
        self.text: list[str] = []
        self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((tuple(x for _, step in self.stack[-DEPTH:] for x in step), text))

    def cut(self, at: int) -> None:
        self.hidden -= sum(tag in HIDDEN_TAGS for tag, _ in self.stack[at:])
        del self.stack[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            closes = CLOSED_BY.get(tag, ())
            for at in range(len(self.stack) - 1, max(-1, len(self.stack) - 40), -1):
                name = self.stack[at][0]
                if name == "p" or name in closes:
                    self.cut(at)
                    if name == "p" and closes:
                        continue
                    break
                if name in BLOCKS and (not closes or name in HOLDERS):
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.stack.append((tag, _step(tag, " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))))
            self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for at in range(len(self.stack) - 1, -1, -1):
            name = self.stack[at][0]
            if name == tag:
                return self.cut(at)
            if tag not in BLOCKS and name in BLOCKS:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read ``<![`` and whatever follows as a comment that the next ``>`` ends."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1


def text_blocks(html: str | None) -> list[tuple[tuple[int, ...], str]]:
    """The visible text blocks of a page in order, white space made single, with their path."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def _inputs(blocks: list[tuple[tuple[int, ...], str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Path and word buckets of all blocks with their offsets, and the log of each length in words."""
    path = np.array([x for p, _ in blocks for x in p], np.int64)
    path_at = np.concatenate([[0], np.cumsum([len(p) for p, _ in blocks])]).astype(np.int64)
    term, term_n = [], []
    for data, starts in pieces(pa.array([t for _, t in blocks], pa.large_string())):
        found = words(data, starts)
        term.append((found.hash % np.uint64(TERMS)).astype(np.int64))
        term_n.append(np.diff(found.starts))
    term_n = np.concatenate(term_n) if term_n else np.zeros(0, np.int64)
    term_at = np.concatenate([[0], np.cumsum(term_n)])
    return path, path_at, np.concatenate(term) if term else np.zeros(0, np.int64), term_at, np.log1p(term_n) / 3


class Labeller:
    """Embeddings, two LSTMs and a logistic output, in numpy."""

    def __init__(self, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + TERM_SIZE + 1
        normal = lambda scale, *shape: (rng.normal(0, scale, shape)).astype(np.float32)
        self.p = {"path": normal(0.3, PATHS, PATH_SIZE), "term": normal(0.1, TERMS, TERM_SIZE), "out": normal(0.3, 2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.p[way] = normal(0.2, size + HIDDEN + 1, 4 * HIDDEN)
            self.p[way][-1, HIDDEN : 2 * HIDDEN] = 1

    def vectors(self, inputs) -> np.ndarray:
        path, path_at, term, term_at, length = inputs
        by_path = per_text(self.p["path"][path], path_at)
        by_term = per_text(self.p["term"][term], term_at) / np.maximum(np.diff(term_at), 1)[:, None]
        return np.concatenate([by_path, by_term, length[:, None]], 1).astype(np.float32)

    def run(self, x: np.ndarray, live: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction over ``x(step, page, value)``; where ``live`` is 0 the state stays zero."""
        weight, n = self.p[way], x.shape[1]
        h, c, states, trace = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32), np.zeros((len(x), n, HIDDEN), np.float32), []
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            joined = np.concatenate([x[t], h, np.ones((n, 1), np.float32)], 1)
            gates = joined @ weight
            s = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * HIDDEN], -30, 30)))
            i, f, o, g = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :], np.tanh(gates[:, 3 * HIDDEN :])
            before, mask = c, live[t][:, None]
            c = (f * c + i * g) * mask
            h = o * np.tanh(c) * mask
            states[t] = h
            trace.append((t, joined, i, f, o, g, before, c))
        return states, trace

    def unrun(self, trace: list, d_states: np.ndarray, live: np.ndarray, way: str, d_x: np.ndarray) -> np.ndarray:
        """The gradient of one direction's weights; adds that of its inputs to ``d_x``."""
        weight, size = self.p[way], d_x.shape[2]
        d_weight, d_h, d_c = np.zeros_like(weight), 0.0, 0.0
        for t, joined, i, f, o, g, before, c in reversed(trace):
            mask, squashed = live[t][:, None], np.tanh(c)
            d_h = (d_states[t] + d_h) * mask
            d_c = (d_c + d_h * o * (1 - squashed**2)) * mask
            d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 1)
            d_weight += joined.T @ d_gates
            d_joined = d_gates @ weight.T
            d_x[t] += d_joined[:, :size]
            d_h, d_c = d_joined[:, size:-1], d_c * f
        return d_weight

    def _padded(self, vectors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        where = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(vectors)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x = np.zeros((sizes.max(), len(sizes), vectors.shape[1]), np.float32)
        live = np.zeros(x.shape[:2], np.float32)
        x[step, where], live[step, where] = vectors, 1
        return x, live, step, where

    def chances(self, pages: list[list], batch: int = 128) -> list[np.ndarray]:
        """For each page, the chance of each block to be main text.  Pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
        while order:
            some = order[: max(1, min(batch, 200_000 // len(pages[order[min(batch, len(order)) - 1]])))]
            order = order[len(some) :]
            sizes = np.array([len(pages[i]) for i in some])
            x, live, step, where = self._padded(self.vectors(_inputs([b for i in some for b in pages[i]])), sizes)
            h = np.concatenate([self.run(x, live, way)[0] for way in ("ahead", "back")], 2)[step, where]
            chance = 1 / (1 + np.exp(-np.clip(h @ self.p["out"] + self.p["bias"][0], -30, 30)))
            for i, part in zip(some, np.split(chance, np.cumsum(sizes)[:-1])):
                out[i] = part
        return out

    def fit(self, pages: list[list], labels: list[np.ndarray], epochs: int = 5, batch: int = 32, rate: float = 0.01, seed: int = 1) -> Labeller:
        rng = np.random.default_rng(seed)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        n = 0
        for epoch in range(epochs):
            for some in np.array_split(rng.permutation(len(pages)), max(1, len(pages) // batch)):
                inputs = _inputs([b for i in some for b in pages[i]])
                x, live, step, where = self._padded(self.vectors(inputs), np.array([len(pages[i]) for i in some]))
                (ahead, trace_a), (back, trace_b) = self.run(x, live, "ahead"), self.run(x, live, "back")
                h = np.concatenate([ahead, back], 2)[step, where]
                error = (1 / (1 + np.exp(-np.clip(h @ self.p["out"] + self.p["bias"][0], -30, 30))) - np.concatenate([labels[i] for i in some])) / len(h)
                d_states, d_x = np.zeros((*x.shape[:2], 2 * HIDDEN), np.float32), np.zeros_like(x)
                d_states[step, where] = error[:, None] * self.p["out"]
                grads = {"out": h.T @ error, "bias": error.sum(keepdims=True), "path": np.zeros_like(self.p["path"]), "term": np.zeros_like(self.p["term"])}
                grads["ahead"] = self.unrun(trace_a, d_states[:, :, :HIDDEN], live, "ahead", d_x)
                grads["back"] = self.unrun(trace_b, d_states[:, :, HIDDEN:], live, "back", d_x)
                d_vector, (path, path_at, term, term_at, _) = d_x[step, where], inputs
                np.add.at(grads["path"], path, np.repeat(d_vector[:, :PATH_SIZE], np.diff(path_at), 0))
                each = d_vector[:, PATH_SIZE:-1] / np.maximum(np.diff(term_at), 1)[:, None]
                np.add.at(grads["term"], term, np.repeat(each, np.diff(term_at), 0))
                n += 1
                for k, g in grads.items():
                    m = moments[k]
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g * g
                    self.p[k] -= (rate * (1 - epoch / epochs) * (m[0] / (1 - 0.9**n)) / (np.sqrt(m[1] / (1 - 0.999**n)) + 1e-7)).astype(np.float32)
        return self


def labelled_pages(n: int, seed: int) -> tuple[list[list], list[np.ndarray]]:
    """Blocks and labels of ``n`` made-up pages."""
    rng = random.Random(seed)
    pages = [text_blocks(page(rng)) for _ in range(n)]
    labels = [np.array([MAIN in text for _, text in blocks], np.float32) for blocks in pages]
    return [[(path, text.replace(MAIN, "").replace(REST, "")) for path, text in blocks] for blocks in pages], labels


def trained_labeller(pages: int = 1400) -> Labeller:
    """A labeller trained on ``pages`` made-up pages; the same each time."""
    return Labeller().fit(*labelled_pages(pages, 23))


def extract_main_text(pages: DataFrame, labeller: Labeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``: the main blocks in page order, joined by a space.

    Empty where a page is null, empty or has no main block.  Malformed markup is read as
    browsers do: tags without an end or a start are closed or left out, and unknown
    declarations are comments.  Rows that repeat an id are pages of their own.  An existing
    ``text_col`` is replaced.
    """
    keep = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [text_blocks(h.as_py()) for h in part.column(html_col)]
                texts = [" ".join(t for (_, t), c in zip(b, chance) if c >= 0.5) for b, chance in zip(blocks, labeller.chances(blocks))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, text_col])

    schema = T.StructType([pages.schema[c] for c in keep] + [T.StructField(text_col, T.StringType())])
    return pages.select(*keep, html_col).mapInArrow(run, schema)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page, as ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, trained_labeller()).withColumn("n_chars", F.length("text").cast("long"))
