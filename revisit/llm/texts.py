"""Whole texts as byte arrays: the columns and word hashes the text operators share.

Spark hands a partition to Python as Arrow batches, whose text column is one buffer of
UTF-8 bytes.  The functions here cut that buffer at document boundaries into pieces of
about a megabyte and work on each with numpy, so memory stays bounded by the longest
single document and no text is cut.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisit.sources.session import scratch_root

PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage like a checkpoint, in columns: a lost executor costs a reread.
    """
    path = scratch_root(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus, F.lit(-1))


def pieces(text: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, starts)`` of consecutive whole texts; text ``i`` is ``bytes[starts[i]:starts[i + 1]]``.

    A piece ends before it passes ``limit`` bytes, or holds one longer text.  Null texts
    are empty.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if text.null_count:
        text = text.fill_null("")
    wide = pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type)
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield raw[bounds[at] : bounds[stop]], bounds[at : stop + 1] - bounds[at]
        at = stop


def add_columns(
    docs: DataFrame, fields: list[T.StructField], compute: Callable[[np.ndarray, np.ndarray], list], text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with columns computed from every whole text.

    ``compute`` takes a piece's ``(bytes, starts)`` and returns one array per field.  An
    existing column with the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    keep = [c for c in docs.columns if c not in new and (keep_text or c != text_col)]
    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    kinds = [_arrow(f.dataType) for f in fields]

    def run(batches):
        for batch in batches:
            parts = [compute(*p) for p in pieces(batch.column(batch.schema.get_field_index(text_col)))]
            made = [
                pa.concat_arrays([x if isinstance(x, pa.Array) else pa.array(x, kind) for x in column])
                for column, kind in zip(zip(*parts), kinds)
            ] if parts else [pa.array([], kind) for kind in kinds]
            old = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(old + made, names=[*keep, *(f.name for f in fields)])

    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}[kind.simpleString()]


def lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per text of its consecutive ``values``."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))


def per_text(values: np.ndarray, starts: np.ndarray, reduce: np.ufunc = np.add) -> np.ndarray:
    """``reduce`` over each text's values; zero where a text has none.  ``starts`` has the end as its last item."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, starts[:-1][full], axis=0)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """The first ``n`` powers of an odd ``base`` modulo 2**64."""
    return _powers(max(16, int(n).bit_length()), base)[:n]


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with Latin capitals (ASCII and Latin-1) made small."""
    small = _SMALL[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    capital = lead[(data[lead + 1] >= 0x80) & (data[lead + 1] <= 0x9E) & (data[lead + 1] != 0x97)]
    small[capital + 1] += 0x20
    return small


_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
#: Letters and digits of ASCII and every byte of a longer character.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NO_SPACE = ~np.isin(np.arange(256), [*range(9, 14), 32])
#: Added to the hash of a beginning of so many bytes, so that it differs from a whole word's.
_LENGTH = np.arange(1, 65, dtype=np.uint64) * _ODD


class Words(NamedTuple):
    """The words of a piece in order, with small letters: a hash, the byte range, and each text's first word."""

    hash: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray
    sums: np.ndarray

    def prefix(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words longer than ``n`` bytes, and a hash of each one's first ``n`` bytes."""
        which = np.flatnonzero(self.end - self.begin > n)
        begin = self.begin[which]
        return which, mixed((self.sums[begin + n] - self.sums[begin]) * _inverse(begin) + _LENGTH[n])

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def _inverse(at: np.ndarray) -> np.ndarray:
    n = int(at.max()) + 1 if len(at) else 1
    return powers(n, pow(0xD6E8FEB86659FD93, -1, 1 << 64))[at]


def words(data: np.ndarray, starts: np.ndarray, exact: bool = False) -> Words:
    """Runs of letters and digits.  A word never reaches over the end of its text.

    With ``exact``, words are whatever white space (ASCII) separates, and keep their capitals.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (_NO_SPACE if exact else _IN_WORD)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((data if exact else folded(data)).astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * _inverse(begin))
    return Words(hashes, begin, end, np.searchsorted(begin, starts), sums)
