"""Vectorised reading of text columns inside Spark's Arrow tasks.

Texts arrive as one UTF-8 buffer with offsets, so words, hashes and n-grams are
computed with numpy over the buffer rather than with one Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts are worked on in runs of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000

#: 1 for bytes of words: all but space and the control characters 9 to 13.
WORD_BYTE = np.ones(256, np.uint8)
WORD_BYTE[[32, 9, 10, 11, 12, 13]] = 0

#: Bytes with A-Z in lower case.
LOWER_BYTE = np.arange(256, dtype=np.uint8)
LOWER_BYTE[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """A run of texts: their bytes, and where each text starts and ends."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, starts, data = column.buffers()
        bounds = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, data: np.ndarray | None = None, word_byte: np.ndarray = WORD_BYTE):
        """Start, end and text number of every word: a longest run of word bytes."""
        inside = word_byte[self.data if data is None else data].astype(bool)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1


class Hasher:
    """Hashes any stretch of a byte buffer from running sums over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _STEP)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * powers[:n], out=self.sums[1:])
        back = np.full(n + 1, _STEP_BACK)
        back[0] = 1
        self.back = np.multiply.accumulate(back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def per_text(values: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` by text number."""
    return np.bincount(text_of, weights=values, minlength=n)


def runs(batch: pa.RecordBatch, text_at: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each piece holds about ``limit`` bytes of text, one row at least."""
    sizes = batch.column(text_at).cast(pa.large_string()).fill_null("")
    if not len(sizes):
        return
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def without(df: DataFrame, names) -> DataFrame:
    """``df`` less the columns that an operator is about to add under ``names``."""
    added = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added])


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def add_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField], start: Callable) -> DataFrame:
    """Append columns computed from whole texts.

    ``start()`` runs once per task and returns a function from a text column to
    the arrays of ``fields``. Input columns of the same names are replaced."""
    added = {f.name.lower() for f in fields}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in added]
    text_at = [c.lower() for c in df.columns].index(text_col.lower())
    schema = T.StructType([df.schema[i] for i in kept] + fields)
    names = schema.names

    def run(batches):
        work = start()
        for batch in batches:
            for part in runs(batch, text_at):
                columns = [part.column(i) for i in kept]
                yield pa.RecordBatch.from_arrays(columns + list(work(part.column(text_at))), names=names)

    return df.mapInArrow(run, schema)
