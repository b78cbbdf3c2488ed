"""Prediction by partial matching with frozen statistics.

A tree of byte contexts is counted over a corpus with Spark, turned into a table
of exact code lengths (escape to shorter contexts, with the symbols already ruled
out excluded) and applied to whole texts. Each text is coded byte by byte and
closed by an end symbol.

A context becomes a node if at least ``min_share`` of all coded bytes follow it.
So there are at most 1 / min_share nodes per context length, however large the
corpus, and the same rule holds at every size. Counts cover the whole corpus.
``rare_contexts`` adds what the rarer contexts tell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import Texts, runs

#: Ends every text; no UTF-8 text holds this byte.
END = 255
#: Texts are coded in so many lanes at a time.
LANES = 4096
#: A task passes its n-gram counts on when it holds so many.
HELD_GRAMS = 3_000_000


def stream(texts: Texts, order: int, data: np.ndarray | None = None, keep: np.ndarray | None = None):
    """The bytes to code, each text preceded by ``order`` end bytes; for each
    text the bounds of its coded part, its own end byte included."""
    data = texts.data if data is None else data
    n = len(texts)
    if keep is not None:
        counted = np.concatenate([[0], np.cumsum(keep)])
        bounds, data = counted[texts.bounds], data[keep]
    else:
        bounds = texts.bounds
    sizes = np.diff(bounds)
    shift = order * np.arange(1, n + 1)
    out = np.full(len(data) + order * (n + 1), END, np.uint8)
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return out, bounds[:-1] + shift, bounds[1:] + shift + 1


def merged(grams: list[np.ndarray], counts: list[np.ndarray]):
    """Distinct n-grams of several lists with their summed counts."""
    g, c = np.concatenate(grams), np.concatenate(counts)
    at = np.argsort(g, kind="stable")
    g = g[at]
    new = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]])) if len(g) else np.zeros(0, int)
    return g[new], np.add.reduceat(c[at], new) if len(new) else c


def codes_of(bytes_: np.ndarray, order: int) -> np.ndarray:
    """Each byte from the one at ``order`` on, together with the ``order`` bytes before it."""
    codes = np.zeros(len(bytes_) - order, np.int64)
    for j in range(order + 1):
        codes = (codes << 8) | bytes_[j:len(bytes_) - order + j]
    return codes


def grams_of(bytes_: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int):
    """Counts of each coded byte together with the ``order`` bytes before it."""
    codes = codes_of(bytes_, order)
    coded = np.zeros(len(bytes_) + 1, np.int8)
    np.add.at(coded, starts, 1)
    np.add.at(coded, ends, -1)
    codes = np.sort(codes[np.cumsum(coded[:-1])[order:] > 0])
    new = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    return codes[new], np.diff(np.append(new, len(codes)))


class GramCounter:
    """Sums n-gram counts within a task; memory stays near ``HELD_GRAMS`` entries."""

    def __init__(self):
        self.grams, self.counts, self.held = [], [], 0

    def add(self, grams: np.ndarray, counts: np.ndarray):
        self.grams.append(grams)
        self.counts.append(counts)
        self.held += len(grams)
        if self.held > HELD_GRAMS:
            g, c = merged(self.grams, self.counts)
            if len(g) > HELD_GRAMS // 2:
                self.grams, self.counts, self.held = [], [], 0
                return g, c
            self.grams, self.counts, self.held = [g], [c], len(g)
        return None

    def rest(self):
        return merged(self.grams, self.counts) if self.grams else None


def as_written(texts: Texts):
    """Code the bytes as they are."""
    return texts.data, None


def count_grams(df: DataFrame, text_col: str, group_col: str, order: int, prepare=as_written) -> DataFrame:
    """(group, gram, n): how often each byte follows each context of ``order``
    bytes, per value of ``group_col``, over all texts of ``df``. ``prepare`` gives
    the bytes of texts and which of them to code."""
    rows = df.select(F.col(group_col).cast("string").alias("group"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        counters: dict[str, GramCounter] = {}
        out = lambda group, found: pa.RecordBatch.from_arrays(
            [pa.array([group] * len(found[0]), pa.string()), pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64())],
            names=["group", "gram", "n"])
        for batch in batches:
            for part in runs(batch, 1):
                groups = part.column(0)
                for group in groups.unique().to_pylist():
                    texts = Texts(part.column(1).filter(pa.compute.equal(groups, group)))
                    found = counters.setdefault(group, GramCounter()).add(*grams_of(*stream(texts, order, *prepare(texts)), order))
                    if found:
                        yield out(group, found)
        for group, counter in counters.items():
            if (found := counter.rest()) is not None:
                yield out(group, found)

    found = rows.where("group is not null").mapInArrow(run, "group string, gram long, n long")
    return found.groupBy("group", "gram").agg(F.sum("n").alias("n"))


def frequent_contexts(grams: DataFrame, order: int, min_share: float):
    """Byte counts after every context that at least ``min_share`` of a group's
    coded bytes follow, for contexts of 0 to ``order`` bytes.

    ``grams`` is read twice, so it should be a stored table. Returns columns (group, length, context, byte, n) as a pandas frame; its size
    is bounded by groups x (order + 1) x 256 / min_share, and far less in practice."""
    levels = F.explode(F.array(*[
        F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND(F.lit((1 << (8 * (k + 1))) - 1)).alias("tail"))
        for k in range(order + 1)]))
    sums = (
        grams.select("group", "n", levels.alias("at"))
        .groupBy("group", "at.length", F.shiftright("at.tail", 8).alias("context"),
                 F.col("at.tail").bitwiseAND(F.lit(255)).alias("byte"))
        .agg(F.sum("n").alias("n"))
    )
    # One row per context: a map of 256 bytes at most.
    contexts = sums.groupBy("group", "length", "context").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("byte", "n")).alias("after"))
    whole = F.broadcast(grams.groupBy("group").agg(F.sum("n").alias("whole")))  # one row per group
    return (
        contexts.join(whole, "group")
        .where(F.col("total") >= F.col("whole") * min_share)
        .select("group", "length", "context", F.inline("after"))
        .toArrow().to_pandas()
    )


class ContextTree:
    """Code lengths in bits of every byte after every context, for each group."""

    def __init__(self, counts, groups: list[str], order: int):
        self.groups, self.order = groups, order
        seen = np.unique(np.append(counts["byte"].to_numpy(np.int64), END))
        #: Bytes as dense symbols; the last stands for any byte never counted.
        self.symbol = np.full(256, len(seen), np.int32)
        self.symbol[seen] = np.arange(len(seen))
        self.width = width = len(seen) + 1
        length, context = counts["length"].to_numpy(), counts["context"].to_numpy(np.int64)
        self.codes = [np.unique(context[length == k]) for k in range(order + 1)]
        if not len(self.codes[0]):
            self.codes[0] = np.zeros(1, np.int64)
        first = np.concatenate([[0], np.cumsum([len(c) for c in self.codes])])
        nodes = int(first[-1])
        table = np.zeros((len(groups), nodes, width), np.float32)
        at = np.zeros(len(counts), np.int64)
        for k, codes in enumerate(self.codes):
            at[length == k] = first[k] + np.searchsorted(codes, context[length == k])
        group_at = counts["group"].map({g: i for i, g in enumerate(groups)}).to_numpy(np.int64)
        table[group_at, at, self.symbol[counts["byte"].to_numpy(np.int64)]] = counts["n"].to_numpy(np.float32)
        shorter = np.zeros(nodes, np.int64)
        for k in range(1, order + 1):
            shorter[first[k]:first[k + 1]] = first[k - 1] + np.searchsorted(self.codes[k - 1], self.codes[k] & ((1 << (8 * (k - 1))) - 1))
        self.cost = [self._lengths(t, shorter).ravel() for t in table]
        self.step, self.start = self._steps(first, shorter)

    def _lengths(self, table: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Escape estimation: after a context seen n times with d distinct symbols,
        a symbol seen c times has probability (2c - 1) / 2n and an escape d / 2n.
        The next shorter context leaves out all symbols ruled out before."""
        width = self.width
        out = np.empty(table.shape, np.float32)
        spread = np.ones(width)
        spread[-1] = 257 - width  # byte values that the last symbol stands for
        for low in range(0, len(table), 8192):
            at = np.arange(low, min(low + 8192, len(table)))
            chance = np.zeros((len(at), width))
            left = np.ones(len(at))
            ruled_out = np.zeros(chance.shape, bool)
            for _ in range(self.order + 1):
                c = np.where(ruled_out, 0, table[at])
                here = c > 0
                n, d = c.sum(1), here.sum(1)
                full = (ruled_out | here)[:, :-1].all(1) & (spread[-1] == 0)  # nothing to escape to
                share = np.where(full[:, None], c, c - 0.5 * here) / np.maximum(n, 1)[:, None]
                chance += left[:, None] * share
                left *= np.where(n > 0, np.where(full, 0, d / np.maximum(2 * n, 1)), 1)
                ruled_out |= here
                at = shorter[at]
            free = np.where(ruled_out, 0, spread)
            chance += np.where(ruled_out, 0, (left / np.maximum(free.sum(1), 1))[:, None])
            out[low:low + len(at)] = -np.log2(np.maximum(chance, 1e-30))
        return out

    def _steps(self, first: np.ndarray, shorter: np.ndarray):
        """The node after each node and symbol, times the row width; and the node
        that a text starts from. A node reads a symbol into its own longer context
        if that is known, else it does as its next shorter context."""
        step = np.zeros((int(first[-1]), self.width), np.int32)
        for k in range(self.order + 1):
            if k:
                step[first[k]:first[k + 1]] = step[shorter[first[k]:first[k + 1]]]
            if k < self.order:
                longer = self.codes[k + 1]
                before = first[k] + np.searchsorted(self.codes[k], longer >> 8)
                step[before, self.symbol[longer & 255]] = (first[k + 1] + np.arange(len(longer))) * self.width
        start = 0
        for _ in range(self.order):
            start = int(step[start // self.width, self.symbol[END]])
        return step.ravel(), start

    def bits(self, texts: Texts, data: np.ndarray | None = None, keep: np.ndarray | None = None) -> np.ndarray:
        """Code length of each text in bits, one column per group.

        The bytes are dealt to lanes that advance together. The node depends on
        the last ``order`` bytes alone, so a lane reads that many bytes ahead of
        its own part and then gives the same lengths as one pass over the text."""
        stream_, starts, ends = stream(texts, self.order, data, keep)
        symbols = self.symbol[stream_]
        lanes = min(LANES, max(1, len(symbols) // 64))
        each = -(-len(symbols) // lanes)
        padded = np.zeros(self.order + each * lanes, np.int32)
        padded[:self.order] = self.symbol[END]
        padded[self.order:self.order + len(symbols)] = symbols
        ahead = np.stack([padded[j:j + each * lanes:each] for j in range(self.order)]) if self.order else []
        rows = np.ascontiguousarray(padded[self.order:].reshape(lanes, each).T)
        node = np.zeros(lanes, np.int32)
        node[0] = self.start
        for row in ahead:
            node = self.step[node + row]
        for row in rows:
            np.add(row, node, out=row)
            np.take(self.step, row, out=node, mode="clip")
        used = rows.T.reshape(-1)[:len(symbols)]
        totals = np.zeros((len(texts), len(self.groups)))
        for g in range(len(self.groups)):
            sums = np.concatenate([[0.0], np.cumsum(self.cost[g][used], dtype=np.float64)])
            totals[:, g] = sums[ends] - sums[starts]
        return totals
