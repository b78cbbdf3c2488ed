"""Code lengths after contexts too rare to hold in every task.

A context tree holds the frequent contexts of a corpus. All others stay in a Spark
table, so the model grows with the corpus. Texts are scored in blocks: each block
asks once for every n-gram whose full context is not in the tree, the answers are
worked out beside the counts, and they meet the block's texts again.

N-grams meet by the shortest suffix of their context that the tree lacks. Such a
group has all longer contexts with that suffix, and less than the tree's least share
of all counted bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerlake.llm.context_trees import ContextTree, codes_of, grams_of, merged, stream
from ledgerlake.llm.texts import Texts, runs

#: Text bytes that ask for their n-grams together.
BLOCK_BYTES = 32_000_000
#: N-grams that a task works out at a time, or one group if that is larger.
CHUNK_ROWS = 500_000

_ODD = np.int64(0x1E3779B97F4A7C15)


def tail(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` context bytes of n-grams and the byte after them."""
    return grams & ((1 << (8 * (length + 1))) - 1)


class Counts:
    """Counts of bytes after contexts of any length, by (length, context, byte) in one number."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        self.keys, self.n = keys, n
        self.sums = np.append(0, np.cumsum(n))

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.n[at], 0)

    def bounds(self, keys: np.ndarray):
        """Where the bytes after the keys' contexts start and end."""
        low = keys & ~np.int64(255)
        return np.searchsorted(self.keys, low), np.searchsorted(self.keys, low + 256)


class RareContexts:
    """What tasks need to find and complete n-grams that a context tree of one group lacks."""

    def __init__(self, tree: ContextTree, counts):
        self.tree, self.order = tree, tree.order
        keys = (counts["length"].to_numpy(np.int64) << 48) | (counts["context"].to_numpy(np.int64) << 8) | counts["byte"].to_numpy(np.int64)
        at = np.argsort(keys)
        self.frequent = Counts(keys[at], counts["n"].to_numpy(np.int64)[at])
        self.first = np.cumsum([0] + [len(c) for c in tree.codes])

    def missing(self, grams: np.ndarray) -> np.ndarray:
        """Length of the shortest suffix of each context that the tree lacks, 0 if it has all."""
        length = np.zeros(len(grams), np.int64)
        for k in range(self.order, 0, -1):
            codes, context = self.tree.codes[k], tail(grams, k) >> 8
            known = codes[np.minimum(np.searchsorted(codes, context), len(codes) - 1)] == context if len(codes) else False
            length = np.where(known, length, k)
        return length

    def extra_bits(self, asked: np.ndarray, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Code lengths of the n-grams ``asked`` less those that the tree gives.
        ``grams`` and ``n`` are all counts of their groups.

        The estimates are those of the tree. All bytes seen after a context were
        also seen after its suffixes, so a shorter context leaves out just the
        bytes of the next longer one."""
        lengths, levels = self.missing(grams), range(1, self.order + 1)
        own = Counts(*merged([(k << 48) | tail(grams[lengths <= k], k) for k in levels], [n[lengths <= k] for k in levels]))
        shorter = np.zeros(len(own.keys), np.int64)
        for k in levels:
            at = own.keys >> 48 == k
            shorter[at] = ((k - 1) << 48) | tail(own.keys[at], k - 1)
        left_out = np.append(0, np.cumsum(own.of(shorter) + self.frequent.of(shorter)))
        extra, missing = np.zeros(len(asked)), self.missing(asked)
        for k in levels:
            of_length = np.flatnonzero(missing == k)
            g = asked[of_length]
            left, chance = np.ones(len(g)), np.zeros(len(g))
            bytes_out, n_out = np.zeros(len(g), np.int64), np.zeros(len(g), np.int64)
            for j in range(self.order, k - 2, -1):
                table, keys = own if j >= k else self.frequent, (j << 48) | tail(g, j)
                low, high = table.bounds(keys)
                whole, c = table.sums[high] - table.sums[low], table.of(keys)
                total, distinct = whole - n_out, high - low - bytes_out
                chance = np.where((chance == 0) & (c > 0), left * (c - 0.5) / np.maximum(total, 1), chance)
                left = np.where(total > 0, left * distinct / np.maximum(2 * total, 1), left)
                if j >= k:
                    bytes_out, n_out = high - low, left_out[high] - left_out[low]
            node = self.first[k - 1] + np.searchsorted(self.tree.codes[k - 1], tail(g, k - 1) >> 8)
            bits = self.tree.cost[0][node * self.tree.width + self.tree.symbol[g & 255]].astype(float)
            # What the tree gives after its own escape from the same context.
            escaped = np.exp2(-bits) * 2 * whole / np.maximum(high - low, 1)
            chance = np.where(chance > 0, chance, left * escaped)
            extra[of_length] = np.where(bytes_out > 0, -np.log2(np.where(bytes_out > 0, chance, 1)) - bits, 0)
        return extra


def _table(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def extra_bits(texts: DataFrame, grams: DataFrame, model: Broadcast[RareContexts], prepare) -> DataFrame:
    """(row, bits): what the contexts outside the tree add to the code length of texts.

    ``texts`` has (block, row, text), with blocks of about ``BLOCK_BYTES``; ``grams``
    has the counts (gram, n) that the tree was made from. ``prepare`` is as in
    ``count_grams``. Rows without such contexts may be left out."""
    names = ["length", "suffix", "block", "gram", "n"]
    schema = "length long, suffix long, block long, gram long, n long"

    def grouped(block, grams, n):
        length = model.value.missing(grams)
        at = length > 0
        length, grams = length[at], grams[at]
        suffix = (grams >> 8) & ((np.int64(1) << (8 * length)) - 1)
        return _table(names, length, suffix, np.full(len(grams), block, np.int64), grams, n[at])

    def counted(batches):
        for batch in batches:
            yield grouped(-1, batch.column(0).to_numpy(), batch.column(1).to_numpy())

    def asked(batches):
        block, held = None, []
        order = model.value.order
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                if block is not None and blocks[low] != block:
                    found = np.unique(np.concatenate(held))
                    yield grouped(block, found, np.zeros(len(found), np.int64))
                    held = []
                block = blocks[low]
                for part in runs(batch.slice(low, high - low), 1):
                    column = Texts(part.column(1))
                    found = grams_of(*stream(column, order, *prepare(column)), order)[0]
                    held.append(found[model.value.missing(found) > 0])
                if len(held) > 16:
                    held = [np.unique(np.concatenate(held))]
        if held:
            found = np.unique(np.concatenate(held))
            yield grouped(block, found, np.zeros(len(found), np.int64))

    def answered(batches):
        def answer(block, gram, n):
            known = block < 0
            wanted, at = np.unique(gram[~known], return_inverse=True)
            bits = model.value.extra_bits(wanted, gram[known], n[known])[at]
            return _table(["block", "gram", "bits"], block[~known][bits != 0], gram[~known][bits != 0], bits[bits != 0])

        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            rows += len(batch)
            if rows >= CHUNK_ROWS:
                length, suffix, *rest = map(np.concatenate, zip(*held))
                new = np.flatnonzero((np.diff(length) != 0) | (np.diff(suffix) != 0))
                cut = new[-1] + 1 if len(new) else 0
                if cut:
                    yield answer(*[c[:cut] for c in rest])
                held = [[c[cut:] for c in (length, suffix, *rest)]]
                rows = len(length) - cut if cut else 0  # a larger group is looked at again after as many rows
        if held:
            yield answer(*map(np.concatenate, list(zip(*held))[2:]))

    def summed(texts, answers):
        order = model.value.order
        gram, at = np.unique(answers["gram"].to_numpy(), return_index=True)
        bits = answers["bits"].to_numpy()[at]
        slot = lambda g: (g * _ODD) >> 42 & 0x3FFFFF
        maybe = np.zeros(1 << 22, bool)
        maybe[slot(gram)] = True
        rows, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in texts.to_batches() if len(gram) else []:
            for part in runs(batch, 2):
                column = Texts(part.column(2))
                bytes_, starts, ends = stream(column, order, *prepare(column))
                codes = codes_of(bytes_, order)
                hits = np.flatnonzero(maybe[slot(codes)])
                found = np.minimum(np.searchsorted(gram, codes[hits]), len(gram) - 1)
                same = gram[found] == codes[hits]
                total = np.append(0, np.cumsum(bits[found[same]]))
                to = lambda ends: total[np.searchsorted(hits[same], ends - order)]
                rows.append(part.column(1).to_numpy())
                sums.append(to(ends) - to(starts))
        return pa.table({"row": np.concatenate(rows), "bits": np.concatenate(sums)})

    both = grams.select("gram", "n").mapInArrow(counted, schema).union(texts.select("block", "text").mapInArrow(asked, schema))
    answers = both.repartition("length", "suffix").sortWithinPartitions("length", "suffix").mapInArrow(answered, "block long, gram long, bits double")
    return (
        texts.select("block", "row", "text").groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(summed, "row long, bits double")
    )
