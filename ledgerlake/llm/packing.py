"""Packing documents into sequences of one length, all with the same mix of sources.

Every source has a queue of its documents' tokens. The queues are served by deficit
round-robin: each round, one per sequence, adds a source's share of the sequence to its
deficit, and the source sends as many whole cuts of tokens as the deficit covers. What
is left is carried on. As cuts are equally long, a source's deficit at any round has a
closed form, so every task starts from the right deficits wherever its documents lie.

The rounds follow each other without gaps, and so do the sequences cut from them. What
remains at the end is cut into powers of two, which need no padding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.word_tokens import encode_queued, id_type
from ledgerlake.sources.io import materialize

#: The largest sources have a queue each; all others share the last one.
QUEUES = 128
#: Deficits are counted in this fraction of a token, so that they stay exact.
FRACTION = 1 << 16
#: Documents placed at a time.
BATCH_DOCS = 2_000


class Rounds(NamedTuple):
    """Which tokens each queue sends in which round."""

    sizes: np.ndarray    #: tokens in each queue
    quantum: np.ndarray  #: what a round adds to each deficit, in fractions of a token
    ahead: np.ndarray    #: deficits before the first round
    last: np.ndarray     #: each queue's last round
    cut: int
    length: int

    def of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round, from 1 on, in which a token's cut is covered by the deficit."""
        need = (token // self.cut + 1) * (self.cut * FRACTION) - self.ahead[queue]
        return np.maximum(-(-need // self.quantum[queue]), 1)

    def sent(self, queue: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Tokens that a queue has sent after so many rounds."""
        reached = np.minimum(after, self.last[queue])
        whole = (reached * self.quantum[queue] + self.ahead[queue]) // (self.cut * FRACTION) * self.cut
        return np.where(after >= self.last[queue], self.sizes[queue], np.where(after > 0, whole, 0))

    def starts(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Tokens of all queues before those that ``queue`` sends in round ``number``."""
        rounds, at = np.unique(number, return_inverse=True)
        queues = np.arange(len(self.sizes))[None]
        earlier, now = self.sent(queues, rounds[:, None] - 1), self.sent(queues, rounds[:, None])
        ahead = np.cumsum(now - earlier, 1) - (now - earlier)
        return earlier.sum(1)[at] + ahead[at, queue]


def rounds_of(sizes: list[int], shares: list[float], cut: int, length: int) -> Rounds:
    """The rounds of queues that hold ``sizes`` tokens and get ``shares`` of each sequence."""
    sizes = np.array(sizes, np.int64)
    quantum = np.maximum(np.rint(np.array(shares) * length * FRACTION).astype(np.int64), 1)
    # Spread over a cut, so that small queues don't all send in the same round.
    ahead = (np.arange(len(sizes)) * 0.6180339887 % 1 * cut * FRACTION).astype(np.int64)
    open_end = Rounds(sizes, quantum, ahead, sizes, cut, length)
    return open_end._replace(last=np.where(sizes > 0, open_end.of(np.arange(len(sizes)), np.maximum(sizes - 1, 0)), 0))


class Sequences:
    """Sequences of one length, and then one for each power of two in what remains."""

    def __init__(self, tokens: int, length: int):
        self.length, self.full = length, tokens // length
        rest = tokens % length
        self.tail = np.cumsum([0, *(1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1)])

    def of(self, at: np.ndarray) -> np.ndarray:
        return np.where(at < self.full * self.length, at // self.length,
                        self.full + np.searchsorted(self.tail, at - self.full * self.length, "right") - 1)

    def starts(self, sequence: np.ndarray) -> np.ndarray:
        later = np.clip(sequence - self.full, 0, len(self.tail) - 1)
        return np.minimum(sequence, self.full) * self.length + self.tail[later]


def place(rounds: Rounds, sequences: Sequences, queue: np.ndarray, queued: np.ndarray, count: np.ndarray):
    """Cut documents, given by the tokens before them in their queue and their own, into
    pieces: document number, start, length, sequence and offset there, in order."""
    first = queued // rounds.cut
    cuts = np.where(count > 0, (queued + count - 1) // rounds.cut - first + 1, 0)
    doc = np.repeat(np.arange(len(count)), cuts)
    number = first[doc] + np.arange(len(doc)) - (np.cumsum(cuts) - cuts)[doc]
    start = np.maximum(queued[doc], number * rounds.cut)
    turn = rounds.of(queue[doc], start)
    # Cuts that a queue sends in one round lie side by side.
    new = np.append(True, (doc[1:] != doc[:-1]) | (turn[1:] != turn[:-1]))[:len(doc)]
    doc, start, turn = doc[new], start[new], turn[new]
    end = np.append(start[1:], 0)
    closing = np.append(doc[1:] != doc[:-1], True)[:len(doc)]
    end = np.where(closing, (queued + count)[doc], end[:len(doc)])
    at = rounds.starts(queue[doc], turn) + start - rounds.sent(queue[doc], turn - 1)

    into = sequences.of(at)
    parts = sequences.of(at + end - start - 1) - into + 1
    run = np.repeat(np.arange(len(doc)), parts)
    sequence = into[run] + np.arange(len(run)) - (np.cumsum(parts) - parts)[run]
    low = np.maximum(at[run], sequences.starts(sequence))
    high = np.minimum((at + end - start)[run], sequences.starts(sequence + 1))
    return doc[run], (start - queued[doc] - at)[run] + low, high - low, sequence, low - sequences.starts(sequence)


def pack_documents(df: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, cut: int = 256, shares: dict[str, float] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``length``
    tokens. One row per piece: doc_id, ``start`` in its document, ``length``, ``tokens``
    (32-bit ids, low byte first), the document's ``doc_tokens``, and the piece's
    ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a tokenizer file's text; its tokens must not cross white space. Every
    sequence holds each source's share of tokens, to within about one ``cut``: as given
    in ``shares``, and what these leave is divided among other sources by size. When a
    source runs out, the others fill the sequences. Null is a source like any other, a
    null text is empty, repeated rows are packed each, and other columns are left out."""
    spark = df.sparkSession
    encoded = materialize(encode_queued(df, tokenizer, end_id, id_col, text_col, source_col), "packing-tokens")
    shares = shares or {}
    by_part = encoded.groupBy("part", "source").agg(F.sum("doc_tokens").alias("tokens"))
    sizes = by_part.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    named = F.coalesce(F.col("source").isin(list(shares)), F.lit(False)) if shares else F.lit(False)
    queues = sizes.orderBy(named.desc(), F.desc("tokens"), "source").limit(QUEUES - 1).collect()
    total = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    held = [r.tokens for r in queues]
    held.append(total - sum(held))
    given = [shares.get(r.source) for r in queues] + [None]
    others = sum(n for n, share in zip(held, given) if share is None)
    left = 1 - sum(share for share in given if share is not None)
    rounds = rounds_of(held, [share if share is not None else left * n / max(others, 1) for n, share in zip(held, given)], cut, length)
    sequences = Sequences(total, length)

    numbers = spark.createDataFrame([(r.source, i) for i, r in enumerate(queues)], "name string, queue int")
    rows = by_part.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "part", "source", "tokens", F.coalesce("queue", F.lit(len(queues))).alias("queue"))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens")).select(
        "queue", "part", F.coalesce(F.sum("tokens").over(before(["queue"], "part")), F.lit(0)).alias("part_start"))
    starts = materialize(
        rows.withColumn("start", F.coalesce(F.sum("tokens").over(before(["queue", "part"], "source")), F.lit(0)))
        .join(parts, ["queue", "part"])
        .select(F.col("part").alias("in_part"), F.col("source").alias("of_source"), "queue", (F.col("start") + F.col("part_start")).alias("queue_start")),
        "packing-queues")
    docs = encoded.join(starts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "tokens", "doc_tokens", "queue", (F.col("queue_start") + F.col("queued")).alias("queued"))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long").fields])
    dtype = id_type(tokenizer)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                count, queue, queued = (part.column(i).to_numpy() for i in (2, 3, 4))
                doc, start, size, sequence, offset = place(rounds, sequences, queue, queued, count)
                # Pieces lie in the order of the documents' tokens, so these only need new bounds.
                ids = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype).astype("<u4")
                bounds = np.append(0, np.cumsum(size)) * 4
                tokens = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(doc)), pa.array(start), pa.array(size), tokens.cast(pa.binary()),
                    pa.array(count[doc]), pa.array(sequence), pa.array(offset)], names=schema.names)

    return docs.mapInArrow(run, schema)
