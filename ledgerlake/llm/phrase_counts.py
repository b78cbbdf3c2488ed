"""Counting the phrases of texts in Spark's Arrow tasks.

A phrase is one to four words that follow each other within a piece of text. While it is
open which phrases matter, they are counted by 64-bit codes; only those that do are
counted as text. A set of phrases travels to the tasks as a table of bits by code, of one
size for any number of phrases. Bits of other phrases may be set too, which has more
phrases counted but changes no count."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.texts import LOWER_BYTE, Hasher, Texts, mix, runs

#: Words a phrase has at most.
LONGEST = 4
#: Bits of a phrase set; the tasks hold 8 MB for each set.
SET_BITS = 1 << 26
#: Each code sets two bits: by its lowest digits and by those from this one on.
SECOND_BIT = 28
#: Codes, or phrases as text, that a task counts together before it hands them on.
TALLY_CODES, TALLY_PHRASES = 4_000_000, 2_000_000

#: 0 for what ends a word: spaces, tabs and the signs that end a piece.
PIECE_ENDS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
WORD_BYTE = np.ones(256, np.uint8)
WORD_BYTE[[32, 9]] = WORD_BYTE[PIECE_ENDS] = 0
ENDS_PIECE = np.zeros(256, np.int32)
ENDS_PIECE[PIECE_ENDS] = 1

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Phrases:
    """All phrases of a run of texts. ``there[n - 1]`` tells at which words a phrase of n
    words starts and ``codes[n - 1]`` holds their codes, which differ between groups. The
    codes of the longest phrases alone are negative as signed numbers."""

    def __init__(self, column: pa.Array, groups: pa.Array):
        texts = Texts(column)
        self.data = LOWER_BYTE[texts.data]
        self.starts, self.ends, self.text_of = texts.words(self.data, WORD_BYTE)
        count = len(self.starts)
        coded = groups.dictionary_encode()
        self.group_names, self.group_of = coded.dictionary, coded.indices.to_numpy()[self.text_of]
        salts = np.array([zlib.crc32(g.encode()) for g in coded.dictionary.to_pylist()], np.uint64) * _ODD
        piece = np.cumsum(ENDS_PIECE[self.data], dtype=np.int32)[self.starts]
        joined = (piece[1:] == piece[:-1]) & (self.text_of[1:] == self.text_of[:-1])
        self.there = [np.ones(count, bool)]
        self.codes = [mix(Hasher(self.data)(self.starts, self.ends) ^ salts[self.group_of]) >> np.uint64(1)] if count else [np.zeros(0, np.uint64)]
        for n in range(1, LONGEST):
            there, code = np.zeros(count, bool), np.zeros(count, np.uint64)
            there[:-n] = self.there[-1][:-n] & joined[n - 1:]
            code[:-n] = mix(self.codes[-1][:-n] * _ODD + self.codes[0][n:]) >> np.uint64(1)
            self.there.append(there)
            self.codes.append(code)
        self.codes[-1] |= np.uint64(1 << 63)

    def strings(self, first: np.ndarray, words: int) -> pa.Array:
        """The phrases of ``words`` words that start at the words ``first``, one space between words."""
        word = (first[:, None] + np.arange(words)).ravel()
        later = np.arange(len(word)) % words > 0
        low, high = self.starts[word] - later, self.ends[word]
        bounds = np.append(0, np.cumsum(high - low))
        data = self.data[np.arange(bounds[-1]) + np.repeat(low - bounds[:-1], high - low)]
        data[bounds[:-1][later]] = 32
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds[::words].astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())

    def opened_by(self, known: np.ndarray) -> list[np.ndarray]:
        """For phrases of 2, 3 and 4 words, where both parts of one word less are in the set ``known``."""
        found = []
        for shorter, code, there in zip(self.there, self.codes, self.there[1:]):
            held = shorter & has(known, code)
            found.append(there & held & np.append(held[1:], False)[:len(held)])
        return found


def has(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether both bits of each code are set."""
    found = np.uint64(1)
    for bit in (codes & np.uint64(SET_BITS - 1), codes >> np.uint64(SECOND_BIT) & np.uint64(SET_BITS - 1)):
        found = found & known[bit >> np.uint64(6)] >> (bit & np.uint64(63))
    return found.astype(bool)


def phrase_set(counts: DataFrame) -> np.ndarray:
    """The bits of all codes. The driver receives at most ``SET_BITS`` / 64 numbers."""
    places = counts.select(F.explode(F.array("code", F.shiftright("code", SECOND_BIT))).alias("at")).withColumn("at", F.col("at").bitwiseAND(F.lit(SET_BITS - 1)))
    bits = places.groupBy(F.shiftright("at", 6).cast("int").alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(SET_BITS // 64, np.uint64)
    found[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return found


def tally(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.diff(np.append(first, len(codes)))


def count_codes(texts: DataFrame, choose: Callable) -> DataFrame:
    """(code, f): how often the phrases that ``choose`` picks occur.

    ``texts`` holds grp, text and sampled. ``choose(phrases, sampled)`` gives pairs of a
    weight, for which each occurrence counts, and codes; ``sampled`` tells for every word
    whether its text is in the sample."""
    schema = T.StructType.fromDDL("code long, f long")

    def count(batches):
        waiting: dict[int, list[np.ndarray]] = {}

        def counted():
            for weight, codes in waiting.items():
                codes, times = tally(np.concatenate(codes))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times * weight)], names=schema.names)
            waiting.clear()

        for batch in batches:
            for part in runs(batch, 1):
                phrases = Phrases(part.column(1), part.column(0))
                for weight, codes in choose(phrases, part.column(2).to_numpy(zero_copy_only=False)[phrases.text_of]):
                    waiting.setdefault(weight, []).append(codes)
                if sum(len(c) for codes in waiting.values() for c in codes) > TALLY_CODES:
                    yield from counted()
        yield from counted()

    # The tasks have added up what they saw; adding up again before the shuffle would hardly help.
    return texts.select("grp", "text", "sampled").mapInArrow(count, schema).repartition("code").groupBy("code").agg(F.sum("f").alias("f"))


def count_phrases(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """(grp, phrase, words, f): how often the phrases in the set ``known`` occur, and the
    number of all words of each group as an empty phrase of 0 words."""
    schema = T.StructType.fromDDL("grp string, phrase string, words int, f long")
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        codes, times, rows, named = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def table():
            return pa.Table.from_batches(named).take(pa.array(rows)).append_column("f", pa.array(times)).to_batches() if named else []

        for batch in batches:
            for part in runs(batch, 1):
                phrases = Phrases(part.column(1), part.column(0))
                words = np.bincount(phrases.group_of, minlength=len(phrases.group_names))
                yield pa.RecordBatch.from_arrays([
                    phrases.group_names, pa.array([""] * len(words)), pa.array(np.zeros(len(words), np.int32)), pa.array(words.astype(np.int64))], names=schema.names)
                for n, (there, code) in enumerate(zip(phrases.there, phrases.codes), 1):
                    at = np.flatnonzero(there & has(shared.value, code))
                    found, first, more = np.unique(code[at], return_index=True, return_counts=True)
                    place = np.searchsorted(codes, found)
                    held = np.append(codes, 0)[place] == found
                    held &= place < len(codes)
                    times[place[held]] += more[held]
                    first = at[first[~held]]
                    if len(first):
                        before = sum(map(len, named))
                        named.append(pa.RecordBatch.from_arrays(
                            [phrases.group_names.take(pa.array(phrases.group_of[first])), phrases.strings(first, n), pa.array(np.full(len(first), n, np.int32))],
                            names=schema.names[:3]))
                        codes, times, rows = (np.insert(old, place[~held], new) for old, new in (
                            (codes, found[~held]), (times, more[~held]), (rows, before + np.arange(len(first)))))
                if len(codes) > TALLY_PHRASES:
                    yield from table()
                    codes, times, rows, named = codes[:0], times[:0], rows[:0], []
        yield from table()

    return texts.select("grp", "text").mapInArrow(count, schema).groupBy("grp", "phrase", "words").agg(F.sum("f").alias("f"))
