"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled. Words and word beginnings that toxic documents use
in many different contexts, and clean ones hardly ever, label the tokens of a training
sample. The field learns from those tokens and gives every token of a text its
probability of being toxic, given its neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import chain
from ledgerlake.llm.texts import Hasher, Texts, add_text_columns, mix, runs
from ledgerlake.sources.io import Scratch

#: Bytes of tokens: ASCII letters and all bytes of other characters.
LETTER_BYTE = np.zeros(256, np.uint8)
LETTER_BYTE[65:91] = LETTER_BYTE[97:123] = LETTER_BYTE[128:] = 1
#: A token's features are itself and its beginnings of so many bytes.
BEGINNINGS = (4, 5, 6)
#: Least evidence (log likelihood ratio) and least over-representation of a toxic feature.
EVIDENCE, EXCESS = 10.0, 20.0
#: Tokens less probable than this do not add to a document's score.
FLOOR = 0.05


class Tokens:
    """Lower-case tokens of a text column and hashes of their features."""

    def __init__(self, column: pa.Array):
        self.texts = Texts(pc.utf8_lower(column.cast(pa.large_string())))
        self.starts, self.ends, self.text_of = self.texts.words(word_byte=LETTER_BYTE)
        hashed = Hasher(self.texts.data)
        self.hashes = np.stack([hashed(self.starts, np.minimum(self.starts + k, self.ends)) for k in BEGINNINGS] + [hashed(self.starts, self.ends)], 1).view(np.int64)
        self.first = np.ones(len(self.starts), bool)
        self.first[1:] = self.text_of[1:] != self.text_of[:-1]

    def features(self, known: np.ndarray) -> np.ndarray:
        """Positions of each token's features in ``known``; its length for all others and for repeats."""
        out = np.full(self.hashes.shape, len(known), np.int64)
        if len(known) and len(out):
            # A table of hash beginnings tells most hashes apart from all known ones.
            maybe = np.zeros(1 << 20, bool)
            maybe[known & 0xFFFFF] = True
            i, j = np.nonzero(maybe[self.hashes & 0xFFFFF])
            at = np.minimum(np.searchsorted(known, self.hashes[i, j]), len(known) - 1)
            hit = known[at] == self.hashes[i, j]
            out[i[hit], j[hit]] = at[hit]
            for j in range(1, out.shape[1]):
                out[self.hashes[:, j] == self.hashes[:, j - 1], j] = len(known)
        return out


class ToxicityModel:
    """Sorted hashes of toxic features, and the weights of the field."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, links: np.ndarray):
        self.known, self.weights, self.links = known, weights, links

    def tag(self, tokens: Tokens) -> np.ndarray:
        """The probability of each token to be toxic."""
        return chain.marginals(chain.potentials(tokens.features(self.known), self.weights), tokens.first, self.links)[0]


def _feature_counts(sample: DataFrame, toxic: bool, known: np.ndarray | None) -> DataFrame:
    """(feature, n): documents with each feature. Toxic documents count once for each
    different pair of words around the feature, so that copies of one text do not add up."""

    def run(batches):
        for batch in batches:
            for part in runs(batch, 0):
                tokens = Tokens(part.column(0))
                words = np.concatenate([[0], tokens.hashes[:, -1], [0]])
                around = words[:-2] * 31 + words[2:]
                wanted = np.ones(tokens.hashes.shape, bool) if known is None else tokens.features(known) < len(known)
                rows, columns = np.nonzero(wanted)
                found = tokens.hashes[rows, columns]
                # one row for each text and feature
                _, at = np.unique(mix(found.view(np.uint64) + tokens.text_of[rows].astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[at]), pa.array(around[rows[at]])], names=["feature", "around"])

    rows = sample.where(F.col("toxic") == int(toxic)).select("text").mapInArrow(run, "feature long, around long")
    return (rows.distinct() if toxic else rows).groupBy("feature").agg(F.count("*").alias("n"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000, field_rows: int = 400) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``fit_rows`` labelled rows, chosen by a hash of the id, show which features
    are toxic; ``field_rows`` toxic and as many clean ones of them train the field.
    Rows without a label, id or text teach nothing. Without toxic rows no feature is
    toxic and all scores are low."""
    labels = labels.where("toxic in (0, 1) AND doc_id is not null").select("doc_id", "toxic")
    part = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000).dropDuplicates(["doc_id"])
    with Scratch(documents.sparkSession) as store:
        sample = store(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        bad, good = sizes.get(1, 0), sizes.get(0, 0)

        counts = _feature_counts(sample, True, None).where(F.col("n") >= 4).toArrow().to_pandas().sort_values("feature")
        clean = _feature_counts(sample, False, counts["feature"].to_numpy()).toArrow().to_pandas()
        counts = counts.merge(clean, "left", "feature", suffixes=("", "_clean")).fillna({"n_clean": 0})
        t, c = counts["n"].to_numpy(float), counts["n_clean"].to_numpy(float)
        share = bad / max(bad + good, 1)
        evidence = t * np.log(t / np.maximum((t + c) * share, 1e-9)) + c * np.log(np.maximum(c, 1e-9) / np.maximum((t + c) * (1 - share), 1e-9))
        excess = t / max(bad, 1) / ((c + 0.5) / max(good, 1))
        known = counts["feature"].to_numpy(np.int64)[(evidence >= EVIDENCE) & (excess >= EXCESS)]

        few = [sample.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id", F.lit(1)), "text").limit(field_rows).select("text", "toxic") for k in (1, 0)]
        rows = few[0].union(few[1]).toArrow().to_pandas()
    tokens = Tokens(pa.array(rows["text"], pa.string()))
    features = tokens.features(known)
    toxic = (features < len(known)).any(1) & (rows["toxic"].to_numpy(np.int64)[tokens.text_of] == 1)
    return ToxicityModel(known, *chain.fit(features, len(known), tokens.first, toxic.astype(np.int64)))


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a whole text holds a toxic token, and
    ``toxic_spans``, its runs of tokens that are toxic rather than not: start and end
    in characters, end exclusive, and their highest probability.

    A text that is null or has no letter scores 0. Input columns of these names are
    replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def score(column):
            tokens = Tokens(column)
            n = len(column)
            p = model.tag(tokens) if len(tokens.starts) else np.zeros(0)
            likely = p >= FLOOR
            total = 1 - np.exp(np.bincount(tokens.text_of[likely], np.log1p(-np.minimum(p[likely], 1 - 1e-12)), n))
            highest = np.zeros(n)
            np.maximum.at(highest, tokens.text_of[~likely], p[~likely])
            toxic = np.flatnonzero(p >= 0.5)
            opens = np.ones(len(toxic), bool)
            opens[1:] = (np.diff(toxic) > 1) | tokens.first[toxic[1:]]
            begin, end = toxic[opens], toxic[np.append(opens[1:], True)] if len(toxic) else toxic
            # Characters are counted by the bytes that start one.
            chars = np.append(0, np.cumsum((tokens.texts.data & 0xC0) != 0x80))
            at = tokens.texts.bounds[tokens.text_of[begin]]
            spans = pa.StructArray.from_arrays([
                pa.array(chars[tokens.starts[begin]] - chars[at], pa.int32()), pa.array(chars[tokens.ends[end]] - chars[at], pa.int32()),
                pa.array(np.maximum.reduceat(p[toxic], np.flatnonzero(opens)) if len(toxic) else np.zeros(0))], names=SPAN.names)
            ends = np.append(0, np.cumsum(np.bincount(tokens.text_of[begin], minlength=n)))
            return pa.array(np.maximum(total, highest)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)

        return score

    fields = [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(SPAN))]
    return add_text_columns(df, text_col, fields, start)
