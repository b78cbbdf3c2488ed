"""Likelihood of texts under a language model learned from the corpus.

The model is prediction by partial matching over the bytes of a text's words: a
trie of byte contexts with escape estimation and symbol exclusion. It has every
context of the training texts: tasks hold the frequent ones, the rest are looked up
in a join. Beside it stands a plain word-frequency baseline. A text counts as its
sequence of words, in lower case for A-Z, and one end token."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.context_trees import ContextTree, GramCounter, count_grams, frequent_contexts
from ledgerlake.llm.rare_contexts import BLOCK_BYTES, RareContexts, extra_bits
from ledgerlake.llm.texts import LOWER_BYTE, WORD_BYTE, Hasher, Texts, add_text_columns, runs
from ledgerlake.sources.io import Scratch, materialize

#: Stands for the end token; words hash to other values.
END_WORD = 0
#: Words with at least this share of all tokens are looked up in the tasks: 1 / share at most.
FREQUENT_SHARE = 1e-5


def word_bytes(texts: Texts):
    """The text's words in lower case with one space between them."""
    keep = WORD_BYTE[texts.data].astype(bool)
    data = np.where(keep, LOWER_BYTE[texts.data], np.uint8(32))
    starts, _, text_of = texts.words()
    inner = np.concatenate([[False], text_of[1:] == text_of[:-1]]) if len(starts) else np.zeros(0, bool)
    keep[starts[inner] - 1] = True
    return data, keep


def word_hashes(texts: Texts):
    """A hash of each lower-case word, and the number of the text it stands in."""
    data = LOWER_BYTE[texts.data]
    starts, ends, text_of = texts.words()
    return Hasher(data)(starts, ends).view(np.int64), text_of


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """(word, n): occurrences of every word hash over all texts, end tokens included."""

    def run(batches):
        counter = GramCounter()
        out = lambda found: pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64())], names=["word", "n"])
        for batch in batches:
            for part in runs(batch, 0):
                texts = Texts(part.column(0))
                words, n = np.unique(word_hashes(texts)[0], return_counts=True)
                found = counter.add(np.append(words, END_WORD), np.append(n, len(texts)))
                if found:
                    yield out(found)
        if (found := counter.rest()) is not None:
            yield out(found)

    return df.select(F.col(text_col).cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _score_frequent(df: DataFrame, text_col: str, model: Broadcast[RareContexts], words: Broadcast) -> DataFrame:
    """Scores by the words and contexts that tasks hold, stored with the rare words of
    each row, its number and its block of texts."""

    def start():
        tree, (common, counts) = model.value.tree, words.value
        logs = np.log10(counts + 0.5)
        task, done = TaskContext.get().partitionId(), 0

        def score(column):
            nonlocal done
            texts = Texts(column)
            n = len(texts)
            block = (task << 32) + done // BLOCK_BYTES
            done += len(texts.data)
            found, text_of = word_hashes(texts)
            found, text_of = np.append(found, np.full(n, END_WORD)), np.append(text_of, np.arange(n))
            at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
            hit = common[at] == found if len(common) else np.zeros(len(found), bool)
            sums = np.bincount(text_of[hit], weights=logs[at[hit]] if hit.any() else None, minlength=n).astype(float)
            by_text = np.argsort(text_of[~hit], kind="stable")
            rest = found[~hit][by_text]
            ends = np.cumsum(np.bincount(text_of[~hit], minlength=n))
            return (
                pa.array(np.bincount(text_of, minlength=n)), pa.array(np.bincount(text_of[hit], minlength=n)), pa.array(sums),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(rest, pa.int64())),
                pa.array(tree.bits(texts, *word_bytes(texts))[:, 0] * -math.log10(2)),
                pa.array(np.full(n, block)),
            )

        return score

    long, double = T.LongType(), T.DoubleType()
    fields = [T.StructField("n_tokens", long), T.StructField("n_known", long), T.StructField("base_score", double),
              T.StructField("_rare_words", T.ArrayType(long)), T.StructField("score", double), T.StructField("_block", long)]
    return materialize(
        add_text_columns(df, text_col, fields, start).drop("train_tokens").withColumn("_row", F.monotonically_increasing_id()), "scored-texts")


def score_texts(df: DataFrame, learn_from: Column, text_col: str = "text", order: int = 5, min_share: float = 3e-6) -> DataFrame:
    """Add to every row the log10 likelihood of its text under models learned from
    the rows where ``learn_from`` is true:

    * ``n_tokens``, ``n_known``: its tokens, and those seen in training
    * ``train_tokens``: tokens seen in training
    * ``base_score``: word frequencies with half a count added to each
    * ``score``: the context trie

    A null text counts as empty: one end token. Without training rows each token
    of the baseline has probability 1, and the trie codes bytes as equally likely.
    Repeated rows are scored each on its own. Input columns of these names are replaced.

    Tasks hold the contexts that at least ``min_share`` of all bytes follow; the
    scores do not depend on it."""
    spark = df.sparkSession
    training = df.where(F.coalesce(learn_from, F.lit(False)))
    words = materialize(count_words(training, text_col), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= total * FREQUENT_SHARE
    known = words.where(frequent).orderBy("word").toArrow().to_pandas()
    texts = training.select(F.col(text_col).alias("text"), F.lit("all").alias("part"))
    with Scratch(spark) as store:
        grams = store(count_grams(texts, "text", "part", order, word_bytes), "text-grams")
        contexts = frequent_contexts(grams, order, min_share)
        model = spark.sparkContext.broadcast(RareContexts(ContextTree(contexts, ["all"], order), contexts))
        scored = _score_frequent(df, text_col, model, spark.sparkContext.broadcast((known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64))))
        blocks = scored.select(F.col("_block").alias("block"), F.col("_row").alias("row"), F.col(text_col).cast("string").alias("text"))
        extra = materialize(extra_bits(blocks, grams, model, word_bytes), "rare-contexts")
        model.destroy()  # all that reads it is stored
    # Rare words meet their counts in a join: no such word has a large share of the rows.
    rare = (
        scored.select("_row", F.explode("_rare_words").alias("word"))
        .join(words.where(~frequent), "word", "left")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"), F.count("n").alias("_seen"))
    )
    scale = math.log10(total + 0.5 * (distinct + 1))
    outputs = {
        "n_known": F.col("n_known") + F.coalesce("_seen", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * scale,
        "score": F.col("score") - F.coalesce("_bits", F.lit(0.0)) * math.log10(2),
        "train_tokens": F.lit(total).cast("long"),
    }
    extra = extra.select(F.col("row").alias("_row"), F.col("bits").alias("_bits"))
    return (
        scored.join(rare, "_row", "left").join(extra, "_row", "left").withColumns(outputs)
        .drop("_row", "_block", "_rare_words", "_logs", "_seen", "_bits")
    )
