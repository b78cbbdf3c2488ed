"""Clean and tokenize a corpus: drop toxic documents, keep one of each group of near
duplicates, mask personal data, mix the sources to their weights and encode the result.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` stores the
result of each and reads it again for the next, so a lost executor costs no more than
one stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import personal_data, sentencepiece_codec, shingle_join, source_mixing, toxicity
from ledgerlake.llm.queries import TOXIC_SCORE, read_table
from ledgerlake.llm.shuffles import released_shuffles
from ledgerlake.sources.io import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxic limit, under a model learned from ``labels``."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by at least 80% common five-word shingles."""
    return shingle_join.similar_documents(docs, words=5, percent=80).where("kept").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in mixed order."""
    mixed = source_mixing.mix_sources(docs.withColumn("_words", source_mixing.count_words(F.col("text"))), "_words")
    return source_mixing.in_mixed_order(mixed, "_words").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_codec.encode_texts(docs, model).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    with released_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
