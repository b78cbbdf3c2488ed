"""Ready-made runs over the tables of a corpus folder: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Each takes (spark, data_dir) and returns one row per document, vector
or search hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    collocations, embedding_pairs, language_id, packing, personal_data, sentencepiece_codec, sharding, shingle_join, source_mixing, text_likelihood, toxicity, vector_search,
    word_tokens)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part, from 0 on, that a document falls into by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    tree = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs.drop("lang"), tree).select("doc_id", "held_out", "lang_pred", "score")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihood of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold(5) == 1).alias("held_out"))
    return text_likelihood.score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by their four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shingle_join.similar_documents(docs, words=4, percent=85, keep_text=False).select("doc_id", "n_shingles", "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document, with all its columns, on one of 256 shards by its id."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, ["doc_id"], [f"shard-{i:03d}" for i in range(256)])


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings at a cosine of 0.9."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return embedding_pairs.near_duplicate_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to weights 5, 2, 1, repeating, and one and a half times the whole size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", source_mixing.count_words(F.col("text")).alias("size"))
    return source_mixing.mix_sources(docs, "size").select("doc_id", "size", "source_size", "target", "taken", "finish").orderBy("finish")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_texts(docs, model).select("doc_id", "ids")
    return sentencepiece_codec.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans with their scores, and a
    digest of those that patterns and checks alone define."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    base = ["email", "ip", "card", "phone"]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(of(base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"))


#: Texts from this score on count as toxic.
TOXIC_SCORE = 0.7


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold(3) == 1).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(fold(3) != 1)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_spans")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 word tokens; one row per piece, its ids as a checksum."""
    tokenizer = word_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
