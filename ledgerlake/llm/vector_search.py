"""Nearest neighbours by inner product through rotated one-bit codes.

A random rotation spreads each vector's length evenly over its coordinates; the code
keeps their signs, packed into bits, and two scalars. Codes estimate the inner product
with a query together with a bound of the error. Only vectors that may be among the
nearest within that bound are compared in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.embeddings import matrix, usable
from ledgerlake.sources.io import materialize

#: Rows in a block of the index, and queries that meet it at a time.
BLOCK, QUERIES = 8192, 1024
#: Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 3.0
SEED = 11


def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((length, length)))[0]


def encode(vectors: np.ndarray):
    """Packed signs after rotation, each vector's length, and its alignment with its code."""
    turned = vectors @ rotation(vectors.shape[1]).T
    norms = np.linalg.norm(vectors, axis=1)
    aligned = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1]) / norms
    return np.packbits(turned >= 0, axis=1), norms, aligned


def estimate(codes: np.ndarray, norms: np.ndarray, aligned: np.ndarray, queries: np.ndarray):
    """Estimated inner products of every query with every code, and their error bounds."""
    length = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=length).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(length).T).astype(np.float32)
    products = turned @ signs.T * (norms / aligned / np.sqrt(length)).astype(np.float32)
    spread = norms * np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned / np.sqrt(max(length - 1, 1))
    return products, DEVIATIONS * np.linalg.norm(queries, axis=1)[:, None] * spread[None, :] + 1e-6


def highest(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id.

    Only scores that reach the k-th highest are sorted."""
    held = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
    return held[np.lexsort((ids[held], -score[held]))[:k]]


def nearest_vectors(df: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k``
    other rows with the largest inner product, nearest first, ties to the smaller id.
    With fewer other rows, all of them.

    Scores are computed in double precision from the original vectors. Vectors that are
    null, empty, zero or hold null or non-finite components take no part; vectors of
    different lengths do not meet. Rows that repeat an id are vectors of their own."""
    rows = materialize(
        df.where(usable(vector_col)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .withColumns({"row": F.monotonically_increasing_id(), "length": F.size("vector")}), "search-vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = total // BLOCK + 1, asking // QUERIES + 1
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.withColumns({"block": place(blocks), "asks": F.lit(False)}).withColumn("group", every(groups))
    queries = rows.where("asks").withColumn("group", place(groups)).withColumn("block", every(blocks))

    def search(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        ids, numbers, vectors = tile["id"].fill_null(np.iinfo(np.int64).max).to_numpy(), tile["row"].to_numpy(), matrix(tile["vector"])
        index, query = np.flatnonzero(~asks), np.flatnonzero(asks)
        found = []
        if len(index) and len(query):
            products, error = estimate(*encode(vectors[index]), vectors[query])
            products[numbers[query][:, None] == numbers[index][None, :]] = -np.inf  # not the query itself
            for q, guess, off in zip(query, products, error):
                first = np.argpartition(-guess, min(k, len(guess) - 1))[:k]
                first = first[np.isfinite(guess[first])]
                if not len(first):
                    continue
                # The k-th best of some true products: no vector surely below it can be among the nearest.
                floor = (vectors[index[first]] @ vectors[q]).min() if len(first) == k else -np.inf
                may = (guess + off >= floor) & np.isfinite(guess)
                may[first] = True
                near = index[may]
                score = np.einsum("ij,j->i", vectors[near], vectors[q])
                best = highest(score, ids[near], k)
                found.append((np.full(len(best), numbers[q]), np.full(len(best), ids[q]), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(["query", "query_id", "vec_id", "score"], columns)))

    hits = indexed.unionByName(queries).groupBy("length", "group", "block").applyInArrow(search, "query long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
