"""Links between embeddings of high cosine similarity.

Vectors are compared in tiles. Each is scaled to length 1 and rounded to 8-bit
integers; the exact length of what rounding lost bounds the error of every integer
product. Only pairs that could reach the threshold within that bound are computed
again in double precision, so the links are those of the original vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.embeddings import matrix, usable
from ledgerlake.llm.texts import without
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.io import materialize

#: Vectors in a block; a tile multiplies two blocks.
BLOCK = 4096
#: Rows of a tile at a time, which bounds the memory for candidates.
STRIP = 256


def quantise(unit: np.ndarray):
    """Unit vectors as 8-bit integers, their scales, and a bound of each one's rounding error."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``."""
    a, b = (x / np.abs(x).max(1)[:, None] for x in (a, b))
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    (codes_a, scale_a, lost_a), (codes_b, scale_b, lost_b) = quantise(a), quantise(b)
    # Sums of products of 8-bit integers are exact in single precision up to 1,000 dimensions.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    right = codes_b.T.astype(kind)
    out = np.zeros((len(a), len(b)), bool)
    for low in range(0, len(a), STRIP):
        rows = slice(low, low + STRIP)
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and lengths are 1
        least = threshold - lost_a[rows].max() - (1 + lost_a[rows].max()) * lost_b
        near = codes_a[rows].astype(kind) @ right >= (least / scale_b)[None, :] / scale_a[rows][:, None] - 1e-3
        i, j = np.nonzero(near)
        for at in range(0, len(i), 100_000):
            x, y = i[at:at + 100_000], j[at:at + 100_000]
            out[low + x, y] = np.einsum("ij,ij->i", a[low + x], b[y]) >= threshold
    return out


def _roots(links: np.ndarray, left: np.ndarray, right: np.ndarray):
    """For each linked row and column the smallest class that links within the tile lead to."""
    while True:
        new = np.minimum(left, np.where(links, right, np.iinfo(np.int64).max).min(1))
        other = np.minimum(right, np.where(links, new[:, None], np.iinfo(np.int64).max).min(0))
        if (new == left).all() and (other == right).all():
            return left, right
        left, right = new, other


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Add to every row ``n_links``, the number of other rows whose vector has a cosine
    of at least ``threshold`` with its own; ``component_id``, the smallest id reachable
    by links; and ``kept``, whether that is its own id.

    Equal vectors are compared once and counted as often as they occur. Vectors that
    are null, empty, zero or hold null or non-finite components, and vectors of
    different lengths, have no links. Ids are whole numbers. Input columns of the
    added names are replaced."""
    rows = without(df, ["n_links", "component_id", "kept"])
    vector = F.when(usable(vector_col), F.col(vector_col))
    classes = materialize(
        df.where(usable(vector_col)).groupBy(F.col(vector_col).alias("vector")).agg(F.count("*").alias("size"), F.min(F.col(id_col).cast("long")).alias("least"))
        .withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    blocks = classes.count() // BLOCK + 1
    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")
    # Each block meets itself and every other block once.
    placed = classes.select("class", "size", "vector", F.size("vector").alias("length"), block.alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = placed.select("length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "class", "size", "vector")

    def compare(tile: pa.Table) -> pa.Table:
        first = tile["i"][0].as_py() == tile["j"][0].as_py()
        at = tile["block"].to_numpy() == tile["i"][0].as_py()
        ids, sizes, vectors = tile["class"].to_numpy(), tile["size"].to_numpy(), matrix(tile["vector"])
        left, right = np.flatnonzero(at), np.flatnonzero(at if first else ~at)
        links = linked(vectors[left], vectors[right], threshold) if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
        if first:
            links |= links.T  # a pair is linked from both sides alike
            np.fill_diagonal(links, False)
        rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
        links = links[np.ix_(rows, columns)]
        left, right = left[rows], right[columns]
        roots = _roots(links, ids[left], ids[right]) if len(left) else (left, right)
        counts = links @ sizes[right], links.T @ sizes[left]
        sides = 1 if first else 2
        return pa.table({
            "class": np.concatenate([ids[left], ids[right]][:sides]).astype(np.int64),
            "links": np.concatenate(counts[:sides]).astype(np.int64),
            "root": np.concatenate(roots[:sides]).astype(np.int64)})

    found = materialize(tiles.groupBy("length", "i", "j").applyInArrow(compare, "class long, links long, root long"), "vector-links")
    parts = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class")
    named = (
        classes.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .join(parts, "class", "left").withColumn("component", F.coalesce("component", "class"))
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(
        F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), "component_id")
    return (
        rows.withColumn("_vector", vector).join(named, "_vector", "left").drop("_vector")
        .withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.coalesce("component_id", F.col(id_col).cast("long"))})
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))
    )
