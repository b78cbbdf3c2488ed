"""Similarity join of documents on their sets of word shingles.

Texts and shingles form a sparse incidence matrix; its product with its own
transpose counts the shingles that two texts share. The product runs in blocks of
columns, dealt out by shingle, and leaves out what cannot matter:

* Equal sets are one row of the matrix, and columns with the same texts one column.
* Shingles stand in one order for all texts, the frequent ones last. Two texts
  above the threshold share one of the first few, so only those columns multiply.
* A pair is dropped if the sizes of both sets, the place of a shared shingle and the
  overlap within the first columns leave too little room for the threshold.
* Each column first meets its most central text alone. Texts that this links need
  no comparison among themselves; the rest of the product pairs only texts of
  different components. A group of near copies thus costs about one pair each.

Pairs that remain have their whole overlap counted, so the links are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.context_trees import GramCounter
from ledgerlake.llm.shingles import shingle_sets
from ledgerlake.llm.texts import Texts, add_text_columns, mix, runs, without
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.io import Scratch, materialize

#: Shingles of at least this share of the documents count as frequent. Their number
#: is bounded by the mean set size over the share.
FREQUENT_SHARE = 1e-4
#: Bits of the filter that tells which texts have a candidate partner.
FILTER_BITS = 1 << 24


def _frequent_shingles(df: DataFrame, text_col: str, words: int):
    """Shingles that many texts share, with a lower bound of how many. Counts leave
    out shingles that a task meets once, which only affects the order."""

    def run(batches):
        counter = GramCounter()

        def out(found):
            several = found[1] > 1
            return pa.RecordBatch.from_arrays([pa.array(found[0][several]), pa.array(found[1][several])], names=["shingle", "n"])

        for batch in batches:
            for part in runs(batch, 0):
                shingles, n = np.unique(shingle_sets(Texts(part.column(0)), words)[0].view(np.int64), return_counts=True)
                found = counter.add(shingles, n)
                if found:
                    yield out(found)
        if (found := counter.rest()) is not None:
            yield out(found)

    least = max(3.0, df.count() * FREQUENT_SHARE)
    counts = df.select(F.col(text_col).cast("string")).mapInArrow(run, "shingle long, n long")
    found = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow().to_pandas()
    order = np.argsort(found["shingle"].to_numpy())
    return found["shingle"].to_numpy(np.int64)[order], found["n"].to_numpy(np.int64)[order]


def _set_id(shingles: np.ndarray) -> int:
    return int((np.bitwise_xor.reduce(mix(shingles)) ^ mix(np.full(1, len(shingles), np.uint64))[0]).astype(np.uint64).view(np.int64))


def _with_sets(df: DataFrame, text_col: str, words: int, percent: int, frequent) -> DataFrame:
    """Add each text's set size, an id of the set, and its first shingles in the common order."""
    shared = df.sparkSession.sparkContext.broadcast(frequent)

    def start():
        known, counts = shared.value

        def work(column):
            shingles, bounds = shingle_sets(Texts(column), words)
            signed = shingles.view(np.int64)
            rank = np.zeros(len(signed), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, signed), len(known) - 1)
                rank = np.where(known[at] == signed, counts[at], 0)
            ids, firsts, sizes = [], [], np.diff(bounds)
            for low, high in zip(bounds[:-1], bounds[1:]):
                n = int(high - low)
                ids.append(_set_id(shingles[low:high]) if n else None)
                order = np.argsort(rank[low:high], kind="stable")[:n - -(-percent * n // 100) + 1] if n else []
                firsts.append(signed[low:high][order])
            ends = np.append(0, np.cumsum([len(x) for x in firsts]))
            heads = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts or [signed]), pa.int64()))
            return pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), heads

        return work

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("_set", T.LongType()), T.StructField("_first", T.ArrayType(T.LongType()))]
    return add_text_columns(df, text_col, fields, start)


def _sets_of(df: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """(_set, shingles) of the sets in ``wanted`` (_set, doc), computed from their
    texts again. A bit filter of fixed size first drops nearly all other texts."""
    slot = F.col("_set").bitwiseXOR(F.coalesce("doc", F.lit(0))).bitwiseAND(FILTER_BITS - 1)
    found = wanted.select(slot.alias("slot")).select(
        F.shiftright("slot", 5).alias("at"), F.expr("shiftleft(1L, cast(slot & 31 AS int))").alias("bit"))
    found = found.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas()  # FILTER_BITS / 32 rows at most
    bits = np.zeros(FILTER_BITS // 32, np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = df.sparkSession.sparkContext.broadcast(bits.astype(np.uint32))

    def run(batches):
        bits = shared.value
        for batch in batches:
            for part in runs(batch, 1):
                shingles, bounds = shingle_sets(Texts(part.column(1)), words)
                docs = part.column(0).fill_null(0).to_numpy()
                ids, sets = [], []
                for doc, low, high in zip(docs, bounds[:-1], bounds[1:]):
                    if high > low:
                        set_id = _set_id(shingles[low:high])
                        slot = (set_id ^ int(doc)) & (FILTER_BITS - 1)
                        if bits[slot >> 5] >> (slot & 31) & 1:
                            ids.append(set_id)
                            sets.append(shingles[low:high].view(np.int64))
                ends = np.append(0, np.cumsum([len(x) for x in sets]))
                values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["_set", "shingles"])

    texts = df.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "_set long, shingles array<long>").join(wanted.select("_set"), "_set", "leftsemi").dropDuplicates(["_set"])


def _links(store: Scratch, df: DataFrame, id_col: str, text_col: str, words: int, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough, as a stored table."""
    pairs = store(pairs.distinct(), "pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("_set")).distinct()
    sets = store(_sets_of(df, id_col, text_col, words, store(classes.join(members, "_set", "leftsemi"), "pair-members")), "pair-sets")
    left = sets.select(F.col("_set").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("_set").alias("b"), F.col("shingles").alias("of_b"))
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    found = (pairs.join(left, "a").join(right, "b").select("a", "b", overlap.alias("overlap"), F.size("of_a").alias("n"), F.size("of_b").alias("m"))
             .where(F.lit(100) * F.col("overlap") >= F.lit(percent) * (F.col("n") + F.col("m") - F.col("overlap"))))
    return store(found.select("a", "b"), "pair-links")


def _room(percent: int, n: str, at: str, m: str, m_at: str) -> Column:
    """Whether two sets of n and m shingles can overlap enough if the first one they
    share stands at these places."""
    return F.expr(
        f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m}) AND "
        f"{100 + percent} * least({n} - {at}, {m} - {m_at}) >= {percent} * ({n} + {m})")


def _candidates(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose first shingles overlap enough for their sizes.

    The set whose first shingles end earlier in the common order has at most
    ``percent`` hundredths of its size left to share."""
    pairs = pairs.distinct()
    for side, n in (("a", "n"), ("b", "m")):
        pairs = pairs.join(heads.select(F.col("_set").alias(side), F.col("n_shingles").alias(n), F.col("_first").alias(f"of_{side}")), side)
    left = F.ceil(F.lit(percent) * F.greatest("n", "m") / 100) - 1
    need = F.lit(percent) * (F.col("n") + F.col("m")) / (100 + percent) - left
    return pairs.where(F.size(F.array_intersect("of_a", "of_b")) + 1e-6 >= need).select("a", "b")


def similar_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85,
                      keep_text: bool = True) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths, and add to every row ``n_shingles``, the size of
    its set, ``component_id``, the smallest id reachable by links, and ``kept``, true
    for one row of each component.

    Texts that are null or have no word have no set and link with nothing: their
    component is their own id. Rows that repeat an id or a text are kept, each with
    its component. A null id is never the smallest unless all are null. Ids are
    whole numbers. Rows without a set are all kept. With ``keep_text`` false the result
    leaves out the texts, which saves storing and moving them. Input columns of the
    added names are replaced."""
    rows = df.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    frequent = _frequent_shingles(rows, "text", words)
    found = materialize(
        _with_sets(without(df, ["component_id", "kept", "_row"]), text_col, words, percent, frequent)
        .withColumn("_row", F.monotonically_increasing_id()).drop(*[] if keep_text else [text_col]), "shingle-sets")
    classes = materialize(
        found.where("_set is not null").groupBy("_set").agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).cast("long").alias("doc"), "_row")).alias("first"))
        .select("_set", "first.doc", "first._row"), "shingle-classes")

    with Scratch(df.sparkSession) as store:
        column = Window.partitionBy("shingle")
        heads = store(found.join(classes.select("_row"), "_row", "leftsemi").select("_set", "n_shingles", "_first"), "first-shingles")
        entries = (
            heads.select("_set", F.col("n_shingles").alias("n"), F.posexplode("_first").alias("at", "shingle"))
            .withColumns({"members": F.expr("bit_xor(xxhash64(_set))").over(column), "hub": F.min(F.struct("at", "_set", "n")).over(column), "texts": F.count("*").over(column)})
            .where("texts > 1")
            # Of columns with the same texts the first in the common order stands for all.
            .groupBy("_set", "n", "members").agg(F.min(F.struct("at", "hub")).alias("first"))
        )
        entries = store(entries.select("_set", "n", "first.at", "members", "first.hub"), "shingle-columns")

        links = lambda pairs: _links(store, df, id_col, text_col, words, classes, pairs, percent)
        to_hub = entries.where((F.col("_set") != F.col("hub._set")) & _room(percent, "n", "at", "hub.n", "hub.at"))
        hub_links = links(_candidates(to_hub.select(F.col("_set").alias("a"), F.col("hub._set").alias("b")), heads, percent))
        parts = connected_components(hub_links).withColumnRenamed("node", "_set")
        entries = store(entries.drop("hub").join(parts, "_set", "left").withColumn("component", F.coalesce("component", "_set")), "shingle-columns")
        x, y = entries.alias("x"), entries.alias("y")
        apart = F.expr("x.members = y.members AND x._set < y._set AND x.component <> y.component")
        rest = x.join(y, apart & _room(percent, "x.n", "x.at", "y.n", "y.at"))
        rest_links = links(_candidates(rest.select(F.col("x._set").alias("a"), F.col("y._set").alias("b")), heads, percent))
        parts = connected_components(hub_links.union(rest_links)).withColumnRenamed("node", "_set")

    named = classes.join(parts, "_set", "left").withColumn("component", F.coalesce("component", "_set"))
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "_row")).alias("first"))
    named = named.join(first, "component").select("_set", F.col("first.doc").alias("component_id"), F.col("first._row").alias("_kept"))
    return (
        found.join(named, "_set", "left")
        .withColumns({"component_id": F.coalesce("component_id", F.col(id_col).cast("long")), "kept": F.coalesce(F.col("_row") == F.col("_kept"), F.lit(True))})
        .drop("_set", "_row", "_first", "_kept")
    )
