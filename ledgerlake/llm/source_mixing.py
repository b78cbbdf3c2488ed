"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, twice over if it may repeat.
A document's virtual finish time is the words its source has sent by then over the
source's target. Sorted by that time, all sources advance in step with their targets. At
time 1 each has sent its target and the total budget is spent, so the mix ends there; the
documents under way are cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import unused, without
from ledgerlake.sources.io import materialize

#: A source's shuffled order is summed in so many slices, so no task holds a source.
SLICES = 4096
#: Between the end of a word and what follows it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def count_words(text: Column) -> Column:
    """Words between white space (space and the control characters 9 to 13); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order take ``weights`` in turn and divide ``share`` times the whole
    size by them. No target exceeds ``most`` times the source's size; what is over
    goes to the others by weight. Sources fill up in order of size over weight, so
    running sums give the level at which the rest stop. One row per source."""
    place = F.row_number().over(Window.orderBy("source")) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.lit(float(most)) * F.col("source_size")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    before = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("fills_at", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("stop", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("stop"), F.col("cap"))).alias("target"))
    )


def mix_sources(df: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Add to every row its source's ``source_size`` and ``target``, the ``parts`` of it
    that the mix takes, ``taken``, their words in total, and ``finish``, the virtual time
    at which the first part ends (null if none is taken).

    ``parts`` has an element (finish, words) for each of up to ``most`` copies. All but
    the last document of a source are taken whole, so each source reaches its target to
    the word. ``size_col`` holds sizes in words, null for 0. Null is a source of its own
    and comes last in order. The order depends on ids, sizes and ``seed`` alone, so reruns
    agree. Rows that repeat an id, source and size are taken alike. Input columns of the
    added names are replaced."""
    df = without(df, ["source_size", "target", "parts", "taken", "finish"])
    of = F.struct(F.col(source_col).isNull().alias("unnamed"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    row = F.struct(of.alias("source"), F.col(id_col).alias("id"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"))
    turn = F.xxhash64(F.lit(seed), F.col("row.id"))
    queue = materialize(df.select(row.alias("row")).groupBy("row").agg(F.count("*").alias("rows")).select(
        "row", "rows", F.col("row.source").alias("source"), (F.col("row.size") * F.col("rows")).alias("words"),
        turn.alias("turn"), F.shiftright(turn, 52).alias("slice")), "mixing-queue")
    slices = queue.groupBy("source", "slice").agg(F.sum("words").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = materialize(source_targets(sizes, list(weights), share, most), "mixing-targets")

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "slice").orderBy("turn", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def part(copy):
        begin = F.col("sent") - F.col("words") + copy * F.col("source_size")
        words = F.least("words", F.round("target").cast("long") - begin)
        return F.when(words > 0, F.struct(((begin + words) / F.col("target")).alias("finish"), F.floor(words / F.col("rows")).alias("words")))

    parts = (
        queue.withColumn("sent", F.sum("words").over(within)).join(starts, ["source", "slice"]).join(targets, "source")
        .withColumn("sent", F.col("sent") + F.col("start"))
        .select("row", "source_size", "target", F.array_compact(F.array(*[part(copy) for copy in range(most)])).alias("parts"))
    )
    key = unused(df, "row")
    return (
        df.withColumn(key, row).join(parts.withColumnRenamed("row", key), key).drop(key)
        .withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"]))
        .withColumn("finish", F.try_element_at("parts", F.lit(1))["finish"])
    )


def in_mixed_order(mixed: DataFrame, size_col: str, text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it is taken, sorted by finish time over all
    partitions. The text of a part ends after the words taken."""
    part = unused(mixed, "part")
    words = F.col(part)["words"]
    cut = F.array_join(F.slice(F.split(text_col, WORD_END), F.lit(1), words.cast("int")), "")
    return (
        mixed.withColumn(part, F.explode("parts")).withColumn(text_col, F.when(words < F.col(size_col), cut).otherwise(F.col(text_col)))
        .orderBy(F.col(part)["finish"]).drop(part)
    )
