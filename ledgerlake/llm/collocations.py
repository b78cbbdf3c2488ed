"""Mining collocations: phrases whose words occur together more than apart.

Frequent phrases are found as Toivonen does it. A sample proposes phrases. A pass over
all texts counts these and their border exactly: all other phrases whose parts are
proposed. Border phrases that turn out frequent may have longer frequent phrases around
them, so further passes count what they open, until none is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.phrase_counts import LONGEST, count_codes, count_phrases, phrase_set
from ledgerlake.llm.shuffles import released_shuffles
from ledgerlake.sources.io import Scratch, materialize

#: Texts in the sample that proposes phrases.
SAMPLE_SHARE = 0.125
#: Which part of a phrase's expected number in the sample suffices to propose it.
LOWERED = 0.5


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(grp, phrase, words, f): all phrases of 1 to 4 words that occur ``least`` times
    in a group's texts, and the number of its words as an empty phrase of 0 words.

    The sample only decides what is counted in which pass, never the result."""
    spark = texts.sparkSession
    texts = texts.withColumn("sampled", F.rand(7) < SAMPLE_SHARE)
    # Where a phrase occurs this often in the sample, it counts as frequent for now.
    weight = -(-least // max(2, round(least * SAMPLE_SHARE * LOWERED)))

    def words_and_sample(phrases, sampled):
        yield 1, phrases.codes[0]
        for there, code in zip(phrases.there[1:], phrases.codes[1:]):
            yield weight, code[there & sampled]

    known, before = phrase_set(count_codes(texts, words_and_sample).where(F.col("f") >= least)), None
    frequent = known.copy()
    while True:
        held = spark.sparkContext.broadcast((known, before))

        def border(phrases, sampled, held=held):
            known, before = held.value
            opened = phrases.opened_by(known)
            if before is not None:  # the passes before have counted these
                opened = [now & ~old for now, old in zip(opened, phrases.opened_by(before))]
            for there, code in zip(opened, phrases.codes[1:]):
                yield 1, code[there]

        with Scratch(spark) as scratch:
            found = scratch(count_codes(texts, border).where(F.col("f") >= least), "phrases-border")
            frequent |= phrase_set(found)
            grown = known | phrase_set(found.where("code >= 0"))  # the longest phrases open no others
        held.unpersist()
        if (grown == known).all():
            break
        known, before = grown, known
    return materialize(count_phrases(texts, frequent).where((F.col("f") >= least) | (F.col("words") == 0)), "phrases")


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(df: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000) -> DataFrame:
    """Each group's ``top`` phrases of 2 to 4 words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, which must occur ``least`` times. Of the cuts of a phrase in
    two, the one with the lowest score counts: 2,000,000 a / (l + r), rounded down, where
    ``l`` and ``r`` count its parts; the shortest first part wins ties. A phrase is left
    out if a longer one around it occurs at least 0.8 times as often. ``n`` is the number
    of the group's words. Ranks go by score, a and phrase. Letters A-Z count as lower
    case; null is the group ``und``, and null or empty texts hold no phrases."""
    texts = df.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    with released_shuffles(df.sparkSession):
        counts = frequent_phrases(texts, least)
    split = F.split("phrase", " ")
    candidates = counts.where("words >= 2").withColumn("w", split)

    # Every shorter phrase of two words or more within a candidate, with the largest count around it.
    spans = F.array(*[F.struct(F.lit(length).alias("length"), F.lit(start).alias("start"))
                      for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)])
    inner = (
        candidates.where("words > 2").withColumn("s", F.explode(spans))
        .where((F.col("s.length") < F.col("words")) & (F.col("s.start") + F.col("s.length") - 1 <= F.col("words")))
        .groupBy("grp", _part(F.col("w"), F.col("s.start"), F.col("s.length")).alias("phrase")).agg(F.max("f").alias("around"))
    )
    kept = candidates.join(inner, ["grp", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < 80 * F.col("f")))

    parts = counts.where("words between 1 and 3")
    side = lambda name: parts.select(F.col("grp"), F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    cuts = (
        kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .select("grp", "phrase", F.col("f").alias("a"), "k", _part(F.col("w"), F.lit(1), F.col("k")).alias("l_part"),
                _part(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("r_part"))
        .join(side("l"), ["grp", "l_part"]).join(side("r"), ["grp", "r_part"])
        .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
    )
    lowest = cuts.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("grp", F.col("f").alias("n"))
    return best.join(totals, "grp").select(
        F.col("grp").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
