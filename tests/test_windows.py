"""Row numbers and running totals equal a plain window, also when one key
holds most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.windows import number_rows, running_total


def skewed(spark):
    # key 1 holds 80% of the rows; days repeat so ties are broken by id
    return (
        spark.range(0, 6000, numPartitions=7)
        .withColumn("key", F.when(F.col("id") < 4800, F.lit(1)).otherwise(F.col("id") % 5))
        .withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 37).cast("int")))
        .withColumn("amount", (F.col("id") % 13 - 6).cast("decimal(18,2)"))
    )


def test_number_rows_match_window(spark):
    df = skewed(spark)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("day", "id")))
    got = number_rows(df, ["key"], ["day", "id"], "n")
    assert sorted(got.select("id", "n").collect()) == sorted(expected.select("id", "n").collect())


def test_running_total_matches_window(spark):
    df = skewed(spark)
    w = Window.partitionBy("key").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.withColumn("t", F.sum("amount").over(w).cast("decimal(28,2)"))
    got = running_total(df, ["key"], ["day", "id"], "amount", "t")
    assert sorted(got.select("id", "t").collect()) == sorted(expected.select("id", "t").collect())


def test_running_total_with_one_hot_day_and_null_keys(spark):
    # one (key, day) holds 80% of the rows; some keys are null
    df = (
        spark.range(0, 5000, numPartitions=5)
        .withColumn("key", F.when(F.col("id") < 4000, F.lit(1)).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3))
        .withColumn("day", F.when(F.col("id") < 4000, F.lit("2024-01-01").cast("date")).otherwise(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 11).cast("int"))))
        .withColumn("amount", (F.col("id") % 17 - 8).cast("decimal(18,2)"))
    )
    w = Window.partitionBy("key").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.withColumn("t", F.sum("amount").over(w).cast("decimal(28,2)"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = running_total(df, ["key"], ["day", "id"], "amount", "t")
        assert got.count() == 5000
        assert sorted(got.select("id", "t").collect()) == sorted(expected.select("id", "t").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_one_hot_key_is_spread_over_many_partitions(spark, monkeypatch):
    import ledgerlake.functions.windows as windows

    written = {}
    real = windows.materialize

    def keep(df, name):
        written[name] = real(df, name)
        return written[name]

    monkeypatch.setattr(windows, "materialize", keep)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        running_total(skewed(spark), ["key"], ["day", "id"], "amount", "t").count()
        number_rows(skewed(spark), ["key"], ["day", "id"], "n").count()
        hot_total = written["running_total"].filter("_rt_key.key = 1").select("_rt_part").distinct().count()
        hot_rows = written["row_numbers"].filter("key = 1").select("_nr_part").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # key 1 holds 80% of the rows: it must span most of the 16 range partitions
    assert hot_total >= 8 and hot_rows >= 8
