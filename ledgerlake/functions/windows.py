"""Running totals and row numbers that do not put a whole key on one task.

A few accounts (payables, VAT, bank) hold most of the lines, and one account
on one day (an opening entry, a bulk load) may hold a large share of them. A
window partitioned by account, or by account and day, would sort such a group
on a single task. Both helpers here range-partition the rows on (keys, order)
instead, so even one key holding most rows is spread evenly over many tasks,
and fix the partition of every row by writing them once as Parquet under the
shared checkpoint folder. Each (partition, key) run is then finished locally and corrected by a
tiny aggregate with one row per partition and key: the count (row numbers) or
total (running totals) of the same key in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.io import materialize


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str | Column,
    out: str,
    dtype: T.DataType = T.DecimalType(28, 2),
) -> DataFrame:
    """Add ``out`` = cumulative sum of ``value`` per ``keys`` in ``order`` (ROWS
    frame, current row included; ``order`` should be a total order).

    The rows are range-partitioned on (keys, order) and written once under the
    shared checkpoint folder with their partition id, so each row's partition
    stays fixed if executors are lost. The window then runs per
    (partition, key) - no group is larger than one range partition - and every
    row adds the total of its key in earlier partitions. The result equals one
    window over ``keys`` ordered by ``order``.
    """
    val = F.col(value) if isinstance(value, str) else value
    # The keys travel as one struct: never null itself and equal when its
    # fields are (nulls included), so the window's partitioning also serves
    # the join that adds the offsets.
    positioned = materialize(
        df.withColumn("_rt_value", val)
        .withColumn("_rt_key", F.struct(*keys))
        .repartitionByRange(*keys, *order)
        .withColumn("_rt_part", F.spark_partition_id()),
        "running_total",
    )
    within = (
        Window.partitionBy("_rt_part", "_rt_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = Window.partitionBy("_rt_key").orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_rt_part", "_rt_key")
        .agg(F.sum("_rt_value").alias("_rt_chunk"))
        .withColumn("_rt_offset", F.coalesce(F.sum("_rt_chunk").over(earlier), F.lit(0)))
        .drop("_rt_chunk")
    )
    return (
        positioned.withColumn("_rt_within", F.sum("_rt_value").over(within))
        .join(offsets, ["_rt_part", "_rt_key"])
        .withColumn(out, (F.col("_rt_offset") + F.col("_rt_within")).cast(dtype))
        .drop("_rt_value", "_rt_within", "_rt_offset", "_rt_part", "_rt_key")
    )


def number_rows(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out`` = row number from 1 per ``keys`` in ``order`` (a total order).

    Skew-proof: the rows are range-partitioned and sorted on (keys, order), so
    even one key holding most rows is spread evenly over many tasks. Each row's
    position comes from ``monotonically_increasing_id`` (consecutive within a
    sorted partition); the positioned rows are written once under the shared
    checkpoint folder so positions stay fixed if executors are lost. A row's
    number is its offset within its (partition, key) run plus the count of rows
    of the same key in earlier partitions - a tiny aggregate with one row per
    partition and key. Null is a key value like any other.
    """
    positioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_nr_part", F.spark_partition_id())
        .withColumn("_nr_pos", F.monotonically_increasing_id())
        .withColumn("_nr_key", F.struct(*keys)),  # one struct, so that null keys join too
        "row_numbers",
    )
    runs = positioned.groupBy("_nr_part", "_nr_key").agg(
        F.min("_nr_pos").alias("_nr_first"), F.count(F.lit(1)).alias("_nr_rows")
    )
    earlier = Window.partitionBy("_nr_key").orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_nr_before", F.coalesce(F.sum("_nr_rows").over(earlier), F.lit(0))).drop("_nr_rows")
    return (
        positioned.join(runs, ["_nr_part", "_nr_key"])
        .withColumn(out, (F.col("_nr_before") + F.col("_nr_pos") - F.col("_nr_first") + 1).cast("bigint"))
        .drop("_nr_part", "_nr_key", "_nr_pos", "_nr_first", "_nr_before")
    )
