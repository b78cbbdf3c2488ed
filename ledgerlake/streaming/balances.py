"""Running account balances from journal lines arriving as a stream.

The stream drops re-delivered lines by line_id (streaming state) and keeps debit,
credit, line count and last date per document and account. Every batch then joins
those sums to the current documents and stores the balances of the posted ones, so lines that came
while their document was a draft count once it is posted, and stop counting when it
is cancelled. Each micro-batch replaces the stored sums with the aggregate state, so
a batch that is retried after a failure writes the same table again. Offsets and
state live under the checkpoint location, so a restarted query resumes where it
stopped without losing or double-counting lines.

Deduplication state holds every line_id seen, so unless the session names a
state store provider of its own the query uses the RocksDB provider, which
keeps state on executor disk (snapshotted to the checkpoint location) rather
than in the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.sources.io import read_stored
from ledgerlake.sources.schemas import SCHEMAS

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Switch to the RocksDB state store unless another provider was chosen.
    A query keeps the provider recorded in its checkpoint, so this only
    affects queries started fresh."""
    if spark.conf.get(STATE_STORE_CONF, HEAP_STORE) == HEAP_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STORE)


def sums_from_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of lines per document, company and account."""
    return (
        lines.select("line_id", "move_id", "company_id", "account_id", "date", "debit", "credit")
        .dropDuplicates(["line_id"])
        .groupBy("move_id", "company_id", "account_id")
        .agg(
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            F.count(F.lit(1)).alias("line_count"),
            F.max("date").alias("last_date"),
        )
    )


def posted_balances(sums: DataFrame, docs: DataFrame) -> DataFrame:
    """Balances per company and account over the posted documents."""
    posted = docs.filter(F.col("state") == "posted").select("move_id")
    return (
        sums.join(posted, "move_id")
        .groupBy("company_id", "account_id")
        .agg(
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            (total("debit") - total("credit")).cast("decimal(28,2)").alias("balance"),
            F.sum("line_count").alias("line_count"),
            F.max("last_date").alias("last_date"),
        )
    )


def run_account_balances(
    spark: SparkSession,
    lines_path: str,
    docs: DataFrame,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Consume every journal-line file available under ``lines_path`` and
    return the balances table (debit, credit, balance, line_count, last_date)."""
    use_disk_state(spark)
    stream = (
        spark.readStream.schema(SCHEMAS["move_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(lines_path)
    )

    sums_path = f"{table_path}-by-document"
    sums = sums_from_stream(stream)

    def update_balances() -> None:
        posted_balances(read_stored(spark, sums_path, sums.schema), docs).write.mode("overwrite").parquet(table_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sums_path)
        update_balances()

    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.lastProgress is None or not query.lastProgress.numInputRows:
        update_balances()  # no new lines, but documents may have changed state
    return spark.read.parquet(table_path)
