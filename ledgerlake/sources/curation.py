"""Curated ledger tables: validated loads, document upserts and line appends.

* :func:`load_ledger_extract` reads one delivery with declared schemas,
  quarantines invalid rows with a reason, keeps the latest version of each
  document and one copy of each line, and writes the curated tables. Writes
  overwrite, so running twice on the same delivery gives the same tables.
* :func:`upsert_documents` merges document deliveries into a stored table with one
  row per move_id. Replays and reordering cannot change it, and a stopped run leaves
  the table as it was.
* :func:`append_lines` appends delivered journal lines whose line_id is not
  stored yet, into a table partitioned by company and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.io import Scratch, read_stored
from ledgerlake.sources.ledger import current_documents, scan_table, unique_lines
from ledgerlake.sources.schemas import SCHEMAS, TABLES

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("row", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)


def _key(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def _flag_invalid(table: str, df: DataFrame, raw: dict[str, DataFrame], stored: Scratch) -> DataFrame:
    """Adds ``reason``: why a row is invalid, or null when it is valid.

    Documents are too many to broadcast, but few lines name an unknown one. The ids of
    those are found first and stored, so that whole lines need no shuffle to meet them."""
    key = _key(table)
    reason = F.when(F.col(key).isNull(), F.lit(f"null {key}"))
    if table == "move_lines":
        unknown = stored(df.select("move_id").distinct().join(raw["moves"], "move_id", "left_anti"), "unknown-moves").toDF("_unknown_move")
        accounts = raw["accounts"].select(F.col("account_id").alias("_known_account")).filter(F.col("_known_account").isNotNull()).distinct()
        df = df.join(unknown, df.move_id == unknown._unknown_move, "left").join(
            accounts, df.account_id == accounts._known_account, "left"
        )
        reason = (
            reason.when(F.col("move_id").isNull() | F.col("_unknown_move").isNotNull(), F.lit("unknown move_id"))
            .when(F.col("_known_account").isNull(), F.lit("unknown account_id"))
        )
        return df.withColumn("reason", reason).drop("_unknown_move", "_known_account")
    if table == "moves":
        journals = raw["journals"].select(F.col("journal_id").alias("_known_journal")).filter(F.col("_known_journal").isNotNull()).distinct()
        df = df.join(journals, df.journal_id == journals._known_journal, "left")
        reason = reason.when(F.col("_known_journal").isNull(), F.lit("unknown journal_id"))
        return df.withColumn("reason", reason).drop("_known_journal")
    return df.withColumn("reason", reason)


def load_ledger_extract(
    spark: SparkSession, source_dir: str, out_dir: str, tables=TABLES, fmt: str = "parquet"
) -> DataFrame:
    """Load, validate and curate one delivery; return per-table row counts.

    Curated tables go to ``{out_dir}/curated/<table>``, invalid rows (with
    ``table_name`` and ``reason``) to ``{out_dir}/quarantine``.
    """
    raw = {t: scan_table(spark, source_dir, t, fmt) for t in tables}
    quarantine_path = f"{out_dir}/quarantine"
    counts = []
    invalid_rows = None
    with Scratch(spark) as stored:
        for table in tables:
            flagged = _flag_invalid(table, raw[table], raw, stored)
            valid = flagged.filter(F.col("reason").isNull()).drop("reason")
            invalid = flagged.filter(F.col("reason").isNotNull()).select(
                "reason", F.to_json(F.struct(*raw[table].columns)).alias("row"), F.lit(table).alias("table_name")
            )
            invalid_rows = invalid if invalid_rows is None else invalid_rows.unionByName(invalid)
            if table == "moves":
                kept = current_documents(valid)
            elif table == "move_lines":
                # Clustered by company and date (line_id splits a hot day), so each
                # file covers a date range and period filters skip files and row
                # groups by their min/max statistics.
                kept = unique_lines(valid).repartitionByRange("company_id", "date", "line_id")
            else:
                kept = valid
            kept.write.mode("overwrite").parquet(f"{out_dir}/curated/{table}")
            counts.append(table)
        # One write for the invalid rows of every table; a rerun replaces them.
        invalid_rows.write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    read = [raw[t].agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(t)) for t in counts]
    kept = [
        spark.read.parquet(f"{out_dir}/curated/{t}").agg(F.count(F.lit(1)).alias("rows_kept")).withColumn("table_name", F.lit(t))
        for t in counts
    ]
    quarantined = (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(quarantine_path)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_invalid"))
    )
    read_df = read[0]
    for df in read[1:]:
        read_df = read_df.unionByName(df)
    kept_df = kept[0]
    for df in kept[1:]:
        kept_df = kept_df.unionByName(df)
    return (
        read_df.join(kept_df, "table_name")
        .join(quarantined, "table_name", "left")
        .select(
            "table_name",
            "rows_read",
            "rows_kept",
            (F.col("rows_read") - F.col("rows_kept") - F.coalesce("rows_invalid", F.lit(0))).alias("rows_dropped"),
            F.coalesce("rows_invalid", F.lit(0)).cast("bigint").alias("rows_invalid"),
        )
    )


def _committed_version(spark: SparkSession, store: str) -> int:
    """The newest fully written version of a store; 0 if there is none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{store}/committed")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max([int(f.getPath().getName()) for f in fs.listStatus(path)], default=0) if fs.exists(path) else 0


def _commit_version(spark: SparkSession, store: str, version: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/committed/{version}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


def upsert_documents(spark: SparkSession, delivery: DataFrame, store: str) -> DataFrame:
    """Merge one delivery of document rows into the stored table, which has one row
    per move_id, the latest by write_date; return that table.

    The merged table is written as a new version and then committed by a record of
    its own. A run that stops halfway leaves the version before in force, and its
    successor writes the same version again. Merging a delivery twice, or deliveries
    in another order, gives the same table. Only one run may merge into a store at a
    time. Earlier versions stay for readers; drop them when none needs them."""
    version = _committed_version(spark, store) + 1
    merged = current_documents(current_document_table(spark, store).unionByName(delivery.select(*SCHEMAS["moves"].fieldNames())))
    merged.write.mode("overwrite").parquet(f"{store}/version={version}")
    _commit_version(spark, store, version)
    return current_document_table(spark, store)


def current_document_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents as of the last committed merge."""
    return read_stored(spark, f"{store}/version={_committed_version(spark, store)}", SCHEMAS["moves"])


#: Files that one append writes for a company and month at most.
FILES_PER_MONTH = 8


def append_lines(spark: SparkSession, delivery: DataFrame, store: str) -> DataFrame:
    """Append delivered lines whose line_id is not stored yet; return the
    stored table. The table is partitioned by company_id and month. No taxes are stored
    as an empty list, whether they come as one or as null."""
    fresh = (
        unique_lines(delivery)
        .withColumn("tax_ids", F.coalesce("tax_ids", F.array().cast("array<bigint>")))
        .withColumn("month", F.trunc("date", "month"))
    )
    stored = read_stored(spark, store, fresh.schema)
    # Copies are in the same month, so the months need no unique lines.
    touched = delivery.select("company_id", F.trunc("date", "month").alias("month")).distinct()
    same_month = (F.col("s.company_id").eqNullSafe(F.col("t.company_id"))) & (F.col("s.month").eqNullSafe(F.col("t.month")))
    stored_ids = stored.alias("s").join(touched.alias("t"), same_month, "left_semi").select("line_id")
    fresh = fresh.join(stored_ids, "line_id", "left_anti")
    # A month's lines go to a few files, also those of a busy month.
    spread = F.pmod(F.xxhash64("line_id"), F.lit(FILES_PER_MONTH))
    fresh.repartition("company_id", "month", spread).write.mode("append").partitionBy("company_id", "month").parquet(store)
    return stored_lines(spark, store)


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The stored lines in their declared columns."""
    lines = SCHEMAS["move_lines"]
    stored = read_stored(spark, store, T.StructType([*lines.fields, T.StructField("month", T.DateType())]))
    return stored.select(*lines.fieldNames())
