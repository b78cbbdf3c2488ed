"""Loading and streaming queries: curate one delivery of ledger tables, and
keep account balances from journal lines read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.io import job_folder
from ledgerlake.sources.curation import load_ledger_extract as curate
from ledgerlake.sources.ledger import read_ledger, scan_table
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.text_extract import read_text_extract, write_text_extract
from ledgerlake.streaming.balances import run_account_balances


def load_ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(spark, data_dir, job_folder(spark, "curated_ledger"))


def streaming_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "account_balances")
    docs = read_ledger(spark, data_dir, tables=("moves",)).docs
    return run_account_balances(
        spark, f"{data_dir.rstrip('/')}/move_lines.parque[t]", docs, f"{folder}/table", f"{folder}/checkpoint"
    )


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines written as a text extract and read back; unreadable records are stored beside it."""
    folder = job_folder(spark, "text_extract")
    write_text_extract(scan_table(spark, data_dir, "move_lines"), f"{folder}/records")
    lines, unreadable = read_text_extract(spark, f"{folder}/records", SCHEMAS["move_lines"])
    unreadable.write.parquet(f"{folder}/unreadable")
    return lines
