"""Queries producing printable data: labels, amounts in words, checks and
bank transfer instructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import printing
from ledgerlake.sources.io import job_folder
from ledgerlake.sources.ledger import read_ledger, scan_table


def label_journal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.label_journal_items(read_ledger(spark, data_dir))


def label_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.label_document_dates(read_ledger(spark, data_dir).docs)


def spell_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.spell_payment_amounts(read_ledger(spark, data_dir).payments)


def check_amount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.check_amount_lines(read_ledger(spark, data_dir).payments)


def check_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.check_vouchers(read_ledger(spark, data_dir))


def bank_transfer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.bank_transfer_rows(read_ledger(spark, data_dir), scan_table(spark, data_dir, "bank_accounts"))


def write_transfer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = printing.bank_transfer_rows(read_ledger(spark, data_dir), scan_table(spark, data_dir, "bank_accounts"))
    return printing.write_transfer_file(spark, rows, job_folder(spark, "transfer_files"))


def reconcile_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return printing.reconcile_candidates(read_ledger(spark, data_dir), "00")
