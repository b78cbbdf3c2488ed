"""Ledger and journal queries with their standard parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import balances, journals
from ledgerlake.sources.io import job_folder
from ledgerlake.sources.ledger import read_ledger

YEAR_2024 = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def general_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.general_ledger_daily(read_ledger(spark, data_dir), *YEAR_2024)


def general_ledger_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.general_ledger_monthly(read_ledger(spark, data_dir), *YEAR_2024)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.trial_balance(read_ledger(spark, data_dir), dt.date(2024, 9, 30))


def bank_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.bank_book(
        read_ledger(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    )


def account_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_extract(read_ledger(spark, data_dir), *YEAR_2024)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_statement(
        read_ledger(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    )


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.opening_balances(read_ledger(spark, data_dir), dt.date(2024, 1, 1))


def fiscal_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.fiscal_opening_balances(read_ledger(spark, data_dir), dt.date(2024, 7, 1))


def account_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_levels(read_ledger(spark, data_dir).accounts)


def ledger_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.ledger_subtotals(read_ledger(spark, data_dir), *YEAR_2024)


def journal_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.journal_daily(
        read_ledger(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    )


def journal_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.journal_monthly(read_ledger(spark, data_dir), *YEAR_2024)


def journal_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.journal_by_entry(
        read_ledger(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    )


def journal_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.journal_by_source(read_ledger(spark, data_dir), *YEAR_2024)


def entry_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.entry_vouchers(read_ledger(spark, data_dir), *YEAR_2024)


def journal_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.journal_subtotals(read_ledger(spark, data_dir))


def export_monthly_journal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.export_monthly_journal_files(
        read_ledger(spark, data_dir), spark, job_folder(spark, "monthly_journal_files")
    )


def trial_balance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.trial_balance_by_level(read_ledger(spark, data_dir), dt.date(2024, 9, 30))
