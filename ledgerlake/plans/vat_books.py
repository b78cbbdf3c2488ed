"""VAT book queries for the year 2024 over all purchase and sales journals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import vat_books
from ledgerlake.sources.ledger import read_ledger

PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def purchase_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.purchase_book(read_ledger(spark, data_dir), *PERIOD)


def petty_cash_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.petty_cash_book(read_ledger(spark, data_dir), *PERIOD)


def purchase_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.purchase_book_summary(vat_books.purchase_book(read_ledger(spark, data_dir), *PERIOD))


def sales_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.sales_book(read_ledger(spark, data_dir), *PERIOD)


def sales_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.sales_book_summary(vat_books.sales_book(read_ledger(spark, data_dir), *PERIOD))


def sales_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.sales_daily_digest(vat_books.sales_book(read_ledger(spark, data_dir), *PERIOD))


def number_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vat_books.number_book_rows(vat_books.purchase_book(read_ledger(spark, data_dir), *PERIOD))
