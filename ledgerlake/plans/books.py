"""Queries over documents for the VAT books: codes, small-taxpayer tests,
exchange factors, line taxes and the purchase and sales registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import documents, fx, partners, registers, taxes
from ledgerlake.sources.ledger import read_ledger


def classify_purchase_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.classify_purchase_docs(read_ledger(spark, data_dir))


def classify_sales_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.classify_sales_docs(read_ledger(spark, data_dir))


def drop_removed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.drop_removed_series(read_ledger(spark, data_dir).docs).select("move_id", "series")


def mask_cancelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.mask_cancelled_sales(read_ledger(spark, data_dir))


def small_taxpayer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.small_taxpayer_flags(read_ledger(spark, data_dir))


def net_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.net_line_prices(read_ledger(spark, data_dir))


def drop_internal_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_ledger(spark, data_dir).docs.filter(F.col("move_type").isin(*documents.VENDOR_TYPES))
    return documents.drop_internal_reversals(docs).select("move_id", "move_type")


def backdated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.backdated_postings(read_ledger(spark, data_dir), lag_days=30)


def vat_from_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.invoice_vat_split(read_ledger(spark, data_dir))


def cancel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_ledger(spark, data_dir).docs
    return documents.cancel_documents(docs, documents.june_2024_posted_sales(docs))


def fx_asof_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    L = read_ledger(spark, data_dir)
    return fx.fx_asof_factors(L.docs, L.rates)


def fx_latest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    L = read_ledger(spark, data_dir)
    return fx.fx_latest_factors(L.docs, L.rates)


def converted_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxes.converted_line_totals(read_ledger(spark, data_dir))


def line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    L = read_ledger(spark, data_dir)
    return taxes.line_taxes(L.lines_where(F.col("display_type") == "product"), L.taxes)


def purchase_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.purchase_register(read_ledger(spark, data_dir))


def sales_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.sales_register(read_ledger(spark, data_dir))


def purchase_register_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.register_by_month(registers.purchase_register(read_ledger(spark, data_dir)))


def sales_register_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.register_by_month(
        registers.sales_register(read_ledger(spark, data_dir)),
        ["goods_base", "goods_tax", "service_base", "service_tax"],
    )


def foreign_trade_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.foreign_trade_amounts(read_ledger(spark, data_dir))


def filter_partner_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    L = read_ledger(spark, data_dir)
    return partners.filter_partner_tree(registers.purchase_register(L), L.partners)


def register_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.register_breakdown(read_ledger(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.register_totals(read_ledger(spark, data_dir))
