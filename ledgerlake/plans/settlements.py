"""Settlement groups and the cash flow traced through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import settlements
from ledgerlake.sources.ledger import read_ledger


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_groups(read_ledger(spark, data_dir))


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.cash_flow_statement(read_ledger(spark, data_dir))
