"""Cost reports by vendor invoice: one row per billed product line, ordinary
and petty cash, refunds negated, and their breakdown by project, supplier and
month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.ledger import Ledger

WITHHOLDING_PRODUCT_CODE = "ISR RETENCIONES"


def costs_by_invoice(L: Ledger) -> DataFrame:
    """Billed product lines of posted vendor documents, less the income-tax
    withholding item and products excluded from costs."""
    docs = L.docs.filter((F.col("state") == "posted") & F.col("move_type").isin("in_invoice", "in_refund")).select(
        "move_id",
        "move_type",
        F.col("date").alias("doc_date"),
        F.col("partner_id").alias("doc_partner"),
        F.col("project_id").alias("doc_project"),
    )
    products = L.products.select(
        "product_id", F.col("code").alias("product_code"), F.col("exclude_from_costs").alias("_no_cost")
    )
    receipts = L.receipts.select("receipt_id", F.col("date").alias("receipt_date"))
    vats = L.partners.select(F.col("partner_id").alias("doc_partner"), "vat")
    lines = (
        L.lines_where(F.col("display_type") == "product")
        .select("line_id", "move_id", "product_id", "project_id", "receipt_id", "label", "quantity", "price_unit", "price_total")
        .join(docs, "move_id")
        .join(products, "product_id", "left")
        .filter(~F.coalesce(F.col("product_code") == WITHHOLDING_PRODUCT_CODE, F.lit(False)))
        .filter(~F.coalesce(F.col("_no_cost"), F.lit(False)))
        .join(receipts, "receipt_id", "left")
        .join(vats, "doc_partner", "left")
    )
    petty = F.col("receipt_id").isNotNull()
    return lines.select(
        "line_id",
        F.when(petty, F.lit("petty_cash")).otherwise(F.lit("invoice")).alias("source"),
        F.coalesce("project_id", "doc_project").alias("project_id"),
        F.when(petty, F.col("receipt_date")).otherwise(F.col("doc_date")).alias("date"),
        F.col("doc_partner").alias("partner_id"),
        "vat",
        "product_id",
        "label",
        "quantity",
        "price_unit",
        F.when(F.col("move_type") == "in_refund", -F.col("price_total")).otherwise(F.col("price_total")).cast("decimal(18,2)").alias("total"),
    )


def cost_breakdown(costs: DataFrame) -> DataFrame:
    """Costs per (project, supplier, month), per project, and in total; a null
    project is its own group."""
    grouped = (
        costs.withColumn("month", F.trunc("date", "month"))
        .groupingSets(
            [["project_id", "partner_id", "month"], ["project_id"], []],
            "project_id",
            "partner_id",
            "month",
        )
        .agg(
            F.sum("total").cast("decimal(28,2)").alias("total"),
            F.count(F.lit(1)).alias("line_count"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 3, "project").otherwise("total")
    return grouped.select(level.alias("level"), "project_id", "partner_id", "month", "total", "line_count")
