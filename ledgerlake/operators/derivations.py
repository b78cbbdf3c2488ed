"""Derived records: values copied between tables and generated entries.

Each update of a single record in an interactive system becomes a job that
returns the new rows for all records at once; generated entries are persisted
with an anti-join on a deterministic key, so rerunning adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.sources.io import read_stored
from ledgerlake.sources.ledger import Ledger


def propagate_bank_refs(L: Ledger) -> DataFrame:
    """Each document's bank reference, taken from its own payment when that
    one is filled (non-empty after trimming), else the document's own."""
    refs = (
        L.payments.filter(F.length(F.trim(F.coalesce("bank_ref", F.lit("")))) > 0)
        .groupBy("move_id")
        .agg(F.min_by("bank_ref", "payment_id").alias("payment_ref"))
    )
    return L.docs.select("move_id", "bank_ref").join(refs, "move_id", "left").select(
        "move_id", F.coalesce("payment_ref", "bank_ref").alias("bank_ref")
    )


def backfill_tax_regime(L: Ledger) -> DataFrame:
    """Tax regime of vendor documents and receipts (and the receipt's fiscal
    position) taken from the supplier."""
    p = L.partners.select("partner_id", "tax_regime", "fiscal_position")
    docs = (
        L.docs.filter(F.col("move_type").isin("in_invoice", "in_refund"))
        .select("move_id", "partner_id")
        .join(p, "partner_id", "left")
        .select(
            F.lit("document").alias("kind"),
            F.col("move_id").alias("id"),
            "tax_regime",
            F.lit(None).cast("string").alias("fiscal_position"),
        )
    )
    receipts = (
        L.receipts.select("receipt_id", F.col("supplier_id").alias("partner_id"))
        .join(p, "partner_id", "left")
        .select(F.lit("receipt").alias("kind"), F.col("receipt_id").alias("id"), "tax_regime", "fiscal_position")
    )
    return docs.unionByName(receipts)


def capitalizable_bills(docs: DataFrame) -> DataFrame:
    """Posted vendor bills without a posted capitalization entry."""
    posted_ids = docs.filter(F.col("state") == "posted").select(F.col("move_id").alias("capitalized_move_id"))
    bills = docs.filter((F.col("state") == "posted") & (F.col("move_type") == "in_invoice"))
    done = bills.join(posted_ids, "capitalized_move_id", "left_semi").select("move_id")
    return bills.join(done, "move_id", "left_anti").select("move_id", "partner_id", "company_id", "date")


def capitalization_entries(L: Ledger, entry_date: dt.date) -> DataFrame:
    """Two lines per capitalizable bill: debit the supplier's payable account,
    credit the company's capitalization account, for the bill's payable credits."""
    journals = (
        L.journals.filter(F.col("capitalization_account_id").isNotNull())
        .groupBy("company_id")
        .agg(F.min_by(F.struct("journal_id", "capitalization_account_id"), "journal_id").alias("j"))
        .select("company_id", F.col("j.journal_id").alias("journal_id"), F.col("j.capitalization_account_id").alias("cap_account"))
    )
    bills = capitalizable_bills(L.docs).join(journals, "company_id")
    payable = L.partners.select("partner_id", F.col("payable_account_id").alias("payable_account"))
    bills = bills.join(payable, "partner_id")
    credits = (
        L.lines.select("move_id", "account_id", "credit")
        .join(bills.select("move_id", F.col("payable_account").alias("account_id")), ["move_id", "account_id"], "left_semi")
        .groupBy("move_id")
        .agg(total("credit").alias("amount"))
        .filter(F.col("amount") > 0)
    )
    rows = bills.join(credits, "move_id")
    sides = F.array(
        F.struct(F.lit("debit").alias("side"), F.col("payable_account").alias("account_id")),
        F.struct(F.lit("credit").alias("side"), F.col("cap_account").alias("account_id")),
    )
    return rows.select(
        F.col("move_id").alias("bill_move_id"), "journal_id", "partner_id", "amount", F.explode(sides).alias("s")
    ).select(
        "bill_move_id",
        F.col("s.side").alias("side"),
        "journal_id",
        F.col("s.account_id").alias("account_id"),
        "partner_id",
        F.lit(entry_date).alias("date"),
        "amount",
    )


def append_entries(spark: SparkSession, new: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append rows whose key is not stored yet at ``path`` (Parquet) and return
    the stored table. Rerunning with the same rows adds nothing."""
    stored = read_stored(spark, path, new.schema)
    new.join(stored.select(*key), key, "left_anti").write.mode("append").parquet(path)
    return read_stored(spark, path, new.schema)


def mark_capitalized_paid(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Documents with payment_state 'paid' for every capitalized bill."""
    paid = entries.select(F.col("bill_move_id").alias("move_id")).distinct().withColumn("_paid", F.lit(True))
    return docs.join(paid, "move_id", "left").withColumn(
        "payment_state", F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("payment_state"))
    ).drop("_paid")
