"""Document-level rules of the VAT books: book codes, small-taxpayer tests,
removed series, cancelled-sale masking, net prices and internal reversals.

All of them are narrow projections of the current documents, joined to the
partner dimension where needed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.ledger import Ledger

VENDOR_TYPES = ("in_invoice", "in_refund")
CUSTOMER_TYPES = ("out_invoice", "out_refund")
SMALL_REGIME = "small_taxpayer_withholding"
SMALL_PHRASE = "pequeño contribuyente"


def contains_ci(col: Column, text: str) -> Column:
    """Case-insensitive containment; null text gives false."""
    return F.coalesce(F.lower(col).contains(text.lower()), F.lit(False))


def purchase_doc_code(move_type: Column, invoice_type: Column, tax_regime: Column) -> Column:
    """FACT, ND, FESP, FCAM, FEXP for vendor bills, NC for vendor refunds, plus
    ' PEQ' under small-taxpayer withholding."""
    base = (
        F.when(move_type == "in_refund", "NC")
        .when(invoice_type == "nota_debito", "ND")
        .when(invoice_type == "special_invoice", "FESP")
        .when(invoice_type == "cambiaria", "FCAM")
        .when(invoice_type == "cambiaria_exp", "FEXP")
        .otherwise("FACT")
    )
    return F.when(F.coalesce(tax_regime == SMALL_REGIME, F.lit(False)), F.concat(base, F.lit(" PEQ"))).otherwise(base)


def classify_purchase_docs(L: Ledger) -> DataFrame:
    """Book code and sign of every posted vendor document."""
    return L.docs.filter(
        (F.col("state") == "posted") & F.col("move_type").isin(*VENDOR_TYPES)
    ).select(
        "move_id",
        purchase_doc_code(F.col("move_type"), F.col("invoice_type"), F.col("tax_regime")).alias("doc_code"),
        F.when(F.col("move_type") == "in_refund", F.lit(-1)).otherwise(F.lit(1)).alias("sign"),
    )


def sales_doc_code(docs: DataFrame, partners: DataFrame) -> DataFrame:
    """Adds doc_code and sign to customer documents (any state)."""
    refund = F.col("move_type") == "out_refund"
    base = (
        F.when(refund & (F.col("invoice_type") == "credito_exp"), "NCEXP")
        .when(refund & (F.col("amount_untaxed") >= 0), "NC")
        .when(refund, "ND")
        .when(F.col("invoice_type") == "special_invoice", "FESP")
        .when(F.col("invoice_type") == "cambiaria", "FCAM")
        .when(F.col("invoice_type") == "cambiaria_exp", "FEXP")
        .otherwise("FACT")
    )
    sign = F.when(refund & ((F.col("invoice_type") == "credito_exp") | (F.col("amount_untaxed") >= 0)), F.lit(-1)).otherwise(F.lit(1))
    small = F.coalesce(F.col("_partner_regime") == SMALL_REGIME, F.lit(False))
    return (
        docs.join(
            partners.select(F.col("partner_id"), F.col("tax_regime").alias("_partner_regime")),
            "partner_id",
            "left",
        )
        .withColumn("doc_code", F.when(small, F.concat(base, F.lit(" PEQ"))).otherwise(base))
        .withColumn("sign", sign)
        .drop("_partner_regime")
    )


def classify_sales_docs(L: Ledger) -> DataFrame:
    """Book code and sign of every customer document in any state."""
    docs = L.docs.filter(F.col("move_type").isin(*CUSTOMER_TYPES))
    return sales_doc_code(docs, L.partners).select("move_id", "doc_code", "sign")


def is_removed_series(series: Column) -> Column:
    """A series marked removed: exactly two '*'-separated parts, the second 'REMOVE'."""
    parts = F.split(series, r"\*")
    return F.coalesce((F.size(parts) == 2) & (F.element_at(parts, 2) == "REMOVE"), F.lit(False))


def drop_removed_series(docs: DataFrame) -> DataFrame:
    return docs.filter(~is_removed_series(F.col("series")))


def mask_cancelled_sales(L: Ledger) -> DataFrame:
    """Customer documents with cancelled ones shown as ANULADA, empty tax id and zero amounts."""
    cancelled = F.col("state") == "cancel"
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        L.docs.filter(F.col("move_type").isin(*CUSTOMER_TYPES))
        .join(L.partners.select("partner_id", F.col("name").alias("p_name"), F.col("vat").alias("p_vat")), "partner_id", "left")
        .select(
            "move_id",
            "state",
            F.when(cancelled, F.lit("ANULADA")).otherwise(F.col("p_name")).alias("customer"),
            F.when(cancelled, F.lit("")).otherwise(F.col("p_vat")).alias("vat"),
            F.when(cancelled, zero).otherwise(F.col("amount_untaxed")).alias("amount_untaxed"),
            F.when(cancelled, zero).otherwise(F.col("amount_total")).alias("amount_total"),
        )
    )


def small_taxpayer_flags(L: Ledger) -> DataFrame:
    """The four small-taxpayer tests of every vendor document."""
    p = L.partners.select(
        "partner_id",
        F.col("tax_regime").alias("p_regime"),
        F.col("fiscal_position").alias("p_position"),
    )
    return (
        L.docs.filter(F.col("move_type").isin(*VENDOR_TYPES))
        .join(p, "partner_id", "left")
        .select(
            "move_id",
            F.coalesce(F.col("tax_regime") == SMALL_REGIME, F.lit(False)).alias("by_document"),
            F.coalesce(F.col("p_regime") == SMALL_REGIME, F.lit(False)).alias("by_partner"),
            contains_ci(F.col("p_position"), "peque").alias("by_position_word"),
            contains_ci(F.col("p_position"), SMALL_PHRASE).alias("by_position_phrase"),
        )
    )


def discount_factor(discount: Column) -> Column:
    """1 - discount / 100 as an exact decimal (null discount = 0)."""
    return (F.lit(1) - F.coalesce(discount, F.lit(0)) * F.lit(Decimal("0.01"))).cast("decimal(10,6)")


def net_price(price_unit: Column, discount: Column) -> Column:
    """Unit price less its percentage discount (null discount = 0), half-up to 4 decimals."""
    return F.round(price_unit * discount_factor(discount), 4).cast("decimal(18,4)")


def net_line_prices(L: Ledger) -> DataFrame:
    """Net unit price of each product line, negated on credit notes."""
    lines = L.lines_where(F.col("display_type") == "product").select("line_id", "move_id", "price_unit", "discount")
    docs = L.docs.select("move_id", "move_type")
    refund = F.col("move_type").isin("in_refund", "out_refund")
    return lines.join(docs, "move_id").select(
        "line_id",
        F.when(refund, -net_price(F.col("price_unit"), F.col("discount")))
        .otherwise(net_price(F.col("price_unit"), F.col("discount")))
        .cast("decimal(18,4)")
        .alias("net_price"),
    )


def internal_reversal_ids(docs: DataFrame) -> DataFrame:
    """move_id of every vendor document that is an internal credit note or is
    reversed by one (one row per id)."""
    vendor = docs.filter(F.col("move_type").isin(*VENDOR_TYPES))
    notes = vendor.filter(F.col("is_internal_credit_note"))
    return (
        notes.select("move_id")
        .unionByName(notes.filter(F.col("reversed_move_id").isNotNull()).select(F.col("reversed_move_id").alias("move_id")))
        .distinct()
    )


def drop_internal_reversals(docs: DataFrame) -> DataFrame:
    """Documents left after removing internal credit notes and the bills they reverse."""
    return docs.join(internal_reversal_ids(docs), "move_id", "left_anti")


def backdated_postings(L: Ledger, lag_days: int = 30) -> DataFrame:
    """Posted documents written more than ``lag_days`` days after their accounting date."""
    late = F.datediff(F.to_date("write_date"), F.col("date"))
    return (
        L.docs.filter(F.col("state") == "posted")
        .select("move_id", "company_id", "journal_id", "date", "write_date", late.cast("int").alias("days_late"))
        .filter(F.col("days_late") > lag_days)
    )


def vat_from_gross(amount: Column, rate: Decimal = Decimal("0.12")) -> tuple[Column, Column]:
    """Base and VAT of a VAT-inclusive amount; base + VAT equals the amount."""
    base = F.round(amount.cast("decimal(28,12)") / F.lit(Decimal(1) + rate), 2).cast("decimal(18,2)")
    return base, (amount - base).cast("decimal(18,2)")


def invoice_vat_split(L: Ledger, rate: Decimal = Decimal("0.12")) -> DataFrame:
    """Base and VAT of every posted customer invoice."""
    docs = L.docs.filter((F.col("state") == "posted") & (F.col("move_type") == "out_invoice"))
    base, vat = vat_from_gross(F.col("amount_total"), rate)
    return docs.select("move_id", F.col("amount_total").alias("gross"), base.alias("base"), vat.alias("vat"))


def cancel_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cancel the chosen documents (a DataFrame of move_id), keeping the former number."""
    return docs.join(chosen.select("move_id").distinct(), "move_id").select(
        "move_id",
        F.col("state").alias("old_state"),
        F.lit("cancel").alias("new_state"),
        F.col("name").alias("former_name"),
    )


def june_2024_posted_sales(docs: DataFrame) -> DataFrame:
    return docs.filter(
        (F.col("state") == "posted")
        & (F.col("move_type") == "out_invoice")
        & F.col("date").between(F.lit(dt.date(2024, 6, 1)), F.lit(dt.date(2024, 6, 30)))
    ).select("move_id")
