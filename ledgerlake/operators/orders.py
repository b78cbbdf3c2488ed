"""Purchase orders: billing status, quantities left to bill, fields copied to
bills, the cost report by order, and taxes added by amount brackets.

They work on ``purchase_orders``, ``order_lines``, ``tax_brackets`` and
``bill_order_links`` (journal line to order line;
:data:`ledgerlake.sources.schemas.OPTIONAL_SCHEMAS`) together with the
current documents and journal lines. Every amount is aggregated per order or
order line before it meets another table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import magnitude_band, magnitude_bands, total
from ledgerlake.operators.costs import WITHHOLDING_PRODUCT_CODE
from ledgerlake.sources.ledger import Ledger

CONFIRMED = ("purchase", "done")


def _billed_orders(links: DataFrame, order_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct (order, bill document) pairs of uncancelled vendor documents."""
    bills = docs.filter(F.col("move_type").isin("in_invoice", "in_refund") & (F.col("state") != "cancel")).select(
        "move_id", "move_type", "amount_total"
    )
    return (
        links.select("move_id", "order_line_id")
        .join(order_lines.select("order_line_id", "order_id"), "order_line_id")
        .select("order_id", "move_id")
        .distinct()
        .join(bills, "move_id")
    )


def order_invoice_status(orders: DataFrame, order_lines: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """'no', 'to invoice' or 'invoiced' per purchase order, allowing for credit
    notes: an order not confirmed is 'no'; with refunds it is 'invoiced' while
    refunds stay below bills, else 'to invoice'; without refunds it is 'to
    invoice' when a product line has quantity left, else 'invoiced' when it has
    a bill, else 'no'."""
    sums = _billed_orders(links, order_lines, docs).groupBy("order_id").agg(
        total(F.when(F.col("move_type") == "in_invoice", F.col("amount_total"))).alias("bills"),
        total(F.when(F.col("move_type") == "in_refund", F.col("amount_total"))).alias("refunds"),
        F.count_if(F.col("move_type") == "in_invoice").alias("bill_count"),
    )
    left = order_qty_to_invoice(orders, order_lines, links, docs).groupBy("order_id").agg(
        F.bool_or(F.col("qty_to_invoice") != 0).alias("qty_left")
    )
    out = orders.select("order_id", "state").join(sums, "order_id", "left").join(left, "order_id", "left")
    refunds = F.coalesce("refunds", F.lit(0))
    bills = F.coalesce("bills", F.lit(0))
    status = (
        F.when(~F.col("state").isin(*CONFIRMED), "no")
        .when(refunds > 0, F.when(refunds < bills, "invoiced").otherwise("to invoice"))
        .when(F.coalesce("qty_left", F.lit(False)), "to invoice")
        .when(F.coalesce("bill_count", F.lit(0)) > 0, "invoiced")
        .otherwise("no")
    )
    return out.select("order_id", status.alias("invoice_status"))


def order_qty_to_invoice(
    orders: DataFrame, order_lines: DataFrame, links: DataFrame, docs: DataFrame, by_receipt: Column | None = None
) -> DataFrame:
    """Per order line: ordered quantity less net billed quantity (refunds
    subtract, cancelled documents are ignored); 0 unless the order is confirmed.

    Lines where the condition ``by_receipt`` holds are billed by what was
    received (``qty_received``, null: nothing yet) instead of what was ordered."""
    due = F.col("quantity")
    if by_receipt is not None:
        due = F.when(by_receipt, F.coalesce("qty_received", F.lit(0))).otherwise(due)
    signs = docs.filter(F.col("move_type").isin("in_invoice", "in_refund") & (F.col("state") != "cancel")).select(
        "move_id", F.when(F.col("move_type") == "in_refund", F.lit(-1)).otherwise(F.lit(1)).alias("sign")
    )
    billed = (
        links.join(signs, "move_id")
        .groupBy("order_line_id")
        .agg(F.sum(F.col("quantity") * F.col("sign")).alias("billed"))
    )
    return (
        order_lines.select("order_line_id", "order_id", due.alias("due"))
        .join(orders.select("order_id", "state"), "order_id")
        .join(billed, "order_line_id", "left")
        .select(
            "order_line_id",
            "order_id",
            F.when(F.col("state").isin(*CONFIRMED), F.col("due") - F.coalesce("billed", F.lit(0)))
            .otherwise(F.lit(0))
            .cast("decimal(18,4)")
            .alias("qty_to_invoice"),
        )
    )


def propagate_order_fields(
    orders: DataFrame, order_lines: DataFrame, links: DataFrame, docs: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Values to copy from orders to what bills them: (bills with the order's
    project and petty-cash flag, bill lines with the order line's receipt,
    receipts pointed at the order's last bill)."""
    pairs = _billed_orders(links, order_lines, docs)
    bill_fields = pairs.join(orders.select("order_id", "project_id", "is_petty_cash"), "order_id").groupBy("move_id").agg(
        F.max_by("project_id", "order_id").alias("project_id"),
        F.max_by("is_petty_cash", "order_id").alias("is_petty_cash"),
    )
    line_receipts = links.join(order_lines.select("order_line_id", "receipt_id"), "order_line_id").select(
        "line_id", "receipt_id"
    )
    last_bill = (
        pairs.filter(F.col("move_type") == "in_invoice").groupBy("order_id").agg(F.max("move_id").alias("last_bill_id"))
    )
    receipt_bills = (
        order_lines.filter(F.col("receipt_id").isNotNull())
        .select("order_id", "receipt_id")
        .distinct()
        .join(last_bill, "order_id")
        .groupBy("receipt_id")
        .agg(F.max("last_bill_id").alias("move_id"))
        .join(receipts.select("receipt_id"), "receipt_id")
    )
    return bill_fields, line_receipts, receipt_bills


def order_field_changes(
    orders: DataFrame, order_lines: DataFrame, links: DataFrame, docs: DataFrame, receipts: DataFrame
) -> DataFrame:
    """The three results of :func:`propagate_order_fields` as one table of
    changes: ``target`` is 'bill' (``move_id`` takes ``project_id`` and
    ``is_petty_cash``), 'bill_line' (``line_id`` takes ``receipt_id``) or
    'receipt' (``receipt_id`` points at bill ``move_id``)."""
    bill_fields, line_receipts, receipt_bills = propagate_order_fields(orders, order_lines, links, docs, receipts)
    columns = {
        "move_id": "bigint", "line_id": "bigint", "receipt_id": "bigint", "project_id": "bigint", "is_petty_cash": "boolean",
    }

    def shaped(df: DataFrame, target: str) -> DataFrame:
        return df.select(
            F.lit(target).alias("target"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
        )

    return shaped(bill_fields, "bill").unionByName(shaped(line_receipts, "bill_line")).unionByName(
        shaped(receipt_bills, "receipt")
    )


def costs_by_order(L: Ledger, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cost report by purchase order: product lines of confirmed orders that
    are not petty cash, together with the lines of posted petty-cash bills
    that name a receipt (refunds negated), less the income-tax withholding item; ``source`` tells
    them apart and ids are unique within a source."""
    products = L.products.select("product_id", F.col("code").alias("product_code"))
    partners = L.partners.select("partner_id", "vat")
    ordered = (
        order_lines.filter(F.coalesce(F.col("display_type"), F.lit("product")) == "product")
        .join(
            orders.filter((F.col("state") == "purchase") & ~F.coalesce("is_petty_cash", F.lit(False))).select(
                "order_id", "partner_id", "project_id", "user_id", "date"
            ),
            "order_id",
        )
        .join(products, "product_id", "left")
        .filter(~F.coalesce(F.col("product_code") == WITHHOLDING_PRODUCT_CODE, F.lit(False)))
        .join(partners, "partner_id", "left")
        .select(
            F.lit("order").alias("source"), F.col("order_line_id").alias("id"), "order_id", "user_id", "project_id",
            "date", "partner_id", "vat", "product_id", "label", "quantity", "price_unit",
            F.col("price_total").cast("decimal(18,2)").alias("total"),
        )
    )
    docs = L.docs.filter(
        (F.col("state") == "posted") & F.col("is_petty_cash") & F.col("move_type").isin("in_invoice", "in_refund")
    ).select("move_id", "move_type", F.col("partner_id").alias("doc_partner"), F.col("project_id").alias("doc_project"))
    receipts = L.receipts.select("receipt_id", F.col("date").alias("receipt_date"))
    petty = (
        L.lines_where((F.col("display_type") == "product") & F.col("receipt_id").isNotNull())
        .join(docs, "move_id")
        .join(products, "product_id", "left")
        .filter(~F.coalesce(F.col("product_code") == WITHHOLDING_PRODUCT_CODE, F.lit(False)))
        .join(receipts, "receipt_id", "left")
        .join(partners.withColumnRenamed("partner_id", "doc_partner"), "doc_partner", "left")
        .select(
            F.lit("petty_cash").alias("source"), F.col("line_id").alias("id"), F.lit(None).cast("bigint").alias("order_id"),
            F.lit(None).cast("bigint").alias("user_id"), F.coalesce("project_id", "doc_project").alias("project_id"),
            F.col("receipt_date").alias("date"), F.col("doc_partner").alias("partner_id"), "vat", "product_id",
            "label", "quantity", "price_unit",
            F.when(F.col("move_type") == "in_refund", -F.col("price_total")).otherwise(F.col("price_total"))
            .cast("decimal(18,2)").alias("total"),
        )
    )
    return ordered.unionByName(petty)


def bracket_taxes(orders: DataFrame, order_lines: DataFrame, brackets: DataFrame) -> DataFrame:
    """Order lines with the taxes of the active purchase bracket whose amount
    range holds the order's total (both ends inclusive; the highest bracket id
    wins when several match) added to their own. Brackets that carry a
    ``company_id`` apply to that company's orders only.

    The range test runs as an equi-join on (side, magnitude band): each bracket
    is repeated once per binary order of magnitude its range spans, so no join
    key holds every order and the planner may broadcast the brackets or
    shuffle both sides as their sizes dictate."""
    by_company = "company_id" in brackets.columns and "company_id" in orders.columns
    keys = ["_side", "_band"] + (["company_id"] if by_company else [])
    active = brackets.filter(F.coalesce("is_active", F.lit(False))).select(
        F.col("side").alias("_side"),
        *(["company_id"] if by_company else []),
        "bracket_id",
        "low",
        "high",
        F.col("tax_ids").alias("bracket_taxes"),
        F.explode(magnitude_bands("low", "high")).alias("_band"),
    )
    matched = (
        orders.select(
            "order_id",
            *(["company_id"] if by_company else []),
            "amount_total",
            F.lit("purchase").alias("_side"),
            magnitude_band("amount_total").alias("_band"),
        )
        .join(active, keys)
        .filter(F.col("amount_total").between(F.col("low"), F.col("high")))
        .groupBy("order_id")
        .agg(F.max_by("bracket_taxes", "bracket_id").alias("bracket_taxes"))
    )
    return order_lines.join(matched, "order_id", "left").withColumn(
        "tax_ids",
        F.when(F.col("bracket_taxes").isNull(), F.col("tax_ids")).otherwise(
            F.array_union(F.coalesce("tax_ids", F.array().cast("array<bigint>")), F.col("bracket_taxes"))
        ),
    ).drop("bracket_taxes")
