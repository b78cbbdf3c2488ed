"""Purchase and sales registers: per document and partner (or per petty-cash
receipt), goods and service amounts split by small taxpayers.

Registers aggregate product lines with conditional sums after joining the
small product and partner dimensions; the only shuffle of the fact table is
the join to the current documents on move_id.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.operators.documents import SMALL_PHRASE, contains_ci, internal_reversal_ids
from ledgerlake.operators.fx import COMPANY_CURRENCY
from ledgerlake.operators.reporting import report_totals
from ledgerlake.sources.ledger import Ledger

GOODS_KINDS = ("articulo", "bien")
FLAT_VAT = Decimal("0.12")


def is_goods(kind: Column) -> Column:
    return F.coalesce(kind.isin(*GOODS_KINDS), F.lit(False))


def _product_lines(L: Ledger, doc_filter: Column, doc_columns) -> DataFrame:
    """Product lines of current documents passing ``doc_filter``, with the
    product kind and without excluded products or line partners."""
    docs = L.docs.filter(doc_filter).select("move_id", *[F.col(c).alias(f"doc_{c}") for c in doc_columns])
    lines = L.lines_where(F.col("display_type") == "product").join(docs, "move_id")
    products = L.products.select(
        "product_id", "kind", F.col("exclude_from_books").alias("_prod_excluded")
    )
    partners = L.partners.select(
        "partner_id",
        F.col("exclude_from_books").alias("_partner_excluded"),
        F.col("fiscal_position").alias("partner_position"),
    )
    return (
        lines.join(products, "product_id", "left")
        .join(partners, "partner_id", "left")
        .filter(~F.coalesce(F.col("_prod_excluded"), F.lit(False)))
        .filter(~F.coalesce(F.col("_partner_excluded"), F.lit(False)))
    )


def purchase_register(L: Ledger, vat_rate: Decimal = FLAT_VAT) -> DataFrame:
    """Purchase register rows: ordinary vendor documents per (move, line partner),
    petty-cash bills per receipt under the receipt's supplier."""
    vendor = F.col("move_type").isin("in_invoice", "in_refund") & (F.col("state") == "posted")
    cols = ["company_id", "date", "ref", "amount_total_signed", "is_petty_cash"]
    lines = _product_lines(L, vendor, cols)

    reversed_ids = internal_reversal_ids(L.docs)
    ordinary = (
        lines.filter(~F.col("doc_is_petty_cash"))
        .join(reversed_ids, "move_id", "left_anti")
        .withColumn("receipt_id", F.lit(None).cast("bigint"))
        .withColumn("row_partner", F.col("partner_id"))
        .withColumn("number", F.col("doc_ref"))
        .withColumn("position", F.col("partner_position"))
    )
    receipts = L.receipts.select(
        "receipt_id",
        F.col("supplier_id").alias("row_partner"),
        F.col("number").alias("number"),
        F.col("fiscal_position").alias("receipt_position"),
    )
    petty = (
        lines.filter(F.col("doc_is_petty_cash") & F.col("receipt_id").isNotNull())
        .join(receipts, "receipt_id", "left")
        .withColumn("position", F.coalesce(F.col("receipt_position"), F.col("partner_position")))
        .drop("receipt_position")
    )
    keep = ["move_id", "receipt_id", "row_partner", "doc_company_id", "doc_date", "number",
            "doc_amount_total_signed", "kind", "position", "debit", "credit"]
    rows = ordinary.select(*keep).unionByName(petty.select(*keep))

    base = F.col("debit") - F.col("credit")
    small = contains_ci(F.col("position"), SMALL_PHRASE)
    goods = is_goods(F.col("kind"))
    vat = F.round(base * F.lit(vat_rate), 2)
    keys = ["move_id", "receipt_id", "row_partner", "doc_company_id", "doc_date", "number", "doc_amount_total_signed"]
    return rows.groupBy(*keys).agg(
        total(F.when(~small & goods, base)).alias("goods_base"),
        total(F.when(~small & goods, vat)).alias("goods_vat"),
        total(F.when(~small & ~goods, base)).alias("service_base"),
        total(F.when(~small & ~goods, vat)).alias("service_vat"),
        total(F.when(small & goods, base)).alias("small_goods_base"),
        total(F.when(small & ~goods, base)).alias("small_service_base"),
    ).select(
        "move_id",
        "receipt_id",
        F.col("row_partner").alias("partner_id"),
        F.col("doc_company_id").alias("company_id"),
        F.col("doc_date").alias("date"),
        "number",
        "goods_base",
        "goods_vat",
        "service_base",
        "service_vat",
        "small_goods_base",
        "small_service_base",
        F.col("doc_amount_total_signed").alias("total"),
    )


def sales_register(L: Ledger) -> DataFrame:
    """Sales register rows per customer document and line partner, in document
    currency, negated on refunds."""
    customer = F.col("move_type").isin("out_invoice", "out_refund") & (F.col("state") == "posted")
    cols = ["company_id", "date", "payment_reference", "currency", "amount_total_signed", "move_type"]
    lines = _product_lines(L, customer, cols)
    sign = F.when(F.col("doc_move_type") == "out_refund", F.lit(-1)).otherwise(F.lit(1))
    goods = is_goods(F.col("kind"))
    base = F.col("price_subtotal") * sign
    tax = (F.col("price_total") - F.col("price_subtotal")) * sign
    keys = ["move_id", "partner_id", "doc_company_id", "doc_date", "doc_payment_reference", "doc_currency",
            "doc_amount_total_signed"]
    return lines.groupBy(*keys).agg(
        total(F.when(goods, base)).alias("goods_base"),
        total(F.when(goods, tax)).alias("goods_tax"),
        total(F.when(~goods, base)).alias("service_base"),
        total(F.when(~goods, tax)).alias("service_tax"),
    ).select(
        "move_id",
        "partner_id",
        F.col("doc_company_id").alias("company_id"),
        F.col("doc_date").alias("date"),
        F.col("doc_payment_reference").alias("number"),
        F.col("doc_currency").alias("currency"),
        "goods_base",
        "goods_tax",
        "service_base",
        "service_tax",
        F.col("doc_amount_total_signed").alias("total"),
    )


def register_by_month(register: DataFrame, amounts=None) -> DataFrame:
    """Register amounts rolled up by company, month and partner: detail rows,
    subtotals per company and month, per company, and a grand total."""
    amounts = amounts or [
        "goods_base", "goods_vat", "service_base", "service_vat", "small_goods_base", "small_service_base",
    ]
    rolled = (
        register.withColumn("month", F.trunc("date", "month"))
        .rollup("company_id", "month", "partner_id")
        .agg(*[total(a).alias(a) for a in amounts], F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "partner")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "company")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "company_id", "month", "partner_id", *amounts, "rows")


BREAKDOWN_KEYS = {"company_id": "by_company", "partner_id": "by_partner", "month": "by_month"}


def register_breakdown(L: Ledger) -> DataFrame:
    """Purchase and sales register amounts for every combination of company, partner and
    month, by register and currency, so that reports can nest them in any order."""
    amounts = ["goods_base", "goods_tax", "service_base", "service_tax", "small_goods_base", "small_service_base"]
    none = F.lit(0).alias
    purchases = purchase_register(L).select(
        F.lit("purchase").alias("register"), F.lit(COMPANY_CURRENCY).alias("currency"), "company_id", "partner_id", "date",
        "goods_base", F.col("goods_vat").alias("goods_tax"), "service_base", F.col("service_vat").alias("service_tax"), "small_goods_base", "small_service_base")
    sales = sales_register(L).select(
        F.lit("sales").alias("register"), "currency", "company_id", "partner_id", "date",
        "goods_base", "goods_tax", "service_base", "service_tax", none("small_goods_base"), none("small_service_base"))
    fixed, keys = ["register", "currency"], list(BREAKDOWN_KEYS)
    # One sum by all keys first: each row is then repeated for its eight groups only once added up.
    finest = purchases.unionByName(sales).groupBy(*fixed, "company_id", "partner_id", F.trunc("date", "month").alias("month")).agg(
        *[total(a).alias(a) for a in amounts])
    sets = [[F.col(c) for c in [*fixed, *chosen]] for n in range(len(keys) + 1) for chosen in combinations(keys, n)]
    grouped = finest.groupingSets(sets, *fixed, *keys).agg(
        *[(F.grouping(key) == 0).alias(flag) for key, flag in BREAKDOWN_KEYS.items()], *[total(a).alias(a) for a in amounts])
    return grouped.select(*fixed, *BREAKDOWN_KEYS.values(), *keys, *amounts)


def register_totals(L: Ledger) -> DataFrame:
    """Sum of every amount column of both registers per company and currency, one row
    each. The document totals are left out, as each of a document's rows repeats them."""
    def totals(register: DataFrame, name: str) -> DataFrame:
        sums = report_totals(register.drop("total"), ["company_id", "currency"]).drop("rows")
        keys = ["register", "company_id", "currency"]
        return sums.withColumn("register", F.lit(name)).unpivot(keys, [c for c in sums.columns if c not in keys], "measure", "amount")

    return totals(purchase_register(L).withColumn("currency", F.lit(COMPANY_CURRENCY)), "purchase").unionByName(totals(sales_register(L), "sales"))


def foreign_trade_amounts(L: Ledger) -> DataFrame:
    """Import amounts of the purchase register and export amounts of the sales
    register: service base plus service tax when the document's journal is for
    imports (purchases) or exports (sales), else 0."""
    journals = L.journals.select("journal_id", "usage")
    docs = L.docs.select("move_id", "journal_id")
    purchases = (
        purchase_register(L)
        .join(docs, "move_id")
        .join(journals, "journal_id", "left")
        .select(
            F.lit("purchase").alias("register"),
            "move_id",
            "receipt_id",
            "partner_id",
            "company_id",
            "date",
            F.when(F.col("usage") == "import", F.col("service_base") + F.col("service_vat"))
            .otherwise(F.lit(0))
            .cast("decimal(28,2)")
            .alias("amount"),
        )
    )
    sales = (
        sales_register(L)
        .join(docs, "move_id")
        .join(journals, "journal_id", "left")
        .select(
            F.lit("sale").alias("register"),
            "move_id",
            F.lit(None).cast("bigint").alias("receipt_id"),
            "partner_id",
            "company_id",
            "date",
            F.when(F.col("usage") == "export", F.col("service_base") + F.col("service_tax"))
            .otherwise(F.lit(0))
            .cast("decimal(28,2)")
            .alias("amount"),
        )
    )
    return purchases.unionByName(sales)
