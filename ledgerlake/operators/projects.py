"""Project financial statement: billing, advances, budget, five cost columns,
payments and VAT per project, and their totals per plan.

Every measure is aggregated per project *before* it meets the project table,
so no join multiplies an amount, and a missing measure counts as 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import dec, total, zero_fill
from ledgerlake.operators.documents import internal_reversal_ids
from ledgerlake.operators.payments import payment_counterparts
from ledgerlake.sources.ledger import Ledger

COST_TYPES = {
    "fees": "honorarios",
    "labour": "mano de obra",
    "direct": "costo directo",
    "taxes": "impuestos",
    "administration": "administrativo",
}
VAT_RATE = Decimal("0.12")


def _internal_reversals_any(docs: DataFrame) -> DataFrame:
    """Every document flagged as internal credit note, and every document one reverses."""
    notes = docs.filter(F.coalesce(F.col("is_internal_credit_note"), F.lit(False)))
    return (
        notes.select("move_id")
        .unionByName(notes.filter(F.col("reversed_move_id").isNotNull()).select(F.col("reversed_move_id").alias("move_id")))
        .distinct()
    )


def project_billing(L: Ledger) -> DataFrame:
    """Posted customer invoices less credit notes per project and company, in
    document currency, leaving out internal credit notes and what they reverse."""
    docs = L.docs.filter(
        (F.col("state") == "posted")
        & F.col("move_type").isin("out_invoice", "out_refund")
        & F.col("project_id").isNotNull()
    ).join(_internal_reversals_any(L.docs), "move_id", "left_anti")
    signed = F.when(F.col("move_type") == "out_refund", -F.col("amount_total")).otherwise(F.col("amount_total"))
    billed = docs.groupBy("project_id", "company_id").agg(F.sum(signed).alias("billed"))
    return L.projects.select("project_id", "company_id").join(billed, ["project_id", "company_id"], "left").select(
        "project_id", "company_id", zero_fill("billed").alias("billed")
    )


def project_payments(L: Ledger) -> DataFrame:
    """Posted customer advances, supplier advances and all money paid out per project."""
    p = L.payments.filter(F.col("state") == "posted")
    inbound = F.col("direction") == "inbound"
    outbound = F.col("direction") == "outbound"
    adv = F.coalesce(F.col("is_advance"), F.lit(False))
    sums = p.groupBy("project_id", "company_id").agg(
        F.sum(F.when(inbound & adv, F.col("amount"))).alias("customer_advances"),
        F.sum(F.when(outbound & adv, F.col("amount"))).alias("supplier_advances"),
        F.sum(F.when(outbound, F.col("amount"))).alias("paid_out"),
    )
    return L.projects.select("project_id", "company_id").join(sums, ["project_id", "company_id"], "left").select(
        "project_id",
        zero_fill("customer_advances").alias("customer_advances"),
        zero_fill("supplier_advances").alias("supplier_advances"),
        zero_fill("paid_out").alias("paid_out"),
    )


def project_cost_lines(L: Ledger) -> DataFrame:
    """(project_id, date, cost_type, amount) of every line that is a project's cost:
    refunds negated, internal credit notes and the bills they reverse left out."""
    docs = (
        L.docs.filter((F.col("state") == "posted") & F.col("move_type").isin("in_invoice", "in_refund"))
        .join(internal_reversal_ids(L.docs), "move_id", "left_anti")
        .select("move_id", "move_type", "date", F.col("project_id").alias("doc_project_id"))
    )
    lines = L.lines_where(F.col("display_type") == "product").select("move_id", "product_id", "project_id", "price_total")
    products = L.products.select(
        "product_id", F.coalesce("cost_type", "category_cost_type").alias("cost_type")
    )
    return (
        lines.join(docs, "move_id")
        .join(products, "product_id", "left")
        .select(
            F.coalesce("project_id", "doc_project_id").alias("project_id"),
            "date",
            "cost_type",
            F.when(F.col("move_type") == "in_refund", -F.col("price_total")).otherwise(F.col("price_total")).alias("amount"),
        )
        .filter(F.col("cost_type").isin(*COST_TYPES.values()))
    )


def project_cost_curve(L: Ledger) -> DataFrame:
    """Cost of each project by month of the documents' accounting dates, added up and held
    against its budget. Months between the first and the last cost are all present."""
    costs = project_cost_lines(L).groupBy("project_id", F.trunc("date", "month").alias("month")).agg(total("amount").alias("cost"))
    months = costs.groupBy("project_id").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "project_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.join(costs, ["project_id", "month"], "left")
        .join(L.projects.select("project_id", F.col("planned_amount").cast("decimal(28,2)").alias("budget")), "project_id")
        .withColumn("cost", zero_fill("cost"))
        .withColumn("cost_to_date", F.sum("cost").over(so_far).cast("decimal(28,2)"))
        .select("project_id", "month", "cost", "cost_to_date", "budget",
                (F.col("budget") - F.col("cost_to_date")).cast("decimal(28,2)").alias("remaining"), (F.col("cost_to_date") > F.col("budget")).alias("is_over"))
    )


def project_cost_pivot(L: Ledger) -> DataFrame:
    """Gross cost per project in five columns by cost type."""
    pivot = project_cost_lines(L).groupBy("project_id").pivot("cost_type", list(COST_TYPES.values())).agg(F.sum("amount"))
    return L.projects.select("project_id").join(pivot, "project_id", "left").select(
        "project_id", *[zero_fill(F.col(f"`{v}`")).alias(k) for k, v in COST_TYPES.items()]
    )


def project_advances_invoiced(L: Ledger) -> DataFrame:
    """Advance payments matched to vendor documents, each payment counted once, per project."""
    matched = (
        payment_counterparts(L, L.payments.filter((F.col("state") == "posted") & F.coalesce("is_advance", F.lit(False))))
        .filter(F.col("other_move_type").isin("in_invoice", "in_refund"))
        .select("payment_id")
        .distinct()
    )
    advances = L.payments.join(matched, "payment_id", "left_semi")
    sums = advances.groupBy("project_id").agg(F.sum("amount").alias("advances_invoiced"))
    return L.projects.select("project_id").join(sums, "project_id", "left").select(
        "project_id", zero_fill("advances_invoiced").alias("advances_invoiced")
    )


def project_budgets(L: Ledger) -> DataFrame:
    """Planned amount per project (0 when the project has no budget)."""
    return L.projects.select("project_id", "company_id", zero_fill("planned_amount").alias("budget"))


def _vat_part(col) -> F.Column:
    """VAT contained in a VAT-inclusive amount: amount / 1.12 x 0.12, to cents."""
    return F.round(col.cast("decimal(28,12)") / F.lit(Decimal(1) + VAT_RATE) * F.lit(VAT_RATE), 2).cast("decimal(28,2)")


def project_statement(L: Ledger) -> DataFrame:
    """Ten measures per project and nine derived from them:

    still to invoice ``least(B - A, 0)``; invoices awaiting payment
    ``greatest(B - A, 0)``; receivable ``P - B``; total cost ``C``; still to
    execute ``P - C``; payable ``C - paid``; output VAT on ``B``; input VAT on
    fees + direct + labour; project VAT on their difference.
    """
    billing = project_billing(L)
    pays = project_payments(L)
    costs = project_cost_pivot(L)
    adv = project_advances_invoiced(L)
    base = (
        L.projects.select("project_id", "plan_id", "code", "name")
        .join(project_budgets(L), "project_id")
        .join(billing.select("project_id", "billed"), "project_id", "left")
        .join(pays, "project_id", "left")
        .join(costs, "project_id", "left")
        .join(adv, "project_id", "left")
    )
    B, A, P = F.col("billed"), F.col("customer_advances"), F.col("budget")
    C = sum((F.col(k) for k in COST_TYPES), F.lit(0))
    V = F.col("fees") + F.col("direct") + F.col("labour")
    return base.select(
        "project_id",
        "plan_id",
        "company_id",
        "code",
        "name",
        "billed",
        "customer_advances",
        "advances_invoiced",
        "budget",
        *COST_TYPES.keys(),
        "supplier_advances",
        "paid_out",
        dec(F.least(B - A, F.lit(0))).alias("to_invoice"),
        dec(F.greatest(B - A, F.lit(0))).alias("awaiting_payment"),
        dec(P - B).alias("receivable"),
        dec(C).alias("total_cost"),
        dec(P - C).alias("to_execute"),
        dec(C - F.col("paid_out")).alias("payable"),
        _vat_part(B).alias("output_vat"),
        _vat_part(V).alias("input_vat"),
        _vat_part(V - B).alias("project_vat"),
    )


STATEMENT_MEASURES = [
    "billed", "customer_advances", "advances_invoiced", "budget", *COST_TYPES.keys(), "supplier_advances",
    "paid_out", "to_invoice", "awaiting_payment", "receivable", "total_cost", "to_execute", "payable",
    "output_vat", "input_vat", "project_vat",
]


def project_plan_totals(statement: DataFrame) -> DataFrame:
    """The statement's measures summed per plan and overall (plan_id null, level 'total')."""
    rolled = statement.rollup("plan_id").agg(
        F.count(F.lit(1)).alias("projects"),
        *[total(m).alias(m) for m in STATEMENT_MEASURES],
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, "plan").otherwise("total").alias("level"),
        "plan_id",
        "projects",
        *STATEMENT_MEASURES,
    )
