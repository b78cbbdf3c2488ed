"""Payments: what each payment settles, payment requests, batches, checks and
bank transfer instructions.

A reconciliation is an edge between a debit line and a credit line. Matching a
payment to what it settles is an OR-join (the payment line may be on either
end); it is written as equi-joins over both directions of each edge, which plan as
hash or sort-merge joins instead of a nested loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import total, zero_fill
from ledgerlake.sources.ledger import Ledger


def payment_counterparts(L: Ledger, payments: DataFrame | None = None) -> DataFrame:
    """One row per (payment, edge) joining a line of the payment's entry to a
    line of another document: payment_id, other_line_id, other_move_id,
    other_move_type, amount, reconciliation_id.

    Each end of an edge is looked up among the lines by ``line_id``. Both lookups read
    the same shuffle of two narrow columns, and only lines that an edge names go on."""
    payments = L.payments if payments is None else payments
    line_move = L.lines.select("line_id", "move_id")
    edges = L.reconciliations.select("reconciliation_id", "debit_line_id", "credit_line_id", "amount")
    for end in ("debit", "credit"):
        edges = edges.join(line_move.toDF(f"{end}_line_id", f"{end}_move_id"), f"{end}_line_id")
    ends = F.array(*[
        F.struct(F.col(f"{own}_move_id").alias("pay_move_id"), F.col(f"{other}_line_id").alias("other_line_id"),
                 F.col(f"{other}_move_id").alias("other_move_id"))
        for own, other in (("debit", "credit"), ("credit", "debit"))
    ])
    docs = L.docs.select(F.col("move_id").alias("other_move_id"), F.col("move_type").alias("other_move_type"))
    return (
        edges.filter("debit_move_id <> credit_move_id")
        .select("reconciliation_id", "amount", F.inline(ends))
        .join(payments.select("payment_id", F.col("move_id").alias("pay_move_id")), "pay_move_id")
        .join(docs, "other_move_id", "left")
    )


INVOICE_TYPES = ("in_invoice", "in_refund", "out_invoice", "out_refund")


def payment_matches(L: Ledger) -> DataFrame:
    """Documents settled by each payment, with the amount matched over the edges."""
    return (
        payment_counterparts(L)
        .filter(F.col("other_move_type").isin(*INVOICE_TYPES))
        .groupBy("payment_id", F.col("other_move_id").alias("move_id"), F.col("other_move_type").alias("move_type"))
        .agg(total("amount").alias("matched_amount"))
    )


def _settled_documents(L: Ledger) -> DataFrame:
    """Distinct (payment_id, settled move_id) over reconciliation edges."""
    return payment_counterparts(L).select("payment_id", F.col("other_move_id").alias("move_id")).distinct()


def payment_document_lists(L: Ledger) -> DataFrame:
    """Per payment: 'Facturas: ' + settled vendor bills and 'Reembolsos: ' +
    settled customer refunds, each 'series - ref', ordered by due date (else
    date), then move_id."""
    docs = L.docs.select(
        "move_id",
        "move_type",
        F.concat(F.coalesce("series", F.lit("")), F.lit(" - "), F.coalesce("ref", F.lit(""))).alias("text"),
        F.coalesce("due_date", "date").alias("sort_date"),
    )
    settled = _settled_documents(L).join(docs, "move_id").filter(F.col("move_type").isin("in_invoice", "out_refund"))
    item = F.struct("sort_date", "move_id", "text")
    per_payment = settled.groupBy("payment_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("move_type") == "in_invoice", item))).alias("bills"),
        F.array_sort(F.collect_list(F.when(F.col("move_type") == "out_refund", item))).alias("refunds"),
    )

    def part(label, col):
        texts = F.transform(F.col(col), lambda s: s["text"])
        return F.when(F.size(col) > 0, F.concat(F.lit(label), F.array_join(texts, ", ")))

    documents = F.concat_ws(" ", part("Facturas: ", "bills"), part("Reembolsos: ", "refunds"))
    return L.payments.select("payment_id").join(per_payment, "payment_id", "left").select(
        "payment_id", F.coalesce(documents, F.lit("")).alias("documents")
    )


def default_payment_project(L: Ledger) -> DataFrame:
    """Project of the lowest settled line of each payment, else of its document."""
    firsts = payment_counterparts(L).groupBy("payment_id").agg(F.min("other_line_id").alias("first_line_id"))
    lines = L.lines.select(F.col("line_id").alias("first_line_id"), "move_id", F.col("project_id").alias("line_project"))
    docs = L.docs.select("move_id", F.col("project_id").alias("doc_project"))
    return (
        firsts.join(lines, "first_line_id", "left")
        .join(docs, "move_id", "left")
        .select("payment_id", "first_line_id", F.coalesce("line_project", "doc_project").alias("project_id"))
    )


def due_payables(L: Ledger, due_from: dt.date, due_to: dt.date, partners=None) -> DataFrame:
    """Posted vendor bills still owed and due in the window."""
    bills = L.docs.filter(
        (F.col("move_type") == "in_invoice")
        & (F.col("state") == "posted")
        & (F.col("amount_residual_signed") < 0)
        & F.col("due_date").between(F.lit(due_from), F.lit(due_to))
    )
    if partners is not None:
        bills = bills.filter(F.col("partner_id").isin(list(partners)))
    return bills.select(
        "move_id", "partner_id", "company_id", "due_date", (-F.col("amount_residual_signed")).cast("decimal(18,2)").alias("amount")
    )


def credit_notes_by_bill(docs: DataFrame) -> DataFrame:
    """Signed total and count of posted vendor refunds per reversed bill."""
    return (
        docs.filter((F.col("move_type") == "in_refund") & (F.col("state") == "posted") & F.col("reversed_move_id").isNotNull())
        .groupBy(F.col("reversed_move_id").alias("move_id"))
        .agg(total("amount_total_signed").alias("credit_notes"), F.count(F.lit(1)).alias("note_count"))
    )


def bill_credit_notes(L: Ledger) -> DataFrame:
    """Per vendor bill, the signed total of posted credit notes reversing it."""
    bills = L.docs.filter(F.col("move_type") == "in_invoice").select("move_id")
    return bills.join(credit_notes_by_bill(L.docs), "move_id", "left").select(
        "move_id", zero_fill("credit_notes").alias("credit_notes"), F.coalesce("note_count", F.lit(0)).cast("bigint").alias("note_count")
    )


def payment_requests(L: Ledger, due_from: dt.date, due_to: dt.date) -> DataFrame:
    """Due bills per supplier: amount owed, income tax withheld, credit notes,
    net to pay, and the supplier's totals over the listed bills."""
    bills = L.docs.filter(
        (F.col("move_type") == "in_invoice")
        & (F.col("state") == "posted")
        & (F.col("amount_residual_signed") < 0)
        & F.col("due_date").between(F.lit(due_from), F.lit(due_to))
    ).select(
        "move_id",
        "partner_id",
        "due_date",
        (-F.col("amount_residual_signed")).cast("decimal(18,2)").alias("amount"),
        F.coalesce("income_tax_withheld", F.lit(0)).cast("decimal(18,2)").alias("withheld"),
    )
    rows = (
        bills.join(credit_notes_by_bill(L.docs).select("move_id", "credit_notes"), "move_id", "left")
        .withColumn("credit_notes", zero_fill("credit_notes"))
        .withColumn("net", (F.col("amount") - F.col("withheld") - F.col("credit_notes")).cast("decimal(28,2)"))
    )
    per_supplier = rows.groupBy("partner_id").agg(
        total("amount").alias("supplier_amount"), total("net").alias("supplier_net")
    )
    names = L.partners.select("partner_id", F.col("name").alias("supplier_name"))
    return (
        rows.join(per_supplier, rows.partner_id.eqNullSafe(per_supplier.partner_id), "left")
        .drop(per_supplier.partner_id)
        .join(names, "partner_id", "left")
        .select(
            "move_id", "partner_id", "supplier_name", "due_date", "amount", "withheld", "credit_notes", "net",
            "supplier_amount", "supplier_net",
        )
    )


def bill_project_lists(L: Ledger) -> DataFrame:
    """Per vendor bill, project names of its lines in line order, space-separated."""
    bills = L.docs.filter(F.col("move_type") == "in_invoice").select("move_id")
    names = L.projects.select("project_id", F.col("name").alias("project_name"))
    lines = (
        L.lines_where(F.col("project_id").isNotNull())
        .select("move_id", "line_id", "project_id")
        .join(names, "project_id")
        .join(bills, "move_id", "left_semi")
    )
    lists = lines.groupBy("move_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_id", "project_name"))), lambda s: s["project_name"]),
            " ",
        ).alias("projects")
    )
    return bills.join(lists, "move_id", "left").select("move_id", F.coalesce("projects", F.lit("")).alias("projects"))


def batch_payment_totals(payments: DataFrame) -> DataFrame:
    """Per batch: payments and amount paid leaving cancelled ones out, and the cancelled count."""
    live = F.col("state") != "cancel"
    return (
        payments.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count_if(live).alias("payment_count"),
            total(F.when(live, F.col("amount"))).alias("amount_paid"),
            F.count_if(~live).alias("cancelled_count"),
        )
    )


def cancel_batches(payments: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Every payment of the chosen batches becomes cancelled."""
    chosen = batch_ids.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()
    return payments.join(chosen, "batch_id").select(
        "payment_id", "batch_id", F.col("state").alias("old_state"), F.lit("cancel").alias("new_state")
    )


def batches_paid_in(payments: DataFrame, month_start: dt.date, month_end: dt.date) -> DataFrame:
    return payments.filter(F.col("date").between(F.lit(month_start), F.lit(month_end))).select("batch_id")


def _digits_to_long(col):
    return F.when(col.rlike("^[0-9]+$"), col.cast("decimal(38,0)"))


def void_checks(payments: DataFrame, journals: DataFrame) -> DataFrame:
    """Void printed checks per journal in descending check number order: a
    check is freed only when it is the journal's last (counter - 1), and the
    counter then rewinds to it; otherwise it is rejected.

    The sequential rule has a closed form. The voided numbers are the run
    ``N-1, N-2, ..., N-k`` of consecutive numbers present below the counter
    ``N`` (the first payment of each number voids it), and the counter after a
    row with number ``c`` is ``greatest(N-k, least(N, c))``. The run is found
    with joins on (journal, number) - island bottoms are numbers whose
    predecessor is absent - so no task ever orders all checks of a journal.
    """
    cands = payments.filter(F.col("check_number").isNotNull()).select(
        "payment_id", "journal_id", "check_number", _digits_to_long(F.col("check_number")).alias("num")
    )
    jr = journals.select(
        "journal_id",
        F.col("next_check_number").alias("stored_next"),
        _digits_to_long(F.col("next_check_number")).alias("N"),
        F.length("next_check_number").alias("width"),
    )
    values = cands.filter(F.col("num").isNotNull()).select("journal_id", "num").distinct()
    below = values.join(jr.select("journal_id", "N"), "journal_id").filter(F.col("num") < F.col("N"))
    pred = below.select("journal_id", (F.col("num") + 1).alias("num"))
    bottoms = below.join(pred, ["journal_id", "num"], "left_anti")
    top_present = below.filter(F.col("num") == F.col("N") - 1).select("journal_id").distinct()
    run_bottom = bottoms.join(top_present, "journal_id", "left_semi").groupBy("journal_id").agg(
        F.max("num").alias("bottom")
    )
    first_of_number = Window.partitionBy("journal_id", "num").orderBy("payment_id")
    rows = (
        cands.join(jr, "journal_id", "left")
        .join(run_bottom, "journal_id", "left")
        .withColumn("low", F.coalesce(F.col("bottom"), F.col("N")))
        .withColumn("rank_in_number", F.row_number().over(first_of_number))
    )
    voided = (
        F.col("N").isNotNull()
        & F.col("num").isNotNull()
        & (F.col("num") >= F.col("low"))
        & (F.col("num") < F.col("N"))
        & (F.col("rank_in_number") == 1)
    )
    counter = (
        F.when(F.col("num").isNull(), F.col("low"))
        .otherwise(F.greatest(F.col("low"), F.least(F.col("N"), F.col("num"))))
    )
    new_next = F.when(F.col("N").isNull(), F.col("stored_next")).otherwise(
        F.lpad(counter.cast("string"), F.col("width"), "0")
    )
    return rows.select(
        "payment_id",
        "journal_id",
        "check_number",
        F.when(voided, "voided").otherwise("rejected").alias("result"),
        new_next.alias("new_next"),
    )
