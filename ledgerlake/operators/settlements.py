"""What settles what: groups of lines that settle each other, and the income, expense
and tax accounts behind the money received and paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.payments import INVOICE_TYPES
from ledgerlake.sources.io import materialize
from ledgerlake.sources.ledger import Ledger


def _balance() -> Column:
    return (F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))).alias("balance")


def settlement_groups(L: Ledger) -> DataFrame:
    """Every line that a reconciliation names, with its group: all lines it settles or is
    settled by, directly or through other lines. A group is settled when its debits equal
    its credits. A named line that was not delivered counts, with a balance of 0."""
    links = L.reconciliations.select(F.col("debit_line_id").alias("a"), F.col("credit_line_id").alias("b"))
    named = links.select(F.explode(F.array("a", "b")).alias("line_id")).filter(F.col("line_id").isNotNull()).distinct()
    groups = connected_components(links.dropna()).toDF("line_id", "_group")
    members = (
        named.join(groups, "line_id", "left")  # a line linked only to itself is in no found group
        .join(L.lines.select("line_id", _balance()), "line_id", "left")
        .select("line_id", F.coalesce("_group", "line_id").alias("group_id"), F.col("balance").alias("_balance"))
    )
    sums = members.groupBy("group_id").agg(F.count("line_id").alias("line_count"), total("_balance").alias("balance"))
    return members.join(sums, "group_id").select("line_id", "group_id", "line_count", "balance", (F.col("balance") == 0).alias("is_settled"))


def cash_flow_statement(L: Ledger) -> DataFrame:
    """Money received and paid per company, month and account.

    A cash entry is a posted document with lines on cash accounts. Its other lines say what
    the money was for. As far as such a line settles another posted invoice or refund, the
    amount goes on to that document's own accounts, in proportion to their balances;
    receivables and payables, and documents whose balances there cancel out, get nothing.
    Received less paid is the change in the company's cash."""
    accounts = L.accounts.select("account_id", "account_type")
    lines = L.posted_lines(doc_columns=("company_id", "date", "move_type")).select(
        "line_id", "move_id", "account_id", _balance(), F.col("doc_company_id").alias("company_id"),
        F.trunc("doc_date", "month").alias("month"), F.col("doc_move_type").isin(*INVOICE_TYPES).alias("is_invoice"),
    ).join(accounts, "account_id", "left")
    lines = materialize(lines, "cash_flow_lines")  # read five times below
    is_cash = F.coalesce(F.col("account_type") == "asset_cash", F.lit(False))
    entries = lines.filter(is_cash).select("move_id").distinct()
    own = lines.filter(~is_cash).join(entries, "move_id", "left_semi").select(
        "line_id", "move_id", "company_id", "month", "account_id", (-F.col("balance")).alias("amount")
    )

    weights = _invoice_weights(lines.filter("is_invoice"))
    known = weights.select("invoice_id").distinct()
    invoice_lines = lines.filter("is_invoice").select(F.col("line_id").alias("other_line_id"), F.col("move_id").alias("invoice_id"))
    passed = (
        own.drop("amount").join(_signed_edges(L.reconciliations), "line_id")
        .join(invoice_lines, "other_line_id")
        .filter(F.col("invoice_id") != F.col("move_id"))
        .join(known, "invoice_id", "left_semi")
    )
    keys = ["company_id", "month", "account_id"]
    kept = (
        own.select("line_id", *keys, "amount")
        .unionByName(passed.select("line_id", *keys, (-F.col("amount")).alias("amount")))
        .groupBy("line_id", *keys).agg(F.sum("amount").cast("double").alias("part"))
    )
    shares = passed.drop("account_id").join(weights, "invoice_id").select(
        *keys, (F.col("amount").cast("double") * F.col("weight") / F.col("total")).alias("part")
    )
    part = F.col("part")
    return (
        kept.select(*keys, "part").unionByName(shares).filter(part != 0)
        .groupBy(*keys)
        .agg(F.sum(F.greatest(part, F.lit(0.0))).alias("received"), F.sum(F.greatest(-part, F.lit(0.0))).alias("paid"))
    )


def _signed_edges(reconciliations: DataFrame) -> DataFrame:
    """Each reconciliation seen from both of its lines; the amount is positive where the
    other line is the debit."""
    ends = F.array(
        F.struct(F.col("credit_line_id").alias("line_id"), F.col("debit_line_id").alias("other_line_id"), F.col("amount")),
        F.struct(F.col("debit_line_id").alias("line_id"), F.col("credit_line_id").alias("other_line_id"), (-F.col("amount")).alias("amount")),
    )
    return reconciliations.select(F.inline(ends))


def _invoice_weights(lines: DataFrame) -> DataFrame:
    """Balance of each invoice on its accounts other than receivables and payables, debits
    and credits apart, beside their total. Invoices whose total is 0 are left out."""
    open_item = F.coalesce(F.col("account_type").isin("asset_receivable", "liability_payable"), F.lit(False))
    per_account = (
        lines.filter(~open_item & (F.col("balance") != 0))
        .groupBy(F.col("move_id").alias("invoice_id"), "account_id", (F.col("balance") > 0).alias("_debit"))
        .agg(F.sum("balance").alias("weight"))
    )
    whole = F.sum("weight").over(Window.partitionBy("invoice_id"))
    return per_account.withColumn("total", whole).filter("total <> 0").select(
        "invoice_id", "account_id", F.col("weight").cast("double"), F.col("total").cast("double")
    )
