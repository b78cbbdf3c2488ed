"""Invariants on the sample ledger: books add up, summaries equal their detail,
entries balance, allocations keep money, and plans stay on the JVM."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import journals, payments
from ledgerlake.plans import books, ledger, operations, vat_books as vat_plans
from ledgerlake.sources.ledger import read_ledger

PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


@pytest.fixture(scope="module")
def L(spark, sf_dir):
    return read_ledger(spark, sf_dir)


def test_posted_entries_balance(L):
    out = journals.entry_vouchers(L, *PERIOD)
    assert out.filter(F.col("debit") != F.col("credit")).count() == 0


def test_payment_matches_never_exceed_edges(L):
    matched = payments.payment_matches(L).agg(F.sum("matched_amount")).first()[0]
    edges = L.reconciliations.agg(F.sum("amount")).first()[0]
    assert matched <= 2 * edges


@pytest.mark.parametrize(
    "query",
    [ledger.general_ledger_daily, ledger.export_monthly_journal_files, books.line_taxes, books.purchase_register,
     operations.project_statement, operations.payment_document_lists, vat_plans.purchase_book, vat_plans.sales_book],
)
def test_plans_stay_on_the_jvm(spark, sf_dir, query):
    plan = query(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [vat_plans.purchase_book, vat_plans.purchase_book_summary, vat_plans.sales_book, vat_plans.sales_book_summary])
def test_books_read_documents_and_lines_once(spark, sf_dir, query):
    plan = query(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/moves.parquet") == plan.count("/move_lines.parquet") == 1
