"""Views, slices, ordering, partner groups and book export on the sample ledger."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import registers, reporting
from ledgerlake.sources.ledger import read_ledger

PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


@pytest.fixture(scope="module")
def L(spark, sf_dir):
    return read_ledger(spark, sf_dir)


def test_view_answers_parameterised_sql(spark, L):
    reporting.report_view(registers.sales_register(L), "sales_register_view", company=1)
    n = spark.sql("SELECT count(*) AS n FROM sales_register_view WHERE company_id = :c", args={"c": 1}).first()["n"]
    assert n == registers.sales_register(L).filter("company_id = 1").count()
    assert spark.sql("SELECT count(*) AS n FROM sales_register_view WHERE company_id = 2").first()["n"] == 0


def test_items_and_slices(L):
    items = reporting.select_items(L, *PERIOD, company=1, journals=[1, 3])
    assert items.filter(~F.col("doc_journal_id").isin(1, 3) | (F.col("company_id") != 1)).count() == 0
    docs = L.docs.select("move_id", "move_type", "amount_total")
    refunds = reporting.slice_report(docs, predicate=F.col("amount_total") > 0, columns=["move_id"], preset="credit_notes")
    assert refunds.columns == ["move_id"]
    assert refunds.join(L.docs.filter(~F.col("move_type").isin("in_refund", "out_refund")), "move_id").count() == 0


def test_order_report_is_total_and_limited(L):
    top = reporting.order_report(L.docs.select("move_id", "date", "name"), [F.col("date").desc()], limit=5).collect()
    assert len(top) == 5
    assert [r["date"] for r in top] == sorted((r["date"] for r in top), reverse=True)


def test_partner_tree_filter_keeps_descendants(spark, L):
    parent = L.partners.filter(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("partner_id")).limit(1)
    kept = reporting.filter_partner_tree(L.partners, L.partners, parent)
    assert kept.count() >= 2


def test_report_totals(L):
    register = registers.sales_register(L)
    totals = reporting.report_totals(register).first()
    assert totals["goods_base"] == register.agg(F.sum("goods_base")).first()[0]
    assert totals["rows"] == register.count()
    assert reporting.report_totals(register.limit(0)).count() == 0
    per_company = reporting.report_totals(register, group_by=("company_id",))
    assert per_company.agg(F.sum("rows")).first()[0] == register.count()
