"""Worked cases computed by hand, on ledgers built here (all rows are made up
for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import ledger, line, move
from ledgerlake.operators import documents, payments

JAN5 = dt.date(2026, 1, 5)


def balance_case(spark):
    """A liability account that carries forward: one posted line before the
    period, two identical lines of one entry, a draft line, a later debit, and
    one line delivered twice; the entry is also delivered in an older draft
    version."""
    moves = [
        move(1, date=dt.date(2025, 12, 15)),
        move(2, date=JAN5),
        move(2, state="draft", date=JAN5, write=dt.datetime(2026, 1, 6)),
        move(3, state="draft", date=dt.date(2026, 1, 20)),
        move(4, date=dt.date(2026, 2, 3)),
    ]
    lines = [
        line(1, 1, 10, dt.date(2025, 12, 15), credit=500),
        line(2, 2, 10, JAN5, credit=100),
        line(3, 2, 10, JAN5, credit=100),
        line(3, 2, 10, JAN5, credit=100),
        line(4, 3, 10, dt.date(2026, 1, 20), debit=999),
        line(5, 4, 10, dt.date(2026, 2, 3), debit=250),
    ]
    accounts = [dict(account_id=10, company_id=1, code="2101", name="Proveedores", internal_group="liability",
                     account_type="liability_payable", behavior="plus_credit_minus_debit", is_carried_forward=True)]
    return ledger(spark, moves=moves, move_lines=lines, accounts=accounts)


def by_line(df, col):
    return {r["line_id"]: r[col] for r in df.collect()}


def test_removed_series(spark):
    docs = spark.createDataFrame(
        [(1, "A*REMOVE"), (2, "A*B*REMOVE"), (3, "REMOVE"), (4, None), (5, "a*remove")], "move_id long, series string"
    )
    kept = {r["move_id"] for r in documents.drop_removed_series(docs).collect()}
    assert kept == {2, 3, 4, 5}


def test_void_checks(spark):
    journals = spark.createDataFrame([(6, "0043"), (7, "A-17")], "journal_id long, next_check_number string")
    pays = spark.createDataFrame(
        [(1, 6, "0042"), (2, 6, "0041"), (3, 6, "0042"), (4, 6, "0040x"), (5, 7, "0016")],
        "payment_id long, journal_id long, check_number string",
    )
    out = {r["payment_id"]: (r["result"], r["new_next"]) for r in payments.void_checks(pays, journals).collect()}
    assert out[1] == ("voided", "0042")
    assert out[3] == ("rejected", "0042")
    assert out[2] == ("voided", "0041")
    assert out[4][0] == "rejected"
    assert out[5] == ("rejected", "A-17")


def test_vat_split_adds_up(spark):
    df = spark.createDataFrame([(Decimal("11200.00"),), (Decimal("0.01"),), (Decimal("99.99"),)], "g decimal(18,2)")
    base, vat = documents.vat_from_gross(F.col("g"))
    for r in df.select("g", base.alias("b"), vat.alias("v")).collect():
        assert r["b"] + r["v"] == r["g"]
    assert df.select(base.alias("b")).first()["b"] == Decimal("10000.00")
