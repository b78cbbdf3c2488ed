"""Batch and purchase-order jobs on small tables built here (every row is made
up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

from builders import D, ledger, move
from pyspark.sql import functions as F

from ledgerlake.operators import orders
from ledgerlake.sources.schemas import OPTIONAL_SCHEMAS

DAY = dt.date(2026, 1, 10)


def opt(spark, name, rows):
    schema = OPTIONAL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def bill(move_id, partner, residual, total=None, due=DAY, **kw):
    return move(move_id, move_type="in_invoice", partner_id=partner, due_date=due, payment_state="partial",
                amount_residual_signed=D(-residual), amount_total_signed=D(-(total or residual)),
                amount_total=D(total or residual), **kw)


def plain_allocation(rows):
    """Payments one after the other, each to its bills in turn."""
    owed, out = {r[2]: r[4] or 0 for r in rows}, {}
    for payment in sorted({r[0] for r in rows}):
        left = max((r[1] or 0) for r in rows if r[0] == payment)
        for _, _, bill_id, _, _ in sorted((r for r in rows if r[0] == payment), key=lambda r: (r[3], r[2])):
            applied = min(owed[bill_id], left)
            left, owed[bill_id] = left - applied, owed[bill_id] - applied
            out[payment, bill_id] = applied, owed[bill_id]
    return out


def batch_case(spark):
    L = ledger(spark, moves=[bill(11, 5, 100), bill(12, 5, 60), bill(13, 5, 40), bill(14, 6, 10)])
    bs = opt(spark, "batches", [dict(batch_id=1, company_id=1, name="B1", date=DAY, state="draft"),
                                dict(batch_id=2, company_id=1, name="B2", date=DAY, state="draft")])
    lines = opt(spark, "batch_lines", [
        dict(batch_line_id=1, batch_id=1, partner_id=5, bill_ids=[11, 12], amount_to_pay=D(0)),
        dict(batch_line_id=2, batch_id=1, partner_id=5, bill_ids=[12], amount_to_pay=D(30)),
        dict(batch_line_id=3, batch_id=1, partner_id=6, bill_ids=[14, 14], amount_to_pay=D(0)),
    ])
    return L, bs, lines


def order_case(spark, refund_total):
    docs = [bill(21, 5, 0, total=100), move(22, move_type="in_refund", partner_id=5, amount_total=D(refund_total))]
    L = ledger(spark, moves=docs)
    po = opt(spark, "purchase_orders", [dict(order_id=1, company_id=1, partner_id=5, state="purchase", amount_total=D(100)),
                                        dict(order_id=2, company_id=1, partner_id=5, state="draft", amount_total=D(100))])
    ol = opt(spark, "order_lines", [dict(order_line_id=1, order_id=1, quantity=Decimal("1.0000"), price_total=D(100)),
                                    dict(order_line_id=2, order_id=2, quantity=Decimal("1.0000"), price_total=D(100))])
    links = opt(spark, "bill_order_links", [dict(line_id=1, move_id=21, order_line_id=1, quantity=Decimal("1")),
                                            dict(line_id=2, move_id=22, order_line_id=1, quantity=Decimal("1"))])
    return L, po, ol, links


def test_order_status_with_refunds(spark):
    L, po, ol, links = order_case(spark, 40)
    status = {r["order_id"]: r["invoice_status"] for r in orders.order_invoice_status(po, ol, links, L.docs).collect()}
    assert status == {1: "invoiced", 2: "no"}
    L, po, ol, links = order_case(spark, 100)
    status = {r["order_id"]: r["invoice_status"] for r in orders.order_invoice_status(po, ol, links, L.docs).collect()}
    assert status[1] == "to invoice"


def test_quantity_left_nets_refunds(spark):
    L, po, ol, links = order_case(spark, 40)
    left = {r["order_line_id"]: r["qty_to_invoice"] for r in orders.order_qty_to_invoice(po, ol, links, L.docs).collect()}
    assert left == {1: Decimal("1.0000"), 2: Decimal("0.0000")}


def test_quantity_left_by_receipt(spark):
    L, po, ol, links = order_case(spark, 40)
    received = ol.withColumn("qty_received", F.when(F.col("order_line_id") == 1, F.lit(Decimal("0.2500"))).cast("decimal(18,4)"))
    for by_receipt, left in ((F.lit(True), "0.2500"), (F.col("order_line_id") == 2, "1.0000")):
        out = orders.order_qty_to_invoice(po, received, links, L.docs, by_receipt).collect()
        assert {r["order_line_id"]: r["qty_to_invoice"] for r in out} == {1: Decimal(left), 2: Decimal("0.0000")}


def test_bracket_taxes_last_match_wins(spark):
    po = opt(spark, "purchase_orders", [dict(order_id=1, state="purchase", amount_total=D(500)),
                                        dict(order_id=2, state="purchase", amount_total=D(5000))])
    ol = opt(spark, "order_lines", [dict(order_line_id=1, order_id=1, tax_ids=[4]), dict(order_line_id=2, order_id=2, tax_ids=None)])
    br = opt(spark, "tax_brackets", [
        dict(bracket_id=1, side="purchase", is_active=True, tax_ids=[7], low=D(0), high=D(1000)),
        dict(bracket_id=2, side="purchase", is_active=True, tax_ids=[8], low=D(500), high=D(600)),
        dict(bracket_id=3, side="purchase", is_active=False, tax_ids=[9], low=D(0), high=D(10000)),
    ])
    out = {r["order_line_id"]: r["tax_ids"] for r in orders.bracket_taxes(po, ol, br).collect()}
    assert out == {1: [4, 8], 2: None}


def test_bracket_ranges_match_at_every_magnitude(spark):
    # amounts on both sides of zero, at powers of two, at range ends and near the largest money value
    values = ["-5000.00", "-1024.00", "-1.00", "-0.50", "0.00", "0.01", "0.99", "1.00", "1.01", "2.00", "3.99",
              "4.00", "1023.99", "1024.00", "2799.99", "2800.00", "1000000000000.00", "9999999999999999.99"]
    amounts = [Decimal(v) for v in values]
    pairs = [(amounts[i], amounts[j]) for i in range(len(amounts)) for j in range(i, len(amounts), 3)]
    brackets = [
        dict(bracket_id=n, side="purchase", is_active=n % 5 != 0, tax_ids=[n], low=lo, high=hi)
        for n, (lo, hi) in enumerate(pairs, start=1)
    ]
    po = opt(spark, "purchase_orders", [dict(order_id=i, state="purchase", amount_total=a) for i, a in enumerate(amounts)])
    ol = opt(spark, "order_lines", [dict(order_line_id=i, order_id=i, tax_ids=[0]) for i in range(len(amounts))])
    br = opt(spark, "tax_brackets", brackets)
    expected = {}
    for i, a in enumerate(amounts):
        hits = [b for b in brackets if b["is_active"] and b["low"] <= a <= b["high"]]
        expected[i] = [0, max(hits, key=lambda b: b["bracket_id"])["bracket_id"]] if hits else [0]
    result = orders.bracket_taxes(po, ol, br)
    assert {r["order_line_id"]: r["tax_ids"] for r in result.collect()} == expected
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "_band" in plan
