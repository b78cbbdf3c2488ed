"""Settlement groups and cash flow on small ledgers made up for the tests."""

import datetime as dt

import pytest

from builders import D, ledger, line, move
from ledgerlake.operators import settlements

JAN, FEB = dt.date(2026, 1, 5), dt.date(2026, 2, 9)
ACCOUNTS = [dict(account_id=i, company_id=1, code=str(i), account_type=t, internal_group="asset", name=t, is_carried_forward=True)
            for i, t in enumerate(("asset_cash", "asset_receivable", "income", "liability_current", "expense"), 1)]


def edge(i, debit, credit, amount):
    return dict(reconciliation_id=i, debit_line_id=debit, credit_line_id=credit, amount=D(amount))


def test_groups_follow_chains_rings_and_unknown_lines(spark):
    lines = [line(i, 1, 2, JAN, debit=d, credit=c) for i, d, c in
             [(1, 10, 0), (2, 0, 4), (3, 0, 6), (4, 5, 0), (5, 0, 2), (6, 7, 0), (9, 1, 0)]]
    edges = [edge(1, 1, 2, 4), edge(2, 1, 3, 6), edge(3, 3, 2, 1), edge(4, 4, 5, 2), edge(5, 4, 5, 2), edge(6, 6, 6, 7), edge(7, 50, 5, 1)]
    L = ledger(spark, move_lines=lines + lines[:2], reconciliations=edges)
    got = {r.line_id: tuple(r)[1:] for r in settlements.settlement_groups(L).collect()}
    first, second = (1, 3, D(0), True), (4, 3, D(3), False)
    assert got == {1: first, 2: first, 3: first, 4: second, 5: second, 50: second, 6: (6, 1, D(7), False)}


def test_long_chains_are_one_group(spark):
    L = ledger(spark, reconciliations=[edge(i, i, i + 1, 1) for i in range(1, 200)])
    assert {(r.group_id, r.line_count) for r in settlements.settlement_groups(L).collect()} == {(1, 200)}


def test_payments_reach_the_accounts_of_what_they_settle(spark):
    """An invoice of 112 (100 income, 12 tax) is paid with 56 in January, together with an
    advance of 20 that settles nothing; a refund of 50 is paid out in February."""
    moves = [move(1, move_type="out_invoice", date=JAN), move(2, date=JAN), move(3, move_type="out_refund", date=FEB), move(4, date=FEB)]
    lines = [
        line(1, 1, 2, JAN, debit=112), line(2, 1, 3, JAN, credit=100), line(3, 1, 4, JAN, credit=12),
        line(4, 2, 1, JAN, debit=76), line(5, 2, 2, JAN, credit=56), line(6, 2, 2, JAN, credit=20),
        line(7, 3, 3, FEB, debit=50), line(8, 3, 2, FEB, credit=50),
        line(9, 4, 2, FEB, debit=50), line(10, 4, 1, FEB, credit=50),
    ]
    L = ledger(spark, accounts=ACCOUNTS, moves=moves, move_lines=lines + lines[4:5], reconciliations=[edge(1, 1, 5, 56), edge(2, 9, 8, 50)])
    got = {(r.month.month, r.account_id): (r.received, r.paid) for r in settlements.cash_flow_statement(L).collect()}
    assert got == {(1, 2): (20, 0), (1, 3): (pytest.approx(50), 0), (1, 4): (pytest.approx(6), 0), (2, 3): (0, pytest.approx(50))}


def test_documents_that_cancel_out_pass_nothing_on(spark):
    moves = [move(1, move_type="out_invoice", date=JAN), move(2, date=JAN), move(3, state="draft", move_type="out_invoice", date=JAN)]
    lines = [
        line(1, 1, 2, JAN, debit=10), line(2, 1, 2, JAN, credit=10), line(3, 1, 3, JAN, credit=7), line(4, 1, 5, JAN, debit=7),
        line(5, 2, 1, JAN, debit=15), line(6, 2, 2, JAN, credit=10), line(7, 2, 2, JAN, credit=5), line(8, 3, 2, JAN, debit=5), line(9, 3, 3, JAN, credit=5),
    ]
    L = ledger(spark, accounts=ACCOUNTS, moves=moves, move_lines=lines, reconciliations=[edge(1, 1, 6, 10), edge(2, 8, 7, 5)])
    assert [tuple(r)[2:] for r in settlements.cash_flow_statement(L).collect()] == [(2, 15, 0)]
