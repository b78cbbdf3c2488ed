"""Small ledgers built inside tests, with every table present and typed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlake.sources.ledger import Ledger
from ledgerlake.sources.schemas import SCHEMAS


def D(x) -> Decimal:
    return Decimal(str(x))


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def ledger(spark: SparkSession, **tables: list[dict]) -> Ledger:
    return Ledger({name: table(spark, name, tables.get(name, [])) for name in SCHEMAS})


def move(move_id, state="posted", date=dt.date(2026, 1, 5), write=dt.datetime(2026, 2, 1), **kw):
    row = dict(
        move_id=move_id, company_id=1, journal_id=1, name=f"M{move_id}", move_type="entry", state=state,
        date=date, due_date=date, currency="GTQ", amount_total=D(0), amount_total_signed=D(0),
        is_petty_cash=False, is_internal_credit_note=False, write_date=write,
    )
    row.update(kw)
    return row


def line(line_id, move_id, account_id, date, debit=0, credit=0, **kw):
    row = dict(
        line_id=line_id, move_id=move_id, company_id=1, account_id=account_id, date=date,
        debit=D(debit), credit=D(credit), amount_currency=D(debit) - D(credit), currency="GTQ",
    )
    row.update(kw)
    return row
