"""Declared schemas of the ledger tables.

Money is decimal(18,2), quantities and percentages decimal(18,4), rates
decimal(18,8), ids bigint. Reading with a declared schema keeps types stable
across deliveries and lets the Parquet reader skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)
TOTAL = T.DecimalType(28, 2)


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.strip().split(" ")
        dtype = {
            "id": T.LongType(),
            "ids": T.ArrayType(T.LongType()),
            "str": T.StringType(),
            "bool": T.BooleanType(),
            "date": T.DateType(),
            "ts": T.TimestampNTZType(),
            "money": MONEY,
            "qty": QTY,
            "rate": RATE,
        }[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        "account_id id, company_id id, code str, name str, internal_group str, account_type str,"
        " behavior str, currency str, is_carried_forward bool"
    ),
    "journals": _schema(
        "journal_id id, company_id id, code str, name str, type str, usage str,"
        " is_receipt_journal bool, capitalization_account_id id, bank_account_id id,"
        " next_check_number str"
    ),
    "taxes": _schema(
        "tax_id id, company_id id, name str, side str, tax_class str, method str, value qty,"
        " is_included bool"
    ),
    "rates": _schema("company_id id, currency str, date date, rate rate"),
    "projects": _schema(
        "project_id id, plan_id id, company_id id, code str, name str, planned_amount money"
    ),
    "partners": _schema(
        "partner_id id, parent_id id, name str, vat str, country str, tax_regime str,"
        " fiscal_position str, exclude_from_books bool, payable_account_id id"
    ),
    "products": _schema(
        "product_id id, code str, name str, kind str, cost_type str, category_cost_type str,"
        " exclude_from_books bool, exclude_from_costs bool"
    ),
    "moves": _schema(
        "move_id id, company_id id, journal_id id, partner_id id, name str, ref str,"
        " move_type str, state str, date date, invoice_date date, due_date date, currency str,"
        " payment_reference str, payment_state str, series str, invoice_type str, tax_regime str,"
        " project_id id, reversed_move_id id, capitalized_move_id id, is_petty_cash bool,"
        " is_internal_credit_note bool, bank_ref str, former_name str, amount_untaxed money,"
        " amount_total money, amount_residual money, amount_untaxed_signed money,"
        " amount_total_signed money, amount_residual_signed money, income_tax_withheld money,"
        " write_date ts"
    ),
    "move_lines": _schema(
        "line_id id, move_id id, company_id id, account_id id, partner_id id, product_id id,"
        " project_id id, receipt_id id, date date, label str, display_type str, currency str,"
        " tax_ids ids, quantity qty, price_unit qty, discount qty, debit money, credit money,"
        " amount_currency money, price_subtotal money, price_total money"
    ),
    "receipts": _schema(
        "receipt_id id, move_id id, company_id id, supplier_id id, series str, number str,"
        " date date, fiscal_position str, tax_regime str"
    ),
    "payments": _schema(
        "payment_id id, move_id id, company_id id, journal_id id, partner_id id, project_id id,"
        " batch_id id, name str, ref str, date date, state str, direction str, amount money,"
        " is_advance bool, is_non_negotiable bool, check_number str, concept str, bank_ref str"
    ),
    "reconciliations": _schema(
        "reconciliation_id id, debit_line_id id, credit_line_id id, amount money"
    ),
}

TABLES = tuple(SCHEMAS)

# Tables some deliveries carry and the core extract does not: payment batches,
# purchase orders with their lines, tax brackets, and journal lines linked to
# the order line they bill.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "bank_accounts": _schema("bank_account_id id, partner_id id, journal_id id, number str, holder str, account_type str"),
    "batches": _schema("batch_id id, company_id id, name str, date date, batch_type str, state str"),
    "batch_lines": _schema(
        "batch_line_id id, batch_id id, partner_id id, journal_id id, project_id id, payment_id id,"
        " bill_ids ids, amount_to_pay money, ref str, concept str, is_advance bool, is_non_negotiable bool"
    ),
    "purchase_orders": _schema(
        "order_id id, company_id id, partner_id id, project_id id, user_id id, date date, state str,"
        " is_petty_cash bool, amount_total money"
    ),
    "order_lines": _schema(
        "order_line_id id, order_id id, product_id id, receipt_id id, label str, display_type str,"
        " tax_ids ids, quantity qty, qty_received qty, price_unit qty, price_total money"
    ),
    "tax_brackets": _schema("bracket_id id, side str, is_active bool, tax_ids ids, low money, high money"),
    "bill_order_links": _schema("line_id id, move_id id, order_line_id id, quantity qty"),
}
