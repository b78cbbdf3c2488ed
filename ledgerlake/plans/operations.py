"""Queries over projects, costs, payments, audits, partner groups and derived
records, with their standard parameters."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audits, costs, derivations, partners, payments, projects, registers, reporting
from ledgerlake.sources.io import checkpoint_root
from ledgerlake.sources.ledger import read_ledger

Q1_2024 = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def project_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_billing(read_ledger(spark, data_dir))


def project_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_payments(read_ledger(spark, data_dir))


def project_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_cost_pivot(read_ledger(spark, data_dir))


def project_advances_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_advances_invoiced(read_ledger(spark, data_dir))


def project_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_statement(read_ledger(spark, data_dir))


def project_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_plan_totals(projects.project_statement(read_ledger(spark, data_dir)))


def costs_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.costs_by_invoice(read_ledger(spark, data_dir))


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_breakdown(costs.costs_by_invoice(read_ledger(spark, data_dir)))


def payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_matches(read_ledger(spark, data_dir))


def payment_document_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_document_lists(read_ledger(spark, data_dir))


def default_payment_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.default_payment_project(read_ledger(spark, data_dir))


def due_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.due_payables(read_ledger(spark, data_dir), *Q1_2024)


def bill_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.bill_credit_notes(read_ledger(spark, data_dir))


def payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_requests(read_ledger(spark, data_dir), *Q1_2024)


def bill_project_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.bill_project_lists(read_ledger(spark, data_dir))


def batch_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.batch_payment_totals(read_ledger(spark, data_dir).payments)


def cancel_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    pays = read_ledger(spark, data_dir).payments
    chosen = payments.batches_paid_in(pays, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    return payments.cancel_batches(pays, chosen)


def void_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    L = read_ledger(spark, data_dir)
    return payments.void_checks(L.payments, L.journals)


def duplicate_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_document_numbers(read_ledger(spark, data_dir))


def receipt_bill_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.receipt_bill_collisions(read_ledger(spark, data_dir))


def duplicate_customer_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_customer_refs(read_ledger(spark, data_dir))


def duplicate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_tax_ids(read_ledger(spark, data_dir).partners)


def invalid_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invalid_tax_ids(read_ledger(spark, data_dir).partners)


def master_data_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.master_data_violations(read_ledger(spark, data_dir))


def search_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.search_partners(read_ledger(spark, data_dir).partners, "ma", 100)


def partner_tree_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_tree_members(read_ledger(spark, data_dir).partners)


def partner_tree_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_tree_ledger(read_ledger(spark, data_dir))


def propagate_bank_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return derivations.propagate_bank_refs(read_ledger(spark, data_dir))


def backfill_tax_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return derivations.backfill_tax_regime(read_ledger(spark, data_dir))


def capitalizable_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return derivations.capitalizable_bills(read_ledger(spark, data_dir).docs)


def capitalization_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the entries, add the new ones to the table kept for ``data_dir`` under
    the checkpoint directory, store the documents with the capitalized bills marked as
    paid beside it, and return the stored entries."""
    L = read_ledger(spark, data_dir)
    store = f"{checkpoint_root(spark)}/ledgerlake/capitalization/{hashlib.sha256(data_dir.encode()).hexdigest()}"
    entries = derivations.append_entries(
        spark, derivations.capitalization_entries(L, dt.date(2025, 12, 31)), f"{store}/entries", ["bill_move_id", "side"])
    derivations.mark_capitalized_paid(L.docs, entries).write.mode("overwrite").parquet(f"{store}/documents")
    return entries


def project_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_cost_curve(read_ledger(spark, data_dir))


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four reports for SQL and count each one's rows for every company."""
    L = read_ledger(spark, data_dir)
    of_line = L.doc_lines(doc_columns=["company_id"]).select("line_id", F.col("doc_company_id").alias("company_id"))
    reports = {
        "purchase_register": registers.purchase_register(L),
        "sales_register": registers.sales_register(L),
        "costs_by_invoice": costs.costs_by_invoice(L).join(of_line, "line_id"),
        "project_statement": projects.project_statement(L),
    }
    for name, report in reports.items():
        reporting.publish_report(report, name)
    return reporting.published_row_counts(L.journals, list(reports))
