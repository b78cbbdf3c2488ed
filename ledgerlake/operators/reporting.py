"""Working with finished reports: pick journal items, expose a report as a
named view, slice it, order it for presentation, keep a partner group, and
export a book as numbered files with totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import total
from ledgerlake.functions.windows import number_rows
from ledgerlake.operators.partners import expand_descendants
from ledgerlake.sources.ledger import Ledger


def select_items(
    L: Ledger,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    company=None,
    accounts=None,
    journals=None,
    states=("posted",),
) -> DataFrame:
    """Journal items scoped by period (either bound may be absent), company,
    accounts, journals and document states; absent lists mean all."""
    where = None
    for cond in (
        None if date_from is None else F.col("date") >= F.lit(date_from),
        None if date_to is None else F.col("date") <= F.lit(date_to),
        None if company is None else F.col("company_id") == F.lit(company),
        None if accounts is None else F.col("account_id").isin(list(accounts)),
    ):
        if cond is not None:
            where = cond if where is None else where & cond
    items = L.doc_lines(states, where=where, doc_columns=["journal_id", "name", "state"])
    if journals is not None:
        items = items.filter(F.col("doc_journal_id").isin(list(journals)))
    return items


def report_view(report: DataFrame, name: str, company=None) -> DataFrame:
    """Register a report (optionally one company's rows) as a temporary view
    that can be queried with ``spark.sql(..., args=...)``; returns the view."""
    scoped = report if company is None else report.filter(F.col("company_id") == F.lit(company))
    scoped.createOrReplaceTempView(name)
    return report.sparkSession.table(name)


def publish_report(report: DataFrame, name: str) -> None:
    """Let SQL read a report with a company_id as ``name(company)``, a table function that
    holds the company's rows, as in ``SELECT * FROM sales_register(1)``. The session keeps
    the rows of all companies as the view ``name_rows``."""
    report.createOrReplaceTempView(f"{name}_rows")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in report.schema)
    report.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(company BIGINT) RETURNS TABLE ({columns}) "
        f"RETURN SELECT * FROM {name}_rows r WHERE r.company_id = {name}.company")


def published_row_counts(companies: DataFrame, names: Sequence[str]) -> DataFrame:
    """(report, company_id, row_count) of published reports for every company."""
    companies.select("company_id").distinct().createOrReplaceTempView("report_companies")
    return companies.sparkSession.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS report, company_id, (SELECT count(*) FROM {name}(c.company_id)) AS row_count FROM report_companies c" for name in names))


INVOICE_TYPES = ("in_invoice", "out_invoice")
REFUND_TYPES = ("in_refund", "out_refund")


def slice_report(report: DataFrame, predicate: Column | None = None, columns=None, preset: str | None = None) -> DataFrame:
    """A user-chosen filter (any AND/OR Column) and column list over a report;
    presets 'invoices' and 'credit_notes' keep one kind of document by its
    move_type column."""
    out = report
    if preset == "invoices":
        out = out.filter(F.col("move_type").isin(*INVOICE_TYPES))
    elif preset == "credit_notes":
        out = out.filter(F.col("move_type").isin(*REFUND_TYPES))
    elif preset is not None:
        raise ValueError(f"unknown preset {preset!r}")
    if predicate is not None:
        out = out.filter(predicate)
    return out.select(*columns) if columns else out


def order_report(report: DataFrame, keys, tie_break=("move_id", "line_id", "receipt_id"), limit: int | None = None) -> DataFrame:
    """Presentation order by ``keys`` (columns or Column expressions), then by
    whichever id columns the report has so the order is total; ``limit`` keeps
    the first rows (a top-k)."""
    named = {k for k in keys if isinstance(k, str)}
    extra = [c for c in tie_break if c in report.columns and c not in named]
    ordered = report.orderBy(*keys, *extra)
    return ordered.limit(limit) if limit is not None else ordered


def filter_partner_tree(report: DataFrame, partners: DataFrame, roots: DataFrame, partner_col: str = "partner_id") -> DataFrame:
    """Rows of a report whose partner is one of ``roots`` (DataFrame of
    partner_id) or any of their descendants."""
    members = expand_descendants(partners, roots).select(F.col("partner_id").alias(partner_col)).distinct()
    return report.join(members, partner_col, "left_semi")


def export_book(book: DataFrame, amount_cols, out_dir: str, order=("date", "move_id")) -> DataFrame:
    """Write a book as CSV files per company and month: detail rows numbered
    from 1 in book order, then one totals row (row_number null) per month.
    Rewriting a month replaces its files. Returns the files read back."""
    spark = book.sparkSession
    rows = book.withColumn("period", F.trunc("date", "month"))
    numbered = number_rows(rows, ["company_id", "period"], list(order), "row_number")
    totals = rows.groupBy("company_id", "period").agg(*[total(c).alias(c) for c in amount_cols])
    out = numbered.unionByName(totals, allowMissingColumns=True)
    columns = [c for c in out.columns if c not in ("company_id", "period")]
    (
        out.select(*columns, "company_id", "period")
        .orderBy("company_id", "period", F.col("row_number").asc_nulls_last())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("company_id", "period")
        .csv(out_dir)
    )
    schema = out.select(*columns, "company_id", "period").schema
    return spark.read.schema(schema).option("header", True).csv(out_dir)


def report_totals(report: DataFrame, group_by=()) -> DataFrame:
    """Sum of every decimal (amount) column of any report, optionally per
    ``group_by`` columns; an empty report gives no row."""
    amounts = [f.name for f in report.schema.fields if isinstance(f.dataType, T.DecimalType) and f.name not in group_by]
    sums = [F.sum(c).cast(T.DecimalType(38, report.schema[c].dataType.scale)).alias(c) for c in amounts]
    grouped = report.groupBy(*group_by) if group_by else report
    return grouped.agg(*sums, F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 0)
