"""Journal reports: daily and monthly journals, journal by entry and by source
book, entry vouchers, subtotals and the monthly filing export.

Per-entry totals are computed as an aggregate joined back on move_id rather
than a window: the aggregate combines map-side, and adaptive execution can
split an oversized entry in the join, which it cannot do for a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import dec, total, zero_fill
from ledgerlake.functions.windows import number_rows
from ledgerlake.sources.ledger import Ledger


def _period(date_from, date_to):
    return F.col("date").between(F.lit(date_from), F.lit(date_to))


def journal_daily(L: Ledger, date_from: dt.date, date_to: dt.date, accounts=None) -> DataFrame:
    """Posted debit and credit per date, entry, account and line label."""
    where = _period(date_from, date_to)
    if accounts is not None:
        where = where & F.col("account_id").isin(list(accounts))
    return (
        L.posted_lines(where=where, doc_columns=["name"])
        .groupBy("company_id", "date", "move_id", F.col("doc_name").alias("move_name"), "account_id", "label")
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
        .select("company_id", "date", "move_id", "move_name", "account_id", "label", "debit", "credit")
    )


def journal_monthly(L: Ledger, date_from: dt.date, date_to: dt.date, accounts=None) -> DataFrame:
    """Posted debit and credit per company, month (year included), entry name,
    account and label; entries of a month that share a name are merged."""
    where = _period(date_from, date_to)
    if accounts is not None:
        where = where & F.col("account_id").isin(list(accounts))
    return (
        L.posted_lines(where=where, doc_columns=["name"])
        .groupBy(
            "company_id",
            F.trunc("date", "month").alias("month"),
            F.col("doc_name").alias("move_name"),
            "account_id",
            "label",
        )
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
    )


def journal_by_entry(
    L: Ledger, date_from: dt.date, date_to: dt.date, states=("posted",)
) -> DataFrame:
    """Every line of every entry in the period, unsummed, with the entry's totals."""
    rows = L.doc_lines(states, where=_period(date_from, date_to), doc_columns=["name"]).select(
        "line_id", "move_id", F.col("doc_name").alias("move_name"), "date", "account_id", "label",
        "debit", "credit",
    )
    totals = rows.groupBy("move_id").agg(
        total("debit").alias("entry_debit"), total("credit").alias("entry_credit")
    )
    return rows.join(totals, "move_id").select(
        "line_id", "move_id", "move_name", "date", "account_id", "label", "debit", "credit",
        "entry_debit", "entry_credit",
    )


def journal_by_source(
    L: Ledger, date_from: dt.date, date_to: dt.date, journals=None
) -> DataFrame:
    """Posted debit and credit per journal, date and account, with day totals per journal."""
    rows = L.posted_lines(where=_period(date_from, date_to), doc_columns=["journal_id"]).withColumnRenamed(
        "doc_journal_id", "journal_id"
    )
    if journals is not None:
        rows = rows.filter(F.col("journal_id").isin(list(journals)))
    sums = rows.groupBy("journal_id", "date", "account_id").agg(
        total("debit").alias("debit"), total("credit").alias("credit")
    )
    days = sums.groupBy("journal_id", "date").agg(
        total("debit").alias("day_debit"), total("credit").alias("day_credit")
    )
    return sums.join(days, ["journal_id", "date"]).select(
        "journal_id", "date", "account_id", "debit", "credit", "day_debit", "day_credit"
    )


def entry_vouchers(L: Ledger, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Header of each posted entry dated in the period that has lines: totals,
    line count and whether any line carries a project."""
    per_entry = L.lines.groupBy("move_id").agg(
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        F.count(F.lit(1)).alias("line_count"),
        F.bool_or(F.col("project_id").isNotNull()).alias("has_project"),
    )
    docs = L.docs.filter((F.col("state") == "posted") & _period(date_from, date_to)).select(
        "move_id", "name", "date", "journal_id"
    )
    return docs.join(per_entry, "move_id").select(
        "move_id", "name", "date", "journal_id", "debit", "credit", "line_count", "has_project"
    )


def journal_subtotals(L: Ledger) -> DataFrame:
    """Posted debit and credit per company and month, per company and year, and
    per company, as one rollup."""
    rolled = (
        L.posted_lines()
        .select("company_id", F.year("date").alias("year"), F.trunc("date", "month").alias("month"), "debit", "credit")
        .rollup("company_id", "year", "month")
        .agg(
            F.sum("debit").alias("debit"),
            F.sum("credit").alias("credit"),
            F.grouping_id().alias("_gid"),
        )
        .filter(F.col("_gid") < 7)
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "company_id",
        "year",
        "month",
        zero_fill("debit").alias("debit"),
        zero_fill("credit").alias("credit"),
    )


MONTHLY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("row_number", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("move_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("debit", T.DecimalType(28, 2)),
        T.StructField("credit", T.DecimalType(28, 2)),
        T.StructField("company_id", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)


def monthly_journal_rows(L: Ledger) -> DataFrame:
    """Posted lines numbered per company and month in (date, move_id, line_id)
    order, each month followed by a totals row with null row_number."""
    lines = L.posted_lines().select(
        "company_id",
        F.trunc("date", "month").alias("month"),
        "line_id",
        "move_id",
        "date",
        "account_id",
        dec("debit").alias("debit"),
        dec("credit").alias("credit"),
    )
    numbered = number_rows(lines, ["company_id", "month"], ["date", "move_id", "line_id"], "row_number")
    totals = lines.groupBy("company_id", "month").agg(
        total("debit").alias("debit"), total("credit").alias("credit")
    )
    return numbered.unionByName(totals, allowMissingColumns=True).select(
        "company_id", "month", "row_number", "line_id", "move_id", "date", "account_id", "debit", "credit"
    )


def export_monthly_journal_files(L: Ledger, spark, out_dir: str) -> DataFrame:
    """Write one folder per company and month (CSV with header, detail rows in
    order, totals row last) and return the files read back.

    Partition overwrite is dynamic, so rewriting a month replaces that month's
    files and leaves other months alone. The global sort range-partitions the
    rows, so a busy month is written by many tasks as consecutive part files.
    """
    rows = monthly_journal_rows(L)
    (
        rows.orderBy("company_id", "month", F.col("row_number").asc_nulls_last())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("company_id", "month")
        .csv(out_dir)
    )
    back = spark.read.schema(MONTHLY_FILE_SCHEMA).option("header", True).csv(out_dir)
    return back.select(
        "company_id", "month", "row_number", "line_id", "move_id", "date", "account_id", "debit", "credit"
    )
