"""Printable data: labels of journal lines and documents, amounts in words,
check vouchers and bank transfer instructions.

Every function adds columns to whole tables with built-in expressions, so the
wording runs inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import spanish
from ledgerlake.operators.payments import payment_counterparts, payment_document_lists
from ledgerlake.sources.ledger import Ledger


def amount_text(col) -> F.Column:
    """Amount with comma thousands separators and two decimals, like 1,234.50."""
    return F.format_number(col, 2)


def label_journal_items(L: Ledger) -> DataFrame:
    """Document number, project, account and formatted amounts of every line."""
    docs = L.docs.select("move_id", "series", "ref")
    projects = L.projects.select(
        "project_id", F.col("code").alias("project_code"), F.col("name").alias("project_name")
    )
    accounts = L.accounts.select(
        "account_id", F.col("code").alias("account_code"), F.col("name").alias("account_name")
    )
    rows = (
        L.lines.select("line_id", "move_id", "project_id", "account_id", "label", "debit", "credit")
        .join(docs, "move_id", "left")
        .join(projects, "project_id", "left")
        .join(accounts, "account_id", "left")
    )
    return rows.select(
        "line_id",
        F.when(F.col("series").isNull() & F.col("ref").isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat_ws(" - ", "series", "ref"))
        .alias("doc_number"),
        F.when(
            F.col("project_id").isNotNull(),
            F.concat(F.lit("["), F.col("project_code"), F.lit("] "), F.col("project_name")),
        ).alias("project_label"),
        F.concat(F.col("account_code"), F.lit(" - "), F.col("account_name")).alias("account_label"),
        F.when(F.col("label").isNull() | (F.col("label") == ""), F.lit("-")).otherwise(F.col("label")).alias("description"),
        amount_text(F.col("debit")).alias("debit_text"),
        amount_text(F.col("credit")).alias("credit_text"),
    )


def label_document_dates(docs: DataFrame) -> DataFrame:
    """Numeric date, month name, long date with weekday and city heading of
    every document."""
    d = F.col("date")
    return docs.select(
        "move_id",
        F.date_format(d, "dd/MM/yyyy").alias("date_text"),
        spanish.month_name(d).alias("month_name"),
        spanish.long_date(d).alias("long_text"),
        spanish.city_heading(d).alias("heading"),
    )


def spell_payment_amounts(payments: DataFrame) -> DataFrame:
    """Every payment with its amount in Spanish words ('... con NN/100' or '... exactos')."""
    return payments.select(
        "payment_id", "amount", spanish.amount_in_words(F.col("amount")).alias("amount_words")
    )


def check_amount_lines(payments: DataFrame) -> DataFrame:
    """Legal amount line of every check payment."""
    return payments.filter(F.col("check_number").isNotNull()).select(
        "payment_id", "check_number", "amount", spanish.check_amount_line(F.col("amount")).alias("amount_line")
    )


def check_vouchers(L: Ledger) -> DataFrame:
    """Data printed on each check payment and its voucher: bank, amount line,
    dated heading, project, concept, non-negotiable flag, settled documents
    and the entry's lines (as JSON text, one object per line)."""
    pays = L.payments.filter(F.col("check_number").isNotNull())
    journals = L.journals.select("journal_id", F.col("name").alias("bank"), "bank_account_id")
    projects = L.projects.select("project_id", F.col("code").alias("p_code"), F.col("name").alias("p_name"))
    accounts = L.accounts.select("account_id", "code", "name")
    entry_lines = (
        L.lines.select("move_id", "line_id", "account_id", "debit", "credit")
        .join(pays.select("move_id"), "move_id", "left_semi")
        .join(accounts, "account_id", "left")
        .groupBy("move_id")
        .agg(
            F.to_json(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("line_id", "code", "name", "debit", "credit"))),
                    lambda s: F.struct(s["code"].alias("code"), s["name"].alias("name"),
                                       s["debit"].alias("debit"), s["credit"].alias("credit")),
                )
            ).alias("entry_lines")
        )
    )
    documents = payment_document_lists(L)
    return (
        pays.join(journals, "journal_id", "left")
        .join(projects, "project_id", "left")
        .join(documents, "payment_id", "left")
        .join(entry_lines, "move_id", "left")
        .select(
            "payment_id",
            "name",
            "bank",
            "bank_account_id",
            "check_number",
            "amount",
            spanish.check_amount_line(F.col("amount")).alias("amount_line"),
            spanish.city_heading(F.col("date")).alias("heading"),
            F.when(F.col("project_id").isNotNull(), F.concat(F.lit("["), F.col("p_code"), F.lit("] "), F.col("p_name"))).alias("project"),
            "concept",
            "is_non_negotiable",
            "documents",
            "entry_lines",
        )
    )


def payee_accounts(bank_accounts: DataFrame) -> DataFrame:
    """One bank account per payee: the first registered one (lowest id) that has a number,
    without white space around it."""
    number = F.regexp_replace("number", r"^\s+|\s+$", "")
    return (
        bank_accounts.withColumn("account_number", number).filter(F.col("partner_id").isNotNull() & (F.col("account_number") != ""))
        .groupBy("partner_id").agg(F.min_by(F.struct("account_type", "account_number", "holder"), "bank_account_id").alias("account"))
    )


def bank_transfer_rows(L: Ledger, bank_accounts: DataFrame) -> DataFrame:
    """One transfer instruction per payment of a batch: payee account, tax id,
    holder, amount, reference, payment name, first settled vendor bill (lowest
    id) or 'ANTICIPO', amount again and journal.

    The account is the payee's of ``payee_accounts``, null if there is none; a payee whose
    account names no holder is the holder."""
    pays = L.payments.filter(F.col("batch_id").isNotNull())
    first_bill = (
        payment_counterparts(L, pays)
        .filter(F.col("other_move_type") == "in_invoice")
        .groupBy("payment_id")
        .agg(F.min("other_move_id").alias("bill_id"))
        .join(L.docs.select(F.col("move_id").alias("bill_id"), F.col("name").alias("bill_name")), "bill_id", "left")
    )
    partners = L.partners.select("partner_id", "vat", F.col("name").alias("holder"))
    journals = L.journals.select("journal_id", F.col("name").alias("journal"))
    return (
        pays.join(partners, "partner_id", "left")
        .join(payee_accounts(bank_accounts), "partner_id", "left")
        .join(journals, "journal_id", "left")
        .join(first_bill, "payment_id", "left")
        .select(
            "batch_id",
            "payment_id",
            "account.account_type",
            "account.account_number",
            "vat",
            F.when(F.trim("account.holder") != "", F.col("account.holder")).otherwise(F.col("holder")).alias("holder"),
            "amount",
            F.lit("").alias("blank"),
            F.coalesce("ref", F.lit("")).alias("reference"),
            F.col("name").alias("payment_name"),
            F.coalesce("bill_name", F.lit("ANTICIPO")).alias("bill"),
            F.col("amount").alias("amount_again"),
            "journal",
        )
    )


TRANSFER_HEADER = ["Tipo", "Cuenta", "NIT", "Nombre", "Monto", "Vacio", "Circular", "Asiento", "Factura",
                   "Monto2", "Diario"]
TRANSFER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRANSFER_HEADER] + [T.StructField("batch_id", T.LongType())]
)


def write_transfer_file(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write transfer instructions as pipe-delimited, fully quoted CSV with a
    header, one folder per batch; return the files read back."""
    cols = ["account_type", "account_number", "vat", "holder", "amount", "blank", "reference", "payment_name",
            "bill", "amount_again", "journal"]
    (
        rows.select(*[F.col(c).cast("string").alias(h) for c, h in zip(cols, TRANSFER_HEADER)], "batch_id")
        .repartition("batch_id")  # one file for each batch
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .option("sep", "|")
        .option("quoteAll", True)
        .option("header", True)
        .csv(out_dir)
    )
    return spark.read.schema(TRANSFER_SCHEMA).option("sep", "|").option("header", True).csv(out_dir)


def reconcile_candidates(L: Ledger, text: str) -> DataFrame:
    """Lines offered for bank reconciliation: lines on cash and bank accounts
    of posted documents, or lines whose document's bank reference contains
    ``text`` (case ignored)."""
    cash = L.accounts.filter(F.col("account_type") == "asset_cash").select("account_id", F.lit(True).alias("_cash"))
    docs = L.docs.select(
        "move_id",
        (F.col("state") == "posted").alias("_posted"),
        F.coalesce(F.lower("bank_ref").contains(text.lower()), F.lit(False)).alias("_by_ref"),
    )
    rows = L.lines.select("line_id", "move_id", "account_id").join(docs, "move_id").join(cash, "account_id", "left")
    by_account = F.coalesce(F.col("_cash"), F.lit(False)) & F.col("_posted")
    by_ref = F.col("_by_ref")
    return rows.filter(by_account | by_ref).select(
        "line_id",
        "move_id",
        F.when(by_account & by_ref, "both").when(by_account, "account").otherwise("bank_ref").alias("matched_by"),
    )
