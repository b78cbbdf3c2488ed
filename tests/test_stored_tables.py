"""Stored tables keep every delivered row through replays, stopped writes and nulls."""

import datetime as dt
import os

from builders import line, move, table
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerlake.functions.windows import number_rows
from ledgerlake.operators.derivations import append_entries
from ledgerlake.plans import operations
from ledgerlake.sources import curation
from ledgerlake.sources.curation import append_lines, upsert_documents
from ledgerlake.sources.io import Scratch
from ledgerlake.sources.ledger import current_documents, scan_table
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.streaming.balances import run_account_balances


def test_numbering_keeps_rows_with_null_keys(spark):
    df = spark.createDataFrame([(1, None, 5), (1, None, 3), (1, dt.date(2024, 1, 1), 9)], "company int, period date, id int")
    got = number_rows(df, ["company", "period"], ["id"], "n").select("period", "id", "n").collect()
    assert sorted((str(r.period), r.id, r.n) for r in got) == [("2024-01-01", 9, 1), ("None", 3, 1), ("None", 5, 2)]


def test_merge_takes_new_rows_of_every_delivery_and_survives_a_stopped_run(spark, sf_dir, scratch):
    moves = scan_table(spark, sf_dir, "moves")
    half = moves.filter(F.col("move_id") % 2 == 0)
    upsert_documents(spark, half, scratch)
    # A run that stopped while it wrote the next version left part of it behind.
    half.limit(3).write.parquet(f"{scratch}/version=2")
    merged = upsert_documents(spark, moves, scratch)
    assert merged.count() == current_documents(moves).count()
    assert upsert_documents(spark, half, scratch).count() == merged.count()


def test_appends_restart_after_a_stopped_first_write(spark, sf_dir, scratch):
    os.makedirs(f"{scratch}/lines/_temporary")
    os.makedirs(f"{scratch}/entries/_temporary")
    lines = scan_table(spark, sf_dir, "move_lines").limit(50)
    assert append_lines(spark, lines, f"{scratch}/lines").count() == lines.select("line_id").distinct().count()
    rows = spark.createDataFrame([(1, "debit"), (1, "credit")], "bill long, side string")
    for _ in range(2):
        assert append_entries(spark, rows, f"{scratch}/entries", ["bill", "side"]).count() == 2


def test_appends_deduplicate_a_delivery_once(spark, scratch, monkeypatch):
    """And a first append looks for no stored lines."""
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: plans.append(self._df._jdf.queryExecution().optimizedPlan().toString()) or write(self, *args))
    days = [dt.date(2026, 1, 5), dt.date(2026, 2, 5), None]
    rows = [line(i, i, 1, days[i % 3]) | dict(company_id=[1, None][i % 2]) for i in range(12)]
    for delivered in (rows[:8] + rows[:4], rows[4:] + rows[6:]):
        stored = append_lines(spark, table(spark, "move_lines", delivered), f"{scratch}/lines")
    assert sorted(r.line_id for r in stored.collect()) == list(range(12))
    assert [plan.count("Aggregate [line_id") for plan in plans] == [1, 1]
    assert ["Join" in plan for plan in plans] == [False, True]


def test_capitalizing_again_adds_nothing(spark, sf_dir):
    first = operations.capitalization_entries(spark, sf_dir).count()
    assert operations.capitalization_entries(spark, sf_dir).count() == first > 0


def test_lines_of_a_draft_count_once_it_is_posted(spark, sf_dir, scratch):
    lines = scan_table(spark, sf_dir, "move_lines").filter("move_id is not null").limit(20)
    lines.write.parquet(f"{scratch}/inbox")
    documents = lines.select("move_id").distinct()
    run = lambda state: run_account_balances(spark, f"{scratch}/inbox", documents.withColumn("state", F.lit(state)), f"{scratch}/balances", f"{scratch}/state")
    assert run("draft").count() == 0
    assert run("posted").agg(F.sum("line_count")).first()[0] == lines.select("line_id").distinct().count()


def test_lines_meet_unknown_documents_without_a_shuffle(spark, scratch):
    day = dt.date(2026, 1, 5)
    rows = dict(
        accounts=[dict(account_id=1, company_id=1)], journals=[dict(journal_id=1)], moves=[move(i) for i in range(3000)],
        move_lines=[line(i, i, 1, day) for i in range(3000)] + [line(5, 5, 1, day), line(3001, 9999, 1, day), line(3002, None, 1, day), line(3003, 1, 7, day), line(None, 1, 1, day)])
    for name in SCHEMAS:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    counts = {r.table_name: tuple(r)[1:] for r in curation.load_ledger_extract(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts["move_lines"] == (3005, 3000, 1, 4) and counts["moves"] == (3000, 3000, 0, 0)
    reasons = spark.read.parquet(f"{scratch}/out/quarantine").groupBy("reason").count().collect()
    assert {r[0]: r[1] for r in reasons} == {"unknown move_id": 2, "unknown account_id": 1, "null line_id": 1}

    raw = {name: scan_table(spark, f"{scratch}/in", name) for name in SCHEMAS}
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1k")  # less than the documents' ids
    try:
        with Scratch(spark) as stored:
            plan = curation._flag_invalid("move_lines", raw["move_lines"], raw, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
