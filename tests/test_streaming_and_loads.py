"""Streaming balances survive a restart and count re-delivered lines once; a
curated load run twice gives the same tables and counts."""

import os

from pyspark.sql import functions as F

from ledgerlake.sources.curation import load_ledger_extract
from ledgerlake.sources.ledger import read_ledger
from ledgerlake.streaming.balances import run_account_balances


def expected_balances(L):
    posted = L.posted_lines()
    return sorted(
        tuple(r)
        for r in posted.groupBy("company_id", "account_id")
        .agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"), F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
        .collect()
    )


def got_balances(df):
    return sorted(tuple(r) for r in df.select("company_id", "account_id", "debit", "credit", "line_count", "last_date").collect())


def test_stream_restart_counts_each_line_once(spark, sf_dir, scratch):
    L = read_ledger(spark, sf_dir)
    lines = L.move_lines
    inbox = os.path.join(scratch, "inbox")
    first = lines.filter(F.pmod("line_id", F.lit(2)) == 0)
    # The second delivery repeats a slice of the first one.
    second = lines.filter((F.pmod("line_id", F.lit(2)) == 1) | (F.pmod("line_id", F.lit(10)) == 0))
    first.coalesce(1).write.parquet(os.path.join(inbox, "part=1"))
    table, checkpoint = os.path.join(scratch, "balances"), os.path.join(scratch, "checkpoint")
    partial = run_account_balances(spark, os.path.join(inbox, "*"), L.docs, table, checkpoint)
    assert partial.count() > 0
    second.coalesce(1).write.parquet(os.path.join(inbox, "part=2"))
    final = run_account_balances(spark, os.path.join(inbox, "*"), L.docs, table, checkpoint)
    assert got_balances(final) == expected_balances(L)


def test_curated_load_rerun_is_stable(spark, sf_dir, scratch):
    out = os.path.join(scratch, "curated")
    first = sorted(tuple(r) for r in load_ledger_extract(spark, sf_dir, out).collect())
    kept_lines = spark.read.parquet(os.path.join(out, "curated", "move_lines")).count()
    second = sorted(tuple(r) for r in load_ledger_extract(spark, sf_dir, out).collect())
    assert first == second
    assert spark.read.parquet(os.path.join(out, "curated", "move_lines")).count() == kept_lines
    counts = {r[0]: r for r in first}
    assert counts["move_lines"][1] == counts["move_lines"][2] + counts["move_lines"][3] + counts["move_lines"][4]
