"""Month-end work, transfers and text extracts on small built ledgers."""

import datetime as dt

from builders import D, ledger, line, table
from ledgerlake.operators import partners, printing
from ledgerlake.sources.curation import append_lines
from ledgerlake.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from ledgerlake.sources.text_extract import read_text_extract, write_text_extract


def test_deep_trees_and_rings_of_partners(spark):
    rows = [dict(partner_id=i, parent_id=i - 1 if i > 1 else None, name="p") for i in range(1, 41)]
    rows += [dict(partner_id=50, parent_id=51, name="ring"), dict(partner_id=51, parent_id=50, name="ring"), dict(partner_id=60, name="alone"), dict(partner_id=61, parent_id=99, name="lost")]
    got = {(r.root_id, r.partner_id) for r in partners.top_partners(table(spark, "partners", rows)).collect()}
    assert got == {(1, i) for i in range(1, 41)}


def test_payee_accounts_are_filled_in(spark):
    accounts = [(3, 5, None, "0099", "", "1"), (2, 5, None, " 0012-3 ", "Holder", "2"), (1, 5, None, " ", "x", "1"), (4, None, 7, "1", "own", "1")]
    accounts = spark.createDataFrame(accounts, OPTIONAL_SCHEMAS["bank_accounts"])
    pay = lambda i, partner: dict(payment_id=i, move_id=i, company_id=1, partner_id=partner, batch_id=1, name=f"P{i}", amount=D(9), state="posted", direction="outbound", date=dt.date(2026, 1, 1))
    L = ledger(spark, payments=[pay(1, 5), pay(2, 6)], partners=[dict(partner_id=5, name="Five"), dict(partner_id=6, name="Six")])
    got = {r.payment_id: (r.account_type, r.account_number, r.holder) for r in printing.bank_transfer_rows(L, accounts).collect()}
    assert got == {1: ("2", "0012-3", "Holder"), 2: (None, None, "Six")}


def test_text_extract_returns_every_value(spark, scratch):
    texts = ["", None, " a ", 'q"uote', '""', "a,b", "x\\ny\nz\r", "\\", "\\\\n", "\\N", "é☃\u2028", "\0", "#", "null"]
    rows = [dict(line_id=i, move_id=2**62, label=t, date=dt.date(1999, 12, 31), price_unit=D("0.0001"), debit=D("-1234567890123456.78"),
                 tax_ids=[None, [], [None, 3], [1]][i % 4]) for i, t in enumerate(texts)]
    lines = table(spark, "move_lines", rows)
    write_text_extract(lines, f"{scratch}/x")
    got, unreadable = read_text_extract(spark, f"{scratch}/x", SCHEMAS["move_lines"])
    assert got.exceptAll(lines).count() == lines.exceptAll(got).count() == unreadable.count() == 0


def test_unreadable_records_are_kept_with_a_reason(spark, scratch):
    schema = SCHEMAS["rates"]  # company_id, currency, date, rate
    records = ['"1","USD","2024-01-01","0.12345678"', '"1","USD","2024-01-01"', '"1","USD","2024-01-01","1","2"', '"one","USD","2024-13-01","1"', '"1","USD","2024-01-01","0.123456789"']
    spark.createDataFrame([(r,) for r in records], "value string").write.text(f"{scratch}/r")
    good, unreadable = read_text_extract(spark, f"{scratch}/r", schema)
    assert [tuple(r) for r in good.collect()] == [(1, "USD", dt.date(2024, 1, 1), D("0.12345678"))]
    assert {r.record: r.reason for r in unreadable.collect()} == {
        records[1]: "not 4 fields", records[2]: "not 4 fields", records[3]: "company_id is not bigint, date is not date", records[4]: "rate is not decimal(18,8)"}


def test_each_record_is_parsed_once(spark, scratch):
    spark.createDataFrame([('"1","USD","2024-01-01","0.5"',), ("",)], "value string").write.text(f"{scratch}/r")
    good, unreadable = read_text_extract(spark, f"{scratch}/r", SCHEMAS["rates"])
    assert [good.count(), *map(tuple, unreadable.collect())] == [1, ("", "not 4 fields")]
    for part in (good, unreadable):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1


def test_appended_lines_hold_no_null_tax_lists(spark, scratch):
    day = dt.date(2026, 1, 5)
    lines = table(spark, "move_lines", [line(1, 1, 1, day), line(2, 1, 1, day, tax_ids=[]), line(3, 1, 1, day, tax_ids=[4])])
    for _ in range(2):
        stored = append_lines(spark, lines, f"{scratch}/lines")
    assert {r.line_id: r.tax_ids for r in stored.collect()} == {1: [], 2: [], 3: [4]} and stored.count() == 3
