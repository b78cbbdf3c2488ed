"""Spanish wording of amounts and dates, checked against a plain recursive
Python version of the same rules over many amounts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import spanish

SMALL = spanish.UNITS


def words(n: int) -> str:
    if n < 30:
        return SMALL[n]
    if n < 100:
        t, u = divmod(n, 10)
        return spanish.TENS[t] + (f" y {SMALL[u]}" if u else "")
    if n == 100:
        return "cien"
    if n < 1000:
        h, r = divmod(n, 100)
        return spanish.HUNDREDS[h] + (f" {words(r)}" if r else "")
    if n < 2000:
        return "un mil" + (f" {words(n % 1000)}" if n % 1000 else "")
    if n < 1_000_000:
        return words(n // 1000) + " mil" + (f" {words(n % 1000)}" if n % 1000 else "")
    if n < 2_000_000:
        return "un millón" + (f" {words(n % 1_000_000)}" if n % 1_000_000 else "")
    return words(n // 1_000_000) + " millones" + (f" {words(n % 1_000_000)}" if n % 1_000_000 else "")


def test_worked_amounts(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"),), (Decimal("1031.50"),), (Decimal("21000.00"),), (Decimal("100.05"),)], "a decimal(18,2)"
    )
    rows = df.select(spanish.amount_in_words(F.col("a")).alias("w"), spanish.check_amount_line(F.col("a")).alias("c")).collect()
    assert [r["w"] for r in rows] == [
        "cien exactos", "un mil treinta y uno con 50/100", "veintiuno mil exactos", "cien con 05/100",
    ]
    assert rows[3]["c"] == "CIEN CON 5/100"


def test_words_match_recursive_rules(spark):
    values = list(range(0, 2100)) + [
        9_999, 10_000, 21_000, 100_000, 101_101, 999_999, 1_000_000, 1_000_001, 1_999_999, 2_000_000,
        21_000_000, 123_456_789, 999_999_999_999,
    ]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r["n"]: r["w"] for r in df.select("n", spanish.number_words(F.col("n")).alias("w")).collect()}
    assert got == {v: words(v) for v in values}


def test_out_of_range_has_no_words(spark):
    df = spark.createDataFrame([(-1,), (10**12,)], "n long")
    assert [r["w"] for r in df.select(spanish.number_words(F.col("n")).alias("w")).collect()] == [None, None]


def test_date_wording(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 1),)], "d date")
    r = df.select(spanish.long_date(F.col("d")).alias("l"), spanish.city_heading(F.col("d")).alias("h")).first()
    assert r["l"] == "Miércoles 1 de Abril del 2026"
    assert r["h"] == "Guatemala, 1 de Abril de 2026"
