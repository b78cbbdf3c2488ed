"""Spanish wording of amounts and dates, as built-in column expressions.

Number words follow the Guatemalan check convention: 0-29 are single words
written without accents; tens join units with ' y '; 100 is 'cien' and
101-199 start with 'ciento'; 1,000-1,999 start with 'un mil'; 1,000,000-1,999,999
with 'un millón'; larger amounts say '<n> mil' and '<n> millones'
(21,000 is 'veintiuno mil'). Amounts from 10^12 up, and negative amounts,
have no wording (null).

The words for 0-999 are generated once from the base lists below into a
1,000-entry constant array, so each amount is worded with a few array lookups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for 0 to 29, written without accents.
UNITS = [
    "cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve",
    "diez", "once", "doce", "trece", "catorce", "quince", "dieciseis", "diecisiete", "dieciocho",
    "diecinueve", "veinte", "veintiuno", "veintidos", "veintitres", "veinticuatro", "veinticinco",
    "veintiseis", "veintisiete", "veintiocho", "veintinueve",
]
# Tens from 30 to 90.
TENS = {3: "treinta", 4: "cuarenta", 5: "cincuenta", 6: "sesenta", 7: "setenta", 8: "ochenta", 9: "noventa"}
# Hundreds from 100 to 900; exactly 100 is "cien".
HUNDREDS = {
    1: "ciento", 2: "doscientos", 3: "trescientos", 4: "cuatrocientos", 5: "quinientos",
    6: "seiscientos", 7: "setecientos", 8: "ochocientos", 9: "novecientos",
}
# Month names and weekday names (Monday first) as printed on documents.
MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre",
    "Octubre", "Noviembre", "Diciembre",
]
WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def words_below_thousand(n: int) -> str:
    """Words of 0 <= n < 1000."""
    if n < 30:
        return UNITS[n]
    if n < 100:
        tens, unit = divmod(n, 10)
        return TENS[tens] + ("" if unit == 0 else " y " + UNITS[unit])
    if n == 100:
        return "cien"
    hundred, rest = divmod(n, 100)
    return HUNDREDS[hundred] + ("" if rest == 0 else " " + words_below_thousand(rest))


WORDS_BELOW_THOUSAND = "|".join(words_below_thousand(i) for i in range(1000))


def _below_thousand_column(n: Column) -> Column:
    # One string literal split into the 1,000-word array: Spark folds it into a
    # constant, and building the expression costs two calls instead of 1,000.
    table = F.split(F.lit(WORDS_BELOW_THOUSAND), r"\|")
    return F.element_at(table, (n + 1).cast("int"))


def _below_million(n: Column) -> Column:
    rest = n % 1000
    tail = F.when(rest != 0, F.concat(F.lit(" "), _below_thousand_column(rest))).otherwise(F.lit(""))
    return (
        F.when(n < 1000, _below_thousand_column(n))
        .when(n < 2000, F.concat(F.lit("un mil"), tail))
        .otherwise(F.concat(_below_thousand_column(F.floor(n / 1000)), F.lit(" mil"), tail))
    )


def number_words(n: Column) -> Column:
    """Words of a whole number 0 <= n < 10^12 (null otherwise)."""
    n = n.cast("bigint")
    rest = n % 1000000
    tail = F.when(rest != 0, F.concat(F.lit(" "), _below_million(rest))).otherwise(F.lit(""))
    return (
        F.when(n < 0, F.lit(None).cast("string"))
        .when(n < 1000000, _below_million(n))
        .when(n < 2000000, F.concat(F.lit("un millón"), tail))
        .when(n < 1000000000000, F.concat(_below_million(F.floor(n / 1000000)), F.lit(" millones"), tail))
    )


def whole_units(amount: Column) -> Column:
    return F.floor(amount).cast("bigint")


def cents_of(amount: Column) -> Column:
    """Cents of a non-negative amount, cut (not rounded) to two digits."""
    return (F.floor(amount * 100) % 100).cast("int")


def amount_in_words(amount: Column) -> Column:
    """'<words> exactos' without cents, else '<words> con NN/100' (NN two digits)."""
    words = number_words(whole_units(amount))
    cents = cents_of(amount)
    return F.when(amount < 0, F.lit(None).cast("string")).otherwise(
        F.when(cents == 0, F.concat(words, F.lit(" exactos"))).otherwise(
            F.concat(words, F.lit(" con "), F.lpad(cents.cast("string"), 2, "0"), F.lit("/100"))
        )
    )


def check_amount_line(amount: Column) -> Column:
    """Legal amount line of a check: upper-case words, then 'CON n/100' with
    the cents unpadded."""
    words = F.upper(number_words(whole_units(amount)))
    return F.when(amount < 0, F.lit(None).cast("string")).otherwise(
        F.concat(words, F.lit(" CON "), cents_of(amount).cast("string"), F.lit("/100"))
    )


def month_name(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(date))


def weekday_name(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(date) + 1)


def long_date(date: Column) -> Column:
    """'Miércoles 1 de Abril del 2026'."""
    return F.concat_ws(
        " ", weekday_name(date), F.dayofmonth(date).cast("string"), F.lit("de"), month_name(date), F.lit("del"),
        F.year(date).cast("string"),
    )


def city_heading(date: Column, city: str = "Guatemala") -> Column:
    """'Guatemala, 1 de Abril de 2026'."""
    return F.concat(
        F.lit(f"{city}, "), F.dayofmonth(date).cast("string"), F.lit(" de "), month_name(date), F.lit(" de "),
        F.year(date).cast("string"),
    )
