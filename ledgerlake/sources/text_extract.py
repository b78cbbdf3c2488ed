"""Ledger tables as CSV text: one record per line, so that large files can be read in parts.

Null is ``\\N`` without quotes and empty text is ``""``. Text is quoted, with a quote in it
doubled, and a backslash, line end or zero character written as ``\\\\``, ``\\n``, ``\\r`` or
``\\0``. Lists are written as JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ESCAPES = {"\n": "\\n", "\r": "\\r", "\0": "\\0"}
NULL = "\\N"
OPTIONS = {"quote": '"', "escape": '"', "nullValue": NULL, "columnNameOfCorruptRecord": "_corrupt"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, name in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(name))
    return F.replace(text, F.lit('"'), F.lit('""'))


def _unescaped(text: Column) -> Column:
    def between(part: Column) -> Column:  # what lies between two written backslashes
        for char, name in ESCAPES.items():
            part = F.replace(part, F.lit(name), F.lit(char))
        return part

    written = F.array_join(F.transform(F.split(text, r"\\\\"), between), "\\")
    return F.when(F.contains(text, F.lit("\\")), written).otherwise(text)


def write_text_extract(table: DataFrame, path: str) -> None:
    """Write a table of plain columns and lists as CSV text under ``path``."""

    def written(field: T.StructField) -> Column:
        text = F.to_json(field.name) if isinstance(field.dataType, T.ArrayType) else F.col(field.name).cast("string")
        plain = isinstance(field.dataType, (T.NumericType, T.DateType))  # holds nothing to escape
        return F.coalesce(F.concat(F.lit('"'), text if plain else _escaped(text), F.lit('"')), F.lit(NULL))

    record = F.concat_ws(",", *[written(f) for f in table.schema])
    table.select(record.alias("record")).write.option("lineSep", "\n").text(path)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The field as ``dtype``, null if that can't hold it."""
    if isinstance(dtype, T.StringType):
        return _unescaped(text)
    if isinstance(dtype, T.ArrayType):
        return F.from_json(text, dtype, {"mode": "PERMISSIVE"})
    value = text.try_cast(dtype)
    if isinstance(dtype, T.DecimalType):  # a cast alone would round surplus digits away
        return F.when(text.try_cast(T.DecimalType(38, 18)) == value, value)
    return value


def _once(rows: DataFrame, values: Column, *keep: str) -> DataFrame:
    """The fields of the struct ``values`` as columns, besides ``keep``. As the output of a
    generator they are computed once a row, however often later steps and filters use them."""
    return rows.select(*keep, F.inline_outer(F.array(values)))


def read_text_extract(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of a text extract, and its unreadable records with the ``reason``.

    A record is unreadable if it has too few or too many fields, or a value that its
    column's type can't hold."""
    names = [f"_{i}" for i in range(len(schema))]
    ddl = ", ".join(f"{name} string" for name in [*names, "_corrupt"])
    parsed = _once(spark.read.option("lineSep", "\n").text(path), F.from_csv("value", ddl, OPTIONS), "value")
    given = F.array(*[F.col(name).isNotNull() for name in names]).alias("_given")
    typed = F.struct((F.col("_corrupt").isNotNull() | (F.col("value") == "")).alias("_misshapen"), given, *[_typed(F.col(name), f.dataType).alias(f.name) for name, f in zip(names, schema)])
    rows = _once(parsed, typed, "value")
    misfits = [F.col("_given")[i] & F.col(f.name).isNull() for i, f in enumerate(schema)]
    unreadable = reduce(Column.__or__, misfits, F.col("_misshapen"))
    reasons = F.array_compact(F.array(*[F.when(misfit, F.lit(f"{f.name} is not {f.dataType.simpleString()}")) for misfit, f in zip(misfits, schema)]))
    reason = F.when(F.col("_misshapen"), F.lit(f"not {len(schema)} fields")).otherwise(F.array_join(reasons, ", "))
    return rows.filter(~unreadable).select(*schema.fieldNames()), rows.filter(unreadable).select(F.col("value").alias("record"), reason.alias("reason"))
