"""The ledger bundle: typed scans of every table plus the two cleaned views
every report starts from.

* ``docs``: the current version of each document. Documents may be delivered
  several times; the row with the greatest ``write_date`` wins.
* ``lines``: journal lines once per ``line_id``. Re-delivered lines are
  identical copies.

Both are plain lazy DataFrames, so a report that uses only a few columns reads
only those columns from Parquet. Row filters on lines are applied *before*
deduplication (copies are identical, so the result is the same): that way they
reach the Parquet scan as pushed filters instead of running after a shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS, TABLES


def scan_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one ledger table stored as ``{path}/{table}.{fmt}``."""
    reader = spark.read.schema((SCHEMAS | OPTIONAL_SCHEMAS)[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(f"{path.rstrip('/')}/{table}.{fmt}")


def current_documents(moves: DataFrame) -> DataFrame:
    """One row per move_id: the version with the greatest write_date.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated versions of a document are cut down map-side.
    """
    latest = Window.partitionBy("move_id").orderBy(F.col("write_date").desc())
    return (
        moves.withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """Journal lines once per line_id (copies are identical rows).

    Deduplication is a partial + final aggregate, so a large group of copies
    collapses before the shuffle instead of landing on one task.
    """
    return lines.dropDuplicates(["line_id"])


class Ledger:
    """Bundle of the ledger's DataFrames, addressed by table name.

    ``curated`` marks tables already reduced to current documents and unique
    lines (the output of the curated load): reports then scan them as they
    are, without a version selection or deduplication in every branch."""

    def __init__(self, tables: dict[str, DataFrame], curated: bool = False):
        self.tables = dict(tables)
        self.curated = curated

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    @cached_property
    def docs(self) -> DataFrame:
        """Current version of every document."""
        if self.curated:
            return self.tables["moves"]
        return current_documents(self.tables["moves"])

    def lines_where(self, where: Column | None = None) -> DataFrame:
        """Unique lines, optionally restricted by a predicate on line columns."""
        raw = self.tables["move_lines"]
        if where is not None:
            raw = raw.filter(where)
        return raw if self.curated else unique_lines(raw)

    @cached_property
    def lines(self) -> DataFrame:
        return self.lines_where()

    def doc_lines(self, states=None, where: Column | None = None, doc_columns=()) -> DataFrame:
        """Unique lines joined to their current document.

        ``states`` keeps lines whose document's current state is listed (all
        states when None); ``doc_columns`` are document columns to carry, renamed
        ``doc_<name>``.
        """
        lines = self.lines_where(where)
        picked = [F.col(c).alias(f"doc_{c}") for c in doc_columns if c != "move_id"]
        docs = self.docs
        if states is not None:
            docs = docs.filter(F.col("state").isin(list(states)))
        return lines.join(docs.select("move_id", *picked), "move_id")

    def posted_lines(self, where: Column | None = None, doc_columns=()) -> DataFrame:
        return self.doc_lines(["posted"], where, doc_columns)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return Ledger({**self.tables, **tables}, self.curated)


def read_ledger(spark: SparkSession, path: str, tables=TABLES, fmt: str = "parquet") -> Ledger:
    """Scan the ledger tables stored under ``path``."""
    return Ledger({t: scan_table(spark, path, t, fmt) for t in tables})


def read_curated(spark: SparkSession, curated_dir: str, tables=TABLES) -> Ledger:
    """The tables written by the curated load under ``curated_dir`` (one
    Parquet folder per table), as a ledger whose documents are current and
    whose lines are unique."""
    base = curated_dir.rstrip("/")
    return Ledger({t: spark.read.schema(SCHEMAS[t]).parquet(f"{base}/{t}") for t in tables}, curated=True)
