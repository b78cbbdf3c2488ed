"""Ready-made queries: each takes ``(spark, data_dir)``, reads the ledger tables
stored under ``data_dir`` and returns the report with its standard parameters.

Beside the query modules lie ``<query>.sql`` files: the same result stated in
plain SQL over the raw tables (registered as views under their table names),
used to test the Spark jobs against an independent engine.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """SQL text stating what query ``name`` returns. A query name in braces stands for
    that query's own statement."""
    return re.sub(r"\{(\w+)\}", lambda m: f"({reference_sql(m[1])})", (SQL_DIR / f"{name}.sql").read_text())


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
