"""ledgerlake: accounting reports over a double-entry ledger, as Spark DataFrame jobs.

Every report is a function from DataFrames to a lazy DataFrame that covers all
companies, accounts and periods of the input in one job. Input tables are loaded
with declared schemas by :mod:`ledgerlake.sources`; reports live in
:mod:`ledgerlake.operators`; ready-made queries with their default parameters
live in :mod:`ledgerlake.plans`.
"""

from ledgerlake.sources.ledger import Ledger, read_curated, read_ledger

__all__ = ["Ledger", "read_curated", "read_ledger"]
