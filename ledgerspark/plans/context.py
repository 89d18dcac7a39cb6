"""Shared inputs of the P&L jobs: the ledger, its dimensions and the P&L cells."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.dimensions import CALENDAR_END, CALENDAR_START
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.operators.mart import Dimensions, dimensions, pl_cells
from ledgerspark.session import stage
from ledgerspark.sources.tables import Ledger, read_ledger


@dataclass(frozen=True)
class PLContext:
    ledger: Ledger
    dims: Dimensions
    clean: DataFrame
    cells: DataFrame


def pl_context(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> PLContext:
    """Read the ledger under ``root`` and build the P&L cells over it, for a calendar of whole months.

    The cells (bounded by master data times calendar months) are staged once
    in the shared checkpoint folder, so a report that reads them in several
    branches still scans the journal only once.
    """
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger, start, end)
    clean = clean_lines(ledger.journal)
    return PLContext(ledger=ledger, dims=dims, clean=clean,
                     cells=stage(pl_cells(ledger, dims, clean), "pl-cells"))
