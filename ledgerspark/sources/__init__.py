"""Table schemas, readers and writers."""

from ledgerspark.sources.schemas import TABLES, JOURNAL_COLUMNS
from ledgerspark.sources.tables import (Ledger, SchemaMismatch, read_csv, read_ledger,
                                        read_table, write_csv)

__all__ = ["TABLES", "JOURNAL_COLUMNS", "Ledger", "SchemaMismatch", "read_csv",
           "read_ledger", "read_table", "write_csv"]
