"""Readers and writers for the ledger tables.

Parquet tables are read with their declared schema; a file whose columns or
types differ from the declaration is rejected before any job runs.  CSV
extracts use one header row, comma separators, UTF-8 and doubled quotes
inside quoted fields.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerspark.sources import schemas


FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declaration."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.TimestampType) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return True
    return a == b


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(f"{field.name}: {found[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    The stored schema is compared with the declaration first (this reads a
    Parquet footer, not the data), so a mismatch fails before any job runs.
    Deliveries of many files are checked one by one at ingest.
    """
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def check_files(table: DataFrame, name: str) -> None:
    """Raise ``SchemaMismatch`` if any of the table's files lacks a declared column or has another type.

    A reader fills a column that one file lacks with nulls, so each file's own footer is read,
    many at a time.  The error names every file that differs.
    """
    spark = table.sparkSession

    def problem(path: str) -> str | None:
        try:
            check_schema(spark.read.parquet(path).schema, schemas.TABLES[name], f"{name} ({path})")
        except SchemaMismatch as mismatch:
            return str(mismatch)
        return None

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        problems = list(filter(None, pool.map(problem, table.inputFiles())))
    if problems:
        raise SchemaMismatch("\n".join(problems))


@dataclass(frozen=True)
class Ledger:
    """The journal with the master data it is reported against.

    ``read`` reads the tables once more, with the files that arrived since; a ledger made
    from given tables has none.
    """

    journal: DataFrame
    accounts: DataFrame
    cost_centers: DataFrame
    products: DataFrame
    allocation_rules: DataFrame
    read: Callable[[], Ledger] | None = None

    def read_again(self) -> Ledger:
        return self.read() if self.read else self


def read_ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger(
        journal=read_table(spark, root, "journal"),
        accounts=read_table(spark, root, "accounts"),
        cost_centers=read_table(spark, root, "cost_centers"),
        products=read_table(spark, root, "products"),
        allocation_rules=read_table(spark, root, "allocation_rules"),
        read=lambda: read_ledger(spark, root),
    )


CSV_OPTIONS = {"header": "true", "sep": ",", "encoding": "UTF-8", "quote": '"',
               "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             fail_fast: bool = True) -> DataFrame:
    """Read a CSV extract with a fixed schema; columns bind by position.

    An unquoted empty field is null and a quoted empty field ``""`` is the
    empty string, matching ``write_csv``.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def read_ledger_csv(spark: SparkSession, folder: str, rules: DataFrame) -> Ledger:
    """The ledger from CSV extracts ``journal``, ``accounts``, ``cost_centers`` and
    ``products`` under ``folder`` (each a file or a folder of part files); the
    allocation rules are maintained separately and passed in."""
    f = folder.rstrip("/")
    return Ledger(
        journal=read_csv(spark, f"{f}/journal", schemas.JOURNAL),
        accounts=read_csv(spark, f"{f}/accounts", schemas.ACCOUNTS),
        cost_centers=read_csv(spark, f"{f}/cost_centers", schemas.COST_CENTERS),
        products=read_csv(spark, f"{f}/products", schemas.PRODUCTS),
        allocation_rules=rules,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write an extract with a header, quoting only where a field needs it."""
    (df.write.mode("errorifexists")
       .options(header="true", sep=",", encoding="UTF-8", quote='"', escape='"',
                quoteAll="false", emptyValue='""', nullValue="",
                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(path))
