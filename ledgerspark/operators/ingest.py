"""Journal ingest: split delivered lines into clean and quarantined ones.

A line is quarantined when a declared column is null or a string is longer
than its declared limit (counted in Unicode characters).  Everything else is
clean and kept exactly as delivered: repeated rows, odd case, blanks, unknown
ids and non-positive amounts are for later checks to report, not for ingest to
repair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.schemas import COLUMN_RULES, JOURNAL_COLUMNS, JOURNAL_RULES

LINES_AT_ONCE = 250_000


def _failures(rules) -> list[Column]:
    out = []
    for name, limit in rules:
        c = F.col(name)
        out.append(F.when(c.isNull(), F.lit(f"{name}:null")))
        if limit is not None:
            out.append(F.when(~fits(c, limit), F.lit(f"{name}:length")))
    return out


def fits(c: Column, limit: int) -> Column:
    """``char_length(c) <= limit``, with the byte length as a cheap first test.

    A string of at most ``limit`` bytes has at most ``limit`` characters, so
    the character count is only taken for the rare long strings.
    """
    return (F.octet_length(c) <= limit) | (F.char_length(c) <= limit)


def is_clean(rules=JOURNAL_RULES) -> Column:
    """Predicate of a clean line: no declared column null or too long."""
    conds = []
    for name, limit in rules:
        c = F.col(name)
        conds.append(c.isNotNull())
        if limit is not None:
            conds.append(fits(c, limit))
    return reduce(lambda a, b: a & b, conds)


def quarantine_reason(rules=JOURNAL_RULES) -> Column:
    """Comma-joined failing columns in declared order, null for a clean line."""
    joined = F.concat_ws(",", *_failures(rules))
    return F.when(joined != "", joined)


def annotate(journal: DataFrame) -> DataFrame:
    """Every journal line with ``status`` ('clean'/'quarantined') and ``reason``."""
    reason = quarantine_reason()
    return journal.select(
        *JOURNAL_COLUMNS,
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def clean_lines(journal: DataFrame) -> DataFrame:
    """Only the clean journal lines, all columns as delivered.

    Written as a plain filter so the null tests reach the Parquet scan.
    """
    return journal.where(is_clean())


def quarantined_lines(journal: DataFrame) -> DataFrame:
    return annotate(journal).where(F.col("status") == "quarantined")


def quarantine_summary(annotated: DataFrame) -> DataFrame:
    """Quarantined lines per delivered file and reason, with first and last load time."""
    return (annotated.where(F.col("status") == "quarantined")
            .groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def column_check(tables: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Null and over-length counts per declared column, one aggregate per table."""
    parts = []
    for table_name, cols in rules.items():
        df = tables[table_name]
        aggs = []
        for name, limit in cols:
            c = F.col(name)
            aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
            too_long = F.count_if(~fits(c, limit)) if limit is not None else F.lit(0)
            aggs.append(too_long.cast("long").alias(f"{name}__long"))
        counts = df.agg(*aggs)
        stack = ", ".join(
            f"'{name}', `{name}__null`, `{name}__long`" for name, _ in cols)
        parts.append(counts.selectExpr(
            f"'{table_name}' as table_name",
            f"stack({len(cols)}, {stack}) as (column_name, null_count, too_long)"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("too_long").cast("long").alias("too_long"),
        ((F.col("null_count") == 0) & (F.col("too_long") == 0)).alias("passed"))


def distinct_lines(lines: DataFrame, number: int) -> DataFrame:
    """Each distinct journal line once, with ``copies``, how often it occurs; nulls count as equal.

    ``number`` is about how many lines there are.  They are dealt out by their values into parts of
    ``LINES_AT_ONCE`` before they are grouped, so a task holds the distinct lines of one part,
    however many are delivered.  Copies of a line are counted as they pass and not held.
    """
    parts = -(-number // LINES_AT_ONCE) or 1
    return (lines.repartition(parts, *JOURNAL_COLUMNS)
            .groupBy(*JOURNAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def duplicate_deliveries(journal: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their count."""
    return distinct_lines(journal, journal.count()).where(F.col("copies") >= 2)
