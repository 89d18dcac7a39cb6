"""Repair of delivered journal lines, and the account of where every amount went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY
from ledgerspark.operators.allocation import allocate
from ledgerspark.operators.ingest import distinct_lines, is_clean
from ledgerspark.operators.mart import SCENARIO_KEYS, Dimensions, in_calendar
from ledgerspark.sources.schemas import JOURNAL_COLUMNS


def loose(text: Column) -> Column:
    """Text without case and without Unicode white space at its ends."""
    return F.lower(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""))


def align(lines: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Replace ids that differ from exactly one of ``ids`` only by case or white space around them."""
    known = (ids.select(F.col(ids.columns[0]).alias("_id")).where("_id IS NOT NULL")
             .groupBy(loose(F.col("_id")).alias("_loose")).agg(F.collect_set("_id").alias("_ids")))
    given = F.col(column)
    aligned = F.when(~F.array_contains("_ids", given) & (F.size("_ids") == 1),
                     F.col("_ids")[0]).otherwise(given)
    return (lines.join(known, loose(given) == F.col("_loose"), "left")
            .withColumn(column, aligned).drop("_loose", "_ids"))


def repaired_journal(journal: DataFrame, accounts: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Journal lines with aligned ids, each distinct line once, and ``copies``, the lines behind it.

    An id that is unknown, null or could mean several stays as delivered.  Lines count as
    equal only if all their columns are, nulls included.
    """
    scenarios = journal.sparkSession.createDataFrame([(s,) for s in SCENARIO_KEYS], "id string")
    lines = align(journal.select(*JOURNAL_COLUMNS), "account_id", accounts.select("account_id"))
    lines = align(lines, "costcenter_id", cost_centers.select("costcenter_id"))
    lines = align(lines, "scenario_id", scenarios)
    return distinct_lines(lines, journal.count())


def reconciliation_cells(journal: DataFrame, dims: Dimensions) -> DataFrame:
    """Delivered lines and amounts by all that decides whether they reach the fact."""
    clean = F.coalesce(is_clean(), F.lit(False))
    return (journal.withColumns({"clean": clean,
                                 "dated": F.coalesce(in_calendar(F.col("posting_date"), dims),
                                                     F.lit(False))})
            .groupBy("scenario_id", "fiscal_year", "clean", "dated",
                     F.when(F.col("clean"), F.col("account_id")).alias("account_id"),
                     F.when(F.col("clean"), F.col("costcenter_id")).alias("costcenter_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")))


def load_reconciliation(cells: DataFrame, rules: DataFrame, dims: Dimensions) -> DataFrame:
    """Per scenario and fiscal year: amounts delivered, quarantined, changed by allocation,
    dropped for unknown ids or dates, and reported.

    Delivered less quarantined, plus the change, less dropped, is what is reported.  Takes the
    cells of ``reconciliation_cells``: allocating their sums gives the sums of allocated lines.
    """
    delivered = cells.select("scenario_id", "fiscal_year", "lines", "amount",
                             F.when(F.col("clean"), F.lit("clean")).otherwise(F.lit("quarantined")).alias("part"))
    rows = allocate(cells.where("clean"), rules, amount_type=MONEY)
    for table, key in ((dims.account, "account_id"), (dims.cost_center, "costcenter_id"),
                       (dims.product, "product_id")):
        known = table.select(key).distinct().withColumn(f"has_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
    enters = (F.col("dated") & F.col("scenario_id").isin(*SCENARIO_KEYS)
              & F.col("has_account_id").isNotNull() & F.col("has_costcenter_id").isNotNull()
              & F.col("has_product_id").isNotNull())
    allocated = rows.select("scenario_id", "fiscal_year", "lines", "amount",
                            F.when(enters, F.lit("reported")).otherwise(F.lit("dropped")).alias("part"))

    def total(column: str, *parts: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part").isin(*parts), F.col(column))), F.lit(0))

    def amount(*parts: str) -> Column:
        return total("amount", *parts).cast(MONEY)

    def count(*parts: str) -> Column:
        return total("lines", *parts).cast("long")

    return (delivered.withColumn("amount", F.col("amount").cast(MONEY)).unionByName(allocated)
            .groupBy("scenario_id", "fiscal_year").agg(
                count("clean", "quarantined").alias("delivered_lines"),
                amount("clean", "quarantined").alias("delivered"),
                count("quarantined").alias("quarantined_lines"),
                amount("quarantined").alias("quarantined"),
                (amount("reported", "dropped") - amount("clean")).cast(MONEY)
                .alias("allocation_change"),
                count("dropped").alias("dropped_rows"), amount("dropped").alias("dropped"),
                count("reported").alias("reported_rows"), amount("reported").alias("reported")))
