"""The fact table, the P&L view and the aggregated P&L cells.

Row-level path (``fact_rows``): clean lines are allocated, matched to the
dimensions (unmatched ids, scenarios and dates drop out), numbered with a
gap-free key and written as the fact.

Analytical path (``pl_cells``): allocation is linear and exact in decimal, so
summing first and allocating the sums gives exactly the sums of the allocated
rows.  Clean lines are therefore aggregated to (year, month, account, cost
centre, scenario) before anything is joined: the journal is scanned once, the
aggregate is combined map-side (a hot account costs one partial row per task)
and every later join and window runs on a table bounded by master data times
months, not by the journal.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators import dimensions as D
from ledgerspark.operators.allocation import OVERHEAD_PRODUCT, allocate, distinct_rules
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.sources.tables import Ledger

SCENARIO_KEYS = {"Plan": 1, "Ist": 2}
COST_TYPE_KEYS = {"variabel": 1, "fix": 2}

FACT_COLUMNS = ["journal_key", "date_key", "account_key", "costcenter_key", "product_key",
                "cost_type_key", "scenario_key", "amount", "currency", "year", "month",
                "year_month"]

PL_VIEW_COLUMNS = ["journal_key", "full_date", "year", "quarter", "month", "month_name",
                   "account_id", "account_name", "account_category", "pl_line", "pl_sort",
                   "sign", "costcenter_id", "costcenter_name", "area", "cost_owner_id",
                   "product_id", "product_name", "margin_class", "cost_type_id", "scenario_id",
                   "raw_amount", "signed_amount"]

# Attributes of an aggregated P&L cell.
CELL_ATTRIBUTES = ["year", "month", "account_id", "account_name", "account_category",
                   "account_category_sort", "pl_line", "pl_sort", "sign", "costcenter_id",
                   "costcenter_name", "area", "cost_owner_id", "product_id", "product_name",
                   "margin_class", "cost_type_id", "scenario_id"]


@dataclass(frozen=True)
class Dimensions:
    account: DataFrame
    cost_center: DataFrame
    product: DataFrame
    start: dt.date
    end: dt.date


def dimensions(ledger: Ledger, start: dt.date = D.CALENDAR_START,
               end: dt.date = D.CALENDAR_END) -> Dimensions:
    return Dimensions(
        account=D.dim_account(ledger.accounts),
        cost_center=D.dim_cost_center(ledger.cost_centers),
        product=D.dim_product(ledger.products),
        start=start, end=end)


def _scenario_key(c: F.Column) -> F.Column:
    return (F.when(c == "Plan", F.lit(SCENARIO_KEYS["Plan"]))
             .when(c == "Ist", F.lit(SCENARIO_KEYS["Ist"]))).cast("int")


def in_calendar(date_col: F.Column, dims: Dimensions) -> F.Column:
    return date_col.between(F.lit(dims.start), F.lit(dims.end))


def conform(allocated: DataFrame, dims: Dimensions) -> DataFrame:
    """Allocated rows that match every dimension, with keys and attributes.

    Matches are exact: case and blanks count.  Rows with an unknown account,
    cost centre or product, a scenario other than Plan/Ist or a date outside
    the calendar drop out (``reference_check`` reports them).
    """
    rows = allocated.where(F.col("scenario_id").isin(*SCENARIO_KEYS)
                           & in_calendar(F.col("posting_date"), dims))
    acc = dims.account.select("account_id", "account_key", "account_name", "account_category",
                              "account_category_sort", "pl_line", "pl_sort", "sign")
    cc = dims.cost_center
    prod = dims.product.select("product_id", "product_key", "product_name", "margin_class")
    d = F.col("posting_date")
    return (rows.join(acc, "account_id").join(cc, "costcenter_id").join(prod, "product_id")
            .withColumns({
                "date_key": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
                "year": F.year(d).cast("short"),
                "quarter": F.quarter(d).cast("short"),
                "month": F.month(d).cast("short"),
                "year_month": F.date_format(d, "yyyy-MM"),
                "scenario_key": _scenario_key(F.col("scenario_id")),
                "cost_type_key": F.when(F.col("cost_type_id") == "variabel", F.lit(1))
                                  .otherwise(F.lit(2)).cast("int"),
            }))


def assign_sequence(df: DataFrame, order_by: list[str], key: str, offset: int = 0,
                    path: str | None = None) -> DataFrame:
    """Add a gap-free key ``offset + 1 ...`` in the order of ``order_by``.

    Spark range-partitions and sorts the rows (a random last sort key lets even a
    long run of equal keys split over tasks).  In the same pass each
    row records its range partition and its position inside it, and the rows
    are written as a Parquet table at ``path`` (by default a new one under the
    shared checkpoint folder; the caller may discard it once the result is written), which
    cuts the lineage: a lost executor re-reads the table instead of re-sorting
    differently.  Then each partition's row count is taken, a running sum over
    those counts (one row per partition) gives each partition's first key,
    and the offsets are broadcast back.  No step holds more than one
    partition of rows.
    """
    ordered = df.orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by], F.rand(17))
    return number_rows(ordered, key, offset, path)


def number_rows(ordered: DataFrame, key: str, offset: int = 0, path: str | None = None) -> DataFrame:
    """Add a gap-free key ``offset + 1 ...`` to rows that are in order, by partition and inside each."""
    from ledgerspark.session import work_path

    spark = ordered.sparkSession
    path = path or work_path(spark, "sequence")
    ordered.withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    numbered = spark.read.parquet(path).withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)) + F.lit(offset)).alias("_start"))
    return (numbered.join(F.broadcast(starts), "_part")
            .withColumn(key, (F.col("_start") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_part", "_pos", "_start"))


# Order of the fact's journal key.  Dimension keys are ranks of their ids in
# code-point order, so sorting by key is sorting by id; scenario ids sort as
# text ('Ist' before 'Plan').
FACT_ORDER = ["date_key", "account_key", "costcenter_key", "scenario_id", "product_key",
              "document_no", "amount"]
# The same order as far as a journal line has it before it is allocated to products.
LINE_ORDER = ["posting_date", "account_id", "costcenter_id", "scenario_id"]


def conform_keys(allocated: DataFrame, dims: Dimensions) -> DataFrame:
    """Allocated rows that match every dimension, with surrogate keys only.

    The same matching as ``conform``, joined to key-only projections of the
    dimensions so the rows stay narrow for the sort that numbers them.  The joins
    leave every row in its partition.
    """
    rows = allocated.where(F.col("scenario_id").isin(*SCENARIO_KEYS)
                           & in_calendar(F.col("posting_date"), dims))
    acc = F.broadcast(dims.account.select("account_id", "account_key"))
    cc = F.broadcast(dims.cost_center.select("costcenter_id", "costcenter_key"))
    prod = F.broadcast(dims.product.select("product_id", "product_key"))
    d = F.col("posting_date")
    return (rows.join(acc, "account_id").join(cc, "costcenter_id").join(prod, "product_id")
            .select(
                (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
                .alias("date_key"),
                "account_key", "costcenter_key", "product_key",
                F.when(F.col("cost_type_id") == "variabel", F.lit(1)).otherwise(F.lit(2))
                .cast("int").alias("cost_type_key"),
                _scenario_key(F.col("scenario_id")).alias("scenario_key"),
                "scenario_id", "document_no", "amount"))


def fact_rows(ledger: Ledger, dims: Dimensions, lines: DataFrame | None = None,
              key_offset: int = 0, overhead: str = OVERHEAD_PRODUCT,
              path: str | None = None) -> DataFrame:
    """Allocated, conforming rows with surrogate keys and the gap-free journal key.

    Lines are dealt out in ranges of ``LINE_ORDER`` before they are allocated, so only lines, and
    only their columns that the fact needs, move between tasks.  All lines of one day, account,
    cost centre and scenario meet in one task, which allocates them and sorts the rows.
    """
    if lines is None:
        lines = clean_lines(ledger.journal)
    narrow = lines.where(F.col("scenario_id").isin(*SCENARIO_KEYS) & in_calendar(F.col("posting_date"), dims)).select(
        "document_no", "posting_date", "account_id", "costcenter_id", "amount", "scenario_id")
    allocated = allocate(narrow.repartitionByRange(*LINE_ORDER), F.broadcast(ledger.allocation_rules), overhead)
    ordered = conform_keys(allocated, dims).sortWithinPartitions(*FACT_ORDER).drop("document_no")
    key = F.col("date_key")
    month = F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1))
    return number_rows(ordered, "journal_key", key_offset, path).withColumns({
        "year": F.year(month).cast("short"), "month": F.month(month).cast("short"),
        "year_month": F.date_format(month, "yyyy-MM")})


def fact_table(rows: DataFrame) -> DataFrame:
    return rows.select(
        "journal_key", "date_key", "account_key", "costcenter_key", "product_key",
        "cost_type_key", "scenario_key", F.col("amount").cast("decimal(18,6)").alias("amount"),
        F.lit("EUR").alias("currency"), "year", "month", "year_month")


def pl_view(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows with every dimension attribute and the amount signed by the account.

    Attributes are joined back by surrogate key from the (broadcast) dimensions.
    """
    acc = dims.account.select("account_key", "account_id", "account_name", "account_category",
                              "pl_line", "pl_sort", "sign")
    cc = dims.cost_center.select("costcenter_key", "costcenter_id", "costcenter_name", "area",
                                 "cost_owner_id")
    prod = dims.product.select("product_key", "product_id", "product_name", "margin_class")
    wide = rows.join(acc, "account_key").join(cc, "costcenter_key").join(prod, "product_key")
    key = F.col("date_key")
    full_date = F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100),
                            key % 100)
    return wide.select(
        "journal_key", full_date.alias("full_date"), "year",
        F.quarter(full_date).cast("short").alias("quarter"), "month",
        D.month_name_de(F.col("month")).alias("month_name"),
        "account_id", "account_name", "account_category", "pl_line", "pl_sort", "sign",
        "costcenter_id", "costcenter_name", "area", "cost_owner_id",
        "product_id", "product_name", "margin_class",
        F.when(F.col("cost_type_key") == 1, F.lit("variabel")).otherwise(F.lit("fix"))
        .alias("cost_type_id"), "scenario_id",
        F.col("amount").cast("decimal(18,6)").alias("raw_amount"),
        (F.col("amount") * F.col("sign")).cast("decimal(18,6)").alias("signed_amount"))


def journal_cells(lines: DataFrame, dims: Dimensions, extra_keys: tuple = ()) -> DataFrame:
    """Clean lines summed per (year, month, account, cost centre, scenario).

    Only lines that can enter the fact by scenario and date are read; the
    predicates reach the Parquet scan.  Amounts are summed as whole cents in a
    long (exact, and far cheaper per row than a wide decimal buffer; the sum
    would only overflow beyond 9 * 10^16 EUR, and then fails loudly under ANSI
    mode).  ``extra_keys`` adds grouping columns that are carried through.
    """
    d = F.col("posting_date")
    return (lines.where(F.col("scenario_id").isin(*SCENARIO_KEYS) & in_calendar(d, dims))
            .groupBy(F.year(d).cast("short").alias("year"),
                     F.month(d).cast("short").alias("month"),
                     "account_id", "costcenter_id", "scenario_id", *extra_keys)
            .agg(F.sum((F.col("amount") * 100).cast("long")).alias("_cents"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max(d).alias("last_date"))
            .withColumn("amount", cents_to_amount(F.col("_cents"))).drop("_cents"))


def cents_to_amount(cents: F.Column) -> F.Column:
    """Exact amount from a whole number of cents, typed as Spark types a decimal sum.

    A long has at most 19 digits, so decimal(20,0) x 0.01 is decimal(23,2)
    and no scale is lost; the result is decimal(28,2), the type of a sum of
    decimal(18,2), so later products keep every decimal place.
    """
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)")


def allocate_cells(cells: DataFrame, ledger: Ledger, dims: Dimensions,
                   overhead: str = OVERHEAD_PRODUCT, extra_keys: tuple = ()) -> DataFrame:
    """Allocate and classify aggregated cells; the result has one row per P&L cell.

    ``raw_amount`` and ``signed_amount`` equal the sums of the fact's
    ``raw_amount`` and ``signed_amount`` over the cell, and ``rows`` its count.
    """
    acc = dims.account.select("account_id", "account_name", "account_category",
                              "account_category_sort", "pl_line", "pl_sort", "sign")
    cc = dims.cost_center.select("costcenter_id", "costcenter_name", "area", "cost_owner_id")
    prod = dims.product.select("product_id", "product_name", "margin_class")
    r = distinct_rules(ledger.allocation_rules).select(
        F.col("account_id").alias("_ra"), F.col("product_id").alias("_rp"),
        F.col("weight").alias("_rw"))
    base = cells.join(acc, "account_id").join(cc, "costcenter_id")
    alloc = base.join(r, base["account_id"] == r["_ra"], "left")
    matched = F.col("_ra").isNotNull()
    amount = F.when(matched, F.col("amount") * F.col("_rw")).otherwise(
        F.col("amount")).cast("decimal(38,6)")
    alloc = alloc.select(
        *[c for c in base.columns if c != "amount"],
        amount.alias("raw_amount"),
        F.coalesce(F.col("_rp"), F.lit(overhead)).alias("product_id"),
        F.when(matched, F.lit("variabel")).otherwise(F.lit("fix")).alias("cost_type_id"))
    out = alloc.join(prod, "product_id")
    return out.select(
        *CELL_ATTRIBUTES, *extra_keys, "raw_amount",
        (F.col("raw_amount") * F.col("sign")).cast("decimal(38,6)").alias("signed_amount"),
        F.col("lines").alias("rows"), "last_date")


def pl_cells(ledger: Ledger, dims: Dimensions | None = None,
             lines: DataFrame | None = None, extra_keys: tuple = ()) -> DataFrame:
    """The P&L base at cell grain: one row per (month, account, cost centre, product,
    cost type, scenario) present in the P&L view, with summed amounts."""
    dims = dims or dimensions(ledger)
    if lines is None:
        lines = clean_lines(ledger.journal)
    return allocate_cells(journal_cells(lines, dims, extra_keys), ledger, dims,
                          extra_keys=extra_keys)


def reference_check(allocated: DataFrame, dims: Dimensions) -> DataFrame:
    """Allocated rows that would drop out of the fact, by failing dimension and value.

    Each membership test is a left join to a bounded key list; the rows are
    then unpivoted into (dimension, value) pairs and aggregated, partially on
    each map task.
    """
    acc = dims.account.select(F.col("account_id").alias("_a")).distinct()
    cc = dims.cost_center.select(F.col("costcenter_id").alias("_c")).distinct()
    prod = dims.product.select(F.col("product_id").alias("_p")).distinct()
    t = (allocated
         .join(acc, allocated["account_id"] == acc["_a"], "left")
         .join(cc, allocated["costcenter_id"] == cc["_c"], "left")
         .join(prod, allocated["product_id"] == prod["_p"], "left"))
    failures = F.array(
        F.when(F.col("_a").isNull(), F.struct(F.lit("account").alias("d"),
                                              F.col("account_id").alias("v"))),
        F.when(F.col("_c").isNull(), F.struct(F.lit("costcenter").alias("d"),
                                              F.col("costcenter_id").alias("v"))),
        F.when(F.col("_p").isNull(), F.struct(F.lit("product").alias("d"),
                                              F.col("product_id").alias("v"))),
        F.when(~F.col("scenario_id").isin(*SCENARIO_KEYS),
               F.struct(F.lit("scenario").alias("d"), F.col("scenario_id").alias("v"))),
        F.when(~in_calendar(F.col("posting_date"), dims),
               F.struct(F.lit("date").alias("d"),
                        F.date_format("posting_date", "yyyy-MM-dd").alias("v"))),
    )
    exploded = t.select(F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"),
                        "amount")
    return (exploded.groupBy(F.col("f.d").alias("dimension"), F.col("f.v").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").cast("decimal(38,6)").alias("amount")))

