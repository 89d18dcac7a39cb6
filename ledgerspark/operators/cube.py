"""Monthly measures over the P&L cells, the dense month spine, YTD and prior year.

Measures are conditional sums over the cells: ``act(p)`` sums the signed
amount of actual ('Ist') rows meeting ``p``, ``bud(p)`` of budget ('Plan')
rows; a sum over no rows is null.  All measures of a query come out of one
``groupBy().agg()`` over the cells.

Time logic runs on the calendar, not on the rows present: the aggregated
measures are joined to a dense spine of every slice times every calendar
month, so a month without postings still has a YTD value and the month
twelve rows back is always the same month a year earlier.  The spine is built
by exploding the calendar's month sequence per slice (no cross join), and
its size is slices x months, independent of the journal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, month_index

IST, PLAN = "Ist", "Plan"

# Predicates of the P&L lines and cost groups over cell columns.
_PREDICATES = {
    "all": None,
    "rev": ("pl_line", ("Umsatz",)),
    "cogs": ("pl_line", ("COGS",)),
    "gross": ("pl_line", ("Umsatz", "COGS")),
    "opex": ("pl_line", ("OpEx",)),
    "pers": ("account_category", ("Personalkosten",)),
    "other": ("account_category", ("Sachkosten",)),
    "cm": ("cost_type_id", ("variabel",)),
}


def pred(name: str) -> Column | None:
    """Row predicate of a measure group (None: every row)."""
    spec = _PREDICATES[name]
    if spec is None:
        return None
    column, values = spec
    return F.col(column).isin(*values)


# Output name of each measure for actual and budget.
MEASURE_NAMES = {
    "all": ("actual", "budget"),
    "rev": ("rev", "rev_bud"),
    "cogs": ("cogs", "cogs_bud"),
    "gross": ("gross", "gross_bud"),
    "opex": ("opex", "opex_bud"),
    "pers": ("pers", "pers_bud"),
    "other": ("other", "other_bud"),
    "cm": ("cm", "cm_bud"),
}


def act(pred: Column | None = None, amount: str = "signed_amount") -> Column:
    cond = F.col("scenario_id") == IST
    if pred is not None:
        cond = cond & pred
    return F.sum(F.when(cond, F.col(amount))).cast(MONEY)


def bud(pred: Column | None = None, amount: str = "signed_amount") -> Column:
    cond = F.col("scenario_id") == PLAN
    if pred is not None:
        cond = cond & pred
    return F.sum(F.when(cond, F.col(amount))).cast(MONEY)


def measure_columns(groups=tuple(MEASURE_NAMES)) -> list[Column]:
    out = []
    for g in groups:
        a, b = MEASURE_NAMES[g]
        out.append(act(pred(g)).alias(a))
        out.append(bud(pred(g)).alias(b))
    return out


def monthly(cells: DataFrame, by: list[str], groups=tuple(MEASURE_NAMES)) -> DataFrame:
    """Actual and budget per measure group for each slice and month present."""
    return cells.groupBy(*by, "year", "month").agg(*measure_columns(groups))


def densify(monthly_df: DataFrame, by: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Measures on a dense (slice x calendar month) grid; missing cells are null.

    Slices are those present in ``monthly_df``; months outside the calendar
    are dropped.  One pass: each slice's months (at most the calendar's
    length, so the group is bounded) are packed into a map keyed by month
    index, then the calendar's month sequence is exploded and looked up.  No
    join and no second read of the input.
    """
    lo = start.year * 12 + start.month - 1
    hi = end.year * 12 + end.month - 1
    idx = month_index("year", "month")
    measures = [c for c in monthly_df.columns if c not in by + ["year", "month"]]
    inside = monthly_df.where(idx.between(lo, hi))
    packed_col = F.map_from_entries(F.collect_list(F.struct(idx.alias("k"), F.struct(
        *[F.col(m) for m in measures]).alias("v")))).alias("_m")
    packed = inside.groupBy(*by).agg(packed_col) if by else inside.agg(packed_col)
    grid = packed.select(*by, "_m", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_idx"))
    cell = F.try_element_at(F.col("_m"), F.col("_idx"))
    return grid.select(
        *by,
        F.floor(F.col("_idx") / 12).cast("short").alias("year"),
        (F.col("_idx") % 12 + 1).cast("short").alias("month"),
        *[cell[m].alias(m) for m in measures])


def ytd(c: Column | str, by: list[str]) -> Column:
    """Sum from January to this month of the same year; null if all are null."""
    w = (Window.partitionBy(*by, "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).over(w)


def py(c: Column | str, by: list[str]) -> Column:
    """Same slice twelve calendar months earlier (the grid must be dense)."""
    w = Window.partitionBy(*by).orderBy(month_index("year", "month"))
    c = F.col(c) if isinstance(c, str) else c
    return F.lag(c, 12).over(w)


def with_ytd(df: DataFrame, by: list[str], names: list[str]) -> DataFrame:
    return df.withColumns({f"{n}_ytd": ytd(n, by).cast(MONEY) for n in names})
