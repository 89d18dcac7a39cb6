"""Budgeting and ledger adjustment.

Budget phasing multiplies a fixed monthly base by a yearly growth factor (not
compounded) and a seasonal curve; the split to cost centres applies area
weights.  Every amount is rounded to cents half to even and remainders are not
redistributed, so parts need not add up to their whole.

Ledger adjustment scales the actual revenue lines of a month so that its EBIT
margin, computed from the debit/credit flag, reaches a floor or a target.
Month statistics are one small aggregate per (fiscal year, period) that is
joined back to the lines; the new amounts are rounded from the exact quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONTH_NAMES_DE, round_half_even_ratio
from ledgerspark.sources.schemas import JOURNAL_COLUMNS

CENTS = "decimal(18,2)"
IST = "Ist"


def _bround_cents(x: Column) -> Column:
    return F.bround(x, 2).cast(CENTS)


def phase_budget(drivers: DataFrame, growth: DataFrame, curves: DataFrame,
                 years: tuple[int, int] | None = None) -> DataFrame:
    """Monthly plan per driver account: base x 1000 x growth[year] x curve[month].

    One row per driver, growth year (optionally limited to ``years``) and
    curve month.  The year range is taken from the growth table with scalar
    subqueries, exploded per driver and matched to the growth rows by an
    equi-join.
    """
    g = growth.select("fiscal_year", "growth").distinct()
    if years is not None:
        lo, hi = F.lit(years[0]), F.lit(years[1])
    else:
        lo = g.agg(F.min("fiscal_year").cast("int")).scalar()
        hi = g.agg(F.max("fiscal_year").cast("int")).scalar()
    c = curves.select("curve", "month", "factor").distinct()
    per_year = drivers.select("account_id", "area", "base_thousands", "curve",
                              F.explode(F.sequence(lo, hi)).alias("_y"))
    per_year = per_year.withColumn("fiscal_year", F.col("_y").cast("short")).drop("_y")
    rows = per_year.join(g, "fiscal_year").join(c, "curve")
    amount = F.col("base_thousands") * F.lit(1000) * F.col("growth") * F.col("factor")
    return rows.select("account_id", "area", "fiscal_year",
                       F.col("month").cast("short").alias("period"),
                       _bround_cents(amount).alias("amount"))


def split_to_cost_centers(phased: DataFrame, area_weights: DataFrame) -> DataFrame:
    """Each monthly plan amount split over its area's cost centres by weight."""
    w = area_weights.select("area", "costcenter_id", "weight").distinct()
    rows = phased.join(w, "area")
    return rows.select("account_id", "fiscal_year", "period", "costcenter_id",
                       _bround_cents(F.col("amount") * F.col("weight")).alias("amount"))


def budget_lines(drivers: DataFrame, growth: DataFrame, curves: DataFrame,
                 area_weights: DataFrame, accounts: DataFrame,
                 years: tuple[int, int] = (2021, 2024)) -> DataFrame:
    """Budget journal lines: phased, split, worded and numbered per year.

    Document numbers run from 1 within each fiscal year in order of month,
    account and cost centre; the numbering window is partitioned by year and
    its size is bounded by drivers x cost centres x 12.
    """
    phased = phase_budget(drivers, growth, curves, years)
    split = split_to_cost_centers(phased, area_weights)
    names = accounts.groupBy("account_id").agg(F.min("account_name").alias("account_name"))
    rows = split.join(names, "account_id", "left")
    date = F.last_day(F.make_date("fiscal_year", "period", F.lit(1)))
    months = F.array(*[F.lit(n) for n in MONTH_NAMES_DE])
    text = F.concat_ws(" ", F.coalesce("account_name", "account_id"),
                       F.element_at(months, F.col("period").cast("int")),
                       F.col("fiscal_year").cast("string"))
    number = F.row_number().over(
        Window.partitionBy("fiscal_year").orderBy("period", "account_id", "costcenter_id"))
    return rows.select(
        F.format_string("BLG-%d-%05d", F.col("fiscal_year").cast("int"), number)
        .alias("document_no"),
        date.alias("posting_date"), "account_id", "costcenter_id", "amount",
        F.when(F.col("account_id").startswith("4"), F.lit("H")).otherwise(F.lit("S"))
        .alias("debit_credit"),
        text.alias("posting_text"), F.lit("Plan").alias("scenario_id"),
        F.year(date).cast("short").alias("fiscal_year"),
        F.month(date).cast("short").alias("period"))


def derive_scenario(lines: DataFrame, factors: DataFrame, target: str = "Forecast") -> DataFrame:
    """A new scenario from budget lines by month factors and account-month factors."""
    plan = lines.where(F.col("scenario_id") == "Plan")
    f = factors.where(F.col("scenario_id") == target)
    month_f = (f.where(F.col("account_id").isNull())
               .groupBy("fiscal_year", "period").agg(F.max("factor").alias("_m")))
    acc_f = (f.where(F.col("account_id").isNotNull())
             .groupBy("fiscal_year", "period", "account_id").agg(F.max("factor").alias("_a")))
    rows = (plan.join(month_f, ["fiscal_year", "period"], "left")
            .join(acc_f, ["fiscal_year", "period", "account_id"], "left"))
    amount = F.col("amount") * F.coalesce("_a", F.lit(Decimal("1"))) * F.coalesce(
        "_m", F.lit(Decimal("1")))
    out = {c: F.col(c) for c in JOURNAL_COLUMNS}
    out["scenario_id"] = F.lit(target)
    out["amount"] = _bround_cents(amount)
    return rows.select(*[out[c].alias(c) for c in JOURNAL_COLUMNS])


def month_flags(lines: DataFrame, scenario: str = IST) -> DataFrame:
    """Credit (H) and debit (S) totals of a scenario per fiscal year and period."""
    s = lines.where(F.col("scenario_id") == scenario)
    return s.groupBy("fiscal_year", "period").agg(
        F.sum(F.when(F.col("debit_credit") == "H", F.col("amount"))).alias("revenue"),
        F.sum(F.when(F.col("debit_credit") == "S", F.col("amount"))).alias("cost"))


def monthly_margins(lines: DataFrame, scenario: str = IST) -> DataFrame:
    """(credit - debit) / credit per fiscal year and period, from the flag."""
    m = month_flags(lines, scenario)
    margin = F.when(F.col("cost").isNotNull(),
                    F.try_divide((F.col("revenue") - F.col("cost")).cast("double"),
                                 F.col("revenue").cast("double")))
    return m.select("fiscal_year", "period",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    F.col("cost").cast("decimal(38,2)").alias("cost"),
                    margin.alias("margin"))


def _scaled(amount: Column, cost: Column, rev: Column, one_minus: Column, scale: int) -> Column:
    """amount x cost / (one_minus x rev), exactly, rounded half to even to cents.

    ``one_minus`` must carry at most ``scale`` decimals.
    """
    a_c = (amount * 100).cast("decimal(38,0)")
    c_c = (cost * 100).cast("decimal(38,0)")
    r_c = (rev * 100).cast("decimal(38,0)")
    f_i = (one_minus * F.lit(10 ** scale)).cast("decimal(38,0)")
    num = a_c * c_c * F.lit(10 ** scale).cast("decimal(38,0)")
    den = f_i * r_c
    return (round_half_even_ratio(num, den) / 100).cast(CENTS)


def _rescale_revenue(lines: DataFrame, months: DataFrame, scale: int) -> DataFrame:
    """Replace amounts of actual credit lines in the months listed with ``_one_minus``."""
    joined = lines.join(months, ["fiscal_year", "period"], "left")
    hit = (F.col("_one_minus").isNotNull() & (F.col("scenario_id") == IST)
           & (F.col("debit_credit") == "H"))
    new = _scaled(F.col("amount"), F.col("cost"), F.col("revenue"), F.col("_one_minus"), scale)
    out = {c: F.col(c) for c in JOURNAL_COLUMNS}
    out["amount"] = F.when(hit, new).otherwise(F.col("amount"))
    return joined.select(*[out[c].alias(c) for c in JOURNAL_COLUMNS if c in lines.columns])


def apply_margin_floor(lines: DataFrame, floor: float | str | Decimal = "0.02") -> DataFrame:
    """Raise actual revenue lines of months whose EBIT margin is below ``floor``."""
    fl = Decimal(str(floor))
    scale = max(0, -fl.as_tuple().exponent)
    m = month_flags(lines)
    below = ((F.col("revenue") - F.col("cost")) < F.col("revenue") * F.lit(fl)) & (
        F.col("revenue") != 0)
    months = m.where(below).select("fiscal_year", "period", "revenue", "cost",
                                   (F.lit(Decimal(1)) - F.lit(fl)).alias("_one_minus"))
    return _rescale_revenue(lines, months, scale)


def apply_target_margins(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Scale actual revenue lines of the listed months to hit their target margin.

    A month without costs can't hit a target by its revenue and stays as it is.
    """
    t = targets.select("fiscal_year", "period", "target_margin").distinct()
    m = month_flags(lines).join(t, ["fiscal_year", "period"])
    months = m.where((F.col("revenue") != 0) & F.col("cost").isNotNull()).select(
        "fiscal_year", "period", "revenue", "cost",
        (F.lit(Decimal(1)) - F.col("target_margin")).alias("_one_minus"))
    return _rescale_revenue(lines, months, 4)


def adjust_revenue(lines: DataFrame, targets: DataFrame,
                   floor: float | str | Decimal = "0.02") -> DataFrame:
    """The margin floor, then the target margins, in three passes over the lines.

    Equal to ``apply_target_margins(apply_margin_floor(lines, floor), targets)``
    but without recomputing the floor for the target months' statistics:
    only actual credit lines change, so a target month's cost is the
    original cost, and its revenue is the sum of the floor-adjusted credit
    amounts, aggregated in one pass.  Passes: month totals, target-month
    revenue after the floor, and the rewrite of the lines.
    """
    fl = Decimal(str(floor))
    scale = max(0, -fl.as_tuple().exponent)
    flags = month_flags(lines)
    below = ((F.col("revenue") - F.col("cost")) < F.col("revenue") * F.lit(fl)) & (
        F.col("revenue") != 0)
    floor_months = flags.where(below).select(
        "fiscal_year", "period", F.col("revenue").alias("_f_rev"), F.col("cost").alias("_f_cost"),
        (F.lit(Decimal(1)) - F.lit(fl)).alias("_f_om"))
    t = targets.select("fiscal_year", "period", "target_margin").distinct()

    credit = (F.col("scenario_id") == IST) & (F.col("debit_credit") == "H")
    floored = F.when(credit & F.col("_f_om").isNotNull(),
                     _scaled(F.col("amount"), F.col("_f_cost"), F.col("_f_rev"), F.col("_f_om"),
                             scale)).otherwise(F.col("amount"))
    with_floor = lines.join(floor_months, ["fiscal_year", "period"], "left")
    target_rev = (with_floor.join(t.select("fiscal_year", "period"), ["fiscal_year", "period"],
                                  "left_semi")
                  .where(credit)
                  .groupBy("fiscal_year", "period").agg(F.sum(floored).alias("_t_rev")))
    target_months = (t.join(target_rev, ["fiscal_year", "period"])
                     .join(flags.select("fiscal_year", "period", F.col("cost").alias("_t_cost")),
                           ["fiscal_year", "period"])
                     .where((F.col("_t_rev") != 0) & F.col("_t_cost").isNotNull())
                     .select("fiscal_year", "period", "_t_rev", "_t_cost",
                             (F.lit(Decimal(1)) - F.col("target_margin")).alias("_t_om")))
    rows = with_floor.withColumn("_floored", floored).join(
        target_months, ["fiscal_year", "period"], "left")
    final = F.when(credit & F.col("_t_om").isNotNull(),
                   _scaled(F.col("_floored"), F.col("_t_cost"), F.col("_t_rev"), F.col("_t_om"), 4)
                   ).otherwise(F.col("_floored"))
    out = {c: F.col(c) for c in JOURNAL_COLUMNS}
    out["amount"] = final.cast(CENTS)
    return rows.select(*[out[c].alias(c) for c in JOURNAL_COLUMNS])
