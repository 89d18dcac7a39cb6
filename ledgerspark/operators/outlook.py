"""Looking ahead: where a year will end, and how the next year's plan compares with this one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, rel, sub, when_sum
from ledgerspark.operators.cube import IST, PLAN
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.operators.mart import Dimensions, pl_cells
from ledgerspark.operators.planning import derive_scenario
from ledgerspark.sources.tables import Ledger

RESULT = "EBIT"
LINES = ("Umsatz", "COGS", "OpEx", RESULT)


def forecast_cells(ledger: Ledger, dims: Dimensions, factors: DataFrame) -> DataFrame:
    """P&L cells of the journal, and those of the forecast derived from its budget lines.

    Forecast lines count as budget lines with ``forecast`` set.  They are rounded line by
    line, so the budget lines are read a second time; the scenario filter reaches that scan.
    """
    clean = clean_lines(ledger.journal)
    forecast = derive_scenario(clean, factors).withColumns(
        {"scenario_id": F.lit(PLAN), "forecast": F.lit(True)})
    lines = clean.withColumn("forecast", F.lit(False)).unionByName(forecast)
    return pl_cells(ledger, dims, lines, extra_keys=("forecast",))


def year_end_forecast(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """The year's result as projected at each month-end close, for each P&L line and EBIT.

    The projection is the actual result of the closed months plus the forecast of the later
    ones; ``error`` is its distance from what the year brought.  Every month of the calendar's
    years has its rows, with nulls where nothing was posted.
    """
    ist, forecast = F.col("scenario_id") == IST, F.col("forecast")
    months = (cells.select("*", F.explode(F.array("pl_line", F.lit(RESULT))).alias("line"))
              .groupBy("year", "month", "line")
              .agg(when_sum(ist, "signed_amount").alias("actual"),
                   when_sum(~ist & ~forecast, "signed_amount").alias("budget"),
                   when_sum(forecast, "signed_amount").alias("forecast")))

    def numbers(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<short>"))

    grid = (cells.sparkSession.range(1)
            .select(numbers(dims.start.year, dims.end.year).alias("year"))
            .select("year", numbers(1, 12).alias("month"))
            .select("*", F.explode(F.array(*map(F.lit, LINES))).alias("line")))
    year = Window.partitionBy("year", "line")
    closed = year.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = year.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    out = grid.join(months, ["year", "month", "line"], "left").select(
        "year", F.col("month").alias("closed_month"), "line",
        F.sum("actual").over(closed).cast(MONEY).alias("actual_ytd"),
        F.sum("forecast").over(later).cast(MONEY).alias("forecast_rest"),
        F.sum("budget").over(year).cast(MONEY).alias("budget_fy"),
        F.sum("actual").over(year).cast(MONEY).alias("actual_fy"))
    out = out.withColumn("projection", sub("actual_ytd", -F.col("forecast_rest")).cast(MONEY))
    out = out.withColumn("error", sub("projection", "actual_fy").cast(MONEY))
    return out.select("year", "closed_month", "line", "actual_ytd", "forecast_rest", "projection",
                      "budget_fy", sub("projection", "budget_fy").cast(MONEY).alias("var_fy"),
                      "actual_fy", "error", rel("error", "actual_fy").alias("error_pct"))


def plan_against_year_before(cells: DataFrame, year: int) -> DataFrame:
    """Each account's plan for ``year`` with budget and actual of the year before.

    Costs are negative, so rising costs give negative growth.
    """
    plan, before = F.col("scenario_id") == PLAN, F.col("year") == year - 1
    accounts = (cells.where(before | (plan & (F.col("year") == year)))
                .groupBy("account_id", "account_name", "pl_line")
                .agg(when_sum(~before, "signed_amount").cast(MONEY).alias("plan"),
                     when_sum(before & plan, "signed_amount").cast(MONEY).alias("budget_before"),
                     when_sum(before & ~plan, "signed_amount").cast(MONEY).alias("actual_before")))
    return accounts.select("*", *[rel(sub("plan", f"{x}_before"), f"{x}_before").alias(f"growth_on_{x}")
                                  for x in ("budget", "actual")])
