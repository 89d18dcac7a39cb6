"""P&L reports that read the published mart and never the raw journal."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, rel, sub
from ledgerspark.plans.mart_store import mart_cells


def area_lines(spark: SparkSession, mart_root: str, years: Iterable[int]) -> DataFrame:
    """Actual and budget of each area's P&L lines: month, year to date and prior year.

    Reads only the fact's slices of ``years`` and of the year before each.  One row per
    month, area and P&L line with postings; a year's rows don't depend on the other years.
    """
    years = sorted(set(years))
    cells = mart_cells(spark, mart_root, years=sorted({*years, *(y - 1 for y in years)}))

    def total(scenario: str) -> F.Column:
        return F.sum(F.when(F.col("scenario_id") == scenario, F.col("signed_amount"))).cast(MONEY)

    keys = ["area", "pl_line"]
    months = cells.groupBy("year", "month", *keys).agg(total("Ist").alias("actual"),
                                                       total("Plan").alias("budget"))
    to_date = (Window.partitionBy("year", *keys).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    year_before = Window.partitionBy("month", *keys).orderBy("year").rangeBetween(-1, -1)
    out = months.withColumns({
        "actual_ytd": F.sum("actual").over(to_date).cast(MONEY),
        "budget_ytd": F.sum("budget").over(to_date).cast(MONEY),
        "actual_py": F.max("actual").over(year_before).cast(MONEY),
    }).where(F.col("year").isin(years))
    out = out.withColumn("var_ytd", sub("actual_ytd", "budget_ytd").cast(MONEY))
    return out.select("year", "month", *keys, "actual", "budget", "actual_ytd", "budget_ytd",
                      "var_ytd", rel("var_ytd", "budget_ytd").alias("var_ytd_pct"), "actual_py")
