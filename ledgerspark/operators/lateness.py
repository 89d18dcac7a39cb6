"""How much of each month is still to be posted, from how late postings arrived before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, div, month_index
from ledgerspark.operators.cube import IST
from ledgerspark.operators.ingest import clean_lines
from ledgerspark.operators.mart import Dimensions, pl_cells
from ledgerspark.session import stage
from ledgerspark.sources.tables import Ledger


def arrivals(ledger: Ledger, dims: Dimensions, close: dt.date) -> DataFrame:
    """Actual amounts by P&L line, month and delay in months, and whether they were loaded before ``close``."""
    # The day in UTC, whatever the session's time zone is.
    d, loaded = F.col("posting_date"), F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = month_index(F.year(loaded), F.month(loaded)) - month_index(F.year(d), F.month(d))
    lines = clean_lines(ledger.journal).where(F.col("scenario_id") == IST).withColumns({
        "delay": F.greatest(delay, F.lit(0)), "known": loaded < F.lit(close)})
    cells = pl_cells(ledger, dims, lines, extra_keys=("delay", "known"))
    return cells.groupBy("pl_line", "year", "month", "delay", "known").agg(F.sum("signed_amount").alias("amount"))


def late_posting_estimate(ledger: Ledger, dims: Dimensions, close: dt.date) -> DataFrame:
    """What each month will come to, estimated at the close on the first day of a month.

    A month's age is the number of months that have passed since it.  Growth at age d is how
    much months that are older than that grew from delay d to the next, over all of them; a
    month's booked amount is raised by the growth at its own age and at every later one that
    the first month of the calendar has reached.  Only amounts loaded before the close count,
    save for ``actual``, which has whatever arrived by now.
    """
    last = close.year * 12 + close.month - 2
    oldest = last - (dims.start.year * 12 + dims.start.month - 1)
    seen = stage(arrivals(ledger, dims, close), "arrivals").withColumn("age", F.lit(last) - month_index("year", "month"))
    known = seen.where(F.col("known") & (F.col("age") >= 1))
    steps = known.where(F.col("delay") <= F.col("age")).select(
        "pl_line", "delay", "amount", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("d"))
    growth = steps.groupBy("pl_line", "d").agg(F.sum("amount").alias("next"), F.sum(F.when(F.col("d") >= F.col("delay"), F.col("amount"))).alias("now"))
    growth = growth.select("pl_line", F.struct("d", F.coalesce(div("next", "now"), F.lit(1.0)).alias("growth")).alias("step"))
    # At most one step for each month of the calendar.
    growth = growth.groupBy("pl_line").agg(F.collect_list("step").alias("steps"))
    months = seen.where(F.col("age") >= 1).groupBy("year", "month", "pl_line", "age").agg(
        F.sum(F.when(F.col("known"), F.col("amount"))).cast(MONEY).alias("booked"),
        F.sum("amount").cast(MONEY).alias("actual"), F.max("known").alias("any")).where("any")
    later = F.filter("steps", lambda x: (x["d"] >= F.col("age")) & (x["d"] < oldest))
    expected = F.aggregate(F.coalesce(later, F.array()), F.col("booked").cast("double"), lambda total, x: total * x["growth"])
    out = months.join(growth, "pl_line", "left").withColumn("expected", expected)
    return out.select("year", "month", "pl_line", "booked", "expected", div("booked", "expected").alias("completeness"), "actual")
