"""The journal checks after each delivery, from small states that are kept for each delivery.

A delivery is all journal lines with one source file.  Its state has what the checks need of
its lines: totals for each debit/credit flag and month, and its distinct accounts, cost centres
and dates.  States add up, so a new delivery needs only its own lines, and the checks after any
delivery come from the states of that one and all before it.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ingest import is_clean
from ledgerspark.session import stage

# Ids of which a delivery may bring new ones, and the check that counts them.
DISTINCT = {"account_id": "accounts", "costcenter_id": "cost_centers", "posting_date": "dates"}
FLAGS = ["scenario_id", "fiscal_year", "period", "debit_credit"]
STATE_SCHEMA = ("source_file string, clean boolean, scenario_id string, fiscal_year short, period short, "
                "debit_credit string, account_id string, costcenter_id string, posting_date date, amount decimal(28,2), "
                "lines long, nonpositive long, first_loaded timestamp, part string")
MARGIN_TOLERANCE = 0.00001
TOTAL_TOLERANCE = Decimal("0.005")


def delivery_states(journal: DataFrame) -> DataFrame:
    """The state of each delivery, from one pass over its lines with a map-side partial aggregate."""
    keys = ["source_file", "clean"]
    sets = [[*keys, *FLAGS], *([*keys, c] for c in DISTINCT)]
    part = reduce(lambda x, c: F.when(F.grouping(c) == 0, c).otherwise(x), DISTINCT, F.lit("flags"))
    return (journal.withColumn("clean", is_clean()).groupingSets(sets, *keys, *FLAGS, *DISTINCT)
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("amount") <= 0).alias("nonpositive"), F.min("loaded_at").alias("first_loaded"),
                 part.alias("part")))


def _after_each(events: DataFrame, keys: list[str], values: list[str], deliveries: int) -> DataFrame:
    """Running sums of ``values`` after every delivery, for each value of ``keys``.

    ``events`` has rows only for deliveries that add something.  A sum holds until the next
    event, so each one is repeated for the deliveries in between.
    """
    w = Window.partitionBy(*keys).orderBy("delivery_no")
    sums = events.groupBy("delivery_no", *keys).agg(*[F.sum(v).alias(v) for v in values])
    until = F.coalesce(F.lead("delivery_no").over(w), F.lit(deliveries + 1)) - 1
    held = sums.select(*keys, *[F.sum(v).over(w).alias(v) for v in values], "delivery_no", until.alias("_until"))
    return held.select(*keys, *values, F.explode(F.sequence("delivery_no", "_until")).alias("delivery_no"))


def _margin(revenue: str, cost: str) -> Column:
    return F.when(F.col(cost).isNotNull(), F.try_divide(
        (F.col(revenue) - F.col(cost)).cast("double"), F.col(revenue).cast("double")))


def _rows(df: DataFrame, check: Column, actual: Column, expected: Column, tolerance: Column, passed: Column) -> DataFrame:
    return df.select("delivery_no", check.alias("check"), actual.cast("double").alias("actual"),
                     expected.cast("double").alias("expected"), tolerance.cast("double").alias("tolerance"),
                     F.coalesce(passed, F.lit(False)).alias("passed"))


def delivery_checks(states: DataFrame, targets: DataFrame, control: DataFrame, structure: dict[str, int],
                    floor: float = 0.02) -> DataFrame:
    """Every journal check after every delivery, over the clean lines of that one and all before it.

    Deliveries are ordered by their first load time, then by name.  The checks and their
    parameters are those of ``quality.run_checks``, which gives the last delivery's rows.
    """
    order = Window.orderBy("first_loaded", "source_file")
    deliveries = stage(states.groupBy("source_file").agg(F.min("first_loaded").alias("first_loaded")).select(
        "source_file", F.row_number().over(order).cast("long").alias("delivery_no")), "deliveries")
    n = deliveries.count()
    states = states.where("clean").join(deliveries, "source_file")
    sums = states.where(F.col("part") == "flags").withColumns({
        "h": F.when(F.col("debit_credit") == "H", F.col("amount")),
        "s": F.when(F.col("debit_credit") == "S", F.col("amount"))})
    sums = stage(sums.groupBy("delivery_no", "scenario_id", "fiscal_year", "period").agg(
        *[F.sum(c).alias(c) for c in ("h", "s", "lines", "nonpositive")]), "delivery-sums")

    # Counts: each delivery adds lines, ids not seen before, and months that fall below the floor or rise above it.
    actual = sums.where(F.col("scenario_id") == "Ist")
    month = Window.partitionBy("fiscal_year", "period").orderBy("delivery_no")
    below = actual.select("delivery_no", "fiscal_year", "period", *[F.sum(c).over(month).alias(c) for c in ("h", "s")])
    below = below.withColumn("below", F.coalesce(_margin("h", "s") < F.lit(floor - MARGIN_TOLERANCE), F.lit(False)).cast("long"))
    counts = [below.select("delivery_no", F.lit("below_floor"), F.col("below") - F.coalesce(F.lag("below").over(month), F.lit(0)))]
    counts += [sums.select("delivery_no", F.lit(check), c) for check, c in (("rows", "lines"), ("positive_amounts", "nonpositive"))]
    for c, check in DISTINCT.items():
        first = states.where(F.col("part") == c).groupBy(c).agg(F.min("delivery_no").alias("delivery_no"))
        counts.append(first.select("delivery_no", F.lit(check), F.lit(1)))
    expected = structure | {"positive_amounts": 0, "below_floor": 0}
    start = deliveries.where("delivery_no = 1").select("delivery_no", F.explode(F.array(*map(F.lit, expected))), F.lit(0))
    counts = _after_each(reduce(DataFrame.union, counts, start).toDF("delivery_no", "check", "n"), ["check"], ["n"], n)
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in expected.items() for x in pair]), F.col("check"))
    report = _rows(counts, F.col("check"), F.col("n"), wanted, F.lit(0), F.col("n") == wanted)

    def with_start(events: DataFrame, keys: list[str], table: DataFrame) -> DataFrame:
        """Only events of the table's keys, and one without amounts at the first delivery for each."""
        none = F.lit(None).cast("decimal(38,2)")
        first = table.select(*keys).distinct().select(F.lit(1).cast("long"), *keys, none, none)
        return events.join(table.select(*keys).distinct(), keys, "left_semi").select("delivery_no", *keys, "h", "s").union(first)

    if n == 0:
        targets, control = targets.limit(0), control.limit(0)
    keys = ["fiscal_year", "period"]
    hit = _after_each(with_start(actual, keys, targets), keys, ["h", "s"], n).join(
        targets.select(*keys, "target_margin").distinct(), keys).withColumn("margin", _margin("h", "s"))
    wanted = F.col("target_margin").cast("double")
    report = report.unionByName(_rows(
        hit, F.format_string("margin_%04d-%02d", F.col("fiscal_year").cast("int"), F.col("period").cast("int")),
        F.col("margin"), wanted, F.lit(MARGIN_TOLERANCE), F.abs(F.col("margin") - wanted) <= MARGIN_TOLERANCE))

    keys = ["scenario_id", "fiscal_year"]
    totals = _after_each(with_start(sums, keys, control), keys, ["h", "s"], n).join(
        control.select(*keys, "measure", "expected").distinct(), keys)
    h, s = (F.coalesce(c, F.lit(Decimal(0))) for c in ("h", "s"))
    total = F.when(F.col("measure") == "revenue", h).when(F.col("measure") == "ebit", h - s)
    report = report.unionByName(_rows(
        totals, F.concat_ws("-", "scenario_id", "measure", F.col("fiscal_year").cast("string")), total,
        F.col("expected"), F.lit(TOTAL_TOLERANCE), F.abs(total - F.col("expected")) <= F.lit(TOTAL_TOLERANCE)))
    return deliveries.join(report, "delivery_no").select(
        "delivery_no", "source_file", "check", "actual", "expected", "tolerance", "passed")
