"""What differs between two published runs of the mart, so that a load can be reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, sub
from ledgerspark.plans import mart_store as S
from ledgerspark.session import stage

CELL = ["year", "month", "account_id", "costcenter_id", "product_id", "cost_type_key", "scenario_key"]
SAME = ["rows", "raw_amount", "check_low", "check_high"]


def _ids(spark: SparkSession, mart_root: str, run_id: str, rows: DataFrame) -> DataFrame:
    """Ids instead of surrogate keys, which may differ between runs."""
    for name in ("account", "costcenter", "product"):
        columns = [f"{name}_key", f"{name}_id"] + (["sign"] if name == "account" else [])
        rows = rows.join(S.read_dimension(spark, mart_root, f"dim_{name}", run_id).select(columns), f"{name}_key")
    return rows


def run_diff(spark: SparkSession, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Months and accounts with fact rows added or removed between two runs, each a mart's folder and a run id.

    The stored totals have a checksum of each cell's dates and amounts, which doesn't depend on
    the order of rows.  Where it differs, the cell's month is read from the fact, and its rows
    are compared; equal rows count as often as they occur.  Months without such a cell aren't read.
    """
    sides = {"before": before, "after": after}
    totals = {side: stage(_ids(spark, *run, S.read_totals(spark, *run)), "run-totals") for side, run in sides.items()}
    same = [t.select(*CELL, F.struct(*SAME).alias(side)) for side, t in totals.items()]
    cells = stage(same[0].join(same[1], CELL, "full").where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *CELL, F.monotonically_increasing_id().alias("cell")), "changed-cells")
    months = [(r.year, r.month) for r in cells.select("year", "month").distinct().collect()]
    parts = []
    for (side, run), n in zip(sides.items(), (-1, 1), strict=True):
        in_months = (F.col("year").cast("int") * 100 + F.col("month")).isin([y * 100 + m for y, m in months])
        fact = _ids(spark, *run, S.read_fact(spark, *run).where(in_months))
        parts.append(fact.join(cells, CELL).select("cell", "date_key", "amount", F.lit(n).alias("n")))
    # Rows move between tasks with their cell's number only, not with its ids.
    rows = S.union_all(parts).groupBy("cell", "date_key", "amount").agg(F.sum("n").alias("n"))
    keys = ["year", "month", "account_id"]
    counts = rows.where("n <> 0").groupBy("cell").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed"))
    changed = counts.join(cells, "cell").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("rows_added", "rows_removed")])
    signed = F.col("raw_amount") * F.col("sign")
    for side, t in totals.items():
        sums = t.groupBy(*keys).agg(F.sum("rows").alias(f"rows_{side}"), *[
            F.sum(F.when(F.col("scenario_key") == key, signed)).alias(f"{name}_{side}") for name, key in (("actual", 2), ("budget", 1))])
        changed = changed.join(sums, keys, "left")
    return changed.select(
        *keys, *[F.coalesce(f"rows_{side}", F.lit(0)).cast("long").alias(f"rows_{side}") for side in sides], "rows_added", "rows_removed",
        *[sub(f"{name}_after", f"{name}_before").cast(MONEY).alias(f"{name}_change") for name in ("actual", "budget")])
