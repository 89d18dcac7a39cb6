"""Data checks on the journal and the master data.

Every check returns rows of ``(check, actual, expected, tolerance, passed)``.
Checks are aggregates; the report has one row per check, so collecting the
failures to name them in an error moves only a handful of rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import stage

CHECK_SCHEMA = "check string, actual double, expected double, tolerance double, passed boolean"


class ChecksFailed(RuntimeError):
    """One or more data checks failed; ``failed`` names all of them."""

    def __init__(self, failed: list[str]):
        self.failed = failed
        super().__init__("failed checks: " + ", ".join(failed))


def _report(df: DataFrame) -> DataFrame:
    return df.select(F.col("check").cast("string"), F.col("actual").cast("double"),
                     F.col("expected").cast("double"), F.col("tolerance").cast("double"),
                     F.col("passed").cast("boolean"))


CUBE_KEYS = ["scenario_id", "fiscal_year", "period", "debit_credit", "account_id",
             "costcenter_id", "posting_date"]


def check_cube(lines: DataFrame) -> DataFrame:
    """Every aggregate the journal checks need, from one pass over the lines.

    Grouping sets give, in one scan with a map-side partial aggregate: totals
    per (scenario, fiscal year, period, debit/credit flag), and one row per
    distinct account, cost centre and posting date.  The result is bounded by
    master data and the calendar, never by the journal.
    """
    sets = [["scenario_id", "fiscal_year", "period", "debit_credit"], ["account_id"],
            ["costcenter_id"], ["posting_date"]]
    return lines.groupingSets(sets, *CUBE_KEYS).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive"),
        F.grouping("scenario_id").alias("g_flags"), F.grouping("account_id").alias("g_account"),
        F.grouping("costcenter_id").alias("g_costcenter"),
        F.grouping("posting_date").alias("g_date"))


def flag_totals(lines: DataFrame) -> DataFrame:
    """The check cube's totals per debit/credit flag alone, for checks that need no others."""
    return lines.groupBy("scenario_id", "fiscal_year", "period", "debit_credit").agg(
        F.sum("amount").alias("amount"), F.count_if(F.col("amount") <= 0).alias("nonpositive"),
        F.lit(0).alias("g_flags"))


def _flags(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("g_flags") == 0)


def _structure(cube: DataFrame, rows: int, accounts: int, cost_centers: int,
               dates: int) -> DataFrame:
    counts = cube.agg(
        F.coalesce(F.sum(F.when(F.col("g_flags") == 0, F.col("lines"))), F.lit(0)).alias("rows"),
        F.count_if((F.col("g_account") == 0) & F.col("account_id").isNotNull()).alias("accounts"),
        F.count_if((F.col("g_costcenter") == 0) & F.col("costcenter_id").isNotNull())
        .alias("cost_centers"),
        F.count_if((F.col("g_date") == 0) & F.col("posting_date").isNotNull()).alias("dates"))
    s = counts.selectExpr(
        f"stack(4, 'rows', rows, {rows}L, 'accounts', accounts, {accounts}L, "
        f"'cost_centers', cost_centers, {cost_centers}L, 'dates', dates, {dates}L) "
        "as (check, actual, expected)")
    return _report(s.withColumns({"tolerance": F.lit(0.0),
                                  "passed": F.col("actual") == F.col("expected")}))


def _positive(cube: DataFrame) -> DataFrame:
    c = _flags(cube).agg(F.coalesce(F.sum("nonpositive"), F.lit(0)).alias("actual"))
    return _report(c.select(F.lit("positive_amounts").alias("check"), "actual",
                            F.lit(0).alias("expected"), F.lit(0).alias("tolerance"),
                            (F.col("actual") == 0).alias("passed")))


def _margins(cube: DataFrame, scenario: str = "Ist") -> DataFrame:
    f = _flags(cube).where(F.col("scenario_id") == scenario)
    m = f.groupBy("fiscal_year", "period").agg(
        F.sum(F.when(F.col("debit_credit") == "H", F.col("amount"))).alias("revenue"),
        F.sum(F.when(F.col("debit_credit") == "S", F.col("amount"))).alias("cost"))
    return m.withColumn("margin", F.when(F.col("cost").isNotNull(), F.try_divide(
        (F.col("revenue") - F.col("cost")).cast("double"), F.col("revenue").cast("double"))))


def _margin(cube: DataFrame, targets: DataFrame, floor: float, tolerance: float) -> DataFrame:
    m = _margins(cube)
    below = m.agg(F.count_if(F.col("margin") < F.lit(floor - tolerance)).alias("actual"))
    below = below.select(F.lit("below_floor").alias("check"), "actual",
                         F.lit(0).alias("expected"), F.lit(0).alias("tolerance"),
                         (F.col("actual") == 0).alias("passed"))
    t = targets.select("fiscal_year", "period", "target_margin").distinct()
    hit = t.join(m, ["fiscal_year", "period"], "left").select(
        F.format_string("margin_%04d-%02d", F.col("fiscal_year").cast("int"),
                        F.col("period").cast("int")).alias("check"),
        F.col("margin").alias("actual"),
        F.col("target_margin").cast("double").alias("expected"),
        F.lit(tolerance).alias("tolerance"))
    hit = hit.withColumn("passed", F.coalesce(
        F.abs(F.col("actual") - F.col("expected")) <= F.col("tolerance"), F.lit(False)))
    return _report(below).unionByName(_report(hit))


def _control(cube: DataFrame, control: DataFrame, tolerance: str) -> DataFrame:
    tot = _flags(cube).groupBy("scenario_id", "fiscal_year").agg(
        F.sum(F.when(F.col("debit_credit") == "H", F.col("amount"))).alias("_h"),
        F.sum(F.when(F.col("debit_credit") == "S", F.col("amount"))).alias("_s"))
    c = control.select("scenario_id", "fiscal_year", "measure", "expected").distinct()
    j = c.join(tot, ["scenario_id", "fiscal_year"], "left")
    h = F.coalesce("_h", F.lit(Decimal("0")))
    s = F.coalesce("_s", F.lit(Decimal("0")))
    actual = F.when(F.col("measure") == "revenue", h).when(F.col("measure") == "ebit", h - s)
    tol = F.lit(Decimal(tolerance))
    return _report(j.select(
        F.concat_ws("-", "scenario_id", "measure", F.col("fiscal_year").cast("string"))
        .alias("check"),
        actual.alias("actual"), "expected", tol.alias("tolerance"),
        F.coalesce(F.abs(actual - F.col("expected")) <= tol, F.lit(False)).alias("passed")))


def structure_check(lines: DataFrame, rows: int, accounts: int, cost_centers: int,
                    dates: int) -> DataFrame:
    """Row count and distinct accounts, cost centres and dates against expectations."""
    return _structure(check_cube(lines), rows, accounts, cost_centers, dates)


def positive_amount_check(lines: DataFrame) -> DataFrame:
    """Lines with an amount of zero or below (direction belongs in the flag)."""
    return _positive(flag_totals(lines))


def margin_check(lines: DataFrame, targets: DataFrame, floor: float = 0.02,
                 tolerance: float = 0.00001) -> DataFrame:
    """No actual month below the floor; each target month within tolerance of its target."""
    return _margin(stage(flag_totals(lines), "flag-totals"), targets, floor, tolerance)


def control_total_reconciliation(lines: DataFrame, control: DataFrame,
                                 tolerance: str = "0.005") -> DataFrame:
    """Revenue and EBIT per scenario and year against the source system's totals."""
    return _control(flag_totals(lines), control, tolerance)


def run_checks(lines: DataFrame, targets: DataFrame, control: DataFrame,
               structure: dict, floor: float = 0.02) -> DataFrame:
    """Every journal check in one report, passed or not, from one pass over the lines.

    ``structure`` has the expected numbers of rows, accounts, cost_centers and dates.

    The check cube is staged once in the shared checkpoint folder; every
    check then reads that small table.
    """
    cube = stage(check_cube(lines), "check-cube")
    parts = [_structure(cube, **structure), _positive(cube),
             _margin(cube, targets, floor, 0.00001),
             _control(cube, control, "0.005")]
    return reduce(DataFrame.unionByName, parts)


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks; the report has one row per check."""
    return sorted(r["check"] for r in report.where(~F.col("passed")).select("check").collect())


def verify(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` naming every failed check, if any failed."""
    failed = failed_checks(report)
    if failed:
        raise ChecksFailed(failed)


def uniqueness_check(spark: SparkSession, tables: dict[str, DataFrame],
                     keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct key values occurring more than once, per table (nulls are one value)."""
    keys = keys or {"accounts": ["account_id"], "cost_centers": ["costcenter_id"],
                    "products": ["product_id"],
                    "allocation_rules": ["account_id", "product_id"]}
    parts = []
    for name, cols in keys.items():
        dup = (tables[name].groupBy(*cols).count()
               .agg(F.count_if(F.col("count") > 1).cast("long").alias("duplicate_keys")))
        parts.append(dup.select(F.lit(name).alias("table_name"),
                                F.lit(",".join(cols)).alias("key_columns"), "duplicate_keys",
                                (F.col("duplicate_keys") == 0).alias("passed")))
    return reduce(DataFrame.unionByName, parts)
