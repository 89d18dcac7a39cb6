"""Dimension tables of the mart.

Master data is small and bounded, so the surrogate keys are ranks over the
whole table (a single ordered window).  The fact's own key is assigned
differently; see ``ledgerspark.operators.mart``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import (MONTH_NAMES_DE, WEEKDAY_NAMES_DE,
                                               month_name_de, month_short_de)

# Accounts classified as personnel cost; other non-revenue, non-COGS accounts
# are non-personnel cost.
PERSONNEL_ACCOUNTS = ("6000", "6010", "6020", "6030", "6100", "6200")

# Reporting calendar of the mart: fiscal years 2021 to 2024.
CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

# Fixed dimension rows: (key, id, label, sort order).
SCENARIOS = [(1, "Plan", "Budget", 1), (2, "Ist", "Ist", 2)]
COST_TYPES = [(1, "variabel", "Variable Kosten", 1), (2, "fix", "Fixkosten", 2)]


def _rank(order_col: str) -> F.Column:
    return F.row_number().over(Window.orderBy(F.col(order_col).asc_nulls_first())).cast("int")


def classify_account(account_id: F.Column, personnel=PERSONNEL_ACCOUNTS) -> dict[str, F.Column]:
    """Category, P&L line, sort orders and sign from the account id as delivered."""
    is_rev = account_id.startswith("4")
    is_cogs = account_id.startswith("5")
    is_pers = account_id.isin(*personnel)

    def pick(rev, cogs, pers, other):
        return (F.when(is_rev, rev).when(is_cogs, cogs).when(is_pers, pers).otherwise(other))

    return {
        "account_category": pick(F.lit("Erlöse"), F.lit("COGS"), F.lit("Personalkosten"),
                                 F.lit("Sachkosten")),
        "account_category_sort": pick(F.lit(1), F.lit(2), F.lit(3), F.lit(4)).cast("short"),
        "pl_line": pick(F.lit("Umsatz"), F.lit("COGS"), F.lit("OpEx"), F.lit("OpEx")),
        "pl_sort": pick(F.lit(1), F.lit(2), F.lit(3), F.lit(3)).cast("short"),
        "sign": F.when(is_rev, F.lit(1)).otherwise(F.lit(-1)).cast("short"),
    }


def dim_account(accounts: DataFrame, personnel=PERSONNEL_ACCOUNTS) -> DataFrame:
    """One row per account: classification and a key ranked by id."""
    cls = classify_account(F.col("account_id"), personnel)
    return accounts.select(
        _rank("account_id").alias("account_key"),
        "account_id", "account_name",
        *[c.alias(n) for n, c in cls.items()])


def dim_cost_center(cost_centers: DataFrame) -> DataFrame:
    return cost_centers.select(
        _rank("costcenter_id").alias("costcenter_key"),
        "costcenter_id", "costcenter_name", "area", "cost_owner_id")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(
        _rank("product_id").alias("product_key"),
        "product_id", "product_name", "product_type", "margin_class")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day with German month and weekday names.

    ``week`` is the ISO week, so early January days may belong to week 52 or
    53 of the previous year; do not pair it with ``year`` as a key.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    weekday = F.weekday(d)  # 0 = Monday
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).cast("short").alias("month"),
        month_name_de(F.month(d)).alias("month_name"),
        month_short_de(F.month(d)).alias("month_short"),
        F.weekofyear(d).cast("short").alias("week"),
        F.dayofmonth(d).cast("short").alias("day"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_DE]), weekday + 1)
         .alias("weekday_name"),
        weekday.isin(5, 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def dim_scenario(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        SCENARIOS, "scenario_key int, scenario_id string, scenario_label string, "
                   "scenario_order short")


def dim_cost_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        COST_TYPES, "cost_type_key int, cost_type_id string, cost_type_label string, "
                    "cost_type_order short")


def single_cost_owner(dim_cc: DataFrame) -> DataFrame:
    """The owner of each area when all its centres share one, else null."""
    lo, hi = F.min("cost_owner_id"), F.max("cost_owner_id")
    return dim_cc.groupBy("area").agg(
        F.when(lo == hi, lo).alias("cost_owner"),
        F.count(F.lit(1)).alias("cost_centers"))


__all__ = ["PERSONNEL_ACCOUNTS", "CALENDAR_START", "CALENDAR_END", "MONTH_NAMES_DE",
           "classify_account", "dim_account", "dim_cost_center", "dim_product", "dim_date",
           "dim_scenario", "dim_cost_type", "single_cost_owner"]
