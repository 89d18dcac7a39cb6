"""P&L analytics jobs: each reads the ledger under ``root`` and returns one table.

All of them start from the aggregated P&L cells (one scan of the journal with
a map-side partial aggregate), so their cost is one pass over the journal
plus work bounded by master data times calendar months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import analytics as A
from ledgerspark.operators import reports as R
from ledgerspark.operators import slices as S
from ledgerspark.plans.context import pl_context


def scenario_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.scenario_totals(pl_context(spark, root).cells)


def pl_cascade(spark: SparkSession, root: str) -> DataFrame:
    return A.pl_cascade(pl_context(spark, root).cells)


def year_to_date(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.year_to_date(c.cells, c.dims)


def plan_variance(spark: SparkSession, root: str) -> DataFrame:
    return A.plan_variance(pl_context(spark, root).cells)


def plan_variance_ytd(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.plan_variance_ytd(c.cells, c.dims)


def natural_variance(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.natural_variance(c.cells, c.dims)


def prior_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.prior_year_comparison(c.cells, c.dims)


def prior_year_ytd(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.prior_year_ytd(c.cells, c.dims)


def annual_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.annual_revenue_growth(c.cells, c.dims)


def full_year_budget(spark: SparkSession, root: str) -> DataFrame:
    return A.full_year_budget(pl_context(spark, root).cells)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return A.category_share(pl_context(spark, root).cells)


def margins(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.margins(c.cells, c.dims)


def cost_ratios(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.cost_ratios(c.cells, c.dims)


def break_even(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.break_even(c.cells, c.dims)


def revenue_use(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_use(pl_context(spark, root).cells)


def cost_mix(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.cost_mix(c.cells, c.dims)


def account_outliers(spark: SparkSession, root: str, tol: str = "0.025") -> DataFrame:
    c = pl_context(spark, root)
    return A.account_outliers(c.cells, c.dims, tol)


def area_month_outliers(spark: SparkSession, root: str, tol: str = "0.05") -> DataFrame:
    return A.area_month_outliers(pl_context(spark, root).cells, tol)


def contribution_margin(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.contribution_margin(c.cells, c.dims)


def margin_class_leverage(spark: SparkSession, root: str) -> DataFrame:
    return A.margin_class_leverage(pl_context(spark, root).cells)


def margin_spread(spark: SparkSession, root: str) -> DataFrame:
    return A.margin_spread(pl_context(spark, root).cells)


def product_share(spark: SparkSession, root: str,
                  products: list[str] | None = None) -> DataFrame:
    return A.product_share(pl_context(spark, root).cells, products)


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return A.data_freshness(pl_context(spark, root).cells)


def kpi_status(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.kpi_status(c.cells, c.dims)


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return A.kpi_labels(c.cells, c.dims)


def monthly_pl_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_pl_summary(pl_context(spark, root).cells)


def period_pl_summary(spark: SparkSession, root: str, grain: str = "quarter") -> DataFrame:
    c = pl_context(spark, root)
    return R.period_pl_summary(c.cells, c.dims, grain)


def overview_report(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return R.overview(c.cells, c.dims)


def pl_bridge(spark: SparkSession, root: str) -> DataFrame:
    return R.pl_bridge(pl_context(spark, root).cells)


def pl_statement(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return R.pl_statement(c.cells, c.dims)


def variance_bridge(spark: SparkSession, root: str) -> DataFrame:
    return R.variance_bridge(pl_context(spark, root).cells)


def variance_heatmap(spark: SparkSession, root: str, year: int = 2024,
                     relative: bool = False) -> DataFrame:
    c = pl_context(spark, root)
    return R.variance_heatmap(c.cells, year, relative)


def cost_center_report(spark: SparkSession, root: str) -> DataFrame:
    return R.cost_center_report(pl_context(spark, root).cells)


def product_margin_report(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return R.product_margin_report(c.cells, c.dims)


def cost_center_ytd(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return R.cost_center_ytd(c.cells, c.dims)


def kpi_by_slice(spark: SparkSession, root: str, by: tuple[str, ...] = S.SLICES,
                 first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    c = pl_context(spark, root, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    return S.kpi_by_slice(c.cells, c.dims, by)


def page_captions(spark: SparkSession, root: str) -> DataFrame:
    c = pl_context(spark, root)
    return S.page_captions(c.cells, c.dims)
