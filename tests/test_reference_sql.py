"""Every query with reference SQL matches it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerspark.operators.reference_sql import ORACLES
from ledgerspark.plans import analytics_jobs as A
from ledgerspark.plans import ledger_jobs as J
from tests.conftest import assert_same_rows, duckdb_views

JOBS = {
    "scenario_totals": A.scenario_totals, "pl_cascade": A.pl_cascade,
    "plan_variance": A.plan_variance, "monthly_pl_summary": A.monthly_pl_summary,
    "full_year_budget": A.full_year_budget, "category_share": A.category_share,
    "margin_class_leverage": A.margin_class_leverage, "product_share": A.product_share,
    "margin_spread": A.margin_spread, "area_month_outliers": A.area_month_outliers,
    "single_cost_owner": J.single_cost_owner, "dim_account": J.dim_account,
    "dim_cost_center": J.dim_cost_center, "dim_product": J.dim_product,
    "allocate_postings": J.allocate_postings, "pl_view": J.pl_view_job,
    "fact_journal": J.fact_journal, "monthly_margins": J.monthly_margins,
    "positive_amount_check": J.positive_amount_check,
    "control_total_reconciliation": J.control_total_reconciliation,
    "uniqueness_check": J.uniqueness_check_job,
    "journal_ingest_quarantine": J.journal_ingest_quarantine,
    "quarantine_summary": J.quarantine_summary_job,
    "duplicate_deliveries": J.duplicate_deliveries_job, "phase_budget": J.phase_budget,
    "split_to_cost_centers": J.split_to_cost_centers, "derive_scenario": J.derive_scenario,
    "budget_build": J.budget_build, "data_freshness": A.data_freshness,
    "year_to_date": A.year_to_date, "plan_variance_ytd": A.plan_variance_ytd,
    "margins": A.margins, "cost_ratios": A.cost_ratios, "break_even": A.break_even,
    "revenue_use": A.revenue_use, "prior_year_comparison": A.prior_year_comparison,
    "prior_year_ytd": A.prior_year_ytd, "annual_revenue_growth": A.annual_revenue_growth,
    "pl_bridge": A.pl_bridge, "natural_variance": A.natural_variance,
    "contribution_margin": A.contribution_margin, "cost_mix": A.cost_mix,
    "account_outliers": A.account_outliers, "kpi_status": A.kpi_status,
    "overview_report": A.overview_report, "period_pl_summary": A.period_pl_summary,
    "variance_bridge": A.variance_bridge, "cost_center_report": A.cost_center_report,
    "product_margin_report": A.product_margin_report, "variance_heatmap": A.variance_heatmap,
    "reference_check": J.reference_check_job, "pl_as_of_load": J.pl_as_of_load,
    "journal_stream_ledger": J.journal_stream_ledger, "column_check": J.column_check_job,
    "structure_check": J.structure_check, "margin_check": J.margin_check,
    "full_load": J.full_load, "apply_margin_floor": J.apply_margin_floor,
    "apply_target_margins": J.apply_target_margins, "run_checks": J.check_report,
    "kpi_labels": A.kpi_labels, "cost_center_ytd": A.cost_center_ytd,
    "pl_statement": A.pl_statement, "mart_incremental_refresh": J.mart_incremental_refresh,
    "ledger_adjust_and_verify": J.ledger_adjust_and_verify,
    "stored_pl_totals": J.stored_pl_totals, "unusual_postings": J.unusual_postings,
    "late_posting_estimate": J.late_posting_estimate,
    "year_end_forecast": J.year_end_forecast, "planning_round": J.planning_round,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = JOBS[name](spark, root)
    actual = [tuple(r) for r in df.collect()]
    con = duckdb_views(root)
    expected = con.execute(ORACLES[name]).fetchall()
    assert_same_rows(actual, expected, label=f"{name}@{folder}")
