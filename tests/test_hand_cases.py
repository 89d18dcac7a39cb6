"""Reports on small made-up ledgers, with figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerspark.operators import analytics as A
from ledgerspark.operators import planning as P
from ledgerspark.operators.mart import dimensions, pl_cells
from ledgerspark.sources import schemas
from tests.ledger_rows import ledger, line


def test_yearly_growth_of_revenue(spark):
    lg = ledger(spark, [line("2021-03-10", "4000", 100), line("2022-03-10", "4000", 80), line("2022-05-10", "4100", 50),
                        line("2021-01-31", "4000", 200, scenario="Plan"), line("2022-01-31", "4000", 210, scenario="Plan")])
    dims = dimensions(lg)
    rows = {r.year: r for r in A.annual_revenue_growth(pl_cells(lg, dims), dims).collect()}
    assert sorted(rows) == [2021, 2022, 2023, 2024]
    year = rows[2022]
    assert (year.rev_fy, year.rev_yoy, year.rev_bud_yoy, year.rev_yoy_gap) == (130, 30, 10, 20)
    assert (year.rev_yoy_pct, year.rev_bud_yoy_pct, year.rev_yoy_gap_pct) == (pytest.approx(0.3), pytest.approx(0.05), pytest.approx(2))
    assert rows[2021].rev_yoy is None and rows[2024].rev_fy is None


def test_spread_of_product_margins(spark):
    # PRD-100 earns 100 - 20, PRD-200 earns 50 - 12, PRD-300 has costs but no revenue; rent is overhead.
    lg = ledger(spark, [line("2022-03-10", "4000", 100), line("2022-03-10", "4100", 50), line("2022-03-11", "5000", 40), line("2022-03-12", "6300", 500)])
    row = A.margin_spread(pl_cells(lg)).first()
    assert (row.cm_rate_max, row.cm_rate_min) == (pytest.approx(0.8), pytest.approx(0.76))
    assert row.cm_spread_pp == pytest.approx(4) and row.portfolio_rate == pytest.approx(110 / 150)


def test_scenario_from_month_and_account_factors(spark):
    lines = ledger(spark, [line("2022-01-31", "4000", 100, scenario="Plan"), line("2022-01-31", "6300", 10, scenario="Plan"), line("2022-01-31", "4000", 7)]).journal
    factors = spark.createDataFrame([("Forecast", 2022, 1, None, D("1.1")), ("Forecast", 2022, 1, "4000", D("0.5"))], schemas.SCENARIO_FACTORS)
    rows = P.derive_scenario(lines, factors, "Forecast").collect()
    assert sorted((r.scenario_id, r.account_id, r.amount) for r in rows) == [("Forecast", "4000", D("55.00")), ("Forecast", "6300", D("11.00"))]
