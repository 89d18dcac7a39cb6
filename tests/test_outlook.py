"""Projections and plan comparison on a small made-up ledger, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerspark.operators import outlook as O
from ledgerspark.operators.mart import dimensions, pl_cells
from ledgerspark.sources.schemas import JOURNAL, SCENARIO_FACTORS
from tests.ledger_rows import ledger, line

YEAR = dt.date(2022, 1, 1), dt.date(2022, 12, 31)


def projections(spark, led, factors):
    dims = dimensions(led, *YEAR)
    cells = O.forecast_cells(led, dims, spark.createDataFrame(factors, SCENARIO_FACTORS))
    return {(r["line"], r["closed_month"]): r for r in O.year_end_forecast(cells, dims).collect()}


def test_a_projection_adds_the_forecast_of_open_months(spark):
    led = ledger(spark, [
        line("2022-01-31", "4000", 100), line("2022-12-30", "4000", 50), line("2022-12-30", "6000", 30),
        line("2022-01-31", "4000", 90, "Plan"), line("2022-12-31", "4000", 80, "Plan"),
        line("2022-12-31", "6000", 20, "Plan"), line("2022-12-31", "4000", 999, "Forecast")])
    # December: half of everything, and another half of revenue.
    got = projections(spark, led, [("Forecast", 2022, 12, None, D("0.5")), ("Forecast", 2022, 12, "4000", D("0.5"))])
    assert len(got) == 48
    assert tuple(got["EBIT", 1])[3:10] == (100, 10, 110, 150, -40, 120, -10)
    assert got["EBIT", 1]["error_pct"] == pytest.approx(-10 / 120)
    assert tuple(got["OpEx", 11])[3:10] == (None, -10, -10, -20, 10, -30, 20)
    assert tuple(got["Umsatz", 12])[3:10] == (150, None, 150, 170, -20, 150, 0)
    assert tuple(got["COGS", 5])[3:] == (None,) * 8


def test_an_empty_journal_has_a_projection_of_nulls(spark):
    led = ledger(spark, [line("2022-01-31", "4000", 1)])
    led = type(led)(**{**vars(led), "journal": spark.createDataFrame([], JOURNAL)})
    got = projections(spark, led, [])
    assert len(got) == 48 and all(tuple(r)[3:] == (None,) * 8 for r in got.values())


def test_the_plan_is_held_against_the_year_before(spark):
    led = ledger(spark, [
        line("2021-05-01", "4000", 100), line("2021-05-01", "4000", 80, "Plan"), line("2022-05-01", "4000", 120, "Plan"),
        line("2021-05-01", "6000", 40), line("2022-05-01", "6000", 50, "Plan"), line("2022-05-01", "6300", 7)])
    dims = dimensions(led)
    got = {r["account_id"]: tuple(r)[2:] for r in O.plan_against_year_before(pl_cells(led, dims), 2022).collect()}
    # Actuals of the planned year don't count; higher costs are negative growth.
    assert got == {"4000": ("Umsatz", 120, 80, 100, 0.5, 0.2), "6000": ("OpEx", -50, None, -40, None, -0.25)}
