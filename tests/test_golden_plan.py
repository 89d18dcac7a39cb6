"""The published sample plan, rebuilt from its planning inputs and run through the P&L.

The planning inputs below are the sample company's: monthly base per account
and area in thousands of EUR, cost-centre weights, yearly growth on the fixed
base, and seasonal curves.  Its published plan totals are the targets.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import analytics as A
from ledgerspark.operators import planning as P
from ledgerspark.operators.mart import dimensions, pl_cells
from ledgerspark.sources import schemas
from ledgerspark.sources.tables import Ledger

# Monthly base in thousands of EUR per (area, account), and area weights.
BASES = {
    "Einkauf": {"5000": "1820", "6000": "40"},
    "Marketing": {"4000": "960", "4100": "660", "4200": "500", "4300": "210", "4400": "170",
                  "6010": "46", "6300": "48"},
    "Service": {"5300": "57", "6020": "34"},
    "Logistik": {"5100": "90", "6500": "20"},
    "Verwaltung": {"5200": "55", "6030": "36", "6100": "40", "6200": "8", "6400": "12",
                   "6600": "8", "6700": "6", "6800": "5"},
}
WEIGHTS = {
    "Einkauf": {"KST-100": "0.75", "KST-110": "0.25"},
    "Marketing": {"KST-200": "0.50", "KST-210": "0.30", "KST-220": "0.20"},
    "Service": {"KST-300": "0.65", "KST-310": "0.35"},
    "Logistik": {"KST-400": "0.45", "KST-410": "0.35", "KST-420": "0.20"},
    "Verwaltung": {"KST-500": "0.30", "KST-600": "0.25", "KST-700": "0.20", "KST-900": "0.25"},
}
# Growth on the fixed base (not compounded).
GROWTH = {2022: "1.00", 2023: "1.07", 2024: "1.15"}
# Seasonal curves, January to December; each sums to 12.
CURVES = {
    "revenue": [0.88, 0.82, 0.90, 0.90, 0.95, 0.92, 0.88, 0.92, 1.00, 1.08, 1.48, 1.27],
    "cost": [0.95, 0.93, 0.95, 0.96, 0.98, 0.97, 0.95, 0.98, 1.02, 1.08, 1.20, 1.03],
    "flat": [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1],
}
FLAT_ACCOUNTS = {"6200", "6700"}
# Products with margin class and their revenue account; COGS weights per account.
PRODUCTS = [("PRD-100", "Volumen", "4000"), ("PRD-200", "Volumen", "4100"),
            ("PRD-300", "Standard", "4200"), ("PRD-400", "Hochmarge", "4300"),
            ("PRD-500", "Standard", "4400")]
COGS_WEIGHTS = {
    "5000": ["0.44", "0.29", "0.17", "0.04", "0.06"],
    "5100": ["0.20", "0.25", "0.20", "0.15", "0.20"],
    "5200": ["0.38", "0.26", "0.20", "0.08", "0.08"],
    "5300": ["0.40", "0.30", "0.15", "0.05", "0.10"],
}


def _curve(account: str) -> str:
    if account in FLAT_ACCOUNTS:
        return "flat"
    return "revenue" if account[0] in "45" else "cost"


@pytest.fixture(scope="module")
def plan_lines(spark):
    drivers = spark.createDataFrame(
        [(acc, area, D(base), _curve(acc)) for area, accs in BASES.items()
         for acc, base in accs.items()], schemas.PLAN_DRIVERS)
    growth = spark.createDataFrame([(y, D(g)) for y, g in GROWTH.items()], schemas.PLAN_GROWTH)
    curves = spark.createDataFrame(
        [(c, m + 1, D(str(f))) for c, fs in CURVES.items() for m, f in enumerate(fs)],
        schemas.SEASON_CURVES)
    weights = spark.createDataFrame(
        [(area, cc, D(w)) for area, ccs in WEIGHTS.items() for cc, w in ccs.items()],
        schemas.AREA_WEIGHTS)
    accounts = spark.createDataFrame(
        [(acc, f"Konto {acc}", "Ertrag" if acc[0] == "4" else "Aufwand")
         for accs in BASES.values() for acc in accs], schemas.ACCOUNTS)
    return P.budget_lines(drivers, growth, curves, weights, accounts, (2022, 2024)), accounts


def test_plan_totals_match_the_published_figures(plan_lines):
    lines, _ = plan_lines
    assert lines.where("fiscal_year = 2022").count() == 804
    tot = {r.fiscal_year: (r.rev, r.ebit) for r in lines.groupBy("fiscal_year").agg(
        F.sum(F.when(F.col("debit_credit") == "H", F.col("amount"))).alias("rev"),
        F.sum(F.when(F.col("debit_credit") == "H", F.col("amount"))
              .otherwise(-F.col("amount"))).alias("ebit")).collect()}
    assert tot[2022] == (D("30000000.00"), D("2100000.00"))
    assert tot[2023] == (D("32100000.00"), D("2247000.00"))
    assert tot[2024] == (D("34500000.00"), D("2415000.00"))


def test_plan_runs_through_allocation_and_the_p_and_l(spark, plan_lines):
    lines, accounts = plan_lines
    loaded = dt.datetime(2021, 12, 1)
    journal = lines.where("fiscal_year = 2022").select(
        *[c for c in lines.columns], F.lit(loaded).alias("loaded_at"),
        F.lit("journal_20211201.csv").alias("source_file"))
    both = journal.unionByName(journal.withColumn("scenario_id", F.lit("Ist")))
    centres = [(cc, cc, area, "CO-1") for area, ccs in WEIGHTS.items() for cc in ccs]
    products = [(p, p, "Hardware", cls) for p, cls, _ in PRODUCTS] + [
        ("PRD-900", "Gemeinkosten", "Overhead", "n/a")]
    rules = [(acc, p, D("1.0000")) for p, _, acc in PRODUCTS] + [
        (acc, PRODUCTS[i][0], D(w)) for acc, ws in COGS_WEIGHTS.items() for i, w in enumerate(ws)]
    lg = Ledger(journal=both, accounts=accounts,
                cost_centers=spark.createDataFrame(centres, schemas.COST_CENTERS),
                products=spark.createDataFrame(products, schemas.PRODUCTS),
                allocation_rules=spark.createDataFrame(rules, schemas.ALLOCATION_RULES))
    dims = dimensions(lg)
    cells = pl_cells(lg, dims)
    cascade = A.pl_cascade(cells).where("year = 2022").agg(
        F.sum("cogs"), F.sum("gross"), F.sum("opex"), F.sum("ebit")).first()
    assert tuple(cascade) == (D("-24264000"), D("5736000"), D("-3636000"), D("2100000"))
    cm = {r.product_id: r.cm for r in A.product_share(cells).where("year = 2022").collect()}
    assert [cm[p] for p, _, _ in PRODUCTS] == [D("1170000"), D("939600"), D("1836600"),
                                               D("1397400"), D("392400")]
    lev = {r.margin_class: r.leverage for r in A.margin_class_leverage(cells)
           .where("year = 2022").collect()}
    assert lev["Volumen"] == pytest.approx(0.567565, abs=1e-6)
    assert lev["Standard"] == pytest.approx(1.449994, abs=1e-6)
    assert lev["Hochmarge"] == pytest.approx(2.900229, abs=1e-6)
    be = A.break_even(cells, dims).where("year = 2022 and month = 12").first()
    assert be.break_even_ytd == pytest.approx(19016736.40, abs=0.01)
    assert be.safety_ytd == pytest.approx(0.366109, abs=1e-6)
    m = A.margins(cells, dims).where("year = 2022 and month = 12").first()
    assert m.gross_margin_ytd == pytest.approx(0.1912)
