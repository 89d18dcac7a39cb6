"""Slices, captions, repair and reconciliation on small made-up ledgers, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerspark.operators import repair as R
from ledgerspark.operators import slices as S
from ledgerspark.operators.mart import dimensions, pl_cells
from ledgerspark.sources.schemas import JOURNAL, JOURNAL_COLUMNS
from tests.ledger_rows import ledger, line


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_ratios_of_a_product_come_from_its_own_sums(spark):
    led = ledger(spark, [
        line("2024-11-10", "4000", 100), line("2025-01-10", "4000", 80),
        line("2025-02-10", "4000", 120), line("2025-02-11", "5000", 100),
        line("2025-02-12", "6000", 30), line("2024-02-12", "4000", 160)])
    dims = dimensions(led, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    got = rows_by(S.kpi_by_slice(pl_cells(led, dims), dims), "dimension", "value", "year", "month")
    # Half of the material goes to PRD-100: revenue 200, gross profit 150.
    valve = got["product_id", "PRD-100", 2025, 2]
    assert (valve["rev_ytd"], valve["gross_ytd"], valve["opex_ytd"]) == (200, 150, None)
    assert valve["gross_margin_ytd"] == pytest.approx(0.75)
    assert valve["rev_growth_ytd"] == pytest.approx(0.25)
    assert got["product_id", "PRD-100", 2024, 2]["rev_growth_ytd"] is None
    sales = got["area", "Vertrieb", 2025, 12]
    assert (sales["rev_ytd"], sales["ebit_margin_ytd"]) == (200, 1)
    for dimension in S.SLICES:
        assert sum(r["ebit_ytd"] or 0 for k, r in got.items() if k[0] == dimension and k[2:] == (2025, 2)) == 70


def test_captions_of_two_years(spark):
    led = ledger(spark, [
        line("2021-03-01", "4000", 1_000_000), line("2021-03-01", "4000", 1_000_000, "Plan"),
        line("2022-03-01", "4000", 1_200_000), line("2022-03-01", "4000", 1_100_000, "Plan"),
        line("2022-03-01", "4100", 300_000), line("2022-03-02", "5000", 600_000),
        line("2022-03-02", "6000", 50), line("2022-03-02", "6300", 50), line("2022-03-02", "6300", 40, "Plan")])
    dims = dimensions(led)
    got = {k: r["text"] for k, r in rows_by(S.page_captions(pl_cells(led, dims), dims), "year", "caption", "margin_class").items()}
    assert len(got) == 2 * (9 + 3 * 3)
    # Revenue grew by 50 %, planned were 10 %.
    assert got[2022, "rev_yoy_label", None] == "▲ 40.00 pp"
    assert got[2022, "rev_yoy_status", None] == "favourable"
    assert got[2021, "rev_yoy_label", None] == "▼ "
    assert got[2022, "area_months_label", None] == "1 von 1"
    assert got[2022, "area_months_base", None] == "2 Bereiche × 1 Monate"
    # Contribution: PRD-100 900,000 of 1,200,000; PRD-200 120,000 of 300,000; PRD-300 -120,000 without revenue.
    assert got[2022, "range_label", None] == "Max: 75.0% · Min: 40.0%"
    assert got[2022, "spread_label", None] == "35.0 pp"
    assert got[2022, "portfolio_label", None] == "Portfolio-Marge · 60.0%"
    assert got[2022, "leverage_label", "Volumen"] == "1.3×"
    assert got[2022, "share_label", "Volumen"] == "100.0% DB bei 80.0% Umsatz"
    assert got[2022, "class_cm_label", "Standard"] == "0.12 Mio. € DB"
    assert got[2021, "class_cm_label", "Standard"] == " Mio. € DB"


def test_repair_aligns_ids_and_keeps_each_line_once(spark):
    good = line("2021-01-10", "4000", 5)
    # Deliberately misspelt ids: case, a no-break space, an unknown one, a null and a scenario.
    odd = [good[:3] + (cc,) + good[4:] for cc in ("kst-200", " KST-200 ", "KST 200", None)]
    odd.append(good[:7] + ("IST\t",) + good[8:])
    led = ledger(spark, [good, good, *odd])
    repaired = R.repaired_journal(led.journal, led.accounts, led.cost_centers)
    got = {(r["costcenter_id"], r["scenario_id"]): r["copies"] for r in repaired.collect()}
    assert got == {("KST-200", "Ist"): 5, ("KST 200", "Ist"): 1, (None, "Ist"): 1}
    again = R.repaired_journal(repaired.select(JOURNAL_COLUMNS), led.accounts, led.cost_centers)
    assert {tuple(r)[:-1] for r in again.collect()} == {tuple(r)[:-1] for r in repaired.collect()}


def test_an_id_that_could_mean_two_stays(spark):
    # Made-up master data in which two cost centres differ by case alone.
    centers = [("kst-1", "a", "a", None), ("KST-1", "b", "b", None)]
    led = ledger(spark, [line("2021-01-10", "4000", 5, cc=c) for c in ("Kst-1", "kst-1")], cost_centers=centers)
    got = R.repaired_journal(led.journal, led.accounts, led.cost_centers).collect()
    assert {r["costcenter_id"] for r in got} == {"Kst-1", "kst-1"}


def test_every_amount_is_accounted_for(spark):
    rules = [("4000", "PRD-100", D("0.5000")), ("4000", "PRD-X", D("0.4000"))]
    led = ledger(spark, [
        line("2021-01-10", "4000", 100), line("2021-01-10", "6000", 7), line("2021-01-10", "6000", 3, cc="KST-?"),
        line("2021-01-10", "6000", None), line("2021-01-10", "6000", 9, text=None), line("2021-01-10", "6000", 1, "ist")], rules=rules)
    dims = dimensions(led)
    got = rows_by(R.load_reconciliation(R.reconciliation_cells(led.journal, dims), led.allocation_rules, dims), "scenario_id", "fiscal_year")
    assert tuple(got["Ist", 2021])[2:] == (5, 119, 2, 9, -10, 2, 43, 2, 57)
    assert tuple(got["ist", 2021])[2:] == (1, 1, 0, 0, 0, 1, 1, 0, 0)
    empty = spark.createDataFrame([], JOURNAL)
    assert R.load_reconciliation(R.reconciliation_cells(empty, dims), led.allocation_rules, dims).collect() == []
