"""Hand-computed cases for allocation, blanks, time logic, signs, tolerances and labels."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import pct1, pp2, rel, sub
from ledgerspark.operators import analytics as A
from ledgerspark.operators import reports as R
from ledgerspark.operators.allocation import allocate
from ledgerspark.operators.ingest import annotate, clean_lines
from ledgerspark.operators.mart import dimensions, pl_cells, reference_check
from tests.ledger_rows import ledger, line


def cells_of(spark, lines, **kw):
    lg = ledger(spark, lines, **kw)
    dims = dimensions(lg)
    return lg, dims, pl_cells(lg, dims)


def test_allocation_splits_exactly_and_sends_unruled_lines_to_overhead(spark):
    lg = ledger(spark, [line("2022-01-31", "5000", "100.01"), line("2022-01-31", "6300", "50")])
    rows = allocate(lg.journal, lg.allocation_rules).select(
        "account_id", "product_id", "amount", "cost_type_id").collect()
    got = sorted((r.account_id, r.product_id, r.amount, r.cost_type_id) for r in rows)
    assert got == [
        ("5000", "PRD-100", D("50.005000"), "variabel"),
        ("5000", "PRD-200", D("30.003000"), "variabel"),
        ("5000", "PRD-300", D("20.002000"), "variabel"),
        ("6300", "PRD-900", D("50.000000"), "fix"),
    ]


def test_quarantine_reasons_follow_declared_order(spark):
    long_text = "x" * 201
    bad = line("2022-01-31", "4000", None, text=long_text)
    bad = bad[:2] + ("40000",) + bad[3:]
    lg = ledger(spark, [bad, line("2022-01-31", "4000", "1")])
    out = {r.status: r.reason for r in annotate(lg.journal).collect()}
    assert out == {"quarantined": "account_id:length,amount:null,posting_text:length",
                   "clean": None}


def test_budget_only_and_actual_only_cells(spark):
    lines = [line("2022-01-31", "4000", "100", "Plan"),
             line("2022-02-28", "4000", "100", "Ist")]
    _, _, cells = cells_of(spark, lines)
    v = {(r.month): r for r in A.plan_variance(cells).collect()}
    assert v[1].var is None and v[1].budget == D("100")
    assert v[2].var == D("100") and v[2].var_pct is None
    ytd = {r.month: r for r in A.plan_variance_ytd(cells, dimensions(ledger(spark, lines)))
           .where("year = 2022").collect()}
    assert ytd[1].var_ytd == D("-100")


def test_ytd_runs_on_the_calendar_with_missing_months(spark):
    lines = [line("2022-01-31", "4000", "10"), line("2022-03-31", "4000", "5")]
    lg, dims, cells = cells_of(spark, lines)
    rows = {r.month: r.rev_ytd for r in A.year_to_date(cells, dims).where("year = 2022")
            .collect()}
    assert (rows[1], rows[2], rows[3], rows[12]) == (D("10"), D("10"), D("15"), D("15"))


def test_leap_day_finds_its_prior_year_by_calendar_month(spark):
    lines = [line("2023-02-28", "4000", "80"), line("2024-02-29", "4000", "100")]
    lg, dims, cells = cells_of(spark, lines)
    r = [x for x in A.prior_year_comparison(cells, dims).collect()
         if (x.year, x.month) == (2024, 2)][0]
    assert r.rev_py == D("80") and r.rev_growth == pytest.approx(0.25)


def test_cost_growth_is_negative_when_costs_rise(spark):
    lines = [line("2022-05-31", "5000", "100"), line("2023-05-31", "5000", "110")]
    lg, dims, cells = cells_of(spark, lines)
    r = [x for x in A.prior_year_comparison(cells, dims).collect()
         if (x.year, x.month) == (2023, 5)][0]
    assert r.cogs_growth == pytest.approx(-0.10)


def test_overspending_shows_positive_in_natural_variance(spark):
    lines = [line("2022-05-31", "6300", "110", "Ist"), line("2022-05-31", "6300", "100", "Plan"),
             line("2022-05-31", "4000", "500", "Ist")]
    lg, dims, cells = cells_of(spark, lines)
    rows = {r.pl_line: r for r in A.natural_variance(cells, dims)
            .where("year = 2022 and month = 5").collect()}
    assert rows["OpEx"].var_nat == D("10")
    assert rows["Umsatz"].var_nat == D("500")


def test_variance_exactly_at_tolerance_is_not_an_outlier(spark):
    lines = [line("2022-01-31", "6300", "102.50", "Ist"),
             line("2022-01-31", "6300", "100.00", "Plan"),
             line("2022-01-31", "5000", "200", "Ist"), line("2022-01-31", "5000", "100", "Plan")]
    lg, dims, cells = cells_of(spark, lines)
    r = A.account_outliers(cells, dims).where("year = 2022 and month = 1").first()
    assert r.accounts_outside == 1 and r.accounts_total == 6


def test_tie_is_neutral_and_shows_down_arrow(spark):
    lines = [line("2022-01-31", "4000", "100", "Ist"), line("2022-01-31", "4000", "100", "Plan")]
    lg, dims, cells = cells_of(spark, lines)
    s = A.kpi_status(cells, dims).where("year = 2022 and month = 1").first()
    lab = A.kpi_labels(cells, dims).where("year = 2022 and month = 1").first()
    assert s.rev_status == "neutral"
    assert lab.rev_label == "▼ 0.0%"


def test_label_formats(spark):
    df = spark.createDataFrame([(0.0125, 0.01234), (None, None), (-0.2, 0.1)], "x double, d double")
    got = [(r[0], r[1]) for r in df.select(pct1("x"), pp2("d")).collect()]
    assert got == [("1.3%", "1.23 pp"), ("", ""), ("-20.0%", "10.00 pp")]


def test_blank_arithmetic(spark):
    df = spark.createDataFrame([(None, None), (D("5"), None), (D("5"), D("0")), (D("6"), D("-3"))],
                               "a decimal(10,2), b decimal(10,2)")
    got = [(r[0], r[1]) for r in df.select(sub("a", "b"), rel("a", "b")).collect()]
    assert got == [(None, None), (D("5"), None), (D("5"), None), (D("9"), 2.0)]


def test_product_filter_keeps_class_leverage_and_gives_full_share(spark):
    lines = [line("2022-01-31", "4000", "100"), line("2022-01-31", "4100", "300"),
             line("2022-01-31", "5000", "100")]
    lg, dims, cells = cells_of(spark, lines)
    shares = A.product_share(cells, ["PRD-100"]).collect()
    assert [(r.product_id, r.cm_share) for r in shares] == [("PRD-100", 1.0)]
    lev = {r.margin_class: r.leverage for r in A.margin_class_leverage(cells).collect()}
    assert lev["Volumen"] == pytest.approx((50 / 300) / (100 / 400))


def test_unknown_account_classified_as_other_cost_and_orphans_reported(spark):
    lines = [line("2022-01-31", "7000", "10"), line("2022-01-31", "6300", "5", cc="KST-999")]
    lg, dims, cells = cells_of(spark, lines)
    acc = {r.account_id: r for r in dims.account.collect()}
    assert (acc["7000"].account_category, acc["7000"].pl_line, acc["7000"].sign) == (
        "Sachkosten", "OpEx", -1)
    rc = reference_check(allocate(clean_lines(lg.journal), lg.allocation_rules), dims).collect()
    assert [(r.dimension, r.value, r.rows) for r in rc] == [("costcenter", "KST-999", 1)]
    assert cells.where("costcenter_id = 'KST-999'").count() == 0


def test_bridges_end_at_ebit(spark, data_dir):
    from ledgerspark.plans.context import pl_context
    c = pl_context(spark, f"{data_dir}/sf0.01")
    ebit = {r.year: r.e for r in c.cells.where("scenario_id = 'Ist'").groupBy("year")
            .agg(F.sum("signed_amount").alias("e")).collect()}
    last = {r.year: r.step_end for r in R.pl_bridge(c.cells).where("step = 'OpEx'").collect()}
    assert last == ebit
    vb = {r.year: r.step_end for r in R.variance_bridge(c.cells).where("step = 'OpEx'").collect()}
    assert vb == ebit


def test_year_grain_ytd_equals_year_and_mix_sums_to_one(spark, data_dir):
    from ledgerspark.plans.context import pl_context
    c = pl_context(spark, f"{data_dir}/sf0.01")
    for r in R.period_pl_summary(c.cells, c.dims, "year").collect():
        assert r.ebit_ytd == r.ebit
    for r in A.cost_mix(c.cells, c.dims).where("opex_ytd_abs > 0").collect():
        assert r.pers_mix_ytd + r.other_mix_ytd == pytest.approx(1.0)
    for r in A.contribution_margin(c.cells, c.dims).where("year = 2021 and cm_rate is not null") \
            .collect():
        assert r.cm_rate_var_py_pp == pytest.approx(r.cm_rate * 100)


def test_statement_subtotals_and_category_shares(spark, data_dir):
    from ledgerspark.plans.context import pl_context
    c = pl_context(spark, f"{data_dir}/sf0.01")
    st = R.pl_statement(c.cells, c.dims).where("year = 2022").collect()
    lines = {r.pl_line: r.actual for r in st if r.level == "line"}
    cats = {}
    for r in st:
        if r.level == "category":
            cats.setdefault(r.pl_line, D(0))
            cats[r.pl_line] += r.actual
    assert cats == lines
    shares = {}
    for r in st:
        if r.level == "account" and r.category_share is not None:
            shares.setdefault(r.account_category, 0.0)
            shares[r.account_category] += r.category_share
    for v in shares.values():
        assert v == pytest.approx(1.0, abs=0.2)


def test_results_do_not_change_under_repartition(spark, data_dir):
    from ledgerspark.plans.context import pl_context
    c = pl_context(spark, f"{data_dir}/sf0.01")
    a = sorted(tuple(r) for r in A.pl_cascade(c.cells).collect())
    cells2 = pl_cells(c.ledger, c.dims, c.clean.repartition(13))
    b = sorted(tuple(r) for r in A.pl_cascade(cells2).collect())
    assert a == b
