"""Loads, refreshes and checks on small made-up ledgers, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import analytics as A
from ledgerspark.operators import planning as P
from ledgerspark.operators import quality as Q
from ledgerspark.operators.ingest import quarantined_lines
from ledgerspark.operators.mart import dimensions, pl_cells
from ledgerspark.operators.reports import variance_bridge
from ledgerspark.plans import ledger_jobs as J
from ledgerspark.plans import load as L
from ledgerspark.plans.mart_reports import area_lines
from ledgerspark.sources import schemas
from ledgerspark.sources.tables import SchemaMismatch
from ledgerspark.streaming.journal_stream import read_quarantine
from tests.ledger_rows import ACCOUNTS, ledger, line

UTC = dt.timezone.utc
LATER = dt.datetime(2022, 3, 1, 2, 0)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="ledger-test-")


def test_a_delivered_file_without_a_column_is_an_error(spark):
    root = fresh()
    journal = ledger(spark, [line("2021-01-10", "4000", 100)]).journal
    journal.write.parquet(f"{root}/journal.parquet")
    journal.drop("posting_text").write.mode("append").parquet(f"{root}/journal.parquet")
    with pytest.raises(SchemaMismatch, match="posting_text: missing"):
        L.ingest(spark, spark.read.schema(schemas.JOURNAL).parquet(f"{root}/journal.parquet"), f"{root}/out")


def test_stream_reads_one_file_and_a_folder_of_files_alike(spark, data_dir):
    folder = fresh()
    for name in ("accounts", "cost_centers", "products", "allocation_rules"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/journal.parquet").repartition(5).write.parquet(f"{folder}/journal.parquet")
    one, many = (sorted(map(tuple, J.journal_stream_ledger(spark, r).collect())) for r in (f"{data_dir}/sf0.001", folder))
    assert one == many and one


def test_lines_of_a_replayed_batch_are_quarantined_once(spark):
    bad = quarantined_lines(ledger(spark, [line("2021-01-10", "4000", None), line("2021-01-10", "5000", None)]).journal)
    out = fresh()
    for batch, attempt, lines in ((0, "b", bad), (0, "a", bad), (1, "c", bad.where("account_id = '4000'"))):
        lines.write.parquet(f"{out}/quarantine/batch_id={batch}/attempt={attempt}")
    found = read_quarantine(spark, out)
    assert found.columns == bad.columns
    assert sorted((r.account_id, r.reason) for r in found.collect()) == [("4000", "amount:null")] * 2 + [("5000", "amount:null")]


def test_report_from_the_mart(spark):
    lg = ledger(spark, [
        line("2021-01-10", "4000", 80), line("2021-02-10", "4000", 90),
        line("2022-01-10", "4000", 100), line("2022-01-31", "4000", 120, scenario="Plan"),
        line("2022-02-10", "4000", 50), line("2022-02-11", "6300", 30),
    ])
    mart = fresh()
    L.full_load(spark, lg, mart)
    rows = {(r.year, r.month, r.area): tuple(r)[4:] for r in area_lines(spark, mart, [2022]).collect()}
    assert rows == {
        (2022, 1, "Vertrieb"): (D(100), D(120), D(100), D(120), D(-20), pytest.approx(-1 / 6), D(80)),
        (2022, 2, "Vertrieb"): (D(50), None, D(150), D(120), D(30), pytest.approx(0.25), D(90)),
        (2022, 2, "Einkauf"): (D(-30), None, D(-30), None, D(-30), None, None),
    }


def test_report_from_the_mart_adds_up_to_the_cascade(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    by_line = J.mart_pl_from_published_fact(spark, root).groupBy("year", "month").agg(F.sum("actual").alias("ebit"))
    cascade = A.pl_cascade(pl_cells(J.read_ledger(spark, root))).select("year", "month", "ebit")
    assert sorted(map(tuple, by_line.collect())) == sorted(map(tuple, cascade.collect()))


def test_bridge_of_a_year_without_budget_starts_from_zero(spark):
    lg = ledger(spark, [line("2022-01-10", "4000", 100), line("2022-01-11", "6300", 30)])
    rows = {r.step: (r.value, r.step_start, r.step_end) for r in variance_bridge(pl_cells(lg)).collect()}
    assert rows == {"Budget EBIT": (None, 0, None), "Umsatz": (100, 0, 100), "OpEx": (-30, 100, 70), "Ist EBIT": (70, 0, 70)}


def test_a_target_month_without_costs_keeps_its_amounts(spark):
    lines = ledger(spark, [line("2022-01-10", "4000", 100)]).journal
    targets = spark.createDataFrame([(2022, 1, D("0.1000"))], schemas.MARGIN_TARGETS)
    assert [r.amount for r in P.apply_target_margins(lines, targets).collect()] == [D(100)]
    assert [r.amount for r in P.adjust_revenue(lines, targets).collect()] == [D(100)]


@pytest.mark.parametrize("actual, budget, account, area", [
    ("2.87", "2.80", 0, 0), ("2.88", "2.80", 1, 0), ("1.47", "1.40", 1, 0), ("1.48", "1.40", 1, 1),
])
def test_a_variance_of_exactly_the_tolerance_is_no_outlier(spark, actual, budget, account, area):
    lg = ledger(spark, [line("2021-12-10", "6300", actual), line("2021-12-31", "6300", budget, scenario="Plan")])
    dims = dimensions(lg)
    cells = pl_cells(lg, dims)
    december = A.account_outliers(cells, dims).where("year = 2021 AND month = 12").first()
    assert december.accounts_outside == account
    assert A.area_month_outliers(cells).first().area_months_outside == area


def test_single_checks_read_each_line_once(spark):
    lines = ledger(spark, [line("2021-01-10", "4000", 0), line("2021-01-10", "4000", 5)]).journal
    control = spark.createDataFrame([("Ist", 2021, "revenue", D(5))], schemas.CONTROL_TOTALS)
    for report in (Q.positive_amount_check(lines), Q.control_total_reconciliation(lines, control)):
        assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert Q.positive_amount_check(lines).first().actual == 1


def test_checks_fail_once_with_all_names(spark, data_dir):
    with pytest.raises(Q.ChecksFailed) as error:
        J.run_checks(spark, f"{data_dir}/sf0.001")
    assert {"rows", "accounts"} <= set(error.value.failed)
