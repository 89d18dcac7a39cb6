"""Planning arithmetic, checks, keys, publishing, refresh, stream restarts and extracts."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import planning as P
from ledgerspark.operators import quality as Q
from ledgerspark.operators.mart import assign_sequence, dimensions
from ledgerspark.plans import ledger_jobs as J
from ledgerspark.plans import load as L
from ledgerspark.sources import schemas
from ledgerspark.sources.tables import read_csv, read_ledger, read_table, write_csv
from ledgerspark.streaming.journal_stream import (read_journal_stream, read_totals,
                                                  run_ledger_stream)
from tests.ledger_rows import ACCOUNTS, ledger, line


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"ledger-{prefix}-")


def test_margin_floor_raises_revenue_to_the_floor(spark):
    lines = [line("2022-01-31", "4000", "100"), line("2022-01-31", "5000", "99"),
             line("2022-01-31", "4000", "100", "Plan")]
    lg = ledger(spark, lines)
    out = P.apply_margin_floor(lg.journal, "0.02").collect()
    got = sorted((r.scenario_id, r.debit_credit, r.amount) for r in out)
    assert got == [("Ist", "H", D("101.02")), ("Ist", "S", D("99.00")), ("Plan", "H", D("100.00"))]


def test_target_margins_match_exact_half_even_rounding(spark):
    lines = [line("2024-01-31", "4000", "333.33"), line("2024-01-31", "4000", "0.05"),
             line("2024-01-31", "5000", "301.17"), line("2024-02-29", "4000", "10"),
             line("2024-02-29", "5000", "9")]
    lg = ledger(spark, lines)
    targets = spark.createDataFrame([(2024, 1, D("0.0410")), (2024, 1, D("0.0410"))],
                                    schemas.MARGIN_TARGETS)
    out = P.apply_target_margins(lg.journal, targets).collect()
    rev, cost = D("333.38"), D("301.17")
    expect = {D(a): (D(a) * cost / ((1 - D("0.0410")) * rev)).quantize(D("0.01"), ROUND_HALF_EVEN)
              for a in ("333.33", "0.05")}
    for r in out:
        if r.period == 1 and r.debit_credit == "H":
            assert r.amount in expect.values()
        if r.period == 2:
            assert r.amount in (D("10.00"), D("9.00"))
    margins = {r.period: r.margin for r in P.monthly_margins(
        spark.createDataFrame(out, schemas.JOURNAL)).collect()}
    assert margins[1] == pytest.approx(0.041, abs=1e-4)


def test_budget_phasing_and_split_round_half_even(spark):
    drivers = spark.createDataFrame([("4000", "Vertrieb", D("960.00"), "revenue")],
                                    schemas.PLAN_DRIVERS)
    growth = spark.createDataFrame([(2022, D("1.0000")), (2023, D("1.0700"))], schemas.PLAN_GROWTH)
    curves = spark.createDataFrame([("revenue", m, D("0.8800") if m == 1 else D("1.0000"))
                                    for m in range(1, 13)], schemas.SEASON_CURVES)
    weights = spark.createDataFrame([("Vertrieb", "KST-200", D("0.5000")),
                                     ("Vertrieb", "KST-210", D("0.3333"))], schemas.AREA_WEIGHTS)
    phased = {(r.fiscal_year, r.period): r.amount
              for r in P.phase_budget(drivers, growth, curves).collect()}
    assert phased[(2022, 1)] == D("844800.00") and len(phased) == 24
    assert phased[(2023, 1)] == D("903936.00")
    lines = P.budget_lines(drivers, growth, curves, weights,
                           spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS), (2022, 2022)).collect()
    first = sorted(lines, key=lambda r: r.document_no)[0]
    assert (first.document_no, first.posting_date, first.amount, first.posting_text) == (
        "BLG-2022-00001", dt.date(2022, 1, 31), D("422400.00"), "Erlöse Sensorik Januar 2022")
    assert len(lines) == 24


def test_checks_report_every_failure_at_once(spark):
    lines = [line("2022-01-31", "4000", "100"), line("2022-01-31", "5000", "-1")]
    lg = ledger(spark, lines)
    targets = spark.createDataFrame([(2022, 1, D("0.5"))], schemas.MARGIN_TARGETS)
    control = spark.createDataFrame([("Ist", 2022, "revenue", D("100.004")),
                                     ("Ist", 2022, "ebit", D("5"))], schemas.CONTROL_TOTALS)
    report = Q.run_checks(lg.journal, targets, control,
                          structure={"rows": 2, "accounts": 2, "cost_centers": 2, "dates": 1})
    with pytest.raises(Q.ChecksFailed) as err:
        Q.verify(report)
    assert err.value.failed == ["Ist-ebit-2022", "margin_2022-01", "positive_amounts"]


def test_sequence_key_is_gap_free_ordered_and_survives_repartition(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 7).alias("b"))
    keyed = assign_sequence(df.repartition(11), ["a", "b"], "k", offset=10).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(11, 5011))
    ordered = [(r.a, r.b) for r in sorted(keyed, key=lambda r: r.k)]
    assert ordered == sorted(ordered)


def test_stream_totals_equal_batch_and_survive_a_restart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lg = read_ledger(spark, root)
    dims = dimensions(lg)
    landing, out, ckpt = fresh("landing"), fresh("out"), fresh("ckpt")
    journal = read_table(spark, root, "journal")
    cut = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    journal.where(F.col("loaded_at") <= F.lit(cut)).write.parquet(f"{landing}/part1")
    q1, q2 = run_ledger_stream(spark, read_journal_stream(spark, f"{landing}/*"), lg, dims,
                               out, ckpt)
    q1.awaitTermination()
    q2.awaitTermination()
    journal.where(F.col("loaded_at") > F.lit(cut)).write.parquet(f"{landing}/part2")
    q1, q2 = run_ledger_stream(spark, read_journal_stream(spark, f"{landing}/*"), lg, dims,
                               out, ckpt)
    q1.awaitTermination()
    q2.awaitTermination()
    streamed = sorted(tuple(r) for r in read_totals(spark, out).collect())
    batch = sorted(tuple(r) for r in J.journal_stream_ledger(spark, root).collect())
    assert streamed == batch and len(batch) > 0


def test_extracts_round_trip_through_csv(spark):
    # Made-up master rows with quotes, commas, umlauts and blanks.
    rows = [("6960", 'Beratung "extern", Honorare', "Aufwand"), ("6950 ", "  Gebühren ", "aufwand"),
            ("7000", "", "Aufwand")]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS)
    path = os.path.join(fresh("csv"), "accounts")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.ACCOUNTS).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_documents_are_counted_exactly(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    est = J.document_volume_approx(spark, root)
    exact = (J._clean(spark, root).groupBy("fiscal_year", "period", "scenario_id")
             .agg(F.countDistinct("document_no").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in est.join(exact, ["fiscal_year", "period", "scenario_id"]).collect():
        assert r.lines == r.n
        assert r.documents == r.exact


def test_analytics_plans_stay_in_the_jvm_and_broadcast_dimensions(spark, data_dir):
    from ledgerspark.plans import analytics_jobs as A
    df = A.overview_report(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "SortMergeJoin" not in plan


def test_margin_adjustment_matches_exact_decimal_arithmetic_on_a_whole_journal(spark, data_dir):
    from collections import defaultdict
    root = f"{data_dir}/sf0.01"
    clean = J._clean(spark, root)
    rows = clean.where("scenario_id = 'Ist'").select(
        "fiscal_year", "period", "debit_credit", "amount").collect()
    rev, cost = defaultdict(D), defaultdict(D)
    for r in rows:
        if r.debit_credit == "H":
            rev[(r.fiscal_year, r.period)] += r.amount
        elif r.debit_credit == "S":
            cost[(r.fiscal_year, r.period)] += r.amount
    floor = D("0.072")
    low = {k for k in rev if rev[k] != 0 and rev[k] - cost[k] < rev[k] * floor}
    assert low
    out = P.apply_margin_floor(clean, str(floor)).where(
        "scenario_id = 'Ist' and debit_credit = 'H'").select(
        "fiscal_year", "period", "document_no", "amount").collect()
    before = {(r.fiscal_year, r.period, r.document_no, r.amount)
              for r in clean.where("scenario_id = 'Ist' and debit_credit = 'H'").collect()}
    changed = 0
    expected = set()
    for (y, m, doc, a) in before:
        if (y, m) in low:
            a = (a * cost[(y, m)] / ((1 - floor) * rev[(y, m)])).quantize(D("0.01"), ROUND_HALF_EVEN)
            changed += 1
        expected.add((y, m, doc, a))
    assert changed > 0
    assert {(r.fiscal_year, r.period, r.document_no, r.amount) for r in out} == expected


def test_duplicate_deliveries_law(spark, data_dir):
    journal = read_table(spark, f"{data_dir}/sf0.01", "journal")
    dups = J.duplicate_deliveries_job(spark, f"{data_dir}/sf0.01")
    extra = dups.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert extra == journal.count() - journal.distinct().count()


def test_sql_over_the_published_mart_matches_the_p_and_l_view(spark, data_dir):
    from ledgerspark.plans.sql_access import register_mart_views
    root = f"{data_dir}/sf0.001"
    mart = fresh("sql-mart")
    lg = read_ledger(spark, root)
    L.full_load(spark, lg, mart)
    register_mart_views(spark, mart, prefix="t_")
    via_sql = spark.sql("SELECT * FROM t_pl")
    direct = J.pl_view_job(spark, root)
    cols = [c for c in direct.columns if c != "journal_key"]
    assert via_sql.select(cols).exceptAll(direct.select(cols)).count() == 0
    assert direct.select(cols).exceptAll(via_sql.select(cols)).count() == 0
    pruned = spark.sql("SELECT count(*) FROM t_pl WHERE year = 2023")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2023", plan)
    assert pruned.first()[0] == direct.where("year = 2023").count()


def test_ingest_rejects_a_schema_mismatch_and_writes_both_tables(spark, data_dir):
    from ledgerspark.sources.tables import SchemaMismatch
    bad_root = fresh("bad-schema")
    journal = read_table(spark, f"{data_dir}/sf0.001", "journal")
    journal.withColumn("amount", F.col("amount").cast("string")).write.parquet(
        f"{bad_root}/journal.parquet")
    with pytest.raises(SchemaMismatch, match="amount"):
        J.journal_ingest_quarantine(spark, bad_root)
    out = J.journal_ingest_quarantine(spark, f"{data_dir}/odd")
    counts = {r.status: r["count"] for r in out.groupBy("status").count().collect()}
    assert counts["clean"] > 0 and counts["quarantined"] > 0
    assert counts["clean"] + counts["quarantined"] == read_table(
        spark, f"{data_dir}/odd", "journal").count()


def test_combined_adjustment_equals_floor_then_targets(spark, data_dir):
    clean = J._clean(spark, f"{data_dir}/sf0.01")
    targets = read_table(spark, f"{data_dir}/sf0.01", "margin_targets")
    for floor in ("0.02", "0.072"):
        chained = P.apply_target_margins(P.apply_margin_floor(clean, floor), targets)
        combined = P.adjust_revenue(clean, targets, floor)
        assert combined.exceptAll(chained).count() == 0
        assert chained.exceptAll(combined).count() == 0


@pytest.mark.parametrize("job", ["kpi_labels", "pl_statement", "variance_bridge",
                                 "product_margin_report", "contribution_margin", "cost_mix"])
def test_reports_plan_reads_no_journal_beyond_the_staged_cells(spark, data_dir, job):
    from ledgerspark.plans import analytics_jobs as A
    df = getattr(A, job)(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("journal.parquet") == 0
    assert "SortMergeJoin" not in plan


def test_all_checks_scan_the_journal_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = J._clean(spark, root)
    cube = Q.check_cube(lines)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.count("journal.parquet") == 1
    report = J.check_report(spark, root)
    assert report.count() == 4 + 1 + 1 + 4 + 16
