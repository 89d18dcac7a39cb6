"""Ingest, mart, planning, check and stream jobs over the ledger under ``root``.

Each function takes a Spark session and the folder holding the ledger tables
and returns one DataFrame.  Jobs that write tables put them under a fresh
folder below the session's checkpoint root (``spark.checkpoint.dir``), which
on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.expressions import MONEY, sub
from ledgerspark.operators import dimensions as D
from ledgerspark.operators import outlook as O
from ledgerspark.operators import planning as P
from ledgerspark.operators import quality as Q
from ledgerspark.operators import repair as R
from ledgerspark.operators.allocation import allocate
from ledgerspark.operators.deliveries import delivery_checks as checks_by_delivery
from ledgerspark.operators.ingest import (annotate, clean_lines, column_check,
                                          duplicate_deliveries, quarantine_summary)
from ledgerspark.operators.lateness import late_posting_estimate as late_estimate
from ledgerspark.operators.mart import (dimensions, fact_rows, pl_cells, pl_view,
                                        reference_check)
from ledgerspark.operators.outliers import unusual_postings as unusual_lines
from ledgerspark.plans import load as L
from ledgerspark.plans import mart_store as S
from ledgerspark.plans.mart_diff import run_diff
from ledgerspark.plans.mart_reports import area_lines
from ledgerspark.plans.sql_access import query_mart
from ledgerspark.session import discard, stage, work_path
from ledgerspark.sources.schemas import JOURNAL_COLUMNS
from ledgerspark.sources.tables import read_ledger, read_table, write_csv
from ledgerspark.streaming.journal_stream import (read_journal_stream, read_totals,
                                                  run_ledger_stream)
from ledgerspark.streaming.mart_stream import read_changes, stream_into_mart

UTC = dt.timezone.utc
# Default point in time for the late-posting jobs.
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=UTC)
# Size of the source system's published sample ledger.
SOURCE_FIGURES = {"rows": 4824, "accounts": 21, "cost_centers": 14, "dates": 36}


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_lines(read_table(spark, root, "journal"))


# ---------------------------------------------------------------- ingest and checks


def journal_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the journal into clean and quarantined tables (written) with reasons."""
    out = work_path(spark, "journal-ingest")
    written = L.ingest(spark, read_table(spark, root, "journal"), out)
    return written.select(*JOURNAL_COLUMNS, "status", "reason")


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_summary(annotate(read_table(spark, root, "journal")))


def duplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_deliveries(read_table(spark, root, "journal"))


def column_check_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: read_table(spark, root, t)
              for t in ("journal", "accounts", "cost_centers", "products")}
    return column_check(tables)


def uniqueness_check_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: read_table(spark, root, t)
              for t in ("accounts", "cost_centers", "products", "allocation_rules")}
    return Q.uniqueness_check(spark, tables)


def reference_check_job(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    allocated = allocate(clean_lines(ledger.journal), ledger.allocation_rules)
    return reference_check(allocated, dimensions(ledger))


def document_volume_approx(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct documents per month and scenario, both exact, from one scan.

    Lines are counted per document first, which spreads a large month over all tasks by
    document number; the second grouping only adds up those counts.
    """
    keys = ["fiscal_year", "period", "scenario_id"]
    documents = _clean(spark, root).groupBy(*keys, "document_no").agg(
        F.count(F.lit(1)).alias("lines"))
    return documents.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).cast("double").alias("documents"))


def structure_check(spark: SparkSession, root: str, expected: dict = SOURCE_FIGURES) -> DataFrame:
    return Q.structure_check(_clean(spark, root), **expected)


def positive_amount_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.positive_amount_check(_clean(spark, root))


def margin_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.margin_check(_clean(spark, root), read_table(spark, root, "margin_targets"))


def control_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return Q.control_total_reconciliation(_clean(spark, root),
                                          read_table(spark, root, "control_totals"))


def run_checks(spark: SparkSession, root: str, fail: bool = True,
               expected: dict = SOURCE_FIGURES) -> DataFrame:
    """Write the report of every journal check, then fail once, naming all failed checks.

    Without ``fail``, or if all checks passed, the report is returned.
    """
    report = stage(Q.run_checks(_clean(spark, root), read_table(spark, root, "margin_targets"),
                                read_table(spark, root, "control_totals"), expected),
                   "check-report")
    if fail:
        Q.verify(report)
    return report


def check_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of every journal check, whether they passed or not."""
    return run_checks(spark, root, fail=False)


def delivery_checks(spark: SparkSession, root: str) -> DataFrame:
    """Record the state of each delivery, then report every check after each of them."""
    states = L.record_deliveries(spark, read_table(spark, root, "journal"), work_path(spark, "delivery-states"))
    return checks_by_delivery(states, read_table(spark, root, "margin_targets"),
                              read_table(spark, root, "control_totals"), SOURCE_FIGURES)


# ---------------------------------------------------------------- mart


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_account(read_table(spark, root, "accounts"))


def dim_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_cost_center(read_table(spark, root, "cost_centers"))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return D.dim_product(read_table(spark, root, "products"))


def single_cost_owner(spark: SparkSession, root: str) -> DataFrame:
    return D.single_cost_owner(D.dim_cost_center(read_table(spark, root, "cost_centers")))


def allocate_postings(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    return allocate(clean_lines(ledger.journal), ledger.allocation_rules)


def fact_journal(spark: SparkSession, root: str) -> DataFrame:
    """Build, write (partitioned by year and month) and publish the mart; return its fact."""
    mart = work_path(spark, "mart")
    L.full_load(spark, read_ledger(spark, root), mart)
    return S.read_fact(spark, mart)


def pl_view_job(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger)
    return pl_view(fact_rows(ledger, dims), dims)


def mart_pl_from_published_fact(spark: SparkSession, root: str,
                                years: tuple[int, ...] = (2021, 2022, 2023, 2024)) -> DataFrame:
    """Load and publish the mart, then report P&L lines per area and month from it alone."""
    mart = work_path(spark, "mart")
    L.full_load(spark, read_ledger(spark, root), mart)
    return area_lines(spark, mart, years)


def mart_sql_access(spark: SparkSession, root: str) -> DataFrame:
    """Load and publish the mart, expose it to SQL, and answer an analyst query.

    The views read the published Parquet tables, so every later query an
    analyst runs is pruned by year and month and never recomputes the fact.
    The sample query: actual, budget and variance per year and P&L line.
    """
    mart = work_path(spark, "mart")
    L.full_load(spark, read_ledger(spark, root), mart)
    out = query_mart(spark, mart)
    return out.withColumn("var", sub("actual", "budget").cast(MONEY))


def full_load(spark: SparkSession, root: str) -> DataFrame:
    return L.full_load(spark, read_ledger(spark, root), work_path(spark, "mart"))


def mart_incremental_refresh(spark: SparkSession, root: str,
                             since: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the mart as it stood at ``since``, then refresh the months late lines touch."""
    ledger = read_ledger(spark, root)
    mart = work_path(spark, "mart")
    early = ledger.journal.where(F.col("loaded_at") <= F.lit(since))
    L.full_load(spark, ledger, mart, journal=early)
    return L.incremental_refresh(spark, ledger, mart, since)


def stored_pl_totals(spark: SparkSession, root: str,
                     since: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The mart's monthly P&L totals, after a load up to ``since`` and a refresh of later lines."""
    ledger = read_ledger(spark, root)
    mart = work_path(spark, "mart")
    early = ledger.journal.where(F.col("loaded_at") <= F.lit(since))
    L.full_load(spark, ledger, mart, journal=early)
    L.incremental_refresh(spark, ledger, mart, since)
    return S.pl_totals(spark, mart)


def pl_as_of_load(spark: SparkSession, root: str,
                  cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly actual EBIT known at ``cutoff`` against EBIT known now, from one scan."""
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger)
    lines = clean_lines(ledger.journal).withColumn("late", F.col("loaded_at") > F.lit(cutoff))
    cells = stage(pl_cells(ledger, dims, lines, extra_keys=("late",)), "as-of-cells")
    ist = F.col("scenario_id") == "Ist"
    per = cells.groupBy("year", "month").agg(
        F.sum(F.when(ist & ~F.col("late"), F.col("signed_amount"))).cast(MONEY).alias("ebit_then"),
        F.sum(F.when(ist, F.col("signed_amount"))).cast(MONEY).alias("ebit_now"))
    late = (cells.where(F.col("late"))
            .groupBy("year", "month", "account_id", "costcenter_id", "scenario_id")
            .agg(F.max("rows").alias("lines"))
            .groupBy("year", "month").agg(F.sum("lines").alias("late_lines")))
    change = sub("ebit_now", "ebit_then").cast(MONEY)
    out = per.join(late, ["year", "month"], "left").select(
        "year", "month", "ebit_then", "ebit_now", change.alias("change"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"))
    return out.where((F.col("ebit_then").isNotNull() | F.col("ebit_now").isNotNull())
                     & (F.col("change") != 0))


def journal_stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stream the journal's files, keep monthly totals current, return the final totals."""
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger)
    out = work_path(spark, "stream-out")
    ckpt = work_path(spark, "stream-ckpt")
    # The pattern matches a single file as well as a folder of part files.
    lines = read_journal_stream(spark, f"{root.rstrip('/')}/journal.parquet*")
    totals_q, bad_q = run_ledger_stream(spark, lines, ledger, dims, out, ckpt)
    totals_q.awaitTermination()
    bad_q.awaitTermination()
    return read_totals(spark, out)


def mart_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the journal's files into a new mart; returns what each delivery brought to each month."""
    mart = work_path(spark, "mart")
    lines = read_journal_stream(spark, f"{root.rstrip('/')}/journal.parquet*")
    stream_into_mart(spark, lines, read_ledger(spark, root), mart,
                     work_path(spark, "stream-ckpt")).awaitTermination()
    return read_changes(spark, mart)


# ---------------------------------------------------------------- planning


def _plan_tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "plan_drivers"), read_table(spark, root, "plan_growth"),
            read_table(spark, root, "season_curves"))


def phase_budget(spark: SparkSession, root: str) -> DataFrame:
    return P.phase_budget(*_plan_tables(spark, root))


def split_to_cost_centers(spark: SparkSession, root: str) -> DataFrame:
    return P.split_to_cost_centers(P.phase_budget(*_plan_tables(spark, root)),
                                   read_table(spark, root, "area_weights"))


def budget_build(spark: SparkSession, root: str, years: tuple[int, int] = (2021, 2024)) -> DataFrame:
    drivers, growth, curves = _plan_tables(spark, root)
    return P.budget_lines(drivers, growth, curves, read_table(spark, root, "area_weights"),
                          read_table(spark, root, "accounts"), years)


def planning_round(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Budget a year, publish it in a mart that reaches that year, and compare it with the year before.

    The new budget lines are written as journal lines and stand in for any plan of that year
    that the journal has, so a rerun replaces the plan instead of adding to it.
    """
    ledger = read_ledger(spark, root)
    plan = budget_build(spark, root, (year, year)).withColumns(
        {"loaded_at": F.lit(None).cast("timestamp"), "source_file": F.lit(f"plan_{year}")})
    plan = stage(plan.select(JOURNAL_COLUMNS), "plan-lines")
    earlier = (F.col("scenario_id") == "Plan") & (F.year("posting_date") == year)
    journal = ledger.journal.where(~F.coalesce(earlier, F.lit(False))).unionByName(plan)
    mart = work_path(spark, "mart")
    L.full_load(spark, ledger, mart, end=dt.date(year, 12, 31), journal=journal)
    return O.plan_against_year_before(S.mart_cells(spark, mart, years=[year - 1, year]), year)


def year_end_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each year's result as projected at every month-end close, and how far off that was."""
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger)
    cells = O.forecast_cells(ledger, dims, read_table(spark, root, "scenario_factors"))
    return O.year_end_forecast(stage(cells, "forecast-cells"), dims)


def derive_scenario(spark: SparkSession, root: str, target: str = "Forecast") -> DataFrame:
    return P.derive_scenario(_clean(spark, root), read_table(spark, root, "scenario_factors"),
                             target)


def apply_margin_floor(spark: SparkSession, root: str, floor: str = "0.02") -> DataFrame:
    return P.apply_margin_floor(_clean(spark, root), floor)


def apply_target_margins(spark: SparkSession, root: str) -> DataFrame:
    return P.apply_target_margins(_clean(spark, root), read_table(spark, root, "margin_targets"))


def monthly_margins(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_margins(_clean(spark, root))


def adjust_and_verify(spark: SparkSession, root: str, out_dir: str, floor: str = "0.02",
                      fail: bool = True, expected: dict = SOURCE_FIGURES) -> DataFrame:
    """Adjust actual revenue, check the result, and publish the extracts only if all pass.

    The adjusted journal is staged once in the shared checkpoint folder, so the checks and
    the extract read the same lines.  The four extracts go into a new run folder of
    ``out_dir``, which is published last: readers (``mart_store.current_run``) never see a
    part of them, and the job can run again and again.  On a failed check nothing is
    written; with ``fail`` the job then fails naming every failed check.
    """
    targets = read_table(spark, root, "margin_targets")
    staged = work_path(spark, "adjusted-journal")
    P.adjust_revenue(_clean(spark, root), targets, floor).write.parquet(staged)
    adjusted = spark.read.parquet(staged)
    report = stage(Q.run_checks(adjusted, targets, read_table(spark, root, "control_totals"),
                                expected), "check-report")
    failed = Q.failed_checks(report)
    if not failed:
        run_id = S.new_run_id()
        run_dir = S.run_path(out_dir, run_id)
        for name in ("accounts", "cost_centers", "products"):
            write_csv(read_table(spark, root, name), f"{run_dir}/{name}")
        write_csv(adjusted, f"{run_dir}/journal")
        S.publish(spark, out_dir, run_id, "extracts")
    discard(spark, staged)
    if failed and fail:
        raise Q.ChecksFailed(failed)
    return report


def ledger_adjust_and_verify(spark: SparkSession, root: str) -> DataFrame:
    """The adjustment and checks report; extracts land in a fresh work folder if all pass."""
    return adjust_and_verify(spark, root, work_path(spark, "extracts"), fail=False)


def repaired_journal(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired journal as a table that a load can read, and return it."""
    ledger = read_ledger(spark, root)
    return stage(R.repaired_journal(ledger.journal, ledger.accounts, ledger.cost_centers),
                 "repaired-journal")


def mart_run_diff(spark: SparkSession, root: str) -> DataFrame:
    """What repairing the journal changes in the mart: one load as delivered, one from the repaired rows."""
    ledger, mart = read_ledger(spark, root), work_path(spark, "mart")
    L.full_load(spark, ledger, mart)
    before = S.current_run(spark, mart)
    L.full_load(spark, ledger, mart, journal=repaired_journal(spark, root).select(JOURNAL_COLUMNS))
    return run_diff(spark, (mart, before), (mart, S.current_run(spark, mart)))


def late_posting_estimate(spark: SparkSession, root: str,
                          close: dt.date = DEFAULT_CUTOFF.date()) -> DataFrame:
    ledger = read_ledger(spark, root)
    return late_estimate(ledger, dimensions(ledger), close)


def unusual_postings(spark: SparkSession, root: str, width: float = 2) -> DataFrame:
    return unusual_lines(read_table(spark, root, "journal"), width)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where every delivered amount went, from one scan of the journal."""
    ledger = read_ledger(spark, root)
    dims = dimensions(ledger)
    cells = stage(R.reconciliation_cells(ledger.journal, dims), "reconciliation-cells")
    return R.load_reconciliation(cells, ledger.allocation_rules, dims)
