"""What tasks hold and pass on as the journal grows (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerspark.operators import ingest as lines_in
from ledgerspark.operators.mart import FACT_ORDER, dimensions, fact_rows
from ledgerspark.operators.repair import repaired_journal
from ledgerspark.plans.load import ingest
from ledgerspark.sources import schemas
from ledgerspark.streaming.journal_stream import _sink
from tests.ledger_rows import ledger, line


def test_stream_totals_are_added_up_in_many_tasks_and_written_as_one_file(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    _sink(str(tmp_path))(spark.range(0, 8, 1, 4).select("id", task("id").alias("task")), 0)
    written = spark.read.parquet(str(tmp_path))
    assert written.select("id").distinct().count() == 8
    assert written.select("task").distinct().count() == 4
    assert len(written.inputFiles()) == 1


def test_a_journal_without_lines_still_gives_both_tables(spark, tmp_path):
    out = ingest(spark, spark.createDataFrame([], schemas.JOURNAL), str(tmp_path / "ingest"))
    assert out.count() == 0 and {"status", "reason"} <= set(out.columns)


def test_repeated_lines_are_counted_in_parts_that_grow_in_number_with_the_journal(spark, monkeypatch):
    monkeypatch.setattr(lines_in, "LINES_AT_ONCE", 3)
    lines = [line("2022-01-31", "6000", i, doc=None if i % 2 else "BLG-1") for i in range(40)]
    found = lines_in.duplicate_deliveries(spark.createDataFrame(lines + lines[:5] + lines[:1], schemas.JOURNAL))
    assert sorted((int(r.amount), r.copies) for r in found.collect()) == [(0, 3), (1, 2), (2, 2), (3, 2), (4, 2)]
    assert found.rdd.getNumPartitions() == 16


def test_fact_rows_are_numbered_in_order_and_only_columns_of_the_fact_are_written(spark, tmp_path):
    lines = [line(f"2022-0{1 + i % 3}-1{i % 7}", ("5000", "6000", "4000")[i % 3], i, doc=f"BLG-{i % 5}",
                  scenario=("Ist", "Plan")[i % 2]) for i in range(60)]
    made = ledger(spark, lines)
    rows = fact_rows(made, dimensions(made), path=str(tmp_path / "numbered")).orderBy("journal_key").collect()
    order = [tuple(r[c] for c in FACT_ORDER if c != "document_no") for r in rows]
    assert [r.journal_key for r in rows] == list(range(1, 101))
    assert [x[:5] for x in order] == sorted(x[:5] for x in order)
    assert "document_no" not in spark.read.parquet(str(tmp_path / "numbered")).columns


def test_repaired_lines_are_grouped_in_parts_that_grow_in_number_with_the_journal(spark, monkeypatch):
    monkeypatch.setattr(lines_in, "LINES_AT_ONCE", 3)
    lines = [line("2022-01-31", ("6000", " 6000")[i % 2], i // 2) for i in range(40)]
    made = ledger(spark, lines)
    repaired = repaired_journal(made.journal, made.accounts, made.cost_centers)
    assert sorted((r.account_id, int(r.amount), r.copies) for r in repaired.collect()) == [("6000", i, 2) for i in range(20)]
    assert repaired.rdd.getNumPartitions() == 14
