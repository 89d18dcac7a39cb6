"""The journal as a stream: signed monthly totals kept current as lines arrive.

Delivered journal files are read with Structured Streaming in arrival order.
Each micro-batch quarantines lines that break the column rules, allocates and
matches the rest against the static master data exactly as the batch P&L
view does, and updates running totals per (scenario, year, month, account,
cost centre).  No watermark is set: a line posted a year late still updates
its month, and the aggregation state is bounded by master data times
calendar months, not by the journal.

Progress and state live in the checkpoint folder, so a restarted query
resumes after the last committed batch without losing or repeating a line.
Each batch writes the complete totals (small) into its own folder,
``batch_id=<n>/attempt=<uuid>``; ``read_totals`` takes the newest batch.  A
replayed batch writes the same totals again under a new attempt, so nothing
is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.allocation import allocate
from ledgerspark.operators.ingest import clean_lines, quarantined_lines
from ledgerspark.operators.mart import Dimensions, conform
from ledgerspark.sources.schemas import JOURNAL
from ledgerspark.sources.tables import Ledger

TOTAL_KEYS = ["scenario_id", "year", "month", "account_id", "costcenter_id"]


def read_journal_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100,
                        glob: str | None = None) -> DataFrame:
    """Journal files under ``path`` as a stream, oldest first, with the declared schema."""
    reader = (spark.readStream.schema(JOURNAL)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_totals(lines: DataFrame, ledger: Ledger, dims: Dimensions) -> DataFrame:
    """Running signed totals and P&L row counts of a journal stream."""
    rows = conform(allocate(clean_lines(lines), ledger.allocation_rules), dims)
    return rows.groupBy(*TOTAL_KEYS).agg(
        F.sum(F.col("amount") * F.col("sign")).cast("decimal(38,6)").alias("total"),
        F.count(F.lit(1)).alias("fact_rows"))


def _sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        # Each state partition is added up in its own task; only the small totals meet in one file.
        batch.repartition(1).write.mode("errorifexists").parquet(target)
    return write


def _quarantine_sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)
    return write


def run_ledger_stream(spark: SparkSession, lines: DataFrame, ledger: Ledger, dims: Dimensions,
                      out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the totals query and the quarantine query; returns both handles.

    With ``available_now`` the queries process everything that has arrived
    and stop, which suits a scheduled job; otherwise they keep running.
    """
    totals = (stream_totals(lines, ledger, dims).writeStream
              .outputMode("complete")
              .foreachBatch(_sink(f"{out_dir}/totals"))
              .option("checkpointLocation", f"{checkpoint_dir}/totals"))
    bad = (quarantined_lines(lines).writeStream
           .outputMode("append")
           .foreachBatch(_quarantine_sink(f"{out_dir}/quarantine"))
           .option("checkpointLocation", f"{checkpoint_dir}/quarantine"))
    if available_now:
        totals = totals.trigger(availableNow=True)
        bad = bad.trigger(availableNow=True)
    return totals.start(), bad.start()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals written by the newest committed batch.

    The newest batch id and its first attempt are read as single values, so
    the final read is pruned to that one folder however many batches ran.
    """
    versions = spark.read.parquet(f"{out_dir}/totals")
    latest = versions.agg(F.max("batch_id")).first()[0]
    one = versions.where(F.col("batch_id") == F.lit(latest))
    attempt = one.agg(F.min("attempt")).first()[0]
    return one.where(F.col("attempt") == F.lit(attempt)).select(
        "scenario_id", F.col("year").cast("short"), F.col("month").cast("short"),
        "account_id", "costcenter_id", "total", F.col("fact_rows").cast("long"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines with their reasons, each batch's once, however often it was replayed."""
    written = spark.read.parquet(f"{out_dir}/quarantine")
    one = written.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return written.join(one, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
