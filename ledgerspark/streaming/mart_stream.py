"""The mart as a stream's target: each delivery is in the reports soon after it arrives.

Every micro-batch is added to the mart and published as one run (see
``ledgerspark.plans.load.append_lines``), together with its number.  If the query
stops anywhere, a restart with the same checkpoint folder goes on where it stopped:
a batch that was published but not yet noted in the checkpoint is passed over.

Use one name for each checkpoint folder, and start the stream on an empty mart or on one
that has none of its lines.  A full load must not take in lines that the stream
has still to bring.  If master data changed, the query stops with an error;
refresh them in the mart and start it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.plans import mart_store as S
from ledgerspark.plans.load import CHANGES, QUARANTINE, append_lines
from ledgerspark.sources.tables import Ledger


def stream_into_mart(spark: SparkSession, lines: DataFrame, ledger: Ledger, mart_root: str,
                     checkpoint_dir: str, name: str = "journal",
                     available_now: bool = True) -> StreamingQuery:
    """Start adding a stream of journal lines to the mart; ``ledger`` has the master data.

    With ``available_now`` the query takes in all that has arrived and stops.
    """
    def add(batch: DataFrame, number: int) -> None:
        append_lines(spark, ledger, batch, mart_root, (name, number))

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_changes(spark: SparkSession, mart_root: str, name: str = "journal") -> DataFrame:
    """What each delivered file brought to each month: fact rows, actual and budget.

    A file whose lines arrived in several batches has one row for each month all the same.
    """
    changes = S.read_stream_table(spark, mart_root, name, CHANGES)
    return changes.groupBy("source_file", "year", "month").agg(
        F.sum("fact_rows").alias("fact_rows"),
        *[F.sum(c).cast("decimal(38,6)").alias(c) for c in ("actual", "budget")])


def read_quarantine(spark: SparkSession, mart_root: str, name: str = "journal") -> DataFrame:
    """The stream's quarantined lines with their reasons, each once."""
    return S.read_stream_table(spark, mart_root, name, QUARANTINE)
