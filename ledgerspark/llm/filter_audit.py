r"""How document filters interact: what each one removes in every order in which they can be applied.

Each document fails some of five filters.  Documents that fail the same ones make up a cell,
so all orders are worked out on at most 32 cells for each language, however many documents
there are.  A recursive query lengthens every sequence of filters by each filter that it
lacks and tells, for each cell, what becomes of it at that step.

Filters, by what fails them (words are runs of other characters than blanks):

    A  fewer than 200 words
    B  under half of the words distinct
    C  more than 3 % capitals A-Z
    D  any of the characters # $ % & * |
    E  a copy of a document with a smaller id
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import stage

FILTERS = "ABCDE"
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}

# Every sequence of filters, a letter longer at each level; ``applied`` has the bits of the
# letters before the newest one, ``bit``.  Each level tells what its step does to every cell.
STEPS_SQL = """
WITH RECURSIVE
filters(letter, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
steps(failed, prefix, step, letter, bit, applied) AS (
    SELECT failed, '', 0, '', 0, 0 FROM (SELECT DISTINCT failed FROM {cells})
    UNION ALL
    SELECT s.failed, concat(s.prefix, f.letter), s.step + 1, f.letter, f.bit, s.applied | s.bit
    FROM steps s JOIN filters f ON (s.applied | s.bit) & f.bit = 0
)
SELECT failed, prefix, step, letter,
       CAST(failed & (applied | bit) = 0 AS INT) AS kept,
       CAST(failed & bit <> 0 AND failed & applied = 0 AS INT) AS removed,
       CAST(failed & bit <> 0 AND failed & applied <> 0 AS INT) AS redundant,
       CAST(failed = bit AS INT) AS only_here
FROM steps WHERE step > 0
"""

# Totals of each step for each part, then one row for every full order and step.
AUDIT_SQL = """
WITH totals AS (
    SELECT part, prefix, step, letter,
           SUM(kept * docs) AS kept, SUM(removed * docs) AS removed, SUM(redundant * docs) AS redundant,
           SUM(only_here * docs) AS unique_fails, SUM(removed * good) AS good_lost, SUM(removed * toxic) AS toxic_lost
    FROM {cells} JOIN {steps} USING (failed)
    GROUP BY part, prefix, step, letter
), orders AS (
    SELECT DISTINCT prefix AS filter_order FROM {steps} WHERE step = 5
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       SUM(removed) OVER (PARTITION BY part, letter) AS shapley
FROM orders JOIN totals ON prefix = left(filter_order, step)
"""


def text_words() -> Column:
    return F.filter(F.split("text", r"[ \x09-\x0D]+"), lambda x: x != "")


def failed_filters() -> Column:
    """The bits of the filters A to D that the column ``text`` with its ``words`` fails."""
    text, n, distinct = F.col("text"), F.size("words"), F.size(F.array_distinct("words"))
    return (
        F.when(n < 200, BIT["A"]).otherwise(0)
        + F.when(100 * distinct < 50 * n, BIT["B"]).otherwise(0)
        + F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text), BIT["C"]).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), BIT["D"]).otherwise(0)
    )


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (docs), good and toxic ones for each part and set of failed filters (part, failed).

    A part is a value of ``lang``; a null one counts as the empty string, as does a null text.
    Of rows with equal texts, one with the smallest ``doc_id`` passes filter E; a row that is
    in the table twice is a copy of itself.  Good documents have a label with quality 1, toxic
    ones a label with toxic 1; where a document has several labels, one is enough.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.withColumn("words", text_words()).select("doc_id", "part", failed_filters().alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(x) == 1, 1).otherwise(0)).alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))])
    rows = stage(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("x")).select("x.*")
    # Copies fail E besides what their text fails: all rows less the first of each text.
    parts = [rows.select("part", (F.col("failed") + BIT["E"]).alias("failed"), F.lit(1).alias("docs"), "good", "toxic"),
             first.select("part", (F.col("failed") + BIT["E"]).alias("failed"), F.lit(-1).alias("docs"), -F.col("good"), -F.col("toxic")),
             first.select("part", "failed", F.lit(1).alias("docs"), "good", "toxic")]
    cells = parts[0].union(parts[1]).union(parts[2]).groupBy("part", "failed")
    return cells.agg(*[F.sum(x).cast("long").alias(x) for x in ("docs", "good", "toxic")])


def audit_filters(cells: DataFrame) -> DataFrame:
    """What each filter does at its place in every order, for each part; counts are of documents.

    kept: left after this step; removed: lost here; redundant: failing this filter, but lost
    before; unique_fails: failing this filter only; good_lost, toxic_lost: good and toxic
    ones lost here; shapley: what this filter removes, summed over all orders.
    """
    spark = cells.sparkSession
    steps = stage(spark.sql(STEPS_SQL, cells=cells), "filter-steps")
    return spark.sql(AUDIT_SQL, cells=cells, steps=steps)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """All 120 orders of the five filters, for each language of the documents."""
    docs, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels"))
    return audit_filters(stage(filter_cells(docs, labels), "filter-cells"))
