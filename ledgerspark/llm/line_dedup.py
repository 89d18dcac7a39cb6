"""Drop lines that many documents repeat, such as menus and notices, except in the last document that has them.

Documents are taken in batches, those with the largest ids first.  The keys of all lines seen
so far are kept as sorted runs: tables bucketed and sorted by key.  Each new batch is
anti-joined with the runs, by merging and without shuffling them again.  What is left has its
last document in this batch and becomes a run of its own; of the rest only the number of
documents is added.  So no key is in two runs, and once a level has several runs, they are
merged into one of the next level.

Only texts that lose lines are then moved to their list of dropped ones.  Bitmaps tell which
they are; a few others may be taken along, which changes nothing.

Everything is done with Spark's own functions.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import discard, stage, work_path

BLANKS = " \t\n\x0b\x0c\r"
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
RUNS_IN_A_LEVEL = 3
# A line is common if it makes up more than one row in so many; there can't be more such lines.
COMMON_LINES = 1000
# Bits for each text that loses lines, and in all (16 MB).  With more such texts, more of the others are moved too.
BITS_OF_A_TEXT = 16
MOST_BITS = 1 << 27


class Runs:
    """Sorted runs of line keys (key, docs, last), in levels; no key is in two of them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.paths: dict[str, str] = {}

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.paths[name] = work_path(self.spark, "line-run")
        sorted_keys = keys.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
        sorted_keys.option("path", self.paths[name]).saveAsTable(name)
        return name

    def add(self, batch: DataFrame) -> DataFrame | None:
        """Add the keys of ``batch`` that no run has, and return the others, if there are runs to compare with."""
        runs = self.tables()
        known = None
        if runs:
            known = stage(reduce(DataFrame.unionByName, [batch.join(run, "key", "left_semi") for run in runs]), "known-lines")
        name, level = self.write(reduce(lambda new, run: new.join(run, "key", "left_anti"), runs, batch)), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(name)
            if len(self.levels[level]) < RUNS_IN_A_LEVEL:
                return known
            merged = self.levels[level]
            name, self.levels[level] = self.write(reduce(DataFrame.unionByName, map(self.spark.table, merged))), []
            self.remove(merged)
            level += 1

    def remove(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            discard(self.spark, self.paths.pop(name))


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is several times as fast, but also changes the capitals that few lines have.
    others = (F.octet_length(line) > F.char_length(line)) & line.rlike(OTHER_CAPITALS)
    return F.when(others, F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(bare))


def text_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """One row for each line of at least ``least_length`` characters: doc_id, text_id, its place and its key's digest."""
    lines = docs.select("doc_id", "text_id", F.posexplode(text_lines()).alias("line", "text")).filter(F.octet_length("text") >= least_length)
    lines = lines.filter(F.char_length(F.btrim("text", F.lit(BLANKS))) >= least_length)
    return lines.select("doc_id", "text_id", "line", F.unhex(F.md5(line_key(F.col("text")))).alias("key"))


def common_lines(lines: DataFrame, batches: int, least_documents: int) -> DataFrame:
    """Keys found in at least ``least_documents`` documents (key, docs, last), by way of the runs."""
    spark = lines.sparkSession
    runs, known = Runs(spark), []
    for batch in range(batches):
        own = lines.filter(F.col("batch") == batch).groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        more = runs.add(own.groupBy("key").agg(F.count("one").alias("docs"), F.max("doc_id").alias("last")))
        if more is not None:
            known.append(more)
    found = runs.tables()
    if known:
        more = reduce(DataFrame.unionByName, known).groupBy("key").agg(F.sum("docs").alias("more"))
        found = [run.join(more, "key", "left").select("key", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), "last") for run in found]
    common = stage(reduce(DataFrame.unionByName, found).filter(F.col("docs") >= least_documents), "common-lines")
    runs.remove([name for level in runs.levels for name in level])
    return common


def with_dropped_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, text_id) with their row of ``dropped`` (_doc, _text, dropped), or null."""
    bits = min(MOST_BITS, max(1, BITS_OF_A_TEXT * dropped.count()))
    marks = dropped.select(F.pmod(F.xxhash64("_doc", "_text"), F.lit(bits)).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    place = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(bits))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    docs = docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket"), "left")
    docs = docs.withColumn("marked", F.coalesce(F.getbit(byte, bit % 8), F.lit(0)) == 1)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text"))
    # Lists of line numbers can take over 100 times as much memory as their file, by whose size Spark would choose to broadcast them.
    moved = docs.filter("marked").join(dropped.hint("merge"), same, "left").select("doc_id", "text", "dropped")
    return moved.unionByName(docs.filter("not marked").select("doc_id", "text", F.lit(None).cast("array<int>").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    r"""Documents without the lines that at least ``least_documents`` documents have, save for the last of these.

    Lines end at ``\n``.  They are compared without blanks at their ends and with A-Z in
    lower case; those shorter than ``least_length`` characters then always stay.  The last
    document is the one with the largest ``doc_id``.  Returns doc_id, n_lines, n_dropped and
    kept, the lines that stay.  Columns other than doc_id and text aren't read.

    A null text counts as empty, which is one empty line.  Rows with the same ``doc_id`` are
    one document; if it is the last with a line, all of them keep it.  Rows without a
    ``doc_id`` are one document too, before all others.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(lambda n, cut: n + F.when(F.col("doc_id") > cut, 0).otherwise(1), cuts, F.lit(0))
    path = work_path(spark, "long-lines")
    long_lines(docs, least_length).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, text_id long, line int, key binary, batch int").parquet(path)
    common = common_lines(lines, batches, least_documents)
    often = common.filter(F.col("docs") * COMMON_LINES > lines.count())
    seldom = common.join(F.broadcast(often), "key", "left_anti")
    found = lines.join(F.broadcast(often), "key").unionByName(lines.join(F.broadcast(often), "key", "left_anti").join(seldom, "key"))
    dropped = found.filter(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("dropped"))
    dropped = stage(dropped.withColumnsRenamed({"doc_id": "_doc", "text_id": "_text"}), "dropped-lines")
    discard(spark, path)
    cut = with_dropped_lines(docs, dropped).withColumn("lines", text_lines())
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return cut.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.concat_ws("\n", F.transform(stay, lambda i: F.get("lines", i)))).alias("kept"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of lines and of dropped ones, with a digest of what is left."""
    kept = drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
