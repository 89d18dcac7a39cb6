"""Clean a text corpus for training: language, near duplicates, repeated passages, benchmark leaks, tokens.

Every stage takes (spark, docs, root) and returns the documents it keeps, with the columns
they came with.  The last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import benchmark_leaks, byte_bpe, language_id, simhash_dedup, suffix_dedup
from ledgerspark.session import discard, work_path

LEAST_CERTAINTY = 0.5


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in one, so that none can clash with those it adds."""
    return docs.select(*used, F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", *used)]).alias("others"))


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, those in ``changed`` with new values."""
    return found.select(*[changed.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose words are in languages that the labelled documents have, be it one or several.

    Where no document has a label, there is no language to know, and all stay.
    """
    model = language_id.train_language_model(docs.filter(~language_id.held_out()))
    if model is None:
        return docs
    found = language_id.identify_language(packed(docs, "text"), model)
    known = found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    return unpacked(known, docs, text=F.col("text"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and one row where a table repeats it."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    kept = docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    A cut may fall inside a character, whose other bytes are dropped then.
    """
    cut = suffix_dedup.remove_repeated_passages(packed(docs, "doc_id", "text"))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    left = cut.withColumn("text", text).filter("size(spans) = 0 OR text RLIKE '[^ \\t\\n\\r]'")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(left, docs, **changed)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    coded = byte_bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", no_repeated_passages),
    ("benchmark_leaks", no_benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
