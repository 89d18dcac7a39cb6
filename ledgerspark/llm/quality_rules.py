"""Document quality: plain limits on a text's statistics, then boosted trees trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import slices, tidy, utf8
from ledgerspark.llm.boosted_trees import Trees, train
from ledgerspark.llm.shared_passages import IS_WHITE, mix, rolling, word_units

TRAINING_ROWS = 5000
LEAST_WORDS = 20
MOST_REPEATED = 30
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks", "n_lines", "n_distinct_words"]
# Each feature, and whether more of it may only lower the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1, "digits": 0, "marks": -1, "line_words": 0, "distinct_words": 0}


def repeated_words(texts: list[bytes], length: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, those in a ``length``-word window that the text has twice or more, and distinct words."""
    values, counts = word_units(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    seen = np.unique(mix(values ^ mix(text.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(text[seen], minlength=len(texts))
    if len(values) < length:
        return counts, np.zeros(len(texts), np.int64), distinct
    window = mix(rolling(values, length))
    whole = np.flatnonzero(text[: len(window)] == text[length - 1 :])
    _, which, times = np.unique(mix(window[whole] ^ mix(text[whole].astype(np.uint64))), return_inverse=True, return_counts=True)
    start = whole[times[which] > 1]
    change = np.zeros(len(values) + 1, np.int64)
    change[start] += 1
    change[start + length] -= 1
    return counts, np.bincount(text[np.cumsum(change)[:-1] > 0], minlength=len(texts)), distinct


def statistics(texts: list[bytes]) -> np.ndarray:
    """The columns of ``STATISTICS`` for each text."""
    n_words, n_repeated, n_distinct = repeated_words(texts)
    letters = np.stack([np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in texts])
    lines = [[x for x in text.split(b"\n") if x.strip()] for text in texts]
    return np.stack([
        n_words,
        letters[:, ~IS_WHITE & ((np.arange(256) & 0xC0) != 0x80)].sum(axis=1),  # each code point has one byte that isn't 10xxxxxx
        letters[:, list(SYMBOLS)].sum(axis=1),
        [len(x) - len(set(x)) for x in lines],
        n_repeated,
        letters[:, 65:91].sum(axis=1),
        letters[:, 48:58].sum(axis=1),
        letters[:, list(b"!?")].sum(axis=1),
        [len(x) for x in lines],
        n_distinct,
    ], axis=1)


def features(stats: np.ndarray) -> np.ndarray:
    """The columns of ``FEATURES``: shares and means, which don't depend on a text's length."""
    x = dict(zip(STATISTICS, stats.T.astype(np.float64), strict=True))
    words, chars, lines = np.maximum(x["n_words"], 1), np.maximum(x["word_chars"], 1), np.maximum(x["n_lines"], 1)
    return np.stack([
        np.log1p(x["n_words"]), x["word_chars"] / words, x["n_symbols"] / chars, x["n_dup_lines"] / lines, x["n_repeat_words"] / words,
        x["n_capitals"] / chars, x["n_digits"] / chars, x["n_marks"] / chars, x["n_words"] / lines, x["n_distinct_words"] / words,
    ], axis=1)


def document_statistics(docs: DataFrame, model: Trees | None = None) -> DataFrame:
    """doc_id, ``STATISTICS`` and the model's score (null without a model) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = statistics(utf8(batch.column("text")))
            score = pa.nulls(len(batch), pa.float64()) if model is None else pa.array(model.score(features(stats)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(stats.T.astype(np.int64))), score], ["doc_id", *STATISTICS, "score"])

    columns = ", ".join(f"{x} long" for x in STATISTICS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(run), f"doc_id long, {columns}, score double")


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees fitted to the ``quality`` labels (0 or 1) of ``rows`` labelled documents, picked by a hash of their ids.

    None where no document has a label.
    """
    picked = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = document_statistics(docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")).join(F.broadcast(picked), "doc_id").toPandas()
    if not len(sample):
        return None
    sample = sample.sort_values(["doc_id", "quality"])
    return train(features(sample[STATISTICS].to_numpy()), sample["quality"].to_numpy(np.float64), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics, score and verdict of each document.

    A document fails at once (``base_failed``) with under 20 words, or if over 30 % of its
    words stand in 8-word passages that it repeats.  The others are ``kept`` if the model
    gives good quality a probability of one half or more; without labels all of them are.
    A null text counts as empty.
    """
    judged = document_statistics(docs, train_quality_model(docs, labels, training_rows))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.coalesce("score", F.lit(1.0)) >= 0.5))


def document_quality(spark, root: str) -> DataFrame:
    """Quality statistics and verdict of each document."""
    judged = judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
