"""Passage and phrase removal against a brute-force count over all windows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import phrase_dedup, suffix_dedup
from ledgerspark.llm.suffix_dedup import SuffixLevels

SCHEMA = "doc_id long, text string, source string, shard int, kept string"


def made_up_texts():
    """Invented texts: copies, shared passages, repetition, odd white space, empty and null rows."""
    rng = random.Random(7)
    words = ["ab", "cde", "f", "ghij", "é", "ünder", "x1", "the", "of"]
    some = lambda n: " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))
    passage, long = some(40), some(3000)
    texts = [some(200), None, "", " \t\n", "one", passage, some(50) + " " + passage + "\n" + some(30), "la " * 400, "la " * 90, long, some(9) + long[500:9000]]
    texts += [some(20) + "  " + passage[i : i + 120] + "\x0b" + some(5) for i in range(25)] + [texts[0]] * 30
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


def expected(rows, split, length, join):
    first = {}
    for doc, text in rows:
        units = split((text or "").encode())
        for i in range(len(units) - length + 1):
            first.setdefault(tuple(units[i : i + length]), doc)
    out = {}
    for doc, text in rows:
        units = split((text or "").encode())
        cut = [False] * len(units)
        for i in range(len(units) - length + 1):
            if first[tuple(units[i : i + length])] < doc:
                cut[i : i + length] = [True] * length
        spans = sum(x and not (i and cut[i - 1]) for i, x in enumerate(cut))
        out[doc] = (len(units), sum(cut), spans, join([u for u, gone in zip(units, cut) if not gone]))
    return out


@pytest.mark.parametrize("remove, split, length, join", [
    (suffix_dedup.remove_repeated_passages, bytes, 50, bytes),
    (phrase_dedup.remove_repeated_phrases, bytes.split, 13, b" ".join),
    (phrase_dedup.remove_repeated_phrases, bytes.split, 3, b" ".join),
])
@pytest.mark.parametrize("shards", [1, 7])
def test_removes_exactly_the_windows_of_earlier_documents(spark, remove, split, length, join, shards):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, "s", 1, "mine") for d, t in rows], SCHEMA).repartition(5)
    found = remove(docs, length, shards).collect()
    got = {r["doc_id"]: (r["n_units"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in found}
    assert got == expected(rows, split, length, join)
    assert {(r["source"], r["shard"]) for r in found} == {("s", 1)}


def test_rows_that_repeat_an_id_and_null_ids_keep_their_text(spark):
    text = "a passage that is long enough to count as a repeated one, twice over"
    docs = spark.createDataFrame([(5, text), (5, text), (5, "other"), (None, text), (9, text + "!")], "doc_id long, text string")
    rows = suffix_dedup.remove_repeated_passages(docs, 50, 3).collect()
    assert sorted(((r["doc_id"] or 0), bytes(r["kept"]).decode()) for r in rows) == [(0, text), (5, text), (5, text), (5, "other"), (9, "!")]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert suffix_dedup.repeated_passages(spark, str(tmp_path)).collect() == []
    assert phrase_dedup.repeated_phrases(spark, str(tmp_path)).collect() == []


def test_digest_columns(spark, tmp_path):
    spark.createDataFrame(made_up_texts(), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(made_up_texts(), bytes.split, 13, b" ".join)
    for r in phrase_dedup.repeated_phrases(spark, str(tmp_path)).collect():
        n, removed, _, kept = want[r["doc_id"]]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (n, removed, hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.repeated_passages(spark, str(tmp_path)).filter(F.col("n_bytes") < F.col("n_removed")).count() == 0


def test_levels_double_in_size_and_remember_first_owners():
    import numpy as np
    levels = SuffixLevels()
    for doc in range(40):
        seen = levels.add(np.array([b"%04d" % doc, b"same"], "S4"), np.array([doc, doc]))
        assert seen.tolist() == [False, doc > 0]
    sizes = [len(x) for x, _ in levels.levels]
    assert sum(sizes) == 41 and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
