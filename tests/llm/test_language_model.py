"""Losses against counts taken with plain dictionaries."""

import math
from collections import Counter

import pytest

from ledgerspark.llm.language_model import PAIR_SHARE, score_documents

# Invented texts; the first two are the target.
TEXTS = ["the cat sat on the mat", "the cat ran", "a dog sat on a log", "stocks fell and THE market fell", None, "", "the the the"]


def test_losses(spark):
    docs = spark.createDataFrame([(i, t, i < 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, target boolean").repartition(3)
    words = [(t or "").lower().split() for t in TEXTS]
    vocabulary = {w for own in words for w in own}

    def loss(which, text):
        alone, pairs, before = Counter(), Counter(), Counter()
        for own in which:
            alone.update(own)
            before.update(["^", *own] if own else [])
            pairs.update(zip(["^", *own], own))
        total = 0
        for a, b in zip(["^", *text], text):
            plain = (alone[b] + 1) / (alone.total() + len(vocabulary) + 1)
            share = PAIR_SHARE if before[a] else 0
            total -= math.log(share * pairs[a, b] / max(before[a], 1) + (1 - share) * plain)
        return total / len(text)

    for r in score_documents(docs, docs.where("target")).collect():
        own = words[r["doc_id"]]
        assert r["n_tokens"] == len(own)
        if own:
            assert r["target_loss"] == pytest.approx(loss(words[:2], own)) and r["background_loss"] == pytest.approx(loss(words, own))
            assert r["difference"] == pytest.approx(r["target_loss"] - r["background_loss"])
        else:
            assert r["difference"] is None


def test_every_word_and_pair_has_its_own_count(spark):
    n = 40_000
    docs = spark.range(n).selectExpr("id AS doc_id", "concat('a', id, ' b', id) AS text", "id % 2 = 0 AS target")
    alone = (1 - PAIR_SHARE) * 2 / (2 * n + 2 * n + 1)
    expected = -(math.log(PAIR_SHARE / n + alone) + math.log(PAIR_SHARE + alone)) / 2
    found = [r["background_loss"] for r in score_documents(docs, docs.where("target")).collect()]
    assert len(found) == n and min(found) == pytest.approx(expected) and max(found) == pytest.approx(expected)


def test_documents_outside_the_models_and_no_rows(spark):
    docs = spark.createDataFrame([(i, t, None, False) for i, t in enumerate(TEXTS)], "doc_id long, text string, target boolean, counted boolean")
    found = score_documents(docs, docs.where("target")).collect()
    assert len(found) == len(TEXTS) and all(r["background_loss"] == (0 if r["n_tokens"] else None) for r in found)
    assert score_documents(docs.limit(0), docs).count() == 0
