"""Language labels on invented languages: held-out accuracy, switches within a text, odd rows."""

import itertools
import random

import numpy as np

from corpus_pipeline import known_language
from ledgerspark.llm.language_id import Chains, Model, identify_language, train_language_model

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["ño", "ció", "las", "rra"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_predictions(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 150)), lang) for i, lang in enumerate(itertools.islice(itertools.cycle(SYLLABLES), 240))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.filter("doc_id < 150"))
    found = {r["doc_id"]: r for r in identify_language(table, model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows if i >= 150]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())

    switched = sentence(rng, "aa", 70) + "\n" + sentence(rng, "bb", 30)
    odd = spark.createDataFrame([(1, switched, 9), (2, None, 9), (3, " 12 !? ", 9), (4, "", 9)], "doc_id long, text string, score int")
    one, *others = identify_language(odd, model).orderBy("doc_id").collect()
    words = [s["lang"] for s in one["lang_spans"] for _ in range(s["start"], s["end"])]
    assert np.mean([a == b for a, b in zip(words, ["aa"] * 70 + ["bb"] * 30, strict=True)]) > 0.95
    assert [(r["lang_pred"], r["score"]) for r in others] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in identify_language(odd, train_language_model(table.limit(0))).collect()} == {"und"}


def test_copies_and_rare_languages_in_the_training_rows(spark):
    rng = random.Random(3)
    texts = [(sentence(rng, lang, 20), lang) for lang, n in (("aa", 40), ("bb", 40), ("cc", 1)) for _ in range(n)]
    table = spark.createDataFrame(texts, "text string, lang string").selectExpr("text", "lang", "explode(sequence(1, if(lang = 'cc', 1, 30)))")
    assert train_language_model(table, rows=4).languages == ["aa", "bb", "cc"]


def test_mixed_texts_are_kept_and_unknown_ones_are_not(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(itertools.islice(itertools.cycle(SYLLABLES), 150))]
    rows += [(1000, " ".join(sentence(rng, lang, 40) for lang in SYLLABLES), None), (1001, "жш гю " * 20, None), (1002, "12", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, table, "")
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(150), 1000}


def test_marginals_match_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    x = Chains.of([b"ab cd ab ef"])
    model = Model(["x", "y"], rng.normal(size=(2**17 + 1, 2)), np.array([2**64 - 1], np.uint64), rng.normal(size=(2, 2)), rng.normal(size=(2, 2)))
    score = np.add.reduceat(sum(model.grams[c] for c in x.gram.T), x.gram_starts)[x.word] + model.entries[-1]
    total, chance, moves = 0, np.zeros((4, 2)), np.zeros((2, 2))
    for path in itertools.product((0, 1), repeat=4):
        weight = np.exp(sum(score[i, y] for i, y in enumerate(path)) + sum(model.moves[a, b] for a, b in itertools.pairwise(path)))
        total += weight
        for i, y in enumerate(path):
            chance[i, y] += weight
        for a, b in itertools.pairwise(path):
            moves[a, b] += weight
    found, expected = model.marginals(x)
    np.testing.assert_allclose(found, chance / total)
    np.testing.assert_allclose(expected, moves / total)


def test_a_language_with_only_long_texts_is_learned(spark):
    # Made-up texts.
    rows = [(f"{'the house and the garden ' * 50}{i}", "en") for i in range(5)] + [(f"das haus und der garten {i}", "de") for i in range(5)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), chars=200)
    assert model.languages == ["de", "en"]
