"""Stages of the pipeline and the whole run, on made-up documents."""

import random

import corpus_pipeline as P

PASSAGE = "this made-up passage of more than fifty bytes stands in several of the documents, word for word"
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, spans string, n_units string, others string"


def documents(spark, lang):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("wood", "stone", "river", "cloud", "light") for b in ("land", "work", "ward", "ing", "er", "s")]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(30)]
    texts += [texts[0], f"{texts[1][:200]} {PASSAGE} {texts[2][:150]}", f"{PASSAGE} woodland riverward", PASSAGE, None, "12 34"]
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "a", "b", "c", "d", "e") for i, t in enumerate(texts)], CLASHING), texts


def test_columns_stay_as_they_came(spark):
    for lang in ("en", None):
        docs, _ = documents(spark, lang)
        kept = P.known_language(spark, docs, "")
        rows = kept.collect()
        assert kept.columns == docs.columns and len(rows) == (34 if lang else 36)
        assert set(rows) <= set(docs.collect())


def test_passages_go_where_they_repeat(spark):
    docs, texts = documents(spark, "en")
    rows = {r.doc_id: r for r in P.no_repeated_passages(spark, docs.where("doc_id <> 30"), "").collect()}
    assert rows[5].text == texts[5] and rows[5][5:] == ("a", "b", "c", "d", "e")
    assert PASSAGE in rows[31].text and PASSAGE not in rows[32].text and 33 not in rows
    assert all(r.n_chars == len(r.text or "") for r in rows.values() if r.text)


def test_whole_run(spark, tmp_path):
    docs, texts = documents(spark, "en")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = texts[9]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = P.run(spark, str(tmp_path)).collect()
    # Gone: an item of the benchmark, a copy, a repeated passage, and texts without letters.
    assert {r.doc_id for r in rows} == set(range(34)) - {9, 30, 33}
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in rows)
