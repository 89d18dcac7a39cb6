"""Quality statistics against their definitions, and the trees' constraints."""

import random
import re

import numpy as np

from ledgerspark.llm.boosted_trees import train
from ledgerspark.llm.quality_rules import judge_quality


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def made_up_documents():
    """Invented good and bad texts with labels."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 7) for _ in range(rng.randrange(25, 90))]
        good = i % 3 > 0
        text = " ".join(words if good else [w.upper() + "!!" for w in words])
        rows.append((i, text, int(good)))
    odd = [None, "", "é ü\n\né ü\n \n", "one two " * 12, "x|y <b>\n" * 30, "few words here"]
    return rows + [(1000 + i, t, None) for i, t in enumerate(odd)]


def test_statistics_and_verdicts(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality long")
    found = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    for i, text, quality in rows:
        r, want = found[i], plain_statistics(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        if quality is not None:
            assert r["kept"] == bool(quality)
    unlabelled = judge_quality(docs, labels.limit(0)).filter("kept = base_failed").count()
    assert unlabelled == 0 and judge_quality(docs.limit(0), labels).count() == 0


def test_constrained_features_only_lower_the_score():
    rng = np.random.default_rng(1)
    rows = rng.random((2000, 3))
    yes = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) + 0.2 * rng.random(2000) < 0.6).astype(float)
    trees = train(rows, yes, np.array([-1, -1, 0]))
    assert ((trees.score(rows) > 0.5) == yes).mean() > 0.8
    for feature in (0, 1):
        grid = np.repeat(rows[:50, None], 40, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 40)
        assert (np.diff(trees.score(grid.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()
