"""Every order of the filters applied one after another, on made-up documents."""

import random
from collections import defaultdict
from itertools import permutations

from ledgerspark.llm.filter_audit import FILTERS, audit_filters, filter_cells

BLANKS = " \t\n\x0b\x0c\r"


def fails(docs):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for i, text, _ in docs:
        text = text or ""
        words = "".join(" " if c in BLANKS else c for c in text).split(" ")
        words = [x for x in words if x]
        capitals = sum("A" <= c <= "Z" for c in text)
        out[i] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": first[text] < i}
    return out


def brute_force(docs, labels):
    failed, rows, total = fails(docs), {}, defaultdict(int)
    for part in {lang or "" for _, _, lang in docs}:
        for order in permutations(FILTERS):
            left = every = [i for i, _, lang in docs if (lang or "") == part]
            for step, x in enumerate(order, 1):
                gone = [i for i in left if failed[i][x]]
                redundant = sum(failed[i][x] for i in every) - len(gone)
                alone = sum(failed[i][x] and sum(failed[i].values()) == 1 for i in every)
                left = [i for i in left if not failed[i][x]]
                total[part, x] += len(gone)
                rows[part, "".join(order), step] = (len(left), len(gone), redundant, alone, sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_equals_every_order_applied_in_turn(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["word", "Ärger", "x#", "ABC", "tail end", "b", f"w{rng.random()}"][k:]) for _ in range(n)) for n in (3, 150, 199, 200, 260) for k in (0, 3, 5, 6) for _ in range(3)]
    docs = [(i, rng.choice([*texts, None, "", " \n"]), rng.choice(["en", "fr", None, ""])) for i in range(-5, 200)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(-5, 150)}
    cells = filter_cells(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                         spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    rows = audit_filters(cells).collect()
    assert len(rows) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == brute_force(docs, labels)


def test_no_documents(spark):
    cells = filter_cells(spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit_filters(cells).collect() == []
