"""Repeated lines against a brute-force version on made-up documents."""

import hashlib
import random
from collections import defaultdict

from ledgerspark.llm.line_dedup import BLANKS, Runs, drop_repeated_lines

NOTICE = "All rights reserved by the made-up example company."


def brute_force(docs, length=40, documents=5):
    lines = {i: [(x, "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip(BLANKS))) for x in (t or "").split("\n")] for i, t in docs}
    where = defaultdict(set)
    for i, of_doc in lines.items():
        for _, key in of_doc:
            where[key].add(i)
    dropped = {k: max(x) for k, x in where.items() if len(k) >= length and len(x) >= documents}
    return {i: (len(x), sum(dropped.get(k, i) != i for _, k in x), "\n".join(y for y, k in x if dropped.get(k, i) == i)) for i, x in lines.items()}


def test_equals_brute_force(spark):
    rng = random.Random(1)
    # Long lines that some documents share, with odd blanks, cases and lengths of exactly the limit.
    common = [NOTICE, NOTICE.upper() + " \t", "\x0b" + NOTICE, "x" * 40, "x" * 39, "Ä" * 40, "ä" * 40, "é" * 39, "one more line that a few of the documents have in common", "", " "]
    docs = [(i, "\n".join(rng.choice([*common, f"a line that only document {i} has, number {rng.random()}"]) for _ in range(rng.randrange(12)))) for i in range(-20, 60)]
    docs += [(100, None), (101, "\n" * 7), (102, "\n".join([NOTICE] * 2000 + ["end"]))]
    table = spark.createDataFrame([(i, t, "mine", b"mine") for i, t in docs], "doc_id long, text string, lines string, key binary")
    found = {r.doc_id: tuple(r)[1:] for r in drop_repeated_lines(table).collect()}
    assert found == brute_force(docs)
    assert sum(x[1] for x in found.values()) > 50


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = [(1, NOTICE), (1, NOTICE), (2, NOTICE), (2, "other\n" + NOTICE), (None, NOTICE), (None, NOTICE + "\nx")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(table).collect())
    found = [(r.doc_id, r.kept) for r in drop_repeated_lines(table, least_documents=3).collect()]
    assert sorted(found, key=str) == sorted([(1, ""), (1, ""), (2, NOTICE), (2, "other\n" + NOTICE), (None, ""), (None, "x")], key=str)
    assert drop_repeated_lines(table.filter("doc_id > 5")).collect() == []


def test_only_texts_that_lose_lines_are_moved(spark):
    # Made-up documents, those with the largest ids first; the last 40 share a notice.
    docs = [(i, NOTICE if i < 40 else f"a line that only document {i} has, and no other one") for i in reversed(range(400))]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in rows} == brute_force(docs)
    # Rows that are moved to be merged come in ascending order.
    last = [r.doc_id for r in rows][-300:]
    assert last == sorted(last, reverse=True)


def test_lists_of_dropped_lines_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"{NOTICE}\n" * 50) for i in range(20)], "doc_id long, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert [x for x in plan.splitlines() if "SortMergeJoin" in x and "_doc" in x]


def test_runs_hold_each_key_once_and_are_merged(spark):
    runs = Runs(spark)
    for i in range(4):
        keys = [(hashlib.md5(str(k).encode()).digest(), 1, 9 - i) for k in range(i * 2, i * 2 + 5)]
        known = runs.add(spark.createDataFrame(keys, "key binary, docs long, last long"))
        assert (known.count() if known else 0) == (3 if i else 0)
    assert [len(x) for x in runs.levels] == [1, 1]
    rows = [r for run in runs.tables() for r in run.collect()]
    assert len(rows) == len({bytes(r.key) for r in rows}) == 11
    runs.remove([name for level in runs.levels for name in level])
