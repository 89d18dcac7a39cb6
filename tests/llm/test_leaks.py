"""Benchmark items in documents against a search over all windows."""

import random
from collections import Counter

from ledgerspark.llm.benchmark_leaks import find_leaks


def similarity(a, b, n=5):
    cut = lambda w: Counter(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1)))
    a, b = cut(a), cut(b)
    return (a & b).total() / (a | b).total()


def test_leaks_match_all_windows(spark):
    rng = random.Random(9)
    some = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [some(n) for n in (30, 30, 45, 60, 3)]
    items.append(list(items[0]))
    docs = [some(200) for _ in range(10)]
    for item in items:
        docs += [some(40) + item + some(9), item, some(5) + item[:-1] + ["new"] + some(5), item[2:] + some(20), some(9) + item[: len(item) // 2] + some(40)]
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            n = min(len(item), len(doc))
            if len(item) < 5:
                best = max(float(doc[s : s + len(item)] == item) for s in range(len(doc) - n + 1)) if len(doc) >= len(item) else 0
            else:
                best = max(similarity(doc[s : s + n], item) for s in range(len(doc) - n + 1))
            if best >= 0.8:
                want[d, i] = best
    table = spark.createDataFrame([(d, " ".join(x).upper()) for d, x in enumerate(docs)] + [(900, None), (901, ""), (None, "x")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, "  ".join(x)) for i, x in enumerate(items)] * 2 + [(77, None), (78, " "), (None, "y")], "item_id long, text string")
    for part in (1 << 20, 300):
        found = find_leaks(table, bench, item_bytes=part).collect()
        assert len(found) == len(want) and {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
    assert find_leaks(table, bench.limit(0)).count() == 0 and find_leaks(table.limit(0), bench).count() == 0
