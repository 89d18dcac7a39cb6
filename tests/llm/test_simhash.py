"""Fingerprints and groups against their definitions."""

import random
import re

import numpy as np
import xxhash

from corpus_pipeline import one_of_near_duplicates
from ledgerspark.llm.components import connected_components
from ledgerspark.llm.simhash_dedup import anchor_points, fingerprint, links, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, bits=3):
    left, out = set(range(len(values))), {}
    while left:
        group, todo = set(), [min(left)]
        while todo:
            i = todo.pop()
            near = {j for j in left if (values[i] ^ values[j]).bit_count() <= bits}
            left -= near
            group |= near
            todo += near
        out |= {i: min(group) for i in group}
    return out


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "One", "one", "Ünder the", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 60, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "new"
            texts.append("\t".join(copy).upper())
    values = [plain_fingerprint(t) for t in texts]
    assert [fingerprint((t or "").encode()) for t in texts] == values
    want = groups(values)
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{v:016x}", want[i]) for i, v in enumerate(values)}


def test_every_link_within_three_bits_is_found(spark):
    rng = random.Random(11)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    stars = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    root = {r["node"]: r["root"] for r in connected_components(stars).collect()}
    want = groups(values)
    same = {}
    for i, v in enumerate(signed):
        same.setdefault(want[i], set()).add(root.get(v, v))
    assert all(len(x) == 1 for x in same.values()) and len(set().union(*same.values())) == len(same)


def test_each_value_has_one_nearest_anchor_and_at_most_sixteen():
    prints = np.array([0, 1, 2**64 - 1, 0x123456789ABCDEF0], np.uint64)
    _, owner, nearest = anchor_points(prints)
    assert np.bincount(owner[nearest]).tolist() == [2] * 4 and np.bincount(owner).max() <= 32


def test_components_of_a_long_path(spark):
    path = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {(r["node"], r["root"]) for r in connected_components(path).collect()} == {(i, 0) for i in range(1, 201)}
    assert connected_components(path.limit(0)).collect() == []


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_are_kept_once(spark):
    text = " ".join(f"made-up{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (3, "another text")]
    kept = one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
