"""Near-duplicate groups by SimHash, found at the anchor points of a covering code.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit in one of
their halves.  The perfect Hamming code of 31 bits covers each half (without its top bit):
every value lies within 1 bit of exactly one code word, its anchor.  So the values within
1 bit of a value all lie within 2 bits of its anchor.  Each fingerprint is sent to all
anchors within 2 bits, 16 at most in each half, and compared there with those whose own
anchor it is.  No link is missed, and the anchors are so many that their groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import pack, slices, split_by, tidy, unpack, utf8
from ledgerspark.llm.components import connected_components, local_roots
from ledgerspark.session import work_path

SHINGLE_WORDS = 3
MAX_BITS = 3
PAIRS = 2_000_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the hashes of its shingles.

    A-Z become lower case; words stand between ASCII white space.  A text of fewer words
    is one shingle; a text without words has the fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed long) of each document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(x, words) for x in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(run), "doc_id long, fingerprint long")


def anchor_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor within 2 bits of a half of each fingerprint: the anchor, the fingerprint's position, and if it is the nearest."""
    anchors, owners, nearest = [], [], []
    places = np.arange(32, dtype=np.uint64)
    flip = np.where(places > 0, np.uint64(1) << (places - np.uint64(places > 0)), np.uint64(0))
    for half in (0, 1):
        value = (prints >> np.uint64(32 * half)) & np.uint64(0x7FFFFFFF)
        syndrome = np.zeros(len(prints), np.int64)
        for place in range(1, 32):
            syndrome ^= np.where(value & flip[place], place, 0)
        # A code word's set places cancel out; flipping two places whose numbers give the syndrome leads to one.
        for place in range(32):
            other = syndrome ^ place
            use = np.flatnonzero((place < other) | ((syndrome == 0) & (place == 0)))
            anchors.append((value[use] ^ flip[place] ^ flip[other[use]]) | np.uint64(half << 31))
            owners.append(use)
            nearest.append(np.full(len(use), place == 0))
    return np.concatenate(anchors), np.concatenate(owners), np.concatenate(nearest)


def near_pairs(anchor: np.ndarray, value: np.ndarray, nearest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars of fingerprints that are linked at some anchor: a fingerprint and the root of its group."""
    order = np.lexsort((~nearest, anchor))
    anchor, value, nearest = anchor[order], value[order], nearest[order]
    distinct, node = np.unique(value, return_inverse=True)
    home = np.flatnonzero(nearest)
    first, last = np.searchsorted(anchor, anchor[home]), np.searchsorted(anchor, anchor[home], "right")
    home, first, size = home[last - first > 1], first[last - first > 1], (last - first)[last - first > 1]
    a = b = np.empty(0, np.int64)
    start, ends = 0, np.cumsum(size)
    while start < len(home):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        n = size[start:end]
        left = np.repeat(home[start:end], n)
        right = np.repeat(first[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        near = np.bitwise_count(value[left] ^ value[right]) <= bits
        root = local_roots(len(distinct), np.concatenate([a, node[left[near]]]), np.concatenate([b, node[right[near]]]))
        a = np.flatnonzero(root != np.arange(len(root)))
        b, start = root[a], end
    return distinct[a], distinct[b]


def links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``bits`` bits of each other, as stars rather than all pairs."""
    if bits > MAX_BITS:
        raise ValueError(f"the anchors guarantee {MAX_BITS} bits at most")
    shards = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            value = whole.column("fingerprint").to_numpy().view(np.uint64)
            anchor, owner, nearest = anchor_points(value)
            rows = [(s, pack(anchor=anchor[i], value=value[owner[i]], nearest=nearest[i])) for s, i in split_by(anchor % np.uint64(shards))]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], ["shard", "data"])

    def compare(shard: pa.Table) -> pa.Table:
        t = unpack(shard["data"].to_pylist())
        a, b = near_pairs(*(t[c].to_numpy() for c in ("anchor", "value", "nearest")), bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    spreads = prints.select("fingerprint").mapInArrow(tidy(spread), "shard int, data binary")
    return spreads.groupBy("shard").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; component_id is
    the smallest doc_id that links reach.  Equal fingerprints are grouped before anything is
    compared, so exact copies cost one row.  A null text counts as a text without words.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(firsts, bits)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    oldest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(oldest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark, root: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
