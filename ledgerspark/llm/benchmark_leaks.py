"""Find benchmark items in documents: SimHash of item-sized windows, then exact similarity.

A window is as long as the item it may hold.  Only windows that share a shingle with some
item can be similar to it, so only they get a fingerprint.  Items whose fingerprints lie
within ``RADIUS`` bits of a window's are found by blocks: of 8 blocks, one differs in at
most a fraction of the radius, so looking up its close values finds every such item.  These
candidates are then compared shingle by shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import slices, tidy, utf8
from ledgerspark.llm.shared_passages import mix, rolling, word_units

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
ITEM_BYTES = 32 << 20
FOUND = "doc_id long, item_id long, start_word int, end_word int, similarity double"


def shingles(values: np.ndarray, words: int) -> np.ndarray:
    """A hash for each ``words`` consecutive words; fewer words are one shingle."""
    return mix(rolling(values, min(words, len(values)))) if len(values) else values


def simhashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every ``width`` consecutive shingles."""
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(ones, axis=0)])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all fingerprints within a radius: they agree with the query in one of 8 blocks, up to radius / 8 bits."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        self.masks = [sum(1 << b for b in bits) for n in range(radius // 8 + 1) for bits in combinations(range(8), n)]
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(8)]
        for i, blocks in enumerate(prints.view(np.uint8).reshape(-1, 8).tolist()):
            for table, value in zip(self.blocks, blocks, strict=True):
                table.setdefault(value, []).append(i)

    def near(self, print_: np.uint64) -> list[int]:
        blocks = np.array([print_]).view(np.uint8).tolist()
        found = {i for table, value in zip(self.blocks, blocks, strict=True) for mask in self.masks for i in table.get(value ^ mask, ())}
        return [i for i in found if int(self.prints[i] ^ print_).bit_count() <= self.radius]


class Items:
    """Benchmark items by their number of words."""

    def __init__(self, ids: list[int], texts: list[bytes], words: int) -> None:
        values, counts = word_units([x.lower() for x in texts])
        ends, self.words = np.cumsum(counts), words
        self.ids, self.shingles, by_size, holders = [], [], {}, {}
        for item, end, count in zip(ids, ends.tolist(), counts.tolist(), strict=True):
            if count:
                hashes = shingles(values[end - count : end], words)
                by_size.setdefault(count, []).append(len(self.ids))
                for h in hashes.tolist():
                    holders.setdefault((min(count, words), h), set()).add(count)
                self.ids.append(item)
                self.shingles.append(Counter(hashes.tolist()))
        self.sizes = holders  # of the items that hold a shingle, by the shingle's words and hash
        self.known = {n: np.array(sorted(h for m, h in holders if m == n), np.uint64) for n in {m for m, _ in holders}}
        self.index = {}
        for count, members in by_size.items():
            prints = [simhashes(np.array(list(self.shingles[i].elements()), np.uint64), self.shingles[i].total())[0] for i in members]
            self.index[count] = (members, HammingIndex(np.array(prints, np.uint64), RADIUS))

    def find(self, values: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, float]]:
        """Item, first word, end and similarity of the window most like each item that is similar enough."""
        places: dict[int, list[int]] = {}
        for words, known in self.known.items():
            if len(values) >= words:
                hashes = shingles(values, words)
                for at in np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes).tolist():
                    for size in self.sizes[words, int(hashes[at])]:
                        places.setdefault(size, []).append(at)
        best: dict[int, tuple[float, int, int]] = {}
        for size, shared in places.items():
            width, words = min(size, len(values)), min(size, self.words)
            if width < words:
                continue
            hashes = shingles(values, words)
            members, index = self.index[size]
            near = np.zeros(len(values) - width + 2, np.int64)
            for at in shared:  # every window that holds the shingle
                near[max(0, at + words - width)] += 1
                near[min(at, len(values) - width) + 1] -= 1
            for start in np.flatnonzero(np.cumsum(near)).tolist():
                own = hashes[start : start + width - words + 1]
                count = None
                for i in index.near(simhashes(own, len(own))[0]):
                    count = count or Counter(own.tolist())
                    both = (count & self.shingles[members[i]]).total()
                    like = both / (count.total() + self.shingles[members[i]].total() - both)
                    if like >= similarity and like > best.get(members[i], (0.0,))[0]:
                        best[members[i]] = (like, start, start + width)
        for item, (like, start, end) in best.items():
            yield self.ids[item], start, end, like


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Each document that holds a benchmark item, with the item, the window's words and the similarity.

    Similarity is that of the two multisets of ``words``-word shingles: what they share over
    what either has.  A-Z count as lower case.  Items without words match nothing, items of
    fewer words match whole.  Of several similar windows the most similar is reported, the
    first of equal ones.  Null ids and texts are left out; repeated items count once.

    The benchmark is sent to the executors in parts of about ``item_bytes``; every part is
    held against all documents.
    """
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(parts := size // item_bytes + 1):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        leaks = docs.mapInArrow(tidy(search([x["item_id"] for x in rows], [x["text"].encode() for x in rows], words, similarity)), FOUND)
        found = leaks if found is None else found.union(leaks)
    return found


def search(ids: list[int], texts: list[bytes], words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, texts, words)
        every = {n: known for n, known in items.known.items()}
        for batch in slices(batches):
            values, counts = word_units([x.lower() for x in utf8(batch.column("text"))])
            ends = np.cumsum(counts)
            hit = np.zeros(len(counts), bool)
            for n, known in every.items():
                if len(values) >= n:
                    hashes = shingles(values, n)
                    at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
                    hit[np.searchsorted(ends, at, "right")] = True
            rows = [(doc, *found) for doc, end, count in zip(batch.column("doc_id").filter(pa.array(hit)).to_pylist(), ends[hit], counts[hit], strict=True) for found in items.find(values[end - count : end], similarity)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()), strict=True)], ["doc_id", "item_id", "start_word", "end_word", "similarity"])

    return run


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
