"""Remove long passages that earlier documents have already, with a family of suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.shared_passages import without_shared_passages

WINDOW_BYTES = 50
ANCHOR_BYTES = 20
BATCH = 200_000


class SuffixLevels:
    """A logarithmic index: sorted suffixes in levels whose sizes at least double.

    A new batch gets a suffix array of its own, which is scanned against each level in
    order; then it joins the levels, and levels of similar size merge.  Suffixes are kept
    to the length of the shortest match that counts, each once with its first document.
    Batches must come in order of their documents' ids.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """True for each suffix that a document with a smaller id has too."""
        order = np.argsort(suffixes)
        array, owner = suffixes[order], docs[order]
        first = np.flatnonzero(np.concatenate([[True], array[1:] != array[:-1]]))
        array, oldest = array[first], np.minimum.reduceat(owner, first)
        new = np.ones(len(array), bool)
        for level, owners in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            hit = level[at] == array
            oldest[hit] = owners[at[hit]]
            new &= ~hit
        seen = np.empty(len(suffixes), bool)
        seen[order] = np.repeat(oldest, np.diff(first, append=len(order))) < owner
        if new.any():
            self.merge(array[new], oldest[new])
        return seen

    def merge(self, array: np.ndarray, owners: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(array):
            level, older = self.levels.pop()
            array, owners = np.concatenate([level, array]), np.concatenate([older, owners])
            order = np.argsort(array, kind="stable")
            array, owners = array[order], owners[order]
        self.levels.append((array, owners))


def earlier_suffixes(snippets: list[bytes], docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Snippet and offset of every ``window`` bytes that a document with a smaller id has too."""
    levels, which, offset = SuffixLevels(), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes = np.array([len(x) for x in snippets], np.int64)
    counts = np.maximum(sizes - window + 1, 0)
    cuts = np.searchsorted(np.cumsum(counts), np.arange(BATCH, counts.sum() + BATCH, BATCH))
    start = 0
    for end in (np.unique(cuts) + 1).tolist():
        n = counts[start:end]
        if n.any():
            text = np.frombuffer(b"".join(snippets[start:end]), np.uint8)
            own = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin = np.cumsum(sizes[start:end]) - sizes[start:end]
            suffixes = np.lib.stride_tricks.sliding_window_view(text, window)[begin[own] + at].view(f"S{window}").ravel()
            seen = levels.add(suffixes, docs[start:end][own])
            which.append(start + own[seen])
            offset.append(at[seen])
        start = end
    return np.concatenate(which), np.concatenate(offset)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES, shards: int | None = None) -> DataFrame:
    """Each document without every byte of a ``window``-byte string that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; strings are judged on the texts as given, not on
    what is left of them.  Adds n_units (bytes), kept (binary) and spans.  See
    :func:`~ledgerspark.llm.shared_passages.without_shared_passages` for nulls and copies.
    """
    return without_shared_passages(docs, "byte", window, min(ANCHOR_BYTES, (window + 1) // 2), earlier_suffixes, shards)


def repeated_passages(spark, root: str) -> DataFrame:
    """Size of each document before and after its repeated passages are removed, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        (F.col("n_units") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
