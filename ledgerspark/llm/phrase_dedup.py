"""Remove phrases that earlier documents have already, located by Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.shared_passages import without_shared_passages

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
PHRASES = 100_000
LETTERS = 0x10F000 - 0xE000


def earlier_phrases(snippets: list[bytes], docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Snippet and offset of every ``window`` words that a document with a smaller id has too.

    Each distinct word becomes one letter, so the automata run over words and stay small.
    Phrases seen in two documents are confirmed and compiled, a bounded number at a time,
    with the first document that has them; then all snippets stream through.
    """
    letters: dict[bytes, str] = {}
    lines = []
    for snippet in snippets:
        lines.append("".join([letters.get(w) or letters.setdefault(w, chr(0xE000 + len(letters))) for w in snippet.split()]))
    first: dict[str, int] = {}
    confirmed: dict[str, int] = {}
    for line, doc in zip(lines, docs.tolist(), strict=True):
        for i in range(len(line) - window + 1):
            phrase = line[i : i + window]
            if (owner := first.setdefault(phrase, doc)) < doc:
                confirmed[phrase] = owner
    found, phrases = [], list(confirmed.items())
    for start in range(0, len(phrases), PHRASES):
        automaton = ahocorasick.Automaton()
        for phrase, owner in phrases[start : start + PHRASES]:
            automaton.add_word(phrase, owner)
        automaton.make_automaton()
        for which, (line, doc) in enumerate(zip(lines, docs.tolist(), strict=True)):
            found += [(which, end - window + 1) for end, owner in automaton.iter(line) if owner < doc]
    found.sort()
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS, shards: int | None = None) -> DataFrame:
    """Each document without every word of a ``window``-word phrase that also starts in an earlier document.

    Words are what stands between ASCII white space, unchanged.  Earlier means a smaller
    ``doc_id``; phrases are judged on the texts as given.  Adds n_units (words),
    kept (UTF-8, words joined by one space) and spans.  See
    :func:`~ledgerspark.llm.shared_passages.without_shared_passages` for nulls and copies.
    """
    return without_shared_passages(docs, "word", window, min(ANCHOR_WORDS, (window + 1) // 2), earlier_phrases, shards)


def repeated_phrases(spark, root: str) -> DataFrame:
    """Words of each document before and after its repeated phrases are removed, and a digest of the rest."""
    found = remove_repeated_phrases(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("n_units").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
