"""Language identification with a linear-chain conditional random field over words.

Each word scores for each language by its letter runs (those at its edges are its affixes)
and by a lexicon of frequent words; learned transitions tie neighbours together.  Forward-
backward gives every word a probability for each language, so text that switches language
is labelled word by word, and a document by the mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import gather, slices, tidy, utf8
from ledgerspark.llm.shared_passages import find_words, mix, rolling, word_hashes

TRAINING_ROWS = 300  # for each language
TRAINING_CHARS = 20_000
PARTS = 32
FEATURE_BITS = 17
GRAMS = (2, 3, 4)
LEXICON_COUNT = 5
CHAIN = 64
STEPS = 20
UNKNOWN = "und"


@dataclass
class Chains:
    """The words of some texts: distinct ones with their features, and chains of up to ``CHAIN`` words of one text."""

    counts: np.ndarray
    words: np.ndarray
    word: np.ndarray
    gram: np.ndarray
    gram_starts: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Chains:
        data, starts, ends, counts = find_words([x.lower() for x in texts])
        words, at, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = ends[at] - starts[at] + 2  # with the white space on both sides, which marks the affixes
        letters = gather(np.where(data < 33, 32, data), starts[at] - 1, sizes).astype(np.uint64) + np.uint64(1)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = np.repeat(sizes, sizes) - place
        gram = np.full((len(letters), len(GRAMS)), 1 << FEATURE_BITS)
        for i, n in enumerate(GRAMS):
            if len(letters) >= n:
                hashes = (mix(rolling(letters, n) + np.uint64(n)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                gram[: len(hashes), i] = np.where(left[: len(hashes)] >= n, hashes, 1 << FEATURE_BITS)
        chains = -(-counts // CHAIN)
        text = np.repeat(np.arange(len(counts)), chains)
        nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
        start = (np.cumsum(counts) - counts)[text] + nth * CHAIN
        return cls(counts, words, word, gram, np.cumsum(sizes) - sizes, start, np.minimum(counts[text] - nth * CHAIN, CHAIN), text)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """The words' values by chain and place; what lies behind a chain's end repeats a word."""
        return values[np.minimum(self.start[:, None] + np.arange(CHAIN), len(self.word) - 1)]


@dataclass
class Model:
    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    moves: np.ndarray

    def in_lexicon(self, words: np.ndarray) -> np.ndarray:
        """The row of each word in the lexicon; the last row is for words that aren't there."""
        at = np.minimum(np.searchsorted(self.lexicon, words), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words, at, len(self.lexicon))

    def marginals(self, x: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and the expected number of moves between languages."""
        score = np.add.reduceat(sum(self.grams[column] for column in x.gram.T), x.gram_starts) + self.entries[self.in_lexicon(x.words)]
        chance = x.spread(np.exp(score - score.max(axis=1, keepdims=True))[x.word]).transpose(1, 0, 2).copy()
        move = np.exp(self.moves)
        forward = np.empty_like(chance)
        forward[0] = chance[0]
        for t in range(CHAIN):
            if t:
                forward[t] = forward[t - 1] @ move * chance[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        backward, expected, both = np.ones_like(chance[0]), np.zeros_like(move), np.empty_like(chance)
        for t in reversed(range(CHAIN)):
            both[t] = forward[t] * backward
            both[t] /= both[t].sum(axis=1, keepdims=True)
            if t:
                after = np.where((x.length > t)[:, None], chance[t] * backward, 0)
                before = after @ move.T
                inside = (x.length > t)[:, None]
                weight = (forward[t - 1] * before).sum(axis=1, keepdims=True)
                expected += move * ((forward[t - 1] / np.where(inside, weight, 1)).T @ after)
                backward = np.where(inside, before / np.maximum(before.sum(axis=1, keepdims=True), 1e-300), 1)
        return both.transpose(1, 0, 2)[np.arange(CHAIN) < x.length[:, None]], expected


def fit(texts: list[bytes], language: list[str]) -> Model:
    """Maximise the likelihood of the texts' languages, each word of a text being in its language."""
    languages = sorted(set(language))
    x, n = Chains.of(texts), len(languages)
    truth = np.repeat(np.array([languages.index(y) for y in language]), x.counts)
    lexicon = np.append(x.words[np.bincount(x.word) >= LEXICON_COUNT], np.uint64(2**64 - 1))
    model = Model(languages, np.zeros(((1 << FEATURE_BITS) + 1, n)), lexicon, np.zeros((len(lexicon) + 1, n)), np.zeros((n, n)))
    observed = np.diag(np.bincount(truth[np.minimum(x.start, len(truth) - 1)], x.length - 1, n))
    owner = np.repeat(np.arange(len(x.words)), np.diff(x.gram_starts, append=len(x.gram)))
    entry = model.in_lexicon(x.words)
    sums = [np.zeros_like(a) for a in (model.grams, model.entries, model.moves)]
    for _ in range(STEPS):
        chance, expected = model.marginals(x)
        chance[np.arange(len(truth)), truth] -= 1
        by_word = -np.stack([np.bincount(x.word, chance[:, k], len(x.words)) for k in range(n)], axis=1)
        spread = [np.bincount(x.gram.ravel(), np.repeat(by_word[owner, k], len(GRAMS)), len(model.grams)) for k in range(n)]
        slopes = [np.stack(spread, axis=1), np.stack([np.bincount(entry, by_word[:, k], len(model.entries)) for k in range(n)], axis=1), observed - expected]
        for weight, slope, total, rate in zip((model.grams, model.entries, model.moves), slopes, sums, (0.1, 0.1, 0.1), strict=True):
            total += slope**2
            weight += rate * slope / np.sqrt(total + 1e-6)
        model.grams[-1] = model.entries[-1] = 0
    return model


def train_language_model(docs: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> Model | None:
    """A model of the ``lang`` values of ``docs``, from ``rows`` distinct texts of each.

    Of a longer text, the first ``chars`` characters are learned from.
    Copies of a text count once, and a rare language gets as many rows as a common one if it
    has them.  The rows are picked by a hash of their text, so the same table gives the same
    model.  None where no text has a label.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(F.substring("text", 1, chars).alias("text"), "lang")
    usable = labelled.filter(has_letter()).withColumn("hash", F.xxhash64("text"))
    picked = usable.select("lang", "hash").distinct()
    # First within parts of each language, so that no task ranks all texts of a common one.
    for keys in (["lang", F.pmod("hash", F.lit(PARTS))], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        picked = picked.withColumn("nth", nth).filter(F.col("nth") <= rows).drop("nth")
    texts = usable.join(F.broadcast(picked), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    sample = sorted((x["hash"], x["lang"], x["text"]) for x in texts.collect())
    return fit([text.encode() for _, _, text in sample], [lang for _, lang, _ in sample]) if sample else None


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with lang_pred, score, certainty and lang_spans.

    score is the mean probability of lang_pred over the text's words; certainty is the mean
    of each word's highest probability, which is high for mixed texts too.  lang_spans are the
    stretches of words in one language: start, end and lang.  A text that is null or has no
    letter is ``und`` with a score and certainty of 0 and no spans, as is every text without a model.
    Columns of these names are replaced, others pass through.
    """
    docs = docs.drop("lang_pred", "score", "certainty", "lang_spans").withColumn("lang_pred", F.when(~has_letter() | F.lit(model is None), UNKNOWN))
    schema = docs.withColumns({"score": F.lit(0.0), "certainty": F.lit(0.0), "lang_spans": F.expr("cast(null as array<struct<start: int, end: int, lang: string>>)")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            live = batch.column("lang_pred").is_null().to_numpy(zero_copy_only=False)
            texts = [x if ok else b"" for x, ok in zip(utf8(batch.column("text")), live, strict=True)]
            best, score, certainty = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            ends, spans = np.zeros(len(texts) + 1, np.int32), pa.array([], pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
            if live.any():
                x = Chains.of(texts)
                chance, _ = model.marginals(x)
                first = np.cumsum(x.counts) - x.counts
                mean = np.add.reduceat(chance, first[live]) / x.counts[live, None]
                best[live], score[live] = np.array(model.languages, object)[mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)
                certainty[live] = np.clip(np.add.reduceat(chance.max(axis=1), first[live]) / x.counts[live], 0, 1)
                text, word = np.repeat(np.arange(len(texts)), x.counts), chance.argmax(axis=1)
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])]))
                start, end = new - first[text[new]], np.append(new[1:], len(word)) - first[text[new]]
                spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(model.languages).take(pa.array(word[new]))], ["start", "end", "lang"])
                ends = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"lang_pred": pa.array(best, pa.string()), "score": pa.array(score), "certainty": pa.array(certainty), "lang_spans": pa.ListArray.from_arrays(ends, spans)}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(tidy(run), schema)


def held_out() -> Column:
    """True for the fourth of all documents that models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of each document, by a model trained without the held-out fourth."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_language_model(docs.filter(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
