"""Align the tokens of two tokenizers on the same texts, and count which tokens end together.

Offsets where a token of both ends cut a text's tokens into groups.  A text is cut into
ranges of bytes; a range has the tokens that end in it.  Its first group may have begun
earlier and its last one may go on, so ranges are fragments: an open group, closed ones, and
an open one.  Joining neighbours closes what was open between them.  This is associative, so
the fragments of a very long text come from many tasks and are joined in a tree.

Neither tokenizer joins a blank or a line feed to what precedes it.  Text between such places
is encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import gather, slices, tidy, tidy_group
from ledgerspark.llm.byte_bpe import field
from ledgerspark.session import stage

RANGE_CHARS = 1 << 15
JOINED_AT_ONCE = 16
KNOWN_UNITS = 150_000
# Pairs with more than one link in so many are broadcast; there can't be more such pairs.
COMMON_PAIRS = 1 << 17

UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+\Z")
CUT = re.compile(r"(?<=\S)(?=[ \n])")
LAST_CUT = re.compile(r"(?s:.*)\S(?=[ \n])")

COUNTS = ("n_a", "n_b", "n_groups")
FRAGMENT = "row long, doc_id long, part int, n_a long, n_b long, n_groups long, groups binary, open boolean, valid boolean, pairs array<long>, times array<long>"


class Tokenizer:
    """Ids of a text's units, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(x) for x in tokens], np.int64)


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer file; special tokens' strings are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer as Model
    from tokenizers.pre_tokenizers import ByteLevel

    model = Model.from_file(path)
    model.encode_special_tokens = True
    # Printable characters stand for their own bytes, the rest for those left, in order.
    own = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    tokens = [bytes(byte.get(c, 0) for c in model.id_to_token(i) or "") for i in range(model.get_vocab_size())]
    return Tokenizer(lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)], tokens)


def pieces(path: str) -> Tokenizer:
    """A sentencepiece model, given texts that already have its leading blank."""
    with open(path, "rb") as file:
        # A normaliser setting at the end counts more than the file's own: add no blank.
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read() + field(3, field(3, 0)))
    names = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())]
    if any(CUT.search(x) for x in names):
        raise ValueError(f"{path} has pieces with a blank after another character")
    tokens = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.encode() for i, x in enumerate(names)]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)


class Units:
    """The two tokenizers' ids of each unit seen before, up to a bound."""

    def __init__(self, both: tuple[Tokenizer, Tokenizer]) -> None:
        self.both = both
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.valid = np.empty(0, bool)
        self.ids = [np.empty(0, np.int64)] * 2
        self.sizes = [np.empty(0, np.int64)] * 2

    def learn(self, units: list[str]) -> np.ndarray:
        """Rows of the units; one whose tokens don't give its bytes again is not valid and has none."""
        if len(self.rows) > KNOWN_UNITS:
            self.forget()
        new = [x for x in dict.fromkeys(units) if x not in self.rows]
        if new:
            found = [t.encode(new) for t in self.both]
            same = [all(x) for x in zip(*map(self.gives_back, self.both, found, [new, new]), strict=True)]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.valid = np.concatenate([self.valid, same])
            for k, ids in enumerate(found):
                ids = [x if ok else [] for x, ok in zip(ids, same, strict=True)]
                self.ids[k] = np.concatenate([self.ids[k], np.array([i for x in ids for i in x], np.int64)])
                self.sizes[k] = np.concatenate([self.sizes[k], [len(x) for x in ids]]).astype(np.int64)
        return np.fromiter(map(self.rows.__getitem__, units), np.int64, len(units))

    @staticmethod
    def gives_back(tokenizer: Tokenizer, found: list[list[int]], units: list[str]) -> list[bool]:
        """Whether each unit's tokens have its bytes; most often all have, which one comparison tells."""
        written = [b"".join(map(tokenizer.tokens.__getitem__, ids)) for ids in found]
        if b" ".join(written) == " ".join(units).encode():
            return [True] * len(units)
        return [x == y.encode() for x, y in zip(written, units, strict=True)]

    def tokens(self, k: int, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes[k]
        return gather(self.ids[k], (np.cumsum(sizes) - sizes)[rows], sizes[rows])


class Numbers:
    """Decimal numbers up to a bound, each with one more byte for a separator."""

    def __init__(self, bound: int) -> None:
        texts = [b"%d," % i for i in range(bound)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes


def per(which: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(which, minlength=n)


def align(units: Units, numbers: Numbers, texts: list[str], lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
    """Fragments of texts (each from a cut to a cut) with the tokens that end after byte ``lo`` and up to ``hi``."""
    found = [UNIT.findall(x) for x in texts]
    n, rows = len(texts), units.learn([x for u in found for x in u])
    text_of_unit = np.repeat(np.arange(n), [len(x) for x in found])
    valid = per(text_of_unit[~units.valid[rows]], n) == 0
    ids, ends, text = [], [], []
    for k, tokenizer in enumerate(units.both):
        i, where = units.tokens(k, rows), np.repeat(text_of_unit, units.sizes[k][rows])
        end = np.cumsum(tokenizer.sizes[i])
        sizes = np.bincount(where, tokenizer.sizes[i], n).astype(np.int64)
        start = (np.cumsum(sizes) - sizes)[where]
        inside = (end - start > lo[where]) & (end - start <= hi[where]) & valid[where]
        ids.append(i[inside])
        ends.append(end[inside])
        text.append(where[inside])
    together = np.intersect1d(*ends, assume_unique=True)
    # A group ends where tokens end together, or with its text; numbers of both only rise, so their sum tells groups apart.
    group = [np.searchsorted(together, e) + t for e, t in zip(ends, text, strict=True)]
    count = [per(g, len(together) + n) for g in group]
    before = [np.cumsum(c) for c in count]
    place = [np.arange(len(group[0])) + (before[1] - count[1])[group[0]], np.arange(len(group[1])) + before[0][group[1]]]
    items, marks = np.empty(len(ids[0]) + len(ids[1]), np.int64), np.empty(len(ids[0]) + len(ids[1]), np.uint8)
    for k, mark in enumerate(b"|;"):
        last = np.append(group[k][1:] != group[k][:-1], True)[: len(group[k])]
        items[place[k]], marks[place[k]] = ids[k], np.where(last, mark, ord(","))
    written = gather(numbers.text, numbers.starts[items], numbers.sizes[items])
    stops = np.cumsum(numbers.sizes[items])
    written[stops - 1] = marks
    offsets = np.append(0, stops)[np.append(0, np.cumsum(per(text[0], n) + per(text[1], n)))]
    data, groups, is_open = written.tobytes(), [], []
    linked = [np.isin(e, together, assume_unique=True) for e in ends]
    links, n_a, n_b = per(text[0][linked[0]], n), per(text[0], n), per(text[1], n)
    last_end = [np.append(-1, e)[np.cumsum(c)] for e, c in zip(ends, (n_a, n_b), strict=True)]
    for i in range(n):
        x = data[offsets[i] : offsets[i + 1]]
        unclosed = bool(n_a[i] + n_b[i]) and (last_end[0][i] != last_end[1][i] or not n_a[i] or not n_b[i])
        if unclosed and b"|" not in x[x.rfind(b";", 0, -1) + 1 :]:
            at = x.rfind(b";", 0, -1) + 1
            x = x[:at] + b"|" + x[at:]
        groups.append(x.removesuffix(b";"))
        is_open.append(unclosed)
    pair = ids[0][linked[0]] << 32 | ids[1][linked[1]]
    names, code = np.unique(pair, return_inverse=True)
    codes, times = np.unique(text[0][linked[0]] * max(len(names), 1) + code, return_counts=True)
    starts = np.searchsorted(codes, np.arange(n + 1) * max(len(names), 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(links), "groups": pa.array(groups, pa.binary()),
        "open": pa.array(is_open, pa.bool_()), "valid": pa.array(valid),
        "pairs": pa.ListArray.from_arrays(starts, pa.array(names[codes % max(len(names), 1)] if len(names) else codes)),
        "times": pa.ListArray.from_arrays(starts, pa.array(times.astype(np.int64))),
    })


def join_groups(left: tuple[bytes, bool], right: tuple[bytes, bool]) -> tuple[bytes, bool]:
    """Groups of two neighbouring ranges as those of one; each comes with whether its last group is open."""
    (a, a_open), (b, b_open) = left, right
    if not a or not b:
        return (b, b_open) if not a else (a, a_open)
    if not a_open:
        return a + b";" + b, b_open
    rest, mark, tail = a.rpartition(b";")
    head, more, others = b.partition(b";")
    sides = [b",".join(filter(None, x)) for x in zip(tail.split(b"|"), head.split(b"|"), strict=True)]
    return rest + mark + b"|".join(sides) + more + others, b_open


def ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of about ``size`` characters.

    Each comes as the text from the last cut before it to the first one after it, with the
    bytes at which the range starts and ends in that.  A range without a cut goes on to the next.
    """
    begin = lo = 0
    while lo < len(text):
        hi = min(lo + size, len(text))
        after, last = CUT.search(text, hi), LAST_CUT.match(text, lo, hi + 1)
        end = after.start() if after else len(text)
        if not last:
            hi = end
        yield text[begin:end], len(text[begin:lo].encode()), len(text[begin:hi].encode())
        begin, lo = last.end() if last else hi, hi


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for row, doc, text in zip(*(batch.column(k).to_pylist() for k in ("row", "doc_id", "text")), strict=True):
            for part, (x, lo, hi) in enumerate(ranges(" " + text)):
                yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int64()), "doc_id": pa.array([doc], pa.int64()), "part": pa.array([part], pa.int32()), "text": [x], "lo": [lo], "hi": [hi]})


def join_fragments(group: pa.Table) -> pa.Table:
    """The fragments of neighbouring ranges of one text as one."""
    rows = group.sort_by("part").to_pylist()
    groups, is_open = reduce(join_groups, ((x["groups"], x["open"]) for x in rows))
    first = {k: rows[0][k] for k in ("row", "doc_id")} | {"part": rows[0]["part"] // JOINED_AT_ONCE}
    sums = {k: sum(x[k] for x in rows) for k in COUNTS[:2]} | {"n_groups": sum(x["n_groups"] for x in rows)}
    joined = first | sums | {"groups": groups, "open": is_open, "valid": all(x["valid"] for x in rows)} | {k: [i for x in rows for i in x[k]] for k in ("pairs", "times")}
    return pa.Table.from_pylist([joined], group.schema)


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Each text's tokens by both tokenizers, in groups: row, doc_id, n_a, n_b, n_groups, groups_sha256, pairs and times.

    ``first`` is a byte-level BPE file, ``second`` a sentencepiece model; both encode the text
    after a blank.  Groups are written as ``a1,a2|b1;a3|b2,b3`` and given as a digest.
    ``pairs`` has the ids that end together, the first's shifted by 32 bits, and ``times``
    how often they do.  A null or empty text has no tokens, nor has one that either
    tokenizer doesn't give back; these have zeros and an empty digest.  Each row is taken for
    itself, so repeated ones are repeated here; ``row`` numbers them.  Only doc_id and text
    are read.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") >= RANGE_CHARS, F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = byte_level(first), pieces(second)
        units, numbers = Units(both), Numbers(max(len(x.tokens) for x in both))
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            if "part" in batch.schema.names:
                lo, hi, part = (batch.column(k).to_numpy() for k in ("lo", "hi", "part"))
            else:
                texts = [" " + x if x else "" for x in texts]
                lo, hi, part = np.zeros(len(texts), np.int64), np.full(len(texts), 1 << 62), np.zeros(len(texts), np.int32)
            out = align(units, numbers, texts, lo, hi)
            columns = {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "part": pa.array(part)} | {k: out.column(k) for k in out.schema.names}
            yield pa.RecordBatch.from_pydict(columns)

    short = docs.filter(~is_long).mapInArrow(tidy(run), FRAGMENT)
    parts = docs.filter(is_long).mapInArrow(cut_texts, "row long, doc_id long, part int, text string, lo long, hi long")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long = parts.repartition(partitions, "row", "part").mapInArrow(tidy(run), FRAGMENT)
    most = (docs.agg(F.max(F.char_length("text"))).first()[0] or 0) // RANGE_CHARS + 1
    while most > 1:
        long = long.groupBy("row", F.floor(F.col("part") / JOINED_AT_ONCE).alias("some")).applyInArrow(tidy_group(join_fragments), FRAGMENT)
        most = -(-most // JOINED_AT_ONCE)
    whole = short.unionByName(long)
    has_tokens = F.col("valid") & (F.col("n_a") > 0)
    return whole.select(
        "row", "doc_id", *[F.when(has_tokens, F.col(k)).otherwise(0).alias(k) for k in COUNTS],
        F.when(has_tokens, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        *[F.when(has_tokens, F.col(k)).otherwise(F.array().cast("array<long>")).alias(k) for k in ("pairs", "times")],
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all texts (pair, links), and whether no pair with the same second id does so more often (best)."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")).groupBy("pair").agg(F.sum("times").alias("links"))
    counts = stage(links.withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF)), "linked-pairs")
    most = counts.groupBy("second").agg(F.max("links").alias("most"))
    return counts.join(most, "second").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each row of ``aligned`` its links to the best first id (n_best), and the sum of all links' counts (count_sum)."""
    total = counts.agg(F.sum("links")).first()[0] or 0
    often = F.broadcast(counts.filter(F.col("links") * COMMON_PAIRS > total))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    seldom = links.join(often, "pair", "left_anti").join(counts.filter(F.col("links") * COMMON_PAIRS <= total), "pair")
    sums = [x.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
            for x in (links.join(often, "pair"), seldom)]
    return sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the documents' tokens by two public tokenizers line up, and how usual their links are in the corpus."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    aligned = stage(align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), "aligned-tokens")
    scores = score_links(aligned, stage(count_links(aligned), "counted-links"))
    zero = F.lit(0).cast("long")
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
