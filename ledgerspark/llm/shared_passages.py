"""Passages that several documents share, found without comparing documents.

A passage is a window of consecutive units: bytes or words.  Each window has an
anchor, the run of ``gram`` units in it whose hash is least.  Equal windows have equal
anchors, so a window can only recur where its anchor recurs.  The search therefore

1. notes every document's anchors and finds those that stand in two documents or more;
2. cuts out the snippets around them, the only text that can hold a shared window;
3. hands the snippets of one anchor to one shard, where a matcher decides exactly which
   windows also start in a document with a smaller id;
4. brings the covered stretches back to their documents.

Anchors and snippets that repeat within a task are settled there, and one of them goes
on, so a passage that a third of all documents share sends a few rows to its shard.
All steps are one lazy plan: a lost executor's part is computed again from the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.blocks import pack, slices, split_by, tidy, tidy_cogroup, tidy_group, unpack, utf8

BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 28) - 1)
WHITE_SPACE = b"\t\n\x0b\x0c\r "
FLUSH = 2_000_000
BLOCKS = "shard int, settled boolean, data binary"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
IS_WHITE = np.isin(np.arange(256), list(WHITE_SPACE))


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, kept for the next call."""
    if len(POWERS.get(base, ())) < size:
        out = np.full(((size >> 19) + 1) << 19, base, np.uint64)
        out[0] = 1
        POWERS[base] = np.multiply.accumulate(out)
    return POWERS[base][:size]


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values, built from blocks of doubling size."""
    out, covered, block, size = None, 0, values, 1
    while covered < length:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        if length & size:
            n = len(block) - covered
            out = block if out is None else out[:n] * factor + block[covered:]
            covered += size
        block = block[:-size] * factor + block[size:]
        size *= 2
    return out


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each byte, and the number of bytes of each text."""
    return BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(x) for x in texts], np.int64)


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with white space around each text, where words start and end in them, and the words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    white = IS_WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, bounds = edges[::2], np.cumsum([1, *(len(x) + 1 for x in texts)])
    return data, starts, edges[1::2], np.diff(np.searchsorted(starts, bounds))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts])


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between ASCII white space, and the number of words of each text."""
    data, starts, ends, counts = find_words(texts)
    return word_hashes(data, starts, ends), counts


def anchors(values: np.ndarray, counts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text, first window and number of windows of each stretch that shares an anchor."""
    per_text = np.maximum(counts - window + 1, 0)
    if not per_text.any():
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    grams = mix(rolling(values, gram))
    least, width, size = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), window - gram + 1, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    firsts = np.cumsum(counts) - counts
    windows = np.repeat(firsts - np.cumsum(per_text) + per_text, per_text) + np.arange(per_text.sum())
    anchor = (least[windows] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    text = np.searchsorted(np.cumsum(counts), windows[new], "right")
    return grams[anchor[new]], text, windows[new] - firsts[text], np.diff(new, append=len(anchor))


@dataclass(frozen=True)
class Search:
    """What counts as a passage: its unit ("byte" or "word"), its length, and its anchors' length."""

    unit: str
    window: int
    gram: int
    shards: int

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return byte_units(texts) if self.unit == "byte" else word_units(texts)

    def length(self, text: bytes) -> int:
        """Units of a snippet."""
        return len(text) if self.unit == "byte" else text.count(b" ") + 1

    def snippets(self, text: bytes, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        if self.unit == "byte":
            return [text[a : a + n + self.window - 1] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
        words = text.split()
        return [b" ".join(words[a : a + n + self.window - 1]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]


def part_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that holds an id; the same rule as :func:`part_column`."""
    return (doc_id ^ (doc_id >> 17)) % parts


PART = "~part"


def part_column(parts: int) -> Column:
    return F.coalesce(F.pmod(F.col("doc_id").bitwiseXOR(F.shiftright("doc_id", 17)), F.lit(parts)), F.lit(0)).cast("int")


def note_anchors(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of anchors by shard; ``settled`` blocks hold places whose anchor is known to recur."""

    def blocks(found: list[tuple[np.ndarray, ...]], turn: int) -> pa.RecordBatch:
        anchor, doc, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((doc, anchor))
        a, d = anchor[order], doc[order]
        first = np.flatnonzero(np.diff(a, prepend=a[0] ^ np.uint64(1)) != 0)
        several = d[first] != d[np.append(first[1:], len(a)) - 1]
        known = np.zeros(len(a), bool)
        known[order] = np.repeat(several, np.diff(first, append=len(a)))
        rows = []
        if known.any():
            rows.append((turn % search.shards, True, pack(doc=doc[known], start=start[known].astype(np.int32), size=size[known].astype(np.int16), to=(anchor[known] % np.uint64(search.shards)).astype(np.int32))))
        # One place speaks for an anchor that is known to recur; its size of 0 says so.
        ask = np.concatenate([np.flatnonzero(~known), order[first[several]]])
        size = np.where(known, 0, size)
        ask.sort()
        for shard, at in split_by((anchor[ask] % np.uint64(search.shards)).astype(np.int32)):
            at = ask[at]
            rows.append((shard, False, pack(anchor=(anchor[at] >> np.uint64(32)).astype(np.uint32), step=np.diff(doc[at], prepend=0), start=start[at].astype(np.int32), size=size[at].astype(np.int16))))
        return to_batch(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, turn = [], 0, 0
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            anchor, text, start, size = anchors(*search.units(utf8(batch.column("text"))), search.window, search.gram)
            if len(anchor):
                found.append((anchor, ids[text], start, size))
                held, turn = held + len(anchor), turn + int(ids[0]) + 1
            if held > FLUSH:
                yield blocks(found, turn)
                found, held = [], 0
        if found:
            yield blocks(found, turn)

    return run


def to_batch(rows: Iterable[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    shard, settled, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(settled, pa.bool_()), pa.array(data, pa.binary())], ["shard", "settled", "data"])


def by_part(search: Search, doc: np.ndarray, **columns: np.ndarray) -> pa.Table:
    rows = [(part, True, pack(doc=doc[at], **{k: v[at] for k, v in columns.items()})) for part, at in split_by(part_of(doc, search.shards))]
    return pa.Table.from_batches([to_batch(rows)])


def recurring(search: Search) -> Callable[[pa.Table], pa.Table]:
    """Places of a shard's anchors that stand in two documents or more, by the documents' part."""

    def run(shard: pa.Table) -> pa.Table:
        asked, found = [], []
        for settled, data in zip(shard["settled"].to_pylist(), shard["data"].to_pylist(), strict=True):
            t = unpack([data])
            if settled:
                found.append([t[c].to_numpy() for c in ("doc", "start", "size", "to")])
            else:
                asked.append([t["anchor"].to_numpy(), np.cumsum(t["step"].to_numpy()), t["start"].to_numpy(), t["size"].to_numpy()])
        if asked:
            anchor, doc, start, size = (np.concatenate(x) for x in zip(*asked, strict=True))
            order = np.argsort(anchor, kind="stable")
            a, d = anchor[order], doc[order]
            first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
            shared = (np.minimum.reduceat(d, first) != np.maximum.reduceat(d, first)) | (np.minimum.reduceat(size[order], first) == 0)
            keep = order[np.repeat(shared, np.diff(first, append=len(a)))]
            keep = keep[size[keep] > 0]
            found.append([doc[keep], start[keep], size[keep], np.full(len(keep), shard["shard"][0].as_py(), np.int32)])
        doc, start, size, to = (np.concatenate(x) for x in zip(*found, strict=True))
        return by_part(search, doc, start=start, size=size, to=to)

    return run


def ordered(docs: pa.Table) -> pa.Table:
    """A part's documents in an order that any later read of the same rows gives again."""
    order = pc.sort_indices(docs.select(["doc_id", "text"]), sort_keys=[("doc_id", "ascending"), ("text", "ascending")])
    return docs.drop_columns([PART]).take(order)


def first_owners(texts: list[bytes], doc: np.ndarray) -> np.ndarray:
    """True for each text that an earlier entry with a smaller id has too; ``doc`` ascends."""
    first: dict[bytes, int] = {}
    owner = np.fromiter((first.setdefault(x, i) for i, x in enumerate(texts)), np.int64, len(texts))
    return doc[owner] < doc


def cut_snippets(search: Search) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Snippets around recurring anchors by shard; copies within the part are settled here."""

    def run(docs: pa.Table, places: pa.Table) -> pa.Table:
        if not docs.num_rows or not places.num_rows:
            return pa.Table.from_batches([to_batch([])])
        at, docs = unpack(places["data"].to_pylist()), ordered(docs)
        order = np.lexsort((at["start"].to_numpy(), at["doc"].to_numpy()))
        doc, start, size, to = (at[c].to_numpy()[order] for c in ("doc", "start", "size", "to"))
        ids = docs["doc_id"].drop_null().to_numpy()
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        rows = np.flatnonzero(high > low)
        texts: list[bytes] = []
        for row, text in zip(rows.tolist(), utf8(docs["text"].take(pa.array(rows))), strict=True):
            texts += search.snippets(text, start[low[row] : high[row]], size[low[row] : high[row]])
        where = np.concatenate([np.arange(low[row], high[row]) for row in rows])
        row, start, to = np.repeat(rows, (high - low)[rows]).astype(np.int32), start[where], to[where]
        copy, out = first_owners(texts, ids[row]), []
        if copy.any():
            end = start + np.array([search.length(x) for x in texts], np.int32)
            out.append((int(row[copy][-1]) % search.shards, True, pack(doc=ids[row[copy]], row=row[copy], start=start[copy], end=end[copy])))
        rest = np.flatnonzero(~copy)
        held = pa.array(texts, pa.binary())
        for shard, i in split_by(to[rest]):
            i = rest[i]
            out.append((shard, False, pack(doc=ids[row[i]], row=row[i], start=start[i], text=held.take(pa.array(i)))))
        return pa.Table.from_batches([to_batch(out)])

    return run


Matcher = Callable[[list[bytes], np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def match(search: Search, matcher: Matcher) -> Callable[[pa.Table], pa.Table]:
    """Stretches to remove, by part."""

    def run(shard: pa.Table) -> pa.Table:
        done = shard.filter(shard["settled"])["data"].to_pylist()
        rest = shard.filter(pc.invert(shard["settled"]))["data"].to_pylist()
        found = [unpack(done).select(["doc", "row", "start", "end"])] if done else []
        if rest:
            snippets = unpack(rest).sort_by("doc")
            doc, start = snippets["doc"].to_numpy(), snippets["start"].to_numpy()
            texts = snippets["text"].to_pylist()
            copy = first_owners(texts, doc)
            single = np.flatnonzero(~copy)
            which, offset = matcher([texts[i] for i in single], doc[single], search.window)
            new = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(offset, prepend=-9) != 1))
            last = np.append(new[1:], len(which))[: len(new)] - 1
            copies = np.flatnonzero(copy)
            owner = np.concatenate([copies, single[which[new]]])
            begin = np.concatenate([np.zeros(len(copies), np.int64), offset[new]])
            end = np.concatenate([np.array([search.length(texts[i]) for i in copies], np.int64), offset[last] + search.window])
            found.append(pa.table({"doc": doc[owner], "row": snippets["row"].to_numpy()[owner], "start": (start[owner] + begin).astype(np.int32), "end": (start[owner] + end).astype(np.int32)}))
        every = pa.concat_tables(found)
        return by_part(search, every["doc"].to_numpy(), **{c: every[c].to_numpy() for c in ("row", "start", "end")})

    return run


def cut_out(unit: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The documents with the units that are left, and the stretches of them that were removed."""

    def run(docs: pa.Table, stretches: pa.Table) -> pa.Table:
        docs = ordered(docs)
        low = high = np.zeros(docs.num_rows, np.int64)
        if stretches.num_rows:
            t = unpack(stretches["data"].to_pylist())
            order = np.argsort(t["row"].to_numpy(), kind="stable")
            row, start, end = (t[c].to_numpy()[order] for c in ("row", "start", "end"))
            low, high = (np.searchsorted(row, np.arange(docs.num_rows), side) for side in ("left", "right"))
        units, kept, spans = [], [], []
        for i, text in enumerate(utf8(docs["text"])):
            held, edges = text if unit == "byte" else text.split(), []
            units.append(len(held))
            if high[i] > low[i]:
                change = np.zeros(len(held) + 1, np.int32)
                np.add.at(change, start[low[i] : high[i]], 1)
                np.add.at(change, end[low[i] : high[i]], -1)
                edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
                ends = [0, *edges, len(held)]
                left = [held[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)]
                held = b"".join(left) if unit == "byte" else [word for part in left for word in part]
            kept.append(held if unit == "byte" else b" ".join(held))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for name, column in (("n_units", pa.array(units, pa.int64())), ("kept", pa.array(kept, pa.binary())), ("spans", pa.array(spans, span))):
            docs = docs.append_column(name, column)
        return docs

    return run


def without_shared_passages(docs: DataFrame, unit: str, window: int, gram: int, matcher: Matcher, shards: int | None = None) -> DataFrame:
    """Each document without the windows that also start in a document with a smaller ``doc_id``.

    Adds n_units, kept (binary: bytes, or words joined by one space) and spans (start and end
    of each stretch that was removed, in units) to the columns of ``docs``; columns of these
    names are replaced.  A row with a null doc_id neither loses text nor makes others lose it; a null text counts as empty; rows that
    repeat a doc_id don't count as copies of each other.

    ``matcher`` gets the distinct snippets of a shard in order of their documents' ids, the
    ids, and the window's length.  It returns the number of the snippet and the offset in it
    of every window that a document with a smaller id has too, in order.

    ``shards`` bounds what one task holds; by default it follows the session's number of
    shuffle partitions, which is set for the size of the data.
    """
    shards = (shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) | 1
    search = Search(unit, window, gram, shards)
    docs = docs.drop("n_units", "kept", "spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    parts = docs.withColumn(PART, part_column(shards)).groupBy(PART)
    known = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    places = known.mapInArrow(tidy(note_anchors(search)), BLOCKS).groupBy("shard").applyInArrow(tidy_group(recurring(search)), BLOCKS)
    snippets = parts.cogroup(places.groupBy("shard")).applyInArrow(tidy_cogroup(cut_snippets(search)), BLOCKS)
    stretches = snippets.groupBy("shard").applyInArrow(tidy_group(match(search, matcher)), BLOCKS)
    added = T.StructType.fromDDL("n_units long, kept binary, spans array<struct<start: long, end: long>>")
    return parts.cogroup(stretches.groupBy("shard")).applyInArrow(tidy_cogroup(cut_out(unit)), T.StructType([*docs.schema, *added]))
