"""Score documents by how much more a target model likes them than a background model does.

Both are interpolated word-bigram models, counted in the same way: the target model over
the documents marked as targets, the background model over all of them.  A document's score
is the mean over its words of the difference between the two losses.

Every word and every pair of neighbours has its own count, so the models grow with the
corpus and no machine holds them whole.  Documents are written as blocks of numbered words;
each block sends its own counts of words and pairs to the shards they belong to, a shard
adds up what all blocks have, and each block gets back the sums of what it asked for.
Blocks are stored by number, in buckets, so neither they nor the texts are ever shuffled.
Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import pack, slices, tidy, tidy_cogroup, tidy_group, unpack, utf8
from ledgerspark.llm.shared_passages import BASE, mix, word_units
from ledgerspark.session import work_path

BLOCK_WORDS = 1 << 21
PAIR_SHARE = 0.6
IS_WORD = np.uint64(1)  # set in the keys of words, and not in those of pairs and of a text's start


class Block:
    """Some documents' words: distinct ones, and where each stands."""

    def __init__(self, docs: bytes, words: bytes, text: bytes) -> None:
        self.docs = unpack([docs])
        self.counts = self.docs["n_tokens"].to_numpy()
        hashes, self.word = unpack([words])["word"].to_numpy(), unpack([text])["word"].to_numpy()
        self.start = len(hashes)
        self.before = np.roll(self.word, 1)
        self.before[(np.cumsum(self.counts) - self.counts)[self.counts > 0]] = self.start
        known = np.append(hashes, np.uint64(0))
        pairs = mix(known[self.before] * np.uint64(BASE) + known[self.word])
        pairs, self.first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        self.keys = np.concatenate([hashes | IS_WORD, [np.uint64(0)], pairs & ~IS_WORD])

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys' places in the order of their shards, and where each shard's end."""
        shard = ((self.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
        return np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard, minlength=shards))

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key stands in the documents that are ``chosen``."""
        inside = np.repeat(chosen, self.counts)
        pairs = np.bincount(self.pair[inside], minlength=len(self.first))
        return np.concatenate([np.bincount(self.word[inside], minlength=self.start), [(chosen & (self.counts > 0)).sum()], pairs])

    def losses(self, seen: np.ndarray, total: np.ndarray, distinct: int) -> np.ndarray:
        """Both models' mean loss in nats over each document's words, from the keys' counts in the whole corpus.

        One word more than the distinct ones stands for all that were never counted.
        """
        after = seen[:, self.before[self.first]]
        alone = (seen[:, self.word[self.first]] + 1) / (total[:, None] + distinct + 1)
        share = np.where(after > 0, PAIR_SHARE, 0)
        loss = -np.log(share * seen[:, self.start + 1 :] / np.maximum(after, 1) + (1 - share) * alone)
        sums = np.concatenate([np.zeros((2, 1)), np.cumsum(loss[:, self.pair], axis=1)], axis=1)
        ends = np.cumsum(self.counts)
        return (sums[:, ends] - sums[:, ends - self.counts]) / np.maximum(self.counts, 1)


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``BLOCK_WORDS`` words; A-Z count as lower case."""

    def block() -> pa.RecordBatch:
        words, text = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        docs = pa.Table.from_batches([x for _, x in held]).combine_chunks()
        data = pack(**{k: docs[k].combine_chunks() for k in docs.column_names}), pack(word=words), pack(word=text.astype(np.int32))
        ids = pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict({"ids": ids} | {k: pa.array([x], pa.binary()) for k, x in zip(("docs", "words", "text"), data, strict=True)})

    held, size = [], 0
    for batch in slices(batches):
        values, counts = word_units([x.lower() for x in utf8(batch.column("text"))])
        columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts), "counted": pc.fill_null(batch.column("counted"), False)}
        held.append((values, pa.RecordBatch.from_pydict(columns)))
        size += len(values)
        if size >= BLOCK_WORDS:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def add_up(part: pa.Table) -> pa.Table:
    """For each block the sums over all blocks of the keys it sent, and the shard's number of words and distinct words."""
    sent = [unpack([x]) for x in part["data"].to_pylist()]
    t = pa.concat_tables(sent)
    keys, which = np.unique(t["key"].to_numpy(), return_inverse=True)
    sums = [np.bincount(which, t[k].to_numpy(), len(keys)).astype(np.int64) for k in ("target", "counted")]
    words = (keys & IS_WORD) == IS_WORD
    totals = {"target": sums[0][words].sum(), "counted": sums[1][words].sum(), "distinct": (sums[1][words] > 0).sum()}
    own = np.split(which, np.cumsum([len(x) for x in sent])[:-1])
    data = [pack(target=sums[0][x], counted=sums[1][x]) for x in own]
    return pa.table({"block": part["block"], "shard": part["shard"], "data": pa.array(data, pa.binary())} | {k: pa.array([x] * len(own), pa.int64()) for k, x in totals.items()})


def store_blocks(numbered: DataFrame, buckets: int) -> DataFrame:
    """The blocks as a written table that is bucketed by their numbers."""
    spark, name = numbered.sparkSession, f"numbered_words_{uuid.uuid4().hex}"
    blocks = numbered.withColumn("block", F.monotonically_increasing_id())
    blocks.write.bucketBy(buckets, "block").option("path", work_path(spark, "numbered-words")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay and are read later
    return stored


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, n_tokens, both losses per token, and their difference: below 0 for texts that are like the target.

    ``docs`` has doc_id and text, ``targets`` the doc_id of the documents of the target model.
    Where docs has a column counted, only documents for which that is true count in the models;
    the others are scored all the same.  A text without words (or null) has null losses and
    a null difference.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = F.col("counted") if "counted" in docs.columns else F.lit(True)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", counted.alias("counted"))
    blocks = store_blocks(docs.mapInArrow(tidy(number_words), "ids array<long>, docs binary, words binary, text binary"), shards)
    marked = blocks.select("block", F.explode("ids").alias("doc_id")).join(targets.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    marked = marked.groupBy(F.col("block").alias("of")).agg(F.collect_list("doc_id").alias("targets"))
    blocks = blocks.select("block", "docs", "words", "text")

    def send(marked: pa.Table, own: pa.Table) -> pa.Table:
        x = Block(*(own[k][0].as_py() for k in ("docs", "words", "text")))
        order, ends = x.by_shard(shards)
        every = x.docs["counted"].to_numpy()
        chosen = pc.is_in(x.docs["doc_id"], marked["targets"].combine_chunks().flatten()).to_numpy() if len(marked) else np.zeros(len(every), bool)
        counts = {k: x.count(v).astype(np.int32) for k, v in (("target", every & chosen), ("counted", every))}
        # Every shard hears from every block, since each block needs all shards' totals.
        data = [pack(key=x.keys[i], **{k: v[i] for k, v in counts.items()}) for i in np.split(order, ends[:-1])]
        return pa.table({"shard": pa.array(range(shards), pa.int32()), "block": pa.array([own["block"][0].as_py()] * shards, pa.int64()), "data": pa.array(data, pa.binary())})

    def score(sums: pa.Table, own: pa.Table) -> pa.Table:
        x = Block(*(own[k][0].as_py() for k in ("docs", "words", "text")))
        sums = sums.sort_by("shard")
        found, seen = unpack(sums["data"].to_pylist()), np.empty((2, len(x.keys)), np.int64)
        seen[:, x.by_shard(shards)[0]] = found["target"].to_numpy(), found["counted"].to_numpy()
        total = np.array([pc.sum(sums[k]).as_py() for k in ("target", "counted")])
        target, every = x.losses(seen, total, pc.sum(sums["distinct"]).as_py())
        losses = {k: pa.array(v, mask=x.counts == 0) for k, v in (("target_loss", target), ("background_loss", every), ("difference", target - every))}
        return pa.table({"doc_id": x.docs["doc_id"], "n_tokens": x.docs["n_tokens"]} | losses)

    sent = marked.groupBy("of").cogroup(blocks.groupBy("block")).applyInArrow(tidy_cogroup(send), "shard int, block long, data binary")
    sums = sent.groupBy("shard").applyInArrow(tidy_group(add_up), "block long, shard int, data binary, target long, counted long, distinct long")
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double, difference double"
    return sums.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(tidy_cogroup(score), schema)


def target_likeness(spark, root: str) -> DataFrame:
    """Cross-entropy difference of each document; the target is all documents labelled good and not toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1 AND toxic = 0"))
