"""Token ids against the tiktoken library, and the way back."""

import tiktoken

from ledgerspark.llm.byte_bpe import PATTERN, decode, default_ranks, digests, encode, encode_and_decode, read_ranks

TEXTS = [None, "", "Hello world's  end\n\n  x", "é ünder 漢字 🙂🙂", "<|endoftext|> <unk> ▁ \x00 Ā", "a" * 3000, "don't 1234567 !!??  \t ", " " * 40 + "x"]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark):
    ranks = {x: i for i, x in enumerate(read_ranks(default_ranks()))}
    other = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = {r["doc_id"]: r for r in decode(encode(docs)).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == other.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]).decode() == (text or "")
    assert {r["doc_id"]: r for r in encode_and_decode(docs).collect()} == rows


def test_no_ids_and_no_rows(spark):
    assert bytes(decode(spark.createDataFrame([(None,)], "ids array<int>")).first()["decoded"]) == b""
    assert digests(decode(encode(spark.createDataFrame([], "doc_id long, text string")))).collect() == []
