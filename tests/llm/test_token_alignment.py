"""Aligned tokens against whole texts encoded at once, and the joining of fragments."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from ledgerspark.llm import token_alignment as A

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts with odd blanks, special tokens' strings, a character that the second tokenizer can't give back, and no blanks at all.
TEXTS = [None, "", " ", "a", "\n", "Hello world's  end\n\n  x \t", "é ünder 漢字 🙂🙂 !\x1c! x\x1f y", "<|endoftext|> <s> </s> <unk> <0x41>", "a ▁b", "a" * 3000,
         "don't 1234567 !!??  \t ", "x\r\ny\xa0z  w", "\x00 zero", "tab\tand\x0bmore\x0c \x85 end"]


@pytest.fixture(scope="module")
def both():
    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=SECOND)


def brute_force(both, text):
    """Groups and links of a text that is encoded whole."""
    if not text:
        return None
    first, second = both
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    own = {c: x for x, c in enumerate(bytes_of_letters())}
    a_bytes = [bytes(own[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(x) for x in y]).tolist() for y in (a_bytes, b_bytes)]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return groups


def bytes_of_letters():
    """The letter that stands for each byte, by the byte-level decoder."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in kept else chr(256 + [x for x in range(256) if x not in kept].index(b)) for b in range(256)]


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_letters_stand_for_their_bytes():
    assert all(ByteLevel().decode([c]) == chr(b) for b, c in enumerate(bytes_of_letters()) if b < 128)


def test_equals_texts_encoded_whole(spark, both, tmp_path, monkeypatch):
    monkeypatch.setattr(A, "RANGE_CHARS", 700)  # read on this side only: it decides which texts are cut
    rng = random.Random(3)
    words = ["the", "of", "résumé", "x1", "\n", "  ", "unbelievably", "Straße,", "漢字", "(a)", "\t", "tokenization."]
    texts = [*TEXTS, *[" ".join(rng.choice(words) for _ in range(n)) for n in (5, 50, 100, 5000, 20000)], "no-blank" * 9000 + " end", TEXTS[5]]
    spark.createDataFrame([(i - 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in A.aligned_documents(spark, str(tmp_path)).collect()}
    found = [brute_force(both, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups or ())
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(rows) == len(texts)
    for i, groups in enumerate(found):
        links = [(counts[a[-1], b[-1]], best[b[-1]]) for a, b in groups or ()]
        want = (sum(len(a) for a, _ in groups or ()), sum(len(b) for _, b in groups or ()), len(links), len(links), sum(x == y for x, y in links), sum(x for x, _ in links),
                hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")
        assert tuple(rows[i - 3])[1:] == want, texts[i]
    assert found[8] is None and found[7]


def test_fragments_join_in_any_order(both):
    units, text = A.Units((A.byte_level(FIRST), A.pieces(SECOND))), " unbelievable tokenizations of antidisestablishmentarianism, straightforwardly"
    numbers, n = A.Numbers(51_000), len(text)
    whole = written(brute_force(both, text[1:])).encode()
    rng = random.Random(4)
    for size in (1, 2, 3, 5, 9, 30):
        bounds = np.array([*range(0, n, size), n])
        out = A.align(units, numbers, [text] * (len(bounds) - 1), bounds[:-1], bounds[1:]).to_pylist()
        parts = [(x["groups"], x["open"]) for x in out]
        assert reduce(A.join_groups, parts) == (whole, False)
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [A.join_groups(*parts[i : i + 2])]
        assert parts == [(whole, False)]


def test_ranges_cover_a_text():
    text = " one two\nthree" + "x" * 50 + " é é é end \n"
    for size in (1, 4, 20, 1000):
        pieces = [x.encode()[lo:hi] for x, lo, hi in A.ranges(text, size)]
        assert b"".join(pieces) == text.encode()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert A.align_tokens(empty, FIRST, SECOND).collect() == []
