import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftnet.llm.packing import best_fit, pack


def sequences_of_best_fit_decreasing(lengths, capacity):
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        left = (gaps.pop(at) if at < len(gaps) else capacity) - length
        opened += at == len(gaps) and left + length == capacity
        insort(gaps, left)
    return len(gaps)


@pytest.mark.parametrize("lengths", [[10] * 3000, [1] * 1500 + [2048] * 3, [1025] * 40 + [1023] * 40, list(range(1, 1500)), [2048], []])
def test_close_to_sequential_best_fit(spark, lengths):
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    filled = defaultdict(int)
    rows = best_fit(items).collect()
    assert sorted(r["item"] for r in rows) == list(range(len(lengths)))
    for r in rows:
        filled[r["sequence_id"]] += lengths[r["item"]]
    assert max(filled.values(), default=0) <= 2048
    assert len(filled) <= 1.01 * sequences_of_best_fit_decreasing(lengths, 2048) + 1


def test_pieces_equal_the_tokenizers_library(spark, stored, tokenizer):
    docs, texts = stored
    rows = defaultdict(dict)
    places = defaultdict(list)
    for r in pack(docs, tokenizer).collect():
        rows[r["doc_id"]][r["piece"]] = r
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    plain = Tokenizer.from_file(tokenizer)
    for i, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        at = 0
        for piece in range(len(rows[i])):
            r = rows[i][piece]
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(ids[at : at + r["length"]].tobytes()))
            assert r["length"] == 2048 or piece == 0
            at += r["length"]
        assert at == len(ids)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]


def test_special_tokens_in_a_text(make_docs, tokenizer):
    text = "end <|endoftext|> of text"
    ids = np.array([*Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, 0], np.uint32)
    (row,) = pack(make_docs([text]), tokenizer).collect()
    assert (row["length"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
