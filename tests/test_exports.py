import random

import pytest

from driftnet.operators import search
from driftnet.operators.spelling import suggest_spellings

COLUMNS = "day string, doc_id string, title string, rate double, genres array<string>"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_spellings_equal_comparing_all_words(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcé中", k=rng.randrange(1, 10)))
    known = {word(): rng.randrange(1, 4) for _ in range(250)}
    searched = {word(): rng.randrange(1, 9) for _ in range(250)} | {"abcabcabcabc" * 40: 1}
    known["abcabcabcabc" * 40 + "é"] = 1
    want = set()
    for w, n in searched.items():
        near = [(distance(w, k), -m, k) for k, m in known.items() if abs(len(k) - len(w)) < 3]
        best = min((x for x in near if x[0] <= (1 if len(w) <= 5 else 2)), default=None)
        if best and w not in known and len(w) >= 3:
            want.add((w, best[2], best[0], n))
    rows = suggest_spellings(spark.createDataFrame(list(searched.items()), "word string, searches long"), spark.createDataFrame(list(known.items()), "word string, movies long"))
    assert {tuple(r) for r in rows.collect()} == want
