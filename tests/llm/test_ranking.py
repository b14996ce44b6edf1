import math
import random
import re
from collections import Counter

import pytest

from driftnet.llm import ranking
from driftnet.llm.ranking import ranked_documents, ranking_report

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly(docs, items, top=20):
    """Score every document for every item."""
    bags = [(d, Counter(terms(t))) for d, t in docs]
    full = sum(bool(b) for _, b in bags)
    total = sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for d, bag in bags:
            m = 75 + 25 * bag.total() * full // max(total, 1)
            score = 0
            for t in terms(text):
                if tf := bag[t]:
                    score += math.floor(1000 * math.log((2 * full + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        out += [(item, i, d, -s) for i, (s, _, _, d) in enumerate(sorted(scored)[:top], 1)]
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, x or 0) for x in r])


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in range(20)] + ["É", "中文", "Zz"]
    text = lambda most: "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=rng.randrange(most)))
    docs = [(i, text(60)) for i in range(900)] + [(None, "a1 a2 a3"), (901, None), (902, ""), (903, "h19 " * 50_000)]
    docs += [(1000 + i, "a1 a2 a3") for i in range(60)]
    items = [(i, text(200)) for i in range(12)] + [(50, "a1 A1 a2"), (51, None), (52, "?"), (50, "zZ"), (None, "中文 É"), (53, "h19")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    return docs, items, *frames


def test_equals_scoring_every_document(tables):
    docs, items, stored, asked = tables
    assert ordered(ranked_documents(stored, asked).collect()) == ordered(plainly(docs, items))


def test_several_passes_give_the_same(tables, monkeypatch):
    docs, items, stored, asked = tables
    monkeypatch.setattr(ranking, "ITEM_BYTES", 3000)
    assert ordered(ranked_documents(stored, asked, 3).collect()) == ordered(plainly(docs, items, 3))


def test_stored_tables_equal_scoring_every_document(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert ordered(ranking_report(spark, odd_dir).collect()) == ordered(plainly(docs, items))


def test_empty_tables(tables):
    _, _, stored, asked = tables
    assert ranked_documents(stored.where("doc_id < 0"), asked).count() == 0
    assert ranked_documents(stored, asked.where("item_id < 0")).count() == 0
