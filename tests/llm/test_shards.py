from collections import defaultdict

from pyspark.sql import functions as F

from driftnet.llm.shards import balanced_shards, shard_documents


def by_shard(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["shard"]].append(r)
    return out


def test_shards_of_the_stored_table(spark, stored, odd_dir):
    rows = shard_documents(spark, odd_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(stored[1])
    shards = by_shard(rows)
    assert set(shards) == set(range(24))
    largest = max(r["size"] for r in rows)
    target = sum(r["size"] for r in rows) / 24
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= largest


def test_equal_texts_stay_together_unless_they_outweigh_a_shard(spark):
    texts = ["common"] * 600 + [f"text {i // 2}" for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = balanced_shards(docs, F.lit(10), 6).join(docs, "doc_id").collect()
    homes = defaultdict(set)
    for r in rows:
        homes[r["text"]].add(r["shard"])
    assert len(homes.pop("common")) > 1
    assert all(len(found) == 1 for found in homes.values())
    assert all(290 <= len(own) <= 310 for own in by_shard(rows).values())


def test_nulls_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, None, 2), (1, "a", 3), (1, "a", 3)], "doc_id long, text string, shard int")
    rows = balanced_shards(docs, F.lit(5), 2).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert balanced_shards(docs.where("false"), F.lit(5), 2).count() == 0
