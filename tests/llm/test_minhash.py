import random
import re

from pyspark.sql import functions as F

from driftnet.llm.minhash import likeness, near_duplicates, with_fingerprints


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_follows_shared_shingles(make_docs):
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(words[:1000]), " ".join(words[100:1100]), " ".join(words[500:1500]), " ".join(words[1000:]), " ".join(words[:1000])]
    docs = make_docs(texts).withColumn("other", F.lit(texts[0]))
    rows = with_fingerprints(docs, {"text": "a", "other": "b"}).select("doc_id", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    first = shingles(texts[0])
    for r in rows:
        own = shingles(texts[r["doc_id"] - 1])
        assert abs(r["near"] - len(own & first) / len(own | first)) < 0.15
    assert {r["doc_id"]: r["near"] for r in rows}[5] == 1


def test_short_null_and_equal_texts(make_docs):
    texts = [None, "", " ", "a", "a ", "b", "a b c d", "a b c d", "b a c d"]
    rows = with_fingerprints(make_docs(texts).selectExpr("*", "1 as fingerprint"), {"text": "fingerprint"}).sort("doc_id").collect()
    codes = [bytes(r["fingerprint"]) for r in rows]
    assert codes[0] == codes[1] == codes[2] == bytes(128)
    assert codes[3] == codes[4] != codes[5] and codes[6] == codes[7] != codes[8]
    assert with_fingerprints(make_docs(["a"]).where("false"), {"text": "f"}).count() == 0


def test_classes_equal_all_pairs(make_docs):
    pick = random.Random(3)
    texts = [None, "", "x", "x", "x y", "only one of these"]
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(200)]
        for _ in range(14):
            for _ in range(pick.choice([0, 1, 2, 3])):
                words[pick.randrange(200)] = f"new{pick.random()}"
            texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(make_docs(texts)).collect()}
    assert found == {i + 1: r + 1 for i, r in enumerate(root)}
    assert near_duplicates(make_docs(["a"]).where("false")).count() == 0


def test_a_pair_is_found_among_texts_just_below_the_similarity(make_docs):
    pick, texts = random.Random(133), []
    for i in range(8):
        words = [f"w{k}" for k in range(427)]
        for place in range(5 * i, 5 * i + 5):
            # The second text changes one word where the first does, so these two alone are alike to 0.8.
            words[5 * (0 if place == 5 else place) + 2] = f"new{pick.random()}"
        texts.append(" ".join(words))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(make_docs(texts)).collect()}
    assert found == {1: 1, 2: 1, **{i: i for i in range(3, 9)}}
