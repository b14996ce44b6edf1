import re

import xxhash
from driftnet.llm.components import components
from driftnet.llm.simhash import near_duplicate_report, near_duplicates


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    codes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def groups(codes, distance=4):
    """Smallest id reachable from each id, comparing all pairs."""
    root = {i: i for i in codes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(codes)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_stored_table_equals_all_pairs(spark, stored, odd_dir):
    codes = {i: fingerprint(t) for i, t in stored[1].items()}
    rows = near_duplicate_report(spark, odd_dir).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == codes
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups(codes)


def test_many_near_copies_chains_and_odd_rows(make_docs):
    base = [f"w{i}" for i in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 4)]
    texts = near + [None, "", " \n", "one", "One", "two words"] + [" ".join(base)] * 50
    codes = {i + 1: fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(make_docs(texts)).collect()} == groups(codes)
    assert near_duplicates(make_docs(["a"]).where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 90, 95: 90, 90: 90}
