from driftnet.operators import graph


def test_suggestions_by_way_of_an_account_that_all_follow(spark):
    # Users 100 to 399 follow account 1, which follows 2 to 13; user 100 also follows 2 and 3, and 3 follows 13.
    pairs = [(u, 1) for u in range(100, 400)] + [(1, a) for a in range(2, 14)] + [(100, 2), (100, 3), (3, 13), (3, 3)]
    edges = spark.createDataFrame(pairs, "follower long, followee long")
    found = graph.suggest_follows(edges).where("uid >= 100").collect()
    best = {u: [(r["candidate"], r["via"]) for r in sorted(found, key=lambda r: r["rank"]) if r["uid"] == u] for u in (100, 399)}
    assert best == {100: [(13, 2)] + [(a, 1) for a in range(4, 13)], 399: [(a, 1) for a in range(2, 12)]}
    assert len(found) == 3000
