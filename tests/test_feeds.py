import datetime as dt
from collections import Counter

import pytest
from driftnet.plans import feeds as fp
from driftnet.plans import feeds_sql as sql
from tests.oracle import assert_same

CASES = [
    (fp.run_follow_graph, sql.CURRENT_EDGES_SQL),
    (fp.run_degree_counts, sql.DEGREE_COUNTS_SQL),
    (fp.run_adjacency_lists, sql.FOLLOWER_LISTS_SQL),
    (fp.run_fan_out, sql.PUSHED_TIMELINES_SQL),
    (fp.run_refresh_timelines, sql.REFRESHED_TIMELINES_SQL),
    (fp.run_home_timeline, sql.HOME_TIMELINE_PAGES_SQL),
    (fp.run_user_posts_page, sql.OWN_POSTS_PAGES_SQL),
    (fp.run_apply_unfollows, sql.UNFOLLOW_RETRACTED_TIMELINES_SQL),
    (fp.run_follow_reciprocity, sql.RECIPROCITY_SQL),
    (fp.run_suggest_follows, sql.SUGGESTED_FOLLOWS_SQL),
    (fp.run_follower_history, sql.FOLLOWER_HISTORY_SQL),
    (fp.run_feed_gaps, sql.FEED_GAPS_SQL),
    (fp.run_trending_words, sql.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, run, statement):
    assert_same(run(spark, data_dir), data_dir, statement)


def test_current_feeds(spark, data_dir):
    deleted = spark.read.parquet(f"{data_dir}/posts.parquet").where("body = ''").select("tid")
    assert_same(fp.build_current_feeds(spark, data_dir, deleted), data_dir, sql.CURRENT_FEEDS_SQL)


def test_influence_solves_its_equations(spark, small_dir):
    edges = [(r["follower"], r["followee"]) for r in fp.run_follow_graph(spark, small_dir).collect() if r["follower"] != r["followee"]]
    scores = {r["uid"]: r["score"] for r in fp.run_influence_rank(spark, small_dir).collect()}
    follows = Counter(a for a, _ in edges)
    idle = sum(s for u, s in scores.items() if u not in follows)
    given = dict.fromkeys(scores, 0.0)
    for a, b in edges:
        given[b] += scores[a] / follows[a]
    assert abs(sum(scores.values()) - 1) < 1e-3
    for u, s in scores.items():
        assert s == pytest.approx((0.15 + 0.85 * idle) / len(scores) + 0.85 * given[u], rel=1e-3)


def _t(s):
    return dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
