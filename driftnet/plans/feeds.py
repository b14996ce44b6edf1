"""Feed jobs over ``follow_log`` and ``posts``: edges, fan-out, refresh, pages and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.operators import feeds, graph
from driftnet.session import checkpoint_root, work_dir
from driftnet.sources.tables import read_table

THRESHOLD = 200


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "follow_log"), read_table(spark, folder, "posts")


def run_follow_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Current follow edges of the whole log."""
    return graph.follow_graph(read_table(spark, folder, "follow_log"))


def run_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Follower and followee counts of every known user."""
    follow_log, posts = _inputs(spark, folder)
    return graph.degree_counts(graph.follow_graph(follow_log), graph.graph_users(follow_log, posts))


def run_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Follower lists per user, oldest follow first."""
    return graph.adjacency_lists(graph.follow_graph(read_table(spark, folder, "follow_log")), "followers")


def timelines(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """Fan-out timeline entries of the whole input."""
    follow_log, posts = _inputs(spark, folder)
    return feeds.fan_out(feeds.distinct_posts(posts), graph.edge_intervals(follow_log), threshold)


def run_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline entries pushed at post time with threshold 200."""
    return timelines(spark, folder)


def refreshed(spark: SparkSession, folder: str) -> DataFrame:
    follow_log, posts = _inputs(spark, folder)
    return feeds.refresh_timelines(
        timelines(spark, folder), feeds.distinct_posts(posts), graph.follow_graph(follow_log)
    )


def run_refresh_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out timelines after pulling followees' posts since each newest entry."""
    return refreshed(spark, folder)


def run_home_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """First page of 20 of every refreshed home timeline."""
    follow_log, posts = _inputs(spark, folder)
    posts = feeds.distinct_posts(posts)
    pulled = feeds.newest_posts(posts, 20)
    entries = feeds.refresh_timelines(timelines(spark, folder), pulled, graph.follow_graph(follow_log))
    return feeds.home_timeline(entries, posts, limit=20, offset=0)


def run_home_timelines_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole feed job: writes current edges, timelines and first pages, returns the pages."""
    follow_log, posts = _inputs(spark, folder)
    out = work_dir(spark, "home_timelines")
    posts = feeds.distinct_posts(posts)
    edges = graph.follow_graph(follow_log)
    edges.write.mode("errorifexists").parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    feeds.fan_out(posts, graph.edge_intervals(follow_log), THRESHOLD).write.mode("errorifexists").parquet(f"{out}/pushed")
    pushed = spark.read.parquet(f"{out}/pushed")
    feeds.refresh_timelines(pushed, posts, edges).write.mode("errorifexists").parquet(f"{out}/timelines")
    # A first page holds none but the newest posts of each author, so it needs no pass over the whole timelines.
    newest = feeds.refresh_timelines(pushed, feeds.newest_posts(posts, 20), edges)
    page = feeds.home_timeline(newest, posts, limit=20, offset=0)
    page.write.mode("errorifexists").parquet(f"{out}/first_pages")
    return spark.read.parquet(f"{out}/first_pages").select("owner", "pos", "tid", "author", "ts", "body")


def run_user_posts_page(spark: SparkSession, folder: str) -> DataFrame:
    """First page of 20 of each author's own posts, oldest first."""
    return feeds.user_posts_page(feeds.distinct_posts(read_table(spark, folder, "posts")), 20, 0)


def run_apply_unfollows(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out timelines with the posts of ended follows retracted."""
    follow_log = read_table(spark, folder, "follow_log")
    return feeds.apply_unfollows(timelines(spark, folder), feeds.unfollow_retractions(follow_log))


def delete_and_store(spark: SparkSession, folder: str, tombstones: DataFrame) -> DataFrame:
    """Delete ``tombstones(tid)`` from the post store (written) and from all timelines."""
    posts = feeds.distinct_posts(read_table(spark, folder, "posts"))
    kept_posts, kept_timelines = feeds.delete_posts(posts, timelines(spark, folder), tombstones)
    out = work_dir(spark, "post_store")
    kept_posts.write.mode("errorifexists").parquet(out)
    return kept_timelines.select(*feeds.TIMELINE_COLUMNS)



def run_follow_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual follows and the share of followers that each user follows back."""
    return graph.reciprocity(graph.follow_graph(read_table(spark, folder, "follow_log")))


def run_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every known user in the follow graph."""
    checkpoint_root(spark)
    follow_log, posts = _inputs(spark, folder)
    return graph.influence(graph.follow_graph(follow_log), graph.graph_users(follow_log, posts))


def run_suggest_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts per user that the people they follow also follow."""
    return graph.suggest_follows(graph.follow_graph(read_table(spark, folder, "follow_log")))


def build_current_feeds(spark: SparkSession, folder: str, deleted: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """First pages after unfollows and the deletion of ``deleted(tid)``, missing no post since each follow.

    Writes the current edges, the remaining posts and the pages; returns the pages.
    """
    follow_log, posts = _inputs(spark, folder)
    out = work_dir(spark, "current_feeds")
    graph.follow_graph(follow_log).write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    posts = feeds.distinct_posts(posts)
    posts.join(deleted.select("tid"), "tid", "left_anti").write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    pushed = feeds.apply_unfollows(timelines(spark, folder), feeds.unfollow_retractions(follow_log)).select(*feeds.TIMELINE_COLUMNS)
    pushed = pushed.join(posts.select("tid"), "tid", "left_semi")
    pulled = feeds.posts_since_follow(feeds.newest_posts(posts, min(limit, feeds.MAX_PAGE) + offset), edges)
    entries = pushed.unionByName(pulled).dropDuplicates(["owner", "tid"])
    page = feeds.home_timeline(entries, posts, limit, offset).drop("original")
    page.write.parquet(f"{out}/first_pages")
    return spark.read.parquet(f"{out}/first_pages").select("owner", "pos", "tid", "author", "ts", "body", "location")


def run_follower_history(spark: SparkSession, folder: str) -> DataFrame:
    """How every account's followers grew and shrank, day by day."""
    return graph.follower_history(read_table(spark, folder, "follow_log"))


def run_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that pushed timelines lack, per owner and followed author."""
    follow_log, posts = _inputs(spark, folder)
    return feeds.feed_gaps(feeds.distinct_posts(posts), graph.edge_intervals(follow_log), THRESHOLD)


def run_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words a day that suddenly many more people post about."""
    return feeds.trending_words(read_table(spark, folder, "posts"))
