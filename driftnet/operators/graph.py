"""Follow graph operators: current edges, validity intervals, degrees and neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftnet.functions.joins import ITEMS_PER_PART, join_lists, joined_items
from driftnet.session import checkpoint_root, shuffle_partitions


def follow_graph(follow_log: DataFrame) -> DataFrame:
    """Current edges ``(follower, followee, since)`` from a follow/unfollow log.

    Per pair the action with the latest ``ts`` (ties: larger ``event_id``) decides; the pair is
    an edge when it is a follow, and ``since`` is its time. Identical repeated rows cannot change
    a maximum, so they need no separate de-duplication, and partial aggregation runs before
    the one shuffle on the pair.
    """
    last = follow_log.groupBy("follower", "followee").agg(
        F.max_by(F.struct("action", "ts"), F.struct("ts", "event_id")).alias("_last")
    )
    return last.where(F.col("_last.action") == "follow").select(
        "follower", "followee", F.col("_last.ts").alias("since")
    )


def edge_changes(follow_log: DataFrame) -> DataFrame:
    """``(follower, followee, ts, event_id, _on)``: the actions that make a pair an edge or end it.

    The state after each action (ordered by ``ts``, then ``event_id``) is follow or not; repeated follows and
    copied rows change nothing.
    """
    w = Window.partitionBy("follower", "followee").orderBy("ts", "event_id")
    states = follow_log.select(
        "follower", "followee", "ts", "event_id", (F.col("action") == "follow").alias("_on")
    )
    return states.withColumn("_prev", F.lag("_on", 1, False).over(w)).where(F.col("_on") != F.col("_prev")).drop("_prev")


def follower_history(follow_log: DataFrame) -> DataFrame:
    """Followers gained and lost per account and UTC day with any change, and their number at the day's end."""
    daily = edge_changes(follow_log).groupBy(F.col("followee").alias("uid"), F.to_date("ts").alias("day")).agg(
        F.count_if("_on").alias("gained"), F.count_if(~F.col("_on")).alias("lost")
    )
    return daily.withColumn("followers", F.sum(F.col("gained") - F.col("lost")).over(Window.partitionBy("uid").orderBy("day")))


def edge_intervals(follow_log: DataFrame) -> DataFrame:
    """Intervals ``[start, end)`` in which each pair is an edge; ``end`` is null while it lasts.

    Zero-length intervals from several actions at one instant are dropped.
    """
    w = Window.partitionBy("follower", "followee").orderBy("ts", "event_id")
    bounded = edge_changes(follow_log).withColumn("end", F.lead("ts").over(w))
    return bounded.where(F.col("_on") & (F.col("end").isNull() | (F.col("ts") < F.col("end")))).select(
        "follower", "followee", F.col("ts").alias("start"), "end"
    )


def degree_counts(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Followers and followees per user in ``users(uid)``, 0 when there are none.

    ``edges`` holds one row per (follower, followee), so plain counts are distinct counts and
    aggregate partially before the shuffle even for a user followed by much of the graph.
    """
    followers = edges.groupBy(F.col("followee").alias("uid")).agg(F.count(F.lit(1)).alias("followers"))
    followees = edges.groupBy(F.col("follower").alias("uid")).agg(F.count(F.lit(1)).alias("followees"))
    return (
        users.select("uid")
        .distinct()
        .join(followers, "uid", "left")
        .join(followees, "uid", "left")
        .select(
            "uid",
            F.coalesce("followers", F.lit(0)).cast("long").alias("followers"),
            F.coalesce("followees", F.lit(0)).cast("long").alias("followees"),
        )
    )


def graph_users(follow_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Every user id that appears in the follow log (either end) or as a post author."""
    return (
        follow_log.select(F.col("follower").alias("uid"))
        .union(follow_log.select(F.col("followee").alias("uid")))
        .union(posts.select(F.col("uid")))
        .where(F.col("uid").isNotNull())
        .distinct()
    )


def adjacency_lists(edges: DataFrame, direction: str = "followers") -> DataFrame:
    """Neighbours per user, oldest follow first, ties by the neighbour id as a decimal string.

    ``direction='followers'`` lists who follows each user; ``'followees'`` whom each user follows.
    """
    if direction == "followers":
        owner, other = "followee", "follower"
    elif direction == "followees":
        owner, other = "follower", "followee"
    else:
        raise ValueError("direction must be 'followers' or 'followees'")
    entries = F.struct(F.col("since"), F.col(other).cast("string").alias("_s"), F.col(other).alias("_n"))
    return edges.groupBy(F.col(owner).alias("uid")).agg(
        F.transform(F.array_sort(F.collect_list(entries)), lambda e: e["_n"]).alias("neighbours")
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Per followed user: follower count, the followers it follows back (ascending) and their share."""
    others = edges.where("follower != followee").select("follower", "followee")
    returned = others.select(F.col("followee").alias("follower"), F.col("follower").alias("followee"), F.lit(True).alias("_back"))
    marked = others.join(returned, ["follower", "followee"], "left")
    counted = marked.groupBy(F.col("followee").alias("uid")).agg(
        F.count(F.lit(1)).alias("followers"), F.array_sort(F.collect_list(F.when(F.col("_back"), F.col("follower")))).alias("mutual")
    )
    return counted.withColumn("share", F.size("mutual") / F.col("followers"))


def influence(edges: DataFrame, users: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """PageRank of ``users(uid)`` along follow edges, to within a relative ``tolerance`` per score.

    Users who follow nobody share their score among all. Rounds go on until no score changes by
    more than what all later rounds could still add up to.
    """
    others = edges.where("follower != followee")
    fans = others.groupBy("follower").agg((F.lit(1.0) / F.count(F.lit(1))).alias("part"))
    links = others.select("follower", "followee").join(fans, "follower").checkpoint()
    n = users.count()
    scores = users.select("uid", F.lit(1.0 / max(n, 1)).alias("score")).join(
        fans.select(F.col("follower").alias("uid"), F.lit(True).alias("follows")), "uid", "left"
    ).checkpoint()
    change = 1.0
    while n and change > tolerance * (1 - damping) / 2:
        idle = scores.agg(F.sum(F.when(F.col("follows").isNull(), F.col("score")))).first()[0] or 0.0
        given = links.join(scores, F.col("follower") == F.col("uid")).groupBy("followee").agg(F.sum(F.col("score") * F.col("part")).alias("given"))
        base = (1 - damping) / n + damping * idle / n
        scores = scores.join(given.withColumnRenamed("followee", "uid"), "uid", "left").select(
            "uid", (F.lit(base) + damping * F.coalesce("given", F.lit(0.0))).alias("score"), "follows", F.col("score").alias("before")
        ).checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = scores.drop("before")
    return scores.select("uid", "score")


def suggest_follows(edges: DataFrame, size: int = 10) -> DataFrame:
    """Accounts that most of a user's followees follow and the user does not, best first (ties: smaller id).

    Each user is sent the whole lists of the user's followees, and candidates are counted where these lists arrive.
    """
    checkpoint_root(edges.sparkSession)
    others = edges.where("follower != followee").select("follower", "followee").checkpoint()
    lists = others.groupBy("follower").agg(F.collect_list("followee").alias("candidates")).checkpoint()
    theirs = lists.withColumnRenamed("follower", "followee")
    reached = join_lists(others, theirs, "followee", "candidates")
    sent = reached.select("follower", "candidates", F.lit(False).alias("_known")).unionByName(lists.withColumn("_known", F.lit(True)))
    total = joined_items(others, theirs, "followee", "candidates").agg(F.sum("_items")).first()[0] or 0
    tasks = max(shuffle_partitions(edges.sparkSession), total // ITEMS_PER_PART)
    met = sent.repartition(tasks, "follower").select(F.col("follower").alias("uid"), "_known", F.explode("candidates").alias("candidate"))
    counted = met.where("uid != candidate").groupBy("uid", "candidate").agg(F.count("*").alias("via"), F.max("_known").alias("_known"))
    best = Window.partitionBy("uid").orderBy(F.col("via").desc(), "candidate")
    ranked = counted.where("not _known").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= size).select("uid", "rank", "candidate", "via")
