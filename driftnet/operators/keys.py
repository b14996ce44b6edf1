"""Keys for whole tables: consistent-hash shard placement, time-ordered ids and short links.

Everything is a Column expression or a join against a table whose size is fixed by the
parameters (the ring's points), never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.functions.codes import base62, ring_hash
from driftnet.functions.scans import bucketed_scan, dense_positions

HASH_SPACE = 1 << 32
# Hashes are grouped by their top bits so that the ring lookup is an equi-join on the group
# plus a range check, instead of a nested loop over all points.
LOOKUP_BITS = 12
# A ring with at most this many arcs is broadcast; larger rings use a shuffled join.
BROADCAST_ARCS = 2_000_000

TIME_BITS, DATACENTER_BITS, WORKER_BITS, SEQUENCE_BITS = 41, 5, 5, 12
MILLIS_PER_BUCKET = 60_000


def ring_points(spark: SparkSession, nodes: Sequence[str], replicas: int) -> DataFrame:
    """``(point, node)`` of a ring: ``hash(node + ':' + i)`` for each replica ``i``.

    Points that collide keep the node whose name sorts first.
    """
    rows = [(n, i) for n in nodes for i in range(replicas)]
    raw = spark.createDataFrame(rows, "node string, replica int")
    hashed = raw.select(ring_hash(F.concat(F.col("node"), F.lit(":"), F.col("replica").cast("string"))).alias("point"), "node")
    return hashed.groupBy("point").agg(F.min("node").alias("node"))


def ring_arcs(points: DataFrame, bits: int = LOOKUP_BITS) -> DataFrame:
    """``(bucket, lo, hi, node)``: hashes in ``[lo, hi]`` belong to ``node``.

    Each point owns the hashes above the previous point up to itself; hashes above the
    highest point wrap around to the lowest point. Arcs are cut along the ``bits`` top bits
    of the hash (``bucket``) so that the lookup can join on the bucket. The table is made
    from the ring alone (at most points + 2**bits rows).
    """
    w = Window.orderBy("point")
    ordered = points.select(
        "point",
        "node",
        F.lag("point").over(w).alias("_prev"),
        F.first("node").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first_node"),
        F.max("point").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_max"),
    )
    main = ordered.select(
        F.coalesce(F.col("_prev") + 1, F.lit(0).cast("long")).alias("lo"), F.col("point").alias("hi"), "node"
    )
    wrap = ordered.where(F.col("_prev").isNull() & (F.col("_max") < HASH_SPACE - 1)).select(
        (F.col("_max") + 1).alias("lo"), F.lit(HASH_SPACE - 1).cast("long").alias("hi"), F.col("_first_node").alias("node")
    )
    arcs = main.unionByName(wrap)
    shift = 32 - bits
    return arcs.select(
        F.explode(F.sequence(F.shiftright("lo", shift), F.shiftright("hi", shift))).alias("bucket"), "lo", "hi", "node"
    )


def place_on_ring(rows: DataFrame, hash_col: str, arcs: DataFrame, out: str, arc_count: int, bits: int = LOOKUP_BITS) -> DataFrame:
    """Add column ``out``: the node owning each row's hash (null when the ring is empty)."""
    keyed = rows.withColumn("_bucket", F.shiftright(F.col(hash_col), 32 - bits))
    a = arcs.select(F.col("bucket").alias("_bucket"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("node").alias(out))
    if arc_count <= BROADCAST_ARCS:
        a = F.broadcast(a)
    cond = (keyed["_bucket"] == a["_bucket"]) & (keyed[hash_col] >= a["_lo"]) & (keyed[hash_col] <= a["_hi"])
    joined = keyed.join(a, cond, "left")
    return joined.drop("_bucket", "_lo", "_hi")


def _ring(spark: SparkSession, nodes: Sequence[str], replicas: int) -> tuple[DataFrame, int]:
    arcs = ring_arcs(ring_points(spark, nodes, replicas))
    return arcs, len(nodes) * replicas + (1 << LOOKUP_BITS)


def assign_shards(keys: DataFrame, key: str, nodes: Sequence[str], replicas: int = 3) -> DataFrame:
    """``(key, hash, node)``: each distinct key placed on the ring of ``nodes``.

    A key goes to the node of the first point at or above its hash, wrapping around to the
    lowest point; with no nodes the node is null.
    """
    spark = keys.sparkSession
    distinct = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    hashed = distinct.withColumn("hash", ring_hash(F.col("key")))
    if not nodes:
        return hashed.withColumn("node", F.lit(None).cast("string"))
    arcs, count = _ring(spark, nodes, replicas)
    return place_on_ring(hashed, "hash", arcs, "node", count).select("key", "hash", "node")


def shard_load(placed: DataFrame) -> DataFrame:
    """Keys per node; nodes without keys do not appear."""
    return placed.where(F.col("node").isNotNull()).groupBy("node").agg(F.count_distinct("key").alias("keys"))


def plan_rebalance(keys: DataFrame, key: str, before: Sequence[str], after: Sequence[str], replicas: int = 3) -> DataFrame:
    """``(key, from_node, to_node)`` for keys whose node changes between two rings.

    Both lookups run on the same hashed keys in one plan.
    """
    placed = assign_shards(keys, key, before, replicas).withColumnRenamed("node", "from_node")
    if after:
        arcs, count = _ring(keys.sparkSession, after, replicas)
        moved = place_on_ring(placed, "hash", arcs, "to_node", count)
    else:
        moved = placed.withColumn("to_node", F.lit(None).cast("string"))
    return moved.where(~F.col("from_node").eqNullSafe(F.col("to_node"))).select("key", "from_node", "to_node")


def assign_time_ids(
    rows: DataFrame, ts: str, order: Sequence[str], datacenter: int, worker: int, millis_per_bucket: int = MILLIS_PER_BUCKET
) -> DataFrame:
    """Add ``id, id_ms, datacenter, worker, sequence``: unique 64-bit ids increasing in ``order``.

    With ``i`` the zero-based rank of a row and ``ms`` its Unix milliseconds, the row's slot is
    ``i + max(ms * 4096 - rank)`` over the rows up to it; the slot's high bits are the id's
    millisecond and its low 12 bits the sequence, so a full millisecond spills into the next.
    The rank and the running maximum are computed per time bucket, with bucket offsets from
    a small table of per-bucket totals, so no step sees the whole table in one task.
    """
    for name, value in (("datacenter", datacenter), ("worker", worker)):
        if not 0 <= value < (1 << DATACENTER_BITS):
            raise ValueError(f"{name} must lie in 0-31")
    ms = F.unix_millis(F.col(ts))
    bucket = F.floor(ms / F.lit(millis_per_bucket)).cast("long")
    ranked = dense_positions(rows.withColumn("_ms", ms), [ts, *order], bucket)
    spread = ranked.withColumn("_v", F.col("_ms") * F.lit(1 << SEQUENCE_BITS) - F.col("_pos"))
    scanned = bucketed_scan(spread, [], "_b", [ts, *order], maxes={"_m": "_v"})
    slot = F.col("_pos") + F.col("_m")
    id_ms = F.shiftright(slot, SEQUENCE_BITS)
    seq_no = (slot.bitwiseAND(F.lit((1 << SEQUENCE_BITS) - 1))).cast("int")
    ident = (
        F.shiftleft(id_ms, DATACENTER_BITS + WORKER_BITS + SEQUENCE_BITS)
        .bitwiseOR(F.lit(datacenter << (WORKER_BITS + SEQUENCE_BITS)))
        .bitwiseOR(F.lit(worker << SEQUENCE_BITS))
        .bitwiseOR(seq_no)
    )
    return scanned.select(
        *rows.columns,
        ident.alias("id"),
        id_ms.alias("id_ms"),
        F.lit(datacenter).alias("datacenter"),
        F.lit(worker).alias("worker"),
        seq_no.alias("sequence"),
    )


def assign_short_links(rows: DataFrame, order: str, start: int | Column = 0, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``id`` (gap-free from ``start`` in ``order``) and its 7-character base-62 ``code``.

    ``order`` must be a unique integer column; numbering runs per range of it with offsets
    prefix-summed over the small table of range counts.
    """
    bucket = F.floor(F.col(order) / F.lit(rows_per_bucket)).cast("long")
    numbered = dense_positions(rows, [order], bucket, start).withColumnRenamed("_pos", "id").drop("_b")
    return numbered.withColumn("code", base62("id"))


def resolve_links(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Attach the url of each requested ``code``; unknown codes give null (case-sensitive)."""
    return requests.join(links.select("code", "url"), "code", "left").select(*requests.columns, "url")
