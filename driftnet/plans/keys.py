"""Key jobs over ``access_log``: shard placement, time ids, short links and geohash cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.operators import geo, georanges, keys
from driftnet.session import work_dir
from driftnet.sources.store import RunStore
from driftnet.sources.tables import read_table

NODES = ["node-a:6379", "node-b:6379", "node-c:6379", "node-d:6379", "node-e:6379"]
NODES_AFTER = ["node-a:6379", "node-b:6379", "node-d:6379", "node-e:6379", "node-f:6379"]
REPLICAS = 3
DATACENTER, WORKER = 1, 2
CELL_PREFIX = 2
FILES_PER_PREFIX = 4

LINK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)


def _access(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def run_assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct url placed on the five-node ring."""
    return keys.assign_shards(_access(spark, folder), "url", NODES, REPLICAS)


def run_shard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Urls per node on the five-node ring."""
    return keys.shard_load(run_assign_shards(spark, folder))


def run_plan_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Urls that move when node-c leaves and node-f joins."""
    return keys.plan_rebalance(_access(spark, folder), "url", NODES, NODES_AFTER, REPLICAS)


def run_shard_placement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ring job: writes the placement and the move plan, returns the load before and after."""
    out = work_dir(spark, "shards")
    access = _access(spark, folder)
    keys.assign_shards(access, "url", NODES, REPLICAS).write.mode("errorifexists").parquet(f"{out}/placement")
    placed = spark.read.parquet(f"{out}/placement")
    after = keys.place_on_ring(
        placed.withColumnRenamed("node", "from_node"),
        "hash",
        keys.ring_arcs(keys.ring_points(spark, NODES_AFTER, REPLICAS)),
        "to_node",
        len(NODES_AFTER) * REPLICAS + (1 << keys.LOOKUP_BITS),
    )
    after.where(~F.col("from_node").eqNullSafe(F.col("to_node"))).select("key", "from_node", "to_node").write.mode(
        "errorifexists"
    ).parquet(f"{out}/moves")
    before_load = keys.shard_load(placed).withColumn("phase", F.lit("before"))
    after_load = keys.shard_load(after.select("key", F.col("to_node").alias("node"))).withColumn("phase", F.lit("after"))
    return before_load.unionByName(after_load).select("phase", "node", "keys")


def run_assign_time_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Time-ordered ids for every request, datacenter 1 and worker 2."""
    ids = keys.assign_time_ids(_access(spark, folder).select("seq", "ts"), "ts", ["seq"], DATACENTER, WORKER)
    return ids.select("seq", "id", "id_ms", "datacenter", "worker", "sequence")


def run_assign_short_links(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids and short codes for every logged url, in seq order from 0."""
    return keys.assign_short_links(_access(spark, folder).select("seq", "url"), "seq", 0).select("seq", "id", "code", "url")


def build_short_links(spark: SparkSession, access: DataFrame, root: str, bounds: Sequence[int | None] = (None,)) -> DataFrame:
    """Number new urls in runs ending at each seq of ``bounds``, continuing a stored counter.

    Each run takes the rows after the last committed seq, numbers them from the stored next
    id, and commits the links with the new counter. A run that was committed before is
    skipped, so repeating the job after a stop writes no new or changed rows.
    """
    links = RunStore(spark, f"{root}/links", LINK_SCHEMA)
    last = links.last()
    start_run = (last["run"] + 1) if last else 0
    lo = last["last_seq"] if last else None
    next_id = last["next_id"] if last else 0
    for run, hi in list(enumerate(bounds))[start_run:]:
        batch = access.select("seq", "url")
        if lo is not None:
            batch = batch.where(F.col("seq") > lo)
        if hi is not None:
            batch = batch.where(F.col("seq") <= hi)
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("top")).first()
        numbered = keys.assign_short_links(batch, "seq", next_id).select("seq", "id", "code", "url")
        lo = hi if hi is not None else (stats["top"] if stats["top"] is not None else lo)
        next_id += stats["n"]
        links.commit(run, numbered, last_seq=lo, next_id=next_id)
    return links.read()


def run_index_points(spark: SparkSession, folder: str) -> DataFrame:
    """Geohash cells of request positions at precision 6, written partitioned by cell prefix."""
    cells = geo.index_points(_access(spark, folder).select("seq", "lon", "lat"), precision=6)
    out = work_dir(spark, "cells")
    prefixed = cells.withColumn("cell_prefix", F.coalesce(F.substring("hash", 1, CELL_PREFIX), F.lit("none")))
    # One task writes few prefixes, and a busy prefix is written by several.
    lots = prefixed.repartition("cell_prefix", F.pmod("seq", F.lit(FILES_PER_PREFIX)))
    lots.write.mode("errorifexists").partitionBy("cell_prefix").parquet(out)
    return spark.read.parquet(out).select("seq", *geo.CELL_COLUMNS)


def run_cover_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells covering every query box at its precision."""
    return geo.cover_boxes(read_table(spark, folder, "geo_boxes"))


def run_box_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of every query box in pixels, with the requests made from each."""
    return geo.box_heatmaps(read_table(spark, folder, "geo_boxes"), _access(spark, folder).select("lon", "lat"))


def run_box_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of 9-character geohash cells that cover every query box, with the requests made from each."""
    return georanges.box_ranges(read_table(spark, folder, "geo_boxes"), _access(spark, folder).select("lon", "lat"), precision=9)
