import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftnet.functions.codes import ring_hash
from driftnet.operators import geo, keys
from driftnet.plans import keys as kp
from driftnet.plans import keys_sql as sql
from tests.oracle import assert_same

CASES = [
    (kp.run_assign_shards, sql.SHARD_PLACEMENT_SQL),
    (kp.run_shard_load, sql.SHARD_LOAD_SQL),
    (kp.run_plan_rebalance, sql.SHARD_MOVES_SQL),
    (kp.run_assign_time_ids, sql.TIME_IDS_SQL),
    (kp.run_assign_short_links, sql.SHORT_LINKS_SQL),
    (kp.run_index_points, sql.POINT_CELLS_SQL),
    (kp.run_shard_placement_job, sql.SHARD_LOAD_CHANGE_SQL),
    (kp.run_cover_boxes, sql.BOX_CELLS_SQL),
]


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, run, statement):
    assert_same(run(spark, data_dir), data_dir, statement)


def test_ring_hash_example(spark):
    value = spark.range(1).select(ring_hash(F.lit("192.168.1.5:0")).alias("h")).first()["h"]
    assert value == 2281260232


def test_empty_ring_gives_null(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "url string")
    placed = keys.assign_shards(rows, "url", [], 3).collect()
    assert {r["node"] for r in placed} == {None}


def test_rebalance_moves_only_from_removed_or_to_added(spark):
    rows = spark.range(3000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("url"))
    moves = keys.plan_rebalance(rows, "url", kp.NODES, kp.NODES_AFTER, 3).collect()
    assert moves
    assert all(m["from_node"] == "node-c:6379" or m["to_node"] == "node-f:6379" for m in moves)


def test_short_code_examples(spark):
    rows = spark.range(100, 163).select(F.col("id").alias("seq"))
    codes = {r["id"]: r["code"] for r in keys.assign_short_links(rows, "seq", 0).collect()}
    assert [codes[i] for i in (0, 1, 61, 62)] == ["AAAAAAA", "AAAAAAB", "AAAAAA9", "AAAAABA"]


def test_short_links_gap_free_across_buckets(spark):
    rows = spark.range(0, 5000, 3).select(F.col("id").alias("seq"))
    ids = sorted(r["id"] for r in keys.assign_short_links(rows, "seq", 7, rows_per_bucket=10).collect())
    assert ids == list(range(7, 7 + len(ids)))


def test_time_id_example_and_spill(spark):
    base = dt.datetime(1970, 1, 1, 0, 0, 0, 1000)
    rows = spark.createDataFrame([(i, base) for i in range(4097)], "seq long, ts timestamp")
    out = keys.assign_time_ids(rows, "ts", ["seq"], 1, 2, millis_per_bucket=1).orderBy("seq").collect()
    assert out[0]["id"] == 4333568
    assert (out[4095]["id_ms"], out[4095]["sequence"]) == (1, 4095)
    assert (out[4096]["id_ms"], out[4096]["sequence"]) == (2, 0)
    ids = [r["id"] for r in out]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_time_ids_reject_bad_worker(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2026, 1, 1))], "seq long, ts timestamp")
    with pytest.raises(ValueError):
        keys.assign_time_ids(rows, "ts", ["seq"], 1, 32)


def test_geohash_examples_and_edges(spark):
    pts = spark.createDataFrame(
        [(1, -5.6, 42.6), (2, 0.0, 0.0), (3, 180.0, 90.0), (4, 200.0, 95.0), (5, None, 1.0)],
        "seq long, lon double, lat double",
    )
    five = {r["seq"]: r["hash"] for r in geo.index_points(pts, precision=5).collect()}
    assert five[1] == "ezs42"
    six = {r["seq"]: r for r in geo.index_points(pts, precision=6).collect()}
    assert six[2]["hash"] == "s00000"
    assert six[3]["max_lon"] == 180.0 and six[3]["max_lat"] == 90.0
    assert six[4]["hash"] is None and six[5]["hash"] is None


def test_point_lies_in_its_cell(spark):
    pts = spark.range(500).select(
        F.col("id").alias("seq"), (F.rand(1) * 360 - 180).alias("lon"), (F.rand(2) * 180 - 90).alias("lat")
    )
    cells = geo.index_points(pts, precision=7)
    bad = cells.where(
        (F.col("lon") < F.col("min_lon")) | (F.col("lon") > F.col("max_lon"))
        | (F.col("lat") < F.col("min_lat")) | (F.col("lat") > F.col("max_lat"))
    )
    assert bad.count() == 0


def test_cover_boxes_rules(spark):
    boxes = spark.createDataFrame(
        [(1, 1.0, 1.0, 1.0, 1.0, 4), (2, 10.0, 0.0, 5.0, 1.0, 4), (3, 121.499221, 38.872506, 121.563899, 38.906262, 6)],
        "box_id long, min_lon double, min_lat double, max_lon double, max_lat double, precision int",
    )
    cells = geo.cover_boxes(boxes)
    counts = {r["box_id"]: r["n"] for r in cells.groupBy("box_id").agg(F.count("*").alias("n")).collect()}
    assert counts.get(1) == 1 and 2 not in counts
    # Every covering cell overlaps its box with upper edges exclusive.
    joined = cells.join(boxes.select("box_id", F.col("min_lon").alias("bx0"), F.col("max_lon").alias("bx1"),
                                     F.col("min_lat").alias("by0"), F.col("max_lat").alias("by1")), "box_id")
    assert joined.where(~((F.col("min_lon") <= F.col("bx1")) & (F.col("max_lon") > F.col("bx0"))
                          & (F.col("min_lat") <= F.col("by1")) & (F.col("max_lat") > F.col("by0")))).count() == 0
    point = cells.where("box_id = 1").first()
    assert point["center_lon"] == (point["min_lon"] + point["max_lon"]) / 2


def test_link_job_restart_writes_nothing_new(spark, data_dir, tmp_path):
    access = spark.read.parquet(f"{data_dir}/access_log.parquet")
    root = str(tmp_path / "links")
    median = access.select(F.percentile("seq", 0.5).cast("long")).first()[0]
    first = kp.build_short_links(spark, access, root, [median])
    assert first.count() == access.where(F.col("seq") <= median).count()
    full = kp.build_short_links(spark, access, root, [median, None])
    again = kp.build_short_links(spark, access, root, [median, None])
    whole = kp.run_assign_short_links(spark, data_dir)
    got = sorted(tuple(r) for r in again.collect())
    assert got == sorted(tuple(r) for r in full.collect())
    assert got == sorted(tuple(r) for r in whole.select("seq", "id", "code", "url").collect())


def test_boxes_at_the_edges_of_the_map(spark):
    rows = [(1, 10.0, 0.0, 5.0, 1.0, 2), (2, 180.0, 90.0, 180.0, 90.0, 2), (3, 0.0, 0.0, 0.0, 0.0, 2)]
    boxes = spark.createDataFrame(rows, "box_id long, min_lon double, min_lat double, max_lon double, max_lat double, precision int")
    found = {(r["box_id"], r["hash"]) for r in geo.cover_boxes(boxes).collect()}
    points = spark.createDataFrame([(2, 180.0, 90.0), (3, 0.0, 0.0)], "box_id long, lon double, lat double")
    assert found == {(r["box_id"], r["hash"]) for r in geo.index_points(points, precision=2).collect()}


def test_heatmap_pixels_and_counts(spark):
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 22.5, 11.25, 2)], "box_id long, min_lon double, min_lat double, max_lon double, max_lat double, precision int")
    points = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (12.0, 1.0), (None, 1.0), (200.0, 1.0)], "lon double, lat double")
    rows = {(r["min_x"], r["min_y"]): r for r in geo.box_heatmaps(boxes, points).collect()}
    assert (rows[0, 0]["requests"], rows[0, 0]["max_x"], rows[0, 0]["max_y"]) == (2, 500, 500)
    assert rows[500, 0]["requests"] == 1 and rows[0, 500]["requests"] == 0
