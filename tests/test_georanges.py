import random

from pyspark.sql import functions as F

from driftnet.functions.codes import BASE32
from driftnet.operators.geo import cover_boxes, index_points
from driftnet.operators.georanges import box_ranges

BOX = "box_id long, min_lon double, min_lat double, max_lon double, max_lat double"


def number(text):
    return sum(BASE32.index(c) * 32**i for i, c in enumerate(reversed(text)))


def expected(spark, boxes, points, precision):
    """Ranges from the list of all cells, and each range's points one by one."""
    cells = {}
    for r in cover_boxes(boxes.withColumn("precision", F.lit(precision))).collect():
        cells.setdefault(r["box_id"], []).append(number(r["hash"]))
    edges = {r["box_id"]: r for r in boxes.collect()}
    places = [(r["lon"], r["lat"], number(r["hash"])) for r in index_points(points, precision=precision).where("hash is not null").collect()]
    out = []
    for box, own in cells.items():
        own.sort()
        starts = [c for i, c in enumerate(own) if i == 0 or own[i - 1] + 1 < c]
        ends = [c for i, c in enumerate(own) if i + 1 == len(own) or own[i + 1] > c + 1]
        b = edges[box]
        inside = [c for x, y, c in places if b["min_lon"] <= x <= b["max_lon"] and b["min_lat"] <= y <= b["max_lat"]]
        out += [(box, a, z, z - a + 1, sum(a <= c <= z for c in inside)) for a, z in zip(starts, ends)]
    return sorted(out)


def found(ranges):
    return sorted((r["box_id"], number(r["first_hash"]), number(r["last_hash"]), r["cells"], r["requests"]) for r in ranges.collect())


def test_equals_listing_all_cells(spark):
    rng = random.Random(3)
    corners = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(12)]
    boxes = [(i, x, y, min(180.0, x + rng.uniform(0, 6)), min(90.0, y + rng.uniform(0, 6))) for i, (x, y) in enumerate(corners)]
    boxes += [(20, 0.0, 0.0, 0.0, 0.0), (21, 180.0, -1.0, 180.0, 1.0), (22, 5.0, 90.0, 7.0, 90.0), (23, 9.0, 0.0, 8.0, 1.0), (24, -180.0, -90.0, 180.0, 90.0)]
    boxes += [(25, -0.5, -0.5, 0.5, 0.5), (26, 190.0, 0.0, 195.0, 1.0)]
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)] + [(x, y) for _, x, y, _, _ in boxes] * 2 + [(None, 1.0), (200.0, 0.0), (180.0, 90.0)]
    boxes, points = spark.createDataFrame(boxes, BOX), spark.createDataFrame(points, "lon double, lat double")
    for precision in (3, 4):
        assert found(box_ranges(boxes, points, precision)) == expected(spark, boxes, points, precision)


def test_wide_box_of_fine_cells(spark):
    """A quarter of the map is one range; one cell less on each side leaves many, but far fewer than cells."""
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 180.0, 90.0), (2, 10.0, 10.0, 10.09, 10.05)], BOX)
    rows = found(box_ranges(boxes, spark.createDataFrame([(10.09, 10.0)], "lon double, lat double"), 9))
    assert [r[3:] for r in rows if r[0] == 1] == [(1 << 43, 1)]
    fine = [r for r in rows if r[0] == 2]
    assert sum(r[4] for r in fine) == 1 and len(fine) < 6000 < 2_000_000 < sum(r[3] for r in fine)
