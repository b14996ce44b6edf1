"""Query boxes as ranges of fine geohash cells, to read tables that are sorted by geohash, and the points inside them.

The map is halved again and again, longitude first. A half that lies inside the box is one range of hashes, one outside
is dropped, and only those that the box's edge crosses are halved further. So the work follows the edge, not the area.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftnet.functions.codes import base32, interval_index
from driftnet.functions.scans import prior_max, segment_ids
from driftnet.session import checkpoint_root

# Functions of this module run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS_PER_CHARACTER = 5
#: After so many halvings the parts that an edge crosses are spread over tasks.
COARSE_BITS = 24
PARTS = "box_id long, x0 long, x1 long, y0 long, y1 long, level int, prefix long, inside boolean"


def interleaved_axis(prefix: np.ndarray, level: int, first: int) -> np.ndarray:
    """The bits of every second halving, beginning with halving ``first``, as one number."""
    out = np.zeros_like(prefix)
    for k in range(first, level, 2):
        out = out << 1 | prefix >> (level - 1 - k) & 1
    return out


def halved(parts: DataFrame, until: int, bits: int) -> DataFrame:
    """Halve the parts that an edge crosses until ``until`` halvings are made of the ``bits`` in all."""
    lon_bits, lat_bits = (bits + 1) // 2, bits // 2

    def halve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[batch["inside"]]
            for level, rows in batch[~batch["inside"]].groupby("level"):
                for k in range(int(level), until):
                    rows = rows.loc[rows.index.repeat(2)].reset_index(drop=True)
                    rows["prefix"] = rows["prefix"] * 2 + np.arange(len(rows)) % 2
                    prefix, x_free, y_free = rows["prefix"].to_numpy(), lon_bits - (k + 2) // 2, lat_bits - (k + 1) // 2
                    left, low = interleaved_axis(prefix, k + 1, 0) << x_free, interleaved_axis(prefix, k + 1, 1) << y_free
                    right, high = left + (1 << x_free) - 1, low + (1 << y_free) - 1
                    rows["inside"] = (left >= rows["x0"]) & (right <= rows["x1"]) & (low >= rows["y0"]) & (high <= rows["y1"])
                    rows["level"] = k + 1
                    rows = rows[(left <= rows["x1"]) & (right >= rows["x0"]) & (low <= rows["y1"]) & (high >= rows["y0"])]
                    yield rows[rows["inside"]]
                    rows = rows[~rows["inside"]]
                yield rows

    return parts.mapInPandas(halve, PARTS)


def cell_code(lon: str, lat: str, bits: int) -> Column:
    """The geohash cell of a position as a number: halvings of longitude and latitude in turn."""
    x = interval_index(F.col(lon), -180.0, 360.0, F.lit((bits + 1) // 2))
    y = interval_index(F.col(lat), -90.0, 180.0, F.lit(bits // 2))
    axis = lambda k: (x, (bits + 1) // 2) if k % 2 == 0 else (y, bits // 2)
    out = F.lit(0).cast("long")
    for k in range(bits):
        index, width = axis(k)
        out = out.bitwiseOR(F.shiftleft(F.shiftright(index, width - 1 - k // 2).bitwiseAND(F.lit(1)), bits - 1 - k))
    return out


def box_ranges(boxes: DataFrame, points: DataFrame, precision: int = 9) -> DataFrame:
    """``(box_id, first_hash, last_hash, cells, requests)``: the longest ranges of cells that cover each box, and their points.

    The cover is that of ``cover_boxes`` at ``precision`` characters, at most 12. A point counts if it lies inside the
    box, edges included. Boxes turned inside out or off the map have no ranges; null positions and those off the map
    don't count.
    """
    checkpoint_root(boxes.sparkSession)
    bits = BITS_PER_CHARACTER * precision
    on_map = boxes.where(
        "min_lon <= max_lon and min_lat <= max_lat and max_lon >= -180 and min_lon <= 180 and max_lat >= -90 and min_lat <= 90"
    )
    index = lambda c, low, span, n: interval_index(F.col(c), low, span, F.lit(n))
    whole = on_map.select(
        "box_id", index("min_lon", -180.0, 360.0, (bits + 1) // 2).alias("x0"), index("max_lon", -180.0, 360.0, (bits + 1) // 2).alias("x1"),
        index("min_lat", -90.0, 180.0, bits // 2).alias("y0"), index("max_lat", -90.0, 180.0, bits // 2).alias("y1"),
        F.lit(0).alias("level"), F.lit(0).cast("long").alias("prefix"), F.lit(False).alias("inside"),
    )
    coarse = halved(whole, min(COARSE_BITS, bits), bits).checkpoint()
    parts = halved(coarse.repartition("box_id", "prefix"), bits, bits).select(
        "box_id", "level", "prefix", F.expr(f"shiftleft(prefix, {bits} - level)").alias("first"),
        F.expr(f"shiftleft(prefix + 1, {bits} - level) - 1").alias("last"),
    ).withColumn("_b", F.shiftright("first", max(0, bits - COARSE_BITS)))
    before = prior_max(parts, ["box_id"], "_b", ["first"], "last", "_end")
    starts = before.withColumn("_start", F.col("_end").isNull() | (F.col("_end") + 1 < F.col("first")))
    runs = segment_ids(starts, ["box_id"], "_b", ["first"], "_start", "run").select("box_id", "level", "prefix", "first", "last", "run").checkpoint()

    valid = points.where("lon between -180 and 180 and lat between -90 and 90").select("lon", "lat", cell_code("lon", "lat", bits).alias("code"))

    def at_levels(rows: DataFrame, of: DataFrame) -> DataFrame:
        """Each point once for every level that occurs, with its part at that level."""
        levels = of.select(F.array_sort(F.collect_set("level"))).scalar()
        return rows.withColumn("level", F.explode(levels)).withColumn("prefix", F.expr(f"shiftright(code, {bits} - level)"))

    near = at_levels(valid, coarse).join(coarse.select("box_id", "level", "prefix"), ["level", "prefix"]).drop("level", "prefix")
    edges = ("min_lon", "max_lon", "min_lat", "max_lat")
    within = near.join(on_map.select("box_id", *edges), "box_id").where("lon between min_lon and max_lon and lat between min_lat and max_lat")
    counted = at_levels(within.groupBy("box_id", "code").agg(F.count("*").alias("n")), runs).join(runs, ["box_id", "level", "prefix"])
    requests = counted.groupBy("box_id", "run").agg(F.sum("n").alias("requests"))
    ranges = runs.groupBy("box_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.join(requests, ["box_id", "run"], "left").select(
        "box_id", base32("first", precision).alias("first_hash"), base32("last", precision).alias("last_hash"),
        (F.col("last") - F.col("first") + 1).alias("cells"), F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )
