"""Geohash cells: tagging points with their cell, and covering query boxes with cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftnet.functions.codes import geohash, interval_index, lat_bits, lon_bits

CELL_COLUMNS = ["hash", "min_lat", "max_lat", "min_lon", "max_lon"]


def _width(span: float, bits: Column) -> Column:
    return F.lit(span) / F.pow(F.lit(2.0), bits)


def _bounds(lon_idx: Column, lat_idx: Column, precision: Column) -> list[Column]:
    wlon, wlat = _width(360.0, lon_bits(precision)), _width(180.0, lat_bits(precision))
    return [
        (F.lit(-90.0) + lat_idx.cast("double") * wlat).alias("min_lat"),
        (F.lit(-90.0) + (lat_idx + 1).cast("double") * wlat).alias("max_lat"),
        (F.lit(-180.0) + lon_idx.cast("double") * wlon).alias("min_lon"),
        (F.lit(-180.0) + (lon_idx + 1).cast("double") * wlon).alias("max_lon"),
    ]


def index_points(points: DataFrame, lon: str = "lon", lat: str = "lat", precision: int = 6) -> DataFrame:
    """Add the geohash cell of each point and the cell's bounds.

    Longitude and latitude intervals are halved alternately, longitude first; a value at or
    above the midpoint takes the upper half. Points that are null or outside [-180, 180] x
    [-90, 90] get null cell columns.
    """
    p = F.lit(precision)
    ok = F.col(lon).between(-180.0, 180.0) & F.col(lat).between(-90.0, 90.0)
    staged = points.withColumn("_p", p).withColumn(
        "_xi", F.when(ok, interval_index(F.col(lon), -180.0, 360.0, lon_bits(p)))
    ).withColumn("_yi", F.when(ok, interval_index(F.col(lat), -90.0, 180.0, lat_bits(p))))
    cell = staged.withColumn("hash", F.when(ok, geohash("_xi", "_yi", "_p")))
    return cell.select(*points.columns, "hash", *_bounds(F.col("_xi"), F.col("_yi"), F.col("_p")))


def cover_boxes(boxes: DataFrame) -> DataFrame:
    """Every cell overlapping each box at the box's ``precision``, upper cell edges exclusive.

    A cell overlaps when ``cell.min <= box.max`` and ``cell.max > box.min`` on both axes. The
    candidate index ranges come from the box corners (widened by one cell for rounding) and
    are then checked against the exact cell edges. A box with ``min_lon > max_lon`` has none. The
    eastern and northern edge of the map belong to the last cells. The cells of a wide
    box are spread over tasks column by column.
    """
    boxes = boxes.where("min_lon <= max_lon and min_lat <= max_lat")
    p = F.col("precision")
    nlon, nlat = lon_bits(p), lat_bits(p)
    wlon, wlat = _width(360.0, nlon), _width(180.0, nlat)
    top_lon = F.pow(F.lit(2.0), nlon).cast("long") - 1
    top_lat = F.pow(F.lit(2.0), nlat).cast("long") - 1

    def idx_range(lo: Column, hi: Column, origin: float, width: Column, top: Column) -> Column:
        a = F.greatest(F.floor((lo - F.lit(origin)) / width).cast("long") - 1, F.lit(0).cast("long"))
        b = F.least(F.floor((hi - F.lit(origin)) / width).cast("long") + 1, top)
        return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<bigint>"))

    xs = boxes.select(
        "*", F.explode(idx_range(F.col("min_lon"), F.col("max_lon"), -180.0, wlon, top_lon)).alias("_xi")
    ).where(
        (F.lit(-180.0) + F.col("_xi").cast("double") * wlon <= F.col("max_lon"))
        & (
            (F.lit(-180.0) + (F.col("_xi") + 1).cast("double") * wlon > F.col("min_lon"))
            | ((F.col("min_lon") == 180.0) & (F.col("_xi") == top_lon))
        )
    ).repartition("box_id", "_xi")
    cells = xs.select(
        "*", F.explode(idx_range(F.col("min_lat"), F.col("max_lat"), -90.0, wlat, top_lat)).alias("_yi")
    ).where(
        (F.lit(-90.0) + F.col("_yi").cast("double") * wlat <= F.col("max_lat"))
        & (
            (F.lit(-90.0) + (F.col("_yi") + 1).cast("double") * wlat > F.col("min_lat"))
            | ((F.col("min_lat") == 90.0) & (F.col("_yi") == top_lat))
        )
    )
    bounds = _bounds(F.col("_xi"), F.col("_yi"), p)
    out = cells.select(
        "box_id", "_xi", "_yi", F.col("precision").alias("_p"), *bounds
    ).withColumn("hash", geohash("_xi", "_yi", "_p"))
    return out.select(
        "box_id",
        "hash",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"),
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("center_lon"),
    )


def box_heatmaps(boxes: DataFrame, points: DataFrame, width: int = 1000, height: int = 1000) -> DataFrame:
    """The cells of each box with their points and their pixels in an image of the box, y growing northwards.

    Pixels are null along an axis in which the box has no extent.
    """
    precisions = [r[0] for r in boxes.select("precision").distinct().collect()]
    cells = cover_boxes(boxes)
    tagged = points.select(F.lit(None).cast("string").alias("hash")).limit(0)
    for precision in precisions:
        tagged = tagged.unionByName(index_points(points.select("lon", "lat"), precision=precision).select("hash"))
    counts = tagged.where("hash is not null").groupBy("hash").agg(F.count(F.lit(1)).alias("requests"))
    frame = boxes.select("box_id", *[F.col(c).alias(f"_{c}") for c in ("min_lon", "max_lon", "min_lat", "max_lat")])

    def pixel(name: str, axis: str, size: int) -> Column:
        low, high = F.col(f"_min_{axis}"), F.col(f"_max_{axis}")
        return F.bround(F.try_divide(size * (F.col(name) - low), high - low)).cast("int")

    return cells.join(frame, "box_id").join(counts, "hash", "left").select(
        "box_id", "hash", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        pixel("min_lon", "lon", width).alias("min_x"), pixel("max_lon", "lon", width).alias("max_x"),
        pixel("min_lat", "lat", height).alias("min_y"), pixel("max_lat", "lat", height).alias("max_y"),
    )
