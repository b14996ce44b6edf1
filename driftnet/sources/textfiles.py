"""Text files as tables of numbered lines, whichever pieces the files are read in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.session import work_dir

#: Pieces of files up to which their line counts are sent to every task; beyond, lines are shuffled to them.
BROADCAST_PIECES = 1_000_000


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    r"""Rows (line_id, file, pos, line): the lines of all text files under ``path``.

    ``file`` is the value of a ``file=...`` folder above the text file or else the text file's own name, without its
    ending. ``pos`` counts a file's lines from 0, ``line_id`` those of all files, ordered by ``file``. A line ends at
    ``\n``, ``\r`` or ``\r\n``; empty lines count.

    Spark reads a large file in pieces and knows each line's order within its piece only. The lines are therefore
    stored once with their piece, and a count of lines per piece then gives each piece its first number.
    """
    texts = spark.read.text(path, recursiveFileLookup=True)
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    own = F.regexp_replace(F.regexp_extract(name, "[^/]*$", 0), r"\.[^.]*$", "")
    folder = F.regexp_extract(name, "/file=([^/]*)/", 1)
    placed = texts.select(
        F.coalesce(F.nullif(folder, F.lit("")), own).alias("file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    stored = work_dir(spark, "text_lines")
    placed.write.mode("errorifexists").parquet(stored)
    lines = spark.read.schema(placed.schema).parquet(stored)
    pieces = lines.groupBy("file", "_path", "_piece").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    in_order = Window.orderBy("file", "_path", "_piece")
    in_file = Window.partitionBy("file").orderBy("_path", "_piece")
    before = lambda order: F.coalesce(F.sum("_lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("_path", "_piece", "_first", before(in_order).alias("_all"), before(in_file).alias("_own"))
    if pieces.count() <= BROADCAST_PIECES:
        pieces = F.broadcast(pieces)
    place = F.col("_at") - F.col("_first")
    return lines.join(pieces, ["_path", "_piece"]).select((place + F.col("_all")).alias("line_id"), "file", (place + F.col("_own")).alias("pos"), "line")
