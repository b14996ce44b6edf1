"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are ordered by a code of their text, so equal texts are neighbours. Byte totals per range of
codes give every row its place on one line of bytes, which is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.store import kept

#: The order of codes is cut into this many ranges, whose totals are summed in one small window.
RANGES = 4096
#: Rows of one text are counted in blocks of this many consecutive ids, so a very frequent text has many blocks.
BLOCK_IDS = 1024


def balanced_shards(docs: DataFrame, size: Column, shards: int, text: str = "text", id_col: str = "doc_id", whole: float = 0.5) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard), text columns aside.

    Shards are contiguous stretches of the rows in text-code order, cut at equal shares of the summed
    ``size``. Rows of equal text share a shard unless together they exceed ``whole`` of its target
    size; larger groups are cut like the rest. Null texts count as one group of equal texts; null ids
    sort first; repeated rows get a slot each; an empty table gives an empty result. Existing columns
    named ``shard`` or ``slot`` are replaced, the text column is not returned.
    """
    code = F.xxhash64(F.col(text))
    rows = kept(
        docs.withColumns({"_size": size.cast("long"), "_code": code, "_block": F.floor(F.coalesce(F.col(id_col), F.lit(0)) / BLOCK_IDS)})
        .drop(text, "shard", "slot")
        .repartition("_code", "_block")
    )
    span = F.floor(F.shiftrightunsigned("_code", 32) / (2**32 // RANGES))
    blocks = rows.groupBy("_code", "_block").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    blocks = blocks.withColumn("_range", span)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = blocks.groupBy("_range").agg(F.sum("_bytes").alias("_b"), F.sum("_rows").alias("_r")).select(
        "_range",
        F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("_b0"),
        F.coalesce(F.sum("_r").over(earlier), F.lit(0)).alias("_r0"),
        F.sum("_b").over(everything).alias("_all"),
    )
    before = Window.partitionBy("_range").orderBy("_code", "_block").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("_range", "_code")
    placed = (
        blocks.join(ranges, "_range")
        .withColumn("_b0", F.col("_b0") + F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
        .withColumn("_r0", F.col("_r0") + F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumns({"_g0": F.min("_b0").over(group), "_g": F.sum("_bytes").over(group)})
        .drop("_bytes", "_rows", "_range")
    )
    within = Window.partitionBy("_code", "_block").orderBy(id_col, "_size")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.when(F.col("_g") * shards <= F.col("_all") * whole, F.col("_g0") + F.col("_g") / 2).otherwise(
        F.col("_b0") + F.sum("_size").over(upto) - F.col("_size") / 2
    )
    numbered = (
        rows.join(placed, ["_code", "_block"])
        .withColumn("shard", F.least(F.floor(middle * shards / F.greatest("_all", F.lit(1))), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_r0") + F.row_number().over(within) - 1)
    )
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (
        numbered.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("_row") - F.col("_first"))
        .select(*[c for c in rows.columns if not c.startswith("_")], "shard", "slot")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard; a document weighs its UTF-8 bytes and eight more for its length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "text"
    )
    return balanced_shards(docs, F.col("size"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
