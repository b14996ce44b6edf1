"""Results kept in the shared checkpoint folder, so later steps neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftnet.session import checkpoint_root, work_dir


def kept(df: DataFrame) -> DataFrame:
    """Narrow rows after a reliable checkpoint; Spark removes the files when they are out of use."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared checkpoint folder, and read again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``rows``; otherwise joins shuffle it."""
    stored = kept(df)
    return F.broadcast(stored) if stored.count() <= rows else stored
