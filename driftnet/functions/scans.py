"""Running aggregates that stay parallel when one key holds a large share of the rows.

A window partitioned only by a hot key runs in one task. ``bucketed_scan`` splits each key's
ordered rows into buckets (for example one per day), computes per-bucket totals on the small
aggregated table, and adds the carried-in total to a window partitioned by (key, bucket).

Each scan first hash-partitions its input by (key, bucket). The window and the per-bucket
totals both read that one exchange, so the input is computed and shuffled once even though
the scan uses it twice, and nested scans do not multiply the work upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    sums: dict[str, Column | str] | None = None,
    maxes: dict[str, Column | str] | None = None,
) -> DataFrame:
    """Add inclusive running sums and maxima per key in ``order``.

    ``bucket`` names a column that is non-decreasing along ``order`` within each key. Each
    output column ``name`` of ``sums`` or ``maxes`` is the running sum or maximum of its source
    over all earlier rows of the key (by bucket, then order) and the row itself.
    """
    sums = sums or {}
    maxes = maxes or {}
    keys = list(keys)
    staged = df
    for name, src in {**sums, **maxes}.items():
        staged = staged.withColumn(f"_v_{name}", src if isinstance(src, Column) else F.col(src))
    staged = staged.repartition(*keys, bucket)
    totals_aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums] + [
        F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes
    ]
    totals = staged.groupBy(*keys, bucket).agg(*totals_aggs)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before).alias(f"_c_{n}") for n in maxes],
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(carried, [*keys, bucket], "inner")
    out = joined
    for n in sums:
        out = out.withColumn(n, F.sum(f"_v_{n}").over(within) + F.col(f"_c_{n}"))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.max(f"_v_{n}").over(within), F.col(f"_c_{n}")))
    drop = [c for c in out.columns if c.startswith(("_v_", "_c_"))]
    return out.drop(*drop)


def day_bucket(ts: Column | str) -> Column:
    """Day number of a timestamp, used as a scan bucket."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("long")


def dense_positions(df: DataFrame, order: Sequence[str], bucket: Column, start: Column | int = 0) -> DataFrame:
    """Gap-free 0-based positions over the whole table in ``order``, without a global window.

    Rows are counted per bucket (``bucket`` must be non-decreasing in ``order``), the bucket
    counts are prefix-summed on the small counts table, and a row number within each bucket
    is added. The result column is ``_pos``.
    """
    staged = df.withColumn("_b", bucket).repartition("_b")
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        staged.join(offsets, "_b")
        .withColumn("_pos", F.col("_off") + F.row_number().over(within) - 1 + start_col)
        .drop("_off")
    )


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    src: Column | str | dict[str, Column | str],
    out: str | None = None,
) -> DataFrame:
    """Add the maximum of ``src`` over the strictly earlier rows of each key (null for the first).

    ``src`` is one column (written to ``out``) or a mapping of output names to columns, all
    computed in the same pass. As in ``bucketed_scan``, earlier buckets are carried in from a
    small table of per-bucket maxima, so a hot key is spread over its buckets.
    """
    keys = list(keys)
    columns = src if isinstance(src, dict) else {out: src}
    staged = df
    for name, col in columns.items():
        staged = staged.withColumn(f"_pv_{name}", col if isinstance(col, Column) else F.col(col))
    staged = staged.repartition(*keys, bucket)
    totals = staged.groupBy(*keys, bucket).agg(*[F.max(f"_pv_{n}").alias(f"_pt_{n}") for n in columns])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, bucket, *[F.max(f"_pt_{n}").over(before).alias(f"_pc_{n}") for n in columns])
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = staged.join(carried, [*keys, bucket], "inner")
    for n in columns:
        joined = joined.withColumn(n, F.greatest(F.max(f"_pv_{n}").over(within), F.col(f"_pc_{n}")))
    return joined.drop(*[c for c in joined.columns if c.startswith(("_pv_", "_pc_"))])


def segment_ids(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str], start: Column | str, out: str = "_seg") -> DataFrame:
    """Add ``out``: the number of segment starts (``start`` true) up to each row of its key."""
    flag = (start if isinstance(start, Column) else F.col(start)).cast("long")
    return bucketed_scan(df, keys, bucket, order, sums={out: flag})
