"""Explicit schemas of the stored input tables and a loader that applies them.

Reading with a declared schema keeps column types stable across files and lets Parquet
prune columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D, _B, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "follow_log": _schema(("event_id", _L), ("follower", _L), ("followee", _L), ("action", _S), ("ts", _TS)),
    "posts": _schema(("tid", _L), ("uid", _L), ("body", _S), ("location", _S), ("ts", _TS), ("original", _B)),
    "responses": _schema(
        ("seq", _L), ("fetched_at", _TS), ("url", _S), ("status", _I), ("body", _S),
        ("meta", T.MapType(_S, _S, True)),
    ),
    "catalog_exports": _schema(
        ("exported_at", _TS), ("doc_id", _S), ("title", _S), ("url", _S), ("rate", _D),
        *[(c, T.ArrayType(_S)) for c in ("directors", "casts", "genres", "source", "lang", "release_date", "runtime", "aliases")],
        ("imdb_url", _S), ("summary", _S),
    ),
    "persona_lines": _schema(("line_id", _L), ("file", _S), ("line", _S)),
    "search_log": _schema(("query_id", _L), ("ts", _TS), ("query", _S), ("page", _I)),
    "edit_log": _schema(
        ("doc", _S), ("seq", _L), ("ts", _TS), ("address", _S), ("user_agent", _S), ("action", _S), ("text", _S)
    ),
    "label_frames": _schema(("device", _S), ("seq", _L), ("ts", _TS), ("code", _I)),
    "label_names": _schema(("code", _I), ("name", _S)),
    "access_log": _schema(
        ("seq", _L), ("host", _S), ("ts", _TS), ("cost", _I), ("url", _S), ("lon", _D), ("lat", _D)
    ),
    "transfer_chunks": _schema(
        ("transfer", _S), ("seq", _L), ("started", _TS), ("ts", _TS), ("bytes", _L), ("size", _L)
    ),
    "peer_messages": _schema(("seq", _L), ("node", _S), ("node_port", _I), ("sender", _S), ("message", _S)),
    "geo_boxes": _schema(
        ("box_id", _L), ("min_lon", _D), ("min_lat", _D), ("max_lon", _D), ("max_lat", _D), ("precision", _I)
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder`` (``{folder}/{name}.parquet``) with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
