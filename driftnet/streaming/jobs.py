"""Structured Streaming forms of the feed, catalog and event-log jobs.

Each ``start_*`` function takes a streaming DataFrame, starts a query that keeps its state
in ``checkpoint`` and its output under ``root``, and returns the ``StreamingQuery``; the
matching ``read_*`` function returns the current output table. Outputs go through
``foreachBatch`` sinks that commit per batch id, so a batch replayed after a restart
writes nothing twice.

Ordered per-key jobs keep their state with Spark's stateful operators. Rows that arrive
after later rows of their key are placed by their order column: outputs that a late row
changes are emitted again, and the sinks keep the newest version of each key.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from driftnet.functions.scans import prior_max
from driftnet.operators import feeds, graph, sequences
from driftnet.operators.sequences import BUFFER, NO_LABEL, merge3, text_lines
from driftnet.sources.store import RunStore
from driftnet.streaming.history import keyed_state_store, with_history
from driftnet.streaming.sinks import AppendTable, VersionedTable

# The state functions below run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000
STATE_SCHEMA = "blob string"
_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType(), "double": T.DoubleType()}


def _struct(ddl: str) -> T.StructType:
    """A struct type from ``name type, ...`` with the simple types used here."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in (f.split() for f in ddl.split(","))])


def _start(frame: DataFrame, checkpoint: str, handle, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- follow graph


EDGE_STATE = T.StructType(
    [
        T.StructField("follower", T.LongType()),
        T.StructField("followee", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("since", T.TimestampType()),
    ]
)


def start_follow_graph(events: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Latest action per pair (by ts, then event id) as a streaming aggregation in update mode.

    Every pair that was ever logged stays in the state, so it is kept in RocksDB rather than in the memory of the tasks.
    """
    table = VersionedTable(events.sparkSession, f"{root}/pairs", EDGE_STATE, ["follower", "followee"])
    last = events.groupBy("follower", "followee").agg(
        F.max_by(F.struct("action", "ts"), F.struct("ts", "event_id")).alias("_l")
    )
    rows = last.select("follower", "followee", F.col("_l.action").alias("action"), F.col("_l.ts").alias("since"))
    with keyed_state_store(events.sparkSession):
        return _start(rows, checkpoint, lambda df, bid: table.write(df, bid), "update", **kw)


def read_follow_graph(spark: SparkSession, root: str) -> DataFrame:
    pairs = VersionedTable(spark, f"{root}/pairs", EDGE_STATE, ["follower", "followee"]).read()
    return pairs.where(F.col("action") == "follow").select("follower", "followee", "since")


# ---------------------------------------------------------------- fan-out


TIMELINE_SCHEMA = T.StructType(
    [
        T.StructField("owner", T.LongType()),
        T.StructField("tid", T.LongType()),
        T.StructField("author", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def start_fan_out(posts: DataFrame, follow_log: DataFrame, checkpoint: str, root: str, threshold: int = 200, **kw) -> StreamingQuery:
    """Push each micro-batch of posts with the follower state at post time.

    The follow log is static here: its validity intervals are written anew at every start, so a
    restart knows later follows. A batch only reads the intervals of its own authors.
    """
    spark = posts.sparkSession
    path = f"{root}/intervals/{uuid.uuid4().hex}"
    graph.edge_intervals(follow_log).write.parquet(path)
    intervals = spark.read.parquet(path)
    table = VersionedTable(spark, f"{root}/timelines", TIMELINE_SCHEMA, ["owner", "tid"])

    def handle(batch: DataFrame, bid: int) -> None:
        authors = batch.select(F.col("uid").alias("followee")).distinct()
        entries = feeds.fan_out(feeds.distinct_posts(batch), intervals.join(authors, "followee", "left_semi"), threshold)
        table.write(entries.dropDuplicates(["owner", "tid"]), bid)

    return _start(posts, checkpoint, handle, "append", **kw)


def read_fan_out(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/timelines", TIMELINE_SCHEMA, ["owner", "tid"]).read().select(*TIMELINE_SCHEMA.fieldNames())


# ---------------------------------------------------------------- movie catalog


def start_insert_new_movies(responses: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Insert-if-absent of each micro-batch's extracted movies; batch ids name the runs."""
    from driftnet.plans.catalog import MovieCatalogJob

    job = MovieCatalogJob(responses.sparkSession, root)

    def handle(batch: DataFrame, bid: int) -> None:
        for store in vars(job).values():
            if hasattr(store, "refresh"):
                store.refresh()
        top = batch.agg(F.max("seq")).first()[0]
        job.run(bid, batch, top)

    return _start(responses, checkpoint, handle, "append", **kw)


def read_insert_new_movies(spark: SparkSession, root: str) -> DataFrame:
    from driftnet.plans.catalog import MovieCatalogJob

    return MovieCatalogJob(spark, root).stored().select("doc_id", "seq", "title", "rate")


# ---------------------------------------------------------------- label smoothing


SMOOTHED_SCHEMA = "device string, seq long, code int, smoothed int"
FRAMES_PER_PART = 1024


def _next_frame(state: list, frame: list) -> tuple[list, int]:
    """Frames so far and the buffer of the last codes; the most frequent code in it, ties to the lowest slot."""
    number, buffer = state
    slot = number % BUFFER
    buffer = buffer[:slot] + [frame[1]] + buffer[slot + 1 :]
    return [number + 1, buffer], max(buffer, key=buffer.count)


def _smoothed_frames(key: tuple, frames: list[list], smoothed: list[int], state: list) -> list[tuple]:
    return [(*key, *frame, label) for frame, label in zip(frames, smoothed)]


def start_smooth_labels(frames: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Smoothed labels per device, frames numbered in seq order over those present.

    A late frame moves all later ones of its device by a slot, so these are smoothed again.
    """
    table = VersionedTable(frames.sparkSession, f"{root}/smoothed", _struct(SMOOTHED_SCHEMA), ["device", "seq"])
    history = (["seq", "code"], 1, [0, [NO_LABEL] * BUFFER], _next_frame, _smoothed_frames, FRAMES_PER_PART)
    smoothed = with_history(frames.select("device", "seq", "code"), "device", SMOOTHED_SCHEMA, *history)
    with keyed_state_store(frames.sparkSession):
        return _start(smoothed, checkpoint, lambda df, bid: table.write(df, bid), "update", **kw)


def read_smooth_labels(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/smoothed", _struct(SMOOTHED_SCHEMA), ["device", "seq"]).read()


# ---------------------------------------------------------------- token bucket


DECISION_SCHEMA = "seq long, host string, ts timestamp, admitted boolean"
REQUESTS_PER_PART = 1024


def start_rate_limit(requests: DataFrame, checkpoint: str, root: str, qps: float = 5, **kw) -> StreamingQuery:
    """Token-bucket decisions per host, right for requests of any lateness.

    A batch decides again what comes after each host's earliest new request; requests before it cost nothing.
    """
    table = VersionedTable(requests.sparkSession, f"{root}/decisions", _struct(DECISION_SCHEMA), ["seq"])
    gain, unit = sequences.bucket_rate(qps)

    def decide(bucket: list, request: list) -> tuple[list, bool]:
        clock, tokens = bucket
        us, _, cost = request
        admitted, *after = sequences.take_tokens(us if clock is None else clock, tokens, us, cost, gain, unit)
        return after, admitted

    def decisions(key: tuple, rows: list[list], admitted: list[bool], bucket: list) -> list[tuple]:
        return [(seq, *key, us, enough) for (us, seq, _), enough in zip(rows, admitted)]

    rows = requests.select("host", "seq", F.unix_micros("ts").alias("us"), F.coalesce("cost", F.lit(1)).cast("long").alias("cost"))
    history = (["us", "seq", "cost"], 2, [None, 0], decide, decisions, REQUESTS_PER_PART)
    decided = with_history(rows, "host", "seq long, host string, us long, admitted boolean", *history).withColumn("ts", F.timestamp_micros("us"))
    with keyed_state_store(requests.sparkSession):
        return _start(decided, checkpoint, lambda df, bid: table.write(df, bid), "update", **kw)


def read_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/decisions", _struct(DECISION_SCHEMA), ["seq"]).read()


# ---------------------------------------------------------------- transfer progress


CHUNKS_PER_PART = 1024
PROGRESS_SCHEMA = "transfer string, seq long, ts timestamp, reported boolean, received long, percent double, rate double, eta double"


def _next_chunk(state: list, chunk: list) -> tuple[list, tuple]:
    """Bytes received, and time and bytes at the last report, after a chunk; and what it reports."""
    received, last_time, last_bytes = state
    _, us, started, size_of_chunk, size = chunk
    received += size_of_chunk
    last_time = started if last_time is None else last_time
    if us < last_time + MICROS:
        return [received, last_time, last_bytes], (False, received, None, None, None)
    rate = (received - last_bytes) / ((us - last_time) / MICROS)
    report = (True, received, 100.0 * received / size if size else None, rate, (size - received) / rate if rate else None)
    return [received, us, received], report


def _chunk_reports(key: tuple, chunks: list[list], results: list[tuple], state: list) -> list[tuple]:
    return [(*key, chunk[0], chunk[1], *result) for chunk, result in zip(chunks, results)]


def start_transfer_progress(chunks: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Progress reports per transfer, with chunks placed by seq whatever their arrival.

    A batch goes through the chunks from the earliest new one on; those before it cost nothing.
    """
    table = VersionedTable(chunks.sparkSession, f"{root}/progress", _struct(PROGRESS_SCHEMA), ["transfer", "seq"])
    rows = chunks.select("transfer", "seq", "bytes", "size", F.unix_micros("ts").alias("us"), F.unix_micros("started").alias("started_us"))
    history = (["seq", "us", "started_us", "bytes", "size"], 1, [0, None, 0], _next_chunk, _chunk_reports, CHUNKS_PER_PART)
    reports = with_history(rows, "transfer", PROGRESS_SCHEMA.replace("ts timestamp", "us long"), *history).withColumn("ts", F.timestamp_micros("us"))
    with keyed_state_store(chunks.sparkSession):
        return _start(reports, checkpoint, lambda df, bid: table.write(df, bid), "update", **kw)


def read_transfer_progress(spark: SparkSession, root: str) -> DataFrame:
    rows = VersionedTable(spark, f"{root}/progress", _struct(PROGRESS_SCHEMA), ["transfer", "seq"]).read()
    return rows.where("reported").select("transfer", "seq", "ts", "received", "percent", "rate", "eta")


# ---------------------------------------------------------------- peer lists


PEER_EVENT_SCHEMA = "kind string, seq long, node string, peer string, port int, live boolean, code string"
PEER_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("peer", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("live", T.BooleanType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("node", T.StringType()),
        T.StructField("peer", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)


def _peer_state(key, batches: Iterator[pd.DataFrame], state):
    """Per node: the live peers; messages are applied in seq order."""
    peers = json.loads(state.get[0]) if state.exists else {}
    rows = pd.concat(list(batches)).sort_values("seq")
    out = []
    changed = {}
    for seq, peer, port, op, reject in zip(rows["seq"], rows["peer"], rows["port"], rows["op"], rows["reject"]):
        if isinstance(reject, str):
            out.append(("reject", int(seq), key[0], peer, None, None, reject))
        elif op == "set":
            peers[peer] = int(port)
            changed[peer] = int(seq)
        elif op == "remove":
            if peer in peers:
                del peers[peer]
                changed[peer] = int(seq)
            else:
                out.append(("reject", int(seq), key[0], peer, None, None, "001"))
    for peer, seq in changed.items():
        out.append(("peer", seq, key[0], peer, peers.get(peer), peer in peers, None))
    state.update((json.dumps(peers),))
    yield pd.DataFrame(out, columns=["kind", "seq", "node", "peer", "port", "live", "code"]).astype({"port": "Int32"})


def start_peer_membership(messages: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Live peers per node in update mode; rejected messages appended with their code."""
    spark = messages.sparkSession
    peers = VersionedTable(spark, f"{root}/peers", PEER_SCHEMA, ["node", "peer"])
    rejects = AppendTable(spark, f"{root}/rejects", REJECT_SCHEMA)
    events = sequences.peer_actions(messages).groupBy("node").applyInPandasWithState(
        _peer_state, PEER_EVENT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        peers.write(batch.where(F.col("kind") == "peer"), bid)
        rejects.write(batch.where(F.col("kind") == "reject"), bid)
        batch.unpersist()

    return _start(events, checkpoint, handle, "update", **kw)


def read_peer_membership(spark: SparkSession, root: str) -> DataFrame:
    rows = VersionedTable(spark, f"{root}/peers", PEER_SCHEMA, ["node", "peer"]).read()
    return rows.where("live").select("node", "peer", "port")


# ---------------------------------------------------------------- shared documents


DOCUMENT_SCHEMA = "doc string, text string, lines int, syncs long, conflicts long, last_seq long"


def _next_edit(state: dict, edit: list) -> tuple[dict, None]:
    """Master text, each client's base and the counts after an edit."""
    _, seq, action, client, text = edit
    state = state | {"last": max(state["last"], seq)}
    if action == "create":
        return state | {"master": text_lines(text)}, None
    if action == "open":
        return state | {"bases": state["bases"] | {client: state["master"]}}, None
    master, conflicts = merge3(state["bases"].get(client, state["master"]), text_lines(text), state["master"])
    counts = {"syncs": state["syncs"] + 1, "conflicts": state["conflicts"] + conflicts}
    return state | counts | {"master": master, "bases": state["bases"] | {client: master}}, None


def _current_document(key: tuple, edits: list[list], results: list[None], state: dict) -> list[tuple]:
    return [(*key, "\n".join(state["master"]), len(state["master"]), state["syncs"], state["conflicts"], state["last"])]


def start_merge_edit_log(edits: DataFrame, checkpoint: str, root: str, **kw) -> StreamingQuery:
    """Current master text of each document, merged as its edits arrive.

    A late edit is merged in its place: the document goes back to how it was then, and later edits are merged again.
    """
    table = VersionedTable(edits.sparkSession, f"{root}/documents", _struct(DOCUMENT_SCHEMA), ["doc"])
    rows = edits.where(F.col("action").isin("create", "open", "sync")).select(
        "doc", "seq", F.unix_micros("ts").alias("us"), "action", sequences.client_id(F.col("address"), F.col("user_agent")).alias("client"), "text"
    )
    empty = {"master": [], "bases": {}, "syncs": 0, "conflicts": 0, "last": -1}
    merged = with_history(rows, "doc", DOCUMENT_SCHEMA, ["us", "seq", "action", "client", "text"], 2, empty, _next_edit, _current_document)
    with keyed_state_store(edits.sparkSession):
        return _start(merged, checkpoint, lambda df, bid: table.write(df, bid), "update", **kw)


def read_merge_edit_log(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/documents", _struct(DOCUMENT_SCHEMA), ["doc"]).read()


# ---------------------------------------------------------------- editing sessions


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("syncs", T.LongType()),
    ]
)


EDIT_FIELDS = "doc string, seq long, ts timestamp, address string, user_agent string, action string"


def start_edit_sessions(edits: DataFrame, checkpoint: str, root: str, delay_seconds: int = 600, **kw) -> StreamingQuery:
    """Sessions per document and client, without rows that come too late.

    A row comes too late if its time is more than ``delay_seconds`` before the latest time of all rows with a smaller
    seq. Sessions that no later row can reach are appended for good; the edits of the others wait for the next batch.
    """
    spark = edits.sparkSession
    closed = AppendTable(spark, f"{root}/sessions", SESSION_SCHEMA)
    waiting = RunStore(spark, f"{root}/waiting", _struct(EDIT_FIELDS))
    fields = waiting.schema.fieldNames()

    def handle(batch: DataFrame, bid: int) -> None:
        waiting.refresh()
        if waiting.has_run(bid):
            return
        last = waiting.last()
        seen = last["last_seq"] if last else None
        timed = batch.select(*fields, F.unix_micros("ts").alias("_us"), F.floor(F.col("seq") / sequences.SEQ_BUCKET).alias("_b"))
        top = max((t for t in (timed.agg(F.max("_us")).first()[0], seen) if t is not None), default=None)
        latest = F.greatest(F.col("_top"), F.lit(seen).cast("long"))
        in_time = latest.isNull() | (F.col("_us") >= latest - delay_seconds * MICROS)
        rows = prior_max(timed, [], "_b", ["seq"], "_us", "_top").where(in_time & F.col("action").isin("key", "sync") & F.col("address").isNotNull())
        open_rows = waiting.read(latest_only=True).unionByName(rows.select(*fields))
        ended = sequences.edit_sessions(open_rows).where(F.unix_micros("end") < F.lit(top) - delay_seconds * MICROS)
        closed.write(ended, bid)
        spans = ended.select("doc", F.col("client").alias("_client"), "start", "end")
        within = (open_rows["doc"] == spans["doc"]) & (sequences.client_id(F.col("address"), F.col("user_agent")) == F.col("_client"))
        rest = open_rows.join(spans, within & (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")), "left_anti")
        waiting.commit(bid, rest, kind="snapshot", last_seq=top)

    return _start(edits, checkpoint, handle, "append", **kw)


def read_edit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions, and the open ones as they stand."""
    waiting = RunStore(spark, f"{root}/waiting", _struct(EDIT_FIELDS)).read(latest_only=True)
    return AppendTable(spark, f"{root}/sessions", SESSION_SCHEMA).read().unionByName(sequences.edit_sessions(waiting))
