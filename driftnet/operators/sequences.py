"""Order-dependent jobs over keyed event logs: rate limiting, label smoothing, transfer progress,
peer lists, editing sessions and line-level merging of shared documents.

Each job orders rows within a key. Running counts and maxima use bucketed scans, so a key
that holds a large share of the rows is spread over many tasks. Where each row's outcome
depends on the previous outcome (token buckets, progress reports), the rows of a key are cut
at points where the state is known without looking back (a long enough pause), and only
the pieces between such points are replayed in order, in parallel, with ``mapInPandas``.
"""

from __future__ import annotations

import difflib
import sys
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftnet.functions.scans import bucketed_scan, prior_max, segment_ids
from driftnet.session import checkpoint_root

# Functions of this module run inside Python workers; ship them by value so that executors
# need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000
MINUTE_MICROS = 60 * MICROS
SEQ_BUCKET = 4096
BUFFER = 5
NO_LABEL = -1


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


# Consecutive pieces of one key that are replayed in the same partition.
PIECES_PER_BLOCK = 1024
# Buckets after which a piece without a pause is cut all the same.
BUCKETS_PER_PART = 256


def ordered_replay(pieces: DataFrame, key: str, sort: list[str], step, schema: str, state: list[str]) -> DataFrame:
    """Run ``step`` over every key's rows in ``(key, _seg, *sort)`` order, pieces in parallel.

    ``step(columns, heads, kept)`` takes rows as lists by name and returns new columns, among them those
    named in ``state``: the state after each row. At every head a part begins, in the state that the row's
    ``_in_*`` columns give or, where they are null, that the row itself tells. ``kept`` is what the call
    before returned beside its columns, for a part that goes on.

    A long piece is cut into parts by bucket ``_b``. At first each part begins as if it were a piece.
    Parts that turn out to begin in another state than the part before them left are replayed from that
    one, until all fit; a state that soon forgets its past needs few rounds, and no part is left wrong.
    """
    checkpoint_root(pieces.sparkSession)
    whole = ["_seg", "_part"]
    entry = [f"_in_{c}" for c in state]
    cut = pieces.withColumn("_part", F.floor(F.col("_b") / BUCKETS_PER_PART))
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = dict(f.split() for f in schema.split(", "))
    full = ", ".join([schema, "_seg long, _part long, _at long", *(f"{e} {kinds[c]}" for e, c in zip(entry, state))])

    def run(batches):
        last, kept, count = None, None, 0
        for pdf in batches:
            part = pdf[[key, *whole]]
            before = part.shift()
            heads = ((part != before) & ~(part.isna() & before.isna())).any(axis=1).to_numpy()
            if len(pdf) and last is not None:
                heads[0] = last != tuple(part.iloc[0])
            made, kept = step({c: pdf[c].tolist() for c in pdf.columns}, heads.tolist(), kept)
            yield pdf.assign(**made, _at=range(count, count + len(pdf)))[[*names, *whole, "_at", *entry]]
            last, count = (tuple(part.iloc[-1]) if len(pdf) else last), count + len(pdf)

    def replayed(rows: DataFrame) -> DataFrame:
        block = F.floor(F.col("_seg") / F.lit(PIECES_PER_BLOCK))
        return rows.repartition(F.col(key), block, F.col("_part")).sortWithinPartitions(key, *whole, *sort).mapInPandas(run, full)

    done = replayed(cut.withColumns({e: F.lit(None).cast(kinds[c]) for e, c in zip(entry, state)})).checkpoint()
    while True:
        ends = done.groupBy(key, *whole).agg(
            F.max_by(F.struct(*state), "_at").alias("_left"), F.first(F.struct(*[F.col(e).alias(c) for e, c in zip(entry, state)])).alias("_had")
        )
        before = ends.withColumn("_due", F.lag("_left").over(Window.partitionBy(key, "_seg").orderBy("_part")))
        wrong = before.where(F.col("_due").isNotNull() & ~F.col("_due").eqNullSafe(F.col("_had"))).select(
            key, *whole, *[F.col(f"_due.{c}").alias(e) for e, c in zip(entry, state)]
        ).checkpoint()
        if wrong.isEmpty():
            return done.select(*names)
        again = replayed(cut.join(wrong, [key, *whole]))
        done = done.join(wrong.select(key, *whole), [key, *whole], "left_anti").unionByName(again).checkpoint()


# ---------------------------------------------------------------- token bucket


def bucket_rate(qps: float) -> tuple[int, int]:
    """Tokens are counted in whole units, so that arithmetic is exact: units gained per microsecond, and units per token."""
    rate = Fraction(qps).limit_denominator(MICROS)
    return rate.numerator, MICROS * rate.denominator


def take_tokens(clock: int, tokens: int, at: int, cost: int, gain: int, unit: int) -> tuple[bool, int, int]:
    """Whether a request at time ``at`` is admitted, and the bucket's clock and tokens after it."""
    if (at - clock) * gain >= unit:
        tokens = min(tokens + (at - clock) * gain, cost * unit)
        clock = at
    admitted = tokens >= cost * unit
    return admitted, clock, tokens - cost * unit if admitted else tokens


def rate_limit(
    requests: DataFrame, key: str = "host", ts: str = "ts", order: str = "seq", cost: str = "cost", qps: float = 5
) -> DataFrame:
    """Admit or deny each request by a per-key token bucket that starts empty.

    Per key in ``(ts, order)`` order: tokens start at 0 and the clock at the first request.
    When ``elapsed * qps >= 1`` the bucket refills to ``min(tokens + elapsed * qps, cost)``
    and the clock moves to the request; the request is admitted, and its cost subtracted,
    when ``tokens >= cost``. A null cost is 1.

    A request whose pause since the previous one is at least ``max(1, cost) / qps`` always
    finds a full bucket, whatever came before; such requests start independent pieces.
    """
    gain, unit = bucket_rate(qps)
    staged = requests.select(
        order, key, ts, F.coalesce(F.col(cost), F.lit(1)).cast("long").alias("_cost"), _micros(ts).alias("_us")
    ).withColumn("_b", F.floor(F.col("_us") / F.lit(MINUTE_MICROS)).cast("long"))
    sort = ["_us", order]
    with_prev = prior_max(staged, [key], "_b", sort, "_us", "_prev")
    full = (F.col("_us") - F.col("_prev")) * F.lit(gain) >= F.greatest(F.col("_cost"), F.lit(1)) * F.lit(unit)
    pieces = segment_ids(with_prev.withColumn("_start", F.col("_prev").isNull() | full), [key], "_b", sort, "_start")
    schema = f"{order} long, {key} string, {ts} timestamp, admitted boolean, clock long, tokens long"

    def step(rows: dict[str, list], heads: list[bool], kept: tuple[int, int] | None):
        clock, tokens = kept or (0, 0)
        admitted, clocks, left = [], [], []
        columns = ("_us", "_cost", "_prev", "_in_clock", "_in_tokens")
        for head, t, c, prev, in_clock, in_tokens in zip(heads, *(rows[name] for name in columns)):
            if head and not pd.isna(in_clock):
                clock, tokens = int(in_clock), int(in_tokens)
            elif head:
                clock, tokens = t if pd.isna(prev) else int(prev), 0
            enough, clock, tokens = take_tokens(clock, tokens, t, c, gain, unit)
            admitted.append(enough)
            clocks.append(clock)
            left.append(tokens)
        return {"admitted": admitted, "clock": clocks, "tokens": left}, (clock, tokens)

    return ordered_replay(pieces, key, ["_us", order], step, schema, ["clock", "tokens"]).select(order, key, ts, "admitted")


def admission_rate(decisions: DataFrame, key: str = "host", ts: str = "ts", order: str = "seq") -> DataFrame:
    """Running admitted count, admitted requests per second since the key's first request, and
    the running maximum of that rate."""
    staged = decisions.withColumn("_us", _micros(ts)).withColumn(
        "_b", F.floor(F.col("_us") / F.lit(MINUTE_MICROS)).cast("long")
    )
    # The key's first time is its running minimum, taken as a running maximum of the negation.
    counted = bucketed_scan(
        staged, [key], "_b", ["_us", order],
        sums={"admitted_so_far": F.col("admitted").cast("long")}, maxes={"_neg_first": -F.col("_us")},
    ).withColumn("_first", -F.col("_neg_first"))
    rate = F.try_divide(
        F.col("admitted_so_far").cast("double"), (F.col("_us") - F.col("_first")).cast("double") / F.lit(float(MICROS))
    )
    rated = counted.withColumn("rate", F.when(F.col("_us") > F.col("_first"), rate))
    peaked = bucketed_scan(rated, [key], "_b", ["_us", order], maxes={"max_rate": "rate"})
    return peaked.select(order, key, "admitted_so_far", "rate", "max_rate")


# ---------------------------------------------------------------- label smoothing


def _with_context(numbered: DataFrame, key: str, context: int) -> DataFrame:
    """Rows tagged with ``_b``, their bucket of the dense frame number ``_n``, plus copies of
    the last ``context`` frames of each bucket placed in the next bucket (``_ctx`` true)."""
    size = max(SEQ_BUCKET, context + 1)
    staged = numbered.withColumn("_b", F.floor(F.col("_n") / F.lit(size)).cast("long"))
    copies = staged.where(F.pmod(F.col("_n"), F.lit(size)) >= size - context).withColumn("_b", F.col("_b") + 1)
    return staged.withColumn("_ctx", F.lit(False)).unionByName(copies.withColumn("_ctx", F.lit(True)))


def _buffer_mode(codes: Column, n: Column) -> Column:
    """Most frequent value of the five-slot buffer after frame ``n`` is written.

    ``codes`` holds the codes of frames ``n-4 .. n`` that exist (fewer at the start); frame
    ``m`` sits in slot ``m mod 5`` and missing frames leave -1. Ties go to the lowest slot.
    """
    size = F.size(codes)

    def slot(k: Column) -> Column:
        back = F.pmod(n - k, F.lit(BUFFER))
        return F.when(back < size, F.element_at(codes, (size - back).cast("int"))).otherwise(F.lit(NO_LABEL))

    buf = F.transform(F.sequence(F.lit(0), F.lit(BUFFER - 1)), slot)
    ranked = F.transform(
        F.sequence(F.lit(0), F.lit(BUFFER - 1)),
        lambda k: F.struct(
            (-F.size(F.filter(buf, lambda x: x == F.element_at(buf, k + 1)))).alias("c"),
            k.alias("k"),
            F.element_at(buf, k + 1).alias("v"),
        ),
    )
    return F.array_min(ranked)["v"]


def smooth_labels(frames: DataFrame, key: str = "device", order: str = "seq", code: str = "code") -> DataFrame:
    """``(key, order, code, smoothed, changed)``: the buffer mode after each frame, and whether it
    differs from the previous frame's (the first frame is compared with -1).

    Frames are numbered per key in ``order`` (repeated ``(key, order)`` rows are copies).
    Windows run per bucket of frame numbers with the previous bucket's last five frames
    copied in, so each frame sees its four predecessors and their predecessor's window.
    """
    distinct = frames.dropDuplicates([key, order]).select(key, order, code)
    numbered = bucketed_scan(
        distinct.withColumn("_nb", F.floor(F.col(order) / F.lit(SEQ_BUCKET)).cast("long")),
        [key], "_nb", [order], sums={"_n": F.lit(1).cast("long")},
    ).withColumn("_n", F.col("_n") - 1).drop("_nb")
    rows = _with_context(numbered, key, BUFFER)
    w = Window.partitionBy(key, "_b").orderBy(order)
    windowed = rows.withColumn("_codes", F.collect_list(code).over(w.rowsBetween(-(BUFFER - 1), 0)))
    smoothed = windowed.withColumn("smoothed", _buffer_mode(F.col("_codes"), F.col("_n")).cast("int"))
    flagged = smoothed.withColumn("changed", F.col("smoothed") != F.lag("smoothed", 1, NO_LABEL).over(w))
    return flagged.where(~F.col("_ctx")).select(key, order, code, "smoothed", "changed")


def label_transitions(smoothed: DataFrame, names: DataFrame, key: str = "device", order: str = "seq") -> DataFrame:
    """Add the label name where the raw code equals the smoothed label and the code is named."""
    named = smoothed.join(names.select(F.col("code").alias("_nc"), F.col("name").alias("_name")), F.col("smoothed") == F.col("_nc"), "left")
    return named.select(
        key, order, "smoothed", "changed", F.when(F.col("code") == F.col("smoothed"), F.col("_name")).alias("name")
    )


def label_dwell_times(frames: DataFrame) -> DataFrame:
    """Per device and smoothed label: how often it was shown, and for how long in all and at most.

    A label is shown from its first frame to the first frame of the next label, or to the device's last
    frame. A stay ends where a change begins, so each change looks back at the one before it.
    """
    times = frames.dropDuplicates(["device", "seq"]).select("device", "seq", _micros("ts").alias("us"))
    changes = smooth_labels(frames).where("changed").select("device", "seq", "smoothed").join(times, ["device", "seq"])
    last = times.groupBy("device").agg(F.max(F.struct("seq", "us")).alias("l"))
    ends = last.select("device", (F.col("l.seq") + 1).alias("seq"), F.lit(NO_LABEL).alias("smoothed"), F.col("l.us").alias("us"))
    marks = changes.unionByName(ends).withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET).cast("long"))
    stays = prior_max(marks, ["device"], "_b", ["seq"], F.struct("seq", "us", "smoothed"), "_from")
    shown = stays.where(F.col("_from.smoothed") != NO_LABEL).withColumn("_long", F.col("us") - F.col("_from.us"))
    return shown.groupBy("device", F.col("_from.smoothed").alias("label")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("_long").alias("total_us"), F.max("_long").alias("longest_us")
    )


# ---------------------------------------------------------------- transfer progress


def transfer_progress(chunks: DataFrame, key: str = "transfer", order: str = "seq") -> DataFrame:
    """Progress reports of each transfer.

    Per transfer in ``order``: ``received`` is the running byte count. The last report time
    starts at ``started``; a chunk at least one second after it is reported and becomes the
    last report. ``percent = 100 * received / size`` (null for size 0), ``rate`` = bytes since
    the previous report over seconds since it, ``eta = (size - received) / rate``.

    A chunk one second or more after ``started`` and after every earlier chunk is always
    reported; such chunks start independent pieces of the replay.
    """
    distinct = chunks.dropDuplicates([key, order])
    staged = distinct.select(
        key, order, "ts", "bytes", "size", _micros("ts").alias("_us"), _micros("started").alias("_st")
    ).withColumn("_b", F.floor(F.col(order) / F.lit(SEQ_BUCKET)).cast("long"))
    totals = bucketed_scan(staged, [key], "_b", [order], sums={"received": "bytes"})
    with_prev = prior_max(totals, [key], "_b", [order], "_us", "_pmax")
    base = F.greatest(F.col("_st"), F.col("_pmax"))
    start = F.col("_pmax").isNull() | (F.col("_us") >= base + F.lit(MICROS))
    pieces = segment_ids(with_prev.withColumn("_base", base).withColumn("_start", start), [key], "_b", [order], "_start")
    schema = f"{key} string, {order} long, ts timestamp, received long, size long, _us long, _st long, reported boolean, last long"

    def step(rows: dict[str, list], heads: list[bool], kept: int | None):
        last = kept
        reported, lasts = [], []
        for head, t, base, given in zip(heads, rows["_us"], rows["_base"], rows["_in_last"]):
            if head:
                last = int(base if pd.isna(given) else given)
            reported.append(t >= last + MICROS)
            last = t if reported[-1] else last
            lasts.append(last)
        return {"reported": reported, "last": lasts}, last

    replayed = ordered_replay(pieces, key, [order], step, schema, ["last"])
    reports = replayed.where("reported").drop("reported", "last").withColumn(
        "_b", F.floor(F.col(order) / F.lit(SEQ_BUCKET)).cast("long")
    )
    prev_r = prior_max(reports, [key], "_b", [order], {"_pt": "_us", "_pr": "received"})
    seconds = (F.col("_us") - F.coalesce("_pt", "_st")).cast("double") / F.lit(float(MICROS))
    rate = (F.col("received") - F.coalesce(F.col("_pr"), F.lit(0))).cast("double") / seconds
    out = prev_r.withColumn("rate", rate)
    return out.select(
        key,
        order,
        "ts",
        "received",
        F.when(F.col("size") != 0, F.lit(100.0) * F.col("received") / F.col("size")).alias("percent"),
        "rate",
        F.try_divide((F.col("size") - F.col("received")).cast("double"), F.nullif(F.col("rate"), F.lit(0.0))).alias("eta"),
    )


# ---------------------------------------------------------------- peer lists


def peer_actions(messages: DataFrame) -> DataFrame:
    """Each well-formed control message as ``(seq, node, peer, port, op, reject)``.

    ``op`` is ``set`` or ``remove`` for messages that change the peer list, null otherwise;
    ``reject`` holds the stateless reject codes (101, 102, 201). Unknown commands and
    malformed messages give no row.
    """
    parts = F.split(F.col("message"), " ", -1)
    cmd, n = F.get(parts, 0), F.size(parts)
    ip = F.when(cmd == "SRG", F.get(parts, 2)).otherwise(F.get(parts, 1))
    port = F.when(cmd == "REG", F.get(parts, 2).try_cast("int")).when(cmd == "SRG", F.get(parts, 1).try_cast("int"))
    well_formed = (
        ((cmd == "REG") & (n == 3) & port.isNotNull())
        | ((cmd == "SRG") & (n == 3) & port.isNotNull())
        | ((cmd == "URE") & (n == 2))
    )
    rows = messages.select("seq", "node", "node_port", "sender", cmd.alias("cmd"), ip.alias("peer"), port.alias("port")).where(
        well_formed
    )
    self_addr = (F.col("peer") == F.col("node")) & (F.col("port") == F.col("node_port"))
    reject = (
        F.when((F.col("cmd") == "REG") & self_addr, F.lit("101"))
        .when((F.col("cmd") == "REG") & (F.col("peer") != F.col("sender")), F.lit("102"))
        .when((F.col("cmd") == "URE") & (F.col("peer") != F.col("sender")), F.lit("201"))
    )
    op = (
        F.when(reject.isNotNull(), F.lit(None))
        .when(F.col("cmd").isin("REG", "SRG") & ~self_addr, F.lit("set"))
        .when(F.col("cmd") == "URE", F.lit("remove"))
    )
    return rows.select("seq", "node", "peer", "port", "cmd", op.alias("op"), reject.alias("reject"))


def peer_membership(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(peers, rejects)``: live ``(node, peer, port)`` after replaying each node's messages in seq
    order, and ``(seq, node, peer, code)`` for every rejected message.

    Whether a peer is live at the end depends only on the last message that set or removed
    it, so the replay is one aggregation per ``(node, peer)``. Removing an unknown peer
    (code 001) looks at the previous effective message of the same pair.
    """
    actions = peer_actions(messages)
    effective = actions.where(F.col("op").isNotNull())
    last = effective.groupBy("node", "peer").agg(F.max_by(F.struct("op", "port"), F.col("seq")).alias("_l"))
    peers = last.where(F.col("_l.op") == "set").select("node", "peer", F.col("_l.port").alias("port"))
    w = Window.partitionBy("node", "peer").orderBy("seq")
    unknown = effective.withColumn("_before", F.lag("op").over(w)).where(
        (F.col("op") == "remove") & (F.col("_before").isNull() | (F.col("_before") == "remove"))
    ).select("seq", "node", "peer", F.lit("001").alias("code"))
    stateless = actions.where(F.col("reject").isNotNull()).select("seq", "node", "peer", F.col("reject").alias("code"))
    return peers, stateless.unionByName(unknown)


# ---------------------------------------------------------------- editing sessions


def client_id(address: Column, user_agent: Column) -> Column:
    """Lower-case hex SHA-1 of the address followed directly by the user agent."""
    return F.sha1(F.concat(address, F.coalesce(user_agent, F.lit(""))))


def edit_sessions(edits: DataFrame, gap_micros: int = 500_000) -> DataFrame:
    """Bursts of ``key`` and ``sync`` activity per document and client.

    Per ``(doc, client)`` in time order, a row less than ``gap`` after the previous row joins
    its session. ``end`` is the last row's time plus the gap.
    """
    rows = edits.dropDuplicates(["seq"]).where(F.col("action").isin("key", "sync") & F.col("address").isNotNull())
    staged = rows.select(
        "doc", client_id(F.col("address"), F.col("user_agent")).alias("client"), "seq", "ts", "action", _micros("ts").alias("_us")
    ).withColumn("_b", F.floor(F.col("_us") / F.lit(MINUTE_MICROS)).cast("long"))
    keys, sort = ["doc", "client"], ["_us", "seq"]
    with_prev = prior_max(staged, keys, "_b", sort, "_us", "_prev")
    start = F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") >= F.lit(gap_micros))
    sessions = segment_ids(with_prev.withColumn("_start", start), keys, "_b", sort, "_start")
    return sessions.groupBy("doc", "client", "_seg").agg(
        F.min("ts").alias("start"),
        F.timestamp_micros(F.max("_us") + F.lit(gap_micros)).alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "sync").alias("syncs"),
    ).drop("_seg")


# ---------------------------------------------------------------- shared documents


def merge3(base: list[str], mine: list[str], theirs: list[str]) -> tuple[list[str], int]:
    """Line-level three-way merge; on a conflict ``mine`` wins. Returns ``(lines, conflicts)``.

    Lines of ``base`` matched in both other versions are stable; between stable lines, a
    side equal to the base takes the other side's change (Khanna, Kunal and Pierce, 2007).
    """
    def matches(other: list[str]) -> dict[int, int]:
        sm = difflib.SequenceMatcher(None, base, other, autojunk=False)
        return {b.a + i: b.b + i for b in sm.get_matching_blocks() for i in range(b.size)}

    ma, mb = matches(mine), matches(theirs)
    stable = [i for i in range(len(base)) if i in ma and i in mb]
    out: list[str] = []
    conflicts = 0
    io = ia = ib = 0
    for i in stable + [None]:
        jo, ja, jb = (len(base), len(mine), len(theirs)) if i is None else (i, ma[i], mb[i])
        if ja < ia or jb < ib:
            continue
        o, a, b = base[io:jo], mine[ia:ja], theirs[ib:jb]
        if a == o:
            out.extend(b)
        elif b == o or a == b:
            out.extend(a)
        else:
            out.extend(a)
            conflicts += 1
        if i is None:
            break
        out.append(mine[ja])
        io, ia, ib = jo + 1, ja + 1, jb + 1
    return out, conflicts


def text_lines(text) -> list[str]:
    """A text as its list of lines; null is no lines."""
    return [] if text is None or (isinstance(text, float) and pd.isna(text)) else str(text).split("\n")


MERGED_SCHEMA = "doc string, text string, lines int, syncs long, conflicts long, last_seq long"


def replay_document(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one document's edits in ``(ts, seq)`` order and return its final master text."""
    pdf = pdf.sort_values(["ts", "seq"], kind="stable")
    master: list[str] = []
    bases: dict[str, list[str]] = {}
    syncs = conflicts = 0
    for action, client, text in zip(pdf["action"], pdf["client"], pdf["text"]):
        if action == "create":
            master = text_lines(text)
        elif action == "open":
            bases[client] = list(master)
        elif action == "sync":
            merged, c = merge3(bases.get(client, master), text_lines(text), master)
            master = merged
            bases[client] = list(merged)
            syncs += 1
            conflicts += c
    return pd.DataFrame(
        {
            "doc": [pdf["doc"].iloc[0]],
            "text": ["\n".join(master)],
            "lines": [len(master)],
            "syncs": [syncs],
            "conflicts": [conflicts],
            "last_seq": [int(pdf["seq"].max())],
        }
    )


def merge_edit_log(edits: DataFrame) -> DataFrame:
    """Final master text of each document after replaying creates, opens and syncs.

    Opening copies the master to the client's base; a sync merges the client's text, its
    base and the master, and the result becomes both master and base. Each document's
    edits are one ordered chain, so a document is replayed in one task.
    """
    rows = edits.dropDuplicates(["seq"]).where(F.col("action").isin("create", "open", "sync"))
    staged = rows.select("doc", "seq", "ts", "action", client_id(F.col("address"), F.col("user_agent")).alias("client"), "text")
    return staged.groupBy("doc").applyInPandas(replay_document, MERGED_SCHEMA)
