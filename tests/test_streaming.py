import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from driftnet.operators import sequences
from driftnet.sources.tables import SCHEMAS
from driftnet.streaming import jobs
from driftnet.streaming.history import GroupedHistory, OrderedHistory
from tests.oracle import spark_rows

START = dt.datetime(2026, 1, 1)


def run_parts(spark, root, name, parts, start):
    """Let the parts arrive one by one, each before a restart of the stream."""
    for i, part in enumerate(parts):
        part.select(*SCHEMAS[name].fieldNames()).coalesce(1).write.parquet(f"{root}/inbox/{i:03d}")
        files = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(f"{root}/inbox")
        start(files, f"{root}/checkpoint", f"{root}/out").awaitTermination()


def test_frame_ten_thousand_places_late(spark, tmp_path):
    frames = spark.range(12_000).select(
        F.lit("d").alias("device"), F.col("id").alias("seq"), F.timestamp_micros(F.lit(1_767_225_600_000_000) + F.col("id")).alias("ts"),
        (F.col("id") % 7 % 3).cast("int").alias("code"),
    )
    frames = frames.where("seq not in (50, 51, 9000)")  # as lost on the way
    late = frames.where("seq in (1000, 4095)")
    run_parts(spark, tmp_path, "label_frames", [frames.where("seq not in (1000, 4095)"), late], jobs.start_smooth_labels)
    expected = sequences.smooth_labels(frames).select("device", "seq", "code", "smoothed")
    assert spark_rows(jobs.read_smooth_labels(spark, f"{tmp_path}/out")) == spark_rows(expected)


def test_request_thirty_days_late(spark, tmp_path):
    rows = [(i, "h", START + dt.timedelta(days=40, seconds=i / 3), 1 + i % 2, "u", None, None) for i in range(40)]
    rows += [(100, "h", START + dt.timedelta(days=40, seconds=-0.1), 1, "u", None, None), (101, "h", START + dt.timedelta(days=10), 3, "u", None, None)]
    requests = spark.createDataFrame(rows, SCHEMAS["access_log"])
    parts = [requests.where("seq < 20"), requests.where("seq between 20 and 99"), requests.where("seq > 99")]
    run_parts(spark, tmp_path, "access_log", parts, lambda *a: jobs.start_rate_limit(*a, qps=2))
    expected = sequences.rate_limit(requests, qps=2).select("seq", "host", "ts", "admitted")
    assert spark_rows(jobs.read_rate_limit(spark, f"{tmp_path}/out")) == spark_rows(expected)


def test_open_sessions_are_kept_and_late_edits_dropped(spark, tmp_path):
    """Made-up edits; the same rows in other batches give the same sessions."""
    def edit(seq, minutes, action="key"):
        return (f"doc{seq % 2}", seq, START + dt.timedelta(minutes=minutes), "10.0.0.1", "agent", action, None)

    rows = [edit(1, 0), edit(2, 0.005), edit(3, 30, "open"), edit(4, 19.9), edit(5, 20.1), edit(6, 31, "sync"), edit(7, 1), edit(9, 25), edit(12, 31.005)]
    kept = spark.createDataFrame([r for r in rows if r[1] not in (4, 7)], SCHEMAS["edit_log"])
    for i, cuts in enumerate(([2, 5, 9], [9], [4, 8, 9])):
        frames = [spark.createDataFrame(rows[a:b], SCHEMAS["edit_log"]) for a, b in zip([0, *cuts], cuts)]
        run_parts(spark, tmp_path / str(i), "edit_log", frames, jobs.start_edit_sessions)
        assert spark_rows(jobs.read_edit_sessions(spark, f"{tmp_path / str(i)}/out")) == spark_rows(sequences.edit_sessions(kept))


def test_fan_out_after_a_restart_knows_new_follows(spark, tmp_path):
    posts = [(i, 1, "text", None, START + dt.timedelta(hours=i), True) for i in (1, 3)]
    follows = [(i, 10 + i, 1, "follow", START + dt.timedelta(hours=i)) for i in (0, 2)]
    logs = iter([spark.createDataFrame(follows[:n], SCHEMAS["follow_log"]) for n in (1, 2)])
    parts = [spark.createDataFrame([p], SCHEMAS["posts"]) for p in posts]
    (tmp_path / "out" / "intervals").mkdir(parents=True)  # as an interrupted first start leaves it
    run_parts(spark, tmp_path, "posts", parts, lambda stream, *a: jobs.start_fan_out(stream, next(logs), *a))
    found = {(r["owner"], r["tid"]) for r in jobs.read_fan_out(spark, f"{tmp_path}/out").collect()}
    assert found == {(1, 1), (10, 1), (1, 3), (10, 3), (12, 3)}


def shuffled_parts(spark, rows, schema, parts, seed):
    """Rows dealt to batches at random, some of them twice."""
    rng = random.Random(seed)
    dealt = [[] for _ in range(parts)]
    for row in rows:
        for part in rng.sample(dealt, rng.choice([1, 1, 1, 2])):
            part.append(row)
    return [spark.createDataFrame(p, schema) for p in dealt]


def test_edits_in_any_batches_give_the_merged_document(spark, tmp_path):
    """Made-up clients who edit lines of two documents, each edit arriving in any batch."""
    rng = random.Random(7)
    rows = [(d, i, START, None, None, "create", "a\nb\nc\nd") for i, d in enumerate(("x", "y"))]
    for i in range(2, 150):
        doc, client = rng.choice("xy"), f"10.0.0.{rng.randrange(3)}"
        text = "\n".join(rng.choice([w, w, w.upper(), f"{w}{i}"]) for w in "abcd" if rng.random() < 0.9)
        action = rng.choice(["open", "sync", "sync", "key"])
        rows.append((doc, i, START + dt.timedelta(seconds=rng.randrange(400)), client, "agent", action, text if action == "sync" else None))
    edits = spark.createDataFrame(rows, SCHEMAS["edit_log"])
    run_parts(spark, tmp_path, "edit_log", shuffled_parts(spark, rows, SCHEMAS["edit_log"], 4, 1), jobs.start_merge_edit_log)
    assert spark_rows(jobs.read_merge_edit_log(spark, f"{tmp_path}/out")) == spark_rows(sequences.merge_edit_log(edits))


def test_chunks_in_any_batches_give_the_same_reports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "CHUNKS_PER_PART", 8)
    rng = random.Random(9)
    rows = [("t", i, START, START + dt.timedelta(seconds=i * 0.3 + rng.random()), rng.randrange(900), 50_000) for i in range(100)]
    rows += [("u", i, START, START + dt.timedelta(seconds=i), 5, 0) for i in range(4)]
    chunks = spark.createDataFrame(rows, SCHEMAS["transfer_chunks"])
    run_parts(spark, tmp_path, "transfer_chunks", shuffled_parts(spark, rows, SCHEMAS["transfer_chunks"], 3, 2), jobs.start_transfer_progress)
    want = sequences.transfer_progress(chunks)
    assert spark_rows(jobs.read_transfer_progress(spark, f"{tmp_path}/out").select(*want.columns)) == spark_rows(want)


def test_rows_before_the_earliest_new_one_are_not_gone_through():
    """The state of one key, kept in dictionaries here."""
    seen = []

    class Values(dict):
        exists = lambda self: bool(self)
        get = lambda self: self["v"]
        update = lambda self, v: self.__setitem__("v", v)
        getValue = dict.__getitem__
        updateValue = dict.__setitem__

    def step(total, row):
        seen.append(row[0])
        return total + row[1], total + row[1]

    history = OrderedHistory(["at", "n"], 1, 0, step, lambda key, rows, results, state: (results[-1], state), 10)
    history.parts, history.firsts = Values(), Values()
    give = lambda places: list(history.handleInputRows(("k",), iter([pd.DataFrame({"at": places, "n": 1})]), None))
    assert give(list(range(100))) == [(100, 100)]
    seen.clear()
    assert give([100, 101]) == [(102, 102)] and min(seen) == 90
    seen.clear()
    assert give([55.5]) == [(103, 103)] and min(seen) == 50
    assert give([-1, 3]) == [(104, 104)]


def test_keys_of_a_group_are_stored_together_but_gone_through_apart():
    """The state of one group, kept in dictionaries here that count how often they are asked."""
    asked = []

    class Values(dict):
        get = lambda self: asked.append("get") or self.setdefault("v", None)
        update = lambda self, v: asked.append("update") or self.__setitem__("v", v)
        getValue = lambda self, k: asked.append("part") or self[k]
        updateValue = lambda self, k, v: asked.append("part") or self.__setitem__(k, v)

    def step(total, row):
        return total + row[1], total + row[1]

    history = GroupedHistory("k", ["k", "total"], ["at", "n"], 1, 0, step, lambda key, rows, results, state: [(*key, state)], 10)
    history.earlier, history.group = Values(), Values()

    def give(rows):
        asked.clear()
        frames = history.handleInputRows((0,), iter([pd.DataFrame(rows, columns=["k", "at", "n"])]), None)
        return {k: total for frame in frames for k, total in frame.itertuples(index=False)}

    keys = [f"k{i}" for i in range(200)]
    assert give([(k, 0, 1) for k in keys] + [(None, 0, 5)]) == dict.fromkeys(keys, 1) | {None: 5}
    assert asked == ["get", "update"]
    assert give([("long", i, 1) for i in range(1, 96)]) == {"long": 95}
    assert give([("long", 96, 1), ("k3", 1, 1)]) == {"long": 96, "k3": 2} and asked == ["get", "update"]
    assert give([("long", 55.5, 1), ("long", 0, 1)]) == {"long": 98}
    assert give([("long", 97 + i, 1) for i in range(30)]) == {"long": 128}


def test_follow_pairs_are_kept_outside_the_memory_of_tasks(spark, tmp_path):
    log = "event_id long, follower long, followee long, action string, ts timestamp"
    rows = spark.range(6).selectExpr("id as event_id", "id % 3 as follower", "7L as followee", "if(id = 5, 'unfollow', 'follow') as action", "timestamp_seconds(id) as ts")
    rows.write.parquet(f"{tmp_path}/log")
    query = jobs.start_follow_graph(spark.readStream.schema(log).parquet(f"{tmp_path}/log"), f"{tmp_path}/checkpoint", f"{tmp_path}/out")
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for p in query.recentProgress for state in p["stateOperators"] for name in state["customMetrics"])
    assert sorted(r["follower"] for r in jobs.read_follow_graph(spark, f"{tmp_path}/out").collect()) == [0, 1]
