import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftnet.operators import sequences as seqs
from driftnet.plans import sequences as sp
from driftnet.plans import sequences_sql as sql
from tests.oracle import assert_same, spark_rows

CASES = [
    (sp.run_rate_limit, sql.ADMISSIONS_SQL),
    (sp.run_admission_rate, sql.ADMISSION_RATE_SQL),
    (sp.run_smooth_labels, sql.SMOOTHED_LABELS_SQL),
    (sp.run_label_transitions, sql.LABEL_TRANSITIONS_SQL),
    (sp.run_transfer_progress, sql.TRANSFER_REPORTS_SQL),
    (sp.run_peer_membership, sql.LIVE_PEERS_SQL),
    (sp.run_edit_sessions, sql.EDIT_SESSIONS_SQL),
    (sp.run_label_dwell_times, sql.LABEL_DWELL_TIMES_SQL),
]


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, run, statement):
    assert_same(run(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_buckets_match_sql(spark, data_dir, monkeypatch, run, statement):
    """Hot keys are split into buckets; tiny buckets force every carry-over path."""
    monkeypatch.setattr(seqs, "SEQ_BUCKET", 3)
    monkeypatch.setattr(seqs, "MINUTE_MICROS", 5_000_000)
    monkeypatch.setattr(seqs, "PIECES_PER_BLOCK", 2)
    monkeypatch.setattr(seqs, "BUCKETS_PER_PART", 1)
    assert_same(run(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, run, statement):
    assert_same(run(spark, odd_dir), odd_dir, statement)


def _t(seconds):
    return dt.datetime(2026, 1, 1) + dt.timedelta(seconds=seconds)


def test_token_bucket_example(spark):
    times = [0, 0.1, 0.25, 0.3, 10, 10.01]
    rows = spark.createDataFrame([(i, "h", _t(s), None) for i, s in enumerate(times)], "seq long, host string, ts timestamp, cost int")
    got = [r["admitted"] for r in seqs.rate_limit(rows).orderBy("seq").collect()]
    assert got == [False, False, True, False, True, False]


def test_zero_cost_is_admitted(spark):
    rows = spark.createDataFrame([(1, "h", _t(0), 0), (2, "h", _t(0), 2)], "seq long, host string, ts timestamp, cost int")
    got = [r["admitted"] for r in seqs.rate_limit(rows).orderBy("seq").collect()]
    assert got == [True, False]


def _smooth(spark, codes):
    rows = spark.createDataFrame([("d", i, c) for i, c in enumerate(codes)], "device string, seq long, code int")
    return [r["smoothed"] for r in seqs.smooth_labels(rows).orderBy("seq").collect()]


def test_smoothing_examples(spark):
    assert _smooth(spark, [7, 7, 7]) == [-1, -1, 7]
    assert _smooth(spark, [1, 1, 2, 2, 3, 3])[-1] == 3


def test_transitions_and_names(spark):
    rows = spark.createDataFrame([("d", i, c) for i, c in enumerate([7, 7, 7, 8])], "device string, seq long, code int")
    names = spark.createDataFrame([(7, "seven")], "code int, name string")
    out = seqs.label_transitions(seqs.smooth_labels(rows), names).orderBy("seq").collect()
    assert [r["changed"] for r in out] == [False, False, True, False]
    assert [r["name"] for r in out] == [None, None, "seven", None]


def test_transfer_example(spark):
    rows = spark.createDataFrame(
        [("t", i, _t(0), _t(s), 100, 1000) for i, s in enumerate([0.5, 1.0, 1.5])],
        "transfer string, seq long, started timestamp, ts timestamp, bytes long, size long",
    )
    out = seqs.transfer_progress(rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["received"], r["percent"], r["rate"], r["eta"]) == (200, 20.0, 200.0, 4.0)


def test_transfer_size_zero_and_no_rate(spark):
    rows = spark.createDataFrame(
        [("t", 0, _t(0), _t(2), 0, 0)], "transfer string, seq long, started timestamp, ts timestamp, bytes long, size long"
    )
    r = seqs.transfer_progress(rows).first()
    assert r["percent"] is None and r["rate"] == 0.0 and r["eta"] is None


def test_peer_rules(spark):
    # Addresses and ports below are made up for the test.
    msgs = spark.createDataFrame(
        [
            (1, "10.0.0.1", 7000, "10.0.0.1", "REG 10.0.0.1 7000"),
            (2, "10.0.0.1", 7000, "10.0.0.2", "REG 10.0.0.3 7001"),
            (3, "10.0.0.1", 7000, "10.0.0.2", "REG 10.0.0.2 7002"),
            (4, "10.0.0.1", 7000, "10.0.0.5", "SRG 7005 10.0.0.4"),
            (5, "10.0.0.1", 7000, "10.0.0.9", "URE 10.0.0.4"),
            (6, "10.0.0.1", 7000, "10.0.0.8", "URE 10.0.0.8"),
            (7, "10.0.0.1", 7000, "10.0.0.2", "reg 10.0.0.2 7003"),
            (8, "10.0.0.1", 7000, "10.0.0.2", "REG 10.0.0.2 x"),
            (9, "10.0.0.1", 7000, "10.0.0.2", ""),
            (10, "10.0.0.1", 7000, "10.0.0.2", "REG 10.0.0.2 7009"),
        ],
        "seq long, node string, node_port int, sender string, message string",
    )
    peers, rejects = seqs.peer_membership(msgs)
    assert sorted(tuple(r) for r in peers.collect()) == [("10.0.0.1", "10.0.0.2", 7009), ("10.0.0.1", "10.0.0.4", 7005)]
    assert sorted((r["seq"], r["code"]) for r in rejects.collect()) == [(1, "101"), (2, "102"), (5, "201"), (6, "001")]


def test_sessions_gap_is_exclusive(spark):
    rows = spark.createDataFrame(
        [
            ("d", 1, _t(0), "1.1.1.1", "ua", "key", None),
            ("d", 2, _t(0.4999), "1.1.1.1", "ua", "sync", "x"),
            ("d", 3, _t(0.9999), "1.1.1.1", "ua", "key", None),
            ("d", 4, _t(0.9999), None, "ua", "key", None),
            ("d", 5, _t(1.0), "1.1.1.1", None, "key", None),
        ],
        "doc string, seq long, ts timestamp, address string, user_agent string, action string, text string",
    )
    out = seqs.edit_sessions(rows).collect()
    assert sorted((r["events"], r["syncs"]) for r in out) == [(1, 0), (1, 0), (2, 1)]


@pytest.mark.parametrize(
    "base,mine,theirs,want",
    [
        (["a", "b", "c"], ["a", "B", "c"], ["a", "b", "c"], ["a", "B", "c"]),
        (["a", "b", "c"], ["a", "b", "c"], ["a", "b", "C"], ["a", "b", "C"]),
        (["a", "b", "c"], ["A", "b", "c"], ["a", "b", "C"], ["A", "b", "C"]),
        (["a", "b", "c"], ["a", "X", "c"], ["a", "Y", "c"], ["a", "X", "c"]),
        ([], ["x"], [], ["x"]),
        (["a"], [], ["a"], []),
    ],
)
def test_three_way_merge(base, mine, theirs, want):
    assert seqs.merge3(base, mine, theirs)[0] == want


def test_merge_edit_log_replay(spark):
    # Document edits below are made up for the test.
    rows = spark.createDataFrame(
        [
            ("doc", 1, _t(0), None, None, "create", "a\nb\nc"),
            ("doc", 2, _t(1), "1.1.1.1", "ua", "open", None),
            ("doc", 3, _t(2), "2.2.2.2", "ub", "open", None),
            ("doc", 4, _t(3), "1.1.1.1", "ua", "sync", "A\nb\nc"),
            ("doc", 5, _t(4), "2.2.2.2", "ub", "sync", "a\nb\nC"),
            ("doc", 6, _t(5), "2.2.2.2", "ub", "key", None),
        ],
        "doc string, seq long, ts timestamp, address string, user_agent string, action string, text string",
    )
    out = seqs.merge_edit_log(rows).first()
    assert out["text"] == "A\nb\nC" and out["syncs"] == 2 and out["conflicts"] == 0


def test_plans_have_no_unpartitioned_window(spark, data_dir):
    for run in (sp.run_rate_limit, sp.run_smooth_labels, sp.run_transfer_progress, sp.run_edit_sessions):
        plan = run(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_empty_input(spark):
    empty = spark.createDataFrame([], "seq long, host string, ts timestamp, cost int")
    assert seqs.rate_limit(empty).count() == 0
    assert spark_rows(seqs.admission_rate(seqs.rate_limit(empty))) == []


def test_host_without_a_pause_is_replayed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(seqs, "BUCKETS_PER_PART", 1)
    costs = [1 + i * i % 5 for i in range(4000)]
    rows = [(i, "h", _t(i / 7), c) for i, c in enumerate(costs)]
    requests = spark.createDataFrame(rows, "seq long, host string, ts timestamp, cost int")
    cut = {r["seq"]: r["admitted"] for r in seqs.rate_limit(requests, qps=3).collect()}
    monkeypatch.setattr(seqs, "BUCKETS_PER_PART", 10**9)
    whole = {r["seq"]: r["admitted"] for r in seqs.rate_limit(requests, qps=3).collect()}
    assert cut == whole and 0 < sum(cut.values()) < len(cut)
