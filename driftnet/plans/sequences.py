"""Keyed event-log jobs: request admission, label smoothing, transfer progress, peer lists and
shared-document editing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftnet.operators import sequences
from driftnet.session import work_dir
from driftnet.sources.tables import read_table

QPS = 5


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    access = read_table(spark, folder, "access_log").select("seq", "host", "ts", "cost")
    return sequences.rate_limit(access, "host", "ts", "seq", "cost", QPS)


def run_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Admission of every request by a per-host token bucket at 5 requests per second."""
    return decisions(spark, folder)


def run_admission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Running admitted-request rate and its running maximum per host."""
    return sequences.admission_rate(decisions(spark, folder))


def smoothed(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.smooth_labels(read_table(spark, folder, "label_frames"))


def run_smooth_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent of each device's last five labels."""
    return smoothed(spark, folder).select("device", "seq", "code", "smoothed")


def run_label_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed-label changes with the label name where raw and smoothed agree."""
    return sequences.label_transitions(smoothed(spark, folder), read_table(spark, folder, "label_names"))


def run_transfer_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress reports of every transfer."""
    return sequences.transfer_progress(read_table(spark, folder, "transfer_chunks"))


def run_peer_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Live peers per node; rejected messages are written with their code."""
    peers, rejects = sequences.peer_membership(read_table(spark, folder, "peer_messages"))
    rejects.write.mode("errorifexists").parquet(work_dir(spark, "peer_rejects"))
    return peers


def run_edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Editing sessions per document and client, closed by 500 ms of quiet."""
    return sequences.edit_sessions(read_table(spark, folder, "edit_log"))


def run_merge_edit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Final text of every shared document after line-level three-way merges."""
    return sequences.merge_edit_log(read_table(spark, folder, "edit_log"))


def run_label_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each smoothed label stays on screen, per device."""
    return sequences.label_dwell_times(read_table(spark, folder, "label_frames"))
