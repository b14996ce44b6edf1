"""Removal of word passages that an earlier document already has, found through fixed blocks.

Every document is cut into blocks of ``(width + 1) // 2`` words that do not overlap, so each passage of ``width``
words holds a whole block of the document it stands in. The blocks are the index. Every rolling window of a block's
length probes it, and each hit is extended to all passages around it, on both sides: a passage goes if an
earlier document has all of its words. Neighbouring passages merge into maximal repeats.

Windows travel as packed numbers, dealt out by their codes. What a run of documents can settle by itself is settled
before the shuffle, so a passage that a third of all documents share sends few numbers from each run of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.llm import words as W

WIDTH = 13
#: Text bytes whose windows are settled among themselves before they are dealt out.
RUN_BYTES = 4 * W.BLOCK_BYTES
NO_DOCUMENT = np.iinfo(np.int64).max

DEALT = "lot int, code binary, doc binary, place binary, indexed binary"
FOUND = "lot int, doc binary, place binary"
RUNS = "_doc long, _starts array<int>, _ends array<int>"


def packed(values: np.ndarray) -> bytes:
    """Numbers by byte rank, highest bytes together: documents and places in order then shrink to little."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(parts: list[bytes], kind: np.dtype) -> np.ndarray:
    width = np.dtype(kind).itemsize
    rows = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in parts]
    return np.concatenate([np.ascontiguousarray(r).view(kind)[:, 0] for r in rows] or [np.zeros(0, kind)])


def by_lot(lot: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per lot with its numbers, in their given order."""
    order = np.argsort(lot, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(lot[order]) != 0)) if len(lot) else order
    groups = np.split(order, first[1:]) if len(lot) else []
    blobs = [pa.array([packed(c[g]) for g in groups], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(lot[order][first].astype(np.int32)), *blobs], ["lot", *names])


def earliest_and_latest(code: np.ndarray, doc: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per window: the smallest document that has its code in the index, and the largest that has it at all."""
    order = np.argsort(code)
    if not len(order):
        return order, order
    first = np.flatnonzero(np.append(True, code[order][1:] != code[order][:-1]))
    width = np.diff(np.append(first, len(order)))
    low, high = np.empty_like(doc), np.empty_like(doc)
    low[order] = np.repeat(np.minimum.reduceat(np.where(indexed, doc, NO_DOCUMENT)[order], first), width)
    high[order] = np.repeat(np.maximum.reduceat(doc[order], first), width)
    return low, high


def hits(doc: np.ndarray, indexed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Windows that hit an earlier document's block, and the earliest blocks that are hit."""
    return (doc > low) | (indexed & (doc == low) & (high > low))


def repeats(doc: np.ndarray, indexed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Passages that an earlier document has."""
    return doc > low


def still_asked(doc: np.ndarray, indexed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Windows that other runs of documents must see: unsettled ones, and the earliest and latest of each code."""
    return (doc <= low) | (doc == high)


def settled_places(windows: DataFrame, rule: Callable[..., np.ndarray], code: type, before: int, after: int) -> DataFrame:
    """Runs of words per document around the windows that ``rule`` picks: from ``before`` words ahead to ``after`` behind."""
    lots = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[bytes]] = [[], [], [], []]
        for batch in batches:
            open_rows = batch.filter(batch.column("code").is_valid())
            for blobs, name in zip(waiting, ("code", "doc", "place", "indexed")):
                blobs += open_rows.column(name).to_pylist()
            yield batch.filter(batch.column("code").is_null()).select(["lot", "doc", "place"])
        codes, doc, place, indexed = (unpacked(b, k) for b, k in zip(waiting, (code, np.int64, np.int32, bool)))
        at = np.flatnonzero(rule(doc, indexed, *earliest_and_latest(codes, doc, indexed)))
        yield by_lot(lot_of(doc[at], lots), [doc[at], place[at]], ["doc", "place"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [(d, p) for b in batches for d, p in zip(b.column("doc").to_pylist(), b.column("place").to_pylist())]
        doc, place = unpacked([d for d, _ in blobs], np.int64), unpacked([p for _, p in blobs], np.int32)
        order = np.lexsort([place, doc])
        doc, start = doc[order], np.maximum(place[order] - before, 0)
        end = place[order] + after
        new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])) if len(doc) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        own = np.flatnonzero(np.append(True, np.diff(doc[first]) != 0)) if len(first) else first
        last = np.append(first[1:], len(doc)) - 1 if len(first) else first
        edges = pa.array(np.append(own, len(first)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[first][own]), *(pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (start[first], end[last]))],
            ["_doc", "_starts", "_ends"],
        )

    found = windows.repartitionById(lots, F.col("lot")).mapInArrow(settle, FOUND)
    return found.repartitionById(lots, F.col("lot")).mapInArrow(gather, RUNS)


def lot_of(numbers: np.ndarray, lots: int) -> np.ndarray:
    return (W.mixed(numbers.view(np.uint64)) % np.uint64(lots)).astype(np.int64)


def dealt(code: np.ndarray, doc: np.ndarray, place: np.ndarray, indexed: np.ndarray, rule: Callable[..., np.ndarray], short: bool, lots: int) -> Iterator[pa.RecordBatch]:
    """Windows by lot of their code, and by lot of their document those that their own run settles.

    With ``short``, half of each code is sent; the lot stands for part of the other half.
    """
    bounds = earliest_and_latest(code, doc, indexed)
    asked = np.flatnonzero(still_asked(doc, indexed, *bounds))
    sent = (code[asked] >> np.uint64(32)).astype(np.uint32) if short else code[asked]
    lot = (code[asked] & np.uint64(0xFFFFFFFF)) % np.uint64(lots)
    yield by_lot(lot.astype(np.int64), [sent, doc[asked], place[asked], indexed[asked]], ["code", "doc", "place", "indexed"])
    done = np.flatnonzero(rule(doc, indexed, *bounds))
    rows = by_lot(lot_of(doc[done], lots), [doc[done], place[done]], ["doc", "place"])
    none = pa.nulls(rows.num_rows, pa.binary())
    yield pa.RecordBatch.from_arrays([rows.column("lot"), none, rows.column("doc"), rows.column("place"), none], ["lot", "code", "doc", "place", "indexed"])


def marked(spans: W.Spans, starts: pa.Array, ends: pa.Array) -> np.ndarray:
    """Per word of a block: does it lie in one of its document's runs?"""
    counts = pa.compute.list_value_length(starts).fill_null(0).to_numpy()
    base, size = np.repeat(spans.first[:-1], counts), np.repeat(spans.counts(), counts)
    change = np.zeros(spans.first[-1] + 1, np.int64)
    np.add.at(change, base + np.minimum(starts.flatten().to_numpy(), size), 1)
    np.add.at(change, base + np.minimum(ends.flatten().to_numpy(), size), -1)
    return np.cumsum(change)[:-1] > 0


def repeated_words(docs: DataFrame, text: str, width: int) -> DataFrame:
    """Runs of words, per ``_doc``, that lie in a passage of ``width`` words of a smaller ``_doc``."""
    size = (width + 1) // 2
    lots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text, RUN_BYTES):
            spans = W.words(block)
            code, at = W.grams(W.span_codes(block.data, spans), spans.first, size)
            owner = spans.doc[at]
            long = spans.counts()[owner] >= width
            code, at, owner = code[long], at[long], owner[long]
            place = (at - spans.first[owner]).astype(np.int32)
            yield from dealt(code, rows.column("_doc").to_numpy()[owner], place, place % size == 0, hits, True, lots)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text, RUN_BYTES):
            spans = W.words(block)
            near = marked(spans, rows.column("_starts"), rows.column("_ends"))
            code, at = W.grams(W.span_codes(block.data, spans), spans.first, width)
            code, at = code[near[at]], at[near[at]]
            owner = spans.doc[at]
            place = (at - spans.first[owner]).astype(np.int32)
            yield from dealt(code, rows.column("_doc").to_numpy()[owner], place, np.ones(len(at), bool), repeats, False, lots)

    near = settled_places(docs.mapInArrow(probe, DEALT), hits, np.uint32, width - size, 1)
    return settled_places(docs.join(near, "_doc").mapInArrow(extend, DEALT), repeats, np.uint64, 0, width)


def without_repeated_passages(docs: DataFrame, width: int = WIDTH, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed``: each text less the passages that smaller ids already have.

    Every word in a run of ``width`` words that also stands in a document with a smaller id goes; passages are compared
    on the whole input. ``kept_text`` joins the other words by one space. Null texts have no words. Rows that share an
    id are one document, and must share a text. Rows without an id come after all others, ordered by a hash of their
    text, so equal ones are one document. Columns of the new names are replaced; an empty table gives an empty result.
    """
    added = ["kept_text", "n_words", "n_removed"]
    rest = [i for i, c in enumerate(docs.columns) if c not in added]
    numbered, at = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), docs.columns.index(text)
    own, ident = f"c{at}", F.col(f"c{docs.columns.index(id_col)}").cast("long")
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(own), 2)
    base = numbered.select(*[f"c{i}" for i in sorted({*rest, at})], F.coalesce(ident, stand_in).alias("_doc"))
    schema = T.StructType([docs.schema[i] for i in rest]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, own):
            spans = W.words(block)
            gone = marked(spans, rows.column("_starts"), rows.column("_ends"))
            removed = W.sums(gone, spans.first[:-1], spans.first[1:])
            columns = [*(rows.column(f"c{i}") for i in rest), W.joined_words(block, spans, ~gone), pa.array(spans.counts()), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return base.join(repeated_words(base, own, width), "_doc", "left").mapInArrow(remove, schema)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to earlier ones, with a digest of what it keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
