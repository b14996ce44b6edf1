"""Near-duplicates by SimHash, found through a covering code.

A fingerprint holds one bit per majority vote over the hashes of a text's word shingles. Two
fingerprints within ``distance`` bits agree up to half of it in one of their 32-bit halves. In each
half, the codewords of the perfect binary Golay code on 23 bits serve as anchors: every half lies within
three bits of exactly one, its home. A fingerprint visits all anchors within three bits plus the half's
share of the distance, so of two near fingerprints one meets the other at the other's home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.components import components
from driftnet.llm.store import kept

CODE_BITS, CODE_RADIUS = 23, 3
#: Generator polynomial of the Golay code.
GENERATOR = 0b110001110101
#: Fingerprints at home per anchor beyond which the code is refined by the half's other bits.
CROWDED = 1000
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of the lower-cased words of ``text``; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    joined = b" ".join(found)
    starts = [0, *ends[: -shingle if len(found) > shingle else 0].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    codes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, stops)], np.uint64)
    votes = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * votes > len(codes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, code): the fingerprint of every whole text as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.large_string()).cast(pa.large_binary())
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], [id_col, "code"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(scan, f"`{id_col}` {kind}, code long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: equal for words at equal offsets from the code."""
    rest = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - 11), rest)
    return rest


def offsets_to_anchors(slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of at most ``CODE_RADIUS + slack`` bits by syndrome: first index per syndrome, offset, weight."""
    bits = [sum(1 << i for i in c) for n in range(CODE_RADIUS + slack + 1) for c in combinations(range(CODE_BITS), n)]
    offsets = np.array(bits, np.int64)
    found = syndromes(offsets)
    order = np.argsort(found, kind="stable")
    return np.searchsorted(found[order], np.arange(2049)), offsets[order], np.bitwise_count(offsets[order]).astype(np.int64)


def visits(codes: np.ndarray, distance: int, fine: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors that each fingerprint visits: (index of the fingerprint, anchor, is it the home).

    ``fine`` of the nine bits outside the code are part of the anchor as they stand, and a visitor
    also goes to anchors that differ there, as long as all excess stays within the half's share.
    """
    slack = distance // 2
    first, offsets, weights = offsets_to_anchors(slack)
    flips = np.array([sum(1 << i for i in c) for n in range(slack + 1) for c in combinations(range(fine), n)], np.int64)
    out = []
    for half in (0, 1):
        part = (codes >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        word, rest = part & (1 << CODE_BITS) - 1, part >> CODE_BITS & (1 << fine) - 1
        group = syndromes(word)
        number = first[group + 1] - first[group]
        who = np.repeat(np.arange(len(codes)), number)
        at = np.arange(len(who)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(first[group], number)
        excess = np.maximum(weights[at] - CODE_RADIUS, 0)
        for flip in flips:
            ok = np.flatnonzero(excess + int(flip).bit_count() <= slack)
            anchor = ((word[who[ok]] ^ offsets[at[ok]]) << fine | rest[who[ok]] ^ flip) << 1 | half
            out.append((who[ok], anchor, (weights[at[ok]] <= CODE_RADIUS) & (flip == 0)))
    return tuple(np.concatenate(x) for x in zip(*out))


def spanning_links(codes: np.ndarray, home: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``distance`` bits of a fingerprint at home, none twice.

    Whole groups of near copies meet at one anchor; a link is only given where it joins two parts.
    """
    hosts = np.flatnonzero(home)
    label = np.arange(len(codes))
    step = max(1, (1 << 21) // len(codes))
    for at in range(0, len(hosts), step):
        own = hosts[at : at + step]
        near = np.bitwise_count(codes[own, None] ^ codes[None, :]) <= distance
        for row in np.flatnonzero(near.sum(1) > 1):
            met = np.flatnonzero(near[row])
            parts, one = np.unique(label[met], return_index=True)
            if len(parts) > 1:
                other = met[one]
                yield np.repeat(codes[own[row]], len(other)), codes[other]
                label[np.isin(label, parts)] = parts[0]


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``code`` that connect all within ``distance`` bits."""
    total = codes.count()
    fine = min(32 - CODE_BITS, max(0, ceil(log2(max(total, 1) / (CROWDED << 12)))))

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                who, anchor, home = visits(part, distance, fine)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(part[who].view(np.int64)), pa.array(home)], ["anchor", "code", "home"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(anchor, code, home):
            cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1), len(anchor)]
            found = [x for i, j in zip(cuts, cuts[1:]) if home[i:j].any() for x in spanning_links(code[i:j], home[i:j], distance)]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting: list[tuple] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, code, home = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last or (waiting and waiting[-1][0][-1] != anchor[0]):
                waiting.append((anchor[:last], code[:last].view(np.uint64), home[:last]))
                yield from answer(*(np.concatenate(x) for x in zip(*waiting)))
                waiting = []
            waiting.append((anchor[last:], code[last:].view(np.uint64), home[last:]))
        if waiting:
            yield from answer(*(np.concatenate(x) for x in zip(*waiting)))

    met = codes.select("code").mapInArrow(replicate, "anchor long, code long, home boolean")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, code, component_id): the smallest id reachable over fingerprints within ``distance`` bits.

    Null and wordless texts have fingerprint 0 and link like any other. Repeated rows give repeated
    results; null ids are given the component's smallest id, or null if it has none. An empty table
    gives an empty result.
    """
    marked = kept(with_fingerprints(docs, shingle, text, id_col))
    distinct = kept(marked.groupBy("code").agg(F.min(id_col).alias("_least")))
    roots = components(near_links(distinct, distance)).withColumnRenamed("node", "code")
    rooted = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("code", "component_id"), "code").select(id_col, "code", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
