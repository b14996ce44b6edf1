"""Ranked word search of a set of items in all documents, by groups of documents that hold the same words.

A first pass counts in how many documents each of the items' words occurs. In the second, bitmaps tell for each item
which of its words a document has. Documents with equal bits form a group, whose score cannot exceed what its words
give at their best. Groups are scored from the highest such bound down, until the bound falls below the worst of the
best documents so far. Each task keeps only its best documents of every item.

A word's weight falls with the number of documents that hold it, and its occurrences count for less in long documents.
All but the logarithm in the weight is integer arithmetic, so results do not depend on the order of sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm import words as W

TOP = 20
#: Text of items that is searched for in one pass over the documents; more items take more passes.
ITEM_BYTES = 1 << 20
#: Documents whose scores are computed at once, at least.
SCORED = 64
NO_ID = np.iinfo(np.int64).max

BYTES = np.arange(256)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
GAPS = (BYTES < 0x80) & ~np.isin(LOWER, list(b"0123456789abcdefghijklmnopqrstuvwxyz"))


def term_codes(block: W.Block) -> tuple[np.ndarray, W.Spans]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    lowered = W.Block(LOWER[block.data], block.edges)
    spans = W.words(lowered, GAPS)
    return W.span_codes(lowered.data, spans), spans


def postings(block: W.Block, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and occurrences by term and document, for terms of the vocabulary; and all terms per document."""
    codes, spans = term_codes(block)
    term = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    known = vocabulary[term] == codes
    pairs, count = np.unique(term[known] * block.size + spans.doc[known], return_counts=True)
    return pairs // block.size, pairs % block.size, count, spans.counts()


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray, text: str) -> tuple[np.ndarray, int, int]:
    """Documents per term of the vocabulary, documents with any term, and terms of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, full, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for _, block in W.blocks(batches, text):
            term, _, _, sizes = postings(block, vocabulary)
            holding += np.bincount(term, minlength=len(vocabulary))
            full += np.count_nonzero(sizes)
            total += int(sizes.sum())
        there = np.flatnonzero(holding)
        term, number = np.append(there, [-1, -2]), np.append(holding[there], [full, total])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(number)], ["term", "number"])

    rows = docs.select(text).mapInArrow(count, "term long, number long").groupBy("term").agg(F.sum("number")).collect()
    found = dict(map(tuple, rows))
    holding = np.array([found.get(t, 0) for t in range(len(vocabulary))], np.int64)
    return holding, found.get(-1, 0), found.get(-2, 0)


def same_words(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by their column of bits: one document of each group, and the group of each document."""
    bits = np.packbits(present, axis=0)
    words = np.zeros((present.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    words[:, : len(bits)] = bits.T
    group = np.zeros(len(words), np.int64)
    for word in words.view(np.uint64).T:
        _, rank = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(words) + rank, return_index=True, return_inverse=True)
    return first, group


def best_documents(parts: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """``best``, rows of score and id from the best down, after scoring the documents that could still enter it.

    ``parts`` holds a row per term of the item and a column per document: what the term's occurrences are worth.
    """
    first, group = same_words(parts > 0)
    bound = (weights * parts.max(axis=1)) @ (parts[:, first] > 0)
    order = np.argsort(-bound, kind="stable")
    by_group = np.argsort(group, kind="stable")
    size = np.bincount(group)
    start = np.cumsum(size) - size
    reached = np.cumsum(size[order])
    at = 0
    while at < len(order) and bound[order[at]] >= (best[-1, 0] if len(best) == top else 1):
        to = int(np.searchsorted(reached, (reached[at - 1] if at else 0) + SCORED)) + 1
        docs = np.concatenate([by_group[start[g] : start[g] + size[g]] for g in order[at:to]])
        both = np.concatenate([best, np.stack([weights @ parts[:, docs], ids[docs]], axis=1)])
        both = both[both[:, 0] > 0]
        best = both[np.lexsort([both[:, 1], -both[:, 0]])[:top]]
        at = to
    return best


def ranked_block(docs: DataFrame, texts: list[str | None], top: int, text: str, id_col: str) -> DataFrame:
    """Rows (item, doc_id, score): the best documents of each text, by its place in ``texts``, from each task."""
    codes, spans = term_codes(W.string_block(pa.array(texts, pa.string())))
    vocabulary = np.unique(codes) if len(codes) else np.zeros(1, np.uint64)
    holding, full, total = corpus_counts(docs, vocabulary, text)
    weight = [math.floor(1000 * math.log((2 * full + 2) / (2 * n + 1))) for n in holding.tolist()]
    items = []
    for i in range(len(texts)):
        times = Counter(np.searchsorted(vocabulary, codes[spans.first[i] : spans.first[i + 1]]).tolist())
        terms = np.array(sorted(times), np.int64)
        items.append((terms, np.array([times[t] * weight[t] for t in terms.tolist()], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in items]
        for rows, block in W.blocks(batches, "text", 4 * W.BLOCK_BYTES):
            ids = rows.column("id").to_numpy()
            term, doc, count, sizes = postings(block, vocabulary)
            scale = 75 + 25 * sizes * full // max(total, 1)
            worth = 1_000_000_000 * count // (1000 * count + 12 * scale[doc])
            first = np.searchsorted(term, np.arange(len(vocabulary) + 1))
            for i, (terms, weights) in enumerate(items):
                width = first[terms + 1] - first[terms]
                if not width.any():
                    continue
                own = np.arange(width.sum()) + np.repeat(first[terms] - np.cumsum(width) + width, width)
                parts = np.zeros((len(terms), block.size), np.int64)
                parts[np.repeat(np.arange(len(terms)), width), doc[own]] = worth[own]
                best[i] = best_documents(parts, weights, ids, best[i], top)
        item = np.repeat(np.arange(len(best)), [len(b) for b in best])
        score, ids = np.concatenate([np.zeros((0, 2), np.int64), *best]).T
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(score)], ["item", "doc_id", "score"])

    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.col(text).alias("text"))
    return keyed.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each row (item_id, text) of ``items`` its ``top`` best documents.

    Documents without any word of an item are left out. Equal scores rank by ascending id; documents without an id
    come last among them. Every row of ``docs`` counts as a document, and every row of ``items`` is ranked for itself, so
    repeated ones repeat. Null and empty texts match nothing. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    first_of = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    results = []
    for number in range(passes):
        asked = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        found = ranked_block(docs, [r["text"] for r in asked], top, text, id_col)
        # Each task has its own best documents; these are ranked in parts first, as there may be very many tasks.
        found = found.withColumn("rank", first_of("item", F.pmod("doc_id", F.lit(64)))).where(F.col("rank") <= top)
        found = found.withColumn("rank", first_of("item")).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return ranked_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
