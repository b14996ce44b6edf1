"""Removal of long byte strings that an earlier document already has, by suffix sorting.

A string of ``length`` bytes is keyed by the smallest code among the short grams inside it, so equal
strings share a key wherever they stand. Neighbouring strings with one key form a piece. Equal pieces
are settled by their codes alone: the document with the smallest id keeps them. Pieces that share a key but
differ are sorted together: a breadth-first backward extension over their Burrows-Wheeler transform finds
common prefixes by increasing length and stops at ``length``; what then still hangs together is repeated.
Where too many pieces share a key, the smallest document of each string is aggregated instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm import words as W
from driftnet.llm.store import kept, written

LENGTH = 50
GRAM = 16
#: Differing pieces of one key beyond which their strings are aggregated instead of sorted.
CROWDED = 20_000
#: A string is common if it makes up more than one part in so many of the aggregated ones; so no more can be common.
COMMON = 10_000
#: Bytes that are suffix-sorted at once, whole keys aside.
SORTED_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LAST = np.iinfo(np.int64).max


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2 to the 64."""
    grown = lambda factor: np.cumprod(np.append(np.uint64(1), np.full(size, factor, np.uint64)))
    return grown(BASE), grown(pow(BASE, -1, 1 << 64))


def _smallest(codes: np.ndarray, width: int) -> np.ndarray:
    """Minimum over ``width`` codes from each on; the last ones see fewer."""
    out, reach = codes.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step] = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Code of the ``GRAM`` bytes from each place on; the last ones see fewer."""
    codes, reach = W._BYTE_CODES[data], 1
    while reach < GRAM:
        codes[:-reach] = codes[:-reach] * np.uint64(pow(BASE, reach, 1 << 64)) + codes[reach:]
        reach *= 2
    return W.mixed(codes)


def pieces(block: W.Block, length: int) -> tuple[np.ndarray, ...]:
    """Key, content code, document index, start in the block and number of strings of every piece."""
    data, size = block.data, len(block.data)
    none = np.zeros(0, np.int64)
    if size < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    keys = _smallest(gram_codes(data), length - GRAM + 1)
    ends = np.repeat(block.edges[1:], np.diff(block.edges))
    valid = np.flatnonzero(np.arange(size) + length <= ends)
    if not len(valid):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    new = np.append(True, (keys[valid[1:]] != keys[valid[:-1]]) | (ends[valid[1:]] != ends[valid[:-1]]))
    first = np.flatnonzero(new)
    start, number = valid[first], np.diff(np.append(first, len(valid)))
    up, down = _powers(1 << (size - 1).bit_length())
    total = np.append(np.uint64(0), np.cumsum(W._BYTE_CODES[data] * up[:size]))
    content = W.mixed((total[start + number - 1 + length] - total[start]) * down[start] + number.astype(np.uint64))
    return keys[start], content, np.searchsorted(block.edges, start, "right") - 1, start, number


def settled(key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, content and document, and which rows in it have an equal piece in an earlier document."""
    order = np.lexsort([doc, content, key])
    k, c, d = key[order], content[order], doc[order]
    first = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (c[1:] != c[:-1]))) if len(k) else np.zeros(0, np.int64)
    return order, d > np.repeat(d[first], np.diff(np.append(first, len(d))))


def _planes(values: np.ndarray) -> bytes:
    """Numbers with equal-ranking bytes side by side, which compresses well in a shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(data: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(width, -1).T).view(kind)[:, 0] for d in data])


FIELDS = {"key": np.uint64, "content": np.uint64, "doc": np.int64, "start": np.int64, "number": np.int64}


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes in order. ``text`` has 0 at ``ends`` only; these separators differ and rank by position."""
    size, step = len(text), 7
    piece = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    packed = np.zeros(size, np.int64)
    for i in range(step):
        packed <<= 9
        packed[: size - i] |= np.where(ends[piece[: size - i]] >= np.arange(i, size), text[i:], 0)
    near_end = np.where(ends[piece] - np.arange(size) < step, piece + 1, 0)
    order = np.lexsort([near_end, packed])
    new = np.append(True, (packed[order][1:] != packed[order][:-1]) | (near_end[order][1:] != near_end[order][:-1]))
    rank = np.empty(size, np.int64)
    while True:
        first = np.flatnonzero(new)
        width = np.diff(np.append(first, size))
        rank[order] = np.repeat(first, width)
        tied = np.flatnonzero(np.repeat(width > 1, width))
        if not len(tied):
            return order
        rows = order[tied]
        pair = rank[rows] * (size + 1) + rank[rows + step]
        again = np.argsort(pair)
        order[tied] = rows[again]
        new[tied] |= np.append(True, pair[again][1:] != pair[again][:-1])
        step *= 2


def repeated_prefixes(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and which of them share at least ``length`` bytes with the one before.

    Boundaries between suffixes whose common prefix is shorter are found level by level. Two suffixes that
    begin with one byte and go on as rows i and j are parted one level after the first boundary between i and j.
    """
    order = suffix_order(text, ends)
    size = len(order)
    before = text[order - 1].astype(np.int64)
    before[order == 0] = 0
    by_byte = np.argsort(before, kind="stable")
    by_byte = by_byte[before[by_byte] > 0]
    target = np.arange(size - len(by_byte), size)
    previous = np.append(-1, by_byte[:-1])
    opens = np.append(True, before[by_byte[1:]] != before[by_byte[:-1]]) if len(by_byte) else np.zeros(0, bool)
    joined = np.ones(size, bool)
    joined[: size - len(by_byte)] = False
    joined[target[opens]] = False
    fresh = np.flatnonzero(~joined)
    row, target, previous = by_byte[~opens], target[~opens], previous[~opens]
    for _ in range(1, length):
        if not len(fresh) or not len(row):
            break
        latest = np.zeros(size, np.int64)
        latest[fresh] = fresh
        np.maximum.accumulate(latest, out=latest)
        parted = latest[row] > previous
        fresh = target[parted]
        joined[fresh] = False
        row, target, previous = row[~parted], target[~parted], previous[~parted]
    return order, joined


def with_partner(block: W.Block, key: np.ndarray, length: int) -> np.ndarray:
    """Which pieces can share a string with another of their key.

    A string holds the key's gram and ``length - GRAM`` bytes around it, so a piece that shares one also
    shares the gram next to it on one side at least. Pieces that hold the key's gram twice or not at all stay,
    and each place of the gram in them counts for the others.
    """
    if length < 3 * GRAM or not len(key):
        return np.ones(len(key), bool)
    codes = gram_codes(block.data)
    owner = np.repeat(np.arange(len(key)), np.diff(block.edges))
    at = np.flatnonzero(codes == key[owner])
    at = at[at + GRAM <= block.edges[owner[at] + 1]]
    out = np.bincount(owner[at], minlength=len(key)) != 1
    for side in (-GRAM, GRAM):
        there = at[(at + side >= block.edges[owner[at]]) & (at + side + GRAM <= block.edges[owner[at] + 1])]
        both = W.mixed(codes[there + side] + key[owner[there]])
        order = np.argsort(both)
        same = np.flatnonzero(both[order][1:] == both[order][:-1])
        out[owner[there[order[same]]]] = True
        out[owner[there[order[same + 1]]]] = True
    return out


def earlier_strings(block: W.Block, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings in a block's texts that a text of a smaller document also has: index, offset, number."""
    sizes = np.diff(block.edges) + 1
    ends = np.cumsum(sizes) - 1
    text = np.zeros(len(block.data) + len(ends), np.int64)
    text[np.arange(len(block.data)) + np.repeat(np.arange(len(ends)), sizes - 1)] = block.data.astype(np.int64) + 1
    order, joined = repeated_prefixes(text, ends, length)
    group = np.flatnonzero(~joined)
    owner = np.repeat(doc, sizes)[order]
    least = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(order))))
    at = np.sort(order[owner > least])
    first = np.flatnonzero(np.append(True, np.diff(at) > 1)) if len(at) else at
    which = np.searchsorted(ends, at[first])
    return which, at[first] - (ends - sizes + 1)[which], np.diff(np.append(first, len(at)))


def aggregated_strings(strings: DataFrame) -> DataFrame:
    """Rows (doc, start, number) of those (doc, start, piece) whose piece a smaller document also has.

    Common pieces are looked up in a broadcast of at most ``COMMON`` rows, so their copies stay where they are.
    """
    least = kept(strings.groupBy("piece").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("copies")).where("low < high"))
    common = F.col("copies") * COMMON > strings.count()
    few = F.broadcast(least.where(common))
    rest = strings.join(few, "piece", "left_anti").join(least.where(~common), "piece")
    found = strings.join(few, "piece").unionByName(rest).where("doc > low")
    return found.select("doc", "start", F.lit(1).cast("long").alias("number"))


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (doc, start, number) for (doc, text): runs of ``length``-byte strings that a smaller doc also has.

    A run may be given in parts, but no string twice.
    """
    spark = docs.sparkSession
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, "text", 2 * W.BLOCK_BYTES):
            key, content, owner, start, number = pieces(block, length)
            doc = rows.column("doc").to_numpy()[owner]
            start = start - block.edges[owner]
            order, again = settled(key, content, doc)
            # Pieces that the block itself settles only pass through, in any lot.
            lot = np.where(again, -1, (key[order] % np.uint64(lots)).astype(np.int64))
            by_lot = np.argsort(lot, kind="stable")
            order, lot = order[by_lot], lot[by_lot]
            cuts = np.flatnonzero(np.append(True, lot[1:] != lot[:-1])) if len(lot) else []
            values = dict(zip(FIELDS, (key, content, doc, start, number)))
            groups = [order[i:j] for i, j in zip(cuts, [*cuts[1:], len(order)])]
            known = [int(lot[i]) for i in cuts]
            spread = int(key[0] % np.uint64(lots)) if len(key) else 0
            columns = [pa.array([k if k >= 0 else spread for k in known], pa.int32()), pa.array([k < 0 for k in known], pa.bool_())]
            columns += [pa.array([_planes(v[g]) for g in groups], pa.binary()) for v in values.values()]
            yield pa.RecordBatch.from_arrays(columns, ["lot", "done", *FIELDS])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def given(doc, start, number, key=None, crowd=None):
            keys = pa.nulls(len(doc), pa.int64()) if key is None else pa.array(key.view(np.int64))
            crowds = pa.nulls(len(doc), pa.bool_()) if crowd is None else pa.array(crowd)
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(number), keys, crowds], ["doc", "start", "number", "key", "crowd"])

        waiting: dict[str, list[bytes]] = {f: [] for f in FIELDS}
        for batch in batches:
            for i, done in enumerate(batch.column("done").to_pylist()):
                values = {f: batch.column(f)[i].as_py() for f in FIELDS}
                if done:
                    yield given(*(_numbers([values[f]], np.int64) for f in ("doc", "start", "number")))
                else:
                    for f, v in values.items():
                        waiting[f].append(v)
        if waiting["key"]:
            key, content, doc, start, number = (_numbers(waiting[f], kind) for f, kind in FIELDS.items())
            order, again = settled(key, content, doc)
            covered = order[again]
            yield given(doc[covered], start[covered], number[covered])
            order = order[~again]
            k, c = key[order], content[order]
            first = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
            other = np.append(0, (k[1:] == k[:-1]) & (c[1:] != c[:-1])).astype(np.int64)
            count = np.repeat(1 + np.add.reduceat(other, first), np.diff(np.append(first, len(k))))
            asked = order[count > 1]
            yield given(doc[asked], start[asked], number[asked], key[asked], count[count > 1] > CROWDED)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows):
            table = pa.Table.from_batches(rows).combine_chunks()
            key, doc, start = (table.column(c).to_numpy() for c in ("key", "doc", "start"))
            block = W.string_block(table.column("piece").chunk(0))
            able = np.flatnonzero(with_partner(block, key.view(np.uint64), length))
            if not len(able):
                return pa.RecordBatch.from_pylist([], pa.schema([(c, pa.int64()) for c in ("doc", "start", "number")]))
            doc, start = doc[able], start[able]
            which, offset, number = earlier_strings(W.string_block(table.column("piece").chunk(0).take(pa.array(able))), doc, length)
            return pa.RecordBatch.from_arrays([pa.array(doc[which]), pa.array(start[which] + offset), pa.array(number)], ["doc", "start", "number"])

        waiting, size = [], 0
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            sizes = np.append(0, np.cumsum(pa.compute.binary_length(batch.column("piece")).to_numpy()))
            at = 0
            for i, j in zip(cuts, cuts[1:]):
                starts_key = i > 0 or not waiting or waiting[-1].column("key")[-1].as_py() != keys[0]
                if starts_key and size + sizes[i] - sizes[at] > SORTED_BYTES:
                    yield answer([*waiting, batch.slice(at, i - at)])
                    waiting, size, at = [], 0, i
            if at < len(keys):
                waiting.append(batch.slice(at))
                size += sizes[-1] - sizes[at]
        if waiting:
            yield answer(waiting)

    blobs = ", ".join(f"{f} binary" for f in FIELDS)
    cut_up = docs.mapInArrow(cut, f"lot int, done boolean, {blobs}")
    found = written(cut_up.repartitionById(lots, F.col("lot")).mapInArrow(settle, "doc long, start long, number long, key long, crowd boolean"), "pieces")
    asked = found.where("key is not null").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "number", "crowd")).alias("asked"))
    cut_out = docs.join(asked, "doc").select("doc", F.col("text").cast("binary").alias("text"), F.explode("asked").alias("a")).select("doc", "text", "a.*")
    single = F.when(F.col("crowd"), F.sequence(F.lit(0), F.col("number") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    parts = cut_out.withColumn("shift", F.explode(single)).select(
        "doc", (F.col("start") + F.col("shift")).alias("start"), "key", "crowd",
        F.substring("text", (F.col("start") + F.col("shift") + 1).cast("int"), F.when(F.col("crowd"), length).otherwise(F.col("number") + length - 1).cast("int")).alias("piece"),
    )
    parts = written(parts, "parts")
    together = parts.where("not crowd").drop("crowd").repartition("key").sortWithinPartitions("key")
    runs = found.where("key is null").select("doc", "start", "number").unionByName(together.mapInArrow(compare, "doc long, start long, number long"))
    strings = parts.where("crowd").select("doc", "start", "piece")
    return runs if strings.isEmpty() else runs.unionByName(aggregated_strings(strings))


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` for all bytes of each UTF-8 character that loses one."""
    character = np.cumsum(data & 0xC0 != 0x80)
    return np.isin(character, character[gone])


def without_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", id_col: str = "doc_id", characters: bool = False) -> DataFrame:
    """Add ``kept_bytes``, ``n_removed`` and ``n_spans``: each text less what smaller ids already have.

    Every byte covered by a ``length``-byte string that also starts in a document with a smaller id goes;
    strings are compared on the whole input. With ``characters``, what is kept stays valid UTF-8: characters
    that lose a byte go as a whole. Null texts are empty. Rows that share an id are one document,
    and must share a text; null ids together count as the last document. Columns of the new names are
    replaced. An empty table gives an empty result.
    """
    added = ["kept_bytes", "n_removed", "n_spans"]
    base = docs.drop(*added).withColumn("_doc", F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))))
    plain = base.select(F.col("_doc").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = repeated_strings(plain, length).groupBy("doc").agg(F.collect_list("start").alias("_starts"), F.collect_list("number").alias("_numbers"))
    joined = base.join(runs.withColumnRenamed("doc", "_doc"), "_doc", "left").drop("_doc")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop(*added).schema), "kept_bytes binary, n_removed long, n_spans long"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text):
            kept, removed, spans = [], [], []
            for i, (starts, numbers) in enumerate(zip(rows.column("_starts"), rows.column("_numbers"))):
                whole = block.data[block.edges[i] : block.edges[i + 1]]
                if starts.is_valid:
                    change = np.zeros(len(whole) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + numbers.values.to_numpy() + length - 1, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    if characters:
                        gone = whole_characters(whole, gone)
                    kept.append(whole[~gone].tobytes())
                    removed.append(int(gone.sum()))
                    spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                else:
                    kept.append(whole.tobytes())
                    removed.append(0)
                    spans.append(0)
            rest = rows.drop_columns(["_starts", "_numbers"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*rest.schema.names, *added])

    return joined.mapInArrow(remove, schema)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, with a digest of what it keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
