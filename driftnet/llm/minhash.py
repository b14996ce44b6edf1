"""Document fingerprints by MinHash, and the near-duplicates they lead to.

A fingerprint keeps, for each of many hash permutations, one byte of the smallest value that a text's
word shingles take. The share of equal bytes estimates how many shingles two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftnet.llm import words as W
from driftnet.llm.components import components
from driftnet.llm.store import broadcast_if_small, kept

SHINGLE = 5
PERMUTATIONS = 128
#: Fingerprint bytes per band: texts alike to 0.8 miss all of the 32 bands once in 20 million cases.
BAND = 4

_RANDOM = np.random.default_rng(61)
_FACTORS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def shingle_codes(block: W.Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all shingles of a block, and where each document's begin; a shorter text is one shingle."""
    spans = W.words(block)
    codes = W.span_codes(block.data, spans)
    found, at = W.grams(codes, spans.first, size)
    short = np.flatnonzero((spans.counts() > 0) & (spans.counts() < size))
    if len(short):
        whole = np.array([W.grams(codes[i:j], np.array([0, j - i]), j - i)[0][0] for i, j in zip(spans.first[short], spans.first[short + 1])])
        place = np.searchsorted(at, spans.first[short])
        found, at = np.insert(found, place, whole), np.insert(at, place, spans.first[short])
    return found, np.searchsorted(at, spans.first)


def signatures(block: W.Block) -> np.ndarray:
    """A row of ``PERMUTATIONS`` bytes per document of a block; zeros without words."""
    found, first = shingle_codes(block)
    out = np.zeros((block.size, PERMUTATIONS), np.uint8)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        short = (found >> np.uint64(32)).astype(np.uint32)
        for k in range(PERMUTATIONS):
            least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first[full])
            out[full, k] = least * np.uint32(0x9E3779B1) >> np.uint32(24)
    return out


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace each text column that ``texts`` names by a column with the fingerprints of its whole texts.

    Null, empty and wordless texts have the fingerprint of zeros; equal texts have equal fingerprints.
    Other columns stay, but for those whose names the new ones take.
    """
    docs = docs.drop(*[new for new in texts.values() if new not in texts])
    others = [f for f in docs.schema if f.name not in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{new}` binary" for new in texts.values()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in W.blocks(batches, next(iter(texts))):
            columns = [rows.column(f.name) for f in others]
            for old in texts:
                signed = [signatures(block) for _, block in W.blocks([rows.select([old])], old)]
                data = np.concatenate(signed)
                ends = pa.array(np.arange(len(data) + 1, dtype=np.int32) * PERMUTATIONS)
                columns.append(pa.Array.from_buffers(pa.binary(), len(data), [None, ends.buffers()[1], pa.py_buffer(data.tobytes())]))
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in others), *texts.values()])

    return docs.mapInArrow(scan, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal places of two fingerprints, less what chance gives to unlike ones (0 to 1)."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, PERMUTATIONS) for s in (a, b))
        return pd.Series(np.maximum(0, ((x == y).mean(1) * 256 - 1) / 255))

    return compare(a, b)


def bands(fingerprint: Column) -> Column:
    """The bands of a fingerprint as numbers: the band's own bytes behind its position."""
    cut = [F.conv(F.hex(F.substring(fingerprint, i * BAND + 1, BAND)), 16, 10).cast("long") + (i << 8 * BAND) for i in range(PERMUTATIONS // BAND)]
    return F.array(*cut)


#: How far an estimate may fall below the likeness asked for: texts alike to 0.8 pass it once in 15 million cases.
MARGIN = 0.2


def best_partners(codes: np.ndarray, group: np.ndarray, refuted: np.ndarray, band: int, floor: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint outside the largest group up to ``most`` of the most alike ones of other groups: (from, to) as indices.

    Only pairs alike to ``floor`` count, and only those that share no band before number ``band``, so that each pair
    is given in one band. ``refuted`` holds index pairs that are not to be given again. Any pair of
    two groups has an end outside the largest, so the members of one large family are not compared with each other.
    """
    out_from, out_to = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    _, group, size = np.unique(group, return_inverse=True, return_counts=True)
    asking = np.flatnonzero(group != size.argmax())
    earlier = np.ascontiguousarray(codes).view(np.uint32)[:, :band]
    step, most = max(1, (1 << 24) // (len(codes) * PERMUTATIONS)), min(most, len(codes))
    for at in range(0, len(asking), step):
        own = asking[at : at + step]
        near = (codes[own, None] == codes[None]).mean(2)
        near[(group[own, None] == group[None]) | (earlier[own, None] == earlier[None]).any(2)] = 0
        told = refuted[np.isin(refuted[:, 0], own)]
        near[np.searchsorted(own, told[:, 0]), told[:, 1]] = 0
        best = np.argpartition(near, -most, axis=1)[:, -most:]
        row, place = np.nonzero(np.take_along_axis(near, best, 1) >= floor)
        out_from.append(own[row])
        out_to.append(best[row, place])
    return np.concatenate(out_from), np.concatenate(out_to)


def shared_bands(texts: DataFrame) -> DataFrame:
    """Rows (band, id) of the bands that several fingerprints of (id, fingerprint) have."""
    slim = texts.select("id", F.explode(bands(F.col("fingerprint"))).alias("band"))
    shared = slim.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1")
    return slim.join(shared.select("band"), "band", "left_semi")


def first_links(texts: DataFrame, banded: DataFrame, floor: float) -> DataFrame:
    """One candidate link (a, b) per text: to the most alike of those that come first in its bands."""
    firsts = banded.groupBy("band").agg(F.min("id").alias("a"))
    met = banded.join(firsts, "band").where("id != a").select("a", F.col("id").alias("b")).distinct()
    named = lambda end: texts.select(F.col("id").alias(end), F.col("fingerprint").alias(f"_{end}"))
    near = met.join(named("a"), "a").join(named("b"), "b").select("a", "b", likeness(F.col("_a"), F.col("_b")).alias("near"))
    best = near.where(F.col("near") >= floor).groupBy("b").agg(F.max_by("a", "near").alias("a"))
    return best.select("a", "b", F.lit(None).cast("long").alias("band"))


def band_links(members: DataFrame, banded: DataFrame, refuted: DataFrame, floor: float, most: int) -> DataFrame:
    """Candidate links (a, b, band), a < b, between groups that meet in a band, up to ``most`` for each text.

    ``members`` has (id, group, fingerprint), ``banded`` (band, id), and ``refuted`` links of earlier rounds.
    """
    grouped = banded.join(members, "id")
    mixed = grouped.groupBy("band").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low < _high").select("band")
    nothing = F.lit(None).cast("long")
    told = refuted.select("band", F.col("a").alias("id"), nothing.alias("group"), F.lit(None).cast("binary").alias("fingerprint"), F.col("b").alias("other"))
    rows = grouped.select("band", "id", "group", "fingerprint", nothing.alias("other")).unionByName(told).join(mixed, "band", "left_semi")

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        known = rows.column("other").is_valid()
        own, pairs = rows.filter(pa.compute.invert(known)), rows.filter(known)
        ids = own.column("id").to_numpy()
        order = np.argsort(ids)
        codes = np.frombuffer(b"".join(own.column("fingerprint").to_pylist()), np.uint8).reshape(-1, PERMUTATIONS)[order]
        ids = ids[order]
        a, b = (np.searchsorted(ids, pairs.column(c).to_numpy()) for c in ("id", "other"))
        told = np.concatenate([np.stack([a, b], 1), np.stack([b, a], 1)]).astype(np.int64)
        band = key[0].as_py()
        i, j = best_partners(codes, own.column("group").to_numpy()[order], told, band >> 8 * BAND, floor, most)
        return pa.table({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j]), "band": np.full(len(i), band)})

    return rows.groupBy("band").applyInArrow(meet, "a long, b long, band long").distinct()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Rows (id, shingles) for (id, text): the distinct shingle codes of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, "text"):
            found, first = shingle_codes(block)
            sets = [np.unique(found[i:j]).view(np.int64) for i, j in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(scan, "id long, shingles array<long>")


def verified(links: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``links`` (a, b) with ``alike``: do the texts (id, text) share ``similarity`` of their shingles?"""
    ends = broadcast_if_small(links.select(F.col("a").alias("id")).union(links.select("b")).distinct(), 1_000_000)
    sets = shingle_sets(texts.join(ends, "id", "left_semi").dropDuplicates(["id"]))
    both = links.join(sets.withColumnsRenamed({"id": "a", "shingles": "x"}), "a").join(sets.withColumnsRenamed({"id": "b", "shingles": "y"}), "b")
    common = F.size(F.array_intersect("x", "y"))
    share = F.coalesce(F.try_divide(common, F.size("x") + F.size("y") - common), F.lit(1.0))
    return both.select(*links.columns, (share >= similarity).alias("alike"))


def text_classes(named: DataFrame, texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Rows (code, class_id): the smallest id reachable over texts that share ``similarity`` of their shingles.

    ``named`` has (id, code, fingerprint), equal texts having equal codes, and ``texts`` (id, text). First every text is
    linked to the most alike of those that come first in its bands, which joins most families at once. In rounds, texts are
    then linked to the most alike ones of other classes that share a band, four times as many in each round. The
    Jaccard similarity of each link is counted on the shingles themselves. A link that does not hold is not asked again,
    and rounds end when none is left to ask.
    """
    firsts = kept(named.groupBy("code").agg(F.min("id").alias("id"), F.first("fingerprint").alias("fingerprint")).where("id is not null"))
    banded = kept(shared_bands(firsts))
    refuted = firsts.sparkSession.createDataFrame([], "a long, b long, band long")
    classes, most = firsts.select("id", F.col("id").alias("group")), 1
    asked = kept(first_links(firsts, banded, similarity - MARGIN))
    while most == 1 or not asked.isEmpty():
        checked = kept(verified(asked, texts, similarity))
        refuted = kept(refuted.unionByName(checked.where("not alike").drop("alike")))
        alike = checked.where("alike")
        if not alike.isEmpty():
            group_of = lambda end: classes.select(F.col("id").alias(end), F.col("group").alias(f"_{end}"))
            met = alike.join(group_of("a"), "a").join(group_of("b"), "b").select("_a", "_b")
            roots = components(met).withColumnRenamed("node", "group")
            classes = kept(classes.join(roots, "group", "left").select("id", F.coalesce("root", "group").alias("group")))
        most *= 4
        asked = kept(band_links(firsts.select("id", "fingerprint").join(classes, "id"), banded, refuted, similarity - MARGIN, most))
    return firsts.select("code", "id").join(classes, "id").select("code", F.col("group").alias("class_id"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, class_id) for every row of ``docs``: the class that ``text_classes`` gives to its text.

    Ids must be numbers, and rows that share one must share a text. Texts without words are alike. Rows with a null id get
    the class of their text, or null if no other row has it. An empty table gives an empty result.
    """
    whole = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = kept(with_fingerprints(whole.withColumn("code", F.xxhash64("text")), {"text": "fingerprint"}))
    return named.join(text_classes(named, whole, similarity), "code", "left").select(F.col("id").alias(id_col), "class_id")
