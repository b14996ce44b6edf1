"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three letters, word edges included, by
rank. A text is given the language whose profile puts the text's own most frequent n-grams least out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm import words as W
from driftnet.llm.store import broadcast_if_small

UNKNOWN = "und"
PROFILE_SIZE = 300
#: Labelled texts that a profile is fitted on at most, chosen by a hash of their id.
FIT_TEXTS = 5000
CODE_POINT_BITS = 21
#: Marks an n-gram of two characters; one of three has it only beyond the assigned characters.
PAIR = 1 << 62


class Letters:
    """Lower-case letter codes of characters, 0 for anything that is not a letter."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}

    def codes(self, points: np.ndarray) -> np.ndarray:
        present = np.flatnonzero(np.bincount(points))
        table = np.zeros(present[-1] + 1, np.int64)
        for p in present.tolist():
            if p not in self.known:
                self.known[p] = ord(chr(p).lower()[0]) if chr(p).isalpha() else 0
            table[p] = self.known[p]
        return table[points]


def letter_grams(block: W.Block, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a block's documents as numbers, and where each document's begin.

    Letters count in lower case; what stands between words counts as one gap, which n-grams may
    start or end with but not span.
    """
    text = b"\n".join(block.text(i) for i in range(block.size)) + b"\n"
    raw = np.frombuffer(text, np.uint8)
    ends = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])[block.edges[1:] + np.arange(1, block.size + 1)]
    codes = letters.codes(np.frombuffer(text.decode().encode("utf-32-le"), np.uint32))
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[ends - 1] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    codes, ends = codes[keep], kept_before[ends]
    doc = np.repeat(np.arange(block.size), np.diff(ends, prepend=0))
    before, after = np.append(0, codes[:-1]), np.append(codes[1:], 0)
    one, two, three = codes > 0, (codes > 0) | (after > 0), codes > 0
    pair = codes | after << CODE_POINT_BITS
    triple = before | codes << CODE_POINT_BITS | after << 2 * CODE_POINT_BITS
    two[ends - 1] = codes[ends - 1] > 0
    found = np.concatenate([codes[one], pair[two] | PAIR, triple[three]])
    owner = np.concatenate([doc[one], doc[two], doc[three]])
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(block.size + 1))


def counted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts, most frequent first, ties by number."""
    found = np.sort(found)
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    number = np.diff(np.append(first, len(found)))
    order = np.argsort(-number, kind="stable")
    return found[first][order], number[order]


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id", size: int = PROFILE_SIZE, fit_texts: int = FIT_TEXTS) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of every label in ``lang``, by rank.

    There is a row of counts and a profile per distinct label, so ``lang`` must hold labels, not free text.
    At most about ``fit_texts`` texts a label are read, those with the lowest hashes of their id. Rows
    without text or label are left out.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"),
        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).alias("draw"),
    )
    shares = labelled.groupBy("lang").agg((F.lit(float(fit_texts << 20)) / F.count(F.lit(1))).alias("below"))
    drawn = labelled.join(broadcast_if_small(shares), "lang").where("draw < below").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for rows, block in W.blocks(batches, "text"):
            found, first = letter_grams(block, letters)
            own = np.array(rows.column("lang").to_pylist())
            for name in np.unique(own):
                grams, number = counted(np.concatenate([found[first[i] : first[i + 1]] for i in np.flatnonzero(own == name)]))
                yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(grams)), pa.array(grams), pa.array(number)], ["lang", "gram", "n"])

    totals = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    top = ranked.where(F.col("rank") <= size).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("top"))
    return {r["lang"]: [x["gram"] for x in r["top"]] for r in top.sort("lang").collect()}


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: n-grams ranked as in the profile; 0: none in common).

    Texts that are null or without a letter get ``und`` and 0, as does everything if no profile was
    learned. Ties go to the first label in alphabetical order. Columns of these names are replaced.
    """
    names = sorted(profiles)
    vocabulary = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    places = np.full((len(vocabulary) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(vocabulary, profiles[name]), k] = np.arange(len(profiles[name]))
    rest = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "lang_pred string, score double"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for rows, block in W.blocks(batches, text):
            found, first = letter_grams(block, letters)
            guesses, scores = [UNKNOWN] * block.size, np.zeros(block.size)
            for i in np.flatnonzero(np.diff(first)) if names else ():
                top = counted(found[first[i] : first[i + 1]])[0][:size]
                at = np.minimum(np.searchsorted(vocabulary, top), len(vocabulary) - 1)
                place = places[np.where(vocabulary[at] == top, at, len(vocabulary))]
                away = np.where(place < 0, size, np.abs(place - np.arange(len(top))[:, None])).sum(0)
                best = int(away.argmin())
                guesses[i], scores[i] = names[best], 1 - away[best] / (size * len(top))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(guesses), pa.array(scores)], [*rows.schema.names, "lang_pred", "score"])

    return rest.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id, that no profile is fitted on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = fit_profiles(docs.where(~held_out()))
    marked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(marked, profiles).select("doc_id", "held_out", "lang_pred", "score")
