"""Nearest known words for words that are not known.

If two words are at most k edits apart and one is cut into k + 1 pieces, the other holds at least one of these unchanged,
moved by k places at most. Words are therefore joined on their pieces, and only such pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 3
#: Words of up to so many characters may differ by one edit, longer ones by two.
ONE_EDIT = 5


def piece_keys(word: Column, size: Column, edits: Column, moved: Column) -> Column:
    """Keys (edits, length, piece number, piece) of a word of length ``size`` cut into ``edits + 1`` pieces, read ``moved`` places on."""
    def key(i: Column) -> Column:
        start, stop = F.floor(i * size / (edits + 1)), F.floor((i + 1) * size / (edits + 1))
        at = start + moved
        there = (at >= 0) & (at + stop - start <= F.length(word))
        return F.when(there, F.concat_ws(" ", edits, size, i, F.substring(word, (at + 1).cast("int"), (stop - start).cast("int"))))

    return F.transform(F.sequence(F.lit(0), edits), key)


def suggest_spellings(searched: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, suggestion, edits, searches)``: the nearest of ``known(word, movies)`` for each other ``searched(word, searches)``.

    Words under three characters get none. Among equally near words the one of most movies wins, then the first by code point.
    """
    unknown = searched.join(known, "word", "left_anti").where(F.length("word") >= SHORTEST)
    asked = unknown.withColumn("_k", F.when(F.length("word") <= ONE_EDIT, 1).otherwise(2))
    steps = F.sequence(-F.col("_k"), F.col("_k"))
    lookups = asked.select("*", F.explode(steps).alias("_more")).select("*", F.explode(steps).alias("_moved"))
    size = F.length("word") + F.col("_more")
    lookups = lookups.where(size > 0).select("word", "searches", "_k", F.explode(piece_keys(F.col("word"), size, F.col("_k"), F.col("_moved"))).alias("_key"))
    pieces = known.where("word != ''").select(F.col("word").alias("suggestion"), "movies", F.explode(F.array(F.lit(1), F.lit(2))).alias("_n"))
    pieces = pieces.select("suggestion", "movies", F.explode(piece_keys(F.col("suggestion"), F.length("suggestion"), F.col("_n"), F.lit(0))).alias("_key"))
    pairs = lookups.where("_key is not null").distinct().join(pieces, "_key").select("word", "searches", "_k", "suggestion", "movies").distinct()
    near = pairs.withColumn("edits", F.levenshtein("word", "suggestion")).where("edits <= _k")
    best = near.groupBy("word", "searches").agg(F.min(F.struct("edits", (-F.col("movies")).alias("_m"), "suggestion")).alias("_b"))
    return best.select("word", "_b.suggestion", "_b.edits", "searches")
