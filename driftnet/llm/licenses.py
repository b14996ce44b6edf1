"""License notices found by diagonal voting.

Every k-gram of a text that also stands in a notice votes for the offset between the two, its
diagonal. A notice in the text is a run of votes on one diagonal, or on neighbouring ones where
words were added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm import words as W
from driftnet.llm.store import broadcast_if_small

#: Phrases that tell a license by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening notices of common licenses and the short forms in which texts state them.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
    *[
        (f"cc-by-{label}", f"this work is licensed under a creative commons attribution {terms}")
        for label, terms in {
            "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike", "nc-nd": "noncommercial noderivatives",
            "nc-sa": "noncommercial sharealike",
        }.items()
    ],
    ("public-domain", "this work is dedicated to the public domain"),
]
GRAM = 4
#: Words that may be added or left out between two parts of one notice.
DRIFT = 3

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: ASCII that is neither letter nor digit separates words.
BREAKS = (_BYTES < 128) & ~np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def word_codes(block: W.Block) -> tuple[np.ndarray, W.Spans]:
    """Codes of the lower-cased words of a block."""
    spans = W.words(block, BREAKS)
    return W.span_codes(LOWER[block.data], spans), spans


def codes_of(text: str) -> tuple[np.ndarray, W.Spans]:
    return word_codes(W.string_block(pa.array([text])))


def phrase_places(docs: DataFrame, phrases: dict[str, str], text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, n_words, n_base, first_word, last_word, base_labels): where the phrases stand in every text."""
    wanted = [(codes_of(p)[0], label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text):
            codes, spans = word_codes(block)
            places, labels = [], []
            for phrase, label in wanted:
                at = np.flatnonzero(codes[: len(codes) - len(phrase) + 1] == phrase[0]) if len(codes) >= len(phrase) else np.zeros(0, int)
                for i, code in enumerate(phrase):
                    at = at[codes[at + i] == code]
                owner = np.searchsorted(spans.first, at, "right") - 1
                inside = at + len(phrase) <= spans.first[owner + 1]
                places.append(at[inside])
                labels += [label] * int(inside.sum())
            place, label = np.concatenate(places), np.array(labels, object)
            order = np.argsort(place, kind="stable")
            place, label = place[order], label[order]
            cuts = np.searchsorted(place, spans.first)
            found = np.diff(cuts)
            first = [int(place[i] - s) if n else None for i, n, s in zip(cuts, found, spans.first)]
            last = [int(place[i + n - 1] - s) if n else None for i, n, s in zip(cuts, found, spans.first)]
            names = [sorted(set(label[i : i + n])) for i, n in zip(cuts, found)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col), pa.array(spans.counts()), pa.array(found), pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(names, pa.list_(pa.string()))],
                [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>"
    return docs.select(id_col, text).mapInArrow(scan, schema)


def rolling_grams(docs: DataFrame, text: str = "text", id_col: str = "doc_id", size: int = GRAM) -> DataFrame:
    """Rows (id, place, gram): the code of every ``size``-word window of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text):
            codes, spans = word_codes(block)
            found, at = W.grams(codes, spans.first, size)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, spans.first), pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column(id_col), lists], [id_col, "grams"])

    kind = docs.schema[id_col].dataType.simpleString()
    lists = docs.select(id_col, text).mapInArrow(scan, f"`{id_col}` {kind}, grams array<long>")
    return lists.select(id_col, F.posexplode("grams").alias("place", "gram"))


def notice_grams(spark: SparkSession, notices: list[tuple[str, str]], size: int = GRAM) -> DataFrame:
    """Rows (notice, label, length, spot, gram): every window of every notice; as small as the notices are."""
    rows = []
    for i, (label, text) in enumerate(notices):
        codes, spans = codes_of(text)
        found, at = W.grams(codes, spans.first, size)
        rows += [(i, label, len(codes), int(spot), int(gram)) for spot, gram in zip(at, found.view(np.int64))]
    return spark.createDataFrame(rows, "notice int, label string, length int, spot int, gram long")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text", id_col: str = "doc_id", least: float = 0.8) -> DataFrame:
    """Rows (id, notice, label, start, end, share): spans of words that hold ``least`` of a notice's words or more.

    Votes are summed by diagonal; diagonals at most ``DRIFT`` apart are one span, which counts if the
    distinct windows voting for it cover enough of the notice and it is not much longer than the notice. The words of
    each span are then compared with the notice's. Of spans that overlap, that with the most words of its notice stays.
    Notices shorter than a window are never found. Texts that share an id are taken as one document.
    """
    spark = docs.sparkSession
    votes = rolling_grams(docs, text, id_col).join(F.broadcast(notice_grams(spark, notices)), "gram")
    diagonals = votes.groupBy(id_col, "notice", "label", "length", (F.col("place") - F.col("spot")).alias("diagonal")).agg(
        F.collect_set("spot").alias("spots"), F.min("place").alias("start"), (F.max("place") + GRAM).alias("end")
    )
    along = Window.partitionBy(id_col, "notice").orderBy("diagonal")
    joined = diagonals.withColumn("new", (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT).cast("int")).withColumn(
        "part", F.sum(F.coalesce("new", F.lit(0))).over(along)
    )
    spans = joined.groupBy(id_col, "notice", "label", "length", "part").agg(
        F.flatten(F.collect_list("spots")).alias("spots"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("spots", lambda s: F.sequence(s, s + GRAM - 1)))))
    likely = (covered >= least * F.col("length")) & (F.col("end") - F.col("start") <= F.col("length") + F.col("length") / 4 + DRIFT)
    return compared_spans(docs, spans.where(likely), notices, text, id_col, least)


def compared_spans(docs: DataFrame, spans: DataFrame, notices: list[tuple[str, str]], text: str, id_col: str, least: float) -> DataFrame:
    """Spans (id, notice, start, end) whose words hold ``least`` of their notice in order, without those that a better one overlaps."""
    wanted = [codes_of(notice)[0].tolist() for _, notice in notices]
    listed = spans.groupBy(id_col).agg(F.collect_list(F.struct("notice", "start", "end")).alias("spans"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text):
            codes, words = word_codes(block)
            found = []
            for i, (key, own) in enumerate(zip(rows.column(id_col).to_pylist(), rows.column("spans").to_pylist())):
                ranked = []
                for span in own:
                    notice, part = wanted[span["notice"]], codes[words.first[i] + span["start"] : words.first[i] + span["end"]].tolist()
                    same = sum(b.size for b in SequenceMatcher(None, notice, part, autojunk=False).get_matching_blocks())
                    if same >= least * len(notice):
                        ranked.append((same, same / len(notice), span["notice"], span["start"], span["end"]))
                chosen = []
                for _, share, notice, start, end in sorted(ranked, reverse=True):
                    if all(end <= s or e <= start for _, s, e, _ in chosen):
                        chosen.append((notice, start, end, share))
                found += [(key, notice, notices[notice][0], start, end, share) for notice, start, end, share in chosen]
            columns = list(zip(*found)) or [[]] * 6
            kinds = [rows.schema.field(id_col).type, pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [id_col, "notice", "label", "start", "end", "share"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, notice int, label string, start long, end long, share double"
    return docs.select(id_col, text).join(broadcast_if_small(listed), id_col).mapInArrow(compare, schema)


def scan_licenses(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: word count, places of telling phrases, and labels of phrases and notices.

    ``score`` is 1 with a phrase, else the best share of a notice found, else 0. A null text is empty;
    repeated rows give repeated results; rows with a null id get phrase labels only.
    """
    seen = find_notices(docs, text=text, id_col=id_col).groupBy(id_col).agg(F.collect_set("label").alias("seen"), F.max("share").alias("share"))
    joined = phrase_places(docs, PHRASES, text, id_col).join(seen, id_col, "left")
    both = F.array_sort(F.array_union("base_labels", F.coalesce("seen", F.array().cast("array<string>"))))
    return joined.select(
        id_col, "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
