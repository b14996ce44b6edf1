"""Line-first cleaning: drop failing lines, then reject documents that lost too much text.

Each line is judged alone by punctuation, navigation and boilerplate rules. What is left is the
cleaned text. A document is rejected for its own faults (too short, mostly repeated phrases) or
because the failing lines held too large a share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm import words as W

BOILERPLATE = (
    b"accept cookies", b"all rights reserved", b"click here", b"cookie policy", b"enable javascript",
    b"lorem ipsum", b"log in to", b"privacy policy", b"sign up for", b"skip to content",
    b"subscribe to", b"terms of use",
)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SEPARATORS = np.isin(np.arange(256), list(b"|<>"))
STOPS = np.isin(np.arange(256), list(b".!?\"':;)"))
#: Sentence ends and closing quotes outside ASCII: general ones, then Chinese and Japanese, Hindi, Arabic and Urdu,
#: Armenian, Ethiopic, Burmese and Khmer.
WIDE_STOPS = "…”’»›" "。！？；」』）．｡" "।॥" "؟؛۔" "։" "።፧" "။" "។៕"

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_words long, base_failed boolean, kept boolean, clean_text string"
)


def repeated_words(codes: np.ndarray, spans: W.Spans) -> np.ndarray:
    """Per word: does it lie in a three-word window that its document holds twice or more?"""
    covered = np.zeros(len(codes), bool)
    found, at = W.grams(codes, spans.first, 3)
    if len(found):
        found = found ^ W.mixed(spans.doc[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(found)
        same = found[order][1:] == found[order][:-1]
        again = np.zeros(len(found), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        for i in range(3):
            covered[at[again] + i] = True
    return covered


def earlier_copies(data: np.ndarray, rows: W.Spans) -> np.ndarray:
    """Per line: is it equal to an earlier line of its document?"""
    codes = W.span_codes(data, rows) ^ W.mixed(rows.doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(codes, kind="stable")
    out = np.zeros(len(codes), bool)
    out[order[1:][codes[order][1:] == codes[order][:-1]]] = True
    return out


def ends_sentence(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Does the character whose last byte is at ``last`` end a sentence or close a quote?"""
    out = STOPS[data[last]]
    for size in (2, 3):
        marks = [int.from_bytes(c.encode(), "big") for c in WIDE_STOPS if len(c.encode()) == size]
        tail = np.zeros(len(last), np.int64)
        for back in range(size - 1, -1, -1):
            tail = tail << 8 | data[np.maximum(last - back, 0)]
        out |= np.isin(tail, marks)
    return out


def failing_lines(block: W.Block, rows: W.Spans, spans: W.Spans, per_line: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Lines with words that break a rule.

    ``per_line`` counts words, ``copies`` marks repeats of earlier lines. Punctuation: the line must
    end like a sentence or, if long, hold the end of one, without runs of exclamation marks or many symbols. Navigation: separators
    between a large share of the words. Boilerplate: a stock phrase, or a repeated line.
    """
    data = block.data
    full = np.flatnonzero(per_line)
    final = np.zeros(len(per_line), np.int64)
    final[full] = spans.end[np.searchsorted(spans.start, rows.end[full]) - 1] - 1
    ended = ends_sentence(data, final) if len(data) else np.zeros(len(final), bool)
    inside = np.zeros(len(data), bool)
    inside[spans.end - 1] = ends_sentence(data, spans.end - 1)
    marks = data == ord("!")
    shouts = np.zeros(len(data), bool)
    shouts[1:] = marks[1:] & marks[:-1]
    in_line = lambda flags: W.sums(flags, rows.start, rows.end)
    ended |= (per_line >= 10) & (in_line(inside) > 0)
    loud = 10 * in_line(shouts) > per_line
    noisy = 10 * in_line(SYMBOLS[data]) > per_line
    menus = 10 * in_line(SEPARATORS[data]) > per_line
    stock = np.zeros(len(per_line), bool)
    lowered = data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = lowered.find(phrase)
        while at >= 0:
            row = np.searchsorted(rows.start, at, "right") - 1
            stock[row] |= at + len(phrase) <= rows.end[row]
            at = lowered.find(phrase, at + 1)
    return (per_line > 0) & (~ended | loud | noisy | menus | stock | copies)


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Add the text left after line cleaning, counts of the whole text, and the verdict.

    New columns (they replace columns of the same name): ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``lost_words`` (in failing lines),
    ``base_failed`` (fewer than ``min_words`` words or more than ``max_repeated`` of them in repeated
    phrases), ``kept`` and ``clean_text``. A null text counts as empty and is rejected; an empty
    table gives an empty result; repeated rows are judged alike.
    """
    added = [f.split()[0] for f in RESULT.split(", ")]
    rest = docs.drop(*[c for c in added if c != text])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), RESULT])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, text):
            spans, strips = W.words(block), W.lines(block)
            codes = W.span_codes(block.data, spans)
            n_words = spans.counts()
            lead = (block.data & 0xC0 != 0x80) & ~W.SPACE[block.data]
            per_line = np.searchsorted(spans.start, strips.end) - np.searchsorted(spans.start, strips.start)
            copies = earlier_copies(block.data, strips) & (per_line > 0)
            failed = failing_lines(block, strips, spans, per_line, copies)
            in_doc = lambda flags, by: W.sums(flags, by.first[:-1], by.first[1:])
            repeats = in_doc(repeated_words(codes, spans), spans)
            lost = in_doc(per_line * failed, strips)
            base = (n_words < min_words) | (repeats > max_repeated * n_words)
            texts = []
            for i, bad in enumerate(in_doc(failed, strips)):
                if bad:
                    own = range(strips.first[i], strips.first[i + 1])
                    texts.append(b"\n".join(block.data[strips.start[k] : strips.end[k]].tobytes() for k in own if not failed[k]))
                else:
                    texts.append(block.text(i))
            values = [
                n_words, W.sums(lead, block.edges[:-1], block.edges[1:]),
                W.sums(SYMBOLS[block.data], block.edges[:-1], block.edges[1:]), in_doc(copies, strips), repeats, lost,
                base, ~base & (lost <= max_lost * n_words),
            ]
            columns = [*rows.columns, *map(pa.array, values), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, *added])

    return rest.mapInArrow(judge, schema)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
