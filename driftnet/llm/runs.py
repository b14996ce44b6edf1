"""Periodic runs of words: stretches in which the same few words come again and again.

The words of a text are appended to a suffix automaton. Its links form a tree in which the path above a word's state
stands for all strings that end there, and a link-cut tree keeps on each part of such a path where its strings ended
last. Appending a word recolours its whole path. Each part met on the way tells how far back the strings up to some
length ended before; where that distance is no more than the length, the text repeats itself at once: a square, which
is then extended to the whole run.

A run repeats every few words of it nearby, so only stretches made of such repeated words are looked at. These are
found in numpy for many texts together; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.llm import words as W

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Each pass shortens the stretches that are looked at; more passes change no result.
NARROWING_PASSES = 4
RUN = T.StructType([T.StructField(f, T.LongType()) for f in ("start", "length", "period")])


class SuffixAutomaton:
    """States of all strings of a sequence: longest length, link to the longest suffix that ends elsewhere too."""

    def __init__(self, sequence: list[int]):
        self.length, self.link, self.prefix = [0], [-1], []
        moves: list[dict[int, int]] = [{}]
        last = 0
        for symbol in sequence:
            state = self._state(self.length[last] + 1, 0)
            moves.append({})
            at = last
            while at >= 0 and symbol not in moves[at]:
                moves[at][symbol] = state
                at = self.link[at]
            if at >= 0:
                target = moves[at][symbol]
                if self.length[target] > self.length[at] + 1:
                    part = self._state(self.length[at] + 1, self.link[target])
                    moves.append(moves[target].copy())
                    while at >= 0 and moves[at].get(symbol) == target:
                        moves[at][symbol] = part
                        at = self.link[at]
                    self.link[target] = target = part
                self.link[state] = target
            self.prefix.append(state)
            last = state

    def _state(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1


class LastEnds:
    """A link-cut tree over an automaton's links; each preferred path has one colour, where its strings ended last."""

    def __init__(self, automaton: SuffixAutomaton):
        size = len(automaton.link)
        self.length = automaton.length
        self.up = [max(0, p) for p in automaton.link]
        self.left, self.right, self.colour = [0] * size, [0] * size, [0] * size

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree, which holds the colour."""
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif inner:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.colour[x] = self.colour[p]
        up[p], up[x] = x, g

    def recolour(self, state: int, end: int) -> list[int]:
        """Colour the path above ``state`` with ``end``; distances to former ends that are within their strings' length."""
        squares, below, x = [], 0, state
        while x:
            self._splay(x)
            before = self.colour[x]
            if before and end - before <= self.length[x]:
                squares.append(end - before)
            if self.right[x]:
                self.colour[self.right[x]] = before
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = end
        return squares


def periodic_runs(sequence: list[int], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs that are long enough, in order."""
    automaton = SuffixAutomaton(sequence)
    ends = LastEnds(automaton)
    size, known, found = len(sequence), {}, {}
    for end, state in enumerate(automaton.prefix, 1):
        for period in ends.recolour(state, end):
            if end <= known.get(period, 0):
                continue
            start, stop = end - 2 * period, end
            while start and sequence[start - 1] == sequence[start - 1 + period]:
                start -= 1
            while stop < size and sequence[stop] == sequence[stop - period]:
                stop += 1
            known[period] = stop
            # A stretch may also show at a multiple of its period.
            found[start, stop] = min(period, found.get((start, stop), period))
    return sorted((a, b - a, q) for (a, b), q in found.items() if b - a >= max(min_length, min_repeats * q))


def repeating_stretches(codes: np.ndarray, first: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges made of ``gram``-word windows that come twice within the range; no range crosses documents."""
    start, end = first[:-1], first[1:]
    for _ in range(NARROWING_PASSES):
        if not len(start):
            break
        inside = np.concatenate([[0], np.cumsum(end - start)])
        place = np.arange(inside[-1]) + np.repeat(start - inside[:-1], end - start)
        code, at = W.grams(codes[place], inside, gram)
        owner = np.searchsorted(inside, at, "right") - 1
        code = code ^ W.mixed(owner.astype(np.uint64) + np.uint64(1))
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        again = np.zeros(len(code), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        at, owner = place[at[again]], owner[again]
        new = np.append(True, (at[1:] > at[:-1] + gram) | (owner[1:] != owner[:-1])) if len(at) else np.zeros(0, bool)
        opens = np.flatnonzero(new)
        start, end = at[opens], at[np.append(opens[1:], len(at)) - 1] + gram if len(at) else at
    return start, end


def without_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``: a text's periodic runs, and its words with one period of each left.

    A run is a stretch of at least ``min_length`` words and ``min_repeats`` (2 or more) times its smallest period that
    no neighbouring word continues. ``runs`` holds start (word number from 0), length and period, by start and period.
    ``collapsed`` joins by one space the words that no run holds beyond its first period. Null texts have no words.
    Every row is judged alone, so repeated rows get equal results. Columns of the new names are replaced; an empty
    table gives an empty result. A text is processed whole, at about a kilobyte of memory for each word in a run.
    """
    added = ["n_words", "runs", "collapsed"]
    rest = [i for i, c in enumerate(docs.columns) if c not in added]
    at = docs.columns.index(text)
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]).select(*[f"c{i}" for i in sorted({*rest, at})])
    schema = T.StructType([docs.schema[i] for i in rest]).add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    gram = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in W.blocks(batches, f"c{at}"):
            spans = W.words(block)
            codes = W.span_codes(block.data, spans)
            found = [np.zeros((0, 3), np.int64)]
            for start, end in zip(*repeating_stretches(codes, spans.first, gram)):
                if own := periodic_runs(codes[start:end].tolist(), min_length, min_repeats):
                    found.append(np.array(own) + [start, 0, 0])
            start, length, period = np.concatenate(found).T
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            edges = np.searchsorted(start, spans.first)
            values = [start - spans.first[np.searchsorted(spans.first, start, "right") - 1], length, period]
            runs = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.StructArray.from_arrays([pa.array(v) for v in values], RUN.names))
            columns = [*(rows.column(f"c{i}") for i in rest), pa.array(spans.counts()), runs, W.joined_words(block, spans, np.cumsum(change)[:-1] == 0)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbered.mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return without_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
