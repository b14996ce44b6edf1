"""Words, lines and k-grams of whole texts as numpy arrays, straight from Arrow buffers.

A ``Block`` holds the UTF-8 bytes of some whole documents back to back. Everything here works on
a block at once, so a task needs a few numpy calls per megabyte of text instead of Python code per
word. Documents are never cut; a very long one makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20_11)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_CODES = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_GRAM_CODES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Block:
    """Bytes of whole documents; document ``i`` is ``data[edges[i]:edges[i + 1]]``."""

    data: np.ndarray
    edges: np.ndarray

    @property
    def size(self) -> int:
        return len(self.edges) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.edges[i] : self.edges[i + 1]].tobytes()


@dataclass
class Spans:
    """Byte ranges inside a block, in order; document ``i`` owns ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def string_block(column: pa.Array) -> Block:
    """The bytes of a string or binary column without copying them; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Block(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    edges = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    edges = edges.astype(np.int64)
    return Block(np.frombuffer(data, np.uint8)[edges[0] : edges[-1]], edges - edges[0])


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut record batches into runs of whole rows of about ``limit`` text bytes each."""
    for batch in batches:
        edges = string_block(batch.column(column)).edges
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + limit, "right")) - 1)
            part = batch.slice(at, to - at)
            yield part, string_block(part.column(column))
            at = to


def words(block: Block, gap: np.ndarray = SPACE) -> Spans:
    """Maximal runs of bytes outside ``gap`` (a table of 256 flags); no word crosses documents."""
    inside = ~gap[block.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = block.edges[:-1][np.diff(block.edges) > 0]
    opens[cuts] = inside[cuts]
    last = cuts[cuts > 0] - 1
    closes[last] = inside[last]
    start = np.flatnonzero(opens)
    return Spans(start, np.flatnonzero(closes) + 1, np.searchsorted(start, block.edges))


def lines(block: Block) -> Spans:
    r"""The ``\n``-separated lines of every document, empty ones included."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.concatenate([block.edges[:-1], breaks + 1])
    owner = np.concatenate([np.arange(block.size), np.searchsorted(block.edges, breaks, "right") - 1])
    order = np.lexsort([start, owner])
    start, owner = start[order], owner[order]
    first = np.searchsorted(owner, np.arange(block.size + 1))
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    end[first[1:] - 1] = block.edges[1:]
    return Spans(start, end, first)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all bits."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def span_codes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """A 64-bit code per span; equal bytes have equal codes."""
    length = spans.end - spans.start
    out = np.zeros(len(length), np.uint64)
    full = np.flatnonzero(length)
    if not len(full):
        return out
    start, length = spans.start[full], length[full]
    stops = np.append(start[1:], start[-1] + length[-1])
    base = start[0]
    reach = stops - start
    place = np.arange(base, stops[-1]) - np.repeat(start, reach)
    values = _BYTE_CODES[data[base : stops[-1]]]
    values *= _PLACE_CODES[place & 4095]
    values[place >= np.repeat(length, reach)] = 0
    out[full] = mixed(np.add.reduceat(values, start - base) + length.astype(np.uint64))
    return out


def grams(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all ``size``-word windows that stay inside a document, and their first word's index."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += codes[i : i + count] * _GRAM_CODES[i]
    left = np.repeat(first[1:], np.diff(first))[:count] - np.arange(count)
    at = np.flatnonzero(left >= size)
    return mixed(total[at]), at


def sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range; empty ranges give 0."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[end] - running[start]


def joined_words(block: Block, spans: Spans, keep: np.ndarray) -> pa.Array:
    """Per document, its words where ``keep`` is set, joined by one space."""
    own = np.flatnonzero(keep)
    start, end, doc = spans.start[own], spans.end[own], spans.doc[own]
    change = np.zeros(len(block.data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # A word that another follows has a gap byte behind it, which becomes the space.
    gaps = end[:-1][doc[1:] == doc[:-1]] if len(own) else own
    chosen[gaps] = True
    data = np.where(SPACE[block.data], np.uint8(0x20), block.data)[chosen]
    sizes = np.append(0, np.cumsum(chosen))[block.edges]
    return pa.Array.from_buffers(pa.large_string(), block.size, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
