"""Keyed state for streams whose rows have an order of their own and may arrive late.

The rows of a key are kept in their order, in parts, each with the state that the rows before it led to. New rows are
put in their place, and only the part that holds the earliest of them and those behind it are gone through again.
So the result does not depend on how rows fall into batches, and rows that arrive in order cost no more as time goes on.

Keys are dealt into groups, because each call for a group and each access to stored state costs far more than a row.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Processors run inside Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_ROWS = 64
#: Groups that keys are dealt into. What a checkpoint holds depends on it, so it must stay as it is.
GROUPS = 1024
#: Result rows that are handed on together, roughly.
OUTPUT_ROWS = 20_000


class OrderedHistory(StatefulProcessor):
    """Goes through each key's rows in order and puts out what the rows from the earliest changed part on lead to.

    ``columns``, whose names must not begin with an underscore, are kept of each row; the first ``place`` of them give its order, and rows of equal place are copies.
    ``step(state, row)`` returns the next state and the row's result, and must not change what it is given; ``output``
    makes a data frame from the key, the rows and results gone through, and the final state. States and rows are stored as JSON.
    """

    def __init__(self, columns: list[str], place: int, initial: Any, step: Callable, output: Callable, part_rows: int = PART_ROWS):
        self.columns, self.place, self.initial, self.step, self.output, self.part_rows = columns, place, initial, step, output, part_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.parts = handle.getMapState("parts", "number int", "before string, rows string")
        self.firsts = handle.getValueState("firsts", "places string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        yield self.gone_through(key, [list(r) for r in _values(rows, self.columns)])

    def gone_through(self, key: tuple, new: list[list]) -> Any:
        """Put the key's ``new`` rows in their place and make the output of those from there on."""
        place = lambda row: row[: self.place]
        firsts = json.loads(self.firsts.get()[0]) if self.firsts.exists() else []
        at = max(0, bisect_right(firsts, min(map(place, new))) - 1)
        state, known = self.initial, []
        for number in range(at, len(firsts)):
            before, stored = self.parts.getValue((number,))
            state = json.loads(before) if number == at else state
            known += json.loads(stored)
        merged = sorted({tuple(place(r)): r for r in new + known}.values(), key=place)
        results = []
        for start in range(0, len(merged), self.part_rows):
            part = merged[start : start + self.part_rows]
            self.parts.updateValue((at + start // self.part_rows,), (json.dumps(state), json.dumps(part)))
            for row in part:
                state, result = self.step(state, row)
                results.append(result)
        self.firsts.update((json.dumps(firsts[:at] + [place(r) for r in merged[:: self.part_rows]]),))
        return self.output(key, merged, results, state)

    def close(self) -> None:
        pass


def _values(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """The rows of ``columns``, with None for nulls."""
    return (r for frame in frames for r in zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in columns)))


class KeyState:
    """The stored parts of one key of a group, and their first places.

    ``last`` has the places, and number and contents of the last part; it is kept with those of the group's other keys.
    Earlier parts have entries of their own in ``earlier``.
    """

    def __init__(self, name: str, earlier: Any, last: list | None):
        self.name, self.earlier = name, earlier
        self.firsts, self.number, self.part = last or (None, 0, None)

    def exists(self) -> bool:
        return self.firsts is not None

    def get(self) -> tuple:
        return (self.firsts,)

    def update(self, firsts: tuple) -> None:
        self.firsts = firsts[0]

    def getValue(self, number: tuple) -> tuple:
        return self.part if number[0] == self.number else self.earlier.getValue((self.name, *number))

    def updateValue(self, number: tuple, part: tuple) -> None:
        if number[0] < self.number:
            self.earlier.updateValue((self.name, *number), part)
            return
        if number[0] > self.number:
            self.earlier.updateValue((self.name, self.number), tuple(self.part))
        self.number, self.part = number[0], part

    def last(self) -> list:
        return [self.firsts, self.number, self.part]


class GroupedHistory(OrderedHistory):
    """``OrderedHistory`` for the keys of a group, named by the column ``key``; ``output`` gives rows of the columns ``names``."""

    def __init__(self, key: str, names: list[str], *args: Any):
        super().__init__(*args)
        self.key, self.names = key, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.earlier = handle.getMapState("earlier", "key string, number int", "before string, rows string")
        self.group = handle.getValueState("group", "last string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new: dict[str | None, list[list]] = {}
        for own, *row in _values(rows, [self.key, *self.columns]):
            new.setdefault(own, []).append(row)
        stored = self.group.get()
        last = json.loads(stored[0]) if stored else {}
        made: list[tuple] = []
        for own, added in new.items():
            name = json.dumps(own)
            self.parts = self.firsts = KeyState(name, self.earlier, last.get(name))
            made += self.gone_through((own,), added)
            last[name] = self.parts.last()
            if len(made) >= OUTPUT_ROWS:
                yield pd.DataFrame(made, columns=self.names)
                made = []
        self.group.update((json.dumps(last),))
        if made:
            yield pd.DataFrame(made, columns=self.names)


def with_history(rows: DataFrame, key: str, schema: str, *history: Any) -> DataFrame:
    """Go through a stream's rows per ``key``; ``history`` are the arguments of ``OrderedHistory``, its output rows of ``schema``."""
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group")
    processor = GroupedHistory(key, [field.split()[0] for field in schema.split(", ")], *history)
    return rows.select("*", group).groupBy("_group").transformWithStateInPandas(processor, schema, "update", "none")


@contextmanager
def keyed_state_store(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which holds single entries of a key; others are left alone."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
