"""Best-fit packing of tokenised documents into sequences of equal capacity.

Packing runs in rounds over all documents at once. Waiting pieces and the gaps of open sequences are
sorted by size into one line. Every gap takes the largest waiting piece before it on the line, and
every piece the smallest gap after it: like brackets that close, both are found at the same depth, which
follows from ranks and counts. Gaps shrink, and the next round begins with what still waits.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftnet.llm.store import kept, written

CAPACITY = 2048
#: Pieces or gaps of one size are ranked in so many separate lots.
LOTS = 16
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids by a byte-level BPE vocabulary file of the tokenizers library.

    tiktoken gives the same ids several times faster where ids follow the order of merges. Texts that
    hold the name of a special token, and vocabularies in another order, go through tokenizers.
    """

    def __init__(self, content: str):
        self.content = content
        self.slow = Tokenizer.from_str(content)
        told = json.loads(content)
        self.special = [t["content"] for t in told["added_tokens"]]
        vocabulary, merges = told["model"]["vocab"], told["model"]["merges"]
        ids = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        self.fast = None
        if ids == sorted(ids):
            visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in visible]
            letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
            ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
            self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __reduce__(self):
        return Encoder, (self.content,)

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text).astype(np.uint32, copy=False)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32): every text's token ids and ``end``, cut to fit a sequence.

    Only texts longer than ``capacity`` are cut; all their pieces but the first are full. ``tokenizer``
    is the path of a vocabulary file that the session's own process can read. A null text is empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(encoder.value.ids(value.as_py() or ""), np.uint32(end))
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                owner += [i] * (len(cuts) - 1)
                rows += [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            values = np.array(rows, np.int64).reshape(-1, 4)
            numbers = [pa.array(values[:, 0], pa.int32()), *(pa.array(values[:, k]) for k in (1, 2, 3))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *numbers], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(scan, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def _depths(counts: pd.DataFrame) -> pd.DataFrame:
    """Depth at which each lot of equal pieces or gaps begins, from the number of rows per lot."""
    counts = counts.sort_values(["size", "gap", "lot"])
    step = np.where(counts["gap"], -counts["n"], counts["n"])
    return counts.assign(depth=np.cumsum(step) - step)[["size", "gap", "lot", "depth"]]


def _matched(line: DataFrame) -> DataFrame:
    """Add ``mate`` and ``mate_size`` to rows (size, gap, id) of pieces and gaps; null where there is none."""
    lots = line.withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(LOTS)).cast("int"))
    counts = lots.groupBy("size", "gap", "lot").agg(F.count(F.lit(1)).alias("n")).toPandas()
    depths = line.sparkSession.createDataFrame(_depths(counts), "size long, gap boolean, lot int, depth long")
    rank = F.row_number().over(Window.partitionBy("size", "gap", "lot").orderBy("id"))
    placed = lots.join(F.broadcast(depths), ["size", "gap", "lot"]).withColumn(
        "depth", F.when(F.col("gap"), F.col("depth") - rank).otherwise(F.col("depth") + rank - 1)
    )
    level = Window.partitionBy("depth").orderBy("size", "gap")
    other = lambda c: F.when(F.col("gap"), F.when(~F.lag("gap").over(level), F.lag(c).over(level))).otherwise(
        F.when(F.lead("gap").over(level), F.lead(c).over(level))
    )
    return placed.select("size", "gap", "id", "left", other("id").alias("mate"), other("size").alias("mate_size"))


def best_fit(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Rows (item, sequence_id) for rows (item, length): as few sequences as best fit finds.

    ``item`` is a distinct number and ``length`` lies between 1 and ``capacity``. Each round opens as many
    sequences as the waiting pieces need for their volume, or for what fits no gap, and fills at least one gap.
    The driver only sees counts per size. An empty table gives an empty result.
    """
    spark = items.sparkSession
    waiting = kept(items.select(F.col("length").alias("size"), F.col("item").alias("id")))
    gaps = spark.createDataFrame([], "id long, left long")
    done, opened = [], 0
    while True:
        pieces = waiting.groupBy("size").agg(F.count(F.lit(1)).alias("n")).toPandas()
        if pieces.empty:
            break
        room = gaps.groupBy("left").agg(F.count(F.lit(1)).alias("n")).toPandas()
        room = room[room["left"] >= pieces["size"].min()]
        homeless = pieces[pieces["size"] > room["left"].max()] if len(room) else pieces
        volume = lambda x: int((x["size"] * x["n"]).sum())
        short = volume(pieces) - int((room["left"] * room["n"]).sum())
        new = max(ceil(short / capacity), ceil(volume(homeless) / capacity), 0)
        gaps = gaps.where(F.col("left") >= int(pieces["size"].min())).unionByName(
            spark.range(opened, opened + new).select("id", F.lit(capacity).cast("long").alias("left"))
        )
        opened += new
        # A gap several times the longest waiting piece takes several at once.
        longest, most = int(pieces["size"].max()), ceil(2 * pieces["n"].sum() / (room["n"].sum() + new))
        parts = F.greatest(F.lit(1), F.least(F.floor(F.col("left") / longest), F.lit(int(most)))).cast("int")
        places = gaps.withColumn("parts", parts).select(
            F.floor(F.col("left") / F.col("parts")).alias("size"), F.lit(True).alias("gap"), "id", "left",
            F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("_"),
        )
        line = waiting.select("size", F.lit(False).alias("gap"), "id", F.lit(None).cast("long").alias("left")).unionByName(places.drop("_"))
        met = kept(_matched(line))
        done.append(met.where("not gap and mate is not null").select(F.col("id").alias("item"), F.col("mate").alias("sequence_id")))
        waiting = met.where("not gap and mate is null").select("size", "id")
        gaps = met.where("gap").groupBy("id").agg((F.first("left") - F.coalesce(F.sum("mate_size"), F.lit(0))).alias("left"))
    if not done:
        return spark.createDataFrame([], "item long, sequence_id long")
    while len(done) > 1:
        done = [a.unionByName(b) for a, b in zip(done[::2], done[1::2])] + done[len(done) // 2 * 2 :]
    return done[0]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every piece of every document with its sequence and its place there, gapless from 0.

    Repeated rows are packed once each, as are rows with null ids.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, text=text, id_col=id_col).withColumn("item", F.monotonically_increasing_id()), "pieces")
    filled = pieces.join(best_fit(pieces, capacity), "item")
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return filled.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("item")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    tokenizer = tokenizer or default_tokenizer()
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
