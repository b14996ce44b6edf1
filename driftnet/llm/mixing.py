"""Mixing documents to target weights by source, language and topic.

The tokens of every combination of the three are counted, and the combinations' sampling probabilities
are raked: scaled to one dimension's targets after another until all hold. Documents are then drawn by
the probability of their combination.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftnet.llm.store import broadcast_if_small, kept

#: Target shares of the kept tokens: a number flattens the natural shares by that exponent (1 keeps
#: them, 0 makes all values equal), a dictionary gives weights by value; what it leaves out is not drawn.
TARGETS: dict[str, float | dict[str, float]] = {"source": 0.7, "lang": 0.9, "topic": 1.0}
KEEP = 0.8
#: Raking ends when every value is this near its target, as a share of it, or no probability moves any more.
TOLERANCE = 0.001
STILL = 1e-5
ROUNDS = 200
BYTES_PER_TOKEN = 4

#: Words that tell a text's topic, first match first.
TOPICS = {
    "law": r"(?i)\b(licen[sc]e|rights reserved|copyright|liability|warranty)",
    "contact": r"[\w.]+@[\w-]+\.\w|\+\d[\d ()-]{7,}",
    "listing": r"\|[^|\n]+\|[^|\n]+\|",
}


def topic_of(text: Column) -> Column:
    """A coarse topic by telling words and marks; ``general`` without any."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def wanted_tokens(cells: DataFrame, name: str, target: float | dict[str, float], goal: float) -> DataFrame:
    """Rows (value, wanted) of one dimension: ``goal`` tokens shared by weight.

    No value is asked for more than its ``room``; what it cannot give is shared among the others by their weights.
    """
    everything = Window.partitionBy(F.lit(0))
    rising = everything.orderBy("level", name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    have = cells.groupBy(name).agg(F.sum("tokens").alias("have"), F.sum("room").alias("room"))
    weight = weight_of(name, target) if isinstance(target, dict) else F.pow(F.col("have") / F.sum("have").over(everything), F.lit(float(target)))
    levels = have.withColumn("weight", weight).withColumn("level", F.try_divide("room", "weight"))
    others = F.sum("weight").over(everything) - F.sum("weight").over(rising)
    full = F.coalesce(F.sum("room").over(rising) + F.col("level") * others <= goal * (1 + 1e-9), F.lit(False))
    rest = F.lit(goal) - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(everything)
    share = F.try_divide(F.col("weight"), F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    wanted = F.when(F.col("full"), F.col("room")).otherwise(F.coalesce(share * rest, F.lit(0.0)))
    return levels.withColumn("full", full).select(name, wanted.cast("double").alias(f"_{name}"))


def weight_of(name: str, weights: dict[str, float]) -> Column:
    """The weight that a dictionary gives to a value, 0 without any."""
    pairs = [F.lit(x) for value, weight in weights.items() for x in (value, float(weight))]
    return F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(0.0)) if pairs else F.lit(0.0)


def raked(cells: DataFrame, targets: dict[str, float | dict[str, float]], keep: float, rounds: int = ROUNDS) -> DataFrame:
    """Add ``probability`` to rows (*dimensions, tokens), one per combination of values.

    The expected tokens of all values come to ``keep`` times all tokens, or to all that may be drawn if that
    is less, and those of every value to its target (see ``wanted_tokens``). Each round scales the
    probabilities to each dimension in turn. Targets that exclude each other are met as nearly as
    raking gets, and a warning names the values that miss theirs.
    """
    open_ = F.lit(True)
    for name, target in targets.items():
        if isinstance(target, dict):
            open_ &= weight_of(name, target) > 0
    cells = cells.withColumn("room", F.when(open_, F.col("tokens")).otherwise(0))
    total, room = cells.agg(F.sum("tokens"), F.sum("room")).first()
    goal = float(min(keep * (total or 0), room or 0))
    sized = [wanted_tokens(cells, name, target, goal) for name, target in targets.items()]
    for name, wanted in zip(targets, sized):
        cells = cells.join(wanted, name)
    cells = kept(cells.withColumn("probability", F.when(F.col("room") > 0, float(keep)).otherwise(0.0)))
    drawn = lambda name: F.sum(F.col("tokens") * F.least("probability", F.lit(1.0))).over(Window.partitionBy(name))
    for _ in range(rounds):
        cells = cells.withColumns({"_before": F.least("probability", F.lit(1.0)), "_miss": F.lit(0.0)})
        for name in targets:
            cells = cells.withColumn("_drawn", drawn(name))
            miss = F.coalesce(F.try_divide(F.abs(F.col("_drawn") - F.col(f"_{name}")), F.greatest("_drawn", f"_{name}")), F.lit(0.0))
            scaled = F.col("probability") * F.coalesce(F.try_divide(F.col(f"_{name}"), F.col("_drawn")), F.lit(0.0))
            cells = cells.withColumns({"_miss": F.greatest("_miss", miss), "probability": F.least(scaled, F.lit(1e6))})
        cells = kept(cells)
        moved = F.max(F.abs(F.least("probability", F.lit(1.0)) - F.col("_before")))
        miss, moved = cells.agg(F.max("_miss"), moved).first()
        if miss is None or miss < TOLERANCE or moved < STILL:
            break
    if miss is not None and miss >= TOLERANCE:
        for name in targets:
            sums = cells.groupBy(name).agg(F.first(f"_{name}").alias("wanted"), F.sum(F.col("tokens") * F.least("probability", F.lit(1.0))).alias("drawn"))
            missed = sums.where(F.abs(F.col("drawn") - F.col("wanted")) > TOLERANCE * F.col("wanted"))
            count = missed.count()
            if count:
                worst = missed.orderBy(F.desc(F.abs(F.col("drawn") - F.col("wanted")))).limit(10).collect()
                told = ", ".join(f"{r[name]!r} {r['drawn']:.0f} instead of {r['wanted']:.0f}" for r in worst)
                logging.getLogger(__name__).warning("%d values of %s miss their target tokens, most of all: %s", count, name, told)
    return cells.withColumn("probability", F.least("probability", F.lit(1.0))).drop("room", "_before", "_miss", "_drawn", *[f"_{n}" for n in targets])


def drawn_documents(
    docs: DataFrame, targets: dict[str, float | dict[str, float]] = TARGETS, keep: float = KEEP, text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``drawn`` to documents with a source and a language.

    Tokens are estimated from the text's bytes, one at least. A null source or language is a value of its
    own, written as an empty string in ``targets``. Which rows are drawn depends on their id and size
    alone, so repeated rows share their fate. Columns of these names are replaced. An empty table gives an
    empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marked = docs.withColumns({
        "topic": topic_of(body), "tokens": F.greatest(F.lit(1), F.ceil(F.octet_length(body) / BYTES_PER_TOKEN)).cast("long"),
        **{f"_{n}": F.coalesce(F.col(n).cast("string"), F.lit("")) for n in targets if n != "topic"},
    }).withColumn("_topic", F.col("topic"))
    keys = [f"_{n}" for n in targets]
    cells = marked.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).withColumnsRenamed({f"_{n}": n for n in targets})
    chances = raked(kept(cells), targets, keep).drop("tokens").withColumnsRenamed({n: f"_{n}" for n in targets})
    luck = F.pmod(F.xxhash64(F.lit("draw"), id_col, "tokens"), F.lit(1 << 40)) / float(1 << 40)
    joined = marked.drop("probability", "drawn").join(broadcast_if_small(chances), keys)
    return joined.withColumn("drawn", luck < F.col("probability")).drop(*keys)


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, and whether it is drawn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    return drawn_documents(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability", "drawn")
