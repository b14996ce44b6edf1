"""From raw documents to packed training sequences: every stage reads what the one before it kept.

``run`` applies ``STAGES`` to the table ``documents`` of a folder. A stage takes the session, the documents
and the folder, and returns documents with the same columns; the last one returns packed pieces. Every
stage accepts an empty table, null texts, repeated rows and further columns, which it passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftnet.llm.mixing import drawn_documents
from driftnet.llm.packing import default_tokenizer, pack
from driftnet.llm.quality import clean_lines
from driftnet.llm.repeats import without_repeats
from driftnet.llm.simhash import near_duplicates
from driftnet.llm.store import written


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns as they are and all others folded into one, safe from the names a stage adds."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def restored(rows: DataFrame, docs: DataFrame, text: str | None = None) -> DataFrame:
    """The columns of ``docs`` from rows that ``set_aside`` folded, with ``text`` as a new text if given."""
    parts = {c: F.col(c) if c in rows.columns else F.col("_others")[c] for c in docs.columns}
    if text:
        parts["text"] = F.expr(text)
        if "n_chars" in parts:
            parts["n_chars"] = F.length(parts["text"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[part.alias(c) for c, part in parts.items()])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that are mostly such lines, too short or repetitive."""
    judged = clean_lines(set_aside(docs, "text")).where("kept").select("_others", "clean_text")
    return restored(judged, docs, "clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; one without an id comes last."""
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), stand_in))
    groups = near_duplicates(keyed.select("_key", "text"), shingle=4, distance=4, id_col="_key")
    first = groups.where("_key = component_id").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, and documents of which no word is left."""
    rest = without_repeats(set_aside(docs, "doc_id", "text"), characters=True).drop("text")
    left = "n_removed = 0 or cast(kept_bytes as string) rlike '[^ \\\\t-\\\\r]'"
    return restored(rest.where(left), docs, "cast(kept_bytes as string)")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come to their target weights."""
    rows = set_aside(docs, "doc_id", "source", "lang", "text")
    return restored(drawn_documents(rows).where("drawn").select(*rows.columns), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into tokens and place them in as few training sequences as possible."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
