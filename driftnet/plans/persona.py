"""User-attribute jobs over the persona text files (stored one line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.operators import persona
from driftnet.session import work_dir
from driftnet.sources.tables import read_table
from driftnet.sources.textfiles import numbered_lines

PREDICTION_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["uid", "age", "gender", "province"]])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "persona_lines")


def load_text_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the user, fan and status files under ``path`` into tables under ``out``; returns all their lines, numbered.

    Lines that no table takes, because their file is of another kind or they lack fields, go to ``rejected_lines``.
    """
    lines = numbered_lines(spark, path)
    statuses, short = persona.read_status_lines(lines)
    foreign = lines.where(~F.col("file").isin(persona.FILES)).select(*short.columns)
    tables = {
        "users": persona.read_user_labels(lines), "fans": persona.read_adjacency(lines), "statuses": statuses,
        "rejected_lines": short.unionByName(foreign),
    }
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
    return lines.select("file", "pos", "line")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return persona.bucket_demographics(persona.read_user_labels(_lines(spark, folder)))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    statuses, _ = persona.read_status_lines(lines)
    return persona.combine_splits(persona.user_documents(persona.read_user_labels(lines), statuses))


def run_read_user_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed user label lines."""
    return persona.read_user_labels(_lines(spark, folder))


def run_read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Fan edges from adjacency lines."""
    return persona.read_adjacency(_lines(spark, folder))


def run_read_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed status lines; lines with fewer than five commas are written as rejects."""
    statuses, rejects = persona.read_status_lines(_lines(spark, folder))
    rejects.write.mode("errorifexists").parquet(work_dir(spark, "status_rejects"))
    return statuses


def run_bucket_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Age bands and regions of every label line."""
    return labels(spark, folder).select("line_id", "uid", "gender", "age", "region")


def run_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One concatenated status text per user and split."""
    lines = _lines(spark, folder)
    statuses, _ = persona.read_status_lines(lines)
    return persona.user_documents(persona.read_user_labels(lines), statuses)


def run_combine_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation documents, validation text winning for shared users."""
    return documents(spark, folder)


def run_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights over the combined documents with a 10,000-term vocabulary."""
    return persona.tfidf(documents(spark, folder), 10_000)


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    features = persona.feature_vectors(documents(spark, folder), 10_000).cache()
    known = persona.latest_per_uid(labels(spark, folder))
    return persona.predict_attributes(features, known)


def run_predict_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Gender, age band and region of every validation user, predicted where unknown."""
    return predictions(spark, folder)


def write_predictions_csv(rows: DataFrame, path: str) -> None:
    """Write ``uid,age,gender,province`` with a header line."""
    rows.select("uid", "age", "gender", F.col("region").alias("province")).write.mode("errorifexists").option(
        "header", True
    ).csv(path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV folder back keyed by uid."""
    return spark.read.schema(PREDICTION_CSV_SCHEMA).option("header", True).csv(path)


def latest_labels(spark: SparkSession, folder: str, split: str) -> DataFrame:
    rows = persona.latest_per_uid(labels(spark, folder)).where(F.col("split") == split)
    return rows.select("uid", "age", "gender", "region")


def run_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validation labels written as CSV with a header and read back."""
    path = work_dir(spark, "predictions_csv")
    write_predictions_csv(latest_labels(spark, folder, "valid"), path)
    return read_predictions_csv(spark, path)


def run_prediction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Share of validation label rows that differ from the training labels of the same uid."""
    path = work_dir(spark, "predictions_csv")
    write_predictions_csv(latest_labels(spark, folder, "valid"), path)
    right = latest_labels(spark, folder, "train").withColumnRenamed("region", "province")
    return persona.prediction_diff(read_predictions_csv(spark, path), right, "uid", ["age", "gender", "province"])


def run_persona_attribute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole persona job: rejects, features once, three models, predictions CSV and the diff report."""
    out = work_dir(spark, "persona")
    lines = _lines(spark, folder)
    _, rejects = persona.read_status_lines(lines)
    rejects.write.mode("errorifexists").parquet(f"{out}/rejected_lines")
    predicted = predictions(spark, folder)
    write_predictions_csv(predicted, f"{out}/predictions")
    stored = read_predictions_csv(spark, f"{out}/predictions")
    truth = latest_labels(spark, folder, "valid").withColumnRenamed("region", "province")
    persona.prediction_diff(stored, truth, "uid", ["age", "gender", "province"]).write.mode("errorifexists").json(
        f"{out}/difference"
    )
    return stored.select("uid", "gender", "age", F.col("province").alias("region"))
