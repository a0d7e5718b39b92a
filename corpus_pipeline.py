"""Corpus preprocessing pipeline: quality filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve their input columns. Null text is treated as empty, duplicate rows are
kept or dropped together, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ridgebeam.llm import bpe, decontamination, jaccard_join, pii, quality_classifier
from ridgebeam.llm.queries import GOOD, train_quality_model
from ridgebeam.llm.tables import materialize
from ridgebeam.runtime import repartition_if_small
from ridgebeam.sources.tables import read_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic or low-quality documents using a classifier trained on rated documents."""
    nested_df = docs.select("text", struct("*").alias("row"))
    scored_df = quality_classifier.score(
        nested_df, train_quality_model(spark, sf_dir), GOOD
    )
    return scored_df.filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    docs = repartition_if_small(docs)
    return pii.redact(docs, pii.fit(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to the original text."""
    round_trip_col = bpe.compile_tokenizer(docs).round_trip(col("text")).alias("trip")
    encoded_df = repartition_if_small(docs).select("doc_id", "text", round_trip_col)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.ids AS token_ids",
        "trip.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
