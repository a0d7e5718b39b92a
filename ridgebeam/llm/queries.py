"""Predefined reports that apply each corpus operator to a full table.

Each takes a SparkSession and the directory containing ``documents``, ``pages``, ``labels`` and
``benchmark``. Long outputs are reported as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from ridgebeam.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    page_archive,
    pii,
    quality_classifier,
    quality_rules,
    substring_dedup,
)
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import select_id_and_text
from ridgebeam.runtime import new_scratch_folder, repartition_if_small
from ridgebeam.sources.tables import read_table

TOXIC, POOR, GOOD = range(3)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report record metadata and payload digests."""
    archive_dir = new_scratch_folder(spark, "archives")
    page_archive.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    pages = page_archive.read_pages(
        spark,
        archive_dir,
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_join.find_similarity_components(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains text from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the high-confidence spans."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.find_spans(docs, pii.fit(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model fit on common layouts and markup-labelled pages."""
    pages = read_table(spark, data_dir, "pages")
    train_df = html_extraction.generate_layout_pages(spark).union(
        html_extraction.label_by_markup(pages)
    )
    extracted_df = html_extraction.extract(pages, html_extraction.fit(train_df))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language_id.fit(docs.filter("NOT held_out"))
    return language_id.predict(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; report its token count and digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = bpe.compile_tokenizer(docs)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            token_ids = tokenizer.encode_batch(batch["text"])
            packed_ids = (np.asarray(ids.values, "<u4") for ids in token_ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": [
                        hashlib.sha256(ids).hexdigest() for ids in packed_ids
                    ],
                    "decoded": tokenizer.decode_batch(token_ids),
                }
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded string"
    report_df = select_id_and_text(
        repartition_if_small(docs), "doc_id", "text"
    ).mapInArrow(encode_and_decode, schema)
    return report_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and mark it as kept if it is likely neither toxic nor poor quality."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality_classifier.score(
        docs, train_quality_model(spark, data_dir), GOOD
    )
    return scored_df.select("doc_id", "kept", "expected_grade", "tail_probability")


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.OrdinalModel:
    """Train on ``labels`` mapped to the grades toxic, poor and good, excluding ambiguous labels."""
    grade_expr = (
        f"CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {POOR} "
        f"WHEN quality = 1 AND toxic = 0 THEN {GOOD} END AS grade"
    )
    ratings = read_table(spark, data_dir, "labels").selectExpr("doc_id", grade_expr)
    return quality_classifier.fit(read_table(spark, data_dir, "documents"), ratings)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag documents that pass the base thresholds and the rule cascade."""
    docs = read_table(spark, data_dir, "documents")
    steps = quality_rules.plan_cascade(docs, quality_rules.STYLE_RULES)
    evaluated_df = quality_rules.apply_cascade(
        quality_rules.add_text_metrics(repartition_if_small(docs)), steps
    )
    base_failed = "(n_words < 50 OR 2 * n_repeat_words > n_words)"
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flag_exprs = (
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
    )
    return evaluated_df.selectExpr("doc_id", *metric_columns, *flag_exprs)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; report word counts and a digest of each remaining text."""
    deduped_df = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
