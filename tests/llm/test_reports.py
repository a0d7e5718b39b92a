"""Tests for the built-in reports and corpus pipeline on sample, empty and edge-case tables."""

from __future__ import annotations

import hashlib
import html
import os
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from ridgebeam.llm import bpe, queries, statements
from ridgebeam.llm.__main__ import main
from ridgebeam.llm.parity_sketches import SimilarityThreshold
from ridgebeam.llm.tables import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_with_ids
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_pii import REFERENCE_DETECTORS, certain_spans
from tests.llm.test_quality_rules import METRIC_COLUMNS, compute_expected_metrics
from tests.support import assert_same_table, run_sql

TABLES = ("documents", "pages", "labels", "benchmark")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def sample(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pandas() for name in TABLES
    }


@pytest.fixture(scope="module")
def texts(sample):
    return sample["documents"].sort_values("doc_id").text.tolist()


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["archives", "duplicates", "passages"],
)
def test_reports_match_reference_sql(spark, data_dir, report, statement):
    assert_same_table(report(spark, data_dir), run_sql(statement, data_dir))


def test_contamination_report_counts_benchmark_items_per_document(
    spark, data_dir, sample, texts
):
    benchmark_items = [item.casefold() for item in sample["benchmark"].text]
    expected = [
        sum(item in text.casefold() for item in benchmark_items) for text in texts
    ]
    assert (
        collect_by_id(queries.benchmark_contamination(spark, data_dir), "n_items")
        == expected
    )


def test_pii_counts_and_digests_match_reference_detectors(spark, data_dir, texts):
    count_columns = [f"n_{kind}" for kind in REFERENCE_DETECTORS]
    report_rows = collect_by_id(
        queries.personal_data(spark, data_dir), *count_columns, "base_sha256", "spans"
    )
    for text, (*counts, digest, reported_spans) in zip(texts, report_rows, strict=True):
        expected_spans = [":".join(map(str, span)) for span in certain_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        assert set(expected_spans) <= set(reported_spans.split(","))


def test_main_text_matches_article_element(spark, data_dir, sample):
    rows_by_page_id = {
        row.page_id: row for row in queries.main_text(spark, data_dir).collect()
    }
    for page in sample["pages"].itertuples():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(rows_by_page_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )


def test_language_detection_is_accurate_on_held_out_documents(spark, data_root):
    dataset_dir = data_root / "sf0.01"
    predictions = (
        queries.languages(spark, str(dataset_dir)).where("held_out").toPandas()
    )
    joined = predictions.merge(
        pq.read_table(dataset_dir / "documents.parquet").to_pandas()
    )
    assert len(joined) > 200 and (joined.lang_pred == joined.lang).mean() > 0.98


def test_token_digests_match_tokenizers_library(spark, data_dir, texts):
    path = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    encodings = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    expected = [
        (
            len(encoding.ids),
            sha256(np.array(encoding.ids, "<u4")),
            sha256(text.encode()),
        )
        for encoding, text in zip(encodings, texts)
    ]
    report_df = queries.token_round_trip(spark, data_dir)
    assert (
        collect_by_id(report_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_quality_grades_are_accurate_on_held_out_labels(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predictions = queries.quality_grades(spark, str(tmp_path)).toPandas()
    test_set = labels[labels.doc_id % 4 == 0].merge(predictions)
    assert test_set.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert test_set.query("quality == 0").kept.mean() < 0.05
    assert test_set.query("toxic == 1").kept.mean() < 0.1


def test_rule_verdicts_enforce_base_thresholds(spark, data_dir, texts, store):
    main(["rule-verdicts", data_dir, store.path])
    report_rows = collect_by_id(
        spark.read.parquet(store.path), *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert [row[:5] for row in report_rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert all(row[5] == (row[0] < 50 or 2 * row[4] > row[0]) for row in report_rows)
    assert {row[5:] for row in report_rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, data_dir, sample, texts
):
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, None)]
    docs_df = make_documents_with_ids(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), "stage")
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(
            dict(
                sorted(docs_df.select("doc_id", "text").where("doc_id >= 0").collect())
            )
        )
    filtered, deduplicated, decontaminated, redacted = stage_outputs

    assert len(set(filtered) & set(sample["labels"].query("quality == 0").doc_id)) <= 1
    clusters = brute_force_clusters(list(filtered.values()), SimilarityThreshold())
    assert list(deduplicated) == [
        doc_id for index, doc_id in enumerate(filtered) if clusters[index][1] == index
    ]
    benchmark_items = sample["benchmark"].text.tolist()
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in (text or "") for item in benchmark_items)
    }
    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    assert not any(map(certain_spans, redacted.values()))
    tokenized_rows = (
        corpus_pipeline.tokenize(spark, docs_df, data_dir)
        .select("round_trips")
        .collect()
    )
    assert [row.round_trips for row in tokenized_rows] == [True] * docs_df.count()


@pytest.mark.parametrize(
    "report",
    [
        corpus_pipeline.run,
        queries.warc_round_trip,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.main_text,
        queries.languages,
        queries.token_round_trip,
        queries.rule_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
