"""Integration tests for the corpus jobs on the sample tables."""

import re
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pytest

from tests.support import assert_same_rows, collect_by_key, rows, read_stored_rows
from tierwatch.catalog import discover_jobs
from tierwatch.cli import main
from tierwatch.llm import jobs, sql
from tierwatch.llm.tables import training_labels


def is_held_out(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds == 0


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_DOCUMENTS).fetchall()
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(rows(jobs.near_duplicate_documents(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, sample_dir, job, label, threshold
):
    result = collect_by_key(
        job(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )

    assert len(result) == len(read_stored_rows(sample_dir, "documents.parquet"))
    for doc_id, (held_out, score, predicted) in result.items():
        assert (held_out, predicted) == (is_held_out(doc_id, 5), score >= threshold)
    holdout = [
        row
        for row in read_stored_rows(sample_dir, "labels.parquet")
        if is_held_out(row["doc_id"], 5)
    ]
    true_labels, predicted = np.array(
        [(row[label], result[row["doc_id"]][2]) for row in holdout]
    ).T
    recalls = [
        np.mean(predicted[true_labels == class_id] == class_id) for class_id in (0, 1)
    ]
    assert np.mean(true_labels == predicted) >= 0.95 and np.mean(recalls) >= 0.8


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    labelled_ids = [
        row["doc_id"] for row in read_stored_rows(sample_dir, "labels.parquet")
    ]
    result = collect_by_key(training_labels(spark, sample_dir), "doc_id", "toxic")
    assert set(result) == {
        doc_id for doc_id in labelled_ids if not is_held_out(doc_id, 5)
    }


def test_language_model_train_tokens_exclude_held_out_documents(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents.parquet")
    n_tokens = {
        row["doc_id"]: len((row["text"] or "").encode().split()) + 1 for row in docs
    }
    train_tokens = sum(
        count for doc_id, count in n_tokens.items() if not is_held_out(doc_id, 10)
    )

    result = jobs.language_model_scores(spark, sample_dir).collect()

    assert {
        row.doc_id: (row.held_out, row.n_tokens, row.train_tokens) for row in result
    } == {
        doc_id: (is_held_out(doc_id, 10), count, train_tokens)
        for doc_id, count in n_tokens.items()
    }
    assert all(-np.inf < row.score < 0 for row in result)


def test_detects_all_verbatim_benchmark_leaks(spark, sample_dir):
    items = [row["text"] for row in read_stored_rows(sample_dir, "benchmark.parquet")]
    docs = read_stored_rows(sample_dir, "documents.parquet")
    leak_ids = {
        row["doc_id"]
        for row in docs
        if any(item in (row["text"] or "") for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_overlaps(spark, sample_dir).collect()
        if row[1]
    }
    assert (
        leak_ids and leak_ids <= flagged_ids and len(flagged_ids) <= 1.5 * len(leak_ids)
    )


def test_cli_main_text_extraction_matches_article_elements(spark, sample_dir, tmp_path):
    def extract_article_text(html):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(node).split()) for node in text_nodes if node.strip()
        )

    main(
        ["page_main_texts", sample_dir, "--result-dir", str(tmp_path)],
        discover_jobs("tierwatch.llm"),
    )

    result = {
        row["page_id"]: row["text"]
        for row in read_stored_rows(tmp_path, "page_main_texts_result")
    }
    pages = read_stored_rows(sample_dir, "pages.parquet")
    assert result == {
        row["page_id"]: extract_article_text(row["html"]) for row in pages
    }
