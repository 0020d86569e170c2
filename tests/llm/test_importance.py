"""Tests for likelihood-ratio weights, importance resampling and held-out quality filtering."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from dwellmap.llm.importance import (
    ImportanceModel,
    feature_counts,
    resample,
    select_by_quality,
)
from dwellmap.llm.tables import read_table
from tests.helpers import frame
from tests.llm.texts import documents, with_colliding_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_selection_agrees_with_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    train_labels = frame(
        spark, LABELS_SCHEMA, [(row["doc_id"], row["quality"]) for row in labels[0::2]]
    )
    result = select_by_quality(read_table(spark, folder, "documents"), train_labels)
    is_kept = {row.doc_id: row.kept for row in result.collect()}
    positive_rate = np.mean([row["quality"] for row in labels[0::2]])
    assert sum(is_kept.values()) == round(positive_rate * len(is_kept))
    negatives_kept, positives_kept = (
        [is_kept[r["doc_id"]] for r in labels[1::2] if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(positives_kept) > 0.93 and np.mean(negatives_kept) < 0.35


def test_sampling_is_proportional_to_likelihood_ratios(spark):
    raw = documents(spark, [(n, "ab"[n % 2]) for n in range(40_000)])
    target = documents(spark, [(n, "aaab"[n % 4]) for n in range(40_000)])
    rows = resample(
        raw, ImportanceModel.fit(target, raw, bucket_bits=8), 0.025
    ).collect()
    # A one-word text has two features, each with a target-to-raw likelihood ratio of 1.5 or 0.5.
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in rows}
    assert weights == pytest.approx({0: 1.5**2, 1: 0.5**2}, rel=0.02)
    sampled = [row.doc_id % 2 for row in rows if row.kept]
    assert len(sampled) == 1000 and np.mean(sampled) == pytest.approx(0.1, abs=0.03)
    assert sorted(row.draw_rank for row in rows) == list(range(1, 40_001))


def test_feature_counts_do_not_truncate_long_text(spark):
    assert (
        feature_counts(documents(spark, [(1, "word, " * 500_000), (2, None)])).sum()
        == 2_000_000
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(1, "good words")] * 2 + [
        (2, "$$$ ###"),
        (3, None),
        (4, ""),
        (None, "good"),
    ]
    labels = frame(
        spark, LABELS_SCHEMA, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0)]
    )
    result = select_by_quality(
        with_colliding_columns(documents(spark, rows)), labels
    ).collect()
    by_rank = sorted(result, key=lambda row: row.draw_rank)
    assert [row.kept for row in by_rank] == [True] * 3 + [False] * 3
    assert sorted(row[:4] for row in by_rank[4:]) == [(3, 0, 0, 0), (4, 0, 0, 0)]


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    empty_labels = frame(spark, LABELS_SCHEMA, [])
    (row,) = select_by_quality(documents(spark, [(1, "text")]), empty_labels).collect()
    assert row.kept and row.log_weight == pytest.approx(0)
    assert select_by_quality(documents(spark, []), empty_labels).collect() == []
