"""Brute-force metrics and assertions for document clustering quality."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

# The realistic dataset exceeds this for every model; the edge-case dataset has no topic structure.
MIN_DOCUMENTS = 50


def build_count_matrix(counts: Iterable[tuple]) -> pd.DataFrame:
    """Pivot (document, term, count) rows into a dense document-term matrix."""
    df = pd.DataFrame(list(counts), columns=["document", "term", "count"])
    return df.pivot_table("count", "document", "term", aggfunc="sum", fill_value=0)


def assert_valid_mixtures(rows: Iterable[Row], topic_count: int) -> None:
    """Assert that each mixture is a distribution or all zeros, and its topic is the first argmax."""
    for row in rows:
        assert len(row.mixture) == topic_count and min(row.mixture) >= 0
        assert sum(row.mixture) in (0, pytest.approx(1))
        assert row.topic == np.argmax(row.mixture)


def assert_topics_separate(counts: pd.DataFrame, topics: Mapping[str, int]) -> None:
    """Assert that mean cosine similarity within topics is at least twice that across topics.

    The check is skipped when there are fewer than ``MIN_DOCUMENTS`` documents.
    """
    if len(counts) < MIN_DOCUMENTS:
        return
    vectors = counts.to_numpy(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    labels = np.array([topics[document] for document in counts.index])
    same_topic = labels[:, None] == labels
    assert len(set(labels)) >= 3
    intra_topic_mean = similarities[
        same_topic & ~np.eye(len(labels), dtype=bool)
    ].mean()
    assert intra_topic_mean >= 2 * similarities[~same_topic].mean()


def assert_greedy_mapping(
    mapping: Mapping[int, int],
    topics: Mapping[str, int],
    stored_clusters: Mapping[str, int],
) -> None:
    """Assert that topics map one-to-one, in order, to the best-matching unassigned cluster."""
    assert set(mapping) == set(topics.values())
    assert len(set(mapping.values())) == len(mapping)
    sizes = Counter(stored_clusters.values())
    overlap = Counter(
        (topics[device], stored_clusters[device])
        for device in topics.keys() & stored_clusters.keys()
    )
    for topic, cluster_no in mapping.items():
        unassigned = sizes.keys() - {
            mapping[prev_topic] for prev_topic in mapping if prev_topic < topic
        }
        ranked = sorted(
            (-Fraction(overlap[topic, cluster], sizes[cluster]), cluster)
            for cluster in unassigned
        )
        assert not ranked or cluster_no == ranked[0][1]


def purity(assignments: Mapping[str, int]) -> float:
    """Return cluster purity, using each ID's second character as its ground-truth label."""
    label_counts = defaultdict(Counter)
    for sample_id, cluster in assignments.items():
        label_counts[cluster][sample_id[1]] += 1
    return sum(max(counts.values()) for counts in label_counts.values()) / len(
        assignments
    )
