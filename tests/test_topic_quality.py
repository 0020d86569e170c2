"""Tests for cohesion and perplexity on corpora small enough to verify by hand."""

import numpy as np
import pytest

from dwellmap.operators import topic_quality
from dwellmap.operators.corpus import Corpus
from dwellmap.operators.topics import TopicModel
from tests.compare import assert_rows_equal
from tests.helpers import frame


@pytest.fixture
def corpus(spark) -> Corpus:
    reads = [
        ("a", "k"),
        ("a", "k"),
        ("a", "m"),
        ("b", "m"),
        ("c", "k"),
        ("c", "gone"),
        ("d", "n"),
    ]
    items = [("k", ["x", "y", "x"]), ("m", ["y", "z"]), ("n", [])]
    return Corpus(
        frame(spark, "device_id string, item_id string", reads),
        frame(spark, "item_id string, tokens array<string>", items),
    )


def test_cohesion_does_not_rebuild_documents_per_model(spark, corpus, monkeypatch):
    norms = topic_quality.compute_document_norms(corpus)
    monkeypatch.delattr(Corpus, "documents")
    topics_df = frame(
        spark, "device_id string, topic int", [("a", 0), ("b", 0), ("c", 2), ("d", 0)]
    )
    assert_rows_equal(
        topic_quality.cohesion(corpus, norms, topics_df, 3),
        [("a", 0, 30 / 6 / 26**0.5), ("b", 0, 6 / 6 / 2**0.5), ("c", 2, 1.0)],
    )


def test_uniform_topic_perplexity_equals_vocabulary_size(corpus):
    model = TopicModel(np.ones((3, 2)), np.array([0.5, 0.5]), corpus.vocabulary())
    perplexity_df = topic_quality.DocumentCompletionEvaluator(
        corpus, model.vocabulary
    ).perplexity(model)
    assert "lambdafunction" not in str(
        perplexity_df._jdf.queryExecution().optimizedPlan()
    )
    assert perplexity_df.first().perplexity == pytest.approx(3)
