"""Tests that LDA training and inference on padded blocks match a per-document reference."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector

from dwellmap.operators import topic_passes, variational
from dwellmap.operators.topics import TopicModel, TopicSettings, TrainingSet
from tests.helpers import frame, stages_run

VECTORS_SCHEMA = "device_id string, term_indexes array<int>, term_counts array<bigint>"
DOCUMENTS = [
    ("a", [0, 1, 2], [30, 4, 1]),
    ("b", [1, 3], [20, 6]),
    ("c", [2], [5_000_000]),
]
WEIGHTS = np.array([[9.0, 1], [2, 7], [3, 4], [0.1, 5]])
PRIOR = np.array([0.5, 0.3])


def infer_document_reference(
    terms: list[int], counts: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one document's topic mixture and term-topic counts, iterating past convergence."""
    exp_elog_beta = variational.exp_dirichlet_expectation(WEIGHTS, axis=0)[terms]
    mixture = np.ones(2)
    term_topic_counts = np.zeros_like(WEIGHTS)
    for _ in range(1_000):
        joint = exp_elog_beta * variational.exp_dirichlet_expectation(mixture, axis=0)
        term_topic_counts[terms] = joint * (counts / joint.sum(axis=1))[:, None]
        mixture = PRIOR + term_topic_counts.sum(axis=0)
    return mixture, term_topic_counts


@pytest.fixture
def model(spark) -> TopicModel:
    terms = [(term, 1, index) for index, term in enumerate("wxyz")]
    vocabulary = frame(spark, "term string, total_count bigint, term_index int", terms)
    return TopicModel(WEIGHTS, PRIOR, vocabulary)


def test_run_pass_weights_documents_by_sample_count(spark, monkeypatch):
    monkeypatch.setattr(topic_passes, "_DOCUMENTS_PER_PARTITION", 1)
    monkeypatch.setattr(topic_passes, "_NUMBERS_PER_SLICE", 3)
    rows = [
        (*document, [0, draw_count])
        for document, draw_count in zip(DOCUMENTS, (1, 2, 0))
    ]
    with topic_passes.packed(
        frame(spark, f"{VECTORS_SCHEMA}, draws array<long>", rows), 3
    ) as blocks:
        assert topic_passes.run_pass(blocks, 0, WEIGHTS, PRIOR)[0] == 0
        sample_size, elog_theta_sum, counts = topic_passes.run_pass(
            blocks, 1, WEIGHTS, PRIOR
        )
    mixtures, reference_counts = zip(
        *(infer_document_reference(*DOCUMENTS[i][1:]) for i in (0, 1, 1))
    )
    assert sample_size == 3 and counts.sum(axis=1) == pytest.approx([30, 44, 1, 12])
    assert counts == pytest.approx(sum(reference_counts), abs=0.01)
    assert elog_theta_sum == pytest.approx(
        sum(variational.dirichlet_expectation(m, 0) for m in mixtures), abs=0.01
    )


@pytest.mark.parametrize("partitions", [1, 6])
def test_stored_weights_are_updated_from_sampled_documents(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(topic_passes, "_DOCUMENTS_PER_PARTITION", 1)
    monkeypatch.setattr(topic_passes, "_NUMBERS_PER_SLICE", 3)
    rows = [
        (*document, [0, draw_count])
        for document, draw_count in zip(DOCUMENTS, (1, 2, 0))
    ]
    documents = frame(spark, f"{VECTORS_SCHEMA}, draws array<long>", rows)
    stored_weights = topic_passes.StoredWeights(spark, WEIGHTS)
    blend = partial(variational.blend, rate=0.25, term_prior=0.1)
    with topic_passes.packed(documents, partitions) as blocks:
        assert stored_weights.learn(blocks, 0, PRIOR, blend)[0] == 0
        assert stored_weights.collect().tolist() == WEIGHTS.tolist()
        sample_size, elog_theta_sum = stored_weights.learn(blocks, 1, PRIOR, blend)
    mixtures, reference_counts = zip(
        *(infer_document_reference(*DOCUMENTS[i][1:]) for i in (0, 1, 1))
    )
    assert sample_size == 3
    assert stored_weights.collect() == pytest.approx(
        0.75 * WEIGHTS + 0.25 * (sum(reference_counts) + 0.1), abs=0.01
    )
    assert elog_theta_sum == pytest.approx(
        sum(variational.dirichlet_expectation(m, 0) for m in mixtures), abs=0.01
    )


def test_large_weight_matrix_is_collected_once_and_matches_broadcast_model(
    spark, monkeypatch
):
    features = spark.range(0, 40, 1, 1).selectExpr(
        "string(id) AS device_id",
        "sequence(int(id % 10), 29999, 10) AS term_indexes",
        "transform(term_indexes, term -> 1L + pmod(hash(id, term), 5)) AS term_counts",
        "aggregate(term_counts, 0L, (total, n) -> total + n) AS known_tokens",
    )
    training_set = TrainingSet(spark.range(30_000), features)
    settings = TopicSettings(passes=6)
    with stages_run(spark) as stages:
        distributed_model = training_set.fit(settings)
    assert (
        sum(stage.resultSize() for stage in stages)
        < 2 * distributed_model.weights.nbytes
    )

    monkeypatch.setattr(
        topic_passes, "_BROADCAST_NUMBERS", distributed_model.weights.size
    )
    broadcast_model = training_set.fit(settings)
    np.testing.assert_allclose(
        distributed_model.weights, broadcast_model.weights, rtol=1e-6
    )
    np.testing.assert_allclose(
        distributed_model.prior, broadcast_model.prior, rtol=1e-6
    )


def test_sample_counts_are_added_with_one_shuffle_and_no_broadcast(spark):
    rows = [*DOCUMENTS, (None, [0], [1]), ("", [3], [2])]
    sampled_df = topic_passes.with_sample_counts(
        frame(spark, VECTORS_SCHEMA, rows), len(rows), 15, 1
    )
    actual = sampled_df.collect()
    assert sorted((row[:3] for row in actual), key=repr) == sorted(rows, key=repr)
    assert len({tuple(row.draws) for row in actual}) == len(rows)

    sampled_df = topic_passes.with_sample_counts(
        frame(spark, VECTORS_SCHEMA, rows), 4_000, 2, 1
    )
    with topic_passes.packed(sampled_df, 4_000) as blocks:
        plan = blocks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Exchange") == 1 and "Broadcast" not in plan


def test_inference_handles_long_and_empty_documents_in_one_batch():
    _, terms, counts = zip(*DOCUMENTS, ("empty", [], []))
    batch = pa.record_batch({"term_indexes": terms, "term_counts": counts})
    actual = variational.with_mixtures(
        batch, variational.compute_term_odds(WEIGHTS), PRIOR
    )
    mixtures = [infer_document_reference(*document[1:])[0] for document in DOCUMENTS]
    expected = np.array([*(mixture / mixture.sum() for mixture in mixtures), [0, 0]])
    assert np.array(actual["mixture"].to_pylist()) == pytest.approx(expected, abs=1e-3)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded = TopicModel.load(spark, str(tmp_path))
    assert (loaded.weights.tolist(), loaded.prior.tolist()) == (
        WEIGHTS.tolist(),
        PRIOR.tolist(),
    )


def test_load_supports_legacy_spark_ml_format(spark, model, tmp_path):
    counts = frame(spark, "counts array<double>", [([1, 2, 3, 4],)])
    lda = LDA(k=2, maxIter=0).fit(
        counts.select(array_to_vector("counts").alias("features"))
    )
    lda.save(str(tmp_path / "lda"))
    model.vocabulary.write.parquet(str(tmp_path / "vocabulary"))
    assert (
        TopicModel.load(spark, str(tmp_path)).weights == lda.topicsMatrix().toArray()
    ).all()
