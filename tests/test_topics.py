"""Tests for fitting, inference, evaluation and updates of topic models over all readers."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dwellmap.operators import topic_updates, variational
from dwellmap.operators.corpus import Corpus
from dwellmap.operators.sampling import split_views
from dwellmap.operators.topic_quality import DocumentCompletionEvaluator
from dwellmap.operators.topics import TopicModel, TopicSettings, TrainingSet
from dwellmap.plans import topics
from dwellmap.queries import topics as queries
from dwellmap.queries.common import build_light_cleaner, build_reader_corpus
from dwellmap.queries.common_sql import LATEST_ARTICLES
from dwellmap.queries.text_sql import ARTICLE_WORDS, DEVICE_DOCUMENTS
from dwellmap.sources.state import ARTICLE_VECTORS, DEVICE_VECTORS
from dwellmap.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.helpers import frame, upsert_rows, query_duckdb, stopped_at_commit
from tests.quality import (
    MIN_DOCUMENTS,
    assert_valid_mixtures,
    assert_topics_separate,
    build_count_matrix,
    purity,
)
from tests.samples import RUN_TIME, article, write_tables


@pytest.fixture(scope="module")
def counts(folder, realistic) -> pd.DataFrame:
    matrix = build_count_matrix(query_duckdb(folder, DEVICE_DOCUMENTS))
    assert (len(matrix) > 3 * MIN_DOCUMENTS) == (folder == realistic)
    return matrix


@pytest.fixture(scope="module")
def corpus(spark, planted) -> Corpus:
    return build_reader_corpus(Tables(spark, planted))


@pytest.fixture(scope="module")
def model_path(spark, planted, corpus, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("topics") / "model")
    topics.fit_topics(corpus.of_cohort(Tables(spark, planted).cohort("b")), path)
    return path


def test_topic_likelihood_exceeds_unigram_baseline(spark, folder, counts):
    terms_pdf = queries.fit_topics(spark, folder).toPandas()
    weights = terms_pdf.pivot(index="term", columns="topic", values="weight").loc[
        counts.columns
    ]
    assert len(terms_pdf) == 10 * counts.shape[1] and (weights > 0).all(axis=None)
    assert weights.sum().tolist() == pytest.approx([1] * 10)
    sorted_pdf = terms_pdf.sort_values(
        ["topic", "weight", "term"], ascending=[True, False, True]
    )
    assert sorted_pdf.term_rank.tolist() == list(range(1, len(weights) + 1)) * 10

    total_tokens = counts.to_numpy().sum()
    topic_loglik = (counts @ np.log(weights)).max(axis=1).sum()
    unigram_loglik = (counts @ np.log(counts.sum() / total_tokens)).sum()
    assert (
        len(counts) < MIN_DOCUMENTS
        or (topic_loglik - unigram_loglik) / total_tokens > 0.3
    )


def test_inference_separates_readers_outside_cohort(spark, folder, counts):
    rows = queries.infer_new_readers(spark, folder).collect()
    cohort_rows = query_duckdb(
        folder, "FROM cohort_devices WHERE cohort = 'b' AND device_id != ''"
    )
    is_member = counts.index.isin([device for device, _ in cohort_rows])
    known_token_counts = counts.loc[~is_member, counts[is_member].any()].sum(axis=1)
    assert {
        row.device_id: row.known_tokens for row in rows
    } == known_token_counts.to_dict()
    assert_valid_mixtures(rows, 10)
    assert_topics_separate(
        counts[~is_member], {row.device_id: row.topic for row in rows}
    )


def test_infers_article_vectors_from_reader_topics(spark, folder, counts):
    rows = queries.infer_article_vectors(spark, folder).collect()
    texts_sql = f"({LATEST_ARTICLES}) JOIN ({ARTICLE_WORDS}) USING (hash_id)"
    words = dict(
        query_duckdb(
            folder, f"SELECT item_id, title_words || content_words FROM {texts_sql}"
        )
    )
    known_words = {
        item: [word for word in words[item] if word in counts] for item in words
    }
    assert {row.item_id: row.known_tokens for row in rows} == {
        k: len(v) for k, v in known_words.items()
    }
    assert_valid_mixtures(rows, 10)
    assert_topics_separate(
        build_count_matrix(
            (item, word, 1) for item in known_words for word in known_words[item]
        ),
        {row.item_id: row.topic for row in rows},
    )


def test_cohesion_is_cosine_similarity_to_segment_centroid(spark, folder, counts):
    result = queries.compare_topic_counts(spark, folder).toPandas()
    assert len(result) == 2 * len(counts)
    for topic_count in (10, 14):
        rows = (
            result[result.topic_count == topic_count]
            .set_index("device_id")
            .loc[counts.index]
        )
        centroids = counts.groupby(rows.topic).sum().loc[rows.topic].to_numpy()
        norms = np.linalg.norm(counts, axis=1) * np.linalg.norm(centroids, axis=1)
        similarities = (counts.to_numpy() * centroids).sum(axis=1) / norms
        assert rows.cohesion.tolist() == pytest.approx(similarities.tolist())
        assert_topics_separate(counts, rows.topic.to_dict())


def test_topic_count_comparison_reports_segment_sizes_and_mean_cohesion(corpus):
    cohesion_df, (overall, *segments) = topics.compare_topic_counts(corpus, [6])
    assert (overall["topic"], overall["device_count"]) == (None, 120)
    assert overall["mean_cohesion"] == pytest.approx(
        cohesion_df.toPandas().cohesion.mean()
    )
    assert sum(segment["device_count"] for segment in segments) == 120


def test_seeded_fit_is_independent_of_partitioning(corpus):
    repartitioned = Corpus(corpus.reads.repartition(3), corpus.items.repartition(2))
    first_df, second_df = (
        TrainingSet.build(c).fit().term_weights() for c in (corpus, repartitioned)
    )
    assert_rows_equal(first_df.drop("term_rank"), second_df.drop("term_rank"))


def test_saved_model_infers_topics_for_new_readers_and_articles(
    spark, planted, corpus, model_path, store
):
    tables = Tables(spark, planted)
    upsert_rows(store, ARTICLE_VECTORS, [("other", [1.0]), ("s0n0", [1.0])])
    non_members = corpus.outside_cohort(tables.cohort("b"))
    readers_df = topics.infer_readers(non_members, model_path, store, RUN_TIME).output(
        "mixtures"
    )
    articles_df = topics.infer_articles(
        tables.catalog, build_light_cleaner(tables), model_path, store, RUN_TIME
    ).output("mixtures")

    assert (
        purity({row[0]: row.topic for row in readers_df.union(articles_df).collect()})
        >= 0.9
    )
    assert_rows_equal(
        store.read(DEVICE_VECTORS), readers_df.select("device_id", "mixture")
    )
    expected = [("other", [1.0]), *articles_df.select("item_id", "mixture").collect()]
    assert_rows_equal(store.read(ARTICLE_VECTORS), expected)


def test_articles_get_zero_vectors_without_readers(spark, tmp_path):
    folder = write_tables(tmp_path, articles=[article("k-1", "word")])
    assert_rows_equal(
        queries.infer_article_vectors(spark, folder), [("k", 0, [0.0] * 10, 0)]
    )
    assert queries.update_topics_daily(spark, folder).isEmpty()


def test_perplexity_scores_heldout_half_given_observed_half(spark, corpus, model_path):
    model = TopicModel.load(spark, model_path)
    split_df = split_views(corpus.reads, 2)
    observed, heldout = (
        corpus.with_reads(split_df.where(f"chunk_no = {chunk}")) for chunk in (0, 1)
    )
    inferred = model.infer(
        model.features(observed.device_vectors(model.vocabulary))
    ).collect()
    mixtures = {row.device_id: row.mixture for row in inferred}
    weights = (
        model.term_weights()
        .toPandas()
        .pivot(index="term", columns="topic", values="weight")
    )
    heldout_rows = heldout.documents().collect()
    negative_loglik = sum(
        -count * math.log(weights.loc[term] @ mixtures.get(device, [0.1] * 10))
        for device, term, count in heldout_rows
    )

    result = (
        DocumentCompletionEvaluator(corpus, model.vocabulary).perplexity(model).first()
    )
    assert result.scored_tokens == sum(row.term_count for row in heldout_rows)
    assert result.device_count == len({row.device_id for row in heldout_rows})
    assert result.perplexity == pytest.approx(
        math.exp(negative_loglik / result.scored_tokens)
    )
    assert result.perplexity < 0.5 * result.unigram_perplexity


def test_both_models_beat_unigram_baseline_on_heldout_readers(spark, realistic):
    rows = queries.heldout_perplexity(spark, realistic).collect()
    assert [row.topic_count for row in rows] == [10, 14]
    assert all(1 < row.perplexity < row.unigram_perplexity for row in rows)


def test_evaluation_and_updates_handle_edge_case_rows(spark, awkward):
    for metrics in queries.heldout_perplexity(spark, awkward).collect():
        assert metrics.scored_tokens > 0 and 1 < metrics.perplexity < math.inf
    top_terms_pdf = queries.update_topics_daily(spark, awkward).toPandas()
    weight_sums = top_terms_pdf.groupby(["folder_day", "topic"]).weight.sum()
    assert len(weight_sums) == 6 * 10 and weight_sums.between(0, 1 + 1e-9).all()


def slope_of_log_gamma(x: float) -> float:
    return (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (2e-5 * x)


def likelihood_gain(
    corpus: Corpus, settings: TopicSettings
) -> tuple[float, pd.DataFrame, dict]:
    """Fit a model and return its log-likelihood gain, count matrix and topic assignments.

    The gain is per token and compares each document's most likely topic with a unigram baseline.
    """
    training_set = TrainingSet.build(corpus)
    model = training_set.fit(settings)
    counts = build_count_matrix(corpus.documents().toPandas().values)
    weights = (
        model.term_weights()
        .toPandas()
        .pivot(index="term", columns="topic", values="weight")
    )
    totals = counts.sum()
    gain = (counts @ np.log(weights)).max(axis=1).sum() - totals @ np.log(
        totals / totals.sum()
    )
    assignments_df = model.infer(training_set.features).select("device_id", "topic")
    return gain / totals.sum(), counts, dict(assignments_df.collect())


def test_fit_quality_holds_on_large_corpus(spark):
    tokens_expr = "transform(sequence(1, 9), n -> concat('w', id % 4, 'x', pmod(hash(id, n), 30)))"
    items_df = spark.range(200).selectExpr("id AS item_id", f"{tokens_expr} AS tokens")
    item_expr = "explode(transform(sequence(1, 2), n -> id % 4 + 4 * pmod(hash(id, n), 50))) AS item_id"
    reads_df = spark.range(12_000).selectExpr(
        "concat('r', id % 4, '_', id) AS device_id", item_expr
    )
    gain, counts, assignments = likelihood_gain(
        Corpus(reads_df, items_df), TopicSettings()
    )
    assert gain > 0.1 and len(assignments) == 12_000 and purity(assignments) >= 0.9
    assert_topics_separate(counts[::10], assignments)


@pytest.mark.parametrize("seed", [1, 2])
def test_fit_is_robust_to_single_device_skew(spark, realistic, seed):
    corpus = build_reader_corpus(Tables(spark, realistic))
    reads_df = corpus.reads.select("device_id", "item_id")
    crawler_df = reads_df.where("pmod(hash(*), 10) < 7").selectExpr(
        "'crawler'", "item_id"
    )
    skewed_corpus = corpus.with_reads(reads_df.union(crawler_df))
    gain, counts, assignments = likelihood_gain(skewed_corpus, TopicSettings(seed=seed))
    assert counts.loc["crawler"].sum() > 0.38 * counts.to_numpy().sum()
    assert gain > 0.1
    assert_topics_separate(counts, assignments)


def expected_term_topic_counts(
    term_means: np.ndarray, term_counts: list[int]
) -> np.ndarray:
    """Compute reference term-topic counts for one document, iterating well past convergence."""
    counts = np.ones_like(term_means)
    for _ in range(500):
        weights = term_means * [
            math.exp(slope_of_log_gamma(0.5 + n)) for n in counts.sum(axis=0)
        ]
        counts = np.array(
            [count * row / row.sum() for row, count in zip(weights, term_counts)]
        )
    return counts


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = np.array([0.05, 0.5, 1, 7, 3000])
    derivatives = list(map(slope_of_log_gamma, points))
    assert variational.digamma(points).tolist() == pytest.approx(derivatives, rel=1e-7)


@pytest.mark.parametrize("entries_per_group", [1, 1000])
def test_ambiguous_term_is_assigned_to_document_topic(monkeypatch, entries_per_group):
    monkeypatch.setattr(variational, "_ENTRIES_PER_GROUP", entries_per_group)
    term_means = np.array([[0.5, 1e-9], [1e-9, 0.5], [0.5, 0.5]])
    documents = {"term_indexes": [[0, 2], [1, 2]], "term_counts": [[30, 4], [20, 6]]}
    (totals,) = variational.expected_counts([pa.record_batch(documents)], term_means)
    expected = sum(
        expected_term_topic_counts(term_means, n) for n in ([30, 0, 4], [0, 20, 6])
    )
    assert np.array(totals["weights"].to_pylist()) == pytest.approx(expected)
    assert expected.round().tolist() == [[30, 0], [0, 20], [4, 6]]


def test_expected_counts_converge_for_similar_topics():
    term_means = np.array([[0.6, 0.4], [0.4, 0.6]])
    counts = [560, 440]
    documents = pa.record_batch({"term_indexes": [[0, 1]], "term_counts": [counts]})
    (totals,) = variational.expected_counts([documents], term_means)
    expected = expected_term_topic_counts(term_means, counts)
    assert np.array(totals["weights"].to_pylist()) == pytest.approx(expected, rel=1e-4)


def test_update_decays_old_counts_and_assigns_new_terms_to_topics(spark):
    old_counts = [("goal", [100.0, 0.0]), ("vote", [0.0, 100.0]), ("rare", [1.0, 0.0])]
    new_corpus = Corpus(
        frame(spark, "device_id string, item_id string", [("fan", "match")]),
        frame(
            spark,
            "item_id string, tokens array<string>",
            [("match", ["goal"] * 9 + ["var"])],
        ),
    )
    model_df = frame(spark, "term string, weights array<double>", old_counts)
    settings = TopicSettings(2, vocabulary_size=3)
    updated_df, dropped_count = topic_updates.update_topic_model(
        model_df, new_corpus, settings, 0.5
    )
    assert dropped_count == 1

    decayed_counts = np.array([[50.0, 0], [0, 50], [0, 0]])
    term_means = np.exp(
        np.vectorize(slope_of_log_gamma)(decayed_counts + TopicSettings.term_prior)
    )
    expected = decayed_counts + expected_term_topic_counts(term_means, [9, 0, 1])
    expected_by_term = dict(zip(["goal", "vote", "var"], map(pytest.approx, expected)))
    assert dict(updated_df.collect()) == expected_by_term
    assert expected.round().tolist() == [[59, 0], [0, 50], [1, 0]]


def test_daily_updates_resume_after_interruption_and_preserve_topics(spark, planted):
    tables = Tables(spark, planted)

    def run_updates(store, day):
        inputs = tables.events, tables.catalog, build_light_cleaner(tables)
        return topics.update_topics_daily(*inputs, store, date(2019, 7, day))

    def get_term_topics(model_df) -> dict[str, int]:
        return {term: int(np.argmax(weights)) for term, weights in model_df.collect()}

    baseline_store = tables.empty_state()
    interrupted_store = tables.empty_state()
    (initial_df,) = run_updates(baseline_store, 9).values()
    _, updated_df = run_updates(baseline_store, 11).values()
    run_updates(interrupted_store, 9)
    with stopped_at_commit(2):
        run_updates(interrupted_store, 11)

    assert list(run_updates(interrupted_store, 11)) == [date(2019, 7, 11)]
    assert run_updates(interrupted_store, 11) == {}
    assert_rows_equal(interrupted_store.latest().output("topics"), updated_df)
    assert purity(get_term_topics(updated_df)) >= 0.9
    assert (
        len(get_term_topics(initial_df).items() & get_term_topics(updated_df).items())
        >= 90
    )


def test_updated_model_predicts_next_day_better_than_stale_model(
    spark, realistic, store
):
    tables = Tables(spark, realistic)
    inputs = tables.events, tables.catalog, build_light_cleaner(tables)
    (stale_df,) = topics.update_topics_daily(*inputs, store, date(2019, 7, 8)).values()
    *_, updated_df = topics.update_topics_daily(
        *inputs, store, date(2019, 7, 10)
    ).values()
    next_day = topics.build_engaged_corpus(
        tables.events.read([date(2019, 7, 11)]), *inputs[1:]
    )
    heldout = build_count_matrix(next_day.documents().collect())
    models = [
        pd.DataFrame(dict(model_df.collect())).T for model_df in (stale_df, updated_df)
    ]
    terms = heldout.columns.union(models[1].index)

    def log_likelihood(model: pd.DataFrame) -> float:
        weights = model.reindex(terms, fill_value=0) + TopicSettings.term_prior
        return (
            (heldout @ np.log(weights / weights.sum()).loc[heldout.columns])
            .max(axis=1)
            .sum()
        )

    assert log_likelihood(models[1]) > log_likelihood(models[0])


def test_daily_report_shows_term_drift_with_stable_topic_ids(spark, realistic):
    report_pdf = queries.update_topics_daily(spark, realistic).toPandas()
    top_terms = report_pdf.groupby(["folder_day", "topic"]).term.agg(set).unstack()
    assert list(top_terms.index) == [date(2019, 7, day) for day in range(8, 13)]
    first_day = top_terms.iloc[0]
    last_day = top_terms.iloc[-1]
    assert (first_day != last_day).any()
    assert [
        np.argmax([len(old & new) for old in first_day]) for new in last_day
    ] == list(range(10))
