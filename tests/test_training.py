"""Tests for segment training: segment quality, persisted state and reruns."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from dwellmap.operators.topics import TopicSettings
from dwellmap.plans import experiments, training
from dwellmap.plans.cycle import run_cycle
from dwellmap.queries import training as queries
from dwellmap.queries.catalog_sql import ELIGIBLE_ARTICLES
from dwellmap.queries.common import build_light_cleaner, load_recent_activity
from dwellmap.queries.text_sql import ARTICLE_WORDS, TRAINING_DOCUMENTS
from dwellmap.queries.views_sql import TRAINING_VIEWS
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
)
from dwellmap.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.helpers import upsert_rows, query_duckdb, stopped_at_commit
from tests.quality import (
    assert_greedy_mapping,
    assert_valid_mixtures,
    assert_topics_separate,
    build_count_matrix,
    purity,
)
from tests.samples import RUN_TIME, article, event, write_tables

EARLIER = RUN_TIME - timedelta(days=1)

# Append NULL so that unnest does not drop devices whose articles have no words.
ABOVE_MEAN_WORDS = f"""
SELECT device_id, unnest(title_words || content_words || [NULL]), 1
FROM (FROM ({TRAINING_VIEWS}) QUALIFY dwell > avg(dwell) OVER (PARTITION BY item_id))
JOIN ({ELIGIBLE_ARTICLES}) USING (item_id)
JOIN ({ARTICLE_WORDS}) USING (hash_id)
WHERE device_id != '' AND device_id IN (SELECT device_id FROM cohort_devices WHERE cohort = 'a')
"""


@pytest.fixture(scope="module")
def documents(folder) -> dict[str, list[tuple]]:
    rows = query_duckdb(folder, TRAINING_DOCUMENTS)
    return {cohort: [row[1:] for row in rows if row[0] == cohort] for cohort in "ab"}


@pytest.fixture
def tables(spark, planted) -> Tables:
    return Tables(spark, planted)


@pytest.fixture(scope="module")
def stored(folder) -> dict[str, int]:
    return dict(
        query_duckdb(folder, "SELECT device_id, cluster_no FROM device_clusters")
    )


def assert_valid_segments(rows, documents, stored_clusters, topic_count) -> None:
    counts = build_count_matrix(documents)
    token_counts = {row.device_id: row.token_count for row in rows if row.token_count}
    topics = {row.device_id: row.topic for row in rows}
    assert len(rows) == len(topics) and topics.keys() == {
        document[0] for document in documents
    }
    assert token_counts == counts.sum(axis=1).to_dict()
    assert_valid_mixtures(rows, topic_count)
    assert_topics_separate(counts, topics)
    assert_greedy_mapping(
        {row.topic: row.cluster_no for row in rows}, topics, stored_clusters
    )


def test_training_segments_readers_and_flags_cluster_changes(
    spark, folder, documents, stored
):
    rows = queries.train_segments(spark, folder).collect()
    assert_valid_segments(rows, documents["b"], stored, 10)
    assert all(
        row.changed == (stored.get(row.device_id) != row.cluster_no) for row in rows
    )


def test_trains_one_model_per_experiment_arm(spark, folder, documents, stored):
    rows = queries.train_experiment_arms(spark, folder).collect()
    for arm, topic_count in (("a", 14), ("b", 10)):
        arm_rows = [row for row in rows if row.arm == arm]
        assert_valid_segments(arm_rows, documents[arm], stored, topic_count)


def test_indexed_training_maps_indexes_back_to_device_ids(spark, folder, stored):
    rows = queries.train_segments_indexed(spark, folder).collect()
    assert_valid_segments(rows, query_duckdb(folder, ABOVE_MEAN_WORDS), stored, 10)
    devices = query_duckdb(
        folder, f"SELECT DISTINCT device_id FROM ({TRAINING_VIEWS}) ORDER BY 1"
    )
    assert all(devices[row.device_index - 1] == (row.device_id,) for row in rows)


def test_device_without_tokens_gets_zero_mixture(spark, awkward):
    row = queries.train_segments(spark, awkward).where("device_id = 'wordless'").first()
    assert (row.token_count, row.mixture, row.topic) == (0, [0.0] * 10, 0)


def test_training_persists_vectors_clusters_stats_and_scores(tables, store):
    upsert_rows(store, DEVICE_VECTORS, [("other", [1.0]), ("r0_0", [1.0])])
    upsert_rows(
        store, DEVICE_CLUSTERS, [(f"r{s}_0", 20 + s, EARLIER) for s in range(4)]
    )
    upsert_rows(store, ARTICLE_STATS, [("s0n0", 99, 5, 5), ("unread", 0, 5, 5)])
    inputs = (
        load_recent_activity(tables),
        tables.cohort("b"),
        build_light_cleaner(tables),
    )

    run = training.train_segments(*inputs, store)

    assignments = run.output("assignments").collect()
    assert purity({row.device_id: row.cluster_no for row in assignments}) >= 0.9
    vectors = [(row.device_id, row.mixture) for row in assignments]
    assert_rows_equal(store.read(DEVICE_VECTORS), [("other", [1.0]), *vectors])
    assert_rows_equal(
        store.read(DEVICE_CLUSTERS),
        [
            (
                row.device_id,
                row.cluster_no,
                EARLIER if row.outcome == "same" else RUN_TIME,
            )
            for row in assignments
        ],
    )
    totals_df = store.read(ARTICLE_STATS).agg(F.sum("dwell_sum"), F.sum("view_count"))
    assert_rows_equal(totals_df, [(5 + 60 * 6 * 60.0, 5 + 60 * 6)])
    assert run.report["churn"]["new_count"] == 56
    assert run.report["log"] == {"accepted": 1, "malformed_line": 1}

    rebuild_run = training.rebuild_segment_scores(*inputs[:2], store)
    for table in (ARTICLE_STATS, ARTICLE_SCORES):
        assert_rows_equal(run.read(table), rebuild_run.read(table))


def test_training_writes_nothing_without_engaged_views(tables, store, tmp_path):
    activity = replace(
        load_recent_activity(tables),
        outages=[date(2019, 7, day) for day in (9, 10, 11)],
    )
    for job in (training.train_segments, training.train_segments_indexed):
        assert (
            job(activity, tables.cohort("b"), build_light_cleaner(tables), store)
            is None
        )
    assert not (tmp_path / "state").exists()


def test_rebuild_writes_empty_score_map_for_single_view_stats(spark, store, tmp_path):
    events = [event("keen", "k-1", 60), *(event(f"d{n}", "k-1", 1) for n in range(5))]
    table_rows = {
        "articles": [article("k-1", "word")],
        "cohort_devices": [("keen", "b")],
    }
    tables = Tables(spark, write_tables(tmp_path, dwell_events=events, **table_rows))
    upsert_rows(store, DEVICE_CLUSTERS, [("keen", 12, EARLIER)])
    upsert_rows(store, ARTICLE_SCORES, [("k", {"0": 9.0}, EARLIER)])
    for _ in range(2):
        training.rebuild_segment_scores(
            load_recent_activity(tables), tables.cohort("b"), store
        )
        assert_rows_equal(store.read(ARTICLE_STATS), [("k", 12, 60, 1)])
        assert_rows_equal(store.read(ARTICLE_SCORES), [("k", {}, RUN_TIME)])


def test_failed_arm_is_reported_and_can_be_rerun_independently(tables):
    activity = load_recent_activity(tables)
    cleaner = build_light_cleaner(tables)
    valid_arm = experiments.Arm("b", 4, tables.empty_state(), tables.cohort("b"))
    fixed_arm = experiments.Arm("a", 5, tables.empty_state(), tables.cohort("a"))
    invalid_arm = replace(fixed_arm, cohort=fixed_arm.cohort.toDF("wrong_column"))

    with pytest.raises(experiments.ArmsFailedError) as exc_info:
        experiments.train_arms(activity, cleaner, [invalid_arm, valid_arm])
    assert list(exc_info.value.errors) == ["a"]
    assert [
        arm.store.read(DEVICE_CLUSTERS).count() for arm in (fixed_arm, valid_arm)
    ] == [0, 60]

    experiments.train_arms(activity, cleaner, [fixed_arm])
    assert_rows_equal(
        fixed_arm.store.read(DEVICE_VECTORS).select(size("vector")), [(5,)] * 60
    )


def test_interrupted_cycle_resumes_and_aligns_clusters_with_first_run(tables, store):
    steps = [
        ("train", RUN_TIME - timedelta(hours=3)),
        ("score", RUN_TIME),
        ("train", RUN_TIME),
    ]
    inputs = (
        load_recent_activity(tables),
        tables.cohort("b"),
        build_light_cleaner(tables),
        store,
        steps,
    )
    with stopped_at_commit(2):
        run_cycle(*inputs)
    last_committed_run = store.latest()

    with pytest.raises(ValueError, match="already run with"):
        run_cycle(*inputs, TopicSettings(seed=2))
    with pytest.raises(ValueError, match="already run with"):
        run_cycle(inputs[0], tables.cohort("a"), *inputs[2:])
    train_run, score_run, retrain_run = run_cycle(*inputs)

    assert train_run.manifest == last_committed_run.manifest
    assert score_run.read(ARTICLE_STATS).where("item_id = 's0n0'").count() == 10
    assert (
        retrain_run.read(ARTICLE_STATS).where("dwell_sum != 60 * view_count").isEmpty()
    )
    retrained_rows = retrain_run.output("assignments").collect()
    assert any(row.topic != row.cluster_no for row in retrained_rows)
    assert_greedy_mapping(
        {row.topic: row.cluster_no for row in retrained_rows},
        {row.device_id: row.topic for row in retrained_rows},
        {
            row.device_id: row.cluster_no
            for row in train_run.output("assignments").collect()
        },
    )


def test_retraining_on_same_activity_preserves_assignments(spark, planted):
    rows = queries.train_score_retrain_cycle(spark, planted).collect()
    assert len(rows) == 60
    assert all(row.first_cluster == row.second_cluster for row in rows)
    assert {row.updated_at for row in rows} == {RUN_TIME - timedelta(hours=3)}


def test_retraining_after_three_hours_reassigns_few_readers(spark, data_dir):
    rows = (
        queries.train_score_retrain_cycle(spark, str(data_dir / "sf0.1"))
        .dropna()
        .collect()
    )
    reassigned_count = sum(row.first_cluster != row.second_cluster for row in rows)
    assert len(rows) > 1000 and reassigned_count < 0.1 * len(rows)
    assert len({row.second_topic for row in rows}) >= 9
