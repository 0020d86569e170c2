"""Tests for aligning topics with stored clusters."""

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from dwellmap.operators import segments
from dwellmap.plans.maintenance import refresh_segments
from dwellmap.sources.state import DEVICE_CLUSTERS, DEVICE_VECTORS
from tests.compare import assert_rows_equal
from tests.helpers import frame, upsert_rows, stopped_at_commit
from tests.quality import assert_greedy_mapping
from tests.samples import RUN_TIME


def align(
    spark, topics: dict, stored: dict, topic_count: int = 4, **options
) -> dict[int, int]:
    mapping = segments.align_clusters(
        frame(spark, "device_id string, topic int", topics.items()),
        frame(spark, "device_id string, cluster_no int", stored.items()),
        topic_count,
        segments.AlignmentRule(**options),
    )
    return {row.topic: row.cluster_no for row in mapping.collect()}


def labels(highest: int, lowest: int = 0):
    return st.dictionaries(
        st.sampled_from("abcdefghijklmnop"), st.integers(lowest, highest)
    )


def test_mapping_is_identity_without_stored_clusters(spark):
    assert align(spark, {"a": 0, "b": 3}, {}) == {0: 0, 3: 3}


def test_colliding_topic_gets_lowest_unused_cluster_number(spark):
    topics = {"a": 0, "b": 0, "c": 1}
    stored = {"a": 1, "b": 1}
    assert align(spark, topics, stored) == {0: 1, 1: 0}
    assert align(spark, topics, stored, merge_collisions=True) == {0: 1, 1: 1}


def test_largest_first_assigns_smaller_topics_last(spark):
    topics = {"a": 0, "b": 1, "c": 1, "d": 1}
    stored = dict.fromkeys("abcd", 7)
    assert align(spark, topics, stored) == {0: 7, 1: 1}
    assert align(spark, topics, stored, largest_first=True) == {0: 0, 1: 7}


def test_all_topics_are_matched_when_clusters_outnumber_topics(spark):
    stored = {f"gone{cluster_no}": cluster_no for cluster_no in range(20, 40)}
    assert align(spark, dict(zip("abcd", range(4))), stored) == {
        0: 20,
        1: 21,
        2: 22,
        3: 23,
    }


@given(st.permutations(range(4)))
def test_alignment_inverts_any_label_permutation(spark, permutation):
    stored = {f"d{i}": i % 4 for i in range(11)}
    topics = {device: permutation[cluster_no] for device, cluster_no in stored.items()}
    assert align(spark, topics, stored) == {
        topic: old for old, topic in enumerate(permutation)
    }


@given(labels(3), labels(7, lowest=-1) | labels(1))
def test_alignment_greedily_assigns_best_available_cluster(spark, topics, stored):
    assert_greedy_mapping(align(spark, topics, stored), topics, stored)


def test_refresh_writes_only_new_and_reassigned_devices(store):
    earlier = RUN_TIME - timedelta(days=1)
    initial_rows = [(device, int(device in "de"), earlier) for device in "abcde"]
    upsert_rows(store, DEVICE_CLUSTERS, initial_rows)
    upsert_rows(
        store,
        DEVICE_VECTORS,
        [(d, [0.9, 0.1] if d in "cde" else [0.1, 0.9]) for d in "abcde"],
    )
    with stopped_at_commit(1):
        refresh_segments(store, RUN_TIME, topic_count=2)
    assert_rows_equal(store.read(DEVICE_CLUSTERS), initial_rows)

    run = refresh_segments(store, RUN_TIME, topic_count=2)
    assert run.report["mapping"] == [
        {"topic": 0, "cluster_no": 1, "topic_size": 3, "overlap_pct": 100.0},
        {"topic": 1, "cluster_no": 0, "topic_size": 2, "overlap_pct": 66.667},
    ]
    assert run.report["churn"]["churn_pct"] == 20.0
    assert_rows_equal(
        store.spark.read.parquet(run.path(DEVICE_CLUSTERS.name)), [("c", 1, RUN_TIME)]
    )

    next_run = refresh_segments(store, RUN_TIME + timedelta(hours=1), topic_count=2)
    assert_rows_equal(next_run.read(DEVICE_CLUSTERS), run.read(DEVICE_CLUSTERS))


def test_invalid_stored_cluster_falls_back_to_hash(spark):
    device_df = frame(spark, "device_id string", [("dev-1",)])
    for stored, expected in [(7, (7, True)), (10, (3, False)), (-1, (3, False))]:
        clusters = frame(spark, "device_id string, cluster_no int", [("dev-1", stored)])
        assert_rows_equal(
            segments.resolve_clusters(device_df, clusters, 10), [("dev-1", *expected)]
        )
    assert_rows_equal(
        segments.resolve_clusters(device_df, None, 10), [("dev-1", 3, False)]
    )


def test_get_device_state_returns_all_devices_by_default(spark):
    vectors = frame(spark, DEVICE_VECTORS.schema, [("a", [1]), ("b", None)])
    clusters = frame(
        spark, DEVICE_CLUSTERS.schema, [("b", 3, RUN_TIME), ("", 4, RUN_TIME)]
    )
    assert_rows_equal(
        segments.get_device_state(vectors, clusters),
        [("a", [1], None, None), ("b", None, 3, RUN_TIME), ("", None, 4, RUN_TIME)],
    )
