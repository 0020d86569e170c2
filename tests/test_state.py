"""Tests for the state store and its maintenance jobs."""

from datetime import timedelta

import pytest

from dwellmap.operators.cells import unpack_stats
from dwellmap.plans import exports, maintenance
from dwellmap.queries import state as state_queries
from dwellmap.queries.state_sql import VECTOR_RESET_REPORT
from dwellmap.sources.commits import ConcurrentRunError
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    ARTICLE_VECTORS,
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
    MAX_PATCHES,
    StateStore,
)
from dwellmap.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.helpers import frame, upsert_rows, query_duckdb, stopped_at_commit
from tests.samples import NAN, RUN_TIME

EARLIER = RUN_TIME - timedelta(days=1)


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, store):
    assert store.read(ARTICLE_STATS).isEmpty()
    upsert_rows(
        store, ARTICLE_STATS, [("a", 0, 20, 2), ("a", 1, 9, 3), ("b", 0, 1, 1)], "first"
    )
    upsert_rows(store, ARTICLE_STATS, [("a", 1, 40, 1), ("c", 5, 2, 2)], "second")
    reloaded = StateStore(spark, store.root).read(ARTICLE_STATS)
    assert_rows_equal(reloaded, [("a", 1, 40, 1), ("b", 0, 1, 1), ("c", 5, 2, 2)])


def test_read_skips_unknown_keys_and_defaults_to_all_rows(spark, store):
    upsert_rows(store, DEVICE_CLUSTERS, [("a", 1, EARLIER), ("b", 2, EARLIER)])
    keys = frame(spark, "device_id string", [("a",), ("a",), ("unknown",), (None,)])
    assert_rows_equal(store.read(DEVICE_CLUSTERS, keys), [("a", 1, EARLIER)])
    assert store.read(DEVICE_CLUSTERS).count() == 2


def test_run_once_skips_committed_runs(store):
    for i in range(3):
        upsert_rows(store, DEVICE_VECTORS, [("a", [i])], f"run-{i}")
    for i in range(3):
        snapshot = store.run_once(f"run-{i}", lambda run: pytest.fail("ran twice"))
        assert_rows_equal(snapshot.read(DEVICE_VECTORS), [("a", [i])])
    assert store.unfinished(["run-0", "run-2", "run-3"]) == ["run-3"]
    assert_rows_equal(store.read(DEVICE_VECTORS), [("a", [2])])


def test_failed_write_aborts_run_without_partial_commit(spark, store):
    upsert_rows(store, ARTICLE_STATS, [("a", 0, 20, 2)])

    def failing_job(run):
        run.upsert(ARTICLE_STATS, frame(spark, ARTICLE_STATS.schema, [("a", 0, 99, 9)]))
        failing_df = spark.range(1).selectExpr(
            "raise_error('made-up fault') item_id", "NULL vector"
        )
        run.upsert(ARTICLE_VECTORS, failing_df)

    with pytest.raises(Exception, match="made-up fault"):
        store.run_once("doomed", failing_job)
    assert_rows_equal(store.read(ARTICLE_STATS), [("a", 0, 20, 2)])
    assert store.unfinished(["doomed"]) == ["doomed"]


def test_run_fails_on_read_write_conflict(store):
    def conflicting_job(run):
        run.upsert(DEVICE_VECTORS, run.read(DEVICE_VECTORS))
        upsert_rows(store, DEVICE_VECTORS, [("a", [1])])

    with pytest.raises(ConcurrentRunError, match="device_vectors"):
        store.run_once("slow", conflicting_job)
    assert_rows_equal(store.read(DEVICE_VECTORS), [("a", [1])])


def test_run_commits_after_concurrent_write_to_unread_table(spark, store):
    def slow_job(run):
        run.read(DEVICE_CLUSTERS)
        run.upsert(ARTICLE_STATS, frame(spark, ARTICLE_STATS.schema, [("a", 0, 3, 3)]))
        upsert_rows(store, ARTICLE_STATS, [("a", 0, 2, 2), ("b", 0, 2, 2)], "quick")

    upsert_rows(store, ARTICLE_STATS, [(item, 0, 1, 1) for item in "abc"])
    store.run_once("slow", slow_job)
    assert_rows_equal(
        store.read(ARTICLE_STATS), [("a", 0, 3, 3), ("b", 0, 2, 2), ("c", 0, 1, 1)]
    )


def test_first_commit_wins_for_concurrent_attempts_of_same_run(store):
    with pytest.raises(ConcurrentRunError, match="finished first"):
        store.run_once(
            "twin", lambda run: upsert_rows(store, DEVICE_VECTORS, [("a", [1])], "twin")
        )


def test_patches_are_compacted_without_rewriting_large_base(store):
    base_rows = [(f"old-{i}", [i / 7]) for i in range(5000)]
    upsert_rows(store, DEVICE_VECTORS, base_rows)
    (base_folder,) = store.latest().folders(DEVICE_VECTORS)
    patch_count = MAX_PATCHES + 2
    for i in range(patch_count):
        upsert_rows(store, DEVICE_VECTORS, [("shared", [i]), (str(i), [i])], f"run-{i}")
    expected = [
        ("shared", [patch_count - 1]),
        *((str(i), [i]) for i in range(patch_count)),
    ]
    assert_rows_equal(store.read(DEVICE_VECTORS), base_rows + expected)
    folders = store.latest().folders(DEVICE_VECTORS)
    assert len(folders) == 3 and folders[0] == base_folder
    plan = store.read(DEVICE_VECTORS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3 and "Join" not in plan


def test_write_only_run_commits_despite_concurrent_write_and_compaction(
    spark, store, monkeypatch
):
    def training_job(run):
        run.upsert(ARTICLE_STATS, frame(spark, ARTICLE_STATS.schema, [("a", 0, 3, 3)]))
        upsert_rows(store, ARTICLE_STATS, [("a", 0, 2, 2), ("b", 0, 2, 2)], "scoring")

    monkeypatch.setattr("dwellmap.sources.state.MAX_PATCHES", 1)
    for item in "bc":
        upsert_rows(store, ARTICLE_STATS, [(item, 0, 1, 1)], item)
    store.run_once("training", training_job)
    assert_rows_equal(
        store.read(ARTICLE_STATS), [("a", 0, 3, 3), ("b", 0, 2, 2), ("c", 0, 1, 1)]
    )
    assert len(store.latest().folders(ARTICLE_STATS)) == 2


def test_adopt_rejects_table_with_missing_columns(store, awkward):
    with pytest.raises(ValueError, match="lacks device_id"):
        store.adopt({DEVICE_VECTORS: f"{awkward}/article_vectors.parquet"})


def test_adopt_rejects_non_empty_store(store, tmp_path):
    upsert_rows(store, DEVICE_VECTORS, [("a", [1])])
    with pytest.raises(ValueError, match="already in use"):
        store.adopt({DEVICE_VECTORS: str(tmp_path)})


def test_publish_overwrites_scores_even_with_empty_maps(store):
    initial_rows = [("a", {"0": 1.0}, EARLIER), ("old", {"3": 2.0}, EARLIER)]
    upsert_rows(store, ARTICLE_STATS, [("a", 1, 40, 1), ("b", 0, 9, 3), ("b", 1, 6, 1)])
    upsert_rows(store, ARTICLE_SCORES, initial_rows)
    with stopped_at_commit(1):
        maintenance.publish_scores(store, RUN_TIME)
    assert_rows_equal(store.read(ARTICLE_SCORES), initial_rows)

    for _ in range(2):
        maintenance.publish_scores(store, RUN_TIME)
        expected = [("a", {}, RUN_TIME), ("b", {"0": 3.0}, RUN_TIME), initial_rows[1]]
        assert_rows_equal(store.read(ARTICLE_SCORES), expected)


def test_repair_stats_republishes_only_repaired_items(store):
    upsert_rows(
        store,
        ARTICLE_STATS,
        [("a", 0, NAN, 5), ("a", 1, 8, 2), ("a", 2, -1, 2), ("b", 0, 0, 4)],
    )
    upsert_rows(store, ARTICLE_SCORES, [("a", {"0": NAN}, EARLIER), ("b", {}, EARLIER)])
    assert maintenance.repair_stats(store, RUN_TIME).report == {"repaired_cells": 2}
    next_run = maintenance.repair_stats(store, RUN_TIME + timedelta(hours=1))
    assert next_run.report == {"repaired_cells": 0}
    assert_rows_equal(
        store.read(ARTICLE_SCORES), [("a", {"1": 4.0}, RUN_TIME), ("b", {}, EARLIER)]
    )


def test_init_vectors_stores_new_vectors_and_preserves_other_devices(spark, store):
    upsert_rows(
        store, DEVICE_VECTORS, [("sound", [1, 2]), ("short", [1]), ("idle", [NAN])]
    )
    active_devices = frame(
        spark, "device_id string", [("sound",), ("short",), ("new",), ("",), (None,)]
    )
    run = maintenance.init_vectors(
        active_devices, DEVICE_VECTORS, store, RUN_TIME, length=2
    )
    assert run.report == {"key_count": 3, "reset_count": 2, "reset_pct": 66.667}
    expected = [("idle", [NAN]), *run.output("vectors").drop("was_reset").collect()]
    assert_rows_equal(store.read(DEVICE_VECTORS), expected)


@pytest.mark.parametrize(
    ("query", "table", "kind"),
    [
        (state_queries.init_device_vectors, DEVICE_VECTORS, "device"),
        (state_queries.init_article_vectors, ARTICLE_VECTORS, "item"),
    ],
)
def test_invalid_vectors_are_reinitialized_and_valid_ones_preserved(
    spark, folder, query, table, kind
):
    rows = query(spark, folder).collect()
    stored = dict(query_duckdb(folder, f"FROM {table.name}"))
    status_counts = {
        row[1]: row[2]
        for row in query_duckdb(folder, VECTOR_RESET_REPORT)
        if row[0] == kind
    }
    unchanged = [row for row in rows if not row.was_reset]
    assert (len(rows), len(unchanged)) == (
        sum(status_counts.values()),
        status_counts["ok"],
    )
    assert all(row.vector == stored[row[0]] for row in unchanged)
    assert {len(row.vector) for row in rows} == {20}
    assert len({tuple(row.vector) for row in rows if row.was_reset}) == len(rows) - len(
        unchanged
    )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_stats_export_round_trip(spark, awkward, tmp_path, file_format):
    stats = Tables(spark, awkward).stored(ARTICLE_STATS)
    documents = exports.export_stats_documents(
        stats, str(tmp_path / "export"), file_format
    )
    assert_rows_equal(unpack_stats(documents), stats)


def test_export_raises_on_precision_loss(spark, tmp_path):
    stats = frame(spark, ARTICLE_STATS.schema, [("a", 0, 1, 2**53 + 1)])
    with pytest.raises(exports.ExportMismatchError):
        exports.export_stats_documents(stats, str(tmp_path / "export"))
