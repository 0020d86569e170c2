"""Tests for scoring jobs: persisted state and idempotency across interruptions and retries."""

from datetime import timedelta

import pytest

from dwellmap.operators.cells import compute_view_contributions
from dwellmap.operators.schedule import replay_contributions
from dwellmap.plans import experiments, scoring
from dwellmap.plans.scoring import ScoringSettings
from dwellmap.sources.calendar import ScoringSchedule
from dwellmap.sources.raw_log import LogFolders
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    StateStore,
)
from dwellmap.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.helpers import VIEWS_SCHEMA, frame, upsert_rows, stopped_at_commit
from tests.samples import (
    NAN,
    RUN_TIME,
    batch,
    hour_of_run_day,
    write_log_files,
    make_log_row,
)

EARLIER = RUN_TIME - timedelta(days=1)
THREE_CLUSTER_SETTINGS = ScoringSettings(cluster_count=3)

SCORED_CELLS = [
    *(("a", 0, 50, 3), ("a", 1, 16, 2), ("a", 2, 6, 1), ("a", 7, -2, 2)),
    *(("b", 0, 6, 2), ("b", 1, 6, 1), ("b", 2, 6, 1)),
    ("unread", 0, NAN, 4),
]


@pytest.fixture
def log(spark, tmp_path) -> LogFolders:
    rows = [
        make_log_row(batch(("zero", "a-1", 4), ("one", "a-1", 10)), hour=9),
        make_log_row(
            batch(("zero", "a-2", 50), ("zero", "b-1", -4), ("one", "b-1", "n/a"))
        ),
        make_log_row("made up and cut off {"),
        make_log_row(batch(("one", "b-1", 9)), hour=8),
    ]
    return LogFolders(spark, write_log_files(tmp_path / "log", rows))


@pytest.fixture
def filled(store) -> StateStore:
    upsert_rows(store, DEVICE_CLUSTERS, [("zero", 0, EARLIER), ("one", 1, EARLIER)])
    cells = [("a", 0, 20, 2), ("a", 1, NAN, 5), ("a", 7, -2, 2), ("unread", 0, NAN, 4)]
    upsert_rows(store, ARTICLE_STATS, cells)
    upsert_rows(
        store,
        ARTICLE_SCORES,
        [("a", {"9": 1.0}, EARLIER), ("unread", {"0": 2.0}, EARLIER)],
    )
    return store


def test_scoring_updates_state_and_reports_metrics(log, filled):
    run = scoring.score_articles(log, filled, RUN_TIME, THREE_CLUSTER_SETTINGS)

    assert_rows_equal(filled.read(ARTICLE_STATS), SCORED_CELLS)
    assert_rows_equal(
        filled.read(ARTICLE_SCORES),
        [
            ("a", {"0": 50 / 3, "1": 8.0, "7": -1.0}, RUN_TIME),
            ("b", {"0": 3.0}, RUN_TIME),
            ("unread", {"0": 2.0}, EARLIER),
        ],
    )
    assert run.report == {
        "log": {"accepted": 4, "bad_dwell": 1, "malformed_line": 1},
        "view_count": 3,
        "device_count": 2,
        "item_count": 2,
        "fallback_devices": 0,
        "repaired_cells": 1,
        "views_per_device": 1.5,
        "repaired_pct": 33.333,
    }
    assert_rows_equal(
        run.output("rejects").select("outcome"), [("bad_dwell",), ("malformed_line",)]
    )
    views_per_device = run.output("views_per_device").select("device_id", "view_count")
    assert_rows_equal(views_per_device, [("zero", 2), ("one", 1)])


def test_retries_do_not_double_count_views(log, filled):
    with stopped_at_commit(1):
        scoring.score_articles(log, filled, RUN_TIME, THREE_CLUSTER_SETTINGS)
    for _ in range(2):
        scoring.score_articles(log, filled, RUN_TIME, THREE_CLUSTER_SETTINGS)
    assert_rows_equal(filled.read(ARTICLE_STATS), SCORED_CELLS)


def test_rerun_with_different_settings_is_rejected(log, filled):
    scoring.score_articles(log, filled, RUN_TIME, THREE_CLUSTER_SETTINGS)
    with pytest.raises(ValueError, match="already run with .*cluster_count=3"):
        scoring.score_articles(log, filled, RUN_TIME, ScoringSettings(cluster_count=4))


def test_cold_start_rejects_store_with_existing_cells(log, filled):
    with pytest.raises(ValueError, match="already in use"):
        scoring.score_cold_start(log, filled, RUN_TIME)


def test_repair_all_applies_only_to_selected_items(spark, log, filled):
    settings = ScoringSettings(cluster_count=3, repair_all=True)
    selected_items = frame(spark, "item_id string", [("a",)])
    scoring.score_articles(log, filled, RUN_TIME, settings, only_items=selected_items)
    assert_rows_equal(
        filled.read(ARTICLE_STATS),
        [*SCORED_CELLS[:3], ("a", 7, 6, 1), SCORED_CELLS[-1]],
    )


def test_view_contributions_exclude_null_and_nan_dwell(spark):
    views = frame(
        spark, VIEWS_SCHEMA, [("d", "a", NAN), ("d", "b", None), ("d", "c", 31)]
    )
    assert_rows_equal(compute_view_contributions(views), [("d", "c", 30, 1)])


@pytest.mark.parametrize("settings", [{"cluster_count": 0}, {"assignment": "random"}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        ScoringSettings(**settings)


def test_cold_start_writes_all_cells_and_one_score_map_per_item(log, store):
    scoring.score_cold_start(log, store, RUN_TIME)
    cells = store.read(ARTICLE_STATS).select("item_id", "cluster_no")
    assert_rows_equal(
        cells, [(item, cluster_no) for item in "ab" for cluster_no in range(10)]
    )
    timestamps = store.read(ARTICLE_SCORES).select("item_id", "updated_at")
    assert_rows_equal(timestamps, [("a", RUN_TIME), ("b", RUN_TIME)])


def test_interrupted_chunked_scoring_resumes_with_original_input(spark, awkward):
    tables = Tables(spark, awkward)
    lines = tables.log.read()
    store = tables.trial_state()
    single_chunk_run = scoring.score_in_chunks(
        lines, tables.trial_state(), RUN_TIME, chunk_count=1
    )

    with stopped_at_commit(3):
        scoring.score_in_chunks(lines, store, RUN_TIME, chunk_count=3)
    assert store.read(ARTICLE_SCORES).where(f"updated_at = '{RUN_TIME}'").count() > 0
    scoring.score_in_chunks(lines.limit(0), store, RUN_TIME, chunk_count=3)

    for table in (ARTICLE_STATS, ARTICLE_SCORES):
        assert_rows_equal(store.read(table), single_chunk_run.read(table))


def test_resumed_backfill_matches_sequential_runs(spark, awkward):
    tables = Tables(spark, awkward)
    run_times = [hour_of_run_day(0) + timedelta(minutes=30 * i) for i in range(-1, 4)]
    sequential_store = tables.trial_state()
    store = tables.trial_state()
    for run_time in run_times:
        scoring.score_articles(tables.log, sequential_store, run_time)

    scoring.score_articles(tables.log, store, run_times[2])
    with stopped_at_commit(2):
        scoring.backfill_scoring_runs(
            tables.log, store, run_times[0], run_times[-1], runs_per_step=2
        )
    scoring.backfill_scoring_runs(tables.log, store, run_times[0], run_times[-1])
    scoring.score_articles(tables.log, store, run_times[0])

    assert_rows_equal(store.read(ARTICLE_STATS), sequential_store.read(ARTICLE_STATS))


@pytest.mark.parametrize("runs_per_step", [4, 48])
def test_backfill_sets_updated_at_to_latest_run_per_item(
    spark, store, tmp_path, runs_per_step
):
    rows = [
        make_log_row(batch(("d", "a-1", 6)), hour=7),
        make_log_row(batch(("d", "b-1", 6)), hour=9),
    ]
    log = LogFolders(spark, write_log_files(tmp_path / "log", rows))
    period = (hour_of_run_day(9), hour_of_run_day(11))
    settings = ScoringSettings(cluster_count=1)
    scoring.backfill_scoring_runs(
        log, store, *period, settings, runs_per_step=runs_per_step
    )
    expected = [
        ("a", {"0": 6.0}, hour_of_run_day(10)),
        ("b", {"0": 6.0}, hour_of_run_day(11)),
    ]
    assert_rows_equal(store.read(ARTICLE_SCORES), expected)


def test_experiment_arms_have_isolated_state(spark, log, tmp_path):
    arms = [
        experiments.Arm(str(n), n, StateStore(spark, str(tmp_path / str(n))))
        for n in (2, 5)
    ]
    experiments.score_arms(log, arms, RUN_TIME)
    assert [arm.store.read(ARTICLE_STATS).count() for arm in arms] == [4, 10]
    assert [arm.store.read(ARTICLE_SCORES).count() for arm in arms] == [2, 2]
    with pytest.raises(ValueError, match="its own name and state"):
        experiments.score_arms(
            log, [arms[0], experiments.Arm("other", 3, arms[0].store)], RUN_TIME
        )


def test_replay_keeps_one_row_per_device_and_item_across_runs(spark):
    rows = [
        (
            batch(("a", "k-1", 4), ("early", "k-1", 1)),
            hour_of_run_day(6),
            hour_of_run_day(6),
        ),
        (batch(("a", "k-1", 5)), hour_of_run_day(9), hour_of_run_day(9)),
        (batch(("a", "k-1", 50)), hour_of_run_day(11), hour_of_run_day(11)),
    ]
    schema = "raw_line string, folder_hour timestamp_ntz, landed_at timestamp_ntz"
    schedule = ScoringSchedule()
    run_numbers = list(schedule.run_numbers(hour_of_run_day(10), hour_of_run_day(12)))
    contributions = replay_contributions(
        frame(spark, schema, rows), schedule, run_numbers
    )
    assert (
        "explode(sequence"
        not in contributions._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_rows_equal(contributions, [("a", "k", 3 * 5 + 2 * 30, 5, run_numbers[-1])])
