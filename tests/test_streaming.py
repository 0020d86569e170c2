"""Tests for the streaming jobs with incremental file arrival and restarts."""

import os
from datetime import timedelta

import pytest

from dwellmap.operators.text import StopList
from dwellmap.operators.views import get_new_or_longer_views, aggregate_max_dwell
from dwellmap.plans.scoring import ScoringSettings
from dwellmap.sources import state
from dwellmap.sources.catalog import stream_catalog
from dwellmap.sources.events import DWELL_EVENT_KIND, EventFolders
from dwellmap.sources.raw_log import LogFolders, LogTable
from dwellmap.sources.state import ARTICLE_SCORES, ARTICLE_STATS
from dwellmap.streaming import upserts, windows
from dwellmap.streaming.ingest import EventIngest
from tests.compare import assert_rows_equal
from tests.helpers import VIEWS_SCHEMA, frame, upsert_rows, stopped_at_commit
from tests.samples import (
    NAN,
    article,
    batch,
    event,
    write_log_files,
    make_log_row,
    write_rows,
)
from tests.samples import hour_of_run_day as at


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds log files and opens a new stream of all files, one per batch."""

    def land_rows(*rows):
        return LogFolders(spark, write_log_files(tmp_path / "log", rows)).stream(
            files_per_batch=1
        )

    return land_rows


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that streams one archive file per row in input order, not arrival order."""

    def replay_rows(rows, files_per_batch):
        for mtime, row in enumerate(rows, start=1):
            write_rows(tmp_path / f"archive/{mtime}.parquet", "raw_log", [row])
            os.utime(tmp_path / f"archive/{mtime}.parquet", (mtime, mtime))
        return LogTable(spark, str(tmp_path / "archive")).stream(files_per_batch)

    return replay_rows


def test_ingest_is_exactly_once_and_preserves_source_duplicates(land, tmp_path):
    line = batch(("a", "k-1", 5), ("a", "k-1", 200), ("a", "k-1", 5, "App-Resume"))
    output_dir = str(tmp_path / "events")
    EventIngest(
        land(make_log_row(line, -1), make_log_row("made up, cut {", 9)), output_dir
    ).catch_up()
    # Delete the commit marker to simulate a failure during the last micro-batch.
    (tmp_path / "events/checkpoint/commits/1").unlink()
    for checksum in (tmp_path / "events/checkpoint/commits").glob("*1.crc*"):
        checksum.unlink()

    job = EventIngest(land(make_log_row(line, -1, minutes_to_land=900)), output_dir)
    job.catch_up()

    assert_rows_equal(job.events(), [(at(-1), "a", "k-1", "k", 5)] * 2)
    reasons = [("out_of_range",), ("out_of_range",), ("malformed_line",)]
    assert_rows_equal(job.quarantine().select("outcome"), reasons)
    assert (tmp_path / "events/rows/kind=events/day=2019-07-11").is_dir()


def test_hourly_views_are_emitted_once_when_window_closes(land, tmp_path):
    output_dir = str(tmp_path / "views")
    job = windows.HourlyViews(
        land(make_log_row(batch(("a", "k-1", 5), ("b", "k-1", 50)), 3)), output_dir
    )
    job.catch_up()
    assert job.result().isEmpty()

    lines = land(
        make_log_row(batch(("a", "k-1", 1)), 6, minutes_to_land=5),
        make_log_row(batch(("a", "k-1", 9), ("b", "k-1", 2)), 3, minutes_to_land=199),
        make_log_row(batch(("late", "k-1", 3)), 3, minutes_to_land=200),
        make_log_row(batch(("a", "k-1", 2)), 8),
    )
    job = windows.HourlyViews(lines, output_dir)
    job.catch_up()
    finalized_rows = [(at(3), "a", "k", 9), (at(3), "b", "k", 50)]
    assert_rows_equal(job.result(), finalized_rows)

    job.close_through(at(8))
    assert_rows_equal(
        job.result(), [*finalized_rows, (at(6), "a", "k", 1), (at(8), "a", "k", 2)]
    )
    assert job.late_lines().count() == 1


def test_sliding_windows_deduplicate_devices_and_reset_at_midnight(land, tmp_path):
    output_dir = str(tmp_path / "windows")
    windows.SlidingDwell(
        land(make_log_row(batch(("a", "k-1", 90)), -2)), output_dir
    ).catch_up()
    lines = land(
        make_log_row(batch(("a", "k-1", 4), ("b", "k-1", 10)), -1),
        make_log_row(batch(("a", "k-1", 8)), 0),
    )
    job = windows.SlidingDwell(lines, output_dir)
    job.close_through(at(0))
    after_midnight = [(at(hour), "k", 1, 8) for hour in (0, 1, 2)]
    assert_rows_equal(
        job.result(), [(at(-2), "k", 1, 30), (at(-1), "k", 2, 20), *after_midnight]
    )


def test_scores_update_per_batch_without_double_counting_longer_views(
    land, store, monkeypatch
):
    def catch_up(*rows):
        upserts.ArticleScores(
            land(*rows), store, ScoringSettings(cluster_count=1)
        ).catch_up()

    monkeypatch.setattr(state, "MAX_PATCHES", 1)
    upsert_rows(store, ARTICLE_STATS, [("k", 0, NAN, 9)])
    catch_up(make_log_row(batch(("a", "k-1", 4)), 3, minutes_to_land=0))
    assert_rows_equal(store.read(ARTICLE_SCORES), [("k", {"0": 5.0}, at(3))])

    with stopped_at_commit(1):
        catch_up(
            make_log_row(
                batch(("a", "k-1", 80), ("a", "k-1", 2)), 3, minutes_to_land=199
            )
        )
    catch_up(make_log_row(batch(("b", "k-1", 7)), 3, minutes_to_land=200))
    assert store.latest().report == {"line_count": 1, "late_lines": 1}
    assert_rows_equal(store.read(ARTICLE_STATS), [("k", 0, 36, 2)])

    catch_up(make_log_row(batch(("a", "k-1", 3)), 8))
    assert_rows_equal(store.read(ARTICLE_STATS), [("k", 0, 39, 3)])


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_views_are_deduplicated_across_batches(
    replay, store, monkeypatch, files_per_batch
):
    monkeypatch.setattr(state, "MAX_PATCHES", 1)
    line = batch(("a", "k-1", 5))
    later_rows = [make_log_row(batch((f"d{i}", "m-1", 1)), 9) for i in range(3)]
    lines = replay(
        [make_log_row(line, 3, 10), *later_rows, make_log_row(line, 3, 20)],
        files_per_batch,
    )
    upserts.ArticleScores(lines, store, ScoringSettings(cluster_count=1)).catch_up()
    assert_rows_equal(store.read(ARTICLE_STATS), [("k", 0, 11, 2), ("m", 0, 9, 4)])


def test_future_dated_partition_does_not_close_windows(land, tmp_path):
    arrivals = {
        "a": (3, 10),
        "early": (12, -520),
        "b": (3, 30),
        "c": (3, 40),
        "d": (4, 10),
    }
    lines = land(
        *(
            make_log_row(batch((device, "k-1", 1)), *arrival)
            for device, arrival in arrivals.items()
        )
    )
    job = windows.HourlyViews(lines, str(tmp_path / "views"))
    job.catch_up()
    assert job.result().isEmpty()
    job.close_through(at(12))
    assert_rows_equal(
        job.result(),
        [(at(hour), device, "k", 1) for device, (hour, _) in arrivals.items()],
    )


@pytest.mark.parametrize("files_per_batch", [1, 4])
@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            windows.HourlyViews,
            [(21, "a", "k", 9), (22, "b", "k", 3), (33, "a", "m", 1)],
        ),
        (
            windows.SlidingDwell,
            [(21, "k", 1, 9), (22, "k", 2, 6), (23, "k", 2, 6)]
            + [(hour, "m", 1, 1) for hour in (33, 34, 35)],
        ),
    ],
)
def test_windows_handle_out_of_order_files(
    replay, tmp_path, kind, expected, files_per_batch
):
    rows = [
        make_log_row(batch(("a", "k-1", 5)), 21, 50),
        make_log_row(batch(("a", "m-1", 1)), 33),
        make_log_row(batch(("late", "k-1", 1)), 21, 200),
        make_log_row(batch(("b", "k-1", 3)), 22),
        make_log_row(batch(("a", "k-1", 9)), 21, 10),
    ]
    job = kind(replay(rows, files_per_batch), str(tmp_path / "windows"))
    job.close_through(at(33))
    assert_rows_equal(job.result(), [(at(hour), *rest) for hour, *rest in expected])
    last_batch = job.store.finished(f"{job.name}-{4 // files_per_batch}")
    assert last_batch.report["amended_windows"][0] == at(21).isoformat()


def test_batch_is_applied_on_top_of_concurrent_training_commit(land, store):
    class ScoresWithConcurrentWrite(upserts.ArticleScores):
        def _apply(self, run, batch_df):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            report = super()._apply(run, batch_df)
            upsert_rows(store, ARTICLE_STATS, [("k", 0, 100, 2)], "training")
            return report

    lines = land(make_log_row(batch(("a", "k-1", 4))))
    ScoresWithConcurrentWrite(lines, store, ScoringSettings(cluster_count=1)).catch_up()
    assert_rows_equal(store.read(ARTICLE_STATS), [("k", 0, 104, 3)])


def test_popularity_uses_max_dwell_regardless_of_arrival_order(spark, store, tmp_path):
    def catch_up(day, *rows):
        path = tmp_path / f"events/2019/07/{day}/{DWELL_EVENT_KIND}/part.parquet"
        write_rows(path, "dwell_events", rows)
        events = EventFolders(spark, str(tmp_path / "events")).stream(files_per_batch=1)
        upserts.ArticlePopularity(events, store).catch_up()

    catch_up(11, event("a", "k-1", -3), event("b", "k-1", 10), event("a", "m-1", 1))
    with stopped_at_commit(1):
        catch_up(
            12, event("a", "k-2", 100), event("b", "k-1", 4), event("c", "k-1", NAN)
        )
    catch_up(10, event("c", "k-1", 3))
    assert_rows_equal(
        store.read(upserts.LIVE_POPULARITY), [("k", 120, 4, 30), ("m", 8, 2, 4)]
    )


def test_popularity_batch_pushes_item_filter_down_to_every_history_scan(spark, store):
    for item in ("old", "it's é"):
        upsert_rows(
            store,
            upserts.COUNTED_VIEWS,
            [("a", item, 1, None), ("b", item, 1, None)],
            item[:2],
        )
    counted_views = upserts.read_counted_views(
        store.latest(), frame(spark, VIEWS_SCHEMA, [("a", "it's é", 2)])
    )
    plan = counted_views._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("= it's é)") >= plan.count("parquet") == 2
    assert_rows_equal(counted_views.select("device_id", "item_id"), [("a", "it's é")])


def test_large_popularity_batch_and_history_are_each_shuffled_once(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_NAMED_ITEMS", 1)
    upsert_rows(
        store,
        upserts.COUNTED_VIEWS,
        [("a", "k", 1, None), ("b", "k", 9, None)],
        "first",
    )
    upsert_rows(
        store,
        upserts.COUNTED_VIEWS,
        [("a", "k", 2, None), ("c", "k", 1, None)],
        "second",
    )
    views = frame(
        spark,
        VIEWS_SCHEMA,
        [("a", "k", 5), ("a", "k", 3), ("b", "k", 4), ("a", "m", 1)],
    )
    updates = get_new_or_longer_views(
        aggregate_max_dwell(views), upserts.read_counted_views(store.latest(), views)
    )
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert_rows_equal(updates, [("a", "k", 5, 2), ("a", "m", 1, None)])


def test_lower_article_version_does_not_overwrite_higher_version(
    spark, store, tmp_path
):
    def make_job(name, *rows):
        write_rows(tmp_path / f"catalog/{name}.parquet", "articles", rows)
        articles = stream_catalog(spark, str(tmp_path / "catalog"), files_per_batch=1)
        stop_list = StopList(frame(spark, "word string", [("the",)]))
        return upserts.ArticleWords(articles, store, stop_list)

    make_job(
        "first", article("k-2", "The Second", "try"), article("m-1", "old")
    ).catch_up()
    with stopped_at_commit(1):
        make_job("second", article("k-1", "First"), article("m-2", None)).catch_up()

    (query,) = make_job("third", article("n-1", "New!")).start(
        every=timedelta(milliseconds=100)
    )
    query.processAllAvailable()
    query.stop()
    expected = [
        ("k", "k-2", ["second", "try"]),
        ("m", "m-2", []),
        ("n", "n-1", ["new"]),
    ]
    assert_rows_equal(store.read(upserts.ARTICLE_WORDS), expected)
