"""Tests for filters, engagement, sampling, row numbering and approximate aggregations."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from dwellmap.operators import engagement, filters, sampling, views
from dwellmap.operators.audience import slice_dwell
from dwellmap.operators.feeds import reader_feed
from dwellmap.operators.numbering import number_rows
from dwellmap.plans import cohorts
from dwellmap.plans.popularity import DAILY_POPULARITY, add_popularity_days
from dwellmap.queries import audience as audience_queries
from dwellmap.queries import views as view_queries
from dwellmap.queries.common_sql import ALL_VIEWS, ITEM_ID
from dwellmap.queries.engagement_sql import ENGAGED_VIEWS
from dwellmap.sources.cohorts import read_cohort
from dwellmap.sources.state import ARTICLE_SCORES
from dwellmap.sources.events import EventTable
from dwellmap.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.helpers import VIEWS_SCHEMA, frame, query_duckdb
from tests.samples import RUN_TIME, event, write_tables


def kept(spark, column: str, values: list, filter_fn, *args) -> set:
    events_df = frame(spark, f"{column} string", [(value,) for value in values])
    return {row[0] for row in filter_fn(events_df, *args).collect()}


def test_exclusion_filters_drop_nulls(spark):
    tenants = ["en", "fr", "HI", "hindi", None]
    platforms = ["ANDROID", "android", "WEB", None]
    assert kept(spark, "tenant", tenants, filters.filter_tenant, "ENGLISH") == {
        "en",
        "fr",
        "HI",
    }
    assert kept(spark, "tenant", tenants, filters.filter_tenant, "hi") == {"hindi"}
    assert kept(spark, "tenant", tenants, filters.filter_tenant, "fr") == set(tenants)
    assert kept(spark, "platform", platforms, filters.filter_platform, "IOS") == {
        "android",
        "WEB",
    }
    assert kept(spark, "platform", platforms, filters.filter_platform, "ANDROID") == {
        "ANDROID"
    }
    assert kept(spark, "platform", platforms, filters.filter_platform) == set(platforms)


def test_filters_by_app_name_when_column_exists(spark):
    apps = ["main", "mini", "Mini", "crux", None]
    assert kept(spark, "app_name", apps, filters.filter_app) == {"main", "Mini"}
    assert kept(spark, "app_name", apps, filters.filter_app, "mini") == {"mini"}
    assert kept(spark, "other", apps, filters.filter_app, "mini") == set(apps)


def test_slice_dwell_applies_only_requested_filters(spark, tmp_path):
    rows = [event("a", "k-1", 2), event("b", "k-1", 4, app_name="mini", category=None)]
    rows.append(event("c", "k-1", 8, platform="WEB", tenant="hi"))
    events_df = Tables(spark, write_tables(tmp_path, dwell_events=rows)).events.read()
    android_row = ("ANDROID", "en", "k", 2, 3)
    ios_row = ("IOS", "hi", "k", 1, 8)
    assert_rows_equal(slice_dwell(events_df), [android_row, ios_row])
    assert_rows_equal(slice_dwell(events_df, platform="IOS"), [ios_row])
    assert_rows_equal(slice_dwell(events_df, language="en"), [android_row])


def test_view_at_threshold_is_not_engaged(spark):
    dwells = {"alone": [100], "at": [35, 0], "above": [36, 0], "many": [1, 1, 1, 1, 40]}
    rows = [
        (f"d{n}", item, dwell)
        for item in dwells
        for n, dwell in enumerate(dwells[item])
    ]
    assert_rows_equal(
        engagement.engaged_views(frame(spark, VIEWS_SCHEMA, rows)),
        [("d0", "above", 36, 2.5 * 43 / 3), ("d4", "many", 40, 21.25)],
    )


@pytest.mark.parametrize("groups", [1, 2, engagement.FLOOR_GROUPS])
def test_engagement_is_independent_of_floor_group_count(spark, monkeypatch, groups):
    monkeypatch.setattr(engagement, "FLOOR_GROUPS", groups)
    dwells = {"short": [0, 0, 0, 9], "long": [20, 20, 20, 150], "below zero": [-9, -30]}
    dwells |= {
        None: [0, 0, 90],
        "": [None, 0, 90],
        "untimed": [None],
        "nan": [math.nan, 90],
    }
    rows = [
        (f"d{n}", item, dwell)
        for item in dwells
        for n, dwell in enumerate(dwells[item])
    ]
    rows = frame(spark, VIEWS_SCHEMA, [*rows, (None, "short", 30), (None, "short", 30)])
    engaged_df = engagement.engaged_views(rows)
    assert_rows_equal(engaged_df, engagement.engaged_views(rows, among=rows))
    assert_rows_equal(
        engaged_df.drop("threshold"),
        [
            ("d3", "long", 150),
            ("d0", "below zero", -9),
            ("d2", "", 90),
            *[(None, "short", 30)] * 2,
        ],
    )


def test_head_views_orders_by_device_and_item_id(spark):
    views_df = frame(spark, VIEWS_SCHEMA, [("b", "a", 1), ("a", "z", 2), ("a", "b", 3)])
    assert_rows_equal(views.head_views(views_df), [("a", "b", 3)])


def test_popularity_processes_each_day_once(spark, store, tmp_path):
    rows = [
        event("a", "k-1", 3, day=9),
        event("a", "k-1", 5, day=10),
        event("a", "m-1", 1, day=9),
    ]
    events = Tables(spark, write_tables(tmp_path, dwell_events=rows)).events
    reports = [
        add_popularity_days(events, store, date(2019, 7, day)).report
        for day in (9, 11, 10)
    ]
    assert reports == [{"days": ["2019-07-09"]}, {"days": ["2019-07-10"]}, {"days": []}]
    assert_rows_equal(
        store.read(DAILY_POPULARITY).drop("folder_day"), [("k", 15, 3), ("m", 8, 2)]
    )


def test_popularity_processes_late_arriving_partition_once(spark, store, tmp_path):
    path = str(tmp_path / "events.parquet")

    def append_and_process(*days: int) -> list[str]:
        rows = [event("a", "k-1", day, day) for day in days]
        folder = write_tables(tmp_path / "new", dwell_events=rows)
        Tables(spark, folder).events.read().write.parquet(path, "append", "folder_day")
        return add_popularity_days(
            EventTable(spark, path), store, date(2019, 7, 11)
        ).report["days"]

    processed_days = [append_and_process(*days) for days in ([9, 11], [10], [])]
    assert processed_days == [["2019-07-09", "2019-07-11"], ["2019-07-10"], []]
    assert_rows_equal(store.read(DAILY_POPULARITY).drop("folder_day"), [("k", 37, 4)])


def test_number_rows_matches_row_number_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "id", "if(id % 10 = 0, 'small', 'large') AS part"
    )
    numbered_df = number_rows(df, [desc("id")], "place", ["part"])
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY part ORDER BY id DESC)"
    )
    assert_rows_equal(numbered_df, expected_df)


def test_id_encoding_preserves_views_and_assigns_contiguous_indexes(spark, folder):
    rows = view_queries.encode_view_ids(spark, folder).collect()
    assert_rows_equal(
        [(*row[:2], row.dwell) for row in rows], query_duckdb(folder, ALL_VIEWS)
    )
    for entity in ("device", "item"):
        pairs = {(row[f"{entity}_id"], row[f"{entity}_index"]) for row in rows}
        assert sorted(index for _, index in pairs) == list(
            range(1, len(dict(pairs)) + 1)
        )


def test_chunks_are_balanced_overall_and_per_device_and_item(spark, folder):
    rows = view_queries.split_views(spark, folder).collect()
    assert_rows_equal([row[:3] for row in rows], query_duckdb(folder, ALL_VIEWS))
    sizes_by_group = defaultdict(Counter)
    for row in rows:
        for group in ("all", ("device", row.device_id), ("item", row.item_id)):
            sizes_by_group[group][row.chunk_no] += 1
    for sizes in sizes_by_group.values():
        tolerance = 3 * math.sqrt(sizes.total()) + 1
        assert all(
            abs(sizes[chunk] - sizes.total() / 4) <= tolerance for chunk in range(4)
        )
    reordered_df = frame(spark, VIEWS_SCHEMA, [row[:3] for row in reversed(rows)])
    assert_rows_equal(sampling.split_views(reordered_df, 4), rows)


def test_sample_includes_all_engaged_views_of_sampled_devices(spark, folder):
    sample = audience_queries.sample_cohort(spark, folder).collect()
    engaged = [row[:3] for row in query_duckdb(folder, ENGAGED_VIEWS) if row[0]]
    sampled_ids = {row[0] for row in sample}
    expected_size = 0.2 * len({row[0] for row in engaged})
    assert abs(len(sampled_ids) - expected_size) <= 3 * math.sqrt(expected_size)
    assert_rows_equal(sample, [row for row in engaged if row[0] in sampled_ids])


def test_sampled_cohort_approximates_target_size_and_is_saved(
    spark, realistic, tmp_path
):
    views_df = views.extract_views(Tables(spark, realistic).events.read())
    sample_df = cohorts.sample_cohort(
        views_df, str(tmp_path / "cohort"), size=25, seed=7
    )
    saved_df = read_cohort(spark, str(tmp_path / "cohort"))
    assert_rows_equal(saved_df, sample_df.select("device_id").distinct())
    assert 10 <= saved_df.count() <= 40


def test_replenishment_restores_cohort_size(spark, folder):
    def query_devices(source: str) -> set[str]:
        return {
            row[0]
            for row in query_duckdb(folder, f"SELECT device_id FROM {source}")
            if row[0]
        }

    active = query_devices(
        "dwell_events WHERE folder_day BETWEEN '2019-06-28' AND '2019-07-11'"
    )
    members = query_devices("cohort_devices WHERE cohort = 'b'")
    enrolled = query_devices("cohort_devices")
    rows = audience_queries.top_up_cohort(spark, folder).collect()
    added = {row.device_id for row in rows if row.origin == "added"}
    assert {row.device_id for row in rows if row.origin == "kept"} == members & active
    assert added and added <= active - enrolled
    assert len(rows) == len(members)


def test_replenishment_adds_all_candidates_when_too_few_exist(spark, tmp_path):
    memberships = [("gone", "b"), ("gone too", "b"), ("rival", "a")]
    rows = [
        event("free", "k-1", 1),
        event("rival", "k-1", 1),
        event("today", "k-1", 1, day=12),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, cohort_devices=memberships, dwell_events=rows)
    )
    path = str(tmp_path / "refreshed")
    cohorts.top_up_cohort(
        tables.cohort_listings, "b", tables.events, RUN_TIME.date(), path
    )
    assert_rows_equal(read_cohort(spark, path), [("free",)])


@given(st.lists(st.sets(st.integers(0, 39)), min_size=20, max_size=20))
def test_feed_returns_top_scoring_unread_items(spark, unread):
    unread = dict(enumerate([*unread, set(), {39}, {11, 12, 36}, set(range(40))]))
    scores = [(f"i{n:02}", {"0": float(-(n // 2))}, RUN_TIME) for n in range(40)]
    scores = frame(spark, ARTICLE_SCORES.schema, scores)
    clusters_df = frame(
        spark, "device_id string, cluster_no int", [(str(d), 0) for d in unread]
    )
    reads = [
        (str(d), f"i{n:02}", 1) for d in unread for n in range(40) if n not in unread[d]
    ]
    feed_df = reader_feed(
        clusters_df, scores, scores, frame(spark, VIEWS_SCHEMA, reads * 2), length=3
    )
    expected = [
        (str(device), rank, f"i{n:02}")
        for device, items in unread.items()
        for rank, n in enumerate(sorted(items)[:3], start=1)
    ]
    assert_rows_equal(feed_df.select("device_id", "feed_rank", "item_id"), expected)


def assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_reach_is_close_to_exact_count(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    exact = query_duckdb(
        folder,
        f"""SELECT {ITEM_ID}, count(*), count(DISTINCT device_id) FROM dwell_events
            WHERE device_id != '' AND hash_id IS NOT NULL GROUP BY ALL""",
    )
    rows = audience_queries.approx_article_reach(spark, folder).collect()
    assert_close_counts(
        {row[:2]: row[2] for row in rows}, {row[:2]: row[2] for row in exact}
    )


def test_approx_active_readers_are_close_to_exact_counts(spark, folder):
    devices = defaultdict(set)
    visits_sql = (
        "dwell_events LEFT JOIN device_clusters USING (device_id) WHERE device_id != ''"
    )
    for *key, device in query_duckdb(
        folder, f"SELECT folder_day, cluster_no, device_id FROM {visits_sql}"
    ):
        devices[tuple(key)].add(device)
    rows = audience_queries.approx_active_readers(spark, folder).collect()
    for window_days in (1, 7, 14):
        exact = {
            (day, cluster): len(
                set().union(
                    *(
                        devices.get((day - timedelta(lag), cluster), ())
                        for lag in range(window_days)
                    )
                )
            )
            for day, cluster in devices
        }
        assert_close_counts(
            {row[:2]: row[f"readers_{window_days}d"] for row in rows}, exact
        )


def test_approx_dwell_quantiles_are_within_rank_tolerance(spark, folder):
    dwells_sql = (
        f"SELECT item_id, list(dwell ORDER BY dwell) FROM ({ALL_VIEWS}) GROUP BY ALL"
    )
    dwells = dict(query_duckdb(folder, dwells_sql))
    rows = audience_queries.approx_dwell_quantiles(spark, folder).collect()
    assert {row.item_id: row.view_count for row in rows} == {
        k: len(v) for k, v in dwells.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            target_rank, tolerance = (
                percentile * row.view_count / 100,
                0.005 * row.view_count + 1,
            )
            candidates = [
                d
                for r, d in enumerate(dwells[row.item_id], 1)
                if abs(r - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}"] in candidates
