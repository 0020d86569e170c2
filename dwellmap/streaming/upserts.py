"""Streaming jobs that incrementally upsert state tables on every micro-batch.

A view's dwell is the maximum over its reads, and a longer read can always arrive later. Instead of
waiting, these jobs store each view's contribution so far and apply only the delta.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.catalog import get_item_texts
from dwellmap.operators.cells import compute_contribution_deltas, sum_contributions
from dwellmap.operators.engagement import update_popularity
from dwellmap.operators.text import StopList, merge_article_words
from dwellmap.operators.views import (
    extract_reads,
    extract_views,
    get_new_or_longer_views,
    with_item_id,
)
from dwellmap.plans.scoring import ScoringSettings, merge_contributions
from dwellmap.sources.state import Report, Run, Snapshot, StateStore, StateTable
from dwellmap.streaming.base import LATENESS, UpsertJob
from dwellmap.streaming.hourly import VIEW_COLUMNS, LogBatch

# Maximum distinct items in a batch for pushing an IN filter down to the scan of stored views.
MAX_NAMED_ITEMS = 5_000

COUNTED_VIEWS = StateTable("counted_views", ("item_id", "device_id"), VIEW_COLUMNS)
LIVE_POPULARITY = StateTable(
    "live_popularity",
    ("item_id",),
    (
        "item_id string",
        "total_dwell double",
        "total_count bigint",
        "smoothed_mean double",
    ),
)
ARTICLE_WORDS = StateTable(
    "article_words",
    ("item_id",),
    ("item_id string", "hash_id string", "words array<string>"),
)


class ArticleScores(UpsertJob):
    """Updates cells and scores from the log stream, counting each hourly view once.

    Scores are timestamped with the latest file arrival time in their batch. Each batch reports
    ``line_count`` and ``late_lines``. Cell values do not depend on file processing order.
    """

    name = "stream-scores"

    def __init__(
        self,
        lines: DataFrame,
        store: StateStore,
        settings: ScoringSettings = ScoringSettings(),
        lateness: timedelta = LATENESS,
    ):
        super().__init__(lines, store)
        self.settings = settings
        self.lateness = lateness

    def _apply(self, run: Run, batch: DataFrame) -> Report:
        log_batch = LogBatch(batch, self.lateness)
        if log_batch.hours:
            deltas = compute_contribution_deltas(
                log_batch.count_views(run), self.settings.dwell_cap
            )
            merge_contributions(run, deltas, log_batch.last_landed, self.settings)
        return log_batch.report


class ArticlePopularity(UpsertJob):
    """Updates each item's smoothed mean dwell from processed events, with no lateness limit.

    Counted views are stored sorted by item. A small batch skips other items through predicate
    pushdown and shuffles only the matching views. A large batch joins against the full table,
    shuffling each side once.
    """

    name = "stream-popularity"

    def _apply(self, run: Run, batch: DataFrame) -> None:
        updates = get_new_or_longer_views(
            extract_views(batch), read_counted_views(run, extract_reads(batch))
        )
        updates = run.upsert(
            COUNTED_VIEWS, updates.sortWithinPartitions(*COUNTED_VIEWS.key)
        )
        deltas = sum_contributions(
            compute_contribution_deltas(updates, cap=None), "item_id"
        )
        run.upsert(
            LIVE_POPULARITY,
            update_popularity(deltas, run.read(LIVE_POPULARITY, updates)),
        )


def read_counted_views(state: Snapshot, views: DataFrame) -> DataFrame:
    """Read the stored rows matching ``views``, pushing an item filter down to Parquet.

    Above ``MAX_NAMED_ITEMS``, filtering would cost more shuffles than it saves. All rows are then
    returned, with the same key order as ``aggregate_max_dwell`` so the join needs no extra shuffle.
    """
    hex_ids = views.select(F.hex("item_id")).distinct().head(MAX_NAMED_ITEMS + 1)
    if len(hex_ids) > MAX_NAMED_ITEMS:
        return state.read(replace(COUNTED_VIEWS, key=("device_id", "item_id")))
    stored_views = state.read(COUNTED_VIEWS, views)
    if not hex_ids:
        return stored_views
    literals = ", ".join(f"CAST(X'{hex_id}' AS string)" for (hex_id,) in hex_ids)
    return stored_views.where(f"item_id IN ({literals})")


class ArticleWords(UpsertJob):
    """Upserts the cleaned words of each item's highest version, regardless of arrival order."""

    name = "stream-words"

    def __init__(self, articles: DataFrame, store: StateStore, stop_list: StopList):
        super().__init__(articles, store)
        self.stop_list = stop_list

    def _apply(self, run: Run, batch: DataFrame) -> None:
        stored = run.read(ARTICLE_WORDS, with_item_id(batch))
        stored = stored.selectExpr("item_id", "hash_id AS stored_version")
        joined = get_item_texts(batch).join(stored, "item_id", "left")
        updates = joined.where("stored_version IS NULL OR hash_id > stored_version")
        run.upsert(ARTICLE_WORDS, merge_article_words(updates, self.stop_list))
