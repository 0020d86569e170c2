"""Queries that run the scoring job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from dwellmap.operators import cells
from dwellmap.operators.keyed import union_all
from dwellmap.operators.scores import with_score
from dwellmap.operators.views import with_item_id
from dwellmap.plans import experiments, scoring
from dwellmap.queries.common import (
    ARM_SEGMENTS,
    RUN_TIME,
    SEGMENT_COUNT,
    load_recent_activity,
)
from dwellmap.runtime import new_scratch_path, write_table
from dwellmap.sources.state import ARTICLE_STATS, DEVICE_CLUSTERS, Snapshot
from dwellmap.sources.tables import Tables

# Run times of the first and last scoring runs whose state was lost.
MISSED_RUN_RANGE = (datetime(2019, 7, 11, 20, 30), datetime(2019, 7, 12, 13))


def _read_scored_cells(snapshot: Snapshot) -> DataFrame:
    return with_score(snapshot.read(ARTICLE_STATS))


def score_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all item-cluster stats and scores after merging in the last three hours of views."""
    tables = Tables(spark, folder)
    return _read_scored_cells(
        scoring.score_articles(tables.log, tables.trial_state(), RUN_TIME)
    )


def score_articles_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``score_articles`` with hash-based assignment, as a control for trained segments."""
    tables = Tables(spark, folder)
    settings = scoring.ScoringSettings(assignment="hash")
    snapshot = scoring.score_articles(
        tables.log, tables.trial_state(), RUN_TIME, settings
    )
    return _read_scored_cells(snapshot)


def score_eligible_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``score_articles`` on eligible items only, so unserved items do not accumulate stats."""
    tables = Tables(spark, folder)
    eligible = load_recent_activity(tables).articles()
    snapshot = scoring.score_articles(
        tables.log, tables.trial_state(), RUN_TIME, only_items=eligible
    )
    return _read_scored_cells(snapshot)


def score_articles_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Score the full log from an empty state store, using hash-based segment assignment."""
    tables = Tables(spark, folder)
    snapshot = scoring.score_cold_start(
        tables.log, tables.empty_state(), RUN_TIME, SEGMENT_COUNT
    )
    return _read_scored_cells(snapshot).where(isnotnull("score"))


def score_experiment_arms(spark: SparkSession, folder: str) -> DataFrame:
    """Return stats and scores for both arms after merging the same recent views into each."""
    tables = Tables(spark, folder)
    arms = [
        experiments.Arm(name, segment_count, tables.trial_state())
        for name, segment_count in ARM_SEGMENTS.items()
    ]
    snapshots = experiments.score_arms(tables.log, arms, RUN_TIME)
    return union_all(
        [
            _read_scored_cells(snapshot).select(lit(arm).alias("arm"), "*")
            for arm, snapshot in snapshots.items()
        ]
    )


def score_in_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stats and scores after processing the full log as a backlog in four chunks."""
    tables = Tables(spark, folder)
    lines = tables.log.read()
    store = tables.trial_state()
    return _read_scored_cells(
        scoring.score_in_chunks(lines, store, RUN_TIME, chunk_count=4)
    )


def backfill_scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill stats and scores for the lost half-hourly runs, preserving window overlaps."""
    tables = Tables(spark, folder)
    store = tables.empty_state()
    store.adopt({DEVICE_CLUSTERS: tables.path(DEVICE_CLUSTERS.name)})
    return _read_scored_cells(
        scoring.backfill_scoring_runs(tables.log, store, *MISSED_RUN_RANGE)
    )


def scoring_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return health metrics from a dry run of the scoring job, without updating any stats.

    Also writes per-device view counts to a scratch path.
    """
    tables = Tables(spark, folder)
    metrics, views_per_device = scoring.preview_run(
        tables.log, tables.trial_state(), RUN_TIME
    )
    write_table(views_per_device, new_scratch_path(spark, "views_per_device"))
    return metrics


def seed_stats_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored stats for every viewed item, filling missing segments with the prior."""
    tables = Tables(spark, folder)
    items = with_item_id(tables.events.read())
    return cells.seed_stats_grid(tables.stored(ARTICLE_STATS), items, SEGMENT_COUNT)
