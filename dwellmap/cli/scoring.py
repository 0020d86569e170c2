"""Commands that score articles."""

from datetime import datetime

from pyspark.sql import SparkSession

from dwellmap.cli.options import SEGMENTS, Groups
from dwellmap.plans import experiments, scoring
from dwellmap.sources.state import Report, StateStore
from dwellmap.sources.tables import open_log


def score(
    spark: SparkSession,
    run_time: datetime,
    log: str,
    state: str,
    segments: int = SEGMENTS,
    assignment: str = "stored",
) -> Report:
    """Merge the last three hours of activity into the stored article stats and republish scores."""
    settings = scoring.ScoringSettings(segments, assignment)
    store = StateStore(spark, state)
    return scoring.score_articles(
        open_log(spark, log), store, run_time, settings
    ).report


def score_arms(
    spark: SparkSession, run_time: datetime, log: str, arm: Groups
) -> Report:
    """Score experiment arms from the same recent activity."""
    arms = [
        experiments.Arm(name, int(segments), StateStore(spark, state))
        for name, segments, state in arm
    ]
    runs = experiments.score_arms(open_log(spark, log), arms, run_time)
    return {name: run.report for name, run in runs.items()}


def cold_start(
    spark: SparkSession,
    run_time: datetime,
    log: str,
    state: str,
    segments: int = SEGMENTS,
) -> Report:
    """Bootstrap scores for a new state store from the full log."""
    store = StateStore(spark, state)
    return scoring.score_cold_start(
        open_log(spark, log), store, run_time, segments
    ).report


def score_backlog(
    spark: SparkSession,
    run_time: datetime,
    log: str,
    state: str,
    segments: int = SEGMENTS,
    chunks: int = 4,
) -> None:
    """Merge the full log into the stored article stats in chunks."""
    lines = open_log(spark, log).read()
    store = StateStore(spark, state)
    scoring.score_in_chunks(
        lines, store, run_time, chunks, scoring.ScoringSettings(segments)
    )


def backfill(
    spark: SparkSession,
    first: datetime,
    last: datetime,
    log: str,
    state: str,
    segments: int = SEGMENTS,
) -> None:
    """Backfill the half-hourly scoring runs in a time range, skipping those already applied."""
    store = StateStore(spark, state)
    settings = scoring.ScoringSettings(segments)
    scoring.backfill_scoring_runs(open_log(spark, log), store, first, last, settings)
