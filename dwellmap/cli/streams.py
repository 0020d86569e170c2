"""CLI commands that run the Structured Streaming jobs."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from dwellmap.cli.inputs import build_light_cleaner
from dwellmap.cli.options import SEGMENTS
from dwellmap.plans import scoring
from dwellmap.sources import catalog as catalog_files
from dwellmap.sources.state import StateStore
from dwellmap.sources.tables import open_events, open_log
from dwellmap.streaming import upserts, windows
from dwellmap.streaming.base import StreamJob
from dwellmap.streaming.ingest import EventIngest

FILES_PER_BATCH = 1_000


def _run_stream(job: StreamJob, every: timedelta | None) -> None:
    if every is None:
        job.catch_up()
    else:
        job.start(every)
        job.spark.streams.awaitAnyTermination()


def stream_ingest(
    spark: SparkSession,
    log: str,
    output: str,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append valid dwell events from the log stream to a table, exactly once."""
    _run_stream(
        EventIngest(open_log(spark, log).stream(files_per_batch), output), every
    )


def stream_windows(
    spark: SparkSession,
    log: str,
    output: str,
    sliding: bool = False,
    close_through: datetime | None = None,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Write hourly views or sliding-window dwell time per article from the log stream."""
    job_class = windows.SlidingDwell if sliding else windows.HourlyViews
    job = job_class(open_log(spark, log).stream(files_per_batch), output)
    if close_through:
        job.close_through(close_through)
    else:
        _run_stream(job, every)


def stream_scores(
    spark: SparkSession,
    log: str,
    state: str,
    segments: int = SEGMENTS,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert cells and scores from the log stream."""
    log_stream = open_log(spark, log).stream(files_per_batch)
    store = StateStore(spark, state)
    job = upserts.ArticleScores(log_stream, store, scoring.ScoringSettings(segments))
    _run_stream(job, every)


def stream_popularity(
    spark: SparkSession,
    events: str,
    state: str,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert each article's smoothed mean dwell time from a stream of event files."""
    event_stream = open_events(spark, events).stream(files_per_batch)
    _run_stream(
        upserts.ArticlePopularity(event_stream, StateStore(spark, state)), every
    )


def stream_words(
    spark: SparkSession,
    catalog: str,
    stop_words: str,
    state: str,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert each article's cleaned words from a stream of catalog files."""
    article_stream = catalog_files.stream_catalog(spark, catalog, files_per_batch)
    stop_list = build_light_cleaner(spark, stop_words).stop_list
    _run_stream(
        upserts.ArticleWords(article_stream, StateStore(spark, state), stop_list), every
    )
