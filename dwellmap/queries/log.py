"""Queries over the raw event log."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import views
from dwellmap.operators.log_entries import SCORING_RANGE
from dwellmap.operators.schedule import compute_schedule_coverage
from dwellmap.plans.ingest import audit_raw_log
from dwellmap.plans.scoring import read_recent_lines
from dwellmap.queries.common import RUN_TIME
from dwellmap.runtime import new_scratch_path
from dwellmap.sources.calendar import ScoringSchedule
from dwellmap.sources.tables import Tables


def raw_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected log records per hourly partition, by rejection reason."""
    return audit_raw_log(
        Tables(spark, folder).log.read(), new_scratch_path(spark, "audit")
    )


def raw_views(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the full log to one view per device and item, applying the training filters."""
    return views.raw_views(Tables(spark, folder).log.read())


def recent_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the views in the scoring window, which spans up to three hourly partitions."""
    return views.raw_views(
        read_recent_lines(Tables(spark, folder).log, RUN_TIME), SCORING_RANGE
    )


def scoring_schedule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the half-hourly scoring runs that read each line: up to six, or none if too late."""
    return compute_schedule_coverage(
        Tables(spark, folder).log.read(), ScoringSchedule()
    )
