"""Commands for the raw log, events, cohorts and views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from dwellmap.cli.options import Groups
from dwellmap.operators.sampling import COHORT_SIZE
from dwellmap.operators.views import extract_views
from dwellmap.plans import cohorts, exports, ingest, scans
from dwellmap.queries import all_queries
from dwellmap.sources.archive import EventArchive
from dwellmap.sources.calendar import hours_of_day
from dwellmap.sources.state import Report
from dwellmap.sources.tables import open_events, open_log


def ingest_log(
    spark: SparkSession, day: date, log: str, archive: str, hours: Sequence[int] = ()
) -> Report:
    """Ingest one day of the raw log into the event archive, overwriting any previous load."""
    event_archive = EventArchive(spark, archive)
    ingest.ingest_raw_log(open_log(spark, log), event_archive, day, hours)
    return {
        "events": event_archive.events([day]).count(),
        "malformed": event_archive.quarantine([day]).count(),
    }


def audit_log(
    spark: SparkSession, log: str, output: str, day: date | None = None
) -> Report:
    """Write rejected log lines and entries with rejection reasons, and report counts by outcome."""
    lines = open_log(spark, log).read(hours_of_day(day) if day else None)
    hourly_counts = ingest.audit_raw_log(lines, output)
    return dict(hourly_counts.groupBy("outcome").sum("record_count").collect())


def export_days(
    spark: SparkSession,
    days: Sequence[date],
    today: date,
    events: str,
    output: str,
    padding: int = scans.PADDING_DAYS,
    outages: Sequence[date] = (),
) -> None:
    """Export events for the given days as one table, with extra days for late-arriving rows."""
    events_df = scans.scan_event_days(
        open_events(spark, events), days, today, padding, outages
    )
    events_df.write.parquet(output, partitionBy="folder_day")


def export_history(
    spark: SparkSession, cutover: date, legacy_events: str, events: str, output: str
) -> None:
    """Export the full event history from before and after a storage migration as one table."""
    sources = open_events(spark, legacy_events, records_app=False), open_events(
        spark, events
    )
    scans.scan_routed_history(*sources, cutover).write.parquet(
        output, partitionBy="folder_day"
    )


def load_cohorts(spark: SparkSession, device_list: Groups, output: str) -> Report:
    """Save device lists as Parquet cohorts, dropping blank and duplicate ids."""
    members = cohorts.load_cohorts(spark, dict(device_list), output)
    return dict(members.groupBy("cohort").count().collect())


def sample_cohort(
    spark: SparkSession,
    events: str,
    output: str,
    size: int = COHORT_SIZE,
    seed: int = 1,
) -> None:
    """Sample and save a random cohort of engaged readers."""
    cohorts.sample_cohort(
        extract_views(open_events(spark, events).read()), output, size, seed
    )


def top_up_cohort(
    spark: SparkSession,
    today: date,
    cohort_name: str,
    device_list: Groups,
    events: str,
    output: str,
    seed: int = 1,
) -> Report:
    """Replace the named cohort's inactive members with active readers not in any device list."""
    cohort_lists = cohorts.read_cohort_lists(spark, dict(device_list))
    source = open_events(spark, events)
    refreshed = cohorts.top_up_cohort(
        cohort_lists, cohort_name, source, today, output, seed
    )
    return dict(refreshed.groupBy("origin").count().collect())


def export_views(spark: SparkSession, events: str, output: str) -> None:
    """Export all views as a sparse integer matrix, with its two index tables."""
    exports.export_view_matrix(extract_views(open_events(spark, events).read()), output)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of tables, and show or write the result."""
    result = all_queries()[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()
