"""Map each log line to the scheduled scoring runs that read it, without iterating over runs."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    collect_list,
    count_distinct,
    expr,
    flatten,
    greatest,
    hour,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from dwellmap.functions.base import floor_divide
from dwellmap.functions.dwell import DWELL_CAP, clamp_dwell
from dwellmap.functions.times import epoch_micros, from_instant
from dwellmap.operators.log_entries import SCORING_RANGE, filter_valid_views
from dwellmap.operators.views import aggregate_max_dwell
from dwellmap.sources.calendar import ScoringSchedule


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def with_run_range(lines: DataFrame, schedule: ScoringSchedule) -> DataFrame:
    """Add the numbers of the ``first_run`` and ``last_run`` that read each line.

    A late-arriving line that landed after its hour left the window has ``first_run > last_run``.
    """

    def last_run_before(timestamp_micros: Column) -> Column:
        return floor_divide(timestamp_micros - 1, _to_micros(schedule.interval))

    hour_start = epoch_micros("folder_hour") + _to_micros(schedule.lag)
    hours_in_window = least(lit(schedule.window_hours), 24 - hour("folder_hour"))
    with_bounds = lines.withColumns(
        {
            "readable_from": greatest(hour_start, epoch_micros("landed_at")),
            "readable_until": hour_start
            + hours_in_window * _to_micros(timedelta(hours=1)),
        }
    )
    return with_bounds.select(
        *lines.columns,
        (last_run_before(col("readable_from")) + 1).alias("first_run"),
        last_run_before(col("readable_until")).alias("last_run"),
    )


def compute_schedule_coverage(lines: DataFrame, schedule: ScoringSchedule) -> DataFrame:
    """Count lines and files by hourly folder and number of times read."""
    files = lines.groupBy("folder_hour", "landed_at", "file_path").count()
    return (
        with_run_range(files, schedule)
        .withColumn(
            "times_read", expr("CAST(greatest(last_run - first_run + 1, 0) AS int)")
        )
        .groupBy("folder_hour", "times_read")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def replay_contributions(
    lines: DataFrame,
    schedule: ScoringSchedule,
    runs: Collection[int],
    cap: float = DWELL_CAP,
) -> DataFrame:
    """Compute the ``dwell_sum`` and ``view_count`` that ``runs`` would add per device and item.

    ``last_run`` is the last of those runs to read the pair. Each line is parsed once, however many
    runs read it. Runs are expanded as an array within each pair's row, using the maximum dwell per
    run range, which avoids exploding to one row per pair and run.
    """
    reads = filter_valid_views(with_run_range(lines, schedule), SCORING_RANGE)
    pairs = (
        aggregate_max_dwell(
            reads.where("first_run <= last_run"), "first_run", "last_run"
        )
        .withColumn("dwell", clamp_dwell("dwell", cap))
        .repartition("device_id", "item_id")
        .groupBy("device_id", "item_id")
        .agg(collect_list(struct("first_run", "last_run", "dwell")).alias("spans"))
    )

    def add_run_dwell(acc: Column, run: Column) -> Column:
        matching = F.filter(
            "spans", lambda span: run.between(span["first_run"], span["last_run"])
        )
        return acc + array_max(matching["dwell"])

    run_ranges = transform(
        "spans", lambda span: sequence(span["first_run"], span["last_run"])
    )
    selected = F.filter(
        array_distinct(flatten(run_ranges)), lambda run: run.isin(list(runs))
    )
    return (
        pairs.withColumn("runs", sort_array(selected))
        .where(size("runs") > 0)
        .select(
            "device_id",
            "item_id",
            aggregate("runs", lit(0.0), add_run_dwell).alias("dwell_sum"),
            size("runs").cast("long").alias("view_count"),
            array_max("runs").alias("last_run"),
        )
    )


def get_last_run_times(
    contributions: DataFrame, schedule: ScoringSchedule
) -> DataFrame:
    """Return the last run time, as ``updated_at``, for each item from ``replay_contributions``."""
    instant = F.timestamp_micros(F.max("last_run") * _to_micros(schedule.interval))
    return contributions.groupBy("item_id").agg(
        from_instant(instant).alias("updated_at")
    )
