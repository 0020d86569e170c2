"""Parse raw log lines into typed entries, each labeled with its validation outcome."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from dwellmap.functions import log_json
from dwellmap.functions.base import prevent_inlining, is_finite
from dwellmap.functions.ids import item_id_trim

# Event sent by the app when a reader leaves an article card. Its casing varies.
DWELL_EVENT = "timespent-front"

ACCEPTED = "accepted"
MALFORMED_LINE = "malformed_line"
NO_BATCH = "no_batch"
OTHER_EVENT = "other_event"

# Columns retained for rejected lines and entries, so errors can be traced to their source.
DIAGNOSTIC_COLUMNS = (
    "file_path",
    "raw_line",
    "event_name",
    "device_id",
    "hash_id",
    "dwell_text",
)

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


@dataclass(frozen=True)
class DwellRange:
    """Exclusive bounds, in seconds, for a valid logged dwell."""

    above: float
    below: float


# Whole seconds must be 0 to 100 for training. The scorer clamps dwell, so it has no lower bound.
TRAINING_RANGE = DwellRange(-1.0, 101.0)
SCORING_RANGE = DwellRange(float("-inf"), 101.0)


def unnest_batches(lines: DataFrame) -> DataFrame:
    """Explode each line's batch into one row per entry.

    A line with no entries yields one row with ``line_fault`` set and ``raw_line`` retained.
    ``time_spent`` is null unless the logged value is a finite number, quoted or unquoted.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    batches = (
        lines.withColumn("parsed", expr(log_json.PARSED))
        .withColumn("well_formed", expr(log_json.WELL_FORMED))
        .withColumn("batch", expr(log_json.BATCH))
    )
    entries = batches.selectExpr(
        *passthrough_cols,
        f"""CASE WHEN NOT well_formed THEN '{MALFORMED_LINE}'
                 WHEN batch IS NULL OR size(batch) = 0 THEN '{NO_BATCH}' END AS line_fault""",
        "if(size(batch) > 0, NULL, raw_line) AS raw_line",
        "batch",
    ).withColumn("entry", explode_outer("batch"))
    dwell_text = col("entry.properties.timeSpent")
    parsed_dwell = when(dwell_text.rlike(_DECIMAL_NUMBER), dwell_text).cast("double")
    return entries.select(
        *passthrough_cols,
        "line_fault",
        "raw_line",
        col("entry.event").alias("event_name"),
        col("entry.properties.deviceId").alias("device_id"),
        col("entry.properties.hashId").alias("hash_id"),
        dwell_text.alias("dwell_text"),
        prevent_inlining(parsed_dwell).alias("time_spent"),
    ).withColumn("time_spent", when(is_finite("time_spent"), col("time_spent")))


def has_event_name(name: str = DWELL_EVENT) -> Column:
    """Return whether ``event_name`` matches ``name`` case-insensitively; never null."""
    return coalesce(col("event_name").rlike(rf"(?i)\A\Q{name}\E\z"), lit(False))


def classify_entries(lines: DataFrame, dwell_range: DwellRange) -> DataFrame:
    """Unnest lines and set each row's ``outcome`` to accepted or the first failed check."""
    dwell = col("time_spent")
    outcome = (
        when(~has_event_name(), OTHER_EVENT)
        .when(expr("coalesce(device_id, '') = ''"), "no_device")
        .when(isnull("hash_id"), "no_article")
        .when(isnull(dwell), "bad_dwell")
        .when((dwell > dwell_range.above) & (dwell < dwell_range.below), ACCEPTED)
        .otherwise("out_of_range")
    )
    return unnest_batches(lines).withColumn("outcome", coalesce("line_fault", outcome))


def is_invalid_entry() -> Column:
    """Return true for rejected rows, excluding well-formed entries of non-dwell events."""
    return ~col("outcome").isin(ACCEPTED, OTHER_EVENT)


def filter_valid_views(lines: DataFrame, dwell_range: DwellRange) -> DataFrame:
    """Parse log lines and return the accepted entries with ``item_id`` and ``dwell`` added."""
    accepted = classify_entries(lines, dwell_range).where(col("outcome") == ACCEPTED)
    return accepted.withColumns(
        {"item_id": item_id_trim("hash_id"), "dwell": col("time_spent")}
    )


def digest_log(
    lines: DataFrame, dwell_range: DwellRange, *group_cols: str
) -> DataFrame:
    """Aggregate lines into views, rejected rows and counts in one pass, for use with ``LogDigest``.

    Parsing is the most expensive step of a job, so it runs once. The result is about the size of
    the views and cheap to persist. ``group_cols`` are additional input columns to group by.
    """
    is_accepted = col("outcome") == ACCEPTED
    return (
        classify_entries(lines, dwell_range)
        .select(
            *group_cols,
            "outcome",
            when(is_accepted, col("device_id")).alias("device_id"),
            when(is_accepted, item_id_trim("hash_id")).alias("item_id"),
            when(is_invalid_entry(), struct(*DIAGNOSTIC_COLUMNS)).alias("evidence"),
            "time_spent",
        )
        .groupBy(*group_cols, "outcome", "device_id", "item_id", "evidence")
        .agg(F.max("time_spent").alias("dwell"), count("*").alias("record_count"))
    )


@dataclass(frozen=True)
class LogDigest:
    """Accessors for a cached or materialized ``digest_log`` result."""

    rows: DataFrame

    def views(self) -> DataFrame:
        """Return the longest accepted view per device and item."""
        accepted = self.rows.where(col("outcome") == ACCEPTED)
        return accepted.drop("outcome", "evidence", "record_count")

    def rejects(self) -> DataFrame:
        """Return invalid lines and entries with their rejection reason and count."""
        return self.rows.where(is_invalid_entry()).select(
            "outcome", "evidence.*", "record_count"
        )

    def outcome_counts(self) -> dict[str, int]:
        """Collect the line or entry count per outcome; there are only a few possible outcomes."""
        return dict(sorted(self.rows.groupBy("outcome").sum("record_count").collect()))
