"""Commands that maintain the state store."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from dwellmap import filesystem
from dwellmap.cli.options import SEGMENTS, TABLES, Groups
from dwellmap.operators.segments import AlignmentRule
from dwellmap.operators.views import compute_implicit_ratings, with_item_id
from dwellmap.plans import exports, maintenance, popularity
from dwellmap.sources.state import (
    ARTICLE_STATS,
    ARTICLE_VECTORS,
    DEVICE_VECTORS,
    SERVING_TABLES,
    Report,
    StateStore,
)
from dwellmap.sources.tables import open_events


def adopt(spark: SparkSession, tables: str, state: str) -> Report:
    """Initialize a new state store from the state tables found in a directory."""
    paths = {table: f"{tables}/{table.name}.parquet" for table in SERVING_TABLES}
    existing_paths = {
        table: path for table, path in paths.items() if filesystem.exists(spark, path)
    }
    StateStore(spark, state).adopt(existing_paths)
    return {"tables": [table.name for table in existing_paths]}


def import_documents(spark: SparkSession, export: Groups, state: str) -> Report:
    """Initialize a new state store from a document database's JSON Lines exports."""
    serving_tables = {table.name: table for table in SERVING_TABLES}
    if unknown := dict(export).keys() - serving_tables.keys():
        raise ValueError(
            f"An export must be of {', '.join(serving_tables)}, not of {sorted(unknown)}"
        )
    exports_by_table = {serving_tables[name]: path for name, path in export}
    return maintenance.import_documents(
        exports_by_table, StateStore(spark, state)
    ).report


def factorize_ratings(
    spark: SparkSession, run_time: datetime, events: str, state: str
) -> None:
    """Learn reader and article vectors from implicit ratings, and store them."""
    ratings = compute_implicit_ratings(open_events(spark, events).read())
    maintenance.factorize_ratings(ratings, StateStore(spark, state), run_time)


def refresh_segments(
    spark: SparkSession,
    run_time: datetime,
    state: str,
    segments: int = SEGMENTS,
    largest_first: bool = False,
) -> Report:
    """Derive segments from stored topic distributions and upsert new or changed assignments."""
    store = StateStore(spark, state)
    rule = AlignmentRule(largest_first)
    return maintenance.refresh_segments(store, run_time, segments, rule).report


def repair_stats(spark: SparkSession, run_time: datetime, state: str) -> Report:
    """Reset corrupt per-segment stats and republish scores for the affected items."""
    return maintenance.repair_stats(StateStore(spark, state), run_time).report


def publish_scores(spark: SparkSession, run_time: datetime, state: str) -> None:
    """Republish scores for all items from their stored per-segment stats."""
    maintenance.publish_scores(StateStore(spark, state), run_time)


def init_vectors(
    spark: SparkSession, run_time: datetime, events: str, state: str, seed: int = 1
) -> Report:
    """Ensure every device and item in the events has a valid stored vector."""
    events_df = with_item_id(open_events(spark, events).read())
    store = StateStore(spark, state)
    return {
        table.name: maintenance.init_vectors(
            events_df, table, store, run_time, seed=seed
        ).report
        for table in (DEVICE_VECTORS, ARTICLE_VECTORS)
    }


def add_popularity(
    spark: SparkSession, through: date, events: str, state: str
) -> Report:
    """Add unprocessed days to each article's running popularity totals."""
    store = StateStore(spark, state)
    return popularity.add_popularity_days(
        open_events(spark, events), store, through
    ).report


def export_stats(spark: SparkSession, state: str, output: str) -> None:
    """Export each item's per-segment stats as one JSON document for the serving store."""
    exports.export_stats_documents(StateStore(spark, state).read(ARTICLE_STATS), output)


def export_table(spark: SparkSession, table: str, state: str, output: str) -> None:
    """Export a state table's current rows as plain Parquet for downstream consumers."""
    StateStore(spark, state).read(TABLES[table]).write.parquet(output)
