"""Queries that run the training pipeline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellmap.operators.keyed import union_all
from dwellmap.operators.scores import with_score
from dwellmap.plans import experiments, training
from dwellmap.plans.cycle import run_cycle
from dwellmap.queries.common import (
    ARM_SEGMENTS,
    MAIN_COHORT,
    RUN_TIME,
    build_full_cleaner,
    build_light_cleaner,
    load_recent_activity,
)
from dwellmap.runtime import empty_dataframe
from dwellmap.sources.cohorts import read_cohort
from dwellmap.sources.state import ARTICLE_STATS, DEVICE_CLUSTERS, Snapshot
from dwellmap.sources.tables import Tables

_ASSIGNMENT_SCHEMA = """
    device_id string, device_index bigint, token_count bigint, mixture array<double>, topic int,
    cluster_no int, outcome string
"""
_MODEL_COLUMNS = ("token_count", "mixture", "topic", "cluster_no")


def _read_assignments(spark: SparkSession, run: Snapshot | None) -> DataFrame:
    """Return a run's device assignments, or an empty DataFrame if there was no training data."""
    return (
        run.output("assignments") if run else empty_dataframe(spark, _ASSIGNMENT_SCHEMA)
    )


def train_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on the main cohort and return topic mixtures, aligned segments and change flags."""
    tables = Tables(spark, folder)
    run = training.train_segments(
        load_recent_activity(tables),
        tables.cohort(MAIN_COHORT),
        build_full_cleaner(tables),
        tables.trial_state(),
    )
    changed_expr = "outcome != 'same' AS changed"
    return _read_assignments(spark, run).selectExpr(
        "device_id", *_MODEL_COLUMNS, changed_expr
    )


def train_segments_indexed(
    spark: SparkSession, folder: str, cohort_path: str | None = None
) -> DataFrame:
    """Train a cohort's soft and hard segments on above-mean dwell views and lightly cleaned text.

    The cohort is read from ``cohort_path`` if given and defaults to cohort "a" in ``folder``.
    """
    tables = Tables(spark, folder)
    cohort = read_cohort(spark, cohort_path) if cohort_path else tables.cohort("a")
    run = training.train_segments_indexed(
        load_recent_activity(tables),
        cohort,
        build_light_cleaner(tables),
        tables.trial_state(),
    )
    return _read_assignments(spark, run).select(
        "device_id", "device_index", *_MODEL_COLUMNS
    )


def train_experiment_arms(spark: SparkSession, folder: str) -> DataFrame:
    """Train both experiment arms on the same events and return their mixtures and segments."""
    tables = Tables(spark, folder)
    arms = [
        experiments.Arm(name, segment_count, tables.trial_state(), tables.cohort(name))
        for name, segment_count in ARM_SEGMENTS.items()
    ]
    runs = experiments.train_arms(
        load_recent_activity(tables), build_full_cleaner(tables), arms
    )
    return union_all(
        [
            _read_assignments(spark, run).select(
                lit(arm).alias("arm"), "device_id", *_MODEL_COLUMNS
            )
            for arm, run in runs.items()
        ]
    )


def train_score_retrain_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score and retrain over three hours, returning both segment assignments per device."""
    tables = Tables(spark, folder)
    store = tables.trial_state()
    steps = [
        ("train", RUN_TIME - timedelta(hours=3)),
        ("score", RUN_TIME - timedelta(minutes=90)),
        ("train", RUN_TIME),
    ]
    first_run, _, second_run = run_cycle(
        load_recent_activity(tables),
        tables.cohort(MAIN_COHORT),
        build_full_cleaner(tables),
        store,
        steps,
    )
    before, after = (
        _read_assignments(spark, run).selectExpr(
            "device_id", f"topic AS {prefix}_topic", f"cluster_no AS {prefix}_cluster"
        )
        for prefix, run in (("first", first_run), ("second", second_run))
    )
    update_times = store.read(DEVICE_CLUSTERS).select("device_id", "updated_at")
    return before.join(after, "device_id", "full").join(update_times, "device_id")


def rebuild_segment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild stats for the main cohort's engaged items without a model and return all stats."""
    tables = Tables(spark, folder)
    run = training.rebuild_segment_scores(
        load_recent_activity(tables), tables.cohort(MAIN_COHORT), tables.trial_state()
    )
    rebuilt_keys = run.output("rebuilt").selectExpr(
        "item_id", "cluster_no", "true AS rebuilt"
    )
    stats = with_score(run.read(ARTICLE_STATS))
    return stats.join(rebuilt_keys, ["item_id", "cluster_no"], "left").fillna(False)
