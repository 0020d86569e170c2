"""Commands that train segments."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from dwellmap.cli.inputs import build_full_cleaner, build_light_cleaner
from dwellmap.cli.options import SEGMENTS, Groups
from dwellmap.operators.segments import AlignmentRule
from dwellmap.operators.topics import TopicSettings
from dwellmap.plans import experiments, training
from dwellmap.plans.cycle import run_cycle
from dwellmap.sources.cohorts import read_cohort
from dwellmap.sources.state import Report, Snapshot, StateStore
from dwellmap.sources.tables import open_catalog, open_events, open_log


def _load_recent_reading(
    spark: SparkSession,
    events: str,
    log: str,
    catalog: str,
    run_time: datetime,
    outages: Sequence[date],
) -> training.RecentActivity:
    sources = (
        open_events(spark, events),
        open_log(spark, log),
        open_catalog(spark, catalog),
    )
    return training.RecentActivity(*sources, run_time, outages=outages)


def _get_run_report(run: Snapshot | None) -> Report:
    return run.report if run else {"stopped": "the cohort has no engaged view"}


def train(
    spark: SparkSession,
    run_time: datetime,
    events: str,
    log: str,
    catalog: str,
    stop_words: str,
    cohort: str,
    state: str,
    lemma_forms: str | None = None,
    segments: int = SEGMENTS,
    outages: Sequence[date] = (),
    indexed: bool = False,
    largest_first: bool = False,
) -> Report:
    """Retrain a cohort's segments on the last three days plus today, and republish scores."""
    if indexed:
        job = training.train_segments_indexed
        cleaner = build_light_cleaner(spark, stop_words)
    else:
        job = training.train_segments
        cleaner = build_full_cleaner(spark, stop_words, lemma_forms)
    activity = _load_recent_reading(spark, events, log, catalog, run_time, outages)
    devices = read_cohort(spark, cohort)
    store = StateStore(spark, state)
    settings = TopicSettings(segments)
    rule = AlignmentRule(largest_first)
    return _get_run_report(job(activity, devices, cleaner, store, settings, rule))


def train_arms(
    spark: SparkSession,
    run_time: datetime,
    events: str,
    log: str,
    catalog: str,
    stop_words: str,
    arm: Groups,
    device_list: Groups,
    lemma_forms: str | None = None,
    outages: Sequence[date] = (),
) -> Report:
    """Train experiment arms on the same events, matching each arm to a device list by name."""
    cohorts = {name: read_cohort(spark, path) for name, path in device_list}
    arms = [
        experiments.Arm(
            name, int(segments), StateStore(spark, state), cohorts.get(name)
        )
        for name, segments, state in arm
    ]
    activity = _load_recent_reading(spark, events, log, catalog, run_time, outages)
    runs = experiments.train_arms(
        activity, build_full_cleaner(spark, stop_words, lemma_forms), arms
    )
    return {name: _get_run_report(run) for name, run in runs.items()}


def cycle(
    spark: SparkSession,
    step: Groups,
    events: str,
    log: str,
    catalog: str,
    stop_words: str,
    cohort: str,
    state: str,
    lemma_forms: str | None = None,
    segments: int = SEGMENTS,
    outages: Sequence[date] = (),
) -> Report:
    """Run training and scoring steps in order, resuming from the first incomplete step."""
    steps = [(job, datetime.fromisoformat(run_time)) for job, run_time in step]
    runs = run_cycle(
        _load_recent_reading(spark, events, log, catalog, steps[0][1], outages),
        read_cohort(spark, cohort),
        build_full_cleaner(spark, stop_words, lemma_forms),
        StateStore(spark, state),
        steps,
        TopicSettings(segments),
    )
    return {
        " ".join(step_args): _get_run_report(run) for step_args, run in zip(step, runs)
    }


def rebuild_scores(
    spark: SparkSession,
    run_time: datetime,
    events: str,
    log: str,
    catalog: str,
    cohort: str,
    state: str,
    outages: Sequence[date] = (),
) -> Report:
    """Recompute scores from a cohort's engaged views and the stored segments."""
    activity = _load_recent_reading(spark, events, log, catalog, run_time, outages)
    devices = read_cohort(spark, cohort)
    store = StateStore(spark, state)
    return training.rebuild_segment_scores(activity, devices, store).report
