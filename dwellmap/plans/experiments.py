"""Experiment arms: multiple configurations run on the same events with isolated state."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from dwellmap.operators.keyed import union_all
from dwellmap.operators.text import TextCleaner
from dwellmap.operators.topics import TopicSettings
from dwellmap.plans import scoring, training
from dwellmap.runtime import empty_dataframe, materialize, run_concurrently
from dwellmap.sources.raw_log import LogSource
from dwellmap.sources.state import Snapshot, StateStore, timed_run_id

logger = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Arm:
    """An experiment arm's segment count, state store and cohort (required only for training)."""

    name: str
    segment_count: int
    store: StateStore
    cohort: DataFrame | None = None


class ArmsFailedError(RuntimeError):
    """Raised when one or more arms fail. The other arms have completed and are skipped on rerun."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"arm {name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def _run_arms(arms: Sequence[Arm], job: Callable[[Arm], Outcome]) -> dict[str, Outcome]:
    """Run a job for all arms concurrently; a failure in one does not stop the others."""
    results: dict[str, Outcome] = {}
    errors: dict[str, Exception] = {}

    def run_arm(arm: Arm) -> None:
        try:
            results[arm.name] = job(arm)
        except Exception as error:
            logger.exception("Arm %s failed", arm.name)
            errors[arm.name] = error

    run_concurrently(arms[0].store.spark, *(partial(run_arm, arm) for arm in arms))
    if errors:
        raise ArmsFailedError(errors) from next(iter(errors.values()))
    return {arm.name: results[arm.name] for arm in arms}


def _validate_arms(arms: Sequence[Arm]) -> None:
    names = {arm.name for arm in arms}
    roots = {arm.store.root for arm in arms}
    if not arms or len(names) < len(arms) or len(roots) < len(arms):
        raise ValueError(
            "Give at least one arm, and each its own name and state location"
        )


def _union_cohorts(arms: Sequence[Arm]) -> DataFrame:
    """Union all cohorts' devices. Skip a cohort without ``device_id`` so only its own arm fails."""
    cohort_dfs = [
        arm.cohort.select("device_id")
        for arm in arms
        if "device_id" in arm.cohort.columns
    ]
    return union_all(
        [empty_dataframe(arms[0].store.spark, "device_id string"), *cohort_dfs]
    )


def train_arms(
    activity: training.RecentActivity,
    cleaner: TextCleaner,
    arms: Sequence[Arm],
    settings: TopicSettings = TopicSettings(),
) -> dict[str, Snapshot | None]:
    """Run ``train_segments`` for each arm, reading the events once for all of them."""
    _validate_arms(arms)
    if any(arm.cohort is None for arm in arms):
        raise ValueError("Every arm needs a cohort to be trained")
    engaged = materialize(activity.engaged(_union_cohorts(arms)), "engaged")

    def train(arm: Arm) -> Snapshot:
        arm_settings = replace(settings, topic_count=arm.segment_count)
        return training.train_segments(
            activity, arm.cohort, cleaner, arm.store, arm_settings, engaged=engaged
        )

    return _run_arms(arms, train)


def score_arms(
    log: LogSource,
    arms: Sequence[Arm],
    run_time: datetime,
    settings: scoring.ScoringSettings = scoring.ScoringSettings(),
) -> dict[str, Snapshot]:
    """Run ``score_articles`` for each arm, parsing the log once for all of them."""
    _validate_arms(arms)
    digest = scoring.digest_for_scoring(scoring.read_recent_lines(log, run_time))

    def score(arm: Arm) -> Snapshot:
        arm_settings = replace(settings, cluster_count=arm.segment_count)
        return arm.store.run_once(
            timed_run_id("score", run_time),
            lambda run: scoring.score_digest(run, digest, run_time, arm_settings),
            settings=scoring.build_scheduled_settings(arm_settings),
        )

    return _run_arms(arms, score)
