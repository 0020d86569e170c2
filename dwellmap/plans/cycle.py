"""The production cycle: sequential training and scoring runs against a shared state store."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from dwellmap.operators.text import TextCleaner
from dwellmap.operators.topics import TopicSettings
from dwellmap.plans.scoring import ScoringSettings, score_articles
from dwellmap.plans.training import RecentActivity, train_segments
from dwellmap.sources.state import Snapshot, StateStore

Step = tuple[Literal["train", "score"], datetime]


def run_cycle(
    activity: RecentActivity,
    cohort: DataFrame,
    cleaner: TextCleaner,
    store: StateStore,
    steps: Sequence[Step],
    settings: TopicSettings = TopicSettings(),
) -> list[Snapshot | None]:
    """Run the steps in order, each using the previous state and ``activity`` as of its run time.

    Returns the snapshot after each step, or None for a training step with no training data.
    Completed steps are skipped, so repeating an interrupted call resumes from the first
    incomplete step.
    """

    def train(run_time: datetime) -> Snapshot | None:
        return train_segments(
            replace(activity, run_time=run_time), cohort, cleaner, store, settings
        )

    def score(run_time: datetime) -> Snapshot:
        return score_articles(
            activity.log, store, run_time, ScoringSettings(settings.topic_count)
        )

    jobs = {"train": train, "score": score}
    if unknown_jobs := {job for job, _ in steps} - jobs.keys():
        raise ValueError(f"A step must be train or score, not {sorted(unknown_jobs)}")
    return [jobs[job](run_time) for job, run_time in steps]
