"""Shared steps for jobs that write to the state store."""

from datetime import datetime

from pyspark.sql import DataFrame

from dwellmap.operators import segments
from dwellmap.operators.log_entries import LogDigest
from dwellmap.operators.scores import UpdateTime, build_timestamped_scores
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    Report,
    Run,
)


def publish_cells(run: Run, cells: DataFrame, stamp: UpdateTime) -> None:
    """Replace all stats for the items in ``cells`` and upsert their timestamped score maps."""
    upserted_stats = run.upsert(ARTICLE_STATS, cells)
    run.upsert(ARTICLE_SCORES, build_timestamped_scores(upserted_stats, stamp))


def assign_segments(
    run: Run, topics: DataFrame, topic_count: int, rule: segments.AlignmentRule
) -> DataFrame:
    """Assign a stable ``cluster_no`` and an ``outcome`` to each device that has a ``topic``.

    Saves the result as the run output ``assignments`` and the topic-to-cluster map as ``mapping``.
    """
    # Use sort-merge joins: both sides have a row per reader, so neither is worth broadcasting.
    stored = run.read(DEVICE_CLUSTERS).hint("merge")
    mapping = run.keep(
        "mapping", segments.align_clusters(topics, stored, topic_count, rule)
    )
    assignments = segments.relabel_devices(topics, mapping)
    return run.keep("assignments", segments.compare_clusters(assignments, stored))


def publish_segments(run: Run, run_time: datetime) -> Report:
    """Upsert new or changed assignments from ``assign_segments`` and report mapping and churn."""
    assignments = run.output("assignments")
    run.upsert(DEVICE_CLUSTERS, segments.get_changed_assignments(assignments, run_time))
    return {
        "mapping": [
            topic.asDict() for topic in sorted(run.output("mapping").collect())
        ],
        "churn": segments.compute_cluster_churn(assignments).first().asDict(),
    }


def set_aside_faults(run: Run, digest: LogDigest) -> Report:
    """Save invalid lines and entries as the run output ``rejects`` and report outcome counts."""
    run.keep("rejects", digest.rejects())
    return {"log": digest.outcome_counts()}
