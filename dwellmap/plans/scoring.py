"""Scoring jobs: merge raw views into the item-cluster stats (cells) and republish the scores."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellmap.functions.dwell import DWELL_CAP
from dwellmap.operators import cells
from dwellmap.operators.engagement import Prior
from dwellmap.operators.log_entries import SCORING_RANGE, LogDigest, digest_log
from dwellmap.operators.sampling import split_views
from dwellmap.operators.schedule import get_last_run_times, replay_contributions
from dwellmap.operators.scores import UpdateTime
from dwellmap.operators.segments import attach_cluster, resolve_clusters
from dwellmap.operators.views import restrict_to_items
from dwellmap.plans.publishing import publish_cells, set_aside_faults
from dwellmap.runtime import materialize, run_concurrently
from dwellmap.sources.calendar import ScoringSchedule
from dwellmap.sources.raw_log import LogSource
from dwellmap.sources.state import (
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    Report,
    Run,
    Snapshot,
    StateStore,
    timed_run_id,
)

# A backfill checkpoints its progress after this many scheduled runs.
RUNS_PER_BACKFILL_STEP = 48


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for aggregating views into item-cluster stats.

    ``assignment`` is ``stored`` to use the trained clusters where available, or ``hash`` to
    assign every device by hashing its ID. ``repair_all`` resets every corrupt cell of a viewed
    item rather than only the cells with new views.
    """

    cluster_count: int = 10
    assignment: Literal["stored", "hash"] = "stored"
    prior: Prior = cells.CELL_PRIOR
    dwell_cap: float = DWELL_CAP
    repair_all: bool = False

    def __post_init__(self) -> None:
        if self.cluster_count < 1:
            raise ValueError("cluster_count must be at least 1")
        if self.assignment not in ("stored", "hash"):
            raise ValueError(
                f"assignment must be 'stored' or 'hash', not {self.assignment!r}"
            )


def _assign_clusters(
    state: Snapshot, df: DataFrame, settings: ScoringSettings
) -> DataFrame:
    stored = state.read(DEVICE_CLUSTERS) if settings.assignment == "stored" else None
    return resolve_clusters(df, stored, settings.cluster_count)


def _save_additions(run: Run, contributions: DataFrame) -> DataFrame:
    return run.keep(
        "additions", cells.sum_contributions(contributions, *cells.CELL_KEY)
    )


def _read_affected_cells(run: Run, additions: DataFrame) -> DataFrame:
    """Read stats covering the items in ``additions``, scanning a patched table only once."""
    if len(run.folders(ARTICLE_STATS)) <= 1:
        return run.read(ARTICLE_STATS)
    return run.keep("earlier_cells", run.read(ARTICLE_STATS, additions))


def _add_to_cells(
    run: Run,
    stored: DataFrame,
    additions: DataFrame,
    stamp: UpdateTime,
    settings: ScoringSettings,
) -> None:
    updated = cells.accumulate_stats(
        stored, additions, settings.cluster_count, settings.prior, settings.repair_all
    )
    publish_cells(run, updated, stamp)


def merge_contributions(
    run: Run, contributions: DataFrame, stamp: UpdateTime, settings: ScoringSettings
) -> None:
    """Merge device contributions into the stored stats and republish the affected items.

    The per-cell increments are saved as the run output ``additions``.
    """
    additions = _save_additions(run, _assign_clusters(run, contributions, settings))
    _add_to_cells(run, run.read(ARTICLE_STATS, additions), additions, stamp, settings)


def build_scheduled_settings(
    settings: ScoringSettings,
    schedule: ScoringSchedule = ScoringSchedule(),
    all_items: bool = True,
) -> dict:
    """Build the settings that a rerun of a scheduled run must match, whichever job created it."""
    return {"settings": settings, "schedule": schedule, "all_items": all_items}


def digest_for_scoring(lines: DataFrame) -> LogDigest:
    """Parse log lines into a materialized digest of views and rejected records for scoring."""
    return LogDigest(materialize(digest_log(lines, SCORING_RANGE), "digest"))


def read_recent_lines(
    log: LogSource, run_time: datetime, schedule: ScoringSchedule = ScoringSchedule()
) -> DataFrame:
    """Read the log lines in a scheduled run's window that had landed by ``run_time``."""
    return log.read(schedule.recent_hours(run_time), landed_by=run_time)


def score_digest(
    run: Run,
    digest: LogDigest,
    run_time: datetime,
    settings: ScoringSettings,
    only_items: DataFrame | None = None,
) -> Report:
    """Merge a digest's views into the state, save rejected records and report batch metrics.

    The run outputs include ``additions``, ``rejects`` and ``views_per_device``.
    """
    views = (
        digest.views()
        if only_items is None
        else restrict_to_items(digest.views(), only_items)
    )
    per_device, log_report = run_concurrently(
        run.spark,
        lambda: run.keep(
            "views_per_device",
            _assign_clusters(run, cells.views_per_device(views), settings),
        ),
        partial(set_aside_faults, run, digest),
    )
    contributions = cells.compute_view_contributions(views, settings.dwell_cap)
    additions = _save_additions(run, attach_cluster(contributions, per_device))
    stored = _read_affected_cells(run, additions)
    metrics, _ = run_concurrently(
        run.spark,
        cells.compute_batch_metrics(per_device, additions, stored).first,
        partial(_add_to_cells, run, stored, additions, run_time, settings),
    )
    return log_report | metrics.asDict()


def score_articles(
    log: LogSource,
    store: StateStore,
    run_time: datetime,
    settings: ScoringSettings = ScoringSettings(),
    schedule: ScoringSchedule = ScoringSchedule(),
    only_items: DataFrame | None = None,
) -> Snapshot:
    """Merge views from recent hours into the stored stats. Idempotent per ``run_time``.

    All viewed items are scored unless restricted by ``only_items``. Consecutive run windows
    overlap, so a view is counted by every run that reads it; the streaming scorer counts it
    only once.
    """

    def score(run: Run) -> Report:
        digest = digest_for_scoring(read_recent_lines(log, run_time, schedule))
        return score_digest(run, digest, run_time, settings, only_items)

    run_settings = build_scheduled_settings(
        settings, schedule, all_items=only_items is None
    )
    return store.run_once(timed_run_id("score", run_time), score, settings=run_settings)


def preview_run(
    log: LogSource,
    store: StateStore,
    run_time: datetime,
    settings: ScoringSettings = ScoringSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return a scoring run's batch metrics and views per device without updating the state."""
    state = store.latest()
    views = digest_for_scoring(read_recent_lines(log, run_time)).views()
    per_device = _assign_clusters(state, cells.views_per_device(views), settings)
    batch_stats = cells.compute_item_cluster_stats(
        _assign_clusters(state, views, settings)
    )
    return (
        cells.compute_batch_metrics(per_device, batch_stats, state.read(ARTICLE_STATS)),
        per_device,
    )


def score_cold_start(
    log: LogSource, store: StateStore, run_time: datetime, cluster_count: int = 10
) -> Snapshot:
    """Bootstrap a store's scores from the full log, assigning readers to clusters by hash.

    Fails if the store already has stats, to avoid double-counting the log.
    """
    settings = ScoringSettings(cluster_count, assignment="hash")

    def score(run: Run) -> Report:
        if not run.read(ARTICLE_STATS).isEmpty():
            raise ValueError(f"{store.root} is already in use")
        return score_digest(run, digest_for_scoring(log.read()), run_time, settings)

    return store.run_once("cold-start", score, settings=settings)


def score_in_chunks(
    lines: DataFrame,
    store: StateStore,
    run_time: datetime,
    chunk_count: int,
    settings: ScoringSettings = ScoringSettings(),
    seed: int = 1,
) -> Snapshot:
    """Score a backlog in random chunks, committing after each; the result matches a single pass.

    The split is persisted first, so an interrupted job resumes from the first incomplete chunk
    of the same views, even if more lines have arrived since.
    """
    backlog_id = timed_run_id("backlog", run_time)

    def split_backlog(run: Run) -> Report:
        digest = digest_for_scoring(lines)
        run.keep("views", split_views(digest.views(), chunk_count, seed), ["chunk_no"])
        return set_aside_faults(run, digest) | {"chunk_count": chunk_count}

    def merge_chunk(run: Run, chunk_no: int) -> None:
        chunk = backlog.output("views").where(col("chunk_no") == chunk_no)
        contributions = cells.compute_view_contributions(chunk, settings.dwell_cap)
        merge_contributions(run, contributions, run_time, settings)

    state = backlog = store.run_once(backlog_id, split_backlog, settings=settings)
    for chunk_no in range(backlog.report["chunk_count"]):
        state = store.run_once(
            f"{backlog_id}-{chunk_no}", partial(merge_chunk, chunk_no=chunk_no)
        )
    return state


def backfill_scoring_runs(
    log: LogSource,
    store: StateStore,
    start_time: datetime,
    end_time: datetime,
    settings: ScoringSettings = ScoringSettings(),
    schedule: ScoringSchedule = ScoringSchedule(),
    runs_per_step: int = RUNS_PER_BACKFILL_STEP,
) -> Snapshot:
    """Backfill the missing scheduled runs from ``start_time`` to ``end_time``.

    Stats and timestamped scores match running ``score_articles`` at each scheduled time,
    including window overlaps. Increments are commutative, so multiple runs are computed in one
    pass over their hourly partitions and committed together.
    """
    run_numbers_by_id = {
        timed_run_id("score", schedule.run_time(run_number)): run_number
        for run_number in schedule.run_numbers(start_time, end_time)
    }

    def replay(run: Run, runs: list[int]) -> Report:
        run_times = [schedule.run_time(run_number) for run_number in runs]
        hours = {
            hour for run_time in run_times for hour in schedule.recent_hours(run_time)
        }
        lines = log.read(sorted(hours), landed_by=run_times[-1])
        contributions = replay_contributions(lines, schedule, runs, settings.dwell_cap)
        contributions = materialize(contributions, "contributions")
        merge_contributions(
            run, contributions, get_last_run_times(contributions, schedule), settings
        )
        return {"run_count": len(runs)}

    pending_ids = store.unfinished(list(run_numbers_by_id))
    for offset in range(0, len(pending_ids), runs_per_step):
        run_ids = pending_ids[offset : offset + runs_per_step]
        replay_step = partial(
            replay, runs=[run_numbers_by_id[run_id] for run_id in run_ids]
        )
        store.run_once(
            run_ids[-1],
            replay_step,
            run_ids[:-1],
            build_scheduled_settings(settings, schedule),
        )
    return store.latest()
