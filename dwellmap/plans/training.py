"""Training pipeline: build reader segments and refresh article scores from recent activity."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from dwellmap.functions.ids import is_present
from dwellmap.functions.times import as_utc
from dwellmap.operators import views as view_ops
from dwellmap.operators.catalog import Market, filter_eligible_versions
from dwellmap.operators.cells import compute_item_cluster_stats
from dwellmap.operators.corpus import Corpus, clean_items
from dwellmap.operators.engagement import engaged_views, filter_interested_views
from dwellmap.operators.keyed import distinct_keys
from dwellmap.operators.log_entries import TRAINING_RANGE, LogDigest, digest_log
from dwellmap.operators.numbering import decode_ids, build_dense_index, encode_ids
from dwellmap.operators.segments import AlignmentRule, attach_cluster
from dwellmap.operators.text import TextCleaner
from dwellmap.operators.topics import TopicSettings, TrainingSet
from dwellmap.operators.warm_start import build_warm_start_vocabulary
from dwellmap.plans import publishing
from dwellmap.runtime import materialize, run_concurrently
from dwellmap.sources.calendar import resolve_scan_days, hours_of_day, lookback_days
from dwellmap.sources.events import EventSource
from dwellmap.sources.raw_log import LogSource
from dwellmap.sources.state import (
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
    Report,
    Run,
    Snapshot,
    StateStore,
    timed_run_id,
)

logger = logging.getLogger(__name__)

# Number of full days of history used for training, in addition to the run date.
LOOKBACK_DAYS = 3


class _NoTrainingDataError(Exception):
    """Raised to abort a run when the cohort has no views to train on."""


@dataclass(frozen=True)
class RecentActivity:
    """Input data for a training run, with all time windows derived from ``run_time``.

    Full days are read from processed events, excluding ``outages``. The run date has not been
    processed yet, so it is read from the raw log. Expensive results are computed lazily, once.
    """

    events: EventSource
    log: LogSource
    catalog: DataFrame
    run_time: datetime
    lookback: int = LOOKBACK_DAYS
    outages: Collection[date] = ()
    market: Market = Market()

    @property
    def today(self) -> date:
        return as_utc(self.run_time).date()

    @property
    def full_days(self) -> list[date]:
        return resolve_scan_days(
            lookback_days(self.today, self.lookback), self.today, 0, self.outages
        )

    def articles(self, lookback: int | None = None) -> DataFrame:
        """Return the eligible article versions in the lookback window, with their ``item_id``."""
        since = self.run_time - timedelta(
            days=self.lookback if lookback is None else lookback
        )
        eligible = filter_eligible_versions(
            self.catalog, since, self.run_time, self.market
        )
        return view_ops.with_item_id(eligible)

    @cached_property
    def digest(self) -> LogDigest:
        """Digest of the run date's log lines that had landed by the run time."""
        lines = self.log.read(hours_of_day(self.today), landed_by=self.run_time)
        return LogDigest(materialize(digest_log(lines, TRAINING_RANGE), "digest"))

    def item_ids(self, lookback: int | None = None) -> DataFrame:
        """Return eligible item IDs, materialized so Spark knows if it can filter a scan by them."""
        return materialize(
            distinct_keys(self.articles(lookback), "item_id"), "eligible"
        )

    def views(self) -> DataFrame:
        """Return views of eligible items from both the ``history`` and ``today`` sources."""
        history = view_ops.extract_history_views(self.events.read(self.full_days))
        digest, eligible_ids = run_concurrently(
            self.catalog.sparkSession, lambda: self.digest, self.item_ids
        )
        return view_ops.restrict_to_items(
            view_ops.union_views(history, digest.views()), eligible_ids
        )

    def returning_views(self, days_ago: int = 7) -> DataFrame:
        """Return views from devices that were also active ``days_ago`` days before the run."""
        prior_events = self.events.read([self.today - timedelta(days=days_ago)])
        return view_ops.restrict_to_returning(
            self.views(), prior_events, self.item_ids(days_ago)
        )

    def engaged(self, cohort: DataFrame | None = None) -> DataFrame:
        """Return engaged views, optionally for one cohort. Mean dwell always uses all readers."""
        views = self.views()
        cohort_views = (
            None if cohort is None else view_ops.restrict_to_cohort(views, cohort)
        )
        return engaged_views(views, among=cohort_views).select(
            "device_id", "item_id", "dwell"
        )


def _build_corpus(
    reading: RecentActivity, select_views: Callable[[], DataFrame], cleaner: TextCleaner
) -> Corpus:
    """Build a corpus from the selected views, reading events and cleaning articles concurrently."""
    reads, items = run_concurrently(
        reading.catalog.sparkSession,
        lambda: materialize(select_views(), "reads"),
        lambda: clean_items(reading.articles(), cleaner),
    )
    if reads.isEmpty():
        raise _NoTrainingDataError
    return Corpus(reads, items)


def _build_run_settings(
    reading: RecentActivity, cohort: DataFrame, **extra_settings: object
) -> dict:
    """Return the settings a rerun must match, identifying the cohort by a device ID checksum."""
    members = distinct_keys(cohort.where(is_present("device_id")), "device_id")
    (checksum,) = members.select(bit_xor(xxhash64("device_id"))).first()
    days = [day.isoformat() for day in reading.full_days]
    return {
        "cohort": checksum,
        "days": days,
        "market": reading.market,
        **extra_settings,
    }


def _train_once(
    store: StateStore, run_id: str, train: Callable[[Run], Report], choices: dict
) -> Snapshot | None:
    try:
        return store.run_once(run_id, train, settings=choices)
    except _NoTrainingDataError:
        logger.warning(
            "Stopped %s without writing: the cohort has no engaged view", run_id
        )
        return None


def _fit_mixtures(
    corpus: Corpus, vocabulary: DataFrame, settings: TopicSettings
) -> DataFrame:
    training_set = TrainingSet.over(corpus, vocabulary)
    return training_set.fit(settings).infer(training_set.features)


def _publish(
    run: Run,
    reading: RecentActivity,
    reads: DataFrame,
    mixtures: DataFrame,
    topic_count: int,
    rule: AlignmentRule,
) -> Report:
    """Write topic mixtures, changed cluster assignments, and stats and scores for viewed items."""
    mixtures = materialize(mixtures, "mixtures")
    assignments = publishing.assign_segments(run, mixtures, topic_count, rule)
    stats = compute_item_cluster_stats(attach_cluster(reads, assignments))
    segment_report, log_report, *_ = run_concurrently(
        run.spark,
        partial(publishing.publish_segments, run, reading.run_time),
        partial(publishing.set_aside_faults, run, reading.digest),
        partial(publishing.publish_cells, run, stats, reading.run_time),
        partial(
            run.upsert, DEVICE_VECTORS, mixtures.withColumnRenamed("mixture", "vector")
        ),
    )
    assigned_topics = {entry["topic"] for entry in segment_report["mapping"]}
    return (
        segment_report
        | log_report
        | {"empty_topics": sorted({*range(topic_count)} - assigned_topics)}
    )


def train_segments(
    reading: RecentActivity,
    cohort: DataFrame,
    cleaner: TextCleaner,
    store: StateStore,
    settings: TopicSettings = TopicSettings(),
    rule: AlignmentRule = AlignmentRule(),
    engaged: DataFrame | None = None,
) -> Snapshot | None:
    """Segment a cohort by fitting a topic model to its engaged views. Idempotent per run time.

    The model is warm-started from the stored segments, and its topic IDs are aligned with them.
    Item-cluster stats for the engaged items are rebuilt from the cohort's engaged views. The run
    saves each device's mixture, topic and cluster as ``assignments``, and reports topics with no
    assigned devices as ``empty_topics``. Returns None without writing if the cohort has no engaged
    views.

    Pass ``engaged`` to reuse engaged views precomputed for multiple cohorts.
    """

    def select_views() -> DataFrame:
        if engaged is None:
            return reading.engaged(cohort)
        return view_ops.restrict_to_cohort(engaged, cohort)

    def train(run: Run) -> Report:
        corpus = _build_corpus(reading, select_views, cleaner)
        vocabulary = build_warm_start_vocabulary(
            corpus, run.read(DEVICE_CLUSTERS), settings
        )
        mixtures = _fit_mixtures(corpus, vocabulary, settings)
        return _publish(
            run, reading, corpus.reads, mixtures, settings.topic_count, rule
        )

    run_settings = _build_run_settings(reading, cohort, settings=settings, rule=rule)
    return _train_once(
        store, timed_run_id("train", reading.run_time), train, run_settings
    )


def train_segments_indexed(
    reading: RecentActivity,
    cohort: DataFrame,
    cleaner: TextCleaner,
    store: StateStore,
    settings: TopicSettings = TopicSettings(),
    rule: AlignmentRule = AlignmentRule(),
) -> Snapshot | None:
    """Train like ``train_segments``, but on all views above their article's unsmoothed mean dwell.

    This selects several times as many views, so IDs are encoded as dense integers before building
    documents. The run also saves both ID mappings, as ``device_index`` and ``item_index``.
    """
    index_to_id_cols = {"device_index": "device_id", "item_index": "item_id"}

    def encode(df: DataFrame, *indexes: DataFrame) -> DataFrame:
        return materialize(
            encode_ids(df, *indexes).withColumnsRenamed(index_to_id_cols), "encoded"
        )

    def train(run: Run) -> Report:
        views = materialize(reading.views(), "views")
        training_views = view_ops.restrict_to_cohort(
            filter_interested_views(views), cohort
        )
        corpus = _build_corpus(reading, lambda: training_views, cleaner)
        device_index, item_index = run_concurrently(
            run.spark,
            lambda: run.keep(
                "device_index", build_dense_index(views, "device_id", "device_index")
            ),
            lambda: run.keep(
                "item_index", build_dense_index(views, "item_id", "item_index")
            ),
        )
        # Sort-merge join: the indexes cover all devices and items, so they are the larger side.
        device_index = device_index.hint("merge")
        item_index = item_index.hint("merge")
        encoded_reads, encoded_items = run_concurrently(
            run.spark,
            partial(encode, corpus.reads, device_index, item_index),
            partial(encode, corpus.items, item_index),
        )
        vocabulary = build_warm_start_vocabulary(
            corpus, run.read(DEVICE_CLUSTERS), settings
        )
        encoded_mixtures = _fit_mixtures(
            Corpus(encoded_reads, encoded_items), vocabulary, settings
        )
        mixtures = decode_ids(
            encoded_mixtures.withColumnRenamed("device_id", "device_index"),
            device_index,
        )
        return _publish(
            run, reading, corpus.reads, mixtures, settings.topic_count, rule
        )

    run_settings = _build_run_settings(reading, cohort, settings=settings, rule=rule)
    return _train_once(
        store, timed_run_id("train-indexed", reading.run_time), train, run_settings
    )


def rebuild_segment_scores(
    reading: RecentActivity, cohort: DataFrame, store: StateStore
) -> Snapshot:
    """Rebuild item-cluster stats for engaged items from the stored segments, without retraining.

    Devices without a stored segment are excluded. The run saves the new stats as ``rebuilt``.
    """

    def rebuild(run: Run) -> Report:
        reads = reading.engaged(cohort)
        stats = compute_item_cluster_stats(
            attach_cluster(reads, run.read(DEVICE_CLUSTERS))
        )
        publishing.publish_cells(run, run.keep("rebuilt", stats), reading.run_time)
        return publishing.set_aside_faults(run, reading.digest)

    run_id = timed_run_id("rebuild", reading.run_time)
    return store.run_once(
        run_id, rebuild, settings=_build_run_settings(reading, cohort)
    )
