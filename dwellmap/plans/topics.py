"""Jobs that fit, apply, evaluate and incrementally update a topic model of all readers."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dwellmap.operators import topic_quality, topic_updates
from dwellmap.operators.catalog import get_item_texts
from dwellmap.operators.corpus import (
    VOCABULARY_SIZE,
    Corpus,
    fit_vocabulary,
    vectorize_items,
)
from dwellmap.operators.engagement import engaged_views
from dwellmap.operators.keyed import union_all
from dwellmap.operators.segment_terms import compute_term_frequencies
from dwellmap.operators.text import TextCleaner
from dwellmap.operators.topics import TopicModel, TopicSettings, TrainingSet
from dwellmap.operators.views import extract_views
from dwellmap.runtime import materialize, run_concurrently, write_table
from dwellmap.sources.events import EventSource
from dwellmap.sources.state import (
    ARTICLE_VECTORS,
    DEVICE_VECTORS,
    Report,
    Run,
    Snapshot,
    StateStore,
    StateTable,
    timed_run_id,
)

logger = logging.getLogger(__name__)


def build_engaged_corpus(
    events: DataFrame, catalog: DataFrame, cleaner: TextCleaner, *group_cols: str
) -> Corpus:
    """Build a corpus of reader documents from the engaged views in processed events."""
    return Corpus.build(
        engaged_views(extract_views(events, *group_cols), *group_cols), catalog, cleaner
    )


def save_vocabulary(
    corpus: Corpus, path: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary on the corpus and write it to a new table with per-term device counts."""
    terms = fit_vocabulary(compute_term_frequencies(corpus.documents()), size)
    return write_table(
        terms.select("term", "term_index", "total_count", "device_count"), path
    )


def fit_topics(
    corpus: Corpus,
    path: str,
    settings: TopicSettings = TopicSettings(),
    vocabulary: DataFrame | None = None,
) -> TopicModel:
    """Fit a model using the given or corpus-derived vocabulary and save both to a new directory."""
    if vocabulary is None:
        vocabulary = corpus.vocabulary(settings.vocabulary_size)
    model = TrainingSet.over(corpus, vocabulary).fit(settings)
    model.save(path)
    return model


def _store_mixtures(
    run: Run, table: StateTable, model: TopicModel, vectors: DataFrame
) -> None:
    mixtures = run.keep("mixtures", model.infer(model.features(vectors)))
    run.upsert(table, mixtures.withColumnRenamed("mixture", "vector"))


def infer_readers(
    corpus: Corpus, model_path: str, store: StateStore, run_time: datetime
) -> Snapshot:
    """Use a saved model to infer and upsert a topic mixture for each reader with a document.

    The mixtures and their assigned topics are saved as the run output ``mixtures``.
    """

    def infer(run: Run) -> None:
        model = TopicModel.load(run.spark, model_path)
        vectors = corpus.device_vectors(model.vocabulary).where("token_count > 0")
        _store_mixtures(run, DEVICE_VECTORS, model, vectors)

    return store.run_once(timed_run_id("infer-readers", run_time), infer)


def infer_articles(
    catalog: DataFrame,
    cleaner: TextCleaner,
    model_path: str,
    store: StateStore,
    run_time: datetime,
) -> Snapshot:
    """Use a saved model to infer and upsert a topic mixture for each item, including unread ones.

    The mixtures and their assigned topics are saved as the run output ``mixtures``.
    """

    def infer(run: Run) -> None:
        model = TopicModel.load(run.spark, model_path)
        tokens = cleaner.item_tokens(get_item_texts(catalog))
        vectors = vectorize_items(tokens, model.vocabulary)
        _store_mixtures(run, ARTICLE_VECTORS, model, vectors)

    return store.run_once(timed_run_id("infer-articles", run_time), infer)


def _union_by_topic_count(results: dict[int, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(lit(count).alias("topic_count"), "*")
            for count, df in results.items()
        ]
    )


def compare_topic_counts(
    corpus: Corpus,
    topic_counts: Sequence[int],
    settings: TopicSettings = TopicSettings(),
) -> tuple[DataFrame, list[Report]]:
    """Fit one model per topic count on the same readers and measure reader-topic cohesion.

    Returns each reader's topic and cohesion per topic count, and a report with the size and mean
    cohesion of each segment. Report entries with topic None summarize a whole model.
    """
    training_set = TrainingSet.build(corpus, settings.vocabulary_size)
    norms = topic_quality.compute_document_norms(corpus)

    def evaluate(topic_count: int) -> DataFrame:
        model = training_set.fit(replace(settings, topic_count=topic_count))
        topics = materialize(model.infer(training_set.features), "topics")
        return materialize(
            topic_quality.cohesion(corpus, norms, topics, topic_count), "cohesion"
        )

    results = run_concurrently(
        norms.sparkSession, *(partial(evaluate, n) for n in topic_counts)
    )
    cohesion_df = _union_by_topic_count(dict(zip(topic_counts, results)))
    summary = topic_quality.summarize_cohesion(cohesion_df, "topic_count")
    report = [
        segment.asDict()
        for segment in summary.orderBy("topic_count", "topic").collect()
    ]
    logger.info("Segments by topic count: %s", report)
    return cohesion_df, report


def compute_heldout_perplexity(
    corpus: Corpus,
    cohort: DataFrame,
    topic_counts: Sequence[int],
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit one model per topic count on a cohort and measure perplexity on all other readers."""
    train_corpus = corpus.of_cohort(cohort)
    heldout_corpus = corpus.outside_cohort(cohort)
    training_set = TrainingSet.build(train_corpus, settings.vocabulary_size)
    evaluator, *models = run_concurrently(
        cohort.sparkSession,
        partial(
            topic_quality.DocumentCompletionEvaluator,
            heldout_corpus,
            training_set.vocabulary,
            settings.seed,
        ),
        *(
            partial(training_set.fit, replace(settings, topic_count=n))
            for n in topic_counts
        ),
    )
    return _union_by_topic_count(
        dict(zip(topic_counts, map(evaluator.perplexity, models)))
    )


def _save_topics(
    store: StateStore, run_ids: Sequence[str], topics: DataFrame, report: Report
) -> DataFrame:
    """Commit a model as the store's latest, mark the runs complete and return the saved model."""

    def save(run: Run) -> Report:
        run.keep("topics", topics)
        return report

    return store.run_once(run_ids[-1], save, also_covers=run_ids[:-1]).output("topics")


def update_topics_daily(
    events: EventSource,
    catalog: DataFrame,
    cleaner: TextCleaner,
    store: StateStore,
    end_date: date,
    settings: TopicSettings = TopicSettings(),
    retention: float = topic_updates.RETENTION,
) -> dict[date, DataFrame]:
    """Incrementally update the model through ``end_date``. ``store`` must hold only this model.

    If the store is empty, an initial model is fitted on all activity so far. Later calls apply the
    engaged views of each unprocessed day in turn, including late-arriving days. The model is saved
    after every day, so an interrupted job resumes from the next one. Each day reports the
    ``dropped_terms`` that exceeded the vocabulary size limit. Returns the saved models by day.
    """
    days_by_run_id = {f"topics-{day}": day for day in events.days() if day <= end_date}
    pending = {
        run_id: days_by_run_id[run_id]
        for run_id in store.unfinished(list(days_by_run_id))
    }
    new_events = events.read(list(pending.values()))
    snapshot = store.latest()
    report = {"topic_count": settings.topic_count}
    if not snapshot.manifest:
        corpus = build_engaged_corpus(new_events, catalog, cleaner)
        training_set = TrainingSet.build(corpus, settings.vocabulary_size)
        if training_set.vocabulary.isEmpty():
            return {}
        topics = topic_updates.model_to_topic_counts(
            training_set.fit(settings), settings
        )
        return {end_date: _save_topics(store, list(pending), topics, report)}
    if snapshot.report.get("topic_count") != settings.topic_count:
        raise ValueError(
            f"{store.root} holds no model with {settings.topic_count} topics"
        )

    corpus = build_engaged_corpus(new_events, catalog, cleaner, "folder_day")
    topics, models = snapshot.output("topics"), {}
    for run_id, day in pending.items():
        daily_corpus = corpus.with_reads(corpus.reads.where(col("folder_day") == day))
        updated, dropped_terms = topic_updates.update_topic_model(
            topics, daily_corpus, settings, retention
        )
        report["dropped_terms"] = dropped_terms
        topics = models[day] = _save_topics(store, [run_id], updated, report)
    return models
