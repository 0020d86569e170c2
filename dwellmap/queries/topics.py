"""Queries that fit, evaluate and apply topic models of device documents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellmap.operators.keyed import union_all
from dwellmap.operators.topic_updates import get_top_topic_terms
from dwellmap.plans import topics
from dwellmap.queries.common import (
    ARM_SEGMENTS,
    LOOKBACK_START,
    MAIN_COHORT,
    RUN_TIME,
    build_light_cleaner,
    build_reader_corpus,
)
from dwellmap.runtime import empty_dataframe, new_scratch_path
from dwellmap.sources.events import CachedEventSource
from dwellmap.sources.tables import Tables

TOPIC_COUNTS = sorted(ARM_SEGMENTS.values())


def fit_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 10-topic model on all devices and return each term's weight and rank per topic."""
    corpus = build_reader_corpus(Tables(spark, folder))
    return topics.fit_topics(corpus, new_scratch_path(spark, "model")).term_weights()


def infer_new_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on the main cohort, then infer topic mixtures for all other devices."""
    tables = Tables(spark, folder)
    corpus = build_reader_corpus(tables)
    cohort = tables.cohort(MAIN_COHORT)
    model_path = new_scratch_path(spark, "model")
    topics.fit_topics(corpus.of_cohort(cohort), model_path)
    inference_corpus = corpus.outside_cohort(cohort)
    run = topics.infer_readers(
        inference_corpus, model_path, tables.trial_state(), RUN_TIME
    )
    return run.output("mixtures").drop("token_count")


def infer_article_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each item's mixture of device topics, so unread items can be matched to a segment."""
    tables = Tables(spark, folder)
    model_path = new_scratch_path(spark, "model")
    topics.fit_topics(build_reader_corpus(tables), model_path)
    run = topics.infer_articles(
        tables.catalog,
        build_light_cleaner(tables),
        model_path,
        tables.trial_state(),
        RUN_TIME,
    )
    return run.output("mixtures").drop("token_count")


def compare_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's segment cohesion under the 10-topic and 14-topic models."""
    cohesions, _ = topics.compare_topic_counts(
        build_reader_corpus(Tables(spark, folder)), TOPIC_COUNTS
    )
    return cohesions


def heldout_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the perplexity of the main cohort's 10- and 14-topic models on all other devices."""
    tables = Tables(spark, folder)
    corpus = build_reader_corpus(tables)
    cohort = tables.cohort(MAIN_COHORT)
    return topics.compute_heldout_perplexity(corpus, cohort, TOPIC_COUNTS)


def update_topics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Update the model incrementally and return each topic's top 20 terms per day.

    The first run fits the model on all events before the lookback window. The second resumes from
    the saved model and applies each subsequent day in order.
    """
    tables = Tables(spark, folder)
    events = CachedEventSource(tables.events)
    cleaner = build_light_cleaner(tables)
    store = tables.empty_state()
    models = {}
    for end_date in (LOOKBACK_START.date() - timedelta(days=1), *events.days()[-1:]):
        models |= topics.update_topics_daily(
            events, tables.catalog, cleaner, store, end_date
        )
    empty_model = empty_dataframe(
        spark, "term string, weights array<double>, folder_day date"
    )
    daily_models = [
        model.withColumn("folder_day", lit(day)) for day, model in models.items()
    ]
    return get_top_topic_terms(
        union_all([empty_model, *daily_models]), 20, "folder_day"
    )
