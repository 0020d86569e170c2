"""Commands for topic modeling across all readers."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from dwellmap.cli.inputs import build_light_cleaner
from dwellmap.cli.options import SEGMENTS
from dwellmap.operators.corpus import Corpus
from dwellmap.operators.topics import TopicSettings, read_vocabulary
from dwellmap.plans import topics
from dwellmap.sources.cohorts import read_cohort
from dwellmap.sources.state import Report, StateStore
from dwellmap.sources.tables import open_catalog, open_events


def _load_corpus(
    spark: SparkSession, events: str, catalog: str, stop_words: str
) -> Corpus:
    return topics.build_engaged_corpus(
        open_events(spark, events).read(),
        open_catalog(spark, catalog),
        build_light_cleaner(spark, stop_words),
    )


def fit_vocabulary(
    spark: SparkSession, events: str, catalog: str, stop_words: str, vocabulary: str
) -> None:
    """Build a ranked vocabulary from all reader documents and save it for later model fits."""
    topics.save_vocabulary(_load_corpus(spark, events, catalog, stop_words), vocabulary)


def fit_topics(
    spark: SparkSession,
    events: str,
    catalog: str,
    stop_words: str,
    model: str,
    cohort: str | None = None,
    vocabulary: str | None = None,
    segments: int = SEGMENTS,
) -> None:
    """Fit a topic model on all readers or on one cohort, and save it."""
    corpus = _load_corpus(spark, events, catalog, stop_words)
    if cohort:
        corpus = corpus.of_cohort(read_cohort(spark, cohort))
    terms = read_vocabulary(spark, vocabulary) if vocabulary else None
    topics.fit_topics(corpus, model, TopicSettings(segments), terms)


def infer_readers(
    spark: SparkSession,
    run_time: datetime,
    events: str,
    catalog: str,
    stop_words: str,
    model: str,
    state: str,
    cohort: str | None = None,
) -> None:
    """Store reader topic distributions inferred by a saved model, optionally excluding a cohort."""
    corpus = _load_corpus(spark, events, catalog, stop_words)
    if cohort:
        corpus = corpus.outside_cohort(read_cohort(spark, cohort))
    topics.infer_readers(corpus, model, StateStore(spark, state), run_time)


def infer_articles(
    spark: SparkSession,
    run_time: datetime,
    catalog: str,
    stop_words: str,
    model: str,
    state: str,
) -> None:
    """Store topic distributions inferred by a saved model for all articles."""
    cleaner = build_light_cleaner(spark, stop_words)
    store = StateStore(spark, state)
    topics.infer_articles(open_catalog(spark, catalog), cleaner, model, store, run_time)


def compare_topics(
    spark: SparkSession,
    events: str,
    catalog: str,
    stop_words: str,
    cohort: str,
    candidates: Sequence[int] = (10, 14),
) -> Report:
    """Compare topic counts by segment cohesion and held-out perplexity outside a cohort."""
    corpus = _load_corpus(spark, events, catalog, stop_words)
    _, segments = topics.compare_topic_counts(corpus, candidates)
    perplexity_df = topics.compute_heldout_perplexity(
        corpus, read_cohort(spark, cohort), candidates
    )
    return {
        "segments": segments,
        "held_out": [row.asDict() for row in perplexity_df.collect()],
    }


def update_topics(
    spark: SparkSession,
    through: date,
    events: str,
    catalog: str,
    stop_words: str,
    state: str,
    segments: int = SEGMENTS,
) -> Report:
    """Incrementally update the topic model, one day at a time, in a dedicated state store."""
    daily_updates = topics.update_topics_daily(
        open_events(spark, events),
        open_catalog(spark, catalog),
        build_light_cleaner(spark, stop_words),
        StateStore(spark, state),
        through,
        TopicSettings(segments),
    )
    return {"days": list(daily_updates)}
