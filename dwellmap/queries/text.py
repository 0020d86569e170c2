"""Queries that tokenize articles and build per-device documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellmap.functions.dwell import dwell_weight
from dwellmap.operators import segment_terms, text
from dwellmap.operators.audience import cohort_members
from dwellmap.operators.catalog import get_item_texts
from dwellmap.operators.corpus import Corpus
from dwellmap.operators.keyed import join_key_aggregates
from dwellmap.plans.topics import save_vocabulary
from dwellmap.queries.common import (
    build_full_cleaner,
    build_light_cleaner,
    build_reader_corpus,
    load_recent_activity,
)
from dwellmap.runtime import new_scratch_path
from dwellmap.sources.state import DEVICE_CLUSTERS
from dwellmap.sources.tables import Tables


def article_words(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase and tokenize each article version, removing punctuation and stop words."""
    tables = Tables(spark, folder)
    texts = tables.catalog.select("hash_id", "title", "content")
    return text.article_words(texts, build_light_cleaner(tables).stop_list)


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every word in the catalog with its frequency, stem and lemma."""
    tables = Tables(spark, folder)
    return text.build_word_dictionary(
        text.compute_word_frequencies(tables.catalog), tables.lemma_forms
    )


def article_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's latest title and content as one array of stemmed, lemmatized tokens."""
    tables = Tables(spark, folder)
    return build_full_cleaner(tables).item_tokens(get_item_texts(tables.catalog))


def training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-device term counts used for training, for every cohort.

    A device whose engaged articles have no tokens gets one row with a null term.
    """
    tables = Tables(spark, folder)
    activity = load_recent_activity(tables)
    members = cohort_members(tables.cohort_listings).select("cohort", "device_id")
    engaged_views = join_key_aggregates(activity.engaged(members), members, "device_id")
    corpus = Corpus.build(
        engaged_views, activity.articles(), build_full_cleaner(tables)
    )
    empty_documents = corpus.wordless_devices("cohort").withColumn("term_count", lit(0))
    return corpus.documents("cohort").unionByName(
        empty_documents, allowMissingColumns=True
    )


def device_documents(
    spark: SparkSession, folder: str, clusters: DataFrame | None = None
) -> DataFrame:
    """Build a bag-of-words document for each device from the articles it engaged with.

    If ``clusters`` is given, return its members' documents in ``build_member_documents`` format.
    """
    corpus = build_reader_corpus(Tables(spark, folder))
    if clusters is None:
        return corpus.documents()
    return segment_terms.build_member_documents(corpus, clusters)


def dwell_weighted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build device documents with term counts weighted by each article's dwell time."""
    documents = build_reader_corpus(Tables(spark, folder)).documents(
        weight=dwell_weight("dwell")
    )
    return documents.withColumnRenamed("term_count", "weighted_count")


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Index the terms in all device documents by frequency and save them for later runs."""
    return save_vocabulary(
        build_reader_corpus(Tables(spark, folder)), new_scratch_path(spark, "terms")
    )


def device_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each engaged device's document as a sparse vector of raw term counts."""
    corpus = build_reader_corpus(Tables(spark, folder))
    vocabulary = corpus.vocabulary()
    return corpus.device_vectors(vocabulary).select(
        "device_id",
        lit(vocabulary.count()).alias("vector_size"),
        "term_indexes",
        "term_counts",
    )


def segment_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent terms in each stored segment, with their lift."""
    clusters = Tables(spark, folder).stored(DEVICE_CLUSTERS)
    documents = device_documents(spark, folder, clusters)
    return segment_terms.get_top_terms(documents, clusters=None, length=20)
