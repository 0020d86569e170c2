"""Incrementally update a topic model with new reads instead of refitting it.

The model is a table of ``term`` and ``weights``, the term's expected count in each topic. An update
decays those counts and adds the counts from new documents (streaming variational Bayes, Broderick
et al., 2013, with exponential forgetting). Topic ids are stable, and new terms join the vocabulary.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    transform,
    try_divide,
    zeroifnull,
)

from dwellmap.functions.vectors import vector_sum
from dwellmap.operators import variational
from dwellmap.operators.corpus import Corpus, fit_vocabulary
from dwellmap.operators.topics import TopicModel, TopicSettings
from dwellmap.runtime import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(variational)

# Fraction of the existing counts retained at each update.
RETENTION = 0.8


def model_to_topic_counts(model: TopicModel, settings: TopicSettings) -> DataFrame:
    """Convert a fitted model to the table of counts that ``update_topic_model`` expects."""
    counts = transform("weights", lambda w: greatest(w - settings.term_prior, lit(0.0)))
    return model.term_table(normalized=False).select("term", counts.alias("weights"))


def _decay_term_weights(
    topics: DataFrame, corpus: Corpus, settings: TopicSettings, retention: float
) -> DataFrame:
    """Return decayed ``weights`` and combined counts for all terms in the model or the corpus."""
    decayed_weights = coalesce(
        transform("weights", lambda weight: weight * retention),
        array_repeat(lit(0.0), settings.topic_count),
    )
    terms = (
        topics.join(corpus.term_totals(), "term", "full")
        .withColumn("weights", decayed_weights)
        .withColumn("total_count", zeroifnull("total_count") + vector_sum("weights"))
    )
    return materialize(terms, "terms")


def _compute_expected_counts(
    corpus: Corpus, vocabulary: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Compute the corpus's expected topic counts as ``weights``, per partition and ``term_index``.

    Only the term-topic matrix, bounded by the maximum vocabulary size, is collected and broadcast.
    """
    weights = (
        vocabulary.select("term_index", "weights")
        .toArrow()
        .sort_by("term_index")["weights"]
    )
    matrix = (
        weights.combine_chunks().flatten().to_numpy().reshape(-1, settings.topic_count)
    )
    exp_elog_beta_bc = vocabulary.sparkSession.sparkContext.broadcast(
        variational.exp_dirichlet_expectation(matrix + settings.term_prior, axis=0)
    )
    documents = corpus.device_vectors(vocabulary).where("known_tokens > 0")
    return documents.select("term_indexes", "term_counts").mapInArrow(
        lambda batches: variational.expected_counts(batches, exp_elog_beta_bc.value),
        "term_index int, weights array<double>",
    )


def update_topic_model(
    topics: DataFrame,
    corpus: Corpus,
    settings: TopicSettings,
    retention: float = RETENTION,
) -> tuple[DataFrame, int]:
    """Return the updated model and the number of rare terms dropped by the vocabulary limit."""
    terms = _decay_term_weights(topics, corpus, settings, retention)
    vocabulary = materialize(
        fit_vocabulary(terms, settings.vocabulary_size), "vocabulary"
    )
    new_counts = _compute_expected_counts(corpus, vocabulary, settings)
    sums_sql = ", ".join(
        f"sum(weights[{topic}])" for topic in range(settings.topic_count)
    )
    updated = (
        vocabulary.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("term_index")
        .agg(F.max("term").alias("term"), expr(f"array({sums_sql})").alias("weights"))
        .drop("term_index")
    )
    return updated, max(terms.count() - settings.vocabulary_size, 0)


def get_top_topic_terms(topics: DataFrame, top_n: int, *group_cols: str) -> DataFrame:
    """Return each topic's ``top_n`` terms, with their share of the topic total as ``weight``.

    Totals are aggregated separately so that each task shuffles only its own top terms.
    """
    key_cols = [*group_cols, "topic"]
    term_counts = topics.select(
        *group_cols, "term", posexplode("weights").alias("topic", "count")
    )
    topic_window = Window.partitionBy(*key_cols)
    rank = row_number().over(topic_window.orderBy(desc("count"), "term"))
    top_terms = term_counts.withColumn("term_rank", rank).where(
        col("term_rank") <= top_n
    )
    totals = term_counts.groupBy(*key_cols).agg(F.sum("count").alias("total"))
    weight = try_divide("count", F.max("total").over(topic_window))
    return (
        top_terms.unionByName(totals, allowMissingColumns=True)
        .select(*key_cols, "term_rank", "term", weight.alias("weight"))
        .where("term_rank IS NOT NULL")
    )
