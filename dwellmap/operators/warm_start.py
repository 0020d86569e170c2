"""Warm-start a topic model from the stored segments to keep them stable across retraining.

With random initialization, two fits on nearly identical data merge different subjects, and a third
of readers change segment. However, the initial weights depend only on the seed and vocabulary size,
and each term index slightly favours one topic. A stored segment's characteristic terms are
therefore assigned indexes that all favour the same topic. The model, counts and optimizer are
unchanged, and training is free to move away from this initialization.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from dwellmap.functions.vectors import dominant_topic
from dwellmap.operators.corpus import Corpus, fit_vocabulary
from dwellmap.operators.segments import attach_cluster
from dwellmap.operators.topics import TopicSettings, init_weights
from dwellmap.runtime import materialize

# A term is characteristic of a segment if the segment's share of the term's occurrences exceeds
# its share of all reads by this margin.
MIN_EXCESS = 0.2

_NO_TOPIC = -1


def build_warm_start_vocabulary(
    corpus: Corpus, clusters: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Index the terms of ``Corpus.vocabulary`` so that topic 0 starts as the largest segment.

    Only the vocabulary, whose size is capped, is collected to the driver.
    """
    spark = clusters.sparkSession
    terms = _assign_seed_topics(corpus, clusters, settings.topic_count)
    terms = (
        fit_vocabulary(terms, settings.vocabulary_size).toArrow().sort_by("term_index")
    )
    seed_topics = terms["home"].to_numpy()
    indexes = np.arange(len(seed_topics), dtype=np.int32)
    if (seed_topics != _NO_TOPIC).any():
        indexes = _assign_term_indexes(
            seed_topics, init_weights(spark, len(seed_topics), settings)
        )
    indexed_terms = terms.select(["term", "total_count"]).append_column(
        "term_index", [indexes]
    )
    return materialize(spark.createDataFrame(indexed_terms).coalesce(1), "vocabulary")


def _assign_seed_topics(
    corpus: Corpus, clusters: DataFrame, topic_count: int
) -> DataFrame:
    """Return each term's ``total_count`` and seed topic (``home``), its segment's size rank."""
    # Avoid a broadcast join: ``clusters`` has a row for every reader ever seen, and although small
    # on disk, it is several times larger when broadcast.
    reads = attach_cluster(corpus.reads, clusters.hint("merge"), "left")
    reads = reads.groupBy("item_id", "cluster_no").agg(count("*").alias("n"))
    reads = materialize(reads, "segment-reads")
    sizes = (
        reads.where("cluster_no IS NOT NULL")
        .groupBy("cluster_no")
        .agg(F.sum("n").alias("n"))
    )
    sizes = dict(sizes.orderBy(desc("n"), "cluster_no").head(topic_count))
    cluster_cols = {cluster_no: f"in_{rank}" for rank, cluster_no in enumerate(sizes)}
    item_counts = reads.groupBy("item_id").agg(
        F.sum("n").alias("total_count"),
        *(
            expr(f"sum(if(cluster_no = {cluster_no}, n, 0)) {name}")
            for cluster_no, name in cluster_cols.items()
        ),
    )
    count_cols = item_counts.columns[1:]
    terms = corpus.items.join(item_counts, "item_id").withColumn(
        "term", explode("tokens")
    )
    terms = terms.groupBy("term").agg(*(F.sum(name).alias(name) for name in count_cols))
    clustered_count = sum(map(col, cluster_cols.values()))
    total_reads = sum(sizes.values())
    excess = [
        try_divide(cluster_cols[cluster_no], clustered_count) - n / total_reads
        for cluster_no, n in sizes.items()
    ]
    seed_topic = dominant_topic(array(lit(MIN_EXCESS), *excess)) + _NO_TOPIC
    return terms.select("term", "total_count", seed_topic.alias("home"))


def _assign_term_indexes(seed_topics: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Assign term indexes, giving earlier terms the indexes that most favour their seed topic."""
    top_topics = weights.argmax(axis=1)
    indexes = np.full(len(seed_topics), -1, np.int32)
    by_margin = np.argsort(weights.mean(axis=1) - weights.max(axis=1), kind="stable")
    for topic in range(weights.shape[1]):
        candidates = by_margin[top_topics[by_margin] == topic]
        terms = np.flatnonzero(seed_topics == topic)
        indexes[terms[: len(candidates)]] = candidates[: len(terms)]
    indexes[indexes < 0] = np.setdiff1d(np.arange(len(seed_topics)), indexes)
    return indexes
