"""Term frequencies and top terms for each reader segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from dwellmap.operators.corpus import Corpus
from dwellmap.operators.keyed import distinct_keys
from dwellmap.operators.segments import attach_cluster
from dwellmap.runtime import materialize


def build_member_documents(corpus: Corpus, clusters: DataFrame) -> DataFrame:
    """Build a document per row of ``clusters``, keyed by ``cluster_no`` and a ``member`` number.

    Clusters are joined to the reads because the documents have many times more rows. The numeric
    surrogate key is cheaper to shuffle and group by than an id, and keeps duplicate devices apart.
    """
    members = attach_cluster(distinct_keys(corpus.reads, "device_id"), clusters)
    members = materialize(
        members.withColumn("member", monotonically_increasing_id()), "members"
    )
    reads = corpus.reads.join(members, "device_id")
    reads = materialize(
        reads.selectExpr("cluster_no", "member AS device_id", "item_id"), "reads"
    )
    return (
        corpus.with_reads(reads)
        .documents("cluster_no")
        .withColumnRenamed("device_id", "member")
    )


def compute_term_frequencies(documents: DataFrame, *group_by: str) -> DataFrame:
    """Compute each term's ``total_count`` and document frequency (``device_count``)."""
    return documents.groupBy(*group_by, "term").agg(
        F.sum("term_count").alias("total_count"), count("*").alias("device_count")
    )


def get_top_terms(
    documents: DataFrame, clusters: DataFrame | None, length: int
) -> DataFrame:
    """Return each cluster's ``length`` most frequent terms.

    ``lift`` is the term's relative frequency in the cluster divided by that across all clusters.
    ``clusters`` may be None if the documents have ``cluster_no`` (see ``build_member_documents``).
    """
    if clusters is not None:
        documents = attach_cluster(documents, clusters)
    counts = materialize(compute_term_frequencies(documents, "cluster_no"), "usage")
    total_words = counts.agg(F.sum("total_count")).first()[0]
    by_cluster = counts.groupBy("cluster_no").agg(
        F.sum("total_count").alias("cluster_words")
    )
    by_term = counts.groupBy("term").agg(
        (F.sum("total_count") / lit(total_words)).alias("share")
    )
    rank_window = Window.partitionBy("cluster_no").orderBy(desc("total_count"), "term")
    return (
        counts.withColumn("term_rank", row_number().over(rank_window))
        .where(col("term_rank") <= length)
        .join(by_term, "term")
        .join(by_cluster, "cluster_no")
        .selectExpr(
            "cluster_no",
            "term_rank",
            "term",
            "total_count AS term_count",
            "device_count",
            "total_count / cluster_words / share AS lift",
        )
    )
