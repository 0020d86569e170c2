"""Topic-based article matching per segment, so that unscored (cold-start) items can be served."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    avg,
    col,
    collect_list,
    forall,
    get,
    inline,
    max_by,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from dwellmap.operators.segments import attach_cluster


def _is_mixture(col_name: str, topic_count: int) -> Column:
    in_range = forall(
        col_name, lambda weight: weight.isNotNull() & weight.between(0, 1)
    )
    return (array_size(col_name) == topic_count) & in_range & (array_max(col_name) > 0)


def compute_segment_centroids(
    vectors: DataFrame, clusters: DataFrame, topic_count: int
) -> DataFrame:
    """Compute each segment's ``centre`` as the mean of its devices' valid topic mixtures."""
    members = attach_cluster(
        vectors.where(_is_mixture("vector", topic_count)), clusters
    )
    means = [avg(get("vector", topic)) for topic in range(topic_count)]
    return members.groupBy("cluster_no").agg(array(means).alias("centre"))


def get_latest_mixtures(inferences: DataFrame, topic_count: int) -> DataFrame:
    """Return each item's latest inferred ``mixture``, dropping items where it is invalid."""
    latest = inferences.groupBy("item_id").agg(
        max_by("mixture", "inference_id").alias("mixture")
    )
    return latest.where(_is_mixture("mixture", topic_count))


def match_articles(
    centres: DataFrame,
    mixtures: DataFrame,
    reads: DataFrame,
    topic_count: int,
    length: int,
) -> DataFrame:
    """Return each segment's top ``length`` items by cosine similarity, excluding its ``reads``.

    There is only one centroid per segment, so all are attached to the items as a scalar subquery.
    Spark applies the rank limit within each task before the shuffle.
    """

    def dot(left: str, right: str) -> Column:
        return sum(get(left, topic) * get(right, topic) for topic in range(topic_count))

    norms = sqrt(dot("centre", "centre")) * sqrt(dot("mixture", "mixture"))
    candidates = (
        mixtures.withColumn("centres", centres.agg(collect_list(struct("*"))).scalar())
        .select("item_id", "mixture", inline("centres"))
        .withColumn("similarity", try_divide(dot("centre", "mixture"), norms))
        .join(
            reads.select("cluster_no", "item_id").distinct(),
            ["cluster_no", "item_id"],
            "anti",
        )
    )
    rank_window = Window.partitionBy("cluster_no").orderBy(
        -F.round("similarity", 9), "item_id"
    )
    rank = row_number().over(rank_window).alias("match_rank")
    ranked = candidates.select("cluster_no", rank, "item_id", "similarity")
    return ranked.where(col("match_rank") <= length)
