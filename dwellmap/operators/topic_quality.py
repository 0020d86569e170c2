"""Topic model evaluation metrics, used to choose the number of segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
)

from dwellmap.operators.corpus import Corpus
from dwellmap.operators.keyed import join_key_aggregates
from dwellmap.operators.sampling import split_views
from dwellmap.operators.topics import TopicModel
from dwellmap.runtime import materialize


def compute_document_norms(corpus: Corpus) -> DataFrame:
    """Materialize the Euclidean ``norm`` of the term counts for each device that has terms."""
    norm = expr("sqrt(sum(double(term_count) * term_count))").alias("norm")
    return materialize(corpus.documents().groupBy("device_id").agg(norm), "norms")


def cohesion(
    corpus: Corpus, norms: DataFrame, assignments: DataFrame, topic_count: int
) -> DataFrame:
    """Compute the cosine similarity of each device's term counts to its ``topic`` centroid.

    A document is the sum of its items, so its dot product with a topic's summed counts can be
    computed per item. Terms are therefore joined once per item rather than once per reader.
    ``norms`` is the output of ``compute_document_norms``.
    """
    topic_cols = [f"in_{topic}" for topic in range(topic_count)]
    sum_exprs = [F.sum(name).alias(name) for name in topic_cols]
    reads = corpus.reads.select("device_id", "item_id")
    reads = reads.join(assignments.select("device_id", "topic"), "device_id")
    read_counts = reads.groupBy("item_id").agg(
        *(
            expr(f"double(count_if(topic = {topic})) {name}")
            for topic, name in enumerate(topic_cols)
        )
    )
    term = explode("tokens").alias("term")
    centroids = (
        corpus.items.join(read_counts, "item_id")
        .select(term, *topic_cols)
        .groupBy("term")
    )
    centroids = materialize(centroids.agg(*sum_exprs), "centres")
    centroid_norms = centroids.selectExpr(
        *(f"sqrt(sum({name} * {name}))" for name in topic_cols)
    ).first()
    dot_products = (
        corpus.items.select("item_id", term).join(centroids, "term").groupBy("item_id")
    )
    devices = (
        join_key_aggregates(reads, dot_products.agg(*sum_exprs), "item_id")
        .groupBy("device_id", "topic")
        .agg(F.sum(get(array(*topic_cols), "topic")).alias("product"))
    )
    centroid_norm = get(lit(list(centroid_norms)).cast("array<double>"), "topic")
    cosine = least(col("product") / col("norm") / centroid_norm, lit(1.0))
    return devices.join(norms, "device_id").select(
        "device_id", "topic", cosine.alias("cohesion")
    )


def summarize_cohesion(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Return the device count and mean cohesion per topic, plus a total row with a null topic."""
    return scores.groupingSets(
        [[*group_cols, "topic"], [*group_cols]], *group_cols, "topic"
    ).agg(count("*").alias("device_count"), avg("cohesion").alias("mean_cohesion"))


class DocumentCompletionEvaluator:
    """Evaluates models by how well half of a reader's articles predicts the other half's tokens.

    Scoring the same tokens used to infer a mixture would always favour more topics. All models
    must share ``vocabulary``; out-of-vocabulary tokens are counted but cannot be scored.
    """

    def __init__(self, held_out: Corpus, vocabulary: DataFrame, seed: int = 1):
        splits = split_views(held_out.reads, 2, seed)
        observed, target = (
            held_out.with_reads(splits.where(col("chunk_no") == i)).device_vectors(
                vocabulary
            )
            for i in range(2)
        )
        (self._training_tokens,) = vocabulary.agg(F.sum("total_count")).first()
        self._shown = materialize(observed, "shown")
        self._hidden = materialize(target, "hidden")

    def perplexity(self, model: TopicModel) -> DataFrame:
        """Return one row with the model's ``perplexity`` and a unigram baseline; lower is better.

        Readers with no observed in-vocabulary tokens get a uniform topic mixture.
        """
        mixtures = (
            model.infer(self._shown)
            .where("known_tokens > 0")
            .select("device_id", "mixture")
        )
        # Safe to broadcast: the term-topic matrix is bounded by the maximum vocabulary size.
        terms = broadcast(model.term_table(normalized=True).drop("term"))
        # Unroll the sum over topics so that it uses codegen; a lambda would be interpreted per row.
        uniform_weight = lit(1 / len(model.prior))
        probability = sum(
            coalesce(col("mixture")[topic], uniform_weight) * col("weights")[topic]
            for topic in range(len(model.prior))
        )
        scored_terms = (
            self._hidden.join(mixtures, "device_id", "left")
            .selectExpr(
                "mixture",
                "inline(arrays_zip(term_indexes, term_counts)) AS (term_index, term_count)",
            )
            .join(terms, "term_index")
            .select(
                "term_count",
                probability.alias("chance"),
                (col("total_count") / lit(self._training_tokens)).alias("frequency"),
            )
        )
        unknown_counts = self._hidden.selectExpr(
            "token_count - known_tokens AS unknown_tokens"
        )
        return scored_terms.unionByName(
            unknown_counts, allowMissingColumns=True
        ).selectExpr(
            "count(unknown_tokens) AS device_count",
            "coalesce(sum(term_count), 0) AS scored_tokens",
            "coalesce(sum(unknown_tokens), 0) AS unknown_tokens",
            "exp(-sum(term_count * ln(chance)) / sum(term_count)) AS perplexity",
            "exp(-sum(term_count * ln(frequency)) / sum(term_count)) AS unigram_perplexity",
        )
