"""Interest topics: online latent Dirichlet allocation (LDA) over reader documents.

Follows Hoffman, Blei and Bach (2010). Documents stay on the executors; the driver holds only the
term-topic matrix, which is bounded by the vocabulary size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    zeroifnull,
)

from dwellmap import filesystem
from dwellmap.functions.vectors import dominant_topic
from dwellmap.operators import topic_passes, variational
from dwellmap.operators.corpus import VOCABULARY_SIZE, Corpus
from dwellmap.runtime import materialize


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for fitting a topic model.

    The number of ``passes`` is independent of corpus size. Each pass is a corpus-sized sample with
    replacement, so about one document in three million is missed by all fifteen. Spark's default
    ``learning_offset`` of 1024 would barely change the topics in so few steps.
    """

    topic_count: int = 10
    seed: int = 1
    vocabulary_size: int = VOCABULARY_SIZE
    passes: int = 15
    learning_offset: float = 1.0
    learning_decay: float = 0.51
    term_prior: float = 0.1


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary that was saved on its own or with a model."""
    return spark.read.schema("term string, total_count bigint, term_index int").parquet(
        path
    )


def init_weights(
    spark: SparkSession, vocabulary_size: int, settings: TopicSettings
) -> np.ndarray:
    """Return the initial term-topic matrix, using Spark ML's random initialization for the seed."""
    zeros = array_to_vector(array_repeat(col("id").cast("double"), vocabulary_size))
    dummy_df = spark.range(1, numPartitions=1).select(zeros.alias("features"))
    estimator = LDA(
        k=settings.topic_count, seed=settings.seed, optimizer="online", maxIter=0
    )
    return estimator.fit(dummy_df).topicsMatrix().toArray()


def _update_prior(
    prior: np.ndarray, mean_log_mixture: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, provided it stays positive."""

    def trigamma(values: np.ndarray) -> np.ndarray:
        delta = variational.digamma(values * 1.0001) - variational.digamma(
            values * 0.9999
        )
        return delta / (0.0002 * values)

    gradient = mean_log_mixture - variational.dirichlet_expectation(prior, axis=0)
    curvature = trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(prior.sum())
    )
    updated_prior = prior + rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A fitted topic model and the vocabulary that its term indexes refer to.

    ``weights`` holds the term-topic pseudo-counts, and ``prior`` is the document-topic prior.
    """

    weights: np.ndarray
    prior: np.ndarray
    vocabulary: DataFrame

    def features(self, count_vectors: DataFrame) -> DataFrame:
        """Materialize count vectors over this model's vocabulary for use with ``infer``."""
        return materialize(count_vectors, "features")

    def infer(self, features: DataFrame) -> DataFrame:
        """Infer each document's ``mixture`` (zeros if no term is known) and dominant ``topic``."""
        sc = features.sparkSession.sparkContext
        prior = self.prior
        term_odds_bc = sc.broadcast(variational.compute_term_odds(self.weights))
        passthrough_df = features.drop("term_indexes", "term_counts")
        mixtures = features.mapInArrow(
            lambda batches: (
                variational.with_mixtures(b, term_odds_bc.value, prior) for b in batches
            ),
            passthrough_df.withColumn(
                "mixture", lit(None).cast("array<double>")
            ).schema,
        )
        return mixtures.withColumn("topic", dominant_topic("mixture"))

    def term_weights(self) -> DataFrame:
        """Return each term's probability (``weight``) and ``term_rank`` within each topic."""
        exploded_weights = posexplode("weights").alias("topic", "weight")
        weights = self.term_table(normalized=True).select("term", exploded_weights)
        rank_window = Window.partitionBy("topic").orderBy(desc("weight"), "term")
        return weights.select(
            "topic", "term", "weight", row_number().over(rank_window).alias("term_rank")
        )

    def term_table(self, normalized: bool) -> DataFrame:
        """Return the vocabulary with per-topic ``weights``, as probabilities or pseudo-counts."""
        matrix = self.weights / self.weights.sum(axis=0) if normalized else self.weights
        return self.vocabulary.join(self._rows(matrix), "term_index")

    def save(self, path: str) -> None:
        """Write the model and its vocabulary to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self._rows(self.weights).write.parquet(f"{path}/weights")
        self._rows(self.prior[None]).select("weights").write.parquet(f"{path}/prior")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by ``save``, or a Spark ML model in ``lda`` with its vocabulary."""
        vocabulary = read_vocabulary(spark, f"{path}/vocabulary")
        if filesystem.exists(spark, f"{path}/lda"):
            lda = LocalLDAModel.load(f"{path}/lda")
            prior = lda.estimatedDocConcentration().toArray()
            return cls(lda.topicsMatrix().toArray(), prior, vocabulary)
        prior = np.array(spark.read.parquet(f"{path}/prior").first().weights)
        table = spark.read.parquet(f"{path}/weights").toArrow().sort_by("term_index")
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        return cls(weights.reshape(-1, len(prior)), prior, vocabulary)

    def _rows(self, matrix: np.ndarray) -> DataFrame:
        indexes = np.arange(len(matrix), dtype=np.int32)
        table = pa.table(
            {"term_index": indexes, "weights": variational.to_arrow_lists(matrix)}
        )
        return self.vocabulary.sparkSession.createDataFrame(table)


@dataclass(frozen=True)
class TrainingSet:
    """A vectorized corpus with one feature vector per device, reusable across fits."""

    vocabulary: DataFrame
    features: DataFrame

    @classmethod
    def build(
        cls, corpus: Corpus, vocabulary_size: int = VOCABULARY_SIZE
    ) -> "TrainingSet":
        """Fit a vocabulary on the corpus and build each device's count vector."""
        return cls.over(corpus, corpus.vocabulary(vocabulary_size))

    @classmethod
    def over(cls, corpus: Corpus, vocabulary: DataFrame) -> "TrainingSet":
        """Build each device's count vector using an existing vocabulary."""
        return cls(
            vocabulary, materialize(corpus.device_vectors(vocabulary), "features")
        )

    def fit(self, settings: TopicSettings = TopicSettings()) -> TopicModel:
        """Fit a topic model to the raw term counts. If there are none, return an untrained model.

        A device that reads everything, such as a crawler, fits no well-defined topic. The term
        prior is therefore raised, if needed, so that its total mass matches the longest document.
        """
        documents = self.features.where("known_tokens > 0")
        document_count, max_tokens = documents.agg(
            count("*"), zeroifnull(F.max("known_tokens"))
        ).first()
        vocabulary_size = max(self.vocabulary.count(), 1)
        weights = init_weights(documents.sparkSession, vocabulary_size, settings)
        prior = np.full(settings.topic_count, 1 / settings.topic_count)
        if document_count == 0 or settings.passes == 0:
            return TopicModel(weights, prior, self.vocabulary)
        term_prior = max(settings.term_prior, max_tokens / weights.size)
        documents = topic_passes.with_sample_counts(
            documents, document_count, settings.passes, settings.seed
        )
        weight_store = topic_passes.create_weight_store(documents.sparkSession, weights)
        with topic_passes.packed(documents, document_count) as blocks:
            for pass_index in range(settings.passes):
                learning_rate = (
                    settings.learning_offset + pass_index + 1
                ) ** -settings.learning_decay
                update_fn = partial(
                    variational.blend, rate=learning_rate, term_prior=term_prior
                )
                sample_size, log_mixture_sums = weight_store.learn(
                    blocks, pass_index, prior, update_fn
                )
                if sample_size:
                    prior = _update_prior(
                        prior, log_mixture_sums / sample_size, learning_rate
                    )
        return TopicModel(weight_store.collect(), prior, self.vocabulary)
