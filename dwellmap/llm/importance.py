"""Select documents similar to a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A hashed
bag-of-n-grams model is fitted to each of the target and raw corpora. A document's importance weight
is its likelihood ratio under the two models. Taking the top documents by log weight plus Gumbel
noise gives a weighted sample without replacement.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log, try_divide, zeroifnull

from dwellmap.functions.base import ColumnOrName
from dwellmap.functions.draws import uniform_draw
from dwellmap.llm.arrays import GOLDEN_GAMMA, Lists, mix64
from dwellmap.llm.batches import (
    map_text_partitions,
    apply_arrow_udf,
    struct_array,
    whole_text,
)
from dwellmap.llm.joins import broadcast_if_small
from dwellmap.llm.words import WORDS_AND_PUNCTUATION, Words
from dwellmap.operators.numbering import number_rows
from dwellmap.runtime import materialize, run_concurrently

BUCKET_BITS = 14

# Average pseudocount per bucket, used to smooth the target model towards the raw model.
PRIOR_PER_BUCKET = 1.0


def hashed_features(texts: pa.Array, bucket_bits: int) -> Lists:
    """Return the unigram and bigram hash buckets for each word or run of punctuation."""
    words = Words.of(texts, WORDS_AND_PUNCTUATION, lower_case=False)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    features = np.column_stack(
        [hashes, mix64(prev_hashes * GOLDEN_GAMMA + hashes)]
    ).ravel()
    features >>= np.uint64(64 - bucket_bits)
    return Lists(features.view(np.int64), 2 * words.bounds)


def feature_counts(documents: DataFrame, bucket_bits: int = BUCKET_BITS) -> np.ndarray:
    """Count features per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            features = hashed_features(batch["text"], bucket_bits)
            counts += np.bincount(features.values, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = map_text_partitions(
        documents.select("text"), count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    log_ratios: Broadcast
    bucket_bits: int

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
    ) -> "ImportanceModel":
        """Fit on all texts in both corpora. If the target has no text, all weights are 1."""
        target_counts, raw_counts = run_concurrently(
            raw.sparkSession,
            lambda: feature_counts(target, bucket_bits),
            lambda: feature_counts(raw, bucket_bits),
        )
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        smoothed_counts = target_counts + PRIOR_PER_BUCKET * len(raw_probs) * raw_probs
        log_ratios = np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)
        return cls(raw.sparkSession.sparkContext.broadcast(log_ratios), bucket_bits)

    def weigh(self, text: ColumnOrName) -> Column:
        """Return a struct of ``n_features`` and ``log_weight``. Both are 0 for empty text."""
        return_type = pa.struct({"n_features": pa.int64(), "log_weight": pa.float64()})
        return apply_arrow_udf(self._weigh, return_type, whole_text(text))

    def _weigh(self, texts: pa.Array) -> pa.StructArray:
        features = hashed_features(texts, self.bucket_bits)
        log_ratios = Lists(self.log_ratios.value.take(features.values), features.bounds)
        return struct_array(n_features=features.sizes, log_weight=log_ratios.sums())


def resample(
    documents: DataFrame, model: ImportanceModel, fraction: float, seed: int = 1
) -> DataFrame:
    """Sample a ``fraction`` of the documents with Gumbel top-k, rounding to a whole row count.

    Returns one row per document: doc_id, n_features, log_weight, ``score`` (log weight per
    feature), 1-based ``draw_rank`` and ``kept``. The noise is derived from a hash of the seed and
    the row, so sampling is deterministic. Texts with no words rank last. Duplicate rows get
    consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be from 0 to 1")
    gumbel_noise = -log(-log(uniform_draw(seed, "doc_id", "text")))
    weights = documents.select(
        "doc_id", model.weigh("text").alias("weight"), gumbel_noise.alias("noise")
    )
    weights = materialize(weights.select("doc_id", "weight.*", "noise"), "weights")
    sort_keys = [col("n_features") == 0, -(col("log_weight") + col("noise")), "doc_id"]
    return number_rows(weights, sort_keys, "draw_rank").select(
        "doc_id",
        "n_features",
        "log_weight",
        zeroifnull(try_divide("log_weight", "n_features")).alias("score"),
        "draw_rank",
        (col("draw_rank") <= round(fraction * weights.count())).alias("kept"),
    )


def select_by_quality(
    documents: DataFrame, labels: DataFrame, seed: int = 1
) -> DataFrame:
    """Run ``resample`` with the documents labelled ``quality`` 1 as the target corpus.

    The sampling fraction is the positive rate among labelled documents, or 1 if there are no
    labels. Null labels are ignored. If a document has multiple labels, the lowest is used.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        doc_labels.agg((F.min("quality") == 1).alias("good")), "labels"
    )
    positive_ids = broadcast_if_small(doc_labels.where("good").select("doc_id"))
    model = ImportanceModel.fit(
        documents.join(positive_ids, "doc_id", "left_semi"), documents
    )
    (fraction,) = doc_labels.select(
        coalesce(avg(col("good").cast("int")), lit(1.0))
    ).first()
    return resample(documents, model, fraction, seed)
