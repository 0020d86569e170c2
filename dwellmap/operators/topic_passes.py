"""Run one training pass of online LDA as a Spark job.

Documents are packed into blocks once. In each pass, tasks run the E-step on their blocks, and a
shuffle sums the sufficient statistics by slice. A small term-topic matrix is then collected and
broadcast for the next pass. A large one is kept as a table in shared storage, which tasks read and
update, and is collected only after training finishes.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from dwellmap.operators import variational
from dwellmap.operators.keyed import union_all
from dwellmap.runtime import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(variational)

# Spark samples per partition, and rounding depends on which documents share a block. Both partition
# counts therefore depend only on the data, so a seed gives the same model on any cluster.
_MIN_DRAW_PARTITIONS = 8
_DOCUMENTS_PER_DRAW = 20_000
_DOCUMENTS_PER_PARTITION = 2_000

_NUMBERS_PER_SLICE = 1 << 16

# Matrices with more elements than this (1 MB per pass) are not collected between passes.
_BROADCAST_NUMBERS = 1 << 18

# Computes new weights element-wise from the current weights and a pass's expected counts.
WeightUpdateFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _partition_by_device(df: DataFrame, count: int) -> DataFrame:
    """Repartition by ``device_id``, with the partition count sized for ``count`` documents."""
    return df.repartition(math.ceil(count / _DOCUMENTS_PER_PARTITION), "device_id")


def with_sample_counts(
    documents: DataFrame, count: int, passes: int, seed: int
) -> DataFrame:
    """Add ``draws``, the number of times each of the ``count`` documents is sampled in each pass.

    Each pass is a corpus-sized sample with replacement, matching Spark ML's LDA for the same seed.
    Sample counts are attached in the single shuffle that ``packed`` already needs; a join would
    broadcast one row per document or shuffle all documents twice.
    """
    num_partitions = max(_MIN_DRAW_PARTITIONS, math.ceil(count / _DOCUMENTS_PER_DRAW))
    ids = documents.select(col("device_id").alias("drawn"))
    ids = (
        ids.repartition(num_partitions, "drawn").sortWithinPartitions("drawn").persist()
    )
    rng = documents.sparkSession._jvm.java.util.Random(seed)
    seeds = [rng.nextLong() for _ in range(2 * passes)][1::2]
    samples = [
        ids.sample(True, 1.0, seeds[i]).withColumn("turn", lit(i))
        for i in range(passes)
    ]
    pass_counts = array(*(count_if(col("turn") == i) for i in range(passes)))
    try:
        counts_df = materialize(
            union_all(samples).groupBy("drawn").agg(pass_counts.alias("draws")), "draws"
        )
    finally:
        ids.unpersist()
    combined = documents.unionByName(
        counts_df.toDF("device_id", "times"), allowMissingColumns=True
    )
    sample_counts = first("times", ignorenulls=True).over(
        Window.partitionBy("device_id")
    )
    combined = _partition_by_device(combined, count).withColumn("draws", sample_counts)
    return combined.where("times IS NULL AND draws IS NOT NULL").drop("times")


@contextmanager
def packed(documents: DataFrame, count: int) -> Iterator[DataFrame]:
    """Pack ``count`` documents from ``with_sample_counts`` into disk-persisted block rows."""

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indexes, terms, counts in variational.blocks(batch):
                sample_counts = batch["draws"].take(row_indexes).flatten().to_numpy()
                yield pa.record_batch(
                    {
                        "documents": [len(row_indexes)],
                        "terms": [terms.astype(np.int32).tobytes()],
                        "counts": [counts.astype(np.float32).tobytes()],
                        "draws": [sample_counts.astype(np.uint8).tobytes()],
                    }
                )

    blocks = (
        _partition_by_device(
            documents.select("device_id", "term_indexes", "term_counts", "draws"), count
        )
        .sortWithinPartitions("device_id")
        .mapInArrow(
            pack_blocks, "documents long, terms binary, counts binary, draws binary"
        )
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Each task allocates a full matrix, so limit the task count to the available parallelism.
        yield blocks.coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    finally:
        blocks.unpersist()


def run_pass(
    blocks: DataFrame, pass_index: int, weights: np.ndarray, prior: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return one pass's sample size, summed E[log mixture] and expected term-topic counts."""
    sc = blocks.sparkSession.sparkContext
    header_size = 1 + len(prior)
    term_odds_bc = sc.broadcast(
        variational.compute_term_odds(weights).astype(np.float32)
    )

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        stats = variational.compute_sufficient_stats(
            rows, pass_index, term_odds_bc.value, prior
        )
        for offset in range(0, len(stats), _NUMBERS_PER_SLICE):
            chunk = stats[offset : offset + _NUMBERS_PER_SLICE]
            yield pa.record_batch({"start": [offset], "sums": [chunk.tobytes()]})

    def sum_partials(partials: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(chunk.as_buffer()) for chunk in partials["sums"])
        return pa.table(
            {
                "start": partials["start"][:1],
                "sums": [sums.astype(np.float32).tobytes()],
            }
        )

    schema = "start long, sums binary"
    slices = (
        blocks.mapInArrow(run_e_step, schema)
        .groupBy("start")
        .applyInArrow(sum_partials, schema)
    )
    try:
        stats_bytes = b"".join(chunk for _, chunk in sorted(slices.collect()))
    finally:
        term_odds_bc.destroy()
    stats = np.frombuffer(stats_bytes, np.float32).astype(np.float64)
    return stats[0], stats[1:header_size], stats[header_size:].reshape(len(prior), -1).T


class BroadcastWeights:
    """Training weights stored as an array on the driver and broadcast for each pass."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights

    def learn(
        self,
        blocks: DataFrame,
        pass_index: int,
        prior: np.ndarray,
        update_fn: WeightUpdateFn,
    ) -> tuple[float, np.ndarray]:
        """Update the weights from one pass and return its sample size and summed E[log mixture]."""
        sample_size, log_mixture_sums, counts = run_pass(
            blocks, pass_index, self._weights, prior
        )
        if sample_size:
            self._weights = update_fn(self._weights, counts)
        return sample_size, log_mixture_sums

    def collect(self) -> np.ndarray:
        """Return the term-topic matrix."""
        return self._weights


class StoredWeights:
    """Training weights stored as a table of slices that each pass reads and rewrites."""

    def __init__(self, spark: SparkSession, weights: np.ndarray):
        flat_weights = weights.T.ravel()
        offsets = range(0, weights.size, _NUMBERS_PER_SLICE)
        chunks = [
            flat_weights[offset : offset + _NUMBERS_PER_SLICE].tobytes()
            for offset in offsets
        ]
        slices = spark.createDataFrame(pa.table({"start": offsets, "weights": chunks}))
        self._slices = materialize(slices, "weights")
        self._starts = offsets
        self._topic_count = weights.shape[1]

    def learn(
        self,
        blocks: DataFrame,
        pass_index: int,
        prior: np.ndarray,
        update_fn: WeightUpdateFn,
    ) -> tuple[float, np.ndarray]:
        """Update the weights from one pass and return its sample size and summed E[log mixture]."""
        offsets = self._starts

        def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            leading_rows = list(itertools.islice(rows, len(offsets) + 1))
            if not leading_rows:
                return
            slices = {offset.as_py(): chunk for offset, chunk, *_ in leading_rows}
            flat_weights = np.concatenate(
                [np.frombuffer(slices[offset].as_buffer()) for offset in offsets]
            )
            term_odds = variational.compute_term_odds(
                flat_weights.reshape(len(prior), -1).T
            ).astype(np.float32)
            block_rows = (
                row[2:]
                for row in itertools.chain(leading_rows, rows)
                if not row[0].is_valid
            )
            stats = variational.compute_sufficient_stats(
                block_rows, pass_index, term_odds, prior
            )
            header = stats[: 1 + len(prior)].tobytes()
            counts = stats[1 + len(prior) :]
            for offset in offsets:
                chunk = counts[offset : offset + offsets.step].tobytes()
                yield pa.record_batch(
                    {"start": [offset], "head": [header], "counts": [chunk]}
                )

        def sum_partials(partials: pa.ChunkedArray, size: int) -> np.ndarray:
            sums = sum(
                (np.frombuffer(chunk.as_buffer()) for chunk in partials), np.zeros(size)
            )
            # Match the rounding in ``run_pass`` so that both weight stores produce the same model.
            return sums.astype(np.float32).astype(np.float64)

        def update_slice(current: pa.Table, partials: pa.Table) -> pa.Table:
            weights = np.frombuffer(current["weights"][0].as_buffer())
            header = sum_partials(partials["head"], 1 + len(prior))
            if header[0]:
                weights = update_fn(
                    weights, sum_partials(partials["counts"], len(weights))
                )
            return pa.table(
                {
                    "start": current["start"],
                    "weights": [weights.tobytes()],
                    "head": [header],
                }
            )

        partials = self._ahead_of(blocks).mapInArrow(
            run_e_step, "start long, head binary, counts binary"
        )
        cogrouped = self._slices.groupBy("start").cogroup(partials.groupBy("start"))
        updated = cogrouped.applyInArrow(
            update_slice, "start long, weights binary, head array<double>"
        )
        updated = materialize(updated, "weights")
        self._slices, (sample_size, *log_mixture_sums) = (
            updated.drop("head"),
            updated.select("head").first().head,
        )
        return sample_size, np.array(log_mixture_sums)

    def collect(self) -> np.ndarray:
        """Collect the term-topic matrix to the driver."""
        chunks = [np.frombuffer(chunk) for _, chunk in sorted(self._slices.collect())]
        return np.concatenate(chunks).reshape(self._topic_count, -1).T

    def _ahead_of(self, blocks: DataFrame) -> DataFrame:
        """Start each partition with all weight slices and its first block, then its other blocks.

        Each task reads the slices itself, so blocks are not shuffled. Slices join only to the first
        block of a partition, while a null placeholder row joins to every block.
        """
        placeholder = blocks.sparkSession.range(1, numPartitions=1).drop("id")
        slices = self._slices.unionByName(
            placeholder, allowMissingColumns=True
        ).coalesce(1)
        # The lower 33 bits of this id are the row number within the partition.
        flagged = blocks.withColumn(
            "is_first", monotonically_increasing_id() % (1 << 33) == 0
        )
        is_block = isnull("start")
        joined = flagged.join(
            slices.hint("shuffle_replicate_nl"), col("is_first") | is_block
        )
        block_cols = (when(is_block, col(name)).alias(name) for name in blocks.columns)
        return joined.select("start", "weights", *block_cols)


def create_weight_store(
    spark: SparkSession, weights: np.ndarray
) -> BroadcastWeights | StoredWeights:
    """Create a broadcast or table-backed store for the initial weights, depending on their size."""
    is_small = weights.size <= _BROADCAST_NUMBERS
    return BroadcastWeights(weights) if is_small else StoredWeights(spark, weights)
