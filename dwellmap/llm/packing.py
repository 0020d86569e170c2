"""Split tokenized documents into chunks and pack the chunks into training sequences.

Spark counts the chunks of each length, and ``packing_plan`` turns that histogram into numbered
slots. A join then assigns the n-th chunk of each length to the n-th slot of that length. This gives
a global packing of the corpus, even though each task only sees its own partition.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from dwellmap.llm.arrays import binary_array, sizes_to_offsets, ranges
from dwellmap.llm.batches import LARGE_SLICE_BYTES, map_text_partitions
from dwellmap.llm.joins import broadcast_if_small
from dwellmap.llm.packing_plan import _POOL_EXIT_SHARE, plan_packing
from dwellmap.llm.vocabularies import Encoder
from dwellmap.runtime import materialize

TOKEN_TYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``capacity``.

    Output columns: doc_id, piece (zero-based chunk index), start (token offset in the document),
    length, and ``ids`` (little-endian uint32 token IDs). Only a document's first chunk can be
    shorter than ``capacity``. An empty text produces one chunk containing just the EOS token.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encoder.value.encode(batch["text"])
            yield _pieces(batch["doc_id"], encoded, capacity, eos_id)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_text_partitions(
        documents.select("doc_id", "text"), chunk_batches, schema, LARGE_SLICE_BYTES
    )


def _pieces(
    doc_ids: pa.Array, encoded: list[np.ndarray], capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = np.array([len(ids) for ids in encoded])
    tokens = np.insert(
        np.concatenate(encoded).astype(TOKEN_TYPE), np.cumsum(doc_lengths), eos_id
    )
    chunk_counts = doc_lengths // capacity + 1
    first_lengths = doc_lengths % capacity + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = ranges(0 * chunk_counts, chunk_counts)
    lengths = np.where(chunk_idx == 0, first_lengths[doc_idx], capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": first_lengths[doc_idx] + chunk_idx * capacity - lengths,
            "length": lengths,
            "ids": binary_array(
                sizes_to_offsets(lengths * TOKEN_TYPE.itemsize), tokens
            ).cast(pa.binary()),
        }
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0, contain at most ``capacity`` tokens and have no gaps. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others pass through. Chunks of equal
    length, including duplicate rows, are assigned to slots in storage order. Raises ``ValueError``
    if any length is null or outside the range 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    # Sort longest first, because Parquet estimates page sizes from the rows written so far.
    indexed = materialize(
        chunks.select(struct("*").alias("piece"), col("length").cast("long"))
        .sortWithinPartitions(desc("length"))
        .withColumns(
            {"chunk": spark_partition_id(), "row": monotonically_increasing_id()}
        ),
        "pieces",
    )
    length_runs = indexed.groupBy("length", "chunk").agg(
        F.min("row").alias("row"), F.count("*").alias("n")
    )
    # The window sees one row per Spark partition and length, regardless of the number of chunks.
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("chunk")
    ) - col("n")
    length_runs = materialize(
        length_runs.withColumn("shift", preceding_count - col("row")).drop("row"),
        "runs",
    )

    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in length_runs.groupBy(length_or_zero).sum("n").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = spark.createDataFrame(_build_slot_table(plan_packing(histogram)))

    ranked = indexed.join(broadcast_if_small(length_runs), ["length", "chunk"])
    slot_idx = col("row") + col("shift") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_idx >= 0)
        & (slot_idx < col("slot_count"))
    )
    sequence_idx = call_function("div", slot_idx, col("each"))
    # Safe to broadcast: the slot table's size is bounded by the capacity and the pricing rounds.
    return ranked.join(broadcast(slots), join_condition).select(
        "piece.*",
        (col("first_sequence") + sequence_idx).alias("sequence_id"),
        (col("first_offset") + slot_idx % col("each") * col("length")).alias("offset"),
    )


def _build_slot_table(plan: _POOL_EXIT_SHARE) -> pa.Table:
    """Map chunk ranks to sequences and offsets, with one row per configuration and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for configuration, num_sequences in plan.uses.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    num_sequences * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences
    columns = [
        "slot_length",
        "first_rank",
        "slot_count",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, length, concatenated ``ids``, chunk positions."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    length = F.sum("length").alias("length")
    grouped = packed.groupBy("sequence_id").agg(length, sorted_chunks.alias("parts"))
    return grouped.select(
        "sequence_id",
        "length",
        aggregate(
            "parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
        ).alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
