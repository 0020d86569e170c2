"""Detect benchmark contamination with suffix arrays and drop contaminated training documents.

Each task splits its documents into shards of a few megabytes and builds a suffix array per shard.
Every suffix of every benchmark item is binary-searched in every shard to find its longest exact
match. If the match covers a full window (word n-gram), all its occurrences are looked up as well.

The corpus is never shuffled. The benchmark is broadcast in size-bounded blocks, with one pass over
the corpus per block. Words are runs of letters and digits, with A to Z lowercased, and are compared
by value rather than by hash.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from dwellmap.functions.base import prevent_inlining
from dwellmap.llm.arrays import list_array, ranges
from dwellmap.llm.batches import (
    LARGE_SLICE_BYTES,
    ROW_BYTES,
    map_text_partitions,
    apply_arrow_udf,
    struct_array,
    whole_text,
)
from dwellmap.llm.joins import row_key
from dwellmap.llm.suffix_array import END, SEPARATOR, SuffixArray
from dwellmap.llm.words import LETTERS_AND_DIGITS, Words
from dwellmap.operators.keyed import join_key_aggregates, union_all

SHARD_BYTES = LARGE_SLICE_BYTES
BENCHMARK_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    Matching windows must cover at least one word and at least ``min_percent`` percent of the
    document's words. A window is ``window_words`` consecutive words of a benchmark item, or the
    whole item if it is shorter.
    """

    window_words: int = 13
    min_percent: int = 5


@dataclass(frozen=True)
class _Benchmark:
    """A block of items encoded as word IDs. Suffix ``i`` is ``sizes[i]`` words at ``starts[i]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_sizes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Benchmark":
        words = Words.of(block["text"].combine_chunks(), LETTERS_AND_DIGITS)
        encoded = words.spellings().dictionary_encode()
        item_indices = np.repeat(np.arange(len(block)), words.counts)
        positions = np.arange(len(item_indices))
        return cls(
            item_ids=block["item_id"].combine_chunks(),
            vocabulary=encoded.dictionary,
            words=np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], END),
            starts=positions + item_indices,
            sizes=words.bounds[item_indices + 1] - positions,
            items=item_indices,
            item_sizes=words.counts[item_indices],
        )


class _Shard:
    """A suffix array over a shard of documents, with the longest match per benchmark suffix."""

    def __init__(self, texts: pa.Array, benchmark: _Benchmark) -> None:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        vocab_indices = pc.index_in(words.spellings(), benchmark.vocabulary)
        word_ids = pc.add(vocab_indices, 1).fill_null(SEPARATOR).to_numpy()
        self.benchmark = benchmark
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.suffixes = SuffixArray(np.insert(word_ids, words.bounds[1:], SEPARATOR))
        self.lengths = self.suffixes.longest_matches(
            benchmark.words, benchmark.starts, benchmark.sizes
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hits(self, window_words: int) -> pa.StructArray:
        """Return each document's word count, matched spans and matching benchmark item IDs."""
        benchmark = self.benchmark
        row_indices = np.arange(len(self.bounds))
        widths = np.minimum(benchmark.item_sizes, window_words)
        matched = np.flatnonzero(self.lengths >= widths)
        starts = benchmark.starts[matched]
        low, high = self.suffixes.occurrences(benchmark.words, starts, widths[matched])
        # Deduplicate windows across all items so that each occurrence is listed only once.
        windows, window_ids = np.unique(
            np.column_stack([low, high - low, widths[matched]]),
            axis=0,
            return_inverse=True,
        )
        low, counts, widths = windows.T
        positions = self.suffixes.order[ranges(low, counts)]
        hit_window_ids = np.repeat(np.arange(len(windows)), counts)

        coverage_deltas = np.bincount(positions, minlength=self.bounds[-1])
        coverage_deltas -= np.bincount(
            positions + widths[hit_window_ids], minlength=len(coverage_deltas)
        )
        span_bounds = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        )
        span_rows = self.rows_at(span_bounds[0::2])
        spans = struct_array(
            start=span_bounds[0::2] - self.bounds[span_rows],
            end=span_bounds[1::2] - self.bounds[span_rows],
        )

        window_rows = _drop_duplicates(
            pa.table({"window": hit_window_ids, "row": self.rows_at(positions)})
        )
        window_items = _drop_duplicates(
            pa.table({"window": window_ids.ravel(), "item": benchmark.items[matched]})
        )
        row_items = window_rows.join(window_items, "window", use_threads=False).select(
            ["row", "item"]
        )
        row_items = _drop_duplicates(row_items).sort_by("row")
        return struct_array(
            n_words=np.diff(self.bounds) - 1,
            spans=list_array(np.searchsorted(span_rows, row_indices), spans),
            item_ids=list_array(
                np.searchsorted(row_items["row"].to_numpy(), row_indices),
                benchmark.item_ids.take(row_items["item"].combine_chunks()),
            ),
        )

    def first_places(self, suffix_ids: np.ndarray) -> np.ndarray:
        """Return the earliest position of the longest match for each given benchmark suffix."""
        low, high = self.suffixes.occurrences(
            self.benchmark.words,
            self.benchmark.starts[suffix_ids],
            self.lengths[suffix_ids],
        )
        intervals, inverse = np.unique(
            np.column_stack([low, high]), axis=0, return_inverse=True
        )
        earliest = np.minimum.reduceat(
            np.append(self.suffixes.order, 0), intervals.ravel()
        )[0::2]
        return earliest[inverse.ravel()]


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _broadcast_benchmark_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """Broadcast distinct items in hash partitions of up to about ``BENCHMARK_BLOCK_BYTES``."""
    items = benchmark.select(
        col("item_id").cast("string"), whole_text("text").alias("text")
    ).distinct()
    total_bytes = items.select(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    return [
        broadcast(_Benchmark.of(items.where(block_id == i).toArrow()))
        for i in range(num_blocks)
    ]


_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def _find_hits(block: Broadcast, rule: ContaminationRule) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        return _Shard(texts, block.value).hits(rule.window_words)

    return prevent_inlining(
        apply_arrow_udf(search_shard, _HITS_TYPE, whole_text("text"), limit=SHARD_BYTES)
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        new_words = greatest(span["end"] - greatest(span["start"], acc["end"]), lit(0))
        end = greatest(acc["end"], span["end"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "end")))
    return aggregate(spans, initial, merge_span)["words"]


def _flag_contamination(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    rule: ContaminationRule,
) -> DataFrame:
    """Flag contaminated documents, retaining ``passthrough_col`` as the ``carried`` column."""
    first_hits, *other_hits = [
        _find_hits(block, rule).alias("hits")
        for block in _broadcast_benchmark_blocks(benchmark)
    ]
    join_key = row_key(documents).alias("key")
    hits_df = documents.select(passthrough_col.alias("carried"), join_key, first_hits)
    hits_df = hits_df.select("carried", "key", "hits.*")
    if other_hits:
        array_cols = ("spans", "item_ids")
        other_hits_df = union_all(
            [
                documents.select(join_key, hits).select("key", "hits.*")
                for hits in other_hits
            ]
        )
        other_hits_df = other_hits_df.where(size("spans") > 0).distinct().groupBy("key")
        other_hits_df = other_hits_df.agg(
            *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
        )
        hits_df = join_key_aggregates(
            hits_df, other_hits_df, "key", "left"
        ).withColumns(
            {name: coalesce(concat(name, f"more_{name}"), name) for name in array_cols}
        )
    coverage_df = hits_df.select(
        "carried",
        "n_words",
        _count_covered_words(sort_array("spans")).alias("n_hit"),
        sort_array("spans").alias("spans"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
    )
    meets_threshold = 100 * col("n_hit") >= rule.min_percent * col("n_words")
    return coverage_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document with doc_id, n_words, n_hit, spans, item_ids and contaminated.

    ``benchmark`` has item_id and text columns. ``spans`` holds the zero-based, end-exclusive word
    ranges covered by matching windows, and ``n_hit`` is the number of words they cover.
    ``item_ids`` holds the distinct IDs of the matching items as sorted strings. Items with a null
    ID count towards hits but are not listed. Items with no words and empty benchmarks produce no
    hits.
    """
    flagged_df = _flag_contamination(documents, documents["doc_id"], benchmark, rule)
    return flagged_df.withColumnRenamed("carried", "doc_id")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    flagged_df = _flag_contamination(documents, struct("*"), benchmark, rule)
    return flagged_df.where("NOT contaminated").select("carried.*")


def longest_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest prefix of each benchmark suffix that appears verbatim in any document.

    Returns item_id (string), item_word, length, doc_id and doc_word, with zero-based word offsets.
    Ties are broken by smallest doc_id (nulls first), then by earliest word offset. Suffixes whose
    first word appears in no document are omitted.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = "item_id string, item_word long, length long, doc_id long, doc_word long"

    def match_block(block: Broadcast) -> DataFrame:
        return map_text_partitions(
            texts,
            lambda shards: _find_longest_matches(shards, block.value),
            schema,
            SHARD_BYTES,
        )

    matches_df = union_all(
        [match_block(block) for block in _broadcast_benchmark_blocks(benchmark)]
    )
    best_match = F.min(struct(-col("length"), "doc_id", "doc_word", "length")).alias(
        "best"
    )
    best_match = matches_df.groupBy("item_id", "item_word").agg(best_match)
    return best_match.select(
        "item_id", "item_word", "best.length", "best.doc_id", "best.doc_word"
    )


def _find_longest_matches(
    shards: Iterable[pa.RecordBatch], benchmark: _Benchmark
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's matches that tie or exceed the partition's longest so far per suffix."""
    best_lengths = np.ones_like(benchmark.starts)
    for batch in shards:
        batch = batch.sort_by("doc_id", null_placement="at_start")
        shard = _Shard(batch["text"], benchmark)
        candidates = np.flatnonzero(shard.lengths >= best_lengths)
        best_lengths[candidates] = shard.lengths[candidates]
        positions = shard.first_places(candidates)
        rows = shard.rows_at(positions)
        yield pa.record_batch(
            {
                "item_id": benchmark.item_ids.take(benchmark.items[candidates]),
                "item_word": (benchmark.item_sizes - benchmark.sizes)[candidates],
                "length": shard.lengths[candidates],
                "doc_id": batch["doc_id"].take(rows),
                "doc_word": positions - shard.bounds[rows],
            }
        )
