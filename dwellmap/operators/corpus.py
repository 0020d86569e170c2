"""Bag-of-words documents built from the articles each device engaged with."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from dwellmap.functions.base import ColumnOrName
from dwellmap.operators.catalog import get_item_texts
from dwellmap.operators.keyed import join_key_aggregates, union_all
from dwellmap.operators.numbering import number_rows
from dwellmap.operators.text import TextCleaner
from dwellmap.operators.views import (
    exclude_cohort,
    restrict_to_cohort,
    restrict_to_items,
    with_item_id,
)
from dwellmap.runtime import materialize

# Maximum vocabulary size. Also bounds the size of every count vector and the topic matrix.
VOCABULARY_SIZE = 262_144

# Devices with more reads than this are skewed keys, too large to aggregate in a single task.
HEAVY_READS = 1_000

# Target number of tokens per task when counting terms, since each task holds its counts in memory.
WORDS_PER_TASK = 1_000_000

# Delimiter for tokens shuffled as one string: the ASCII unit separator, which no word contains.
TOKEN_SEPARATOR = "\x1f"


def clean_items(catalog: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Tokenize each item's latest version and materialize the resulting ``tokens``."""
    tokens = cleaner.item_tokens(get_item_texts(catalog))
    return materialize(tokens.select("item_id", "tokens"), "tokens")


def fit_vocabulary(term_totals: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the top ``size`` terms by ``total_count``, with a zero-based ``term_index``.

    Ties are broken by term, so the indexes do not depend on partitioning or row order.
    """
    ranked = number_rows(term_totals, [desc("total_count"), "term"], "term_index")
    top_terms = ranked.where(col("term_index") <= size)
    return top_terms.withColumn("term_index", expr("CAST(term_index - 1 AS int)"))


def count_terms(
    texts: DataFrame,
    *key: str,
    weight: Column | None = None,
    tokens: ColumnOrName = "tokens",
) -> DataFrame:
    """Compute ``term_count`` per key and ``term``, weighting each row's tokens by ``weight``."""
    weight = lit(1) if weight is None else weight
    terms = texts.select(*key, weight.alias("weight"), explode(tokens).alias("term"))
    return terms.groupBy(*key, "term").agg(F.sum("weight").alias("term_count"))


def _concat_tokens(items: DataFrame) -> DataFrame:
    """Concatenate each item's tokens into ``_text`` and add the token count as ``_length``.

    An array stores an offset and padding per token, which roughly doubles its shuffle size. Lemmas
    can contain any character, so arrays that would not round-trip stay in ``tokens``.
    """
    text = array_join("tokens", TOKEN_SEPARATOR)
    round_trips = split(text, TOKEN_SEPARATOR) == col("tokens")
    return items.withColumns(
        {
            "_length": array_size("tokens"),
            "_text": when(round_trips, text),
            "tokens": when(~round_trips, col("tokens")),
        }
    )


def _index_tokens(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each item's ``token_count`` and the ``indexes`` of its in-vocabulary tokens.

    The join spreads an item's tokens across partitions, so they are repartitioned by item first
    to avoid building partial lists.
    """
    return (
        items.select("item_id", explode_outer("tokens").alias("term"))
        .join(vocabulary.select("term", "term_index"), "term", "left")
        .repartition("item_id")
        .groupBy("item_id")
        .agg(
            count("term").alias("token_count"),
            collect_list("term_index").alias("indexes"),
        )
    )


def _tally_list(documents: DataFrame, key: str) -> DataFrame:
    """Build count vectors by sorting and run-length encoding each document's ``indexes`` array."""
    is_run_end = "stop > 0 AND NOT indexes[stop - 1] <=> get(indexes, stop)"
    return (
        documents.withColumn("indexes", sort_array("indexes"))
        .withColumn(
            "ends", expr(f"filter(sequence(0, size(indexes)), stop -> {is_run_end})")
        )
        .selectExpr(
            key,
            "token_count",
            "CAST(size(indexes) AS bigint) AS known_tokens",
            "transform(ends, stop -> indexes[stop - 1]) AS term_indexes",
            "transform(ends, (stop, n) -> stop - coalesce(get(ends, n - 1), 0L)) AS term_counts",
        )
    )


def _aggregate_count_vectors(texts: DataFrame, key: str) -> DataFrame:
    """Build count vectors for multi-row documents, summing counts before collecting arrays."""
    in_vocab = texts.selectExpr(key, "explode(indexes) AS term_index", "1L AS count")
    out_of_vocab = texts.selectExpr(key, "NULL", "token_count - size(indexes)")
    counts = (
        in_vocab.union(out_of_vocab)
        .groupBy(key, "term_index")
        .agg(F.sum("count").alias("count"))
    )
    is_known = isnotnull("term_index")
    entries = sort_array(collect_list(when(is_known, struct("term_index", "count"))))
    return counts.groupBy(key).agg(
        zeroifnull(F.sum("count")).alias("token_count"),
        zeroifnull(F.sum(when(is_known, col("count")))).alias("known_tokens"),
        entries["term_index"].alias("term_indexes"),
        entries["count"].alias("term_counts"),
    )


def vectorize_items(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert each item's ``tokens`` to a sparse count vector.

    The vector consists of ascending ``term_indexes`` and their ``term_counts``. ``token_count`` is
    the total number of tokens, and ``known_tokens`` is the number found in the vocabulary.
    """
    return _tally_list(_index_tokens(items, vocabulary), "item_id")


@dataclass(frozen=True)
class Corpus:
    """Per-device documents, stored in normalized form as reads and item tokens.

    ``reads`` has a ``device_id`` and ``item_id`` row for each occurrence of an item in a document,
    and ``items`` has each item's ``tokens``. Their join is many times larger than the inputs, so
    per-item work is done before joining wherever possible.
    """

    reads: DataFrame
    items: DataFrame
    heavy_reads: int = HEAVY_READS

    @classmethod
    def build(
        cls, reads: DataFrame, catalog: DataFrame, cleaner: TextCleaner
    ) -> "Corpus":
        """Materialize the reads and tokenize only the items they reference."""
        reads = materialize(reads, "reads")
        return cls(
            reads, clean_items(restrict_to_items(with_item_id(catalog), reads), cleaner)
        )

    def with_reads(self, reads: DataFrame) -> "Corpus":
        """Return a corpus with the given reads and the same items."""
        return replace(self, reads=reads)

    def of_cohort(self, cohort: DataFrame) -> "Corpus":
        """Return the corpus restricted to the devices in ``cohort``."""
        return self.with_reads(restrict_to_cohort(self.reads, cohort))

    def outside_cohort(self, cohort: DataFrame) -> "Corpus":
        """Return the corpus excluding the devices in ``cohort``."""
        return self.with_reads(exclude_cohort(self.reads, cohort))

    def term_totals(self) -> DataFrame:
        """Return each term's ``total_count`` across all documents."""
        read_counts = self.reads.groupBy("item_id").agg(count("*").alias("times_read"))
        totals = count_terms(
            self.items.join(read_counts, "item_id"), weight=col("times_read")
        )
        return totals.withColumnRenamed("term_count", "total_count")

    def vocabulary(self, size: int = VOCABULARY_SIZE) -> DataFrame:
        """Run ``fit_vocabulary`` on the corpus and materialize the result."""
        return materialize(fit_vocabulary(self.term_totals(), size), "vocabulary")

    def documents(self, *group_cols: str, weight: Column | None = None) -> DataFrame:
        """Return ``term_count`` per device and term, weighting reads by ``weight`` (default 1)."""
        splits = self._spread_reads(_concat_tokens(self.items), self._counting_tasks())
        non_empty = [texts.where("_length > 0") for texts in splits]
        tokens = coalesce("tokens", split("_text", TOKEN_SEPARATOR))
        return union_all(
            [
                count_terms(df, *group_cols, "device_id", weight=weight, tokens=tokens)
                for df in non_empty
            ]
        )

    def device_vectors(self, vocabulary: DataFrame) -> DataFrame:
        """Return each device's document as a count vector in the ``vectorize_items`` format."""
        indexed = _index_tokens(restrict_to_items(self.items, self.reads), vocabulary)
        # Parquet loses containsNull=false. Restoring it lets Spark sort the indexes as primitives.
        indexed = materialize(indexed, "indexed").withColumn(
            "indexes", array_compact("indexes")
        )
        regular_reads, skewed_reads = self._spread_reads(indexed)
        regular_docs = regular_reads.groupBy("device_id").agg(
            zeroifnull(F.sum("token_count")).alias("token_count"),
            flatten(collect_list("indexes")).alias("indexes"),
        )
        return _tally_list(regular_docs, "device_id").unionByName(
            _aggregate_count_vectors(skewed_reads, "device_id")
        )

    def wordless_devices(self, *group_cols: str) -> DataFrame:
        """Return the devices whose documents have no tokens."""
        non_empty = self.items.where(F.size("tokens") > 0).selectExpr(
            "item_id", "true AS worded"
        )
        devices = self.reads.join(non_empty, "item_id", "left").groupBy(
            *group_cols, "device_id"
        )
        return (
            devices.agg(count("worded").alias("worded"))
            .where("worded = 0")
            .drop("worded")
        )

    def _counting_tasks(self) -> int | None:
        """Return the number of partitions for term counting, or None if one is enough.

        Spark would size partitions by shuffle bytes, but the token lists compress to a fraction
        of the memory their counts need.
        """
        lengths = self.items.select("item_id", array_size("tokens").alias("length"))
        read_counts = self.reads.groupBy("item_id").count().join(lengths, "item_id")
        (num_tokens,) = read_counts.select(
            zeroifnull(F.sum(col("count") * col("length")))
        ).first()
        cores = self.reads.sparkSession.sparkContext.defaultParallelism
        return (
            max(math.ceil(num_tokens / WORDS_PER_TASK), cores)
            if num_tokens > WORDS_PER_TASK
            else None
        )

    def _spread_reads(
        self, texts: DataFrame, num_partitions: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split reads into those of regular and skewed devices, and join both to ``texts``.

        Regular reads are partitioned by device before tokens are exploded, which shuffles one row
        per read instead of one per token. Skewed reads are partitioned by device and item, so only
        their partial counts need to be merged.
        """
        skewed_devices = (
            self.reads.groupBy("device_id")
            .count()
            .where(col("count") > self.heavy_reads)
        )
        regular_reads, skewed_reads = (
            join_key_aggregates(self.reads, skewed_devices, "device_id", how).join(
                texts, "item_id", "left"
            )
            for how in ("left_anti", "left_semi")
        )
        by_device = (num_partitions, "device_id") if num_partitions else ("device_id",)
        return regular_reads.repartition(*by_device), skewed_reads.repartition(
            *by_device, "item_id"
        )
