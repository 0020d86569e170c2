"""Flat summaries of operator results for comparing runs, with arrays replaced by digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from dwellmap.llm.secret_scan import PATTERNS, RANDOM

PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def contamination_summary(results: DataFrame) -> DataFrame:
    """Summarize ``find_contamination`` output as counts and a SHA-256 of comma-joined item IDs."""
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_summary(results: DataFrame) -> DataFrame:
    """Summarize ``find_secrets`` output.

    Includes counts per pattern, a SHA-256 of the pattern-matched spans, and all spans as a string.
    """

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    return results.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each chunk's token IDs."""
    return chunks.withColumn("ids_crc32", crc32("ids"))


def license_summary(results: DataFrame) -> DataFrame:
    """Summarize ``find_licenses`` output as mention positions, labels and license text coverage."""

    def serialize_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["mention"])
    return results.select(
        "doc_id",
        "n_words",
        _array_size(mentions).alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        serialize_labels(mentions).alias("base_labels"),
        serialize_labels(col("matches")).alias("labels"),
        zeroifnull(try_divide("n_covered", "n_words")).alias("score"),
    )
