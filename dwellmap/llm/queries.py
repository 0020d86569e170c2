"""Predefined queries, each running one operator on a full table from a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from dwellmap.llm import reports, warc
from dwellmap.llm.decontamination import find_contamination
from dwellmap.llm.extraction import Extractor, extract_main_text
from dwellmap.llm.importance import select_by_quality
from dwellmap.llm.language import fit_languages
from dwellmap.llm.licenses import find_licenses
from dwellmap.llm.minhash import MinHashConfig
from dwellmap.llm.near_duplicates import near_duplicate_groups
from dwellmap.llm.packing import tokenize_and_chunk, pack_chunks
from dwellmap.llm.tables import read_table
from dwellmap.llm.vocabularies import vocabulary_file
from dwellmap.runtime import materialize, new_scratch_path

NEAR_DUPLICATE_RULE = MinHashConfig(shingle_words=4, min_percent=80)
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"

# Placeholder, because the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents (80% overlap of 4-word shingles) and flag which to keep."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_RULE
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return reports.contamination_summary(find_contamination(documents, benchmark))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, and assign each chunk a position in a 1,024-token sequence."""
    chunks = tokenize_and_chunk(
        read_table(spark, sf_dir, "documents"), vocabulary_file(TOKENIZER)
    )
    return pack_chunks(reports.with_checksum(chunks).drop("ids")).select(
        reports.PIECE_COLUMNS
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_languages(
        documents.where(~held_out), vocabulary_file(LANGUAGE_VOCABULARY)
    )
    predictions = documents.select("doc_id", model.predict("text").alias("prediction"))
    return predictions.select("doc_id", held_out.alias("held_out"), "prediction.*")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip pages through deduplicated WARC archives and resolve revisit records."""
    archive_dir = new_scratch_path(spark, "archives")
    captures = warc.page_captures(
        read_table(spark, sf_dir, "pages"), UNKNOWN_CAPTURE_TIME
    )
    warc.write_archives(captures, archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_columns)
    records = materialize(
        records.select("page_id", "record_type", "digest", *payload_columns), "records"
    )
    resolved = warc.resolve_revisits(records, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license mentions and license text matches in each document."""
    return reports.license_summary(
        find_licenses(read_table(spark, sf_dir, "documents"))
    )


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by similarity to labelled good examples and flag those kept by resampling."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return select_by_quality(documents, labels)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices and comments."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages, Extractor.fit(pages))
