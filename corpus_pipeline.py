"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dwellmap.llm.decontamination import drop_contaminated
from dwellmap.llm.language import fit_languages, filter_by_language
from dwellmap.llm.near_duplicates import drop_near_duplicates
from dwellmap.llm.packing import tokenize_and_chunk, pack_chunks
from dwellmap.llm.queries import LANGUAGE_VOCABULARY, NEAR_DUPLICATE_RULE, TOKENIZER
from dwellmap.llm.reports import PIECE_COLUMNS, with_checksum
from dwellmap.llm.secret_scan import redact_secrets
from dwellmap.llm.tables import read_table
from dwellmap.llm.vocabularies import vocabulary_file
from dwellmap.runtime import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the language labels and drop documents with no confident match."""
    return filter_by_language(
        docs, fit_languages(docs, vocabulary_file(LANGUAGE_VOCABULARY))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_RULE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column exists."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position in a 1,024-token sequence."""
    packed = pack_chunks(tokenize_and_chunk(docs, vocabulary_file(TOKENIZER)))
    return with_checksum(packed).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
