"""Readers for the article catalog and the word lists used to clean its text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellmap import schemas

# Schema of the content system's catalog export. Field order matches ``schemas.CATALOG``.
CATALOG_EXPORT_SCHEMA = """
    _id string, createdAt timestamp_ntz, newsLanguage string,
    publishGroupList array<struct<countryCode: string>>, title string, content string,
    categories array<string>, internalCategories array<string>
"""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from a Parquet table with one row per article version."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from a JSON Lines export with ISO 8601 timestamps in UTC.

    A schema mismatch fails the job so that documents are not silently dropped from training.
    """
    documents = spark.read.schema(CATALOG_EXPORT_SCHEMA).json(path, mode="FAILFAST")
    return documents.select(
        [
            col(source_column).cast(field.dataType).alias(field.name)
            for source_column, field in zip(documents.columns, schemas.CATALOG)
        ]
    )


def stream_catalog(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream new and updated articles as their Parquet files arrive."""
    reader = spark.readStream.schema(schemas.CATALOG)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_stop_words(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read the ``word`` column of the named stop word list."""
    stop_words = spark.read.schema(schemas.STOP_WORDS).parquet(path)
    return stop_words.where(col("list_name") == list_name).select("word")


def read_lemma_forms(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table that maps inflected forms to lemmas."""
    return spark.read.schema(schemas.LEMMA_FORMS).parquet(path)
