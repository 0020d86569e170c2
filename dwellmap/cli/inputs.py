"""Input helpers shared by the command modules."""

from pyspark.sql import SparkSession

from dwellmap.operators.text import StopList, TextCleaner
from dwellmap.sources import catalog as catalog_files


def build_light_cleaner(spark: SparkSession, stop_words_path: str) -> TextCleaner:
    """Build a cleaner that removes the ``wide`` stop words, without stemming or lemmatization."""
    stop_list = StopList(catalog_files.read_stop_words(spark, stop_words_path, "wide"))
    return TextCleaner(stop_list, stem=False)


def build_full_cleaner(
    spark: SparkSession, stop_words_path: str, lemmas_path: str | None
) -> TextCleaner:
    """Build a cleaner that removes the ``basic`` stop words, then stems and lemmatizes."""
    lemmas = catalog_files.read_lemma_forms(spark, lemmas_path) if lemmas_path else None
    return TextCleaner(
        StopList(catalog_files.read_stop_words(spark, stop_words_path, "basic")), lemmas
    )
