"""Queries over the article catalog."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import catalog
from dwellmap.queries.common import LOOKBACK_START, RUN_TIME, load_all_views
from dwellmap.sources.tables import Tables


def eligible_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return items eligible for training: recent, in English and primarily for the home market."""
    return catalog.get_eligible_items(
        Tables(spark, folder).catalog, LOOKBACK_START, RUN_TIME
    )


def catalog_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text and categories of article versions created after the lookback start."""
    return catalog.catalog_since(Tables(spark, folder).catalog, LOOKBACK_START)


def catalog_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog rows for all article versions referenced by events."""
    tables = Tables(spark, folder)
    return catalog.catalog_by_ids(tables.catalog, tables.events.read())


def views_with_content(spark: SparkSession, folder: str) -> DataFrame:
    """Join views to their item's latest title and text, dropping items not in the catalog."""
    tables = Tables(spark, folder)
    return catalog.attach_content(load_all_views(tables), tables.catalog)


def item_id_rule_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return article IDs whose views are split or lost because the two item ID rules disagree."""
    tables = Tables(spark, folder)
    return catalog.find_id_rule_mismatches(tables.events.read(), tables.catalog)
