"""Queries on the article catalog, which has one row per item version."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, isnotnull, lit, max_by, struct

from dwellmap.functions.ids import item_id_prefix, item_id_trim
from dwellmap.functions.times import time_literal
from dwellmap.operators.keyed import join_key_aggregates, lookup


@dataclass(frozen=True)
class Market:
    """Language and primary publication country of the articles used for training."""

    language: str = "english"
    country: str = "IN"


def catalog_in_window(
    catalog: DataFrame, after: datetime, before: datetime
) -> DataFrame:
    """Return the versions created between ``after`` and ``before``, both exclusive."""
    created_at = col("created_at")
    return catalog.where(
        (created_at > time_literal(after)) & (created_at < time_literal(before))
    )


def catalog_since(catalog: DataFrame, after: datetime) -> DataFrame:
    """Return the text and categories of versions created strictly after the given time."""
    return catalog.where(col("created_at") > time_literal(after)).select(
        "hash_id", "created_at", "categories", "internal_categories", "title", "content"
    )


def catalog_by_ids(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the versions whose full ``hash_id`` is in ``ids``."""
    return lookup(catalog, ids, "hash_id")


def get_latest_versions(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return each item's max ``hash_id``, that version's ``columns`` and the ``version_count``."""
    return (
        catalog.groupBy(item_id_prefix("hash_id").alias("item_id"))
        .agg(
            max_by(struct("hash_id", *columns), "hash_id").alias("latest"),
            count("*").alias("version_count"),
        )
        .select("item_id", "latest.*", "version_count")
    )


def get_item_texts(catalog: DataFrame) -> DataFrame:
    """Return the title and content of each item's latest version."""
    return get_latest_versions(catalog, "title", "content").drop("version_count")


def filter_eligible_versions(
    catalog: DataFrame, after: datetime, before: datetime, market: Market = Market()
) -> DataFrame:
    """Keep versions created in the window that match the market's language and primary country."""
    primary_country = get("publish_groups", 0)["country_code"]
    return catalog_in_window(catalog, after, before).where(
        (col("news_language") == market.language) & (primary_country == market.country)
    )


def get_eligible_items(
    catalog: DataFrame, after: datetime, before: datetime, market: Market = Market()
) -> DataFrame:
    """Return the latest eligible version of each item that has one."""
    return get_latest_versions(
        filter_eligible_versions(catalog, after, before, market), "created_at"
    )


def attach_content(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each view to its item's latest title and content, dropping views of unknown items."""
    return join_key_aggregates(views, get_item_texts(catalog), "item_id").select(
        *views.columns, "title", "content"
    )


def find_id_rule_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find hash ids whose prefix and trimmed item ids differ, and flag which are in the catalog."""
    mismatches = (
        events.where(isnotnull("hash_id"))
        .groupBy("hash_id")
        .agg(
            item_id_prefix("hash_id").alias("prefix_id"),
            item_id_trim("hash_id").alias("trimmed_id"),
            count("*").alias("event_count"),
        )
        .where("prefix_id != trimmed_id")
    )
    known_items = catalog.select(item_id_prefix("hash_id"), lit(True)).distinct()
    return (
        mismatches.join(
            known_items.toDF("prefix_id", "prefix_known"), "prefix_id", "left"
        )
        .join(known_items.toDF("trimmed_id", "trimmed_known"), "trimmed_id", "left")
        .fillna(False)
        .select(*mismatches.columns, "prefix_known", "trimmed_known")
    )
