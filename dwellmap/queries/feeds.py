"""Queries that build feeds from published scores and evaluate those scores."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import backtest, feeds, matching, scores
from dwellmap.operators.segments import attach_cluster
from dwellmap.operators.views import with_item_id
from dwellmap.queries.common import SEGMENT_COUNT, load_recent_activity
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
)
from dwellmap.sources.tables import Tables


def top_articles_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 items by score for each segment."""
    published_scores = Tables(spark, folder).stored(ARTICLE_SCORES)
    return feeds.get_top_articles(published_scores, SEGMENT_COUNT, length=20)


def reader_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reader's top 10 recent unread items, ranked by their segment's scores."""
    tables = Tables(spark, folder)
    return feeds.reader_feed(
        clusters=tables.stored(DEVICE_CLUSTERS),
        scores=tables.stored(ARTICLE_SCORES),
        items=load_recent_activity(tables).articles(),
        reads=with_item_id(tables.events.read()),
        length=10,
    )


def match_articles_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's top 20 unread items by topic similarity to the segment centroid."""
    tables = Tables(spark, folder)
    clusters = tables.stored(DEVICE_CLUSTERS)
    return matching.match_articles(
        centres=matching.compute_segment_centroids(
            tables.stored(DEVICE_VECTORS), clusters, SEGMENT_COUNT
        ),
        mixtures=matching.get_latest_mixtures(tables.article_mixtures, SEGMENT_COUNT),
        reads=attach_cluster(with_item_id(tables.events.read()), clusters),
        topic_count=SEGMENT_COUNT,
        length=20,
    )


def backtest_segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest daily NDCG for trained segments, hash-based segments and no segmentation."""
    tables = Tables(spark, folder)
    events = tables.events.read()
    clusters = tables.stored(DEVICE_CLUSTERS)
    return backtest.backtest_ranking(events, clusters, SEGMENT_COUNT)


def score_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction error of published scores against dwell on later days, per segment."""
    tables = Tables(spark, folder)
    return scores.compute_prediction_error(
        tables.events.read(),
        tables.stored(DEVICE_CLUSTERS),
        tables.stored(ARTICLE_SCORES),
    )


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure staleness as the ratio of current to published score, per item and cluster."""
    tables = Tables(spark, folder)
    return scores.score_drift(
        tables.stored(ARTICLE_STATS), tables.stored(ARTICLE_SCORES)
    )
