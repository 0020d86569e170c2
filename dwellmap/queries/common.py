"""Run time, settings and helpers shared by the predefined queries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from dwellmap.operators.corpus import Corpus
from dwellmap.operators.text import StopList, TextCleaner
from dwellmap.operators.views import extract_views
from dwellmap.plans.topics import build_engaged_corpus
from dwellmap.plans.training import LOOKBACK_DAYS, RecentActivity
from dwellmap.sources.tables import Tables

RUN_TIME = datetime(2019, 7, 12, 12)
LOOKBACK_START = RUN_TIME - timedelta(days=LOOKBACK_DAYS)

# Event collection was down on these days, so their partitions are mostly empty.
OUTAGE_DAYS = (date(2019, 7, 2), date(2019, 7, 3), date(2019, 7, 4))

# Segment count per experiment arm. Each arm is named after its cohort.
ARM_SEGMENTS = {"a": 14, "b": 10}
MAIN_COHORT = "b"
SEGMENT_COUNT = ARM_SEGMENTS[MAIN_COHORT]


def load_all_views(tables: Tables) -> DataFrame:
    """Extract views from all processed events."""
    return extract_views(tables.events.read())


def load_recent_activity(tables: Tables) -> RecentActivity:
    """Return the training input data as of the run time."""
    return RecentActivity(
        tables.events, tables.log, tables.catalog, RUN_TIME, outages=OUTAGE_DAYS
    )


def build_light_cleaner(tables: Tables) -> TextCleaner:
    """Build a cleaner that removes the ``wide`` stop words without stemming or lemmatizing."""
    return TextCleaner(StopList(tables.stop_words("wide")), stem=False)


def build_full_cleaner(tables: Tables) -> TextCleaner:
    """Build a cleaner that removes the ``basic`` stop words, then stems and lemmatizes."""
    return TextCleaner(StopList(tables.stop_words("basic")), tables.lemma_forms)


def build_reader_corpus(tables: Tables) -> Corpus:
    """Build a corpus with one document per reader over all history, using the light cleaner."""
    return build_engaged_corpus(
        tables.events.read(), tables.catalog, build_light_cleaner(tables)
    )
