"""Parsing rules and help text for the command-line options. All times are in UTC."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Any

from dwellmap.operators.topics import TopicSettings
from dwellmap.plans.popularity import DAILY_POPULARITY
from dwellmap.queries import all_queries
from dwellmap.sources.state import SERVING_TABLES
from dwellmap.streaming.upserts import ARTICLE_WORDS, LIVE_POPULARITY
from dwellmap.streaming.windows import HOURLY_VIEWS, SLIDING_DWELL

SEGMENTS = TopicSettings.topic_count

_STREAMED_TABLES = (LIVE_POPULARITY, ARTICLE_WORDS, HOURLY_VIEWS, SLIDING_DWELL)
TABLES = {
    table.name: table
    for table in (*SERVING_TABLES, DAILY_POPULARITY, *_STREAMED_TABLES)
}

# Parsed values of a repeatable option that takes multiple arguments.
Groups = Sequence[Sequence[str]]


def _path(description: str) -> dict[str, Any]:
    return {"metavar": "PATH", "help": description}


def _datetime_option(description: str) -> dict[str, Any]:
    return {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "help": description,
    }


def _date_option(description: str, **kwargs: Any) -> dict[str, Any]:
    return {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": description,
        **kwargs,
    }


def _int_option(description: str, **kwargs: Any) -> dict[str, Any]:
    return {"type": int, "metavar": "N", "help": description, **kwargs}


def _repeated_option(description: str, *metavars: str) -> dict[str, Any]:
    return {
        "action": "append",
        "nargs": len(metavars),
        "metavar": metavars,
        "help": description,
    }


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a ``timedelta``."""
    return timedelta(seconds=float(text))


OPTIONS: dict[str, dict[str, Any]] = {
    "events": _path(
        "root of yyyy/MM/dd/kind Parquet folders, or a table ending in .parquet"
    ),
    "legacy_events": _path(
        "the events from before a storage move, in either of those forms"
    ),
    "log": _path(
        "root of yyyy/MM/dd/HH folders of gzipped lines, or a table ending in .parquet"
    ),
    "catalog": _path(
        "the article catalog: Parquet, or exported documents ending in .json"
    ),
    "cohort": _path("a device list with a deviceId column, as CSV or Parquet"),
    "stop_words": _path("Parquet table of word and list_name"),
    "lemma_forms": _path("Parquet table of word_form and lemma"),
    "tables": _path("a folder that holds tables as <name>.parquet"),
    "state": _path("root folder of the stored state"),
    "model": _path("folder of a saved topic model"),
    "vocabulary": _path("folder of a saved vocabulary"),
    "archive": _path("root folder of the event archive"),
    "output": _path("where to write; batch jobs refuse a path that exists"),
    "run_time": _datetime_option(
        "the time that the run stands for; no job reads the clock"
    ),
    "first": _datetime_option("the first run time"),
    "last": _datetime_option("the last run time"),
    "close_through": _datetime_option(
        "write all windows up to this hour, because the log has ended"
    ),
    "day": _date_option("the day to work on"),
    "days": _date_option("the days to read", nargs="+"),
    "today": _date_option("the day that is not over yet"),
    "cutover": _date_option("the first day under the new storage root"),
    "through": _date_option("the last day to include"),
    "outages": _date_option("days whose events are not used", nargs="*"),
    "hours": _int_option("hours of the day; all if left out", nargs="*"),
    "padding": _int_option("days to add after the last one, for late rows (default 3)"),
    "segments": _int_option("number of topics and segments (default 10)"),
    "candidates": _int_option(
        "the numbers of topics to compare (default 10 14)", nargs="+"
    ),
    "chunks": _int_option("number of chunks (default 4)"),
    "size": _int_option("number of devices to aim for (default 20000)"),
    "seed": _int_option("seed of the random choice (default 1)"),
    "files_per_batch": _int_option("most files that one batch takes (default 1000)"),
    "every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running; else catch up and end",
    },
    "assignment": {
        "choices": ("stored", "hash"),
        "help": "where devices get their segment from",
    },
    "indexed": {
        "action": "store_true",
        "help": "use above-mean reads, unstemmed, on integer ids",
    },
    "largest_first": {
        "action": "store_true",
        "help": "large topics pick their numbers first",
    },
    "sliding": {
        "action": "store_true",
        "help": "three-hour dwell per article, not hourly views",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": list(TABLES), "help": "a stored table"},
    "cohort_name": {"metavar": "NAME", "help": "which of the device lists to refresh"},
    "device_list": _repeated_option("a cohort and its device list", "NAME", "PATH"),
    "export": _repeated_option(
        "a state table and its exported documents", "TABLE", "PATH"
    ),
    "arm": _repeated_option("an experiment arm", "NAME", "SEGMENTS", "STATE"),
    "step": _repeated_option("a run of the cycle, in order", "train|score", "TIME"),
}
