"""Builders for small test tables. All IDs, texts and log lines are synthetic."""

import gzip
import json
import os
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

RUN_TIME = datetime(2019, 7, 12, 12)
NAN, INF = float("nan"), float("inf")

_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_EVENTS = {
    "device_id": _TEXT,
    "hash_id": _TEXT,
    "overall_time_spent": _REAL,
    "short_time": _REAL,
    "app_name": _TEXT,
    "tenant": _TEXT,
    "platform": _TEXT,
    "category": _TEXT,
    "event_timestamp": pa.int64(),
    "folder_day": pa.date32(),
}
COLUMNS = {
    "dwell_events": _EVENTS,
    "legacy_events": {
        name: dtype for name, dtype in _EVENTS.items() if name != "app_name"
    },
    "raw_log": {
        "file_path": _TEXT,
        "line_no": pa.int64(),
        "folder_hour": _TIME,
        "landed_at": _TIME,
        "raw_line": _TEXT,
    },
    "articles": {
        "hash_id": _TEXT,
        "created_at": _TIME,
        "news_language": _TEXT,
        "publish_groups": pa.list_(pa.struct({"country_code": _TEXT})),
        "title": _TEXT,
        "content": _TEXT,
        "categories": pa.list_(_TEXT),
        "internal_categories": pa.list_(_TEXT),
    },
    "cohort_devices": {"device_id": _TEXT, "cohort": _TEXT},
    "device_vectors": {"device_id": _TEXT, "vector": pa.list_(_REAL)},
    "device_clusters": {
        "device_id": _TEXT,
        "cluster_no": pa.int32(),
        "updated_at": _TIME,
    },
    "article_vectors": {"item_id": _TEXT, "vector": pa.list_(_REAL)},
    "article_stats": {
        "item_id": _TEXT,
        "cluster_no": pa.int32(),
        "dwell_sum": _REAL,
        "view_count": pa.int64(),
    },
    "article_scores": {
        "item_id": _TEXT,
        "scores": pa.map_(_TEXT, _REAL),
        "updated_at": _TIME,
    },
    "article_mixtures": {
        "inference_id": pa.int64(),
        "item_id": _TEXT,
        "mixture": pa.list_(_REAL),
    },
    "stop_words": {"word": _TEXT, "list_name": _TEXT},
    "lemma_forms": {"word_form": _TEXT, "lemma": _TEXT},
}


def write_rows(path: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows, as dicts or as tuples in column order, to one Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[table], row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(folder: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write all application tables to ``folder``, leaving unspecified tables empty."""
    for table in COLUMNS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, ()))
    return str(folder)


def event(
    device_id: str | None, hash_id: str | None, dwell: float | None, day=11, **overrides
) -> dict:
    """Build a processed event for a day in July 2019 that passes all default filters."""
    defaults = {
        "app_name": "main",
        "tenant": "en",
        "platform": "ANDROID",
        "category": "my_feed",
    }
    ids = {"device_id": device_id, "hash_id": hash_id, "folder_day": date(2019, 7, day)}
    return (
        defaults | ids | {"overall_time_spent": dwell, "short_time": dwell} | overrides
    )


def article(
    hash_id: str, title: str | None, content: str | None = None, **overrides
) -> dict:
    """Build an article catalog row that is eligible at ``RUN_TIME``."""
    defaults = {"news_language": "english", "publish_groups": [{"country_code": "IN"}]}
    fields = {"hash_id": hash_id, "title": title, "content": content}
    return defaults | fields | {"created_at": RUN_TIME - timedelta(days=2)} | overrides


def entry(device_id, hash_id, dwell, event_name="TimeSpent-Front") -> dict:
    """Build one event for a log line's ``batch`` array."""
    properties = {"deviceId": device_id, "hashId": hash_id, "timeSpent": dwell}
    return {"event": event_name, "properties": properties}


def batch(*events: tuple) -> str:
    """Build a JSON log line with one entry per (device_id, hash_id, dwell) tuple."""
    return json.dumps({"batch": [entry(*fields) for fields in events]})


def hour_of_run_day(hour: int) -> datetime:
    """Return midnight of the run date plus ``hour`` hours; negative values go back before it."""
    return RUN_TIME.replace(hour=0) + timedelta(hours=hour)


def make_log_row(line: str, hour: int = 11, minutes_to_land: float = 30) -> dict:
    """Build a row for the ``raw_log`` table."""
    start = hour_of_run_day(hour)
    return {
        "file_path": f"{start:%Y/%m/%d/%H}/after-{minutes_to_land}.gz",
        "folder_hour": start,
        "landed_at": start + timedelta(minutes=minutes_to_land),
        "raw_line": line,
    }


def write_log_files(root: Path, rows: Iterable[dict]) -> str:
    """Write ``raw_log`` rows as gzip files, setting each file's mtime to ``landed_at``."""
    lines_by_file: dict[tuple[str, datetime], list[str]] = {}
    for row in rows:
        lines_by_file.setdefault((row["file_path"], row["landed_at"]), []).append(
            row["raw_line"]
        )
    root.mkdir(parents=True, exist_ok=True)
    for (relative_path, landed_at), lines in lines_by_file.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
        mtime = landed_at.replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (mtime, mtime))
    return str(root)


def write_planted_topic_tables(
    folder: Path, num_topics: int = 4, readers_per_topic: int = 30
) -> str:
    """Write tables with known topics, each with a disjoint vocabulary.

    Reader ``r<topic>_<n>`` has high dwell time only on articles in that topic.
    Even-numbered readers are in cohort b and odd-numbered readers are in cohort a.
    """
    rng = random.Random(3)
    ids_by_topic = {
        topic: [f"s{topic}n{n}-1" for n in range(12)] for topic in range(num_topics)
    }
    articles = [
        article(
            hash_id, "The", " ".join(f"w{topic}x{rng.randrange(25)}" for _ in range(30))
        )
        for topic in ids_by_topic
        for hash_id in ids_by_topic[topic]
    ]
    events, cohort_rows = [], []
    for topic in ids_by_topic:
        for n in range(readers_per_topic):
            high_dwell_ids = rng.sample(ids_by_topic[topic], 6)
            cohort_rows.append((f"r{topic}_{n}", "ba"[n % 2]))
            for row in articles:
                dwell = 60.0 if row["hash_id"] in high_dwell_ids else 1.0
                events.append(
                    event(f"r{topic}_{n}", row["hash_id"], dwell, 9 + rng.randrange(3))
                )
    return write_tables(
        folder,
        articles=articles,
        dwell_events=events,
        cohort_devices=cohort_rows,
        raw_log=[
            make_log_row(batch(("r0_0", "s0n0-1", 5)), hour=9),
            make_log_row("{cut off", hour=8),
        ],
        stop_words=[("the", "basic"), ("the", "wide")],
    )
