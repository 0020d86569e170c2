"""Tests for reading date partitions, cohorts and catalog exports, and archiving the raw log."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, count_distinct

from dwellmap import schemas
from dwellmap.operators.filters import filter_app
from dwellmap.operators.views import extract_history_views
from dwellmap.plans import cohorts, ingest
from dwellmap.plans.scoring import read_recent_lines
from dwellmap.sources import calendar
from dwellmap.sources.archive import EventArchive
from dwellmap.sources.cohorts import cohort_path, read_cohort, write_cohort
from dwellmap.sources.events import DWELL_EVENT_KIND, EventFolders, CutoverEventSource
from dwellmap.sources.raw_log import LogFolders
from dwellmap.sources.tables import Tables, open_catalog
from tests.compare import assert_rows_equal
from tests.helpers import stopped_at_commit
from tests.samples import (
    RUN_TIME,
    batch,
    event,
    hour_of_run_day,
    write_log_files,
    make_log_row,
    write_rows,
    write_tables,
)

TODAY = RUN_TIME.date()


def july_dates(*days: int) -> list[date]:
    return [date(2019, 7, day) for day in days]


def write_day_partition(
    root: Path, day: int, device: str, kind: str = DWELL_EVENT_KIND, **fields
) -> None:
    folder = root / f"2019/07/{day:02}" / kind
    folder.mkdir(parents=True)
    row = {
        "deviceId": device,
        "hashId": "k-1",
        "overallTimeSpent": 2.0,
        "unrelated": 1,
        **fields,
    }
    pq.write_table(pa.Table.from_pylist([row]), folder / "part.parquet")


def write_corrupt_file(path: Path) -> None:
    """Write a corrupt file so that any job that reads it fails."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("made up, and neither Parquet nor gzip")


def test_scan_day_padding_stops_before_today_and_skips_outages():
    assert calendar.lookback_days(TODAY, 3) == july_dates(9, 10, 11)
    assert calendar.resolve_scan_days(
        july_dates(9, 1, 2, 9), TODAY, 3, july_dates(2, 3)
    ) == july_dates(1, 9, 10, 11)
    assert calendar.resolve_scan_days(
        july_dates(1), TODAY, 3, july_dates(3)
    ) == july_dates(1, 2, 4)
    assert calendar.resolve_scan_days([], TODAY, 3) == []


@pytest.mark.parametrize(
    ("clock", "hours"),
    [
        ("00:10", [-3, -2, -1]),
        ("00:20", [0]),
        ("01:30", [0, 1]),
        ("12:10", [9, 10, 11]),
    ],
)
def test_scoring_window_never_spans_midnight(clock, hours):
    window = calendar.ScoringSchedule().recent_hours(
        datetime.fromisoformat(f"{TODAY}T{clock}")
    )
    assert window == [hour_of_run_day(hour) for hour in hours]


def test_scheduled_runs_align_to_half_hour_boundaries():
    schedule = calendar.ScoringSchedule()
    run_numbers = schedule.run_numbers(RUN_TIME.replace(hour=11, minute=1), RUN_TIME)
    assert list(map(schedule.run_time, run_numbers)) == [
        RUN_TIME.replace(hour=11, minute=30),
        RUN_TIME,
    ]


def test_read_prunes_partitions_by_day_and_event_kind(spark, tmp_path):
    write_day_partition(tmp_path, 9, "ninth")
    write_day_partition(tmp_path, 9, "other kind", kind="shareEvents")
    write_day_partition(tmp_path, 10, "tenth")
    write_corrupt_file(tmp_path / f"2019/07/11/{DWELL_EVENT_KIND}/part.parquet")
    source = EventFolders(spark, str(tmp_path))

    events = source.read(july_dates(9, 10, 9, 8)).select(
        "device_id", "short_time", "folder_day"
    )
    assert_rows_equal(
        events, [("ninth", None, *july_dates(9)), ("tenth", None, *july_dates(10))]
    )
    assert source.days() == july_dates(9, 10, 11)
    assert source.read(july_dates(1)).schema == schemas.EVENTS


def test_read_handles_column_name_drift_across_partitions(spark, tmp_path):
    write_day_partition(tmp_path, 8, "side app", appName="mini")
    write_day_partition(tmp_path, 9, "exported names", appName="main")
    for day in (9, 10):
        path = tmp_path / f"2019/07/{day:02}/{DWELL_EVENT_KIND}/own.parquet"
        write_rows(path, "dwell_events", [event(f"own names {day}", "k-1", 2)])
    write_day_partition(tmp_path, 11, "no app")
    views = extract_history_views(
        EventFolders(spark, str(tmp_path)).read().fillna("en", "tenant")
    )
    devices = ["exported names", "own names 9", "own names 10", "no app"]
    assert_rows_equal(views, [(device, "k", 2) for device in devices])


def test_read_cohort_rejects_mismatched_csv_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("deviceId,note\n007,x\n")
    assert_rows_equal(read_cohort(spark, str(tmp_path)), [("007",)])
    (tmp_path / "2.csv").write_text("note,deviceId\nx,008\n")
    with pytest.raises(Exception, match="header"):
        read_cohort(spark, str(tmp_path)).collect()


def test_read_raises_on_missing_root_or_columns(spark, tmp_path):
    for source_cls in (EventFolders, LogFolders):
        with pytest.raises(FileNotFoundError):
            source_cls(spark, str(tmp_path / "absent")).read()
    folder = tmp_path / "2019/07/09" / DWELL_EVENT_KIND
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"deviceId": ["d"]}), folder / "part.parquet")
    with pytest.raises(ValueError, match="hashId, overallTimeSpent"):
        EventFolders(spark, str(tmp_path)).read()


def test_cutover_reads_one_root_per_day_and_legacy_rows_pass_app_filter(
    spark, tmp_path
):
    old, new = tmp_path / "old", tmp_path / "new"
    write_day_partition(old, 9, "before")
    write_day_partition(new, 10, "after", appName="main")
    write_day_partition(new, 11, "side app", appName="mini")
    write_corrupt_file(old / f"2019/07/10/{DWELL_EVENT_KIND}/part.parquet")
    write_corrupt_file(new / f"2019/07/09/{DWELL_EVENT_KIND}/part.parquet")
    source = CutoverEventSource(
        EventFolders(spark, str(old)), EventFolders(spark, str(new)), *july_dates(10)
    )

    assert_rows_equal(
        filter_app(source.read()).select("device_id", "app_name", "source_root"),
        [("before", None, "legacy"), ("after", "main", "current")],
    )
    assert source.read(july_dates(9)).count() == 1


def test_log_folders_and_log_table_return_same_recent_lines(spark, tmp_path):
    in_window = [
        make_log_row("first", 9, 5),
        make_log_row("", 9, 5),
        make_log_row("just in time", 11, 60),
    ]
    rows = [*in_window, make_log_row("too late", 11, 61), make_log_row("too old", 8)]
    folders = LogFolders(spark, write_log_files(tmp_path / "log", rows))
    write_corrupt_file(tmp_path / "log/2019/07/12/12/part.gz")
    table = Tables(spark, write_tables(tmp_path / "tables", raw_log=rows)).log

    for log in (folders, table):
        assert_rows_equal(
            read_recent_lines(log, RUN_TIME), [row.values() for row in in_window]
        )
        assert read_recent_lines(log, hour_of_run_day(3)).isEmpty()


def test_only_oversized_log_files_are_repartitioned(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_log_row(str(line), hour)
        for hour, size in ((9, 20), (10, 900))
        for line in range(size)
    ]
    lines = LogFolders(
        session, write_log_files(tmp_path, rows), oversized_bytes=500
    ).read()
    by_hour = lines.selectExpr("folder_hour", "spark_partition_id() AS task").groupBy(
        "folder_hour"
    )
    counts = by_hour.agg(count("*"), count_distinct("task"))
    assert_rows_equal(
        counts, [(hour_of_run_day(9), 20, 1), (hour_of_run_day(10), 900, 8)]
    )


def test_catalog_export_is_mapped_to_catalog_schema(spark, tmp_path):
    document = {
        "_id": "k-1",
        "createdAt": "2019-07-10T08:00:00",
        "publishGroupList": [{"countryCode": "IN", "unrelated": 1}],
        "title": "Title",
    }
    (tmp_path / "catalog.json").write_text(json.dumps(document))
    catalog = open_catalog(spark, str(tmp_path / "catalog.json"))
    assert catalog.schema == schemas.CATALOG
    assert_rows_equal(
        catalog.select("hash_id", "created_at", "publish_groups.country_code", "title"),
        [("k-1", datetime(2019, 7, 10, 8), ["IN"], "Title")],
    )


def test_cohorts_are_read_verbatim_and_deduplicated_on_write(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    csv_path.write_text(',deviceId\n0,d1\n1,d1\n2, d1 \n3,"x, ""y"""\n4,\n5,007\n')
    write_cohort(
        read_cohort(spark, str(csv_path)).where("device_id = 'd1'"), str(tmp_path / "b")
    )

    input_paths = {"a": str(csv_path), "b": str(tmp_path / "b")}
    members = cohorts.load_cohorts(spark, input_paths, str(tmp_path))

    only_in_a = [" d1 ", 'x, "y"', "007"]
    in_both = [("a", "d1", 2, True), ("b", "d1", 1, True)]
    assert_rows_equal(
        members, [*in_both, *(("a", device, 1, False) for device in only_in_a)]
    )
    saved = read_cohort(spark, cohort_path(str(tmp_path), "a"))
    assert_rows_equal(saved, [(device,) for device in ["d1", *only_in_a]])
    with pytest.raises(AnalysisException, match="already exists"):
        write_cohort(saved, str(tmp_path / "b"))


def test_read_cohort_requires_device_id_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user\nd1\n")
    with pytest.raises(ValueError, match="no deviceId column"):
        read_cohort(spark, str(tmp_path / "a.csv"))


def test_reingesting_an_hour_overwrites_only_that_hour(spark, tmp_path):
    rows = [make_log_row(batch(("d", "k-1", hour)), hour) for hour in (-1, 9, 10)]
    log = LogFolders(
        spark, write_log_files(tmp_path / "log", [*rows, make_log_row("cut {", 10)])
    )
    archive = EventArchive(spark, str(tmp_path / "archive"))

    ingest.ingest_raw_log(log, archive, TODAY)
    ingest.ingest_raw_log(log, archive, TODAY)
    assert_rows_equal(archive.events().select("time_spent"), [(9,), (10,)])
    assert_rows_equal(
        archive.quarantine(), [(hour_of_run_day(10), rows[2]["file_path"], "cut {")]
    )

    write_log_files(
        tmp_path / "log",
        [make_log_row(batch(("d", "k-1", 77)), hour) for hour in (9, 10)],
    )
    with stopped_at_commit(1):
        ingest.ingest_raw_log(log, archive, TODAY, [10])
    assert_rows_equal(archive.events().select("time_spent"), [(9,), (10,)])
    ingest.ingest_raw_log(log, archive, TODAY, [10])
    assert_rows_equal(archive.events().select("time_spent"), [(9,), (77,)])
    assert archive.quarantine().isEmpty()


def test_audit_writes_rejected_records_with_reasons(spark, tmp_path):
    rows = [
        make_log_row(batch(("d", "k-1", 5), ("d", "k-1", -3))),
        make_log_row("cut {"),
    ]
    lines = LogFolders(spark, write_log_files(tmp_path / "log", rows)).read()
    ingest.audit_raw_log(lines, str(tmp_path / "audit"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "audit")).select(
            "outcome", "raw_line", "dwell_text"
        ),
        [
            ("accepted", None, None),
            ("out_of_range", None, "-3"),
            ("malformed_line", "cut {", None),
        ],
    )
