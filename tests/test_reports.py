"""Tests for reports on small synthetic inputs, against hand-computed rows and schemas."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from dwellmap.queries import all_queries
from tests.compare import assert_rows_equal
from tests.samples import (
    NAN,
    article,
    event,
    hour_of_run_day,
    make_log_row,
    write_tables,
)

TIMESTAMP = datetime(2019, 7, 10, 8)
NINTH, TENTH, ELEVENTH = (date(2019, 7, day) for day in (9, 10, 11))
DAY = 86_400_000
JULY_9_EPOCH_MS = 1_562_630_400_000


def mixture(*weights: float) -> list[float]:
    return [*weights, *[0.0] * (10 - len(weights))]


def make_event_at(
    device_id: str | None, event_timestamp: int | None, hash_id: str = "k-1"
) -> dict:
    return event(device_id, hash_id, 1, event_timestamp=event_timestamp)


CASES = {
    "compare_cohorts": (
        {
            "dwell_events": [
                *(event("x", "k-1", 4), event("x", "k-2", 50), event("x", "m-1", 2)),
                *(
                    event("y", "k-1", 12),
                    event("unlisted", "k-1", 9),
                    event("y", "m-1", NAN),
                ),
            ],
            "cohort_devices": [("x", "a"), ("x", "a"), ("y", "a"), ("y", "b")],
        },
        """cohort string, folder_day date, device_count bigint, view_count bigint,
        mean_device_dwell double, stddev_device_dwell double""",
        [("a", ELEVENTH, 2, 3, 22, math.sqrt(200)), ("b", ELEVENTH, 1, 1, 12, None)],
    ),
    "activity_by_period": (
        {
            "dwell_events": [
                *(
                    make_event_at("x", JULY_9_EPOCH_MS),
                    make_event_at("y", JULY_9_EPOCH_MS // 1000, "m-1"),
                ),
                *(make_event_at("x", JULY_9_EPOCH_MS + DAY), make_event_at(None, None)),
            ]
        },
        """period_kind string, period string, event_count bigint, device_count bigint,
        item_count bigint""",
        [
            *(("day", "2019/07/09", 2, 2, 2), ("day", "2019/07/10", 1, 1, 1)),
            *(("day", "1970/01/01", 1, 0, 1), ("month", "1970/01", 1, 0, 1)),
            ("month", "2019/07", 3, 2, 2),
        ],
    ),
    "event_arrival_lag": (
        {
            "dwell_events": [
                make_event_at("x", ts)
                for ts in (
                    JULY_9_EPOCH_MS,
                    JULY_9_EPOCH_MS + 5,
                    JULY_9_EPOCH_MS + 3 * DAY,
                    None,
                )
            ]
        },
        "folder_day date, lag_days int, event_count bigint, event_share double",
        [(ELEVENTH, 2, 2, 0.5), (ELEVENTH, -1, 1, 0.25), (ELEVENTH, None, 1, 0.25)],
    ),
    "reader_tenure": (
        {
            "dwell_events": [
                make_event_at("x", JULY_9_EPOCH_MS + days * DAY)
                for days in (-15, 0, 0, 9)
            ]
        },
        """device_id string, first_day date, last_day date, tenure_days int, tenure_months double,
        active_days bigint""",
        [("x", date(2019, 6, 24), NINTH, 15, 0.5, 2)],
    ),
    "category_dwell_profile": (
        {
            "dwell_events": [
                *(
                    event("x", "k-1", 8, short_time=1.0),
                    event("x", "k-1", NAN, short_time=1.0),
                ),
                event("x", "k-1", 5, short_time=None, category="sports"),
            ]
        },
        "device_id string, category string, short_sum double, overall_sum double, ratio double",
        [("x", "my_feed", 2, 8, 0.25)],
    ),
    "score_prediction_error": (
        {
            "dwell_events": [
                event("x", "k-1", 7),
                event("y", "k-1", 99),
                event("x", "k-1", 9, 10),
            ],
            "device_clusters": [("x", 1, TIMESTAMP), ("y", 1, TIMESTAMP)],
            "article_scores": [("k", [("1", 10.0)], TIMESTAMP)],
        },
        """cluster_no int, view_count bigint, mean_score double, mean_dwell double,
        mean_abs_error double, rms_error double""",
        [(1, 2, 10, 18.5, 11.5, math.sqrt((9 + 400) / 2))],
    ),
    "score_drift": (
        {
            "article_stats": [("k", 1, 30, 2), ("k", 2, 6, 1), ("k", 3, 8, 2)],
            "article_scores": [("k", [("1", 10.0), ("2", 5.0)], TIMESTAMP)],
        },
        "item_id string, cluster_key string, drift double, updated_at timestamp_ntz",
        [("k", "1", 1.5, TIMESTAMP)],
    ),
    "scoring_schedule_coverage": (
        {
            "raw_log": [
                make_log_row("", *arrival)
                for arrival in ((9, 16), (9, 16), (9, 181), (-1, 16))
            ]
        },
        "folder_hour timestamp_ntz, times_read int, line_count bigint, file_count bigint",
        [
            (hour_of_run_day(9), 6, 2, 1),
            (hour_of_run_day(9), 0, 1, 1),
            (hour_of_run_day(-1), 2, 1, 1),
        ],
    ),
    "segment_top_terms": (
        {
            "dwell_events": [
                *(event("x", "k-1", 60), event("y", "m-1", 60)),
                *(event(f"d{n}", item, 1) for n in range(5) for item in ("k-1", "m-1")),
            ],
            "articles": [article("k-1", "goal goal vote"), article("m-1", "vote")],
            "device_clusters": [("x", 0, TIMESTAMP), ("y", 12, TIMESTAMP)],
        },
        """cluster_no int, term_rank int, term string, term_count bigint, device_count bigint,
        lift double""",
        [
            (0, 1, "goal", 2, 1, 4 / 3),
            (0, 2, "vote", 1, 1, 2 / 3),
            (12, 1, "vote", 1, 1, 2),
        ],
    ),
    "returning_reader_views": (
        {
            "dwell_events": [
                *(
                    event("x", "k-1", 1, day=5),
                    event("x", "k-1", 57),
                    event("new", "k-1", 3),
                ),
                *(event("x", "m-1", 2), event("x", "m-1", 58)),
            ],
            "articles": [article("k-1", "a"), article("m-1", "b")],
        },
        "origin string, device_id string, item_id string, dwell double",
        [("history", "x", "k", 57)],
    ),
    "item_id_rule_mismatches": (
        {
            "dwell_events": [
                event("x", hash_id, 1)
                for hash_id in ("abc-1", "abc-12", "abc-12", "abcde")
            ],
            "articles": [article("abc-1", "a")],
        },
        """hash_id string, prefix_id string, trimmed_id string, event_count bigint,
        prefix_known boolean, trimmed_known boolean""",
        [
            ("abc-12", "abc", "abc-", 2, True, False),
            ("abcde", "abcde", "abc", 1, False, True),
        ],
    ),
    "reader_retention": (
        {
            "dwell_events": [
                event(device, None, None, day)
                for device, day in (("x", 9), ("x", 11), ("y", 9), ("z", 10), ("", 12))
            ],
            "cohort_devices": [("x", "a"), ("y", "a"), ("y", "a")],
        },
        """cohort string, start_day string, return_day string, days_later int,
        device_count bigint, returned_count bigint, retention double""",
        [
            ("a", "2019/07/09", "2019/07/10", 1, 2, 0, 0),
            ("a", "2019/07/09", "2019/07/11", 2, 2, 1, 0.5),
            (None, "2019/07/10", "2019/07/11", 1, 1, 0, 0),
        ],
    ),
    # Hashing puts "a" and "k" in one segment and "b" in another. Stored assignments group "a" with "b".
    "backtest_segment_ranking": (
        {
            "dwell_events": [
                *(event("b", "q-1", 10, day=10), event("k", "p-1", 20, day=10)),
                *(event("a", "p-1", 0), event("a", "q-1", 90)),
            ],
            "device_clusters": [("a", 1, TIMESTAMP), ("b", 1, TIMESTAMP)],
        },
        "scheme string, folder_day date, device_count bigint, view_count bigint, mean_ndcg double",
        [
            ("stored", ELEVENTH, 1, 2, 1),
            *(
                (scheme, ELEVENTH, 1, 2, 1 / math.log2(3))
                for scheme in ("hash", "single")
            ),
        ],
    ),
    "match_articles_to_segments": (
        {
            "device_vectors": [
                ("x", mixture(1)),
                ("y", mixture(0, 1)),
                ("z", mixture(2)),
            ],
            "device_clusters": [(device, 13, TIMESTAMP) for device in "xyz"],
            "dwell_events": [event("z", "read-1", None)],
            "article_mixtures": [
                *((1, "both", mixture(0, 0, 1)), (2, "both", mixture(0.3, 0.3))),
                *((3, "one", mixture(1)), (4, "read", mixture(1, 1))),
                *((5, "damaged", mixture(1, 1)), (6, "damaged", None)),
            ],
        },
        "cluster_no int, match_rank int, item_id string, similarity double",
        [(13, 1, "both", 1), (13, 2, "one", math.sqrt(0.5))],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_schema_and_rows(spark, tmp_path, name):
    tables, schema, expected = CASES[name]
    result = all_queries()[name](spark, write_tables(tmp_path, **tables))
    assert result.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_rows_equal(result, expected)
