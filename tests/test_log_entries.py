"""Tests for raw log parsing. The malformed lines are synthetic."""

import json
import random

import pytest

from dwellmap.operators import log_entries
from dwellmap.operators.log_entries import SCORING_RANGE, TRAINING_RANGE, LogDigest
from dwellmap.operators.views import raw_views
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.samples import batch, entry

VALID_ENTRY = json.dumps(entry("d", "k-1", 5))
VALID_ROW = (None, "TimeSpent-Front", "d", "k-1", 5)
NULL_ROW = (None,) * 5


def make_lines_df(spark, *lines):
    return frame(
        spark, "file_path string, raw_line string", [("f", line) for line in lines]
    )


def parsed(spark, *lines):
    entries = log_entries.unnest_batches(make_lines_df(spark, *lines))
    return entries.select(
        "line_fault", "event_name", "device_id", "hash_id", "time_spent"
    )


def get_line_faults(spark, lines):
    return log_entries.unnest_batches(make_lines_df(spark, *lines)).select(
        "raw_line", "line_fault"
    )


def test_invalid_json_is_flagged_as_malformed_line(spark):
    valid_line = f'{{"batch":[{VALID_ENTRY}]}}'
    lines = [
        *(
            None,
            "",
            "  ",
            "text",
            valid_line[:-1],
            valid_line[:-2],
            valid_line[:-1] + ',"sent":',
        ),
        *(
            valid_line + suffix
            for suffix in (" x", "}", "]", "]}", ",", ",1", ",{}", valid_line)
        ),
        *(
            valid_line + suffix
            for suffix in (',{"end_of_log_line":true}]} junk', ',"end_of_log_line"]')
        ),
        *(
            valid_line.replace('"', "'"),
            valid_line.replace("5", "NaN"),
            valid_line.replace("5", "05"),
        ),
        *(
            f'{{"batch":[{VALID_ENTRY},]}}',
            f'{{"batch":[1,{VALID_ENTRY}]',
            '{"batch":[{"event":"a\tb"}]}',
        ),
    ]
    assert_rows_equal(
        get_line_faults(spark, lines), [(line, "malformed_line") for line in lines]
    )


def test_missing_or_empty_batch_array_is_flagged_as_no_batch(spark):
    lines = [
        *(
            "null",
            "5",
            '"x"',
            "[]",
            "{}",
            f'[{{"batch":[{VALID_ENTRY}]}}]',
            f'{{"Batch":[{VALID_ENTRY}]}}',
        ),
        *(f'{{"batch":{value}}}' for value in ("null", "[]", '""', "5", VALID_ENTRY)),
        json.dumps({"batch": f"[{VALID_ENTRY}]"}),
        f'{{"batch":[{VALID_ENTRY}],"batch":5}}',
        f'{{"batch":[{VALID_ENTRY}],"batch":"[]"}}',
    ]
    assert_rows_equal(
        get_line_faults(spark, lines), [(line, "no_batch") for line in lines]
    )


@pytest.mark.parametrize(
    "odd",
    [
        "null",
        "1",
        '""',
        f"[{VALID_ENTRY}]",
        json.dumps(VALID_ENTRY),
        '{"properties":5}',
    ],
)
def test_element_type_mismatch_does_not_affect_other_entries(spark, odd):
    entries = parsed(spark, f'{{"batch":[{VALID_ENTRY},{odd},{VALID_ENTRY}]}}')
    assert_rows_equal(entries, [VALID_ROW, NULL_ROW, VALID_ROW])


def test_duplicate_json_keys_use_last_value(spark):
    lines = [
        '{"batch":[{"event":"a","event":"b"}]}',
        '{"batch":[{"event":"a"}],"batch":[{"event":"b"}]}',
        '{"batch":5,"batch":[{"event":"a","event":"b"}]}',
        '{"batch":[{"event":"b","properties":{"deviceId":"d"},"properties":{}}]}',
        '{"batch":[{"event":"b","properties":{"deviceId":"d"},"properties":5}]}',
    ]
    assert_rows_equal(parsed(spark, *lines), [(None, "b", None, None, None)] * 5)


def test_fields_are_unescaped_and_matched_by_exact_path(spark):
    line = (
        r' {"batch":[{"Event":"x","deviceId":"x","properties":{"hashId":"é📱\"",'
        '"more":{"timeSpent":1},"deviceId":12},"event":true}]} '
    )
    assert_rows_equal(parsed(spark, line), [(None, "true", "12", 'é📱"', None)])


def test_dwell_must_be_a_finite_number(spark):
    valid_values = {'"7.5"': 7.5, "2.5e+01": 25, '"-1E-1"': -0.1, "1" + "0" * 30: 1e30}
    invalid_values = (
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1e999"',
        '"5f"',
        '"0x1p3"',
        '""',
        "true",
        "[1]",
    )
    lines = [
        batch(("d", "k-1", 5)).replace("5", value)
        for value in (*valid_values, *invalid_values)
    ]
    expected = [*valid_values.values(), *[None] * len(invalid_values)]
    assert_rows_equal(
        parsed(spark, *lines).select("time_spent"), [(value,) for value in expected]
    )


def parse_line_reference(line: str) -> list[tuple]:
    """Parse a line with Python's json module into (fault, event == "e", device == "d") tuples."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def get_field(value, *path: str):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    try:
        elements = get_field(json.loads(line, parse_constant=reject_constant), "batch")
    except ValueError:
        return [("malformed_line", False, False)]
    if not elements or not isinstance(elements, list):
        return [("no_batch", False, False)]
    return [
        (
            None,
            get_field(e, "event") == "e",
            get_field(e, "properties", "deviceId") == "d",
        )
        for e in elements
    ]


def test_parser_matches_python_json_on_fuzzed_lines(spark):
    rng = random.Random(5)
    element = '{ "event" : "e" , "properties" : { "deviceId" : "d" } }'
    valid_tokens = (
        f'{{ "batch" : [ {element} , null , {element} ] , "more" : [ 1 ] }}'.split()
    )
    replacements = [
        *valid_tokens,
        *'[] {} "" 1.5 -0 1e 01 tru NaN \\ " "\\q" // \' ,'.split(),
        "",
        "\t",
        "\0",
    ]
    lines = set()
    while len(lines) < 20_000:
        tokens = list(valid_tokens)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.choice([0, 1, 1, 5, 13])] = [
                rng.choice(replacements)
            ]
        lines.add("".join(tokens))

    lines_df = frame(
        spark, "source string, raw_line string", [(line, line) for line in lines]
    )
    assert_rows_equal(
        log_entries.unnest_batches(lines_df).selectExpr(
            "source", "line_fault", "event_name <=> 'e'", "device_id <=> 'd'"
        ),
        [(line, *row) for line in lines for row in parse_line_reference(line)],
    )


def test_dwell_lower_bound_applies_only_to_training(spark):
    lines = make_lines_df(
        spark, batch(*((str(t), "k-1", t) for t in (-1, -0.9, 0, 100.9, 101)))
    )
    assert_rows_equal(
        raw_views(lines, TRAINING_RANGE).select("dwell"), [(-0.9,), (0,), (100.9,)]
    )
    assert_rows_equal(
        raw_views(lines, SCORING_RANGE).select("dwell"),
        [(-1,), (-0.9,), (0,), (100.9,)],
    )


def test_log_digest_returns_views_rejects_and_counts(spark):
    view_events = [
        ("d", "k-1", 5),
        ("d", "k-2", 9),
        ("", "k-1", 5),
        ("d", None, 5),
        ("d", "k-1", "n/a"),
    ]
    other_events = [("d", "k-1", 500), ("d", "k-1", 70, "App-Resume")]
    lines = make_lines_df(
        spark, batch(*view_events, *other_events), "cut {", "cut {", "{}"
    )
    digest = LogDigest(log_entries.digest_log(lines, TRAINING_RANGE))

    assert_rows_equal(digest.views(), [("d", "k", 9)])
    assert_rows_equal(
        digest.rejects().select("outcome", "raw_line", "dwell_text", "record_count"),
        [
            ("malformed_line", "cut {", None, 2),
            ("no_batch", "{}", None, 1),
            ("no_device", None, "5", 1),
            ("no_article", None, "5", 1),
            ("bad_dwell", None, "n/a", 1),
            ("out_of_range", None, "500", 1),
        ],
    )
    counts = digest.outcome_counts()
    assert (counts["accepted"], counts["other_event"], sum(counts.values())) == (
        2,
        1,
        10,
    )
