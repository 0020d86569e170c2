"""Boundary-value tests for column expressions."""

import string
import unicodedata
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, timestamp_micros

from dwellmap.functions import base, draws, dwell, ids, maps, text, times, vectors
from tests.compare import assert_rows_equal
from tests.helpers import evaluate_expression
from tests.samples import INF, NAN


def test_item_id_prefix_and_trim(spark):
    hash_ids = ["abc-1", "abc-12", "a-b-1", "abc", "a", "", "é😀-😀", None]
    prefixes = evaluate_expression(spark, ids.item_id_prefix("x"), "string", hash_ids)
    trimmed = evaluate_expression(spark, ids.item_id_trim("x"), "string", hash_ids)
    assert prefixes == ["abc", "abc", "a", "abc", "a", "", "é😀", None]
    assert trimmed == ["abc", "abc-", "a-b", "a", "", "", "é😀", ""]


def test_hash_and_bucket_of_known_ids(spark):
    device_ids = ["", "abc", "dev-1", "polygenelubricants", "é😀", None]
    hashes = evaluate_expression(spark, ids.string_hash("x"), "string", device_ids)
    assert hashes == [0, 96354, 95475833, -(2**31), 135735, None]
    assert evaluate_expression(spark, ids.hash_bucket("x"), "string", device_ids) == [
        1,
        55,
        34,
        49,
        36,
        None,
    ]


@given(st.lists(st.text(max_size=60), min_size=20, max_size=40))
def test_string_hash_matches_int32_polynomial_hash_of_code_points(spark, texts):
    sums = [
        sum(ord(c) * 31**power for power, c in enumerate(reversed(t))) for t in texts
    ]
    expected = [(total + 2**31) % 2**32 - 2**31 for total in sums]
    assert evaluate_expression(spark, ids.string_hash("x"), "string", texts) == expected


def test_clamp_dwell_preserves_null_and_nan(spark):
    clamped = evaluate_expression(
        spark, dwell.clamp_dwell("x"), "double", [-4, 0, 12.5, 31, INF, None, NAN]
    )
    assert_rows_equal([clamped], [(0, 0, 12.5, 30, 30, None, NAN)])


def test_dwell_ratings_and_weights(spark):
    ratings = evaluate_expression(
        spark, dwell.dwell_rating("x"), "double", [1, 2, 20, 59, 60, NAN, None]
    )
    weights = evaluate_expression(
        spark, dwell.dwell_weight("x"), "double", [-9, 7.9, 8, 100, 5000]
    )
    assert ratings == [-1, 0.5, 5, 5, -1, -1, -1]
    assert weights == [1, 1, 2, 13, 13]


def test_epoch_conversion_handles_seconds_and_milliseconds(spark):
    expected_days = {
        1_704_067_200: "2024/01/01",
        1_704_067_200_000: "2024/01/01",
        14_999_999_999: "2445/05/01",
        15_000_000_000: "1970/06/23",
        -1: "1969/12/31",
        -62_135_596_800: "0001/01/01",
        -62_135_596_801: "1970/01/01",
        253_402_300_800_000: "1970/01/01",
        None: "1970/01/01",
    }
    assert evaluate_expression(
        spark, times.epoch_to_day("x"), "bigint", expected_days
    ) == list(expected_days.values())
    months = evaluate_expression(
        spark, times.epoch_to_month("x"), "bigint", expected_days
    )
    assert months == [day[:7] for day in expected_days.values()]
    dates = evaluate_expression(
        spark, times.epoch_to_date("x"), "bigint", [-1, 2**63 - 1, -(2**63)]
    )
    assert dates == [date(1969, 12, 31), None, None]


def test_day_diff_and_month_diff(spark):
    days = times.day_diff("x", lit("2020/02/28"))
    assert evaluate_expression(spark, days, "string", ["2020/03/01", "2020/02/27"]) == [
        2,
        -1,
    ]
    months = times.month_diff("x", lit(0))
    assert evaluate_expression(
        spark, months, "bigint", [1_296_000_000, -2_592_000_000]
    ) == [0.5, -1]


def test_timestamp_conversion_is_independent_of_session_time_zone(spark):
    timestamps = [
        datetime(2019, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = evaluate_expression(
        spark, times.epoch_micros("x"), "timestamp_ntz", timestamps
    )
    assert micros == [1_552_185_000_000_001, -1]
    round_trip = times.from_instant(timestamp_micros(times.epoch_micros("x")))
    assert (
        evaluate_expression(spark, round_trip, "timestamp_ntz", timestamps)
        == timestamps
    )


def test_as_utc_converts_aware_datetime():
    ist_time = datetime(2019, 7, 12, 3, tzinfo=timezone(timedelta(hours=5, minutes=30)))
    assert times.as_utc(ist_time) == datetime(2019, 7, 11, 21, 30)


def test_divide_maps_keeps_only_shared_keys(spark):
    quotient = maps.divide_maps("x", expr("map('b', 0D, 'c', 1D, 'd', 4D)"))
    actual = evaluate_expression(
        spark, quotient, "map<string,double>", [{"a": 1, "b": 2, "d": 1}, {}]
    )
    assert actual == [pytest.approx({"b": 2e10, "d": 0.25}), {}]


def test_cluster_from_key_accepts_only_canonical_non_negative_integers(spark):
    assert evaluate_expression(
        spark, maps.cluster_from_key("x"), "string", ["0", "13"]
    ) == [0, 13]
    invalid_keys = ["01", "-1", "+1", "", "1\n", " 1", "٣", "1234567890"]
    assert set(
        evaluate_expression(spark, maps.cluster_from_key("x"), "string", invalid_keys)
    ) == {None}


def test_rounded_ratio_rounds_half_to_even(spark):
    ratio = base.rounded_ratio("x", lit(80_000), 3)
    assert evaluate_expression(spark, ratio, "bigint", [1000, 1080]) == [0.012, 0.014]
    assert evaluate_expression(
        spark, base.rounded_ratio(lit(1), "x", 3), "bigint", [0]
    ) == [None]


def test_vector_validation(spark):
    cases = [[3, 4], [12, 16], [NAN, 0], [None, 0], [INF, 0], [], None, [1], [1e200, 0]]
    is_valid = evaluate_expression(
        spark, vectors.is_valid_vector("x"), "array<double>", cases
    )
    assert is_valid == [True, False, False, False, False, False, False, True, False]
    assert evaluate_expression(
        spark, vectors.vector_status("x", 2), "array<double>", cases
    ) == [
        *("ok", "bad_norm", "not_finite", "not_finite", "not_finite"),
        *("bad_norm", "missing", "wrong_length", "bad_norm"),
    ]


def test_dominant_topic_breaks_ties_by_lowest_index(spark):
    mixtures = [[0.25, 0.5, 0.5], [0, 0], [1], [0.25, 0.75]]
    assert evaluate_expression(
        spark, vectors.dominant_topic("x"), "array<double>", mixtures
    ) == [1, 0, 0, 1]
    margins = evaluate_expression(
        spark, vectors.dominant_topic_margin("x"), "array<double>", mixtures
    )
    assert margins == [0, 0, None, 0.5]


def test_normal_vectors_are_standard_normal_uncorrelated_and_deterministic(spark):
    keys = [f"key{i}" for i in range(3000)]
    samples = np.array(
        evaluate_expression(spark, draws.normal_vector(1, "x", 20), "string", keys)
    )
    standard_error = 1 / np.sqrt(samples.size)
    assert abs(samples.mean()) < 5 * standard_error
    assert abs(samples.var() - 1) < 8 * standard_error
    assert abs((abs(samples) < 1).mean() - 0.6827) < 3 * standard_error
    assert abs(np.corrcoef(samples.T) - np.eye(20)).max() < 5 / np.sqrt(len(keys))
    reversed_samples = evaluate_expression(
        spark, draws.normal_vector(1, "x", 20), "string", keys[::-1]
    )
    assert reversed_samples[::-1] == samples.tolist()
    assert (
        evaluate_expression(spark, draws.normal_vector(2, "x", 20), "string", keys[:1])
        != reversed_samples[-1:]
    )


def test_tokenize_matches_python_split(spark):
    categories = ("Zs", "Zl", "Zp", "Cc", "Cf")
    invisible_chars = [
        char
        for char in map(chr, range(0x10000))
        if unicodedata.category(char) in categories
    ]
    texts = ["a\x1cb\x1dc\x1ed\x1f\x1fe\x1bf\u200bg", "a".join(invisible_chars)]
    tokens = evaluate_expression(spark, text.tokenize("x"), "string", texts)
    assert tokens == [["a", "b", "c", "d", "e\x1bf\u200bg"], texts[1].split()]


def test_text_words_lowercases_and_strips_ascii_punctuation(spark):
    texts = ["It's a WELL-known  fact, “ok” $5", "a b c\td", string.punctuation, None]
    assert evaluate_expression(spark, text.text_words("x"), "string", texts) == [
        ["its", "a", "wellknown", "fact", "“ok”", "5"],
        ["a", "b", "c", "d"],
        [],
        [],
    ]
