"""Tests that sketches approximate exact shingle-set similarity and merge losslessly."""

import pytest
from pyspark.sql.functions import size

from dwellmap.llm.fingerprints import (
    SketchConfig,
    containment,
    estimate_containment,
    fingerprint,
    merge_sketches,
    resemblance,
)
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.test_words import shingles
from tests.llm.texts import documents, prose, with_colliding_columns

LONG_TEXT = prose(0, 300_000)


def compare_pairs(
    spark, pairs: list[tuple], config: SketchConfig = SketchConfig()
) -> list:
    df = frame(spark, "ours string, theirs string", pairs)
    sketches = df.withColumns({name: config.sketch(name) for name in df.columns})
    return sketches.select(
        containment("ours", "theirs"),
        resemblance("ours", "theirs"),
        fingerprint("ours") == fingerprint("theirs"),
        size("theirs.hashes"),
    ).collect()


def test_estimates_are_exact_without_scaling(spark):
    pairs = [
        (" ".join(LONG_TEXT[:50]), " ".join(LONG_TEXT[start:90]))
        for start in (0, 20, 46, 88)
    ]
    for (left, right), row in zip(
        pairs, compare_pairs(spark, pairs, SketchConfig(scale=1))
    ):
        left = shingles(left, 5)
        right = shingles(right, 5)
        overlap = len(left & right)
        assert row[:2] == pytest.approx(
            (overlap / len(left), overlap / len(left | right))
        )


def test_containment_detects_passage_in_long_text(spark):
    full_text = " ".join(LONG_TEXT)
    passages = [LONG_TEXT[-400:], LONG_TEXT[:1000] + prose(1, 1000), prose(2, 400)]
    contained, partial, disjoint = compare_pairs(
        spark, [(" ".join(words), full_text) for words in passages]
    )
    assert contained[0] == 1 and contained[1] < 0.01
    assert partial[0] == pytest.approx(0.5, abs=0.1)
    assert disjoint[0] == 0
    assert contained[3] == pytest.approx(
        len(LONG_TEXT) / SketchConfig().scale, rel=0.03
    )


def test_sketches_without_hashes_fall_back_to_equality(spark):
    pairs = [(None, ""), ("One  word", "one\nword"), ("a", "b"), ("", "a")]
    result = compare_pairs(spark, pairs, SketchConfig(scale=10**9))
    assert [row[:3] for row in result] == [(1, 1, True)] * 2 + [(0, 0, False)] * 2


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    chunks = [
        (1, " ".join(LONG_TEXT[:1004])),
        (1, " ".join(LONG_TEXT[1000:2000])),
        (2, None),
    ]
    merged = merge_sketches(documents(spark, chunks))
    assert_rows_equal(
        merged, merge_sketches(documents(spark, [(1, " ".join(LONG_TEXT[:2000]))]))
    )
    boundary_text = " ".join(LONG_TEXT[900:1100])
    rows = [
        (1, boundary_text),
        (1, boundary_text),
        (None, " ".join(prose(3, 200))),
        (2, None),
    ]
    result = estimate_containment(
        with_colliding_columns(documents(spark, rows)), merged
    )
    assert_rows_equal(
        result.drop("n_hashes"), [(1, 1.0), (1, 1.0), (None, 0.0), (2, None)]
    )
    assert estimate_containment(documents(spark, []), merged).collect() == []
