"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from dwellmap.llm import joins, near_duplicates, queries
from dwellmap.llm.components import connected_components
from dwellmap.llm.minhash import MinHashConfig, signature_matrix
from dwellmap.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from dwellmap.runtime import materialize
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.test_words import shingles
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)

RULE = queries.NEAR_DUPLICATE_RULE


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, RULE.shingle_words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingle_sets[key]), min(groups[key]), key == min(groups[key]))
        for key in shingle_sets
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    edited = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def test_sample_corpus_groups_match_brute_force(spark, realistic, sample_documents):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    result = queries.near_duplicates(spark, realistic)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert_rows_equal(result, expected)
    assert sum(not row[3] for row in expected) > 50


def test_tiling_skewed_buckets_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 12)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    base = prose(0, 200)
    texts = [apply_random_edits(base, seed, 1) for seed in range(150)]
    # Add pairs that match only each other but share LSH buckets with the large group.
    for seed in range(1000, 1030):
        variant = apply_random_edits(base, seed, 6)
        texts += [variant, apply_random_edits(variant.split(), -seed, 5)]
    rows = list(enumerate(texts))
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), RULE), brute_force_groups(rows)
    )


def test_large_group_generates_few_candidate_pairs_per_document(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized.setdefault(label, []).append(materialize(df, label))
        return materialized[label][-1]

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    base = prose(0, 150)
    texts = [
        apply_random_edits(base, n, 1) if n % 3 == 0 else " ".join(prose(n, 30))
        for n in range(6000)
    ]
    groups = near_duplicate_groups(documents(spark, enumerate(texts)), RULE)
    assert_rows_equal(
        groups.select("doc_id", "component_id"), [(n, n % 3 and n) for n in range(6000)]
    )
    assert materialized["pairs"][0].count() < 5 * 2000
    assert materialized["mixed"][0].isEmpty()


def test_tile_finds_edges_missed_by_hub_comparison():
    base = prose(1, 200)
    texts = pa.array(
        [
            " ".join(base),
            apply_random_edits(base, 1, 1),
            apply_random_edits(base, 2, 1),
            apply_random_edits(base, 3, 30),
        ]
    )
    sketches = RULE.sketch(texts)
    tile = pa.table(
        {
            "root": [1, 2, 2, 4],
            "text": texts,
            "signature": sketches.field("signature"),
            "buckets": [[row, 9] for row in range(4)],
            "bucket": [9] * 4,
        }
        | dict.fromkeys(["block", "first_block", "second_block"], [0] * 4)
    )
    assert near_duplicates._find_component_edges(RULE, tile).to_pylist() == [
        {"node": 2, "root": 1}
    ]


def test_threshold_boundaries_transitive_matches_and_edge_case_texts(spark):
    words = prose(2, 103)
    chain = prose(3, 400)
    long_doc = prose(4, 400_000)
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:83]).upper()),
        (3, " ".join(words[21:])),
        (4, None),
        (5, ""),
        (6, " \n "),
        (7, "Two words"),
        (8, "two\x0bWORDS "),
        (9, "É"),
        (10, "é"),
        (11, " ".join(long_doc)),
        (-12, apply_random_edits(long_doc, 5, 500)),
        *(
            (200 - step, " ".join(chain[8 * step : 8 * step + 100]))
            for step in range(30)
        ),
    ]
    expected = brute_force_groups(rows)
    assert [row[2] for row in expected[:13]] == [
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        -12,
        -12,
        171,
    ]
    df = with_colliding_columns(documents(spark, rows))
    assert_rows_equal(near_duplicate_groups(df, RULE), expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = (" ".join(prose(seed, 60)) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (None, first),
        (2, first),
        (2, second),
        (None, third),
    ]
    rows += [(3, None), (4, None)]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    )
    collected = deduplicated_df.collect()
    assert_columns_preserved(deduplicated_df, collected)
    expected = [(1, first), (2, second), (None, third), (3, None), (4, None)]
    assert_rows_equal([row[:2] for row in collected], expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 200) for node in [*range(201, 300), 500]]
    assert_rows_equal(
        connected_components(frame(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(miss_probability):
    config = MinHashConfig(miss_probability=miss_probability)

    def prune_probability(similarity: float) -> float:
        match_prob = similarity + (1 - similarity) / 256
        survival_probs = np.ones(1)
        for min_agreements in config.fewest_agreements():
            for _ in range(config.batch_hashes):
                survival_probs = np.convolve(
                    survival_probs, [1 - match_prob, match_prob]
                )
            survival_probs[:min_agreements] = 0
        return 1 - survival_probs.sum()

    assert prune_probability(0.8) <= miss_probability
    assert prune_probability(0.5) > 0.999
    assert (1 - 0.8**config.band_hashes) ** config.bands <= miss_probability


def test_signature_agreement_is_consistent_with_independent_hashes():
    agreements = []
    for seed in range(300):
        words = prose(seed, 183, 10**6)
        pair = pa.array([" ".join(words), " ".join(words[:147])])
        left, right = signature_matrix(RULE.sketch(pair).field("signature"))
        agreements.append(np.mean(left == right))
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.006)
    assert np.std(agreements) == pytest.approx((0.8 * 0.2 / len(left)) ** 0.5, rel=0.15)
