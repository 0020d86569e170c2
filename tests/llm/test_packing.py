"""Tests that sequence packing preserves all tokens and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellmap.llm import joins, queries
from dwellmap.llm.packing import (
    TOKEN_TYPE,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from dwellmap.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    solve_relaxation,
)
from dwellmap.llm.vocabularies import Encoder, vocabulary_file
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.texts import documents, with_colliding_columns

FRAGMENTS = [" ", " a", "  ", "\n", "\xa0", "é", "'s", "<|endoftext|>", " " * 300]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return vocabulary_file(queries.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> Encoder:
    return Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))


def expected_pieces(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    chunks = []
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 2], TOKEN_TYPE)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_sequences(packed_rows: list) -> int:
    """Return the sequence count, asserting that sequences have no gaps and fit the capacity."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= 1024 and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.text() | st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_sample_corpus_packing_is_near_optimal(
    spark, realistic, sample_documents, tokenizer
):
    result = queries.packed_pieces(spark, realistic)
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int"] + ["bigint"] * 5
    packed_rows = result.collect()
    chunks = expected_pieces(
        tokenizer, [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in chunks],
    )
    assert (
        count_sequences(packed_rows)
        <= sum(row.length for row in packed_rows) / 1024 * 1.005
    )


def test_edge_case_documents_round_trip(spark, tokenizer, tokenizer_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 1023),
        (4, " a" * 1024),
        (5, " a" * 2047),
        (None, "é😀"),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, "long text " * 60_000)]
    df = with_colliding_columns(documents(spark, rows))
    packed_df = pack_chunks(tokenize_and_chunk(df, tokenizer_path))
    expected = expected_pieces(tokenizer, rows)
    packed_rows = packed_df.collect()
    assert_rows_equal([(*row[:4], bytes(row.ids)) for row in packed_rows], expected)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_rows)
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            bytes(row.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for row in sequences
        for chunk in row.pieces
    ]
    assert_rows_equal(unpacked, [(row[0], row[1], row[4]) for row in expected])


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer_path):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_path)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            frame(spark, "length int", [(0,), (None,), (11,), (10,)]), capacity=10
        )


@settings(max_examples=20)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_matches_histogram_and_is_near_lower_bound(counts):
    histogram = np.array([0, *counts])
    plan = plan_packing(histogram)
    packed_counts = np.zeros_like(histogram)
    for configuration, num_sequences in plan.uses.items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        np.add.at(packed_counts, list(configuration), num_sequences)
    assert packed_counts.tolist() == histogram.tolist()
    assert plan.lower_bound <= plan.sequences <= 1.01 * plan.lower_bound + 1


def test_lp_plan_outperforms_best_fit_on_adversarial_input():
    histogram = np.zeros(1025, np.int64)
    histogram[[516, 264, 260, 248]] = [6000, 6000, 6000, 12000]
    assert best_fit_decreasing(histogram.tolist(), Counter()).total() == 11000
    plan = plan_packing(histogram)
    assert plan.lower_bound == 9000 and plan.sequences <= 9002


@pytest.mark.parametrize(("shortest", "longest"), [(1, 60), (260, 500), (300, 900)])
def test_lp_relaxation_converges_with_small_rounding_loss(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest, 100_000)
    fractional, bound = solve_relaxation(np.bincount(lengths, minlength=1025))
    assert sum(fractional.values()) == pytest.approx(bound, rel=0.001)
    assert sum(map(int, fractional.values())) > 0.9 * bound
