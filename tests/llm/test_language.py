"""Tests for forward-backward segmentation, language identification and language filtering."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from dwellmap.llm import queries
from dwellmap.llm.language import fit_languages, filter_by_language
from dwellmap.llm.segmentation import MAX_WORD_BYTES, PieceTrie, distinct_words
from dwellmap.llm.vocabularies import vocabulary_file
from tests.helpers import evaluate_expression, frame
from tests.llm.texts import assert_columns_preserved, documents, with_colliding_columns

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"
TRIE = PieceTrie(
    [b" a", b" ab", b"ab", b"ba", b"aba", b"bab", b"a b", b"AB", "é".encode()]
)
WORDS = [b"a", b"abababab", "bébé".encode(), b"baab", b"zab"]


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def fit(spark, rows):
    return fit_languages(
        frame(spark, LABELLED_SCHEMA, rows),
        vocabulary_file(queries.LANGUAGE_VOCABULARY),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [("en", ENGLISH), ("de", GERMAN), ("de", GERMAN), (None, "x"), ("fr", None)],
    )


def test_forward_backward_matches_brute_force_enumeration():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 3).T
    words = pa.array(WORDS)
    counts = np.arange(1, len(WORDS) + 1)
    likelihoods, piece_counts = [], Counter()
    for word, count in zip(WORDS, counts):
        paths = list(iter_segmentations(b" " + word))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            for piece_id in path:
                piece_counts[piece_id] += (
                    count * probabilities[path, 0].prod() / likelihoods[-1][0]
                )
    assert TRIE.log_likelihoods(words, probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(TRIE.pieces))]
    assert TRIE.expected_counts(words, counts, probabilities[:, 0]) == pytest.approx(
        expected
    )


def test_long_words_are_split_without_dropping_bytes():
    words, word_ids = distinct_words(pa.array(["É 12 " + "x" * 150, ""]))
    sizes = [len(word) for word in words.take(word_ids[0]).to_pylist()]
    assert sizes == [2, MAX_WORD_BYTES, MAX_WORD_BYTES, 150 - 2 * MAX_WORD_BYTES]
    assert words[0].as_py() == "é".encode() and len(word_ids[1]) == 0


def test_identifies_language_of_held_out_documents(spark, realistic, sample_documents):
    result = queries.document_languages(spark, realistic)
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = result.collect()
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_predict_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 … 😀", "THE CHILDREN", "die Kinder", "漢" * 5000]
    texts.append(f"{ENGLISH} " * 10_000 + f"{GERMAN} " * 60_000)
    predictions = evaluate_expression(spark, model.predict("x"), "string", texts)
    assert model.languages == ("de", "en")
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [predictions[index].lang_pred for index in (3, 4, 6)] == ["en", "de", "de"]
    assert math.isfinite(predictions[5].score)


def test_predict_breaks_ties_alphabetically(spark):
    tied_model = fit(spark, [("b", ENGLISH), ("a", ENGLISH)])
    (prediction,) = evaluate_expression(spark, tied_model.predict("x"), "string", ["ᚠ"])
    assert tuple(prediction) == ("a", pytest.approx(0.5))


def test_language_filter_drops_rejected_documents(spark, model):
    rows = [(1, ENGLISH), (1, ENGLISH), (None, GERMAN), (2, None), (3, "1234")]
    df = with_colliding_columns(documents(spark, rows))
    filtered_df = filter_by_language(df, model)
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("in_slices(")
        == 1
    )
    collected = filtered_df.collect()
    assert_columns_preserved(filtered_df, collected)
    assert [row[:2] for row in collected] == rows[:3]
    assert [
        row.text for row in filter_by_language(df, model, 0.9, ["de"]).collect()
    ] == [GERMAN]
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    empty_model = fit(spark, [])
    assert evaluate_expression(spark, empty_model.predict("x"), "string", ["a"]) == [
        ("und", 0)
    ]
    assert filter_by_language(
        documents(spark, [(1, "a"), (2, "7")]), empty_model
    ).collect() == [(1, "a")]
