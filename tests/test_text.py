"""Tests for stemming, stop word removal and corpus construction."""

from collections import Counter
from dataclasses import replace

import pytest

from dwellmap.operators.corpus import TOKEN_SEPARATOR, Corpus, vectorize_items
from dwellmap.operators.segment_terms import build_member_documents, get_top_terms
from dwellmap.operators.stemming import stem_words
from dwellmap.operators.text import StopList, TextCleaner, article_words
from dwellmap.queries.text import stem_dictionary
from dwellmap.queries.text_sql import STEM_DICTIONARY, STEM_RULES
from dwellmap.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import frame, query_duckdb
from tests.samples import article, write_tables

# Expected word>stem pairs: examples from the Porter stemmer paper, plus a few extra cases.
STEMS = """
    caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre bled>bled
    plastered>plaster motoring>motor sing>sing conflated>conflat troubled>troubl sized>size
    hopping>hop tanned>tan falling>fall hissing>hiss fizzed>fizz failing>fail filing>file
    happy>happi sky>sky relational>relat conditional>condit rational>ration digitizer>digit
    conformabli>conform vietnamization>vietnam operator>oper feudalism>feudal hopefulness>hope
    sensibiliti>sensibl triplicate>triplic formative>form electrical>electr goodness>good
    revival>reviv allowance>allow airliner>airlin adjustable>adjust replacement>replac
    dependent>depend adoption>adopt communism>commun effective>effect probate>probat rate>rate
    cease>ceas controll>control roll>roll generalizations>gener oscillators>oscil
    is>is as>as analogies>analogi possibly>possibli opinion>opinion toying>toi syzygy>syzygi
    cafés>café 1990s>1990 ha😀😀ing>ha😀 ha😀ing>ha😀e
"""


def test_known_stems(spark):
    pairs = [pair.split(">") for pair in STEMS.split()]
    assert_rows_equal(
        stem_words(frame(spark, "word string", [pair[:1] for pair in pairs])), pairs
    )


def test_stemmer_matches_sql_for_all_stem_and_suffix_combinations(spark, tmp_path):
    suffixes = ["", *(row[1] for row in query_duckdb(str(tmp_path), STEM_RULES))]
    stems = ",a,y,by,ay,yy,byy,ayy,hop,how,hopp,fall,tr,tree,oat,troubl,privat,orreris".split(
        ","
    )
    text = " ".join(
        a + b + c for a in stems for b in suffixes for c in ("", "s", "ed", "ly")
    )
    folder = write_tables(tmp_path, articles=[article("k-1", text)])
    assert (
        assert_matches_sql(stem_dictionary(spark, folder), STEM_DICTIONARY, folder)
        > 3000
    )


def test_joined_and_inlined_stop_lists_are_equivalent(spark, awkward):
    tables = Tables(spark, awkward)
    texts = tables.catalog.select("hash_id", "title", "content")
    stop_words = tables.stop_words("wide")
    joined = article_words(texts, StopList(stop_words, inline_limit=1))
    assert_rows_equal(joined, article_words(texts, StopList(stop_words)))


def test_cleaner_removes_stop_words_then_stems_then_lemmatizes(spark):
    texts = frame(
        spark,
        "item_id string, hash_id string, title string, content string",
        [("k", "k-1", "The Ponies don't", "thes ponies"), ("m", "m-1", None, "the")],
    )
    stop_list = StopList(frame(spark, "word string", [("the",), ("don't",)]))
    lemmas = frame(
        spark, "word_form string, lemma string", [("poni", "pony"), ("pony", "horse")]
    )
    assert_rows_equal(
        TextCleaner(stop_list, lemmas).item_tokens(texts),
        [("k", "k-1", ["pony", "dont", "the", "pony"], 2), ("m", "m-1", [], 0)],
    )
    without_lemmas = TextCleaner(stop_list).item_tokens(texts).select("tokens")
    assert_rows_equal(without_lemmas, [(["poni", "dont", "the", "poni"],), ([],)])


@pytest.fixture
def corpus(spark) -> Corpus:
    reads = [
        ("heavy", "k"),
        ("heavy", "k"),
        ("heavy", "m"),
        ("light", "m"),
        ("lost", "unknown"),
    ]
    items = [("k", ["b", "a", "b"]), ("m", ["d", "c"])]
    return Corpus(
        frame(spark, "device_id string, item_id string", reads),
        frame(spark, "item_id string, tokens array<string>", items),
    )


@pytest.mark.parametrize("heavy_reads", [0, 2, 100])
def test_documents_are_independent_of_heavy_reader_threshold(corpus, heavy_reads):
    corpus = replace(corpus, heavy_reads=heavy_reads)
    heavy_reader_rows = [
        ("heavy", "a", 2),
        ("heavy", "b", 4),
        ("heavy", "c", 1),
        ("heavy", "d", 1),
    ]
    assert_rows_equal(
        corpus.documents(), [*heavy_reader_rows, ("light", "c", 1), ("light", "d", 1)]
    )

    vocabulary = corpus.vocabulary(size=3)
    assert_rows_equal(vocabulary, [("b", 4, 0), ("a", 2, 1), ("c", 2, 2)])
    assert_rows_equal(
        corpus.device_vectors(vocabulary),
        [
            ("heavy", 8, 7, [0, 1, 2], [4, 2, 1]),
            ("light", 2, 1, [2], [1]),
            ("lost", 0, 0, [], []),
        ],
    )
    assert_rows_equal(corpus.wordless_devices(), [("lost",)])


@pytest.mark.parametrize("heavy_reads", [2, 100])
def test_documents_preserve_edge_case_tokens(spark, heavy_reads):
    # The edge-case tokens are synthetic.
    token_lists = [
        ["a", "a"],
        ["new york", "é😀"],
        [f"a{TOKEN_SEPARATOR}b"],
        [""],
        ["", "a", ""],
    ]
    token_lists += [["a", None], [None], [], None]
    items = [
        *((str(i), tokens) for i, tokens in enumerate(token_lists)),
        ("0", ["b"]),
        (None, ["c"]),
    ]
    reads = [("fan", item) for item, _ in items] + [(None, "1")]
    corpus = Corpus(
        frame(spark, "device_id string, item_id string", reads),
        frame(spark, "item_id string, tokens array<string>", items),
        heavy_reads,
    )
    counts = Counter(
        (device, token)
        for device, read_item in reads
        for item, tokens in items
        if read_item is not None and read_item == item
        for token in tokens or []
    )
    assert_rows_equal(
        corpus.documents(), [(*key, count) for key, count in counts.items()]
    )


@pytest.mark.parametrize("heavy_reads", [2, 100])
def test_top_terms_are_unchanged_when_clusters_are_joined_to_reads_first(
    spark, corpus, heavy_reads
):
    extra_reads = frame(
        spark, "device_id string, item_id string", [(None, "k"), ("unlisted", "k")]
    )
    corpus = Corpus(corpus.reads.union(extra_reads), corpus.items, heavy_reads)
    duplicates = [("heavy", 0), ("heavy", 0), ("light", 0), ("light", 1)]
    edge_cases = [("light", None), (None, 1), ("lost", 2), ("idle", 3)]
    clusters = frame(spark, "device_id string, cluster_no int", duplicates + edge_cases)
    terms = get_top_terms(build_member_documents(corpus, clusters), None, 3)
    assert_rows_equal(terms, get_top_terms(corpus.documents(), clusters, 3))
    assert_rows_equal(
        terms.drop("lift"),
        [(0, 1, "b", 8, 2), (0, 2, "a", 4, 2), (0, 3, "c", 3, 3)]
        + [(1, 1, "c", 1, 1), (1, 2, "d", 1, 1)],
    )


def test_partition_count_scales_with_token_count(spark, monkeypatch):
    monkeypatch.setattr("dwellmap.operators.corpus.WORDS_PER_TASK", 3)
    task_count = spark.sparkContext.defaultParallelism + 5
    reads = spark.range(task_count).selectExpr(
        "string(id) AS device_id", "'k' AS item_id"
    )
    items = frame(spark, "item_id string, tokens array<string>", [("k", ["a"] * 3)])
    documents = Corpus(reads, items).documents()
    assert documents.rdd.getNumPartitions() >= task_count
    assert_rows_equal(
        documents, [(str(device), "a", 3) for device in range(task_count)]
    )


def test_vectorize_items_repartitions_by_item_before_aggregating(corpus):
    vectors = vectorize_items(corpus.items, corpus.vocabulary(size=3))
    assert "RepartitionByExpression [item_id" in str(
        vectors._jdf.queryExecution().optimizedPlan()
    )
    assert_rows_equal(vectors, [("k", 3, 3, [0, 1], [2, 1]), ("m", 2, 1, [2], [1])])
