"""Article text preprocessing: tokenization, stop word removal, stemming and lemmatization."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from dwellmap.functions.text import text_words
from dwellmap.operators.keyed import distinct_keys, join_key_aggregates
from dwellmap.operators.stemming import stem_words
from dwellmap.runtime import materialize

# Stop lists up to this size are inlined in an isin filter; larger ones use a join.
INLINE_STOP_WORDS = 5_000


def _collect_ordered_words(word_col: str) -> Column:
    """Collect an article's exploded words into an array ordered by position, skipping nulls."""
    indexed_word = when(isnotnull(word_col), struct("position", word_col))
    return sort_array(collect_list(indexed_word))[word_col]


@dataclass(frozen=True)
class StopList:
    """Stop words, read from the ``word`` column of a table."""

    table: DataFrame
    inline_limit: int = INLINE_STOP_WORDS

    @cached_property
    def _inline_words(self) -> list[str] | None:
        words = [
            row[0] for row in self.table.select("word").take(self.inline_limit + 1)
        ]
        return sorted(set(words) - {None}) if len(words) <= self.inline_limit else None

    def remove_from(self, articles: DataFrame, col_name: str) -> DataFrame:
        """Remove stop words from one array per ``hash_id``, preserving order and duplicates."""
        if self._inline_words is not None:
            filtered_words = F.filter(
                col_name, lambda word: ~word.isin(self._inline_words)
            )
            return articles.withColumn(col_name, filtered_words)
        words = articles.select(
            "hash_id", posexplode_outer(col_name).alias("position", "word")
        )
        stop_words = distinct_keys(self.table, "word").withColumn("listed", lit(True))
        word_arrays = (
            join_key_aggregates(words, stop_words, "word", "left")
            .withColumn("word", when(isnull("listed"), col("word")))
            .groupBy("hash_id")
            .agg(_collect_ordered_words("word").alias(col_name))
        )
        return (
            articles.drop(col_name)
            .join(word_arrays, "hash_id")
            .select(articles.columns)
        )


def article_words(articles: DataFrame, stop_list: StopList) -> DataFrame:
    """Tokenize and clean ``title`` and ``content`` into ``title_words`` and ``content_words``.

    Punctuation is stripped first, so a stop word with an apostrophe never matches.
    """
    for text_col in ("title", "content"):
        articles = articles.withColumn(f"{text_col}_words", text_words(text_col)).drop(
            text_col
        )
        articles = stop_list.remove_from(articles, f"{text_col}_words")
    return articles


def merge_article_words(articles: DataFrame, stop_list: StopList) -> DataFrame:
    """Concatenate cleaned title and content words into ``words`` and add ``title_token_count``."""
    return (
        article_words(articles, stop_list)
        .withColumn("words", concat("title_words", "content_words"))
        .withColumn("title_token_count", size("title_words"))
        .drop("title_words", "content_words")
    )


def compute_word_frequencies(articles: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in titles and content, including stop words."""
    all_words = concat(text_words("title"), text_words("content"))
    words = articles.select(explode(all_words).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def lemmatize_stems(stems: DataFrame, lemma_forms: DataFrame | None) -> DataFrame:
    """Add each ``stem``'s shortest ``lemma`` from ``lemma_forms``, falling back to the stem."""
    if lemma_forms is None:
        return stems.withColumn("lemma", col("stem"))
    lemmas = lemma_forms.groupBy(col("word_form").alias("stem")).agg(
        min_by("lemma", struct(length("lemma"), "lemma")).alias("lemma")
    )
    return stems.join(lemmas, "stem", "left").select(
        *stems.columns, coalesce("lemma", "stem").alias("lemma")
    )


def build_word_dictionary(words: DataFrame, lemma_forms: DataFrame | None) -> DataFrame:
    """Add ``stem`` and ``lemma`` to a table of distinct words."""
    return lemmatize_stems(stem_words(words), lemma_forms)


@dataclass(frozen=True)
class TextCleaner:
    """Converts article text to terms by removing stop words and, by default, stemming.

    Stems and lemmas are computed once per distinct word and joined back to the occurrences.
    """

    stop_list: StopList
    lemma_forms: DataFrame | None = None
    stem: bool = True

    def item_tokens(self, articles: DataFrame) -> DataFrame:
        """Return each item's ``tokens`` in document order, along with its ``title_token_count``."""
        word_arrays = merge_article_words(articles, self.stop_list)
        if not self.stem:
            return word_arrays.withColumnRenamed("words", "tokens")
        words = materialize(word_arrays, "words").select(
            "*", posexplode_outer("words").alias("position", "word")
        )
        dictionary = build_word_dictionary(
            distinct_keys(words, "word"), self.lemma_forms
        )
        return (
            words.join(
                materialize(dictionary.drop("stem"), "dictionary"), "word", "left"
            )
            .groupBy("item_id", "hash_id", "title_token_count")
            .agg(_collect_ordered_words("lemma").alias("tokens"))
            .select("item_id", "hash_id", "tokens", "title_token_count")
        )
