"""Language identification with unigram models that marginalize over segmentations.

All languages share a fixed public subword vocabulary, and each has its own piece probabilities,
fitted by expectation maximisation (EM). Texts are scored with the forward algorithm, which sums
over all segmentations, so scores do not depend on any particular tokenization.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, array_position, get, lit

from dwellmap.functions.base import ColumnOrName
from dwellmap.functions.draws import uniform_draw
from dwellmap.llm.arrays import Lists
from dwellmap.llm.batches import (
    LARGE_SLICE_BYTES,
    map_text_partitions,
    apply_arrow_udf,
    struct_array,
    whole_text,
)
from dwellmap.llm.segmentation import PieceTrie, distinct_words
from dwellmap.llm.vocabularies import read_pieces
from dwellmap.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Above this many languages, use smaller batch slices, since each word has one score per language.
_SLICE_LANGUAGES = 32


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language models.

    Each language is trained on a hash-based sample of up to roughly ``sample_texts`` distinct,
    untruncated texts. ``smoothing`` is the probability mass spread uniformly over all pieces.
    """

    sample_texts: int = 2000
    iterations: int = 3
    smoothing: float = 0.01
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language priors and a piece probability matrix with one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    trie: Broadcast
    probabilities: Broadcast

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior ``score``.

        Ties are broken by language name. Returns "und" with a score of 0 if the text has no
        letters or the model has no languages.
        """
        return_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        max_bytes = (
            LARGE_SLICE_BYTES
            * _SLICE_LANGUAGES
            // max(len(self.languages), _SLICE_LANGUAGES)
        )
        return apply_arrow_udf(
            self._predict, return_type, whole_text(text), limit=max_bytes
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words, word_ids = distinct_words(texts)
            word_log_probs = self.trie.value.log_likelihoods(
                words, self.probabilities.value
            )
            text_log_probs = [
                Lists(col.take(word_ids.values), word_ids.bounds).sums()
                for col in word_log_probs.T
            ]
            log_joint = np.column_stack(text_log_probs) + self.log_priors
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = log_joint[has_letters]
            label_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return struct_array(lang_pred=labels.take(label_ids), score=scores)


def fit_languages(
    labelled: DataFrame,
    vocabulary_path: str,
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``, using a rank file vocabulary.

    Texts are deduplicated within each language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    broadcast = labelled.sparkSession.sparkContext.broadcast
    texts = labelled.where("lang IS NOT NULL AND text != ''").select("lang", "text")
    text_counts = (
        texts.groupBy("lang").agg(approx_count_distinct("text")).head(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    text_counts = dict(sorted(text_counts))
    languages = tuple(text_counts)
    trie = PieceTrie(read_pieces(vocabulary_path))
    trie_bc = broadcast(trie)
    probabilities = np.full((len(trie.pieces), len(languages)), 1 / len(trie.pieces))
    if languages:
        lang_id = array_position(lit(list(languages)), F.col("lang")).cast("int") - 1
        rank = uniform_draw(settings.seed, "text") * get(
            lit(list(text_counts.values())), lang_id
        )
        sample = texts.where(rank < settings.sample_texts).select(
            lang_id.alias("language"), "text"
        )
        word_counts = map_text_partitions(
            sample.distinct(), _count_words, "language int, word binary, n long"
        )
        word_counts = materialize(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")), "words"
        )
        for _ in range(settings.iterations):
            piece_counts = _expected_counts(word_counts, trie_bc, probabilities)
            probabilities = _smoothed_probabilities(piece_counts, settings.smoothing)
    log_priors = np.log(
        np.array(list(text_counts.values())) / sum(text_counts.values())
    )
    return LanguageModel(languages, log_priors, trie_bc, broadcast(probabilities))


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for lang_id in batch["language"].unique():
            yield lang_id.as_py(), batch.filter(pc.equal(batch["language"], lang_id))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang_id, batch in _split_by_language(batches):
        words, word_ids = distinct_words(batch["text"])
        yield pa.record_batch(
            {
                "language": np.full(len(words), lang_id, np.int32),
                "word": words.cast(pa.binary()),
                "n": np.bincount(word_ids.values, minlength=len(words)),
            }
        )


def _expected_counts(
    word_counts: DataFrame, trie_bc: Broadcast, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step and sum the counts across partitions into a (pieces, languages) matrix."""
    probabilities_bc = word_counts.sparkSession.sparkContext.broadcast(probabilities)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(probabilities_bc.value)
        for lang_id, batch in _split_by_language(batches):
            counts[:, lang_id] += trie_bc.value.expected_counts(
                batch["word"], batch["n"].to_numpy(), probabilities_bc.value[:, lang_id]
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    partial_counts = word_counts.mapInArrow(run_e_step, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    probabilities_bc.destroy()
    counts = np.zeros_like(probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _smoothed_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return (1 - smoothing) * frequencies + smoothing / len(counts)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model. A model with no languages cannot
    classify, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return documents.where(documents["text"].rlike(r"\p{L}"))
    prediction = model.predict("text")
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return documents.where(is_allowed & (prediction["score"] >= min_score))
