"""Detect licence text in documents using the automata from ``templates``.

A vectorized prefilter on word bigram hashes finds the few positions where a template could start.
Automata run only from those positions, so cost is nearly independent of the number of templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellmap.llm.batches import apply_arrow_udf, struct_array, whole_text
from dwellmap.llm.license_texts import MENTIONS, TEMPLATES
from dwellmap.llm.templates import Automaton
from dwellmap.llm.words import LETTERS_AND_DIGITS, Words

Templates = Sequence[tuple[str, str]]

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "mention": pa.bool_(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_covered": pa.int64(), "matches": _MATCHES_TYPE}
)


class _Scanner:
    """Template automata, indexed by the hashes of their possible leading bigrams."""

    def __init__(self, templates: Templates, mentions: Templates) -> None:
        self._names = [(label, True) for label, _ in mentions]
        self._names += [(label, False) for label, _ in templates]
        self._automata = [
            Automaton(template) for _, template in (*mentions, *templates)
        ]
        self._starting_with: dict[int, list[int]] = defaultdict(list)
        self._may_start = np.zeros(1 << 16, bool)
        for automaton_id, automaton in enumerate(self._automata):
            bigrams = (
                Words.of(pa.array(automaton.openings), LETTERS_AND_DIGITS)
                .shingles(2)
                .values
            )
            self._may_start[bigrams.astype(np.uint16)] = True
            for bigram in bigrams.tolist():
                self._starting_with[bigram].append(automaton_id)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        n_covered = np.zeros(len(texts), np.int64)
        covered_end = 0
        for row, automaton_id, start, end in self._matches(words):
            offset = words.bounds[row]
            matches[row].append(
                (*self._names[automaton_id], start - offset, end - offset)
            )
            n_covered[row] += max(end - max(start, covered_end), 0)
            covered_end = max(covered_end, end)
        return struct_array(
            n_words=words.counts,
            n_covered=n_covered,
            matches=pa.array(matches, _MATCHES_TYPE),
        )

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield leftmost-longest matches as (row, automaton_id, start, end), ordered by start."""
        bigrams = words.shingles(2)
        last_match_end = [0] * len(self._automata)
        positions = np.flatnonzero(self._may_start[bigrams.values.astype(np.uint16)])
        rows = np.searchsorted(bigrams.bounds, positions, "right") - 1
        starts = positions - bigrams.bounds[rows] + words.bounds[rows]
        for bigram, row, start in zip(
            bigrams.values[positions].tolist(), rows.tolist(), starts.tolist()
        ):
            for automaton_id in self._starting_with.get(bigram, ()):
                if start < last_match_end[automaton_id]:
                    continue
                tail = slice(start, words.bounds[row + 1])
                tokens = (
                    words.data[a:b]
                    for a, b in zip(words.starts[tail], words.ends[tail])
                )
                if length := self._automata[automaton_id].longest_match(tokens):
                    last_match_end[automaton_id] = start + length
                    yield row, automaton_id, start, start + length


def find_licenses(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    mentions: Templates = MENTIONS,
) -> DataFrame:
    """Return doc_id, n_words, n_covered (words in any match) and ``matches`` for each document.

    Matches are (label, mention, start, end) structs ordered by start, with 0-based word offsets
    and an exclusive end. ``mention`` flags a match on just the licence name. Only matches from
    different templates can overlap. A text with no words has no matches.
    """
    scanner_bc = documents.sparkSession.sparkContext.broadcast(
        _Scanner(templates, mentions)
    )
    scan_result = apply_arrow_udf(
        lambda texts: scanner_bc.value.scan(texts),
        _SCAN_RESULT_TYPE,
        whole_text("text"),
    )
    return documents.select("doc_id", scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
