"""Compile licence templates into word-level automata.

The markup follows the SPDX licence list:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
- ``<<var;name="holder";match=".{1,20}">>`` matches any 1 to 20 words.
- ``<<var;name="kind";match="program|source code">>`` matches one of the listed alternatives.

All other words are required and must match exactly. ASCII case, punctuation, comment markers and
line breaks are ignored.
"""

import re
from collections.abc import Iterable

import pyarrow as pa

from dwellmap.llm.words import LETTERS_AND_DIGITS, Words

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r'var;.*\bmatch="([^"]*)"', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d+)\}")
_WILDCARD = None
_START_STATE = 0


def _words(text: str) -> list[bytes]:
    return Words.of(pa.array([text]), LETTERS_AND_DIGITS).spellings().to_pylist()


class Automaton:
    """A nondeterministic finite automaton (NFA) with one state per template word.

    Built in a single pass that tracks the possible end states of the text parsed so far.
    """

    def __init__(self, template: str) -> None:
        self._moves: list[dict[bytes | None, set[int]]] = [{}]
        end_states, optional_stack = {_START_STATE}, []
        for index, part in enumerate(_MARKUP.split(template)):
            if index % 2 == 0:
                end_states = self._append(end_states, _words(part))
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif variable_match := _VARIABLE.match(part):
                end_states = self._append_variable(end_states, variable_match[1])
            else:
                raise ValueError(f"Unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("An optional region is not closed")
        self._accepting = end_states
        self.openings = self._openings()

    def _append(self, end_states: set[int], words: Iterable[bytes | None]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, set()).add(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _append_variable(self, end_states: set[int], pattern: str) -> set[int]:
        if not (range_match := _ANY_WORDS.fullmatch(pattern)):
            return set().union(
                *(
                    self._append(end_states, _words(option))
                    for option in pattern.split("|")
                )
            )
        min_words, max_words = map(int, range_match.groups())
        last_states = end_states = self._append(end_states, [_WILDCARD] * min_words)
        for _ in range(max_words - min_words):
            last_states = self._append(last_states, [_WILDCARD])
            end_states = end_states | last_states
        return end_states

    def _openings(self) -> set[bytes]:
        """Return the word bigrams that can start a match."""
        prefix_states, bigrams = {_START_STATE}, set()
        for first, states in self._moves[_START_STATE].items():
            prefix_states |= states
            bigrams |= {
                (first, second) for state in states for second in self._moves[state]
            }
        if prefix_states & self._accepting or any(
            _WILDCARD in bigram for bigram in bigrams
        ):
            raise ValueError(
                "Every reading of a template must begin with two spelled-out words"
            )
        return {b" ".join(bigram) for bigram in bigrams}

    def longest_match(self, words: Iterable[bytes]) -> int:
        """Return the length of the longest prefix of ``words`` that matches, or 0 if none does."""
        states, longest = {_START_STATE}, 0
        for count, word in enumerate(words, start=1):
            transitions = [self._moves[state] for state in states]
            states = {
                dst
                for table in transitions
                for key in (word, _WILDCARD)
                for dst in table.get(key, ())
            }
            if not states:
                break
            if states & self._accepting:
                longest = count
        return longest
