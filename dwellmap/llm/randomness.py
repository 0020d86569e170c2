"""Randomness tests that distinguish generated keys from words, names and padded numbers.

A token's encoding is the smallest standard alphabet containing all of its characters. Three
statistics are computed in that encoding: chi-squared for symbol uniformity, the number of runs of
digits, uppercase and lowercase letters, and lag-1 serial correlation. Each is tested against two
hypotheses:

- *Random*: symbols are independent and uniformly distributed. If this is rejected, the token is not
  a key.
- *Structured*: symbols repeat twice as often, character classes change half as often, and adjacent
  symbols are correlated, as in natural language. Short tokens fit both hypotheses, so detection
  relies on the evidence against this one, which grows with token length.
"""

import math
import string
from dataclasses import dataclass
from functools import cache

import numpy as np

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "-_",
    "mixed": _LETTERS_AND_DIGITS + "+/-_",
}
_SYMBOLS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}

STRUCTURED_REPEATS = 2.0
STRUCTURED_CHANGES = 0.5
STRUCTURED_CORRELATION = 0.35

# Significance level: each test rejects a random token with approximately this probability.
REJECTION_LEVEL = 1e-3


@dataclass(frozen=True)
class Outcome:
    """A test's p-value under the random hypothesis, and its z-score against the structured one."""

    p_random: float
    z_structured: float


@dataclass(frozen=True)
class RandomnessResult:
    """Results of the randomness tests for one token."""

    encoding: str
    uniformity: Outcome
    runs: Outcome
    serial: Outcome

    @property
    def p_value(self) -> float:
        """The p-value under the structured hypothesis, combining z-scores by Stouffer's method.

        Returns 1 if any test rejects the random hypothesis.
        """
        outcomes = (self.uniformity, self.runs, self.serial)
        if any(outcome.p_random < REJECTION_LEVEL for outcome in outcomes):
            return 1.0
        return _upper_tail(
            sum(outcome.z_structured for outcome in outcomes) / math.sqrt(3)
        )


def infer_encoding(token: str) -> str:
    """Return the name of the smallest alphabet containing all of the token's characters."""
    token_chars = set(token)
    return next(name for name, symbols in _SYMBOLS.items() if token_chars <= symbols)


def run_randomness_tests(token: str) -> RandomnessResult:
    """Run all three tests on a multi-character token of letters, digits or ``+/-_``."""
    encoding = infer_encoding(token)
    codes = np.frombuffer(token.encode(), np.uint8)
    classes, values, transition_rate = _build_lookup_tables(encoding)
    return RandomnessResult(
        encoding,
        _uniformity_test(codes, len(ENCODINGS[encoding])),
        _runs_test(classes[codes], transition_rate),
        _serial_correlation_test(values[codes]),
    )


@cache
def _build_lookup_tables(encoding: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Return character class and value tables, and the class transition rate of random tokens.

    Hex digits map to their numeric value, which exposes counters. In larger alphabets the value is
    a vowel indicator, since pronounceable strings alternate between vowels and consonants.
    """
    alphabet = ENCODINGS[encoding]
    codes = list(alphabet.encode())
    classes = np.zeros(128, np.int64)
    values = np.zeros(128)
    classes[codes] = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in alphabet]
    values[codes] = (
        range(16) if len(alphabet) == 16 else [c in "aeiouAEIOU" for c in alphabet]
    )
    class_probs = np.bincount(classes[codes]) / len(alphabet)
    return classes, values, float(1 - class_probs @ class_probs)


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_score(statistic: float, dof: int) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)


def _uniformity_test(codes: np.ndarray, alphabet_size: int) -> Outcome:
    counts = np.bincount(codes)
    size = len(codes)
    dof = alphabet_size - 1
    statistic = alphabet_size * int(counts @ counts) / size - size
    inflation = 1 + (STRUCTURED_REPEATS - 1) * (size - 1) / dof
    return Outcome(
        _upper_tail(_chi_squared_score(statistic, dof)),
        -_chi_squared_score(statistic / inflation, dof),
    )


def _runs_test(classes: np.ndarray, transition_rate: float) -> Outcome:
    transitions = np.count_nonzero(classes[1:] != classes[:-1])
    num_pairs = len(classes) - 1

    def z_score(rate: float) -> float:
        return (transitions - num_pairs * rate) / math.sqrt(
            num_pairs * rate * (1 - rate)
        )

    p_random = 2 * _upper_tail(abs(z_score(transition_rate))) if transitions else 0.0
    return Outcome(p_random, z_score(transition_rate * STRUCTURED_CHANGES))


def _serial_correlation_test(values: np.ndarray) -> Outcome:
    size = len(values)
    centred = values - values.mean()
    sum_squares = float(centred @ centred)
    if not sum_squares:
        return Outcome(1.0, 0.0)
    # Correct for the sample autocorrelation's bias of -1 / size.
    abs_correlation = abs(float(centred[1:] @ centred[:-1]) / sum_squares + 1 / size)
    return Outcome(
        2 * _upper_tail(abs_correlation * math.sqrt(size)),
        (STRUCTURED_CORRELATION - abs_correlation) * math.sqrt(size),
    )
