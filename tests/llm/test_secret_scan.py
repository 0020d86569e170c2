"""Tests for secret scanning: pattern spans, random keys and false positives on long tokens.

All credentials in this module are fake.
"""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from dwellmap.llm.randomness import ENCODINGS, infer_encoding, run_randomness_tests
from tests.llm.texts import documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NOUNS = (
    "abstract account buffer client config context data default error event factory file get "
    "handler http index item json list manager message node request service stream user value view"
).split()


def expected_scan_row(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_RULES))
    ]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def key(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def name(seed: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(NOUNS, k=rng.randint(4, 8))
    words += rng.choice([[], [str(rng.randint(1, 2030))]])
    styles = ["".join(map(str.title, words)), "_".join(words).upper()]
    styles += [separator.join(words) for separator in "/-"]
    return rng.choice([*styles, "".join(words)])


def test_detects_non_random_patterns_and_infers_encodings():
    assert run_randomness_tests("a1" * 4 + "aa11" * 8).uniformity.p_random < 1e-6
    assert run_randomness_tests("qwertyzuiopLKJHGFDSAMN0918273645").runs.p_random < 1e-6
    assert run_randomness_tests("0123456789abcdef" * 4).serial.p_random < 1e-6
    assert run_randomness_tests("A" * 100_000).p_value == 1
    assert [
        infer_encoding(token) for token in ("0f", "Z2", "z9", "aZ", "a+", "a-", "+-")
    ] == [
        "hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
        "mixed",
    ]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_keys_are_rarely_missed_and_p_values_decrease_with_length(encoding):
    p_short, p_long = (
        [run_randomness_tests(key(s, encoding, n)).p_value for s in range(500)]
        for n in (32, 64)
    )
    assert np.mean(np.array(p_short + p_long) == 1) < 0.02
    assert np.median(p_long) < np.median(p_short) ** 1.5
