"""Helpers for building and checking small synthetic corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The operators' intermediate and output column names, used to test for name collisions.
COLLIDING_COLUMN_NAMES = (
    "key node root hub sketch kept copies carried hits spans contaminated language score length "
    "piece offset row chunk digest payload rank size found"
).split()


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for None."""
    return (text or "").translate(_LOWER_CASE)


def tokenize_reference(text: str | None) -> list[str]:
    """Split ASCII-lowercased text into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=num_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most two partitions."""
    return frame(spark, "doc_id long, text string", rows).coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``COLLIDING_COLUMN_NAMES``, with the name as its value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def assert_columns_preserved(result: DataFrame, rows: list) -> None:
    """Assert that a filter left the columns added by ``with_colliding_columns`` unchanged."""
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert all(list(row[2:]) == COLLIDING_COLUMN_NAMES for row in rows)
