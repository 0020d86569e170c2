"""Porter's stemmer ("An algorithm for suffix stripping", 1980) as a chain of Spark projections.

Intended for a table of distinct lower-case words, not for every occurrence of a word. While the
rules run, a y that acts as a consonant is encoded as Y, so plain character classes can distinguish
vowels from consonants. Any non-vowel character is treated as a consonant.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from dwellmap.functions.base import prevent_inlining

# Step 2 of the paper: double suffixes mapped to their single-suffix replacements.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}

# Step 3: suffixes that are shortened or dropped.
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Step 4: suffixes that are dropped from long stems; ion only after s or t.
FINAL_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"

SHORTEST_STEMMED_WORD = 3

# The paper's conditions on a stem: *v*, m > 0, m > 1, and m = 1 together with *o.
_HAS_VOWEL = "[aeiouy]"
_MEASURE_ABOVE_0 = "[aeiouy][^aeiouy]"
_MEASURE_ABOVE_1 = "[aeiouy][^aeiouy]++[aeiouy]++[^aeiouy]"
_ONE_SHORT_SYLLABLE = "^[^aeiouy]++[aeiouy][^aeiouywxY]$"


def _strip_suffix_sql(suffixes: str) -> str:
    """Build SQL that strips the longest matching suffix from the stem."""
    return f"regexp_replace(stem, '({suffixes})$', '')"


def _strip_suffix_if_sql(suffixes: str, condition: str) -> str:
    """Build SQL that strips the longest matching suffix if the remainder meets the condition."""
    return f"if({_strip_suffix_sql(suffixes)} RLIKE '{condition}', {_strip_suffix_sql(suffixes)}, stem)"


def _replace_suffix_if_sql(rules: Mapping[str, str], condition: str) -> str:
    """Build SQL that replaces the longest matching suffix if the remainder meets the condition."""
    suffixes = "|".join(rules)
    when_clauses = " ".join(
        f"WHEN '{suffix}' THEN '{ending}'" for suffix, ending in rules.items()
    )
    replacement = f"CASE regexp_extract(stem, '({suffixes})$') {when_clauses} END"
    predicate = f"stem RLIKE '({suffixes})$' AND {_strip_suffix_sql(suffixes)} RLIKE '{condition}'"
    return f"if({predicate}, {_strip_suffix_sql(suffixes)} || {replacement}, stem)"


_VERB_STEM = _strip_suffix_sql("ed|ing")

_STEPS = (
    # 1a: plurals.
    "regexp_replace(stem, '(?<=ss|i)es$|(?<!s)s$', '')",
    # 1b: past participles and gerunds, followed by cleanup of the remaining stem.
    f"""CASE
        WHEN endswith(stem, 'eed') THEN {_replace_suffix_if_sql({"eed": "ee"}, _MEASURE_ABOVE_0)}
        WHEN {_VERB_STEM} = stem OR NOT {_VERB_STEM} RLIKE '{_HAS_VOWEL}' THEN stem
        WHEN {_VERB_STEM} RLIKE '(at|bl|iz)$|{_ONE_SHORT_SYLLABLE}' THEN {_VERB_STEM} || 'e'
        ELSE regexp_replace({_VERB_STEM}, r'([^aeiouylsz])\\1$|(y)Y$', '$1$2')
    END""",
    # 1c: a final y.
    _replace_suffix_if_sql({"y": "i", "Y": "i"}, _HAS_VOWEL),
    _replace_suffix_if_sql(DOUBLE_SUFFIXES, _MEASURE_ABOVE_0),
    _replace_suffix_if_sql(DERIVED_SUFFIXES, _MEASURE_ABOVE_0),
    _strip_suffix_if_sql(FINAL_SUFFIXES, _MEASURE_ABOVE_1),
    # 5a and 5b: a final e, and a double l.
    f"if({_strip_suffix_sql('e')} RLIKE '{_ONE_SHORT_SYLLABLE}', stem, {_strip_suffix_if_sql('e', _MEASURE_ABOVE_0)})",
    _strip_suffix_if_sql("(?<=l)l", _MEASURE_ABOVE_1),
)


def stem_words(words: DataFrame) -> DataFrame:
    """Add the ``stem`` of each ``word``."""
    stems = words.withColumn("stem", regexp_replace("word", "(^|[aeiouy])y", "$1Y"))
    for step in _STEPS:
        stems = stems.withColumn("stem", expr(step))
    final_sql = (
        f"if(length(word) < {SHORTEST_STEMMED_WORD}, word, replace(stem, 'Y', 'y'))"
    )
    return stems.withColumn("stem", prevent_inlining(expr(final_sql)))
