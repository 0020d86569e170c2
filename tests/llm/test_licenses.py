"""Tests for license template automata and license name detection."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmap.llm.__main__ import main
from dwellmap.llm.licenses import find_licenses
from dwellmap.llm.reports import license_summary
from dwellmap.llm.templates import Automaton
from tests.compare import assert_rows_equal
from tests.llm.texts import documents, tokenize_reference, with_colliding_columns

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
ISC = """
 * Permission to use, copy, modify, and distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice
 * appear in all copies. The software is provided "as is" and Example Ltd. disclaims all warranties
 * with regard to this software including all implied warranties of merchantability and fitness.
 * In no event shall the author be liable for any special, direct, indirect, or consequential
 * damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
 * action of contract, negligence or other tortious action, arising out of or in connection with
 * the use or performance of this software.
"""
AUTOMATON = Automaton(
    "a b <<beginOptional>> a <<beginOptional>> c <<endOptional>> <<endOptional>>"
    '<<var;name="gap";match=".{1,3}">> <<var;name="end";match="c|c a|b b">>'
)
PATTERN = re.compile("ab(ac?)?.{1,3}(c|ca|bb)")


def expected_scan_row(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_reference(text)
    matches = [
        (end + 1 - len(name.split()), label)
        for end, word in enumerate(words)
        if word == "license"
        for name, label in LICENSE_NAMES.items()
        if words[: end + 1][-len(name.split()) :] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


@settings(max_examples=300)
@given(st.text("abc", max_size=9))
def test_automaton_matches_equivalent_regex(suffix):
    letters = "ab" + suffix
    match_lengths = [
        end for end in range(len(letters) + 1) if PATTERN.fullmatch(letters[:end])
    ]
    assert AUTOMATON.longest_match(map(str.encode, letters)) == max(
        match_lengths, default=0
    )


@pytest.mark.parametrize(
    "template",
    ["a b <<beginOptional>>", "a b <<endOptional>>", "a", 'a <<var;match=".{1,2}">> b'],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_sample_corpus_matches_reference_scan(
    spark, realistic, sample_documents, tmp_path
):
    main(
        [
            "license_notices",
            "--tables",
            realistic,
            "--output",
            str(tmp_path / "notices"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "notices"))
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    rows = result.collect()
    expected = [
        expected_scan_row(row["doc_id"], row["text"]) for row in sample_documents
    ]
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)
    assert {"apache,apache-2.0", "cc-by-nc-4.0", "gpl,gpl-3.0"} <= {
        row.labels for row in rows
    }


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        ISC: "isc",
        ISC.replace("and distribute", "AND/OR\ndistribute"): "isc",
        ISC.replace("any purpose", "no purpose"): "",
        ISC.replace("with or without", "with"): "",
        ISC.replace("Example Ltd.", "word " * 21): "",
        ISC.replace("of this software.", ""): "",
        "Released under the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 licence": "cc-by-sa-4.0",
        "Licensed under the Apache License, Version 1.1": "apache",
    }
    summary_df = license_summary(find_licenses(documents(spark, enumerate(cases))))
    assert [row.labels for row in summary_df.collect()] == list(cases.values())


def test_find_licenses_handles_edge_case_rows(spark):
    texts = [None, "", "MIT", "license", "mit licenseé", "(MIT-License) é mit_license"]
    texts.append("word " * 500_000 + "General Public License")
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    actual = license_summary(
        find_licenses(with_colliding_columns(documents(spark, rows)))
    ).collect()
    assert_rows_equal(
        [row[:6] for row in actual], [expected_scan_row(*row) for row in rows]
    )
    assert [row.score for row in actual[:6]] == [0, 0, 0, 0, 0, 0.8]
    assert find_licenses(documents(spark, [])).collect() == []
