import pytest

from playcast.llm import jobs
from playcast.llm.license_terms import (
    MalformedExpression,
    LicenseTerms,
    evaluate,
    to_postfix,
)
from playcast.llm.licenses import LICENSE_NAMES, UNREADABLE_TAG, scan_licenses
from playcast.sources.tables import read_table, write_table
from tests.llm import corpus

# Synthetic license statements.
STATEMENTS = [
    "Under the MIT\nLicense, or the Apache-License; CC_BY cc by cc by.",
    "gnu general GNU General Public License, version 3",
    "admit license, mit licensed, cc byé, MİT license",
    "filler " * 100_000 + "mit license",
]


def _matches_by_brute_force(text):
    words = corpus.alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return len(words), len(matches), first_start, last_start, ",".join(labels)


def _assert_job_finds_all_matches(spark, data_dir):
    texts = corpus.collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    rows = sorted(jobs.license_scan(spark, data_dir).collect())
    assert [row[1:6] for row in rows] == list(map(_matches_by_brute_force, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_finds_all_matches_in_typical_texts(spark, tiny_data):
    _assert_job_finds_all_matches(spark, tiny_data)


def test_finds_all_matches_in_edge_case_texts(spark, tmp_path):
    docs_df = corpus.make_texts_df(spark, corpus.EDGE_CASE_TEXTS + STATEMENTS * 2)
    write_table(docs_df, str(tmp_path), "documents")
    _assert_job_finds_all_matches(spark, str(tmp_path))


@pytest.mark.parametrize(
    "expression, postfix, terms",
    [
        ("MIT", "mit", LicenseTerms.PERMISSIVE),
        (
            "MIT OR GPL-2.0 AND SSPL-1.0",
            "mit gpl-2.0 sspl-1.0 and or",
            LicenseTerms.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-2.0) AND SSPL-1.0",
            "mit gpl-2.0 or sspl-1.0 and",
            LicenseTerms.RESTRICTED,
        ),
        (
            "ISC and GPL-2.0+ WITH GCC-exception-3.1",
            "isc gpl-2.0+ gcc-exception-3.1 with and",
            2,
        ),
        (
            "GPL-3.0 WITH Font-exception-2.0",
            "gpl-3.0 font-exception-2.0 with",
            LicenseTerms.COPYLEFT,
        ),
        ("CC-BY-NC-SA-4.0. And so on", "cc-by-nc-sa-4.0", LicenseTerms.RESTRICTED),
        (
            "LicenseRef-own OR CC0-1.0 -->",
            "licenseref-own cc0-1.0 or",
            LicenseTerms.PUBLIC_DOMAIN,
        ),
        ("Mitre AND MIT)", "mitre mit and", LicenseTerms.UNKNOWN),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, postfix, terms):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(to_postfix(expression)) == terms


def test_parses_deeply_nested_parentheses():
    assert to_postfix("(" * 5_000 + "MIT" + ")" * 5_000) == ["mit"]


@pytest.mark.parametrize(
    "expression",
    ["", "AND MIT", "MIT OR", "(MIT", "()", "(a OR b) WITH c", "a WITH b WITH c"],
)
def test_malformed_expression_raises(expression):
    with pytest.raises(MalformedExpression):
        to_postfix(expression)


def test_spdx_tags_are_evaluated_and_take_precedence_over_notices(spark):
    texts = [
        "é // SPDX-License-Identifier: GPL-3.0 OR MIT\nSee the GNU General Public License.",
        "SPDX-License-Identifier: MIT SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note",
        "SPDX-License-Identifier: (MIT OR\nISC)",
        "Licensed under CC BY-NC 4.0.",
        "No statement at all.",
    ]
    results = corpus.collect_by_doc_id(
        scan_licenses(corpus.make_texts_df(spark, texts)), "license"
    )
    assert [(result.terms, result.score) for result in results] == [
        ("permissive", 1.0),
        ("weak_copyleft", 1.0),
        ("unknown", 1.0),
        ("restricted", 0.9),
        (None, 0.0),
    ]
    assert results[0].findings == [
        (1, "tag", "gpl-3.0"),
        (1, "tag", "mit"),
        (11, "name", "gpl"),
    ]
    assert results[1].findings == [(0, "tag", "mit"), (4, "tag", "gpl-2.0")]
    assert results[2].findings == [(0, "tag", UNREADABLE_TAG)]


def test_preserves_input_columns_and_handles_empty_input(spark):
    docs_df = corpus.with_clashing_columns(corpus.make_texts_df(spark, ["MIT License"]))
    corpus.assert_conflicting_columns_preserved(scan_licenses(docs_df).collect())
    assert scan_licenses(docs_df.limit(0)).collect() == []
