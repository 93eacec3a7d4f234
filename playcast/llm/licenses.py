"""Detect licence names, notices and SPDX tags in texts and determine the effective terms.

One Aho-Corasick automaton (Aho and Corasick, 1975) matches all names, notices and tags in a single
pass over each text's words. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playcast.llm import license_terms
from playcast.llm.batches import BLANK, WORD_BYTE_TABLE, map_texts

# Maps licence family names to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Maps phrases from standard notices to licence identifiers.
LICENSE_NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license version 2.0": "apache-2.0",
    "apache.org/licenses/license-2.0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "SPDX-License-Identifier"
UNREADABLE_TAG = "unreadable-tag"

# Confidence that the text is under a licence, by kind of finding.
CONFIDENCE = {"name": 0.6, "notice": 0.9, "tag": 1.0}

RESULT_TYPE = (
    "n_words bigint, findings array<struct<word: bigint, kind: string, label: string>>, "
    "terms string, score double"
)

_TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:?([^\r\n]*)")


class Finding(NamedTuple):
    word: int
    kind: str
    label: str


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    output: str = "license",
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
) -> DataFrame:
    """Scan each text for licences and add an ``output`` struct with schema ``RESULT_TYPE``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Phrases
    are matched against consecutive words, and overlapping matches are included.

    - ``findings`` lists each match with the zero-based index of its first word. An SPDX tag yields
      one finding per licence in its expression, or ``UNREADABLE_TAG`` if it is malformed.
    - ``terms`` combines all SPDX tags in the text or, if there are none, all other findings.
    - ``score`` is the highest ``CONFIDENCE`` among the findings.

    Texts without findings, including null and empty texts, have null terms and a score of 0.
    """
    automaton = _build_automaton(
        {"name": names, "notice": notices, "tag": {SPDX_TAG: ""}}
    )
    arrow_type = to_arrow_type(StructType.fromDDL(RESULT_TYPE))

    def scan_batch(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [_scan_text(automaton, raw) for raw in texts.to_pylist()], arrow_type
        )

    return docs.withColumn(
        output, map_texts(docs.sparkSession, F.col(text), scan_batch, RESULT_TYPE)
    )


def _normalize_words(raw: bytes) -> str:
    """Join and pad normalized words with single spaces so that phrases match only whole words."""
    return b" ".join([b"", *raw.translate(WORD_BYTE_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _build_automaton(
    phrases_by_kind: Mapping[str, Mapping[str, str]],
) -> ahocorasick.Automaton:
    labels_by_pattern = defaultdict(list)
    for kind, phrases in phrases_by_kind.items():
        for phrase, label in phrases.items():
            labels_by_pattern[_normalize_words(phrase.encode())].append((kind, label))
    if " " in labels_by_pattern:
        raise ValueError("A phrase has no words")
    automaton = ahocorasick.Automaton()
    for pattern, labels in labels_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, labels))
    automaton.make_automaton()
    return automaton


def _scan_text(automaton: ahocorasick.Automaton, raw: bytes) -> tuple:
    normalized = _normalize_words(raw)
    findings, tags = [], []
    prev_end = n_words_read = 0
    for end, (length, labels) in automaton.iter(normalized):
        n_words_read += normalized.count(" ", prev_end, end)
        prev_end = end
        for kind, label in labels:
            if kind == "tag":
                tags.append(range(n_words_read - length, n_words_read))
            else:
                findings.append(Finding(n_words_read - length, kind, label))

    tag_expressions = list(_parse_tags(raw, tags)) if tags else []
    expressions = tag_expressions or [[finding.label] for finding in findings]
    for tag, postfix in zip(tags, tag_expressions):
        findings += [
            Finding(tag.start, "tag", name)
            for name in license_terms.extract_license_ids(postfix)
        ]
    n_words = normalized.count(" ") - 1
    if not findings:
        return n_words, [], None, 0.0
    terms = license_terms.evaluate(license_terms.join_with_and(expressions))
    score = max(CONFIDENCE[finding.kind] for finding in findings)
    return n_words, sorted(findings), terms.name.lower(), score


def _parse_tags(raw: bytes, tags: Sequence[range]) -> Iterator[list[str]]:
    """Yield each tag's expression in postfix order, reading up to the line end or the next tag."""
    in_word = np.frombuffer(raw.translate(WORD_BYTE_TABLE), np.uint8) != BLANK
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    limits = [*(starts[tag.start] for tag in tags[1:]), len(raw)]
    for tag, limit in zip(tags, limits):
        tag_value = _TAG_VALUE_PATTERN.match(raw, ends[tag[-1]], limit)[1]
        try:
            yield license_terms.to_postfix(tag_value.decode("latin-1"))
        except license_terms.MalformedExpression:
            yield [UNREADABLE_TAG]
