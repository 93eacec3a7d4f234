"""Small synthetic test corpora in two artificial languages."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": ("th", "sk", "or", "ing", "ul", "br", "ex", "wy"),
    "south": ("ña", "lo", "mé", "pa", "ci", "do", "ví", "za"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO",
    "12345 !!! ...",
    "ÉCOLE\u00a0école İ 日本語 😀",
    "nul\x00byte and\x1cseparators\x85here",
    "x" * 100_000,
    "long text, " * 60_000 + "with an end",
]

# Names that the operators use, or could plausibly use, for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *"key score size count rate copies fingerprint root component_id stays mark digest".split(),
    *"payload head page first gram accepted rule host verdict label statistics id vector".split(),
    *"overlap_so_far mix_plan mix_document quality_parts url_filter_rule Language".split(),
    "odd.name",
)


def prose(seed: int, n_words: int = 80, lang: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words) + "."


def make_corrupted_text(seed: int, lang: str = "north") -> str:
    """Generate low-quality text: all uppercase, symbol-heavy or a single repeated word."""
    words = prose(seed, lang=lang).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join([words[0]] * 80)][
        seed % 3
    ]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and {
        row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def whitespace_separated_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
