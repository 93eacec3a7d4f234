"""Score text quality with a small set of interpretable rules over text statistics.

The rules are trained on a bounded sample of labelled documents. Statistics and rules are column
expressions, so scoring a corpus takes a single scan in the JVM and also supports streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.frames import unique_column_name, with_column_evaluated_once
from playcast.llm.rule_ensemble import Condition, RuleEnsemble, RuleTrainer
from playcast.sources.tables import read_table, create_small_dataframe, write_table
from playcast.workspace import checkpoint

MIN_SCORE = 0.7

MODEL_TABLE = "quality_model"
MODEL_SCHEMA = (
    "n_examples bigint, intercept double, rules array<struct<"
    "conditions: array<struct<statistic: string, is_above: boolean, threshold: double>>, "
    "weight: double>>"
)

# Regex character classes. Any character outside these classes counts as a symbol.
PLAIN_CHARS = r"a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}"
UPPERCASE_CHARS = r"\p{Lu}\p{Lt}"
DIGITS = r"\p{N}"
PUNCTUATION_CHARS = r".,;:?'\"()\-\p{Pi}\p{Pf}、。，"


@dataclass(frozen=True)
class QualityTrainer:
    """Quality model trainer. ``max_documents`` caps the labelled sample collected to the driver."""

    max_documents: int = 20_000
    rules: RuleTrainer = field(default_factory=RuleTrainer)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        text: str = "text",
        key: str = "doc_id",
        label: str = "quality",
    ) -> QualityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels``, sampled by key hash.

        Other labels, null keys and labels with no matching document are ignored, and rows are
        deduplicated. The model does not depend on row order.
        """
        texts_df = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        labels_df = labels.select(
            F.col(key).alias("key"), F.col(label).cast("double").alias("label")
        )
        key_hash = F.xxhash64(F.lit(self.rules.seed), "key")
        sampled_labels_df = checkpoint(
            labels_df.filter(F.col("label").isin(0, 1))
            .distinct()
            .join(texts_df.select("key").distinct(), "key", "semi")
            .orderBy(key_hash, "key", "label")
            .limit(self.max_documents)
        )
        sample = (
            add_text_statistics(texts_df.join(F.broadcast(sampled_labels_df), "key"))
            .drop("text")
            .distinct()
            .orderBy(key_hash, "key", "label", "statistics")
            .limit(self.max_documents)
            .select("label", "statistics.*")
            .toArrow()
        )
        training_data = np.column_stack(
            [column.to_numpy() for column in sample.columns]
        )
        ensemble = self.rules.fit(
            training_data[:, 1:], training_data[:, 0], sample.column_names[1:]
        )
        return QualityModel(ensemble, len(sample))


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble trained on ``n_examples`` documents. With no examples, all scores are 0.5."""

    ensemble: RuleEnsemble
    n_examples: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single row to ``MODEL_TABLE`` in ``folder``."""
        row = (
            self.n_examples,
            self.ensemble.intercept,
            list(self.ensemble.weights.items()),
        )
        write_table(
            create_small_dataframe(spark, [row], MODEL_SCHEMA), folder, MODEL_TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        n_examples, intercept, rules = read_table(spark, folder, MODEL_TABLE).first()
        weights = {
            tuple(map(Condition._make, conditions)): weight
            for conditions, weight in rules
        }
        return cls(RuleEnsemble(intercept, weights), n_examples)

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "quality"
    ) -> DataFrame:
        """Add an ``output`` struct with ``score`` (probability of label 1) and ``statistics``."""
        statistics = F.col(output)
        score_struct = named_struct(
            score=self.ensemble.probability(statistics), statistics=statistics
        )
        return add_text_statistics(docs, text, output).withColumn(output, score_struct)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
    ) -> DataFrame:
        """Keep rows scoring at least ``min_score``, or all rows if the model has no examples."""
        if not self.n_examples:
            return docs
        quality_col = unique_column_name(docs, "quality")
        scored_df = self.score(docs, text, quality_col)
        return scored_df.filter(F.col(quality_col)["score"] >= min_score).drop(
            quality_col
        )


def add_text_statistics(
    docs: DataFrame, text: str = "text", output: str = "statistics"
) -> DataFrame:
    """Add an ``output`` struct of document-level statistics. All fields are 0 for empty text."""
    text_expr = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts_col = unique_column_name(docs, f"{output}_parts")
    # Most characters are plain, so strip them first and count the other classes in the remainder.
    parts = named_struct(
        n_characters=F.length(text_expr),
        words=F.array_remove(
            F.split(F.replace(text_expr, F.lit("\n"), F.lit(" ")), " "), ""
        ),
        lines=F.array_remove(F.split(text_expr, "\n"), ""),
        unusual=F.regexp_replace(text_expr, f"[{PLAIN_CHARS}]+", ""),
    )
    statistics = _compute_statistics(F.col(parts_col))
    return with_column_evaluated_once(
        with_column_evaluated_once(docs, parts_col, parts), output, statistics
    ).drop(parts_col)


def _compute_statistics(parts: Column) -> Column:
    n_characters = parts["n_characters"]
    words = parts["words"]
    lines = parts["lines"]
    n_words, n_lines = F.size(words), F.size(lines)

    def compute_share_excluding(char_class: str) -> Column:
        remaining = F.regexp_replace(parts["unusual"], f"[{char_class}]+", "")
        return F.try_divide(F.length(remaining), n_characters)

    statistics = {
        "n_words": n_words,
        "characters_per_word": F.try_divide(n_characters, n_words),
        "words_per_line": F.try_divide(n_words, n_lines),
        # The logarithmic type-token ratio is nearly independent of text length.
        "word_variety": F.try_divide(
            F.log1p(F.size(F.array_distinct(words))), F.log1p(n_words)
        ),
        "distinct_line_share": F.try_divide(F.size(F.array_distinct(lines)), n_lines),
        "capital_share": compute_share_excluding(f"^{UPPERCASE_CHARS}"),
        "digit_share": compute_share_excluding(f"^{DIGITS}"),
        "punctuation_share": compute_share_excluding(f"^{PUNCTUATION_CHARS}"),
        "symbol_share": compute_share_excluding(
            UPPERCASE_CHARS + DIGITS + PUNCTUATION_CHARS
        ),
    }
    return named_struct(
        **{
            name: F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in statistics.items()
        }
    )
