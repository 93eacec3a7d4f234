"""Classify URLs as accepted or rejected by the likelihood ratio of two character language models.

Each is a variable-order Markov model with Witten-Bell smoothing (Witten and Bell, 1991), which
interpolates from the empty context up to the longest sufficiently frequent one. N-gram counts cover
all labelled URLs and are stored in tables, so training and scoring are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.frames import MaterializedTable, unique_column_name
from playcast.sources.tables import read_table, create_small_dataframe, write_table
from playcast.workspace import checkpoint

CLASSES = ("accepted", "rejected")
START_MARK, END_MARK = "\x02", "\x03"

# Log-ratios are summed as integer multiples of this value, so sums are order-independent.
RESOLUTION = 1e-9

COUNT_TABLES = ("url_grams", "url_contexts")
MODEL_TABLE = "url_model"
MODEL_SCHEMA = (
    "training struct<order: int, min_context_count: int, n_folds: int, seed: bigint>, "
    "calibration struct<threshold: double, slope: double>"
)


class Calibration(NamedTuple):
    """Logistic calibration: the log-odds of acceptance are ``slope * (score - threshold)``."""

    threshold: float = 0.0
    slope: float = 1.0

    @classmethod
    def of(cls, scored_df: DataFrame) -> Calibration:
        """Fit a Gaussian to each class's held-out scores, using a shared variance.

        Classes are weighted equally, and the fit is robust to a few mislabelled URLs. Falls back
        to the default calibration unless accepted URLs have the higher mean score.
        """
        stats = (
            scored_df.groupBy("is_accepted")
            .agg(F.avg("score"), F.var_pop("score"))
            .collect()
        )
        if len(stats) == 2:
            (_, neg_mean, neg_variance), (_, pos_mean, pos_variance) = sorted(stats)
            if pos_mean > neg_mean:
                variance = max((neg_variance + pos_variance) / 2, RESOLUTION)
                return cls(
                    round((neg_mean + pos_mean) / 2, 9),
                    round((pos_mean - neg_mean) / variance, 6),
                )
        return cls()

    def chance(self, score: Column) -> Column:
        return 1 / (1 + F.exp(self.slope * (self.threshold - score)))


@dataclass(frozen=True)
class UrlTrainer:
    """Train a :class:`UrlModel` with the given hyperparameters.

    Attributes:
        order: Maximum n-gram length, including the predicted character.
        min_context_count: Contexts with a lower count back off to a shorter context.
        n_folds: Number of folds that URLs are hashed into. One is held out for calibration.
    """

    order: int = 6
    min_context_count: int = 3
    n_folds: int = 5
    seed: int = 42

    def fit(
        self, df: DataFrame, url_col: str = "url", label_col: str = "accepted"
    ) -> UrlModel:
        """Train on the rows where ``url_col`` and the boolean ``label_col`` are non-null.

        Rows are deduplicated by URL and label. The final models include the held-out fold.
        """
        examples_df = df.select(F.col(url_col).cast("string"), label_col).toDF(
            "url", "is_accepted"
        )
        examples_df = _add_url_ids(examples_df.dropna().distinct()).withColumn(
            "is_held_out",
            F.pmod(F.xxhash64(F.lit(self.seed), "url"), self.n_folds) == 0,
        )
        class_filters = F.col("is_accepted"), ~F.col("is_accepted")
        counts_df = MaterializedTable.of(
            examples_df.select("is_held_out", "is_accepted", _explode_grams(self.order))
            .groupBy("is_held_out", "gram")
            .agg(
                *(
                    F.count_if(cond).alias(label)
                    for label, cond in zip(CLASSES, class_filters)
                )
            )
        ).rows
        model = self._from_counts(counts_df)
        if not all(counts_df.agg(*map(F.sum, CLASSES)).first()):
            return model
        holdout_df = examples_df.filter("is_held_out")
        scores_df = self._from_counts(
            counts_df.filter("NOT is_held_out")
        ).score_numbered(holdout_df)
        return replace(
            model, calibration=Calibration.of(holdout_df.join(scores_df, "url_no"))
        )

    def _from_counts(self, counts_df: DataFrame) -> UrlModel:
        """Build a model, deriving lower-order counts from suffixes to avoid rescanning the URLs."""
        grams = MaterializedTable.of(
            counts_df.select(_explode_suffixes(self.order), *CLASSES)
            .groupBy("suffix")
            .agg(*(F.sum(label).alias(label) for label in CLASSES))
        )
        contexts_df = grams.rows.groupBy(_gram_context("suffix").alias("context")).agg(
            *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
                for label in CLASSES
            ),
        )
        return UrlModel(self, grams, MaterializedTable.of(contexts_df))


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram and context counts. ``calibration`` is None if either class is empty."""

    training: UrlTrainer
    grams: MaterializedTable
    contexts: MaterializedTable
    calibration: Calibration | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``COUNT_TABLES`` to ``model_dir``, then the parameters as ``MODEL_TABLE``."""
        for name, counts in zip(COUNT_TABLES, (self.grams, self.contexts)):
            write_table(counts.rows, model_dir, name)
        row = astuple(self.training), self.calibration
        write_table(
            create_small_dataframe(spark, [row], MODEL_SCHEMA), model_dir, MODEL_TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UrlModel:
        """Load a model written by :meth:`save`, without collecting its counts to the driver."""
        params, calibration = read_table(spark, model_dir, MODEL_TABLE).first()
        counts = (
            MaterializedTable.of(read_table(spark, model_dir, name))
            for name in COUNT_TABLES
        )
        return cls(
            UrlTrainer(*params), *counts, calibration and Calibration(*calibration)
        )

    def judge(
        self, df: DataFrame, url_col: str = "url", output: str = "url_model"
    ) -> DataFrame:
        """Add an ``output`` struct of ``score`` and ``chance`` (calibrated acceptance probability).

        The score is the accepted-to-rejected log-likelihood ratio, averaged over the characters
        and the end marker. Null URLs are scored as empty strings. If either class had no training
        examples, every URL gets a probability of 0.5.
        """
        url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
        temp_col = unique_column_name(df, output)
        urls_df = _add_url_ids(df.select(url.alias("url")).distinct())
        scores = MaterializedTable.of(
            urls_df.join(self.score_numbered(urls_df), "url_no")
        )
        scores = scores.for_join.select(F.struct("url", "score").alias(temp_col))

        score = F.col(temp_col)["score"]
        probability = self.calibration.chance(score) if self.calibration else F.lit(0.5)
        scored_df = df.join(scores, url == F.col(temp_col)["url"], "left")
        scored_df = scored_df.withColumn(
            output, named_struct(score=score, chance=probability)
        )
        return scored_df if temp_col == output else scored_df.drop(temp_col)

    def score_numbered(self, urls_df: DataFrame) -> DataFrame:
        """Return the ``score`` per ``url_no``, given a DataFrame with ``url_no`` and ``url``."""
        grams_df = urls_df.select("url_no", _explode_grams(self.training.order))
        ratios = MaterializedTable.of(
            self._log_ratios(grams_df.select("gram").distinct())
        )
        mean = F.sum("log_ratio") * RESOLUTION / F.count("*")
        return (
            grams_df.join(ratios.for_join, "gram")
            .groupBy("url_no")
            .agg(mean.alias("score"))
        )

    def _log_ratios(self, grams_df: DataFrame) -> DataFrame:
        """Compute smoothed log-ratios once per distinct n-gram rather than per occurrence."""
        levels_df = (
            grams_df.select("gram", _explode_suffixes(self.training.order))
            .withColumns(
                {"context": _gram_context("suffix"), "length": F.length("suffix")}
            )
            .join(self.grams.for_join, "suffix", "left")
            .join(self.contexts.for_join, "context", "left")
            .fillna(0)
        )
        count_cols = [
            label + suffix for label in CLASSES for suffix in ("", "_total", "_kinds")
        ]
        sorted_levels = F.sort_array(F.collect_list(F.struct("length", *count_cols)))
        p_accepted, p_rejected = (
            self._probability(F.col("levels"), label) for label in CLASSES
        )
        log_ratio = F.round(F.log(p_accepted / p_rejected) / RESOLUTION).cast("long")
        per_gram_df = levels_df.groupBy("gram").agg(sorted_levels.alias("levels"))
        return per_gram_df.select("gram", log_ratio.alias("log_ratio"))

    def _probability(self, levels: Column, label: str) -> Column:
        """Compute the smoothed probability, backing off to both classes' pooled unigram frequency.

        Without pooling, a character seen in only one class would dominate a URL's score.
        """

        def interpolate(backoff: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            n_distinct = level[f"{label}_kinds"]
            smoothed = (level[label] + n_distinct * backoff) / (total + n_distinct)
            return F.when(total >= self.training.min_context_count, smoothed).otherwise(
                backoff
            )

        unigram = levels[0]
        n_characters = unigram["accepted_total"] + unigram["rejected_total"]
        pooled = (unigram["accepted"] + unigram["rejected"] + 1) / (n_characters + 1)
        return F.aggregate(levels, pooled, interpolate)


def _add_url_ids(urls_df: DataFrame) -> DataFrame:
    """Add ``url_no``, a surrogate key that identifies the URL in its exploded n-gram rows."""
    return checkpoint(urls_df.withColumn("url_no", F.monotonically_increasing_id()))


def _explode_grams(order: int) -> Column:
    """Explode ``url`` into one ``gram`` ending at each character and at the end marker."""
    padded = F.concat(F.lit(START_MARK * (order - 1)), "url", F.lit(END_MARK))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."))
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    suffixes = (F.substring("gram", start + 1, order) for start in range(order))
    return F.explode(F.array(*suffixes)).alias("suffix")


def _gram_context(gram_col: str) -> Column:
    return F.left(gram_col, F.length(gram_col) - 1)
