"""Evaluate predicted classes against actual classes.

Scored rows hold the class names in the columns ``predicted`` and ``actual``. Each task aggregates
them to one row of counts per group, and every statistic is an expression over that row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.codes import encode_category, decode_category
from playcast.functions.distributions import (
    binomial_p_value,
    chi_square_p_value,
    clopper_pearson,
    sign_test_p_value,
)
from playcast.functions.parsing import quoted
from playcast.functions.probabilities import log_loss
from playcast.operators.counting import count_by
from playcast.workspace import checkpoint


def is_correct() -> Column:
    return F.col("predicted") == F.col("actual")


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct`` and their ratio ``accuracy`` per group."""
    counts = predictions.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(is_correct()).alias("n_correct")
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n"))


def mean_log_loss(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``logloss`` per group from ``probability`` arrays in ``classes`` order."""
    loss = log_loss(F.col("probability"), encode_category(F.col("actual"), classes))
    return predictions.groupBy(*by).agg(
        F.count(loss).alias("n"), F.avg(loss).alias("logloss")
    )


def pairwise_mcnemar_test(outcomes: DataFrame, model: str, case: str) -> DataFrame:
    """Run McNemar's exact test for each pair of models on the cases that both predict.

    ``outcomes`` must have at most one ``is_right`` per ``model`` and ``case``. Cases with identical
    outcomes across models are pre-aggregated, so the number of pairs doesn't grow with the number
    of cases.
    """
    outcome = F.struct(F.col(model).alias("name"), "is_right")
    per_case = outcomes.groupBy(case).agg(
        F.sort_array(F.collect_list(outcome)).alias("outcomes")
    )
    pairs = (
        count_by(per_case, ["outcomes"])
        .withColumn("a", F.explode("outcomes"))
        .select("n", "a", F.explode("outcomes").alias("b"))
        .filter("a.name < b.name")
    )

    def count_cases(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    counts = pairs.groupBy(
        F.expr("a.name AS model_a"), F.expr("b.name AS model_b")
    ).agg(
        F.sum("n").alias("n_shared"),
        (count_cases("a.is_right") / F.sum("n")).alias("accuracy_a"),
        (count_cases("b.is_right") / F.sum("n")).alias("accuracy_b"),
        count_cases("a.is_right AND NOT b.is_right").alias("n_only_a"),
        count_cases("b.is_right AND NOT a.is_right").alias("n_only_b"),
    )
    return counts.withColumn(
        "p_value", sign_test_p_value(F.col("n_only_a"), F.col("n_only_b"))
    )


@dataclass(frozen=True)
class ConfusionMatrix:
    """Per-group confusion matrices and the statistics derived from them.

    ``cells`` has one row per group. Column ``n_<i>_<j>`` counts class index j predicted as index i.
    """

    cells: DataFrame
    classes: tuple[str, ...]
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
    ) -> ConfusionMatrix:
        """Build the matrix from rows whose predicted and actual values are both in ``classes``."""
        encoded_columns = {
            name: encode_category(F.col(name), classes)
            for name in ("predicted", "actual")
        }
        cell_sums = (
            F.expr(
                f"coalesce(sum(n) FILTER (WHERE predicted = {i} AND actual = {j}), 0) n_{i}_{j}"
            )
            for i, j in product(range(len(classes)), repeat=2)
        )
        counts = count_by(predictions, [*by, *encoded_columns]).withColumns(
            encoded_columns
        )
        return cls(counts.groupBy(*by).agg(*cell_sums), tuple(classes), tuple(by))

    def covering(self, groups: DataFrame) -> ConfusionMatrix:
        """Return a matrix for each group in ``groups``, zero-filled for groups with no rows."""
        cells = groups.join(self.cells, list(self.by), "left")
        return replace(self, cells=cells.fillna(0, cells.columns[len(self.by) :]))

    def stored(self) -> ConfusionMatrix:
        """Checkpoint the counts so that computing several statistics doesn't rescore the rows."""
        return replace(self, cells=checkpoint(self.cells))

    def matrix(self) -> DataFrame:
        """Return ``n`` for each pair of ``predicted`` and ``actual`` classes, including zeros."""
        cells = [f"{i}, {j}, n_{i}_{j}" for i, j in product(self._codes, repeat=2)]
        return self._stacked(cells, ["predicted", "actual"], ["n"])

    def totals(self) -> DataFrame:
        """Compute accuracy with its majority-class and chance-agreement baselines."""
        n = self._sum()
        n_correct = " + ".join(self._sum(k, k) for k in self._codes)
        actual_totals = [self._sum(actual=k) for k in self._codes]
        marginal_products = " + ".join(
            f"double({self._sum(k)}) * {actual_totals[k]}" for k in self._codes
        )
        return self._select(
            f"{n} AS n",
            f"{n_correct} AS n_correct",
            f"try_divide({n_correct}, {n}) AS accuracy",
            f"try_divide(greatest(0, {', '.join(actual_totals)}), {n}) AS majority_share",
            f"try_divide({marginal_products}, double({n}) * {n}) AS chance_agreement",
        )

    def overall_statistics(self) -> DataFrame:
        """Compute accuracy, its exact CI, a test against the majority share, and Cohen's kappa."""
        n, n_correct = F.col("n"), F.col("n_correct")
        ci_low, ci_high = clopper_pearson(n_correct, n)
        return self.totals().select(
            *self.by,
            "n",
            "accuracy",
            ci_low.alias("accuracy_low"),
            ci_high.alias("accuracy_high"),
            F.col("majority_share").alias("no_information_rate"),
            binomial_p_value(n_correct, n, F.col("majority_share")).alias("p_value"),
            F.expr(
                "try_divide(accuracy - chance_agreement, 1 - chance_agreement) AS kappa"
            ),
        )

    def symmetry_test(self) -> DataFrame:
        """Run Bowker's test of whether misclassifications between classes are symmetric.

        The result is undefined (null) if any two classes are never confused with each other.
        """
        pairs = [
            (self._sum(i, j), self._sum(j, i)) for i, j in combinations(self._codes, 2)
        ]
        n_empty = " + ".join(f"int({a} + {b} = 0)" for a, b in pairs)
        statistic = " + ".join(
            f"try_divide(pow({a} - {b}, 2), {a} + {b})" for a, b in pairs
        )
        stats = self._select(f"{n_empty} AS n_empty_pairs", f"{statistic} AS statistic")
        return stats.withColumn(
            "p_value", chi_square_p_value(F.col("statistic"), len(pairs))
        )

    def class_statistics(self, label: str = "actual") -> DataFrame:
        """Compute one-vs-rest metrics, with the class name in column ``label``; 0/0 gives null."""
        return self._against_the_rest(label).selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "try_divide(tp, tp + fp) AS ppv",
            "try_divide(tn, tn + fn) AS npv",
            "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
            "try_divide(tp + fn, tp + fp + fn + tn) AS prevalence",
            "try_divide(tp, tp + fp + fn + tn) AS detection_rate",
            "try_divide(tp + fp, tp + fp + fn + tn) AS detection_prevalence",
            "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS balanced_accuracy",
        )

    def recall(self, label: str = "actual") -> DataFrame:
        """Compute per-class recall with its exact 95% confidence interval."""
        n, n_correct = F.expr("tp + fn"), F.col("tp")
        ci_low, ci_high = clopper_pearson(n_correct, n)
        return self._against_the_rest(label).select(
            *self.by,
            label,
            n.alias("n"),
            n_correct.alias("n_correct"),
            F.try_divide(n_correct, n).alias("recall"),
            ci_low.alias("recall_low"),
            ci_high.alias("recall_high"),
        )

    def report(self, label: str = "actual") -> dict[str, DataFrame]:
        """Return the matrix and all its statistics, keyed by table name."""
        return {
            "confusion_matrix": self.matrix(),
            "overall_statistics": self.overall_statistics(),
            "symmetry_test": self.symmetry_test(),
            "class_statistics": self.class_statistics(label),
            "recall": self.recall(label),
        }

    @property
    def _codes(self) -> range:
        return range(len(self.classes))

    def _sum(self, predicted: int | None = None, actual: int | None = None) -> str:
        """Build the SQL expression that sums one cell, one row, one column or the whole matrix."""
        rows, columns = (
            self._codes if code is None else [code] for code in (predicted, actual)
        )
        return "(" + " + ".join(f"n_{i}_{j}" for i, j in product(rows, columns)) + ")"

    def _against_the_rest(self, label: str) -> DataFrame:
        row_exprs = []
        for k in self._codes:
            tp = self._sum(k, k)
            n_predicted = self._sum(predicted=k)
            n_actual = self._sum(actual=k)
            tn = f"{self._sum()} - {n_predicted} - {n_actual} + {tp}"
            row_exprs.append(
                f"{k}, {tp}, {n_predicted} - {tp}, {n_actual} - {tp}, {tn}"
            )
        return self._stacked(row_exprs, [label], ["tp", "fp", "fn", "tn"])

    def _stacked(
        self, row_exprs: list[str], class_columns: list[str], count_columns: list[str]
    ) -> DataFrame:
        """Unpivot each group into rows, each given as SQL for its class codes, then its counts."""
        aliases = ", ".join(map(quoted, class_columns + count_columns))
        stacked = self._select(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({aliases})"
        )
        decoded_columns = {
            name: decode_category(F.col(name), self.classes) for name in class_columns
        }
        return stacked.withColumns(decoded_columns)

    def _select(self, *expressions: str) -> DataFrame:
        return self.cells.selectExpr(*map(quoted, self.by), *expressions)
