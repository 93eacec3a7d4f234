"""Expressions over arrays of per-class scores.

The number of classes is known when the plan is built, so elements are accessed by index. Unlike
Spark's higher-order functions, this supports whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcast.functions.combine import all_of

# Prevents a single confident misclassification from making the mean log loss infinite.
PROBABILITY_FLOOR = 1e-15


def unpack_scores(scores: Column, n_classes: int) -> list[Column]:
    """Return one score column per class, with null for out-of-bounds indices."""
    return [F.get(scores, index) for index in range(n_classes)]


def is_probability_array(scores: Column, n_classes: int) -> Column:
    """Check that the array has exactly one value in ``[0, 1]`` per class. Never returns null."""
    in_range = (score.between(0, 1) for score in unpack_scores(scores, n_classes))
    return F.coalesce((F.size(scores) == n_classes) & all_of(in_range), F.lit(False))


def class_probability_columns(
    probabilities: Column, classes: Sequence[str]
) -> list[Column]:
    """Return one ``p_<class>`` column per class."""
    return [
        F.get(probabilities, index).alias(f"p_{name}")
        for index, name in enumerate(classes)
    ]


def argmax_first(scores: Column) -> Column:
    """Return the zero-based index of the highest score, choosing the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def argmax_last(scores: Column) -> Column:
    """Return the zero-based index of the highest score, choosing the last on ties."""
    return (
        F.size(scores) - F.array_position(F.reverse(scores), F.array_max(scores))
    ).cast("int")


def log_loss(probabilities: Column, label_index: Column) -> Column:
    """Return the negative log probability of the true class, or null if it is unknown."""
    p_true = F.get(probabilities, label_index)
    return -F.ln(
        F.when(p_true < PROBABILITY_FLOOR, PROBABILITY_FLOOR).otherwise(p_true)
    )
