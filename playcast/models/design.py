"""The specification of a classifier's label, classes and numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.codes import encode_category
from playcast.operators.counting import class_counts
from playcast.operators.prepare import is_complete


@dataclass(frozen=True)
class Design:
    """A model specification. Classes and features are indexed from 0 in the order listed."""

    label: str
    classes: tuple[str, ...]
    features: tuple[str, ...]

    @classmethod
    def from_all_columns(
        cls,
        df: DataFrame,
        label: str,
        classes: Sequence[str],
        without: Sequence[str] = (),
    ) -> Design:
        """Use every column as a feature, except ``label`` and the key columns in ``without``."""
        features = (
            name for name in df.columns if name != label and name not in without
        )
        return cls(label, tuple(classes), tuple(features))

    @property
    def count_columns(self) -> list[str]:
        """The names of the class count columns returned by :meth:`situations`."""
        return [f"n_{name}" for name in self.classes]

    def label_code(self) -> Column:
        return encode_category(F.col(self.label), self.classes)

    def matrix(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return a numeric ``label`` and a ``features`` array with ``feature_names`` metadata."""
        features = F.array(*(F.col(name).cast("double") for name in self.features))
        return df.select(
            *keep,
            self.label_code().cast("double").alias("label"),
            features.alias("features", metadata={"feature_names": list(self.features)}),
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to valid training rows: those with a known class and no null or NaN features."""
        is_known = F.col(self.label).isin(*self.classes)
        return df.filter(is_known & is_complete(self.features)).dropna(
            subset=list(self.features)
        )

    def situations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count the valid rows of each class per situation (distinct feature combination).

        A tree cannot distinguish rows with identical features, so these counts are sufficient to
        fit or evaluate one. With discrete features, the output size levels off as the input grows.
        """
        grouped = self.usable(df).groupBy(*by, *self.features)
        return grouped.agg(*class_counts(self.label, self.classes))
