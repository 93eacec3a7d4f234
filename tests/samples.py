"""Sample data for model tests, as DataFrames and NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from playcast.models.design import Design
from playcast.plans.datasets import STUDY_DESIGN
from playcast.plans.datasets_sql import STUDY_ROWS
from tests.support import query

DESIGN = Design("kind", ("a", "b", "c"), ("wide", "flag", "constant", "signed"))
SCHEMA = "id bigint, kind string, wide double, flag int, constant bigint, signed bigint"

INVALID_ROWS = [
    (-1, None, 1.0, 0, 7, 0),
    (-2, "other", 1.0, 0, 7, 0),
    (-3, "a", None, 0, 7, 0),
    (-4, "b", float("nan"), 0, 7, 0),
]


class Sample(NamedTuple):
    rows: DataFrame
    x: np.ndarray
    y: np.ndarray


def make_noisy_sample(spark: SparkSession, n_rows: int, seed: int = 0) -> Sample:
    """Generate a classification dataset with noisy labels, a constant feature and invalid rows.

    A third of the rows share the same feature vector.
    """
    rng = np.random.default_rng(seed)
    wide = rng.integers(0, 120, n_rows) / 4
    flag = rng.integers(0, 2, n_rows)
    x = np.column_stack([wide, flag, np.full(n_rows, 7), rng.integers(-9, 9, n_rows)])
    x[: n_rows // 3] = x[0]
    clean_labels = np.where(x[:, 1] == 1, x[:, 0] > 11, 1 + (x[:, 3] > 2))
    y = np.where(rng.random(n_rows) < 0.35, rng.integers(0, 3, n_rows), clean_labels)
    rows = [
        (index, DESIGN.classes[label], features[0], *map(int, features[1:]))
        for index, (features, label) in enumerate(zip(x.tolist(), y))
    ]
    return Sample(spark.createDataFrame(rows + INVALID_ROWS, SCHEMA), x, y)


def query_study_split(
    data_dir: str, split: str
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Query DuckDB for a study split's plays, features and labels, ordered by ``play_id``."""
    plays = query(
        data_dir, f"SELECT * FROM {STUDY_ROWS} WHERE side = '{split}' ORDER BY play_id"
    )
    labels = plays.play_type.map(STUDY_DESIGN.classes.index).to_numpy(int)
    return plays, plays[list(STUDY_DESIGN.features)].to_numpy(float), labels
