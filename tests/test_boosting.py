"""Test each boosting execution path against a brute-force reference implementation."""

import math
from dataclasses import replace

import numpy as np
import pytest
from playcast.models.boosting.trees import softmax
from tests.samples import make_noisy_sample


@pytest.fixture(scope="module")
def sample(spark):
    return make_noisy_sample(spark, 3000)


def test_softmax_is_numerically_stable():
    margins = np.array([[1000.0, 1000.0], [1000.0, -1000.0]])
    assert softmax(margins).T.tolist() == [[0.5, 0.5], [1.0, 0.0]]
