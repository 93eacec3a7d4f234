"""Edge case tests for column expressions."""

import datetime
import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from playcast.football import CLASSES, DISTANCE_TIERS, SCORE_TIERS, TEAM_RENAMES
from playcast.functions.binning import split_threshold, assign_tier
from playcast.functions.codes import (
    encode_category,
    decode_category,
    replace_values,
    replace_patterns,
)
from playcast.functions.distributions import (
    binomial_p_value,
    chi_square_p_value,
    clopper_pearson,
)
from playcast.functions.parsing import parse_as
from playcast.functions.probabilities import (
    is_probability_array,
    argmax_first,
    argmax_last,
    log_loss,
)
from tests.support import assert_rows


def x():
    return F.col("x")


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def exact_binomial_tail(successes: int, trials: int, rate: float) -> float:
    rate = Fraction(rate)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes, trials + 1)
    )
    return float(sum(terms))


def test_assign_tier_handles_boundary_values(apply):
    distances = {
        4.0: "short",
        4.5: "med",
        7.9: "med",
        8.0: "long",
        None: None,
        math.nan: None,
    }
    assert apply(assign_tier(x(), DISTANCE_TIERS), "double", distances) == list(
        distances.values()
    )
    scores = {-8: "down_big", -7: "down_score", -1: "down_score", 0: "tied"}
    scores |= {1: "up_score", 7: "up_score", 8: "up_big"}
    assert apply(assign_tier(x(), SCORE_TIERS), "long", scores) == list(scores.values())


def test_split_threshold_separates_adjacent_doubles(apply):
    above_one = math.nextafter(1.0, 2.0)
    assert apply(split_threshold(F.lit(1.0), x()), "double", [4.0, above_one]) == [
        2.5,
        above_one,
    ]


def test_replace_values_matches_exactly_and_replace_patterns_matches_substrings(apply):
    codes = ["JAC", "STL", "SD", "SDX", "sd", None]
    exact_expr = replace_values(x(), TEAM_RENAMES)
    regex_expr = replace_patterns(x(), TEAM_RENAMES)
    assert apply(exact_expr, "string", codes) == ["JAX", "LA", "LAC", "SDX", "sd", None]
    assert apply(regex_expr, "string", codes) == [
        "JAX",
        "LA",
        "LAC",
        "LACX",
        "sd",
        None,
    ]


def test_category_encoding_round_trips(apply):
    round_trip_expr = decode_category(encode_category(x(), CLASSES), CLASSES)
    assert apply(round_trip_expr, "string", [*CLASSES, "Pass", None]) == [
        *CLASSES,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"+5": 5, "007": 7, str(-(2**63)): -(2**63)},
            ["7.0", "1 ", "1\n", str(2**63)],
        ),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "1E3": 1000.0, "2": 2.0},
            ["1d", "NaN", "inf", "."],
        ),
        (
            "date",
            {"2016-02-29": datetime.date(2016, 2, 29)},
            ["2015-02-29", "2015", "2015-1-1"],
        ),
    ],
)
def test_parsing_is_strict(apply, data_type, good, bad):
    parsed = apply(parse_as("x", data_type), "string", [*good, *bad])
    assert parsed == [*good.values(), *[None] * len(bad)]


def test_argmax_tie_breaking(apply):
    scores = [[0.1, 0.4, 0.1, 0.4], [0.7, 0.1, 0.1, 0.1], None]
    assert apply(argmax_first(x()), "array<double>", scores) == [1, 0, None]
    assert apply(argmax_last(x()), "array<double>", scores) == [3, 0, None]


def test_probability_array_requires_one_valid_probability_per_class(apply):
    arrays = [
        [0.0, 1.0],
        None,
        [],
        [0.5] * 3,
        [None, 1.0],
        [math.nan, 0.5],
        [50.0, 50.0],
    ]
    assert (
        apply(is_probability_array(x(), 2), "array<double>", arrays)
        == [True] + [False] * 6
    )


def test_log_loss_stays_finite(apply):
    losses = apply(
        log_loss(x(), F.lit(1)), "array<double>", [[0.5, 0.5], [1.0, 0.0], None]
    )
    assert losses == pytest.approx([math.log(2), math.log(1e15), None])


def test_clopper_pearson_matches_known_intervals(spark):
    expected = [
        (4, 5, 0.283582, 0.994949),
        (0, 10, 0.0, 0.308497),
        (10, 10, 0.691503, 1.0),
        (0, 0, None, None),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "x long, n long")
    assert_rows(df.select("x", "n", *clopper_pearson(x(), F.col("n"))), expected, 1e-6)


def test_intervals_and_p_values_match_exact_binomial_tail(spark):
    cases = [(k, n) for n in (2, 9, 101, 260) for k in {1, n // 3 or 1, n // 2, n - 1}]
    df = spark.createDataFrame(cases, "x long, n long")
    n = F.col("n")
    result_df = df.select(
        "*", *clopper_pearson(x(), n), binomial_p_value(x(), n, F.lit(0.4))
    )
    for successes, trials, low, high, p_value in result_df.collect():
        assert exact_binomial_tail(successes, trials, low) == pytest.approx(
            0.025, rel=1e-9
        )
        assert 1 - exact_binomial_tail(successes + 1, trials, high) == pytest.approx(
            0.025, rel=1e-9
        )
        assert p_value == pytest.approx(
            exact_binomial_tail(successes, trials, 0.4), rel=1e-9, abs=1e-12
        )


def test_intervals_and_p_values_match_normal_approximation_for_large_n(apply):
    n, normal = 10**12, NormalDist()
    low, _ = clopper_pearson(x(), F.lit(n))
    assert 0.5 - apply(low, "long", [n // 2])[0] == pytest.approx(
        normal.inv_cdf(0.975) / 2e6, 1e-5
    )
    p_values = apply(
        binomial_p_value(x(), F.lit(n), F.lit(0.5)), "long", [n // 2 + 500_000, n]
    )
    assert p_values == pytest.approx([normal.cdf(-1), 0.0], rel=1e-5)


@pytest.mark.parametrize(
    ("freedom", "critical"), [(1, 3.841459), (3, 7.814728), (6, 12.591587)]
)
def test_chi_square_critical_values(apply, freedom, critical):
    p_values = apply(
        chi_square_p_value(x(), freedom), "double", [critical, 0.0, 1e4, None]
    )
    assert p_values == [pytest.approx(0.05, rel=1e-6), 1.0, 0.0, None]
