import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playcast.llm import jobs
from playcast.llm.quality import QualityModel, QualityTrainer, add_text_statistics
from playcast.llm.rule_ensemble import RuleTrainer, fit_lasso_logistic
from playcast.sources.tables import read_table, create_small_dataframe
from tests.llm import corpus
from tests.support import physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        corpus.prose(n) if n % 4 else corpus.make_corrupted_text(n) for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    return corpus.make_texts_df(spark, texts), create_small_dataframe(
        spark, labels * 2, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return QualityTrainer().fit(*map(corpus.with_clashing_columns, examples))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 30)) < 0.4
    labels = (
        rng.random(2_000)
        < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ) * 1.0
    intercept, *weights = fit_lasso_logistic(features, labels, penalty=15)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features
    active_set = np.flatnonzero(weights)
    assert (
        residuals.sum() == pytest.approx(0, abs=0.01)
        and np.abs(gradient).max() <= 15.01
    )
    assert gradient[active_set] == pytest.approx(
        -15 * np.sign(weights)[active_set], abs=0.01
    )
    assert {0, 1} <= set(active_set) and len(active_set) < 10


def test_known_conjunction_is_learned_and_compiled(spark):
    features = np.random.default_rng(1).random((1_500, 3))
    labels = ((features[:, 0] > 0.6) & (features[:, 2] <= 0.5)) * 1.0
    ensemble = RuleTrainer().fit(features, labels, "abc")
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    assert {condition[:2] for condition in top_rule} == {("a", True), ("c", False)}
    assert len(ensemble.weights) < 15 and " AND " in ensemble.describe()[0][0]

    margins = np.full(len(labels), ensemble.intercept)
    for rule, weight in ensemble.weights.items():
        masks = [
            (features[:, "abc".index(name)] > threshold) == above
            for name, above, threshold in rule
        ]
        margins += weight * np.all(masks, axis=0)
    df = create_small_dataframe(
        spark, features.tolist(), "a double, b double, c double"
    )
    scores = (
        df.select(ensemble.probability(F.struct("a", "b", "c"))).toArrow()[0].to_numpy()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))
    assert np.mean((scores > 0.5) == labels) > 0.99


def test_rule_trainer_does_not_overfit_label_noise():
    rng = np.random.default_rng(2)
    features = rng.random((3_000, 6))
    labels = ((features[:, 0] > 0.2) ^ (rng.random(3_000) < 0.1)) * 1.0
    weights = RuleTrainer().fit(features, labels, "abcdef").weights
    assert len(weights) < 15
    assert all(
        any(condition.statistic == "a" for condition in rule) for rule in weights
    )


def test_job_predicts_held_out_labels(spark, small_data):
    scored_df = jobs.quality_scores(spark, small_data)
    rows = scored_df.join(
        read_table(spark, small_data, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1_000
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_statistics_cover_full_text(spark):
    texts = ["Ab 12 #.\nAb 12 #.\n\né", None, "a " * 50_000 + "#" * 100_000]
    docs = corpus.make_texts_df(spark, texts)
    short_stats, null_stats, long_stats = corpus.collect_by_doc_id(
        add_text_statistics(docs), "statistics"
    )
    lexical_diversity = math.log(5) / math.log(8)
    assert short_stats == pytest.approx(
        (7, 20 / 7, 7 / 3, lexical_diversity, 2 / 3, 0.1, 0.2, 0.1, 0.1)
    )
    assert set(null_stats) == {0} and long_stats.symbol_share == 0.5


def test_filters_corrupted_text_without_python_udfs_or_shuffle(spark, model, capsys):
    texts = [corpus.prose(n) for n in range(500, 520)] + [
        corpus.make_corrupted_text(n) for n in range(600, 620)
    ]
    docs = corpus.with_clashing_columns(corpus.make_texts_df(spark, texts))
    filtered_df = model.keep_good(docs)
    assert model.n_examples == 200
    assert (
        filtered_df.columns == docs.columns
        and corpus.collect_by_doc_id(filtered_df, "text") == texts[:20]
    )
    corpus.assert_conflicting_columns_preserved(filtered_df.collect())
    plan = physical_plan(filtered_df, capsys)
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_distinct") == 2
    )


def test_edge_case_texts_have_valid_scores(spark, model):
    scored_df = model.score(corpus.make_texts_df(spark, corpus.EDGE_CASE_TEXTS))
    scores = [result.score for result in corpus.collect_by_doc_id(scored_df, "quality")]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    trainer = QualityTrainer(max_documents=60)
    fitted = trainer.fit(*examples)
    assert fitted.n_examples == 60
    assert fitted == trainer.fit(*(df.repartition(5) for df in examples))


def test_score_is_constant_with_fewer_than_two_classes(examples):
    docs, labels = examples
    empty_model = QualityTrainer().fit(docs.limit(0), labels)
    assert empty_model.score(docs).select("quality.score").distinct().collect() == [
        (0.5,)
    ]
    assert empty_model.keep_good(docs).count() == 200
    assert (
        QualityTrainer().fit(docs, labels.filter("quality = 1")).keep_good(docs).count()
        == 200
    )


def test_model_save_load_round_trip(spark, examples, model, tmp_path):
    docs, labels = examples
    for fitted in (model, QualityTrainer().fit(docs.limit(0), labels)):
        fitted.save(spark, str(tmp_path))
        loaded = QualityModel.load(spark, str(tmp_path))
        assert (
            loaded == fitted
            and loaded.ensemble.describe() == fitted.ensemble.describe()
        )
