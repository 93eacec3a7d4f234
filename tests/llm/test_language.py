import zlib

import numpy as np
import pytest

from playcast.llm import jobs
from playcast.llm.gru import PADDING, BidirectionalGru, GruDirection
from playcast.llm.language import LanguageModel, LanguageTrainer
from playcast.sources.tables import read_table, create_small_dataframe
from tests.llm import corpus

TRAINING = LanguageTrainer(max_texts=40, n_updates=40)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["north"] * 90 + ["south"] * 10
    rows = [
        (n, corpus.prose(n, lang=lang), lang, None) for n, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "east", None),
        (None, "123", "west", None),
        (None, "abc", None, None),
    ]
    return create_small_dataframe(spark, rows + rows[:1] * 50, corpus.DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return TRAINING.fit(labelled)


@pytest.fixture
def network():
    directions = (
        GruDirection.random(3, 2, np.random.default_rng(seed)) for seed in (1, 2)
    )
    return BidirectionalGru(
        *(GruDirection(*map(np.float64, weights)) for weights in directions)
    )


def test_backpropagation_matches_numerical_gradients(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PADDING, PADDING]]).T
    labels = np.array([0, 1])

    def compute_loss():
        true_class_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    rng = np.random.default_rng(0)
    for weights, gradient in zip(network.weights, network.gradient(windows, labels)):
        delta = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4, abs=1e-14
        )
        weights -= delta


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def predict_second_symbol(*symbols):
        return network.probabilities(np.array([symbols]).T)[1, 0, 0]

    assert predict_second_symbol(1, 2, 3) == pytest.approx(
        predict_second_symbol(1, 2, 3, PADDING, PADDING), abs=1e-12
    )
    assert predict_second_symbol(1, 2, 3) not in (
        predict_second_symbol(9, 2, 3),
        predict_second_symbol(1, 2, 9),
    )


def test_identifies_language_of_held_out_documents(spark, small_data):
    true_langs = corpus.collect_by_doc_id(
        read_table(spark, small_data, "documents"), "lang"
    )
    rows = sorted(jobs.language_id(spark, small_data).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in range(1_000)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, true_langs)
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_mixed_text_yields_dominant_language_and_per_language_spans(spark, model):
    north_text = corpus.prose(1, 2_000, "north")
    south_text = corpus.prose(2, 20_000, "south")
    docs_df = corpus.make_texts_df(spark, [north_text + south_text, None])
    prediction, _ = corpus.collect_by_doc_id(model.identify(docs_df), "language")
    assert prediction.lang == "south" and 0.8 < prediction.score < 0.95

    spans, null_text_spans = corpus.collect_by_doc_id(
        model.label_spans(docs_df), "spans"
    )
    north_bytes = sum(span.stop - span.start for span in spans if span.lang == "north")
    assert (
        north_bytes == pytest.approx(len(north_text), rel=0.05)
        and null_text_spans == []
    )
    assert (spans[0].start, spans[-1].stop) == (
        0,
        len((north_text + south_text).encode()),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = corpus.with_clashing_columns(
        corpus.make_texts_df(spark, corpus.EDGE_CASE_TEXTS)
    )
    rows = sorted(model.identify(docs_df, output="verdict").collect())
    assert model.languages == ("north", "south")
    assert [row.doc_id for row in rows if row.verdict == ("und", 0.0)] == [0, 1, 2, 5]
    assert all(
        0.5 <= row.verdict.score <= 1 for row in rows if row.verdict.lang != "und"
    )
    identified_df = model.keep_identified(docs_df, 0.5)
    assert (
        identified_df.columns == docs_df.columns
        and identified_df.count() == len(rows) - 4
    )
    corpus.assert_conflicting_columns_preserved(identified_df.collect())


def test_filters_out_low_confidence_texts(spark, model):
    texts = [corpus.prose(1), corpus.prose(1) + corpus.prose(2, 70, "south")]
    identified_df = model.keep_identified(corpus.make_texts_df(spark, texts), 0.8)
    assert corpus.collect_by_doc_id(identified_df, "doc_id") == [0]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = TRAINING.fit(labelled.repartition(5))
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, labelled
):
    untrained_model = TRAINING.fit(labelled.limit(0))
    docs_df = corpus.make_texts_df(spark, ["word", "42"])
    assert (
        corpus.collect_by_doc_id(untrained_model.identify(docs_df), "language")
        == [("und", 0.0)] * 2
    )
    assert corpus.collect_by_doc_id(untrained_model.label_spans(docs_df), "spans") == [
        [],
        [],
    ]
    assert corpus.collect_by_doc_id(
        untrained_model.keep_identified(docs_df, 0.5), "text"
    ) == ["word"]


def test_save_and_load_preserves_predictions(spark, labelled, model, tmp_path):
    docs_df = corpus.make_texts_df(
        spark, [corpus.prose(1), corpus.prose(2, lang="south"), None]
    )
    for fitted in (model, TRAINING.fit(labelled.limit(0))):
        fitted.save(spark, str(tmp_path))
        loaded = LanguageModel.load(spark, str(tmp_path))
        assert sorted(loaded.identify(docs_df).collect()) == sorted(
            fitted.identify(docs_df).collect()
        )
