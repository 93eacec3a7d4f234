"""Identify the language of texts with a byte-level recurrent network.

The network is trained on a bounded sample of excerpts. At inference, each text is split into
windows, a bidirectional pass predicts language probabilities for every byte, and these are averaged
over the whole text. Windowing keeps the number of recurrent steps independent of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.batches import (
    flatten,
    group_into_lists,
    map_texts,
    lengths_to_offsets,
    sum_segments,
)
from playcast.llm.frames import unique_column_name
from playcast.llm.gru import PADDING, BidirectionalGru
from playcast.operators.bounds import collect_at_most
from playcast.sources.tables import read_table, create_small_dataframe, write_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Inference batch size in windows, chosen so that each step fits in the CPU cache.
WINDOWS_PER_PASS = 2_048

PREDICTION_TYPE = "lang string, score double"
SPANS_TYPE = "array<struct<start: bigint, stop: bigint, lang: string>>"

MODEL_TABLE = "language_model"
MODEL_SCHEMA = (
    "languages array<string>, window int, "
    "weights array<struct<shape: array<int>, numbers: array<float>>>"
)


@dataclass(frozen=True)
class LanguageTrainer:
    """Trainer for the language identification model.

    Attributes:
        max_texts: Maximum number of texts to sample, split equally across languages.
        excerpts_per_text: Number of windows taken at random offsets from each sampled text.
        window: Sequence length in bytes, for both training and inference.
        n_units: Hidden state size per direction. Increase it when there are many languages.
    """

    max_texts: int = 4_096
    excerpts_per_text: int = 4
    window: int = 128
    n_units: int = 8
    n_updates: int = 200
    batch_size: int = 64
    learning_rate: float = 0.05
    seed: int = 42

    def fit(
        self, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter. Duplicate texts count once.

        The result is independent of row order. If no rows qualify, the model has no languages.
        """
        labelled_df = docs.filter(
            F.col(lang).isNotNull() & has_letter(F.col(text))
        ).select(
            F.col(lang).cast("string").alias("lang"),
            F.col(text).cast("string").cast("binary").alias("text"),
        )
        sample = self._sample_excerpts(labelled_df)
        if not len(sample):
            return LanguageModel((), None, self.window)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        excerpts = sample["excerpt"].cast(pa.large_binary()).combine_chunks()
        windows, _ = _split_into_windows(excerpts, self.window)

        rng = np.random.default_rng(self.seed)
        network = BidirectionalGru.random(self.n_units, len(languages), rng)
        sampling_probs = 1 / len(languages) / np.bincount(labels)[labels]
        batch_indices = (
            rng.choice(len(labels), self.batch_size, p=sampling_probs) for _ in count()
        )
        network.train(
            ((windows[indices].T, labels[indices]) for indices in batch_indices),
            np.linspace(self.learning_rate, 0, self.n_updates, endpoint=False),
        )
        return LanguageModel(tuple(languages), network, self.window)

    def _sample_excerpts(self, labelled_df: DataFrame) -> pa.Table:
        """Sample up to ``max_texts`` texts by hash and extract their excerpts on the executors."""
        text_hash = F.xxhash64(F.lit(self.seed), "text")
        lang_counts = labelled_df.groupBy("lang").agg(
            F.approx_count_distinct(text_hash)
        )
        lang_counts = collect_at_most(lang_counts, MAX_LANGUAGES, "languages")
        if not lang_counts:
            return pa.table({})
        n_texts = F.create_map(*map(F.lit, chain.from_iterable(lang_counts)))[
            F.col("lang")
        ]
        # Approximate rank of the text within its language under a random ordering.
        approx_rank = (text_hash / 2.0**64 + 0.5) * n_texts
        n_offsets = F.greatest(F.length("text") - self.window, F.lit(0)) + 1
        excerpts = [
            F.substring(
                "text", F.pmod(F.hash(text_hash, F.lit(i)), n_offsets) + 1, self.window
            )
            for i in range(self.excerpts_per_text)
        ]
        return (
            labelled_df.filter(approx_rank <= self.max_texts / len(lang_counts))
            .select(
                approx_rank.alias("place"), "lang", F.array(*excerpts).alias("excerpts")
            )
            .distinct()
            .orderBy("place", "lang", "excerpts")
            .limit(self.max_texts)
            .select("lang", F.explode("excerpts").alias("excerpt"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("excerpt", "ascending")])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier (tens of kilobytes) and its class labels."""

    languages: tuple[str, ...]
    network: BidirectionalGru | None
    window: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``folder`` as a single row in ``MODEL_TABLE``."""
        arrays = self.network.weights if self.network else []
        weights = [(array.shape, array.ravel().tolist()) for array in arrays]
        row = self.languages, self.window, weights
        write_table(
            create_small_dataframe(spark, [row], MODEL_SCHEMA), folder, MODEL_TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by :meth:`save`. Its predictions match the original's exactly."""
        languages, window, weights = read_table(spark, folder, MODEL_TABLE).first()
        arrays = [
            np.array(values, np.float32).reshape(shape) for shape, values in weights
        ]
        return cls(
            tuple(languages), BidirectionalGru.of(arrays) if arrays else None, window
        )

    def identify(
        self, docs: DataFrame, text: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add an ``output`` struct with the predicted ``lang`` and its mean probability ``score``.

        Ties are broken by language in code point order. Texts that are null or contain no letters
        get ``UNDETERMINED`` with a score of 0, as do all texts if the model has no languages.
        """
        prediction = named_struct(lang=F.lit(UNDETERMINED), score=F.lit(0.0))
        if self.languages:
            pooled = map_texts(
                docs.sparkSession, F.col(text), self._pool, PREDICTION_TYPE
            )
            prediction = F.when(has_letter(F.col(text)), pooled).otherwise(prediction)
        return docs.withColumn(output, prediction)

    def label_spans(
        self, docs: DataFrame, text: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add an ``output`` column (``SPANS_TYPE``) of byte spans with the same predicted language.

        ``start`` and ``stop`` are UTF-8 byte offsets. Null and empty texts have no spans.
        """
        if not self.languages:
            return docs.withColumn(output, F.array().cast(SPANS_TYPE))
        spans = map_texts(docs.sparkSession, F.col(text), self._spans, SPANS_TYPE)
        return docs.withColumn(output, spans)

    def keep_identified(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

        The score filter is skipped if the model has no languages.
        """
        docs = docs.filter(has_letter(F.col(text)))
        if not self.languages:
            return docs
        prediction_col = unique_column_name(docs, "language")
        scored_df = self.identify(docs, text, prediction_col)
        return scored_df.filter(F.col(prediction_col)["score"] >= min_score).drop(
            prediction_col
        )

    def _pool(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        windows, offsets = _split_into_windows(texts, self.window)
        window_sums = np.empty((len(windows), len(self.languages)))
        for batch_slice, probabilities in self._label(windows):
            window_sums[batch_slice] = probabilities.sum(axis=0).T
        text_sums = sum_segments(window_sums, offsets, np.float64)
        scores = text_sums.max(axis=1) / np.maximum(text_sums.sum(axis=1), 0.5)
        columns = [
            pa.array(self.languages).take(text_sums.argmax(axis=1)),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def _spans(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        windows, _ = _split_into_windows(texts, self.window)
        labels = np.empty_like(windows)
        for batch_slice, probabilities in self._label(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        labels = labels[windows != PADDING]
        offsets = flatten(texts)[1]
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
        columns = [
            pa.array(boundaries[:-1] - offsets[text_indices]),
            pa.array(boundaries[1:] - offsets[text_indices]),
            pa.array(self.languages).take(labels[boundaries[:-1]]),
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "stop", "lang"])
        return group_into_lists(text_indices, spans, len(texts))

    def _label(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            batch_slice = slice(start, start + WINDOWS_PER_PASS)
            yield batch_slice, self.network.probabilities(
                np.ascontiguousarray(windows[batch_slice].T)
            )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def _split_into_windows(
    texts: pa.LargeBinaryArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded window per row, and the row offsets of each text."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    is_text = np.tile([True, False], len(lengths)).repeat(
        np.column_stack([lengths, -lengths % window_size]).ravel()
    )
    padded = np.full(len(is_text), PADDING, np.int16)
    padded[is_text] = data
    return padded.reshape(-1, window_size), lengths_to_offsets(
        -(-lengths // window_size)
    )
