"""Resample corpus sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's token target, entropy balancing selects those that
minimize relative entropy with respect to using every document once. These are exponential tilts::

    rate = min(max_rate, exp(tilt * size))

Each source's ``tilt`` is the Lagrange multiplier of its token constraint. The multipliers minimize
the convex dual, whose gradient is the expected token counts minus the targets. Each Newton
iteration runs one aggregation to compute the gradient and the Hessian, which is diagonal because
each document belongs to one source.

All steps are DataFrame operations. Sources are never collected to the driver, documents are
partially aggregated before any shuffle, and the final sampling plan has one row per source.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product, starmap

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.frames import (
    MaterializedTable,
    unique_column_name,
    with_column_evaluated_once,
)
from playcast.operators.ordering import running_totals
from playcast.workspace import checkpoint

log = logging.getLogger(__name__)

TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Priorities for rounding up are integers with PRIORITY_DIGITS digits in base PRIORITY_BASE.
PRIORITY_BASE = 4096
PRIORITY_DIGITS = 3

# Number of priority bands (log-scale buckets) per doubling of the distance from the cutoff.
# This yields fewer than 5,400 bands per source, regardless of its size.
BANDS_PER_DOUBLING = 64

Weights = Mapping[str | None, float] | Sequence[float]


def count_words(text: str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null text."""
    word_count = F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(word_count, F.lit(0)).cast("long")


@dataclass(frozen=True)
class SourceMixer:
    """Resample documents to match target source weights.

    Attributes:
        weights: A mapping from source to weight, where missing sources get 0, or a sequence of
            weights assigned round-robin to sources in code point order. Null counts as a source
            and sorts last.
        budget: Output size as a multiple of the corpus size.
        max_rate: Maximum copies per document. Each target is capped at this multiple of its
            source's size, and the excess is redistributed to the other sources by weight.
        keep_lengths: Measure entropy over tokens instead of documents, so that all documents in a
            source share one rate. By default, rates change most for long documents, which
            maximizes the number of distinct documents and minimizes duplicates.
    """

    weights: Weights
    budget: float = 1.0
    max_rate: int = 3
    keep_lengths: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=0) < 0 or not any(values):
            raise ValueError("Weights must not be negative, and one must be positive")
        if self.budget <= 0 or self.max_rate < 1:
            raise ValueError("The budget must be positive, and max_rate at least 1")

    def assign_copies(
        self,
        docs: DataFrame,
        size: Column,
        key: str = "doc_id",
        source: str = "source",
        output: str = "mix",
    ) -> DataFrame:
        """Add an ``output`` struct of ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

        ``size`` is an integer token count. Null or non-positive sizes are treated as 0 and get no
        copies. ``copies`` is the rate rounded up or down so that each source is within about half
        a document of its target, and usually within half of a short one. Rounding is deterministic:
        it uses a seeded hash of ``key`` and ``size``, so rows with the same key, size and source
        are rounded the same way.
        """
        doc_col = unique_column_name(docs, f"{output}_document")
        plan_col = unique_column_name(docs, f"{output}_plan")
        doc_metadata = named_struct(
            # Wrap the source in a struct to make the join key null-safe.
            source=named_struct(name=F.col(source).cast("string")),
            size=F.greatest(size.cast("long"), F.lit(0)),
            draw=F.xxhash64(F.lit(self.seed), key),
        )
        docs = with_column_evaluated_once(docs, doc_col, doc_metadata)
        plans = self._plan(checkpoint(docs.select(f"{doc_col}.*")))
        document, plan = F.col(doc_col), F.col(plan_col)
        joined_df = docs.join(
            plans.for_join.select(F.struct("*").alias(plan_col)),
            document["source"] == plan["source"],
        )

        rate = self._rate(plan["tilt"], document["size"])
        band = _priority_band(
            _sampling_priority(rate, document["draw"], document["size"]), plan["cutoff"]
        )
        rounds_up = (band < 0) != F.array_contains(plan["reversed"], band)
        mix = named_struct(
            size=document["size"],
            source_size=plan["source_size"],
            target=plan["target"],
            rate=rate,
            copies=(F.floor(rate) + F.when(rounds_up, 1).otherwise(0)).cast("int"),
        )
        return joined_df.withColumn(output, mix).drop(doc_col, plan_col)

    def mix(
        self,
        docs: DataFrame,
        size: Column,
        key: str = "doc_id",
        source: str = "source",
        output: str = "copy_no",
    ) -> DataFrame:
        """Replicate rows according to :meth:`assign_copies`, numbering copies from 1 in ``output``."""
        mix_col = unique_column_name(docs, f"{output}_mix")
        copies = F.col(mix_col)["copies"]
        return (
            self.assign_copies(docs, size, key, source, mix_col)
            .withColumn(
                output, F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
            )
            .drop(mix_col)
        )

    def _plan(self, documents: DataFrame) -> MaterializedTable:
        """Compute ``source_size``, ``target``, ``tilt``, ``cutoff`` and ``reversed`` per source."""
        # Pre-aggregate: the rate depends only on source and size, and size has low cardinality.
        size_histogram = MaterializedTable.of(
            documents.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        sources = MaterializedTable.of(
            size_histogram.rows.groupBy("source").agg(
                F.sum("tokens").alias("source_size")
            )
        )
        tilts = self._solve_dual(size_histogram, self._targets(sources))
        return self._close_gaps(documents, self._find_cutoffs(documents, tilts))

    def _targets(self, sources: MaterializedTable) -> DataFrame:
        """Compute each ``target`` by water-filling: weight times a shared level, up to its ceiling.

        With sources sorted by ceiling per unit weight, assuming that a prefix is saturated gives a
        candidate level. No candidate exceeds the true level, so the maximum is the correct one.
        """
        weighted_df = self._weigh(sources).withColumn(
            "ceiling", F.col("source_size") * self.max_rate
        )
        cumulative_df = running_totals(
            weighted_df,
            [F.try_divide("ceiling", "weight").asc_nulls_last(), "source"],
            ["ceiling", "weight", "source_size"],
            largest_group=sources.n_rows,
        )
        remaining_tokens = F.col("source_size_total") * self.budget - F.expr(
            "ceiling_so_far - ceiling"
        )
        remaining_weight = F.expr("weight_total - weight_so_far + weight")
        level = (
            cumulative_df.filter("weight > 0")
            .agg(F.max(remaining_tokens / remaining_weight))
            .first()[0]
        )
        target = F.least("ceiling", F.col("weight") * (level or 0.0))
        return weighted_df.select("source", "source_size", target.alias("target"))

    def _weigh(self, sources: MaterializedTable) -> DataFrame:
        name = F.col("source.name")
        if isinstance(self.weights, Mapping):
            entries = [
                (key, float(value))
                for key, value in self.weights.items()
                if key is not None
            ]
            weight_map = F.create_map(*map(F.lit, chain(*entries))).cast(
                "map<string, double>"
            )
            weight = F.when(name.isNull(), float(self.weights.get(None, 0))).otherwise(
                weight_map[name]
            )
            return sources.rows.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
        sources_df = sources.rows.withColumn("n", F.lit(1))
        order = [name.asc_nulls_last()]
        ranked_df = running_totals(
            sources_df, order, ["n"], largest_group=sources.n_rows
        )
        weight_array = F.lit([float(weight) for weight in self.weights])
        weight = weight_array[((F.col("n_so_far") - 1) % len(self.weights)).cast("int")]
        return ranked_df.select(*sources.rows.columns, weight.alias("weight"))

    def _solve_dual(
        self, size_histogram: MaterializedTable, targets: DataFrame
    ) -> MaterializedTable:
        """Solve for each source's ``tilt`` using Newton's method with a bisection fallback."""
        ratio = F.try_divide("target", "source_size")
        max_tilt = math.log(self.max_rate) + 1
        initial_tilt = (
            F.when(ratio >= self.max_rate, max_tilt)
            .when(ratio > 0, 0.0)
            .otherwise(-math.inf)
        )
        bracket = {
            "low": F.least(F.log(ratio), F.lit(0.0)) - 1,
            "high": F.lit(max_tilt),
        }
        state = MaterializedTable.of(
            targets.withColumns({"tilt": initial_tilt, **bracket, "gap": F.lit(1.0)})
        )

        tilt = F.col("tilt")
        target = F.col("target")
        sampled_tokens = F.col("taken")
        rate = self._rate(tilt, F.col("size"))
        expected = F.col("tokens") * rate
        curvature = F.when(
            rate < self.max_rate, expected * self._feature(F.col("size"))
        )
        low = F.when(sampled_tokens < target, tilt).otherwise(F.col("low"))
        high = F.when(sampled_tokens > target, tilt).otherwise(F.col("high"))
        relative_error = F.abs(sampled_tokens - target) / F.greatest(target, F.lit(1.0))
        # The gradient is sampled_tokens - target. Using the log scale is equivalent near the
        # solution, and gives a step size suited to an exponential when far from it.
        newton_tilt = tilt - F.try_divide(
            sampled_tokens * F.log(F.try_divide(sampled_tokens, target)), "hessian"
        )
        next_tilt = (
            F.when(relative_error <= TOLERANCE, tilt)
            .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        for iteration in range(1, MAX_ITERATIONS + 1):
            state = state.updated(
                _group_by_source(size_histogram.rows, state)
                .agg(
                    _exact_sum(expected).alias("taken"),
                    _exact_sum(curvature).alias("hessian"),
                )
                .select("state.*", "taken", "hessian")
                .withColumns(
                    {"tilt": next_tilt, "low": low, "high": high, "gap": relative_error}
                )
                .drop("taken", "hessian")
            )
            max_error = state.rows.agg(F.max("gap")).first()[0] or 0.0
            log.info(
                "Newton iteration %d: a source is off by %.2g", iteration, max_error
            )
            if max_error <= TOLERANCE:
                return state
        raise RuntimeError(
            f"Entropy balancing did not converge in {MAX_ITERATIONS} iterations"
        )

    def _find_cutoffs(
        self, documents: DataFrame, state: MaterializedTable
    ) -> MaterializedTable:
        """Add each source's ``cutoff``: the priority at which rounding up first exceeds the target.

        Uses radix selection over histograms, so no task has to sort a source's documents.
        """
        fixed_cols = ["source", "source_size", "target", "tilt"]
        state = state.updated(
            state.rows.select(*fixed_cols, F.lit(0).cast("long").alias("cutoff"))
        )
        size = F.col("size")
        rate = self._rate(F.col("tilt"), size)
        priority = _sampling_priority(rate, F.col("draw"), size)
        source_window = Window.partitionBy("source")
        base_tokens = F.sum("certain")
        extra_tokens = F.sum("optional")
        sampled_tokens = base_tokens.over(source_window) + extra_tokens.over(
            source_window.orderBy("digit")
        )
        cutoff_digit = F.min(
            F.when(F.col("is_over"), F.col("digit")).otherwise(PRIORITY_BASE)
        )
        for exponent in reversed(range(PRIORITY_DIGITS)):
            bin_width = PRIORITY_BASE**exponent
            digit = F.least(
                F.floor((priority - F.col("cutoff")) / bin_width), F.lit(PRIORITY_BASE)
            )
            state = state.updated(
                _group_by_source(
                    documents, state, F.greatest(digit, F.lit(-1)).alias("digit")
                )
                .agg(*_base_and_extra_tokens(rate, size))
                .select("state.*", "digit", "certain", "optional")
                .withColumn("is_over", sampled_tokens > F.col("target"))
                .groupBy(*fixed_cols, "cutoff")
                .agg(F.greatest(cutoff_digit, F.lit(0)).alias("digit"))
                .select(
                    *fixed_cols,
                    (F.col("cutoff") + F.col("digit") * bin_width).alias("cutoff"),
                )
            )
        return state

    def _close_gaps(
        self, documents: DataFrame, state: MaterializedTable
    ) -> MaterializedTable:
        """Add ``reversed``: the priority bands whose rounding is flipped to better match the target.

        A long document at the cutoff causes a large rounding error either way. Most bands near the
        cutoff are narrow enough to hold one document, so flipping short documents reduces the error.
        """
        size = F.col("size")
        rate = self._rate(F.col("tilt"), size)
        band = _priority_band(
            _sampling_priority(rate, F.col("draw"), size), F.col("cutoff")
        )
        rounds_up = F.col("band") < 0
        extra_tokens = F.col("optional")
        token_delta = F.when(rounds_up, -extra_tokens).otherwise(extra_tokens)
        candidate = named_struct(
            distance=F.abs("band"), band=F.col("band"), change=token_delta
        )
        sampled_tokens = F.sum(
            F.col("certain") + F.when(rounds_up, extra_tokens).otherwise(0)
        )
        candidates = F.sort_array(F.collect_list(F.when(extra_tokens > 0, candidate)))
        flipped_bands = _select_bands_to_flip(
            F.col("options"), F.col("taken") - F.col("state.target")
        )
        return MaterializedTable.of(
            _group_by_source(documents, state, band.alias("band"))
            .agg(*_base_and_extra_tokens(rate, size))
            .groupBy("state")
            .agg(sampled_tokens.alias("taken"), candidates.alias("options"))
            .select("state.*", flipped_bands.alias("reversed"))
        )

    def _feature(self, size: Column) -> Column:
        return F.lit(1) if self.keep_lengths else size

    def _rate(self, tilt: Column, size: Column) -> Column:
        capped_rate = F.least(
            F.exp(tilt * self._feature(size)), F.lit(float(self.max_rate))
        )
        return F.when(size > 0, capped_rate).otherwise(0.0)


def _group_by_source(
    df: DataFrame, state: MaterializedTable, *extra_keys: Column
) -> GroupedData:
    """Join ``df`` to the per-source state, then group by a ``state`` struct and ``extra_keys``.

    Grouping by the join key itself would make the aggregation reuse the join's partitioning. Spark
    could then not split a skewed partition when there are too many sources to broadcast.
    """
    joined_df = df.join(state.for_join, "source")
    return joined_df.groupBy(F.struct(*state.rows.columns).alias("state"), *extra_keys)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result is order-independent and exactly reproducible."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _base_and_extra_tokens(rate: Column, size: Column) -> tuple[Column, Column]:
    """Return the token total with all rates rounded down, and the extra tokens from rounding up."""
    base_tokens = size * F.floor(rate)
    extra_tokens = size * (F.ceil(rate) - F.floor(rate))
    return F.sum(base_tokens).alias("certain"), F.sum(extra_tokens).alias("optional")


def _sampling_priority(rate: Column, key_hash: Column, size: Column) -> Column:
    """Return a document's priority (lowest is rounded up first), or null for an integer rate.

    Uses Pareto sampling (Rosén, 1997): the probability of falling below the cutoff is close to the
    fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    uniform = F.xxhash64(key_hash, size) / 2.0**64 + 0.5
    round_down_weight = uniform * (1 - fraction)
    round_up_weight = fraction * (1 - uniform)
    unit_priority = F.try_divide(round_down_weight, round_down_weight + round_up_weight)
    return F.when(
        fraction > 0, F.floor(unit_priority * (PRIORITY_BASE**PRIORITY_DIGITS - 1))
    )


def _priority_band(priority: Column, cutoff: Column) -> Column:
    """Bucket a priority by its signed, log-scaled distance from the cutoff, which is band 0.

    Distance is measured in log-odds because short documents cluster at both ends of the range.
    """
    n_priorities = PRIORITY_BASE**PRIORITY_DIGITS
    priority_logit, cutoff_logit = (
        F.log((value + 1) / (n_priorities - value)) for value in (priority, cutoff)
    )
    distance = (priority_logit - cutoff_logit) * n_priorities
    return (F.signum(distance) * F.log2(1 + F.abs(distance)) * BANDS_PER_DOUBLING).cast(
        "int"
    )


def _select_bands_to_flip(candidates: Column, excess: Column) -> Column:
    """Greedily select, in order, the candidate bands whose ``change`` reduces ``abs(excess)``.

    Short documents have rates near 1, so nearly all of them can flip in only one direction. The
    search therefore runs from both sides of the target, with and without allowing overshoot, and
    returns the result with the smallest error.
    """

    def flip_band(acc: Column, candidate: Column) -> Column:
        bands = F.array_append(acc["bands"], candidate["band"])
        return named_struct(excess=acc["excess"] + candidate["change"], bands=bands)

    def run_greedy_pass(initial: Column, allow_overshoot: bool) -> Column:
        def flip_if_better(acc: Column, candidate: Column) -> Column:
            before = acc["excess"]
            after = acc["excess"] + candidate["change"]
            should_flip = (F.abs(after) < F.abs(before)) & (
                (before * after >= 0) | allow_overshoot
            )
            return F.when(should_flip, flip_band(acc, candidate)).otherwise(acc)

        return F.aggregate(
            F.filter(candidates, lambda x: x["band"] != 0), initial, flip_if_better
        )

    below_target = named_struct(excess=excess, bands=F.array().cast("array<int>"))
    above_target = F.aggregate(
        F.filter(candidates, lambda x: x["band"] == 0), below_target, flip_band
    )
    results = F.array(
        *starmap(run_greedy_pass, product((below_target, above_target), (False, True)))
    )
    errors = F.transform(
        results, lambda x: named_struct(miss=F.abs(x["excess"]), bands=x["bands"])
    )
    return F.array_min(errors)["bands"]
