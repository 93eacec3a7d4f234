"""Group near-duplicate texts by their SimHash fingerprints (Charikar, 2002).

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
similarity search, so a heavily duplicated text adds no extra search cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playcast.functions.combine import named_struct
from playcast.llm.batches import map_texts
from playcast.llm.components import connected_components
from playcast.llm.frames import MaterializedTable, evaluate_once
from playcast.llm.hamming_links import CELL_SIZE, find_spanning_links
from playcast.workspace import checkpoint

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class SimHash:
    """Link texts whose fingerprints are within a Hamming distance of ``max_distance``.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in the XXH64 hash of more than half the shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_size: int = CELL_SIZE

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.cell_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "Shingles and cells must not be empty, nor the distance negative"
            )

    def fingerprint(self, spark: SparkSession, text: Column) -> Column:
        """Return each text's fingerprint as a signed 64-bit integer."""
        return map_texts(spark, text, self._fingerprints, "bigint")

    def group(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``fingerprint``, ``root`` and ``component_id`` for each input row.

        A group is a connected component of linked texts. ``root`` is its smallest fingerprint, and
        ``component_id`` is its smallest key, or null if all of its keys are null.
        """
        fingerprint = self.fingerprint(docs.sparkSession, F.col(text)).alias(
            "fingerprint"
        )
        fingerprints_df = checkpoint(docs.select(F.col(key).alias("key"), fingerprint))
        distinct_fingerprints = MaterializedTable.of(
            fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("least_key"))
        )
        roots_df = connected_components(
            find_spanning_links(
                distinct_fingerprints, self.max_distance, self.cell_size
            )
        )

        with_roots_df = checkpoint(
            distinct_fingerprints.rows.join(
                roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_ids = MaterializedTable.of(
            with_roots_df.groupBy("root").agg(F.min("least_key").alias("component_id"))
        )
        component_lookup = MaterializedTable.of(
            with_roots_df.drop("least_key").join(component_ids.for_join, "root")
        )
        return fingerprints_df.join(component_lookup.for_join, "fingerprint").select(
            F.col("key").alias(key), "fingerprint", "root", "component_id"
        )

    def keep_one_per_group(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate each group to exactly one row with its smallest key. Null keys sort last.

        Ties are broken by row contents, so the result does not depend on row order. Only rows with
        duplicate keys are fingerprinted a second time.
        """
        groups_df = self.group(
            docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key"
        )
        groups_df = checkpoint(
            groups_df.withColumn("stays", F.equal_null("key", "component_id"))
        )
        flagged_keys = MaterializedTable.of(
            groups_df.groupBy("key")
            .agg(F.count("*").alias("n_rows"), F.bool_or("stays").alias("may_stay"))
            .filter("n_rows > 1 OR NOT may_stay")
            .drop("n_rows")
        )
        join_condition = docs[key].eqNullSafe(flagged_keys.rows["key"])
        unique_df = docs.join(flagged_keys.for_join, join_condition, "anti")
        if flagged_keys.rows.filter("may_stay").isEmpty():
            return unique_df

        candidates_df = docs.join(
            flagged_keys.for_join.filter("may_stay"), join_condition, "semi"
        )
        canonical_keys_df = (
            groups_df.filter("stays")
            .join(
                flagged_keys.for_join.toDF("shared", "may_stay"),
                F.expr("key <=> shared"),
                "semi",
            )
            .groupBy("root")
            .agg(F.min(F.struct("key", "fingerprint")).alias("mark"))
        )
        return unique_df.union(
            self._one_per_mark(
                candidates_df,
                MaterializedTable.of(canonical_keys_df.drop("root")),
                key,
                text,
            )
        )

    def _one_per_mark(
        self, docs: DataFrame, canonical_keys: MaterializedTable, key: str, text: str
    ) -> DataFrame:
        """Return the row with the smallest SHA-256 for each (key, fingerprint) pair in ``mark``."""
        composite_key = named_struct(
            key=F.col(key), fingerprint=self.fingerprint(docs.sparkSession, F.col(text))
        )
        return (
            docs.select(
                F.struct("*").alias("row"), evaluate_once(composite_key).alias("mark")
            )
            .join(canonical_keys.for_join, "mark", "semi")
            .groupBy("mark.key", "mark.fingerprint")
            .agg(F.min_by("row", F.sha2(F.to_json("row"), 256)).alias("row"))
            .select("row.*")
        )

    def _fingerprints(self, texts: pa.LargeBinaryArray) -> pa.Int64Array:
        """Compute fingerprints, counting eight bits at a time from per-text byte histograms."""
        hashes = [self._shingle_hashes(text) for text in texts.to_pylist()]
        n_shingles = np.array([len(text_hashes) for text_hashes in hashes], np.int64)
        hash_bytes = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)
        histogram_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
        fingerprints = np.empty((len(texts), 8), np.uint8)
        for byte_idx, byte_values in enumerate(hash_bytes.T):
            histograms = np.bincount(
                histogram_offsets + byte_values, minlength=256 * len(texts)
            )
            bit_counts = histograms.reshape(-1, 256) @ _BITS_OF_BYTE
            fingerprints[:, byte_idx] = np.packbits(
                2 * bit_counts > n_shingles[:, None]
            )
        return pa.array(fingerprints.view(np.int64).ravel())

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
