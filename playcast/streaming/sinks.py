"""Streaming sinks that maintain named tables, queryable with SQL at any time.

Data and checkpoints are both stored in the table's directory. A stream restarted on the same
directory resumes from its checkpoint without losing or duplicating rows.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playcast.functions.parsing import quoted
from playcast.session import sql_settings
from playcast.sources.file_system import list_names, make_folder
from playcast.sources.tables import create_small_dataframe

DEFAULT_TRIGGER_INTERVAL = "10 seconds"

# Pass as the trigger interval to process all available files without pausing, then stop.
AVAILABLE_NOW = None

# Batches between full snapshots of an aggregate. This bounds how much a reader has to merge.
BATCHES_PER_GENERATION = 100

# Aggregation state never expires, so keep it on disk in RocksDB rather than on the heap, unless the
# session overrides these settings. With changelog checkpointing, a batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# File source and sink metadata logs are fully rewritten at each compaction, and every batch lists
# their entries pending cleanup, so each file in a long backlog takes longer than the previous one.
# The sink keeps Spark's default compaction interval because readers of the table depend on it.
LOG_SETTINGS = {
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1min",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1min",
}

# Every batch commits four log files by renaming them. For ``file:`` paths, the default checkpoint
# file manager spawns several shell commands per rename, which dominates a small batch's runtime.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, propagating any failure. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamTable:
    """A sink registered as ``name`` in the catalog, with data and checkpoints in ``folder``."""

    name: str
    folder: str

    @classmethod
    def under(cls, output_dir: str, base_name: str) -> StreamTable:
        """Return a table whose name includes a hash of ``output_dir``, so runs don't collide."""
        path_hash = hashlib.sha256(output_dir.encode()).hexdigest()[:12]
        return cls(f"{base_name}_{path_hash}", f"{output_dir}/{base_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def append(
        self, df: DataFrame, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start appending a stream to the table, committing each micro-batch atomically."""
        catalog = df.sparkSession.catalog
        uri = self._claim(df.sparkSession)
        if not catalog.tableExists(self.name):
            catalog.createTable(self.name, uri, "parquet", df.schema, description=uri)
        writer = self._writer(df, interval).format("parquet")
        return _start_with_defaults(
            df.sparkSession, lambda: writer.toTable(self.name), _log_settings(uri)
        )

    def keep_current(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start maintaining a streaming aggregate with one row per ``keys``.

        Each batch appends new aggregate values for only the keys it updated, and ``name`` is a
        view of the latest version of each key. Retries are idempotent: a batch replayed after a
        failure appends the same values again, leaving the view unchanged.
        """
        spark = agg_df.sparkSession
        uri = self._claim(spark)
        keys_sql = ", ".join(map(quoted, keys))
        values_sql = ", ".join(
            quoted(name) for name in agg_df.columns if name not in keys
        )

        def append_version(df: DataFrame, version: int, generation: int) -> None:
            versioned_df = df.withColumn("_version", F.lit(version).cast("long"))
            versioned_df.write.parquet(f"{uri}/{generation}", mode="append")

        def build_snapshot_sql(generation: int) -> str:
            return f"""
                SELECT {keys_sql}, latest.* FROM (
                  SELECT {keys_sql}, max_by(struct({values_sql}), _version) AS latest
                  FROM parquet.{quoted(f"{uri}/{generation}")} GROUP BY {keys_sql})"""

        def publish_view(generation: int) -> None:
            spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} COMMENT {uri!r} AS {build_snapshot_sql(generation)}"
            )

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            generation, batch_offset = divmod(batch_id, BATCHES_PER_GENERATION)
            starts_generation = generation > 0 and batch_offset == 0
            if starts_generation:
                append_version(
                    spark.sql(build_snapshot_sql(generation - 1)),
                    batch_id - 1,
                    generation,
                )
            append_version(updates_df, batch_id, generation)
            if starts_generation:
                publish_view(generation)

        # Write an empty file so the view has a schema before the first batch is written.
        latest_generation = max(map(int, list_names(spark, uri)), default=0)
        append_version(
            create_small_dataframe(spark, [], agg_df.schema.toDDL()),
            -1,
            latest_generation,
        )
        publish_view(latest_generation)
        writer = (
            self._writer(agg_df, interval)
            .outputMode("update")
            .foreachBatch(process_batch)
        )
        return _start_with_defaults(
            spark, writer.start, STATE_SETTINGS | _log_settings(uri)
        )

    def catch_up(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Process all available input and return the table. Pass ``keys`` for an aggregate."""
        if keys is None:
            await_termination(self.append(df, AVAILABLE_NOW))
        else:
            await_termination(self.keep_current(df, keys, AVAILABLE_NOW))
        return self.read(df.sparkSession)

    def _claim(self, spark: SparkSession) -> str:
        """Create the data directory and return its fully qualified URI.

        Raises ``ValueError`` if the table name is already registered for another location. A full
        URI is needed because the catalog resolves relative paths against the warehouse directory.
        """
        uri = make_folder(spark, f"{self.folder}/rows")
        catalog = spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description != uri
        ):
            raise ValueError(f"The table {self.name} exists, but not in {self.folder}")
        return uri

    def _writer(self, df: DataFrame, interval: str | None) -> DataStreamWriter:
        writer = df.writeStream.queryName(self.name)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        if interval is AVAILABLE_NOW:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=interval)


def _log_settings(uri: str) -> dict[str, str]:
    return LOG_SETTINGS | (MOUNTED_FOLDER_SETTINGS if uri.startswith("file:") else {})


def _start_with_defaults(
    spark: SparkSession,
    start_query: Callable[[], StreamingQuery],
    defaults: Mapping[str, str],
) -> StreamingQuery:
    """Start a streaming query, applying ``defaults`` for any configs the session hasn't set."""
    settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    with sql_settings(spark, settings):
        query = start_query()
        # Wait for initialization, since sources read the session config on the stream's thread.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
    return query
