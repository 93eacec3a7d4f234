"""Jobs that load, trim and export CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playcast.football import ARCHIVE_TYPES, FEED_TYPES, LABEL, STUDY_FILE_COLUMNS
from playcast.operators.prepare import TEST, TRAIN, TrainTestSplit, apply_filters
from playcast.operators.profile import describe_schema
from playcast.plans.datasets import (
    STUDY_COLUMNS,
    read_archive,
    as_feed_records,
    split_seasons,
    study_filters,
    normalize_team_codes,
    with_season_split_label,
)
from playcast.sources.csv_export import export_csv, read_shards, write_ordered_shards
from playcast.sources.csv_input import CsvInput, open_csv
from playcast.sources.csv_scan import (
    audit_files,
    diagnose_lines,
    infer_types,
    read_with_schema,
    read_with_inferred_schema,
    read_text,
    cast_columns,
)
from playcast.sources.tables import table_path, write_table
from playcast.workspace import new_scratch_path

N_SHARDS = 20


def open_archived_csv(spark: SparkSession, data_dir: str, table: str) -> CsvInput:
    """Open the CSV files stored line by line in a table under ``data_dir``."""
    return open_csv(spark, table_path(data_dir, table))


def curate(raw: CsvInput, csv_dir: str) -> DataFrame:
    """Write the raw export's recent plays to ``csv_dir`` as feed records and read them back."""
    records = as_feed_records(cast_columns(read_text(raw), ARCHIVE_TYPES))
    return export_csv(records.withColumnRenamed(LABEL, "label"), csv_dir)


def load_history(
    curated: CsvInput, output_dir: str, *, trim_leading: bool = True
) -> TrainTestSplit:
    """Write the well-formed curated records with normalized team codes, partitioned by ``side``.

    The ``history_load`` table records their schema and the number of rows loaded.
    """
    observation = Observation()
    records = read_with_schema(curated, FEED_TYPES, trim_leading=trim_leading)
    observed = records.observe(observation, F.count("*").alias("n_rows"))
    split_records = with_season_split_label(normalize_team_codes(observed))
    history = write_table(split_records, output_dir, "history", partition_by=["side"])
    n_rows = F.lit(observation.get["n_rows"]).cast("long")
    write_table(
        describe_schema(records).withColumn("n_rows", n_rows),
        output_dir,
        "history_load",
    )
    return TrainTestSplit(
        *(history.filter(F.col("side") == split) for split in (TRAIN, TEST))
    )


def clean_study_files(files: CsvInput) -> DataFrame:
    """Return the eight study columns for complete plays from 2015 on. Fields aren't trimmed."""
    types = {name: ARCHIVE_TYPES[name] for name in STUDY_COLUMNS}
    return apply_filters(
        cast_columns(read_text(files, trim_leading=False), types), study_filters()
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV export as a typed table, dropping malformed lines.

    Column names come from the header. Archive columns keep their types; other types are inferred.
    """
    return read_with_inferred_schema(
        open_archived_csv(spark, data_dir, "raw_lines"), pinned=ARCHIVE_TYPES
    )


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for the two CSV inputs that have no declared schema."""
    raw_types, study_types = (
        infer_types(read_text(open_archived_csv(spark, data_dir, table))).select(
            F.lit(table).alias("source"), "*"
        )
        for table in ("raw_lines", "study_lines")
    )
    return raw_types.union(study_types)


def trim_raw_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study's eleven input columns from the raw export, leaving their text unchanged."""
    raw = open_archived_csv(spark, data_dir, "raw_lines")
    fields = read_text(raw, trim_leading=False, missing=()).select(*STUDY_FILE_COLUMNS)
    return export_csv(
        fields, f"{output_dir or new_scratch_path(spark, 'trim')}/study_csv"
    )


def curate_raw_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write recent plays of the four classes as curated CSV files with the feed's nine columns."""
    csv_dir = f"{output_dir or new_scratch_path(spark, 'curate')}/curated_csv"
    return curate(open_archived_csv(spark, data_dir, "raw_lines"), csv_dir)


def prepare_curated_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the curated CSV files with their schema and write them as training and test sets."""
    curated = open_archived_csv(spark, data_dir, "curated_lines")
    train, test = load_history(
        curated, output_dir or new_scratch_path(spark, "history")
    )
    return train.union(test)


def curated_malformed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped curated lines by file and reason, and write the lines to ``dropped_lines``."""
    curated = open_archived_csv(spark, data_dir, "curated_lines")
    audit, dropped = audit_files(diagnose_lines(curated, FEED_TYPES))
    write_table(
        dropped, output_dir or new_scratch_path(spark, "audit"), "dropped_lines"
    )
    return audit


def study_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the study's CSV files and return the complete plays."""
    return clean_study_files(open_archived_csv(spark, data_dir, "study_lines"))


def export_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the whole archive to CSV losslessly and read it back."""
    csv_dir = f"{output_dir or new_scratch_path(spark, 'export')}/archive_csv"
    return export_csv(read_archive(spark, data_dir), csv_dir)


def ordered_shard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write the held-out season as CSV shards in game order; return each play's shard and row."""
    csv_dir = f"{output_dir or new_scratch_path(spark, 'shards')}/held_out_csv"
    records = normalize_team_codes(
        as_feed_records(read_archive(spark, data_dir), "play_id")
    )
    write_ordered_shards(
        split_seasons(records).test, csv_dir, "game_id", n_shards, ["play_id"]
    )
    exported = read_shards(spark, csv_dir, records.schema)
    return exported.select(
        "shard_no", "row_no", "play_id", "game_id", "pos_team", LABEL
    )
