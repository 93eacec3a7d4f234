"""Read and write Parquet tables in a data directory, including multi-table reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast.concurrency import concurrently
from playcast.functions.parsing import quoted
from playcast.sources.file_system import reserve_output_folder

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    rows: DataFrame, data_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the path used by :func:`read_table` and return the written table.

    Overwrites a table written by the same application. Raises if any other table has that name.
    """
    path = table_path(data_dir, name)
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode=reserve_output_folder(rows.sparkSession, path))
    log.info("Wrote %s", path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(quoted, rows.columns))


def write_tables(
    tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently and return the written tables keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = {
        name: partial(write_table, df, data_dir, name) for name, df in tables.items()
    }
    return concurrently(spark, write_tasks)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's nodes.

    Uses Arrow to avoid the Python tasks that a DataFrame built from a list would launch.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
