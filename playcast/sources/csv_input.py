"""Read the raw lines of CSV files with headers, from a folder or an archive table.

Records never span lines, so both sources are splittable across tasks regardless of file size.
"""

from __future__ import annotations

import csv
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.workspace import checkpoint

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A Unicode noncharacter, used as the delimiter so that Spark's CSV reader returns whole lines.
NO_SEPARATOR = chr(0xFFFE)


class CsvInput(ABC):
    """CSV files that share one header."""

    @property
    @abstractmethod
    def header_line(self) -> str:
        """The first line of the first non-empty file by name, or an empty string if none exists."""

    @abstractmethod
    def records(self) -> DataFrame:
        """Return ``line_text`` for all non-blank lines, excluding each file's header."""

    @abstractmethod
    def numbered_lines(self) -> DataFrame:
        """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for every line."""

    def column_names(self) -> list[str]:
        header = self.header_line.removeprefix(BYTE_ORDER_MARK)
        if not header:
            raise ValueError("The CSV input has no header line")
        return next(csv.reader([header], skipinitialspace=True))


@dataclass(frozen=True)
class LineTable(CsvInput):
    """Files archived as a table with the columns ``file_name``, ``line_no`` and ``line_text``."""

    lines: DataFrame

    @cached_property
    def header_line(self) -> str:
        headers = self.lines.filter(F.col("line_no") == 1)
        first = headers.orderBy("file_name").select("line_text").first()
        return first.line_text if first else ""

    def records(self) -> DataFrame:
        is_record = (F.col("line_no") > 1) & (F.trim("line_text") != "")
        return self.lines.filter(is_record).select("line_text")

    def numbered_lines(self) -> DataFrame:
        return self.lines.select("file_name", "line_no", "line_text")


@dataclass(frozen=True)
class CsvFolder(CsvInput):
    """A folder of CSV files, or a single CSV file."""

    spark: SparkSession
    path: str

    @cached_property
    def header_line(self) -> str:
        name = F.col("_metadata.file_name")
        offset = F.col("_metadata.file_block_start")
        listing = self.spark.read.format("binaryFile").load(self.path)
        (first_file,) = listing.filter(F.col("length") > 0).agg(F.min(name)).first()
        first = (
            self.spark.read.text(self.path)
            .filter((name == first_file) & (offset == 0))
            .first()
        )
        return first.value if first else ""

    def records(self) -> DataFrame:
        # Spark logs a warning for each file whose header differs from the column name.
        line_schema = StructType().add(self.header_line or "empty", "string")
        lines = self.spark.read.csv(
            self.path, line_schema, header=True, sep=NO_SEPARATOR, quote=""
        )
        return lines.toDF("line_text")

    def numbered_lines(self) -> DataFrame:
        """Number lines within each file split, then offset by the line counts of earlier splits."""
        lines = checkpoint(
            self.spark.read.text(self.path).select(
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_block_start").alias("piece"),
                F.monotonically_increasing_id().alias("serial"),
                F.col("value").alias("line_text"),
            )
        )
        cumulative_window = Window.partitionBy("file_path").orderBy("piece")
        split_offsets = (
            lines.groupBy("file_path", "piece")
            .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
            .withColumn(
                "shift", F.sum("size").over(cumulative_window) - F.col("last_serial")
            )
        )
        escaped_name = F.replace(
            F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
        )
        return lines.join(split_offsets, ["file_path", "piece"]).select(
            F.url_decode(escaped_name).alias("file_name"),
            (F.col("serial") + F.col("shift")).alias("line_no"),
            "line_text",
        )


def open_csv(spark: SparkSession, location: str) -> CsvInput:
    """Return a ``LineTable`` if ``location`` ends in ``.parquet``, otherwise a ``CsvFolder``."""
    if location.rstrip("/").endswith(".parquet"):
        return LineTable(spark.read.parquet(location))
    return CsvFolder(spark, location)
