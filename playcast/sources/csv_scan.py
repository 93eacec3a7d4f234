"""Parse CSV lines into typed rows.

With ``mode="DROPMALFORMED"``, Spark's file reader validates only the columns a query uses, so a
count and a full read of the same files disagree. This module parses and validates every line in
full, so the set of rejected lines depends only on the files and not on column pruning.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.combine import any_of, named_struct
from playcast.functions.parsing import infer_column_type, parse_as, quoted
from playcast.sources.csv_input import CsvInput
from playcast.sources.tables import to_ddl_schema
from playcast.workspace import checkpoint

log = logging.getLogger(__name__)

MISSING_MARKERS = ("NA",)
REJECT_REASONS = ("blank", "wrong_width", "bad_number")


def read_text(
    source: CsvInput,
    *,
    trim_leading: bool = True,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read all columns as strings, dropping lines whose field count differs from the header's.

    Empty fields and the ``missing`` markers become null. ``trim_leading`` strips leading
    whitespace from each field, unless it is inside the quotes.
    """
    names = source.column_names()
    lines = _split_fields(source.records(), len(names), trim_leading).filter(
        F.col("misfit").isNull()
    )
    fields = lines.select(*_field_names(len(names)))
    return (fields.replace(list(missing), None) if missing else fields).toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the string columns listed in ``types``. Unparseable values become null."""
    return df.select(
        *(parse_as(name, dtype).alias(name) for name, dtype in types.items())
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, in a single pass."""
    column_stats = (
        named_struct(
            ordinal=F.lit(ordinal),
            column_name=F.lit(name),
            inferred_type=infer_column_type(name),
            n_values=F.count(quoted(name)),
            n_missing=F.count_if(F.isnull(quoted(name))),
        )
        for ordinal, name in enumerate(df.columns, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def read_with_inferred_schema(
    source: CsvInput,
    *,
    pinned: Mapping[str, str] | None = None,
    trim_leading: bool = True,
) -> DataFrame:
    """Read with column names from the header and types inferred from the values.

    A single non-numeric value makes a numeric column infer as string, so use ``pinned`` to fix the
    types of columns that downstream jobs depend on. If all are pinned, the files are parsed only
    once. Otherwise, a warning is logged when a pinned type differs from the inferred type.
    """
    raw_df, pinned = read_text(source, trim_leading=trim_leading), pinned or {}
    if pinned.keys() >= set(raw_df.columns):
        return cast_columns(raw_df, {name: pinned[name] for name in raw_df.columns})
    types = {}
    for name, inferred in (
        infer_types(raw_df).select("column_name", "inferred_type").collect()
    ):
        types[name] = pinned.get(name, inferred)
        if types[name] != inferred:
            log.warning(
                "Column %s looks like %s but is read as %s", name, inferred, types[name]
            )
    return cast_columns(raw_df, types)


def read_with_schema(
    source: CsvInput,
    types: Mapping[str, str],
    *,
    trim_leading: bool = True,
    check_header: bool = False,
) -> DataFrame:
    """Apply the schema in ``types`` by position, dropping malformed lines.

    Header names are ignored unless ``check_header`` is set, in which case they must match.
    """
    if check_header and (header := source.column_names()) != list(types):
        raise ValueError(
            f"Expected the columns {list(types)}, but the header has {header}"
        )
    lines = _split_fields(source.records(), len(types), trim_leading)
    return lines.filter(_reject_reason(types).isNull()).select(*_typed_fields(types))


def diagnose_lines(
    source: CsvInput, types: Mapping[str, str], *, trim_leading: bool = True
) -> DataFrame:
    """Return every numbered line with the ``reason`` :func:`read_with_schema` would reject it.

    The reason is one of ``REJECT_REASONS``, or null for valid lines and headers.
    """
    lines = source.numbered_lines()
    reason = F.when(F.col("line_no") > 1, _reject_reason(types))
    return _split_fields(lines, len(types), trim_leading).select(
        *lines.columns, reason.alias("reason")
    )


def audit_files(diagnosed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-file record counts (total, per reject reason and valid) and the rejected lines.

    Lines are parsed once. For valid lines, only the per-file count is checkpointed.
    """
    is_rejected = F.col("reason").isNotNull()
    is_record = F.col("is_record")
    details = (
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    )
    group_keys = (F.col("line_no") > 1).alias("is_record"), *details, "reason"
    line_counts = checkpoint(diagnosed_lines.groupBy("file_name", *group_keys).count())

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    audit = line_counts.groupBy("file_name").agg(
        count_lines(is_record).alias("n_lines"),
        *(
            count_lines(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REJECT_REASONS
        ),
        count_lines(is_record & ~is_rejected).alias("n_kept"),
    )
    return audit, line_counts.filter(is_rejected).drop("is_record", "count")


def _split_fields(lines: DataFrame, n_fields: int, trim_leading: bool) -> DataFrame:
    """Split ``line_text`` into string columns, setting ``misfit`` if the field count is wrong."""
    names = [*_field_names(n_fields), "misfit"]
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": str(trim_leading).lower(),
        "columnNameOfCorruptRecord": "misfit",
    }
    fields = F.from_csv(
        "line_text", to_ddl_schema(dict.fromkeys(names, "string")), options
    )
    # A generator blocks predicate pushdown. With a projection, each filter would reparse the line.
    return lines.select("*", F.inline(F.array(fields)))


def _field_names(count: int) -> list[str]:
    return [f"field_{index}" for index in range(count)]


def _typed_fields(types: Mapping[str, str]) -> list[Column]:
    fields = zip(_field_names(len(types)), types)
    return [parse_as(field, types[name]).alias(name) for field, name in fields]


def _reject_reason(types: Mapping[str, str]) -> Column:
    parse_failures = (
        F.isnotnull(field) & F.isnull(parse_as(field, dtype))
        for field, dtype in zip(_field_names(len(types)), types.values())
        if dtype != "string"
    )
    blank, wrong_width, bad_number = REJECT_REASONS
    return (
        F.when(F.trim("line_text") == "", blank)
        .when(F.col("misfit").isNotNull(), wrong_width)
        .when(any_of(parse_failures), bad_number)
    )
