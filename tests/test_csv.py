"""Tests for reading and writing CSV files on disk, using synthetic malformed lines."""

import csv
import datetime
import logging
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from playcast.football import FEED_TYPES
from playcast.plans import ingest
from playcast.plans.datasets import read_archive
from playcast.plans.datasets_sql import IS_CLASS, normalize_team_code
from playcast.session import sql_settings
from playcast.sources.csv_export import (
    export_csv,
    write_sorted_csv,
    write_ordered_shards,
)
from playcast.sources.csv_input import BYTE_ORDER_MARK, open_csv
from playcast.sources.csv_scan import (
    diagnose_lines,
    read_with_schema,
    read_with_inferred_schema,
)
from playcast.sources.tables import read_table, create_small_dataframe
from tests.support import assert_matches_sql, assert_rows

TYPES = {"a": "bigint", "b": "bigint", "c": "string"}
LINES = ["1,2,x", "2,NA,y", "3,,y", "4,5", "", "5,6,x,extra", '6, 7," x, ""y"""']


def write_files(
    spark, directory: Path, files: dict[str, list[str]], line_ending: str = "\n"
):
    for name, lines in files.items():
        (directory / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return open_csv(spark, str(directory))


def read_shards(directory: Path) -> list[list[dict]]:
    return [
        list(csv.DictReader(path.read_text().splitlines()))
        for path in sorted(directory.glob("*.csv"))
    ]


@pytest.fixture(params=["\n", "\r\n"], ids=["unix", "windows"])
def source(spark, tmp_path, request):
    files = {
        "a 1%.csv": [BYTE_ORDER_MARK + "a,b,z.z", *LINES],
        "b.csv": ["a,b,z.z"],
        "0.csv": [],
    }
    return write_files(spark, tmp_path, files, request.param)


def test_malformed_lines_are_dropped_regardless_of_column_pruning(source):
    df = read_with_schema(source, TYPES)
    assert_rows(df, [(1, 2, "x"), (3, None, "y"), (6, 7, ' x, "y"')])
    assert df.count() == len(df.select("a").collect()) == 3


def test_check_header_rejects_mismatched_column_names(source):
    with pytest.raises(ValueError, match="z.z"):
        read_with_schema(source, TYPES, check_header=True)


def test_schema_inference_strips_bom_and_reads_na_as_null(source):
    df = read_with_inferred_schema(source)
    assert df.dtypes == [("a", "bigint"), ("b", "bigint"), ("z.z", "string")]
    assert_rows(df.select("a", "b"), [(1, 2), (2, None), (3, None), (6, 7)])


def test_diagnose_lines_reports_line_number_and_drop_reason(source):
    dropped_df = (
        diagnose_lines(source, TYPES).where("reason IS NOT NULL").drop("line_text")
    )
    reasons = {3: "bad_number", 5: "wrong_width", 6: "blank", 7: "wrong_width"}
    assert_rows(dropped_df, [("a 1%.csv", *pair) for pair in reasons.items()])


def test_pinned_type_overrides_inferred_type_with_warning(spark, tmp_path, caplog):
    lines = ["n,x,day,line_text", "1,1,2016-02-29,", "many,1e3,NA,NA"]
    with caplog.at_level(logging.WARNING):
        df = read_with_inferred_schema(
            write_files(spark, tmp_path, {"a.csv": lines}), pinned={"n": "bigint"}
        )
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "date", "string"]
    assert_rows(
        df, [(1, 1.0, datetime.date(2016, 2, 29), None), (None, 1000.0, None, None)]
    )
    assert "n looks like string" in caplog.text


def test_schema_inference_is_skipped_when_all_types_are_pinned(source, monkeypatch):
    monkeypatch.delattr("playcast.sources.csv_scan.infer_types")
    df = read_with_inferred_schema(
        source, pinned={"z.z": "string", "b": "double", "a": "bigint"}
    )
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("z.z", "string")]
    assert_rows(df.select("a", "b"), [(1, 2.0), (2, None), (3, None), (6, 7.0)])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["n", *map(str, range(2, 2000))]
    source = write_files(spark, tmp_path, {"a.csv": lines, "b.csv": lines[:5]})
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert source.column_names() == ["n"]
        assert source.records().count() == 1998 + 4
        numbered_lines = source.numbered_lines().collect()
    assert len(numbered_lines) == 1999 + 5
    assert all(line.line_text == lines[line.line_no - 1] for line in numbered_lines)


EDGE_CASE_TEXT = (
    st.none() | st.just("NA") | st.text(alphabet=' ,"\\\n\r\t#Né\0', max_size=6)
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150, max_size=150))
def test_export_round_trips_edge_case_text(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.getbasetemp() / "overwritten")
    assert_rows(
        export_csv(
            create_small_dataframe(spark, rows, "a string, b string"), output_dir
        ),
        rows,
    )


def test_export_round_trips_archive(spark, odd_data):
    assert_rows(
        ingest.export_archive(spark, odd_data),
        read_archive(spark, odd_data).collect(),
        0,
    )


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_shards_are_sorted_and_do_not_split_games(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    manifest_df = ingest.ordered_shard_export(spark, data_dir, str(tmp_path))
    shards = read_shards(tmp_path / "held_out_csv")
    keys = [
        [(int(row["game_id"]), int(row["play_id"])) for row in shard]
        for shard in shards
    ]
    keys_in_file_order = [key for shard in keys for key in shard]
    plays_per_game = Counter(game_id for game_id, _ in keys_in_file_order)

    assert list(shards[0][0]) == [*FEED_TYPES, "play_id"]
    assert len(shards) <= 20 and keys_in_file_order == sorted(keys_in_file_order)
    assert sum(len({game_id for game_id, _ in shard}) for shard in keys) == len(
        plays_per_game
    )
    assert max(map(len, shards)) <= plays_per_game.total() / 20 + max(
        plays_per_game.values()
    )
    assert_rows(
        manifest_df.select("shard_no", "row_no", "game_id", "play_id"),
        [
            (i, row_no, *key)
            for i, shard in enumerate(keys)
            for row_no, key in enumerate(shard, 1)
        ],
    )
    assert_matches_sql(
        manifest_df.drop("shard_no", "row_no"),
        data_dir,
        f"""SELECT play_id, game_id, {normalize_team_code("posteam")} AS pos_team, play_type
            FROM plays WHERE game_id > 2018000000 AND {IS_CLASS}""",
    )


@pytest.mark.parametrize("n_rows", [0, 900, 2_400])
def test_sorted_csv_scales_file_count_and_splits_skewed_key(spark, tmp_path, n_rows):
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 50, id % 97) AS key"
    )
    write_sorted_csv(df, str(tmp_path), "key", rows_per_file=100)
    keys_by_file = [
        [int(row["key"]) for row in shard] for shard in read_shards(tmp_path) if shard
    ]
    assert sum(keys_by_file, []) == sorted(row.key for row in df.collect())
    assert len(keys_by_file) == n_rows // 100 and all(
        len(keys) < 200 for keys in keys_by_file
    )
    assert sum(50 in keys for keys in keys_by_file) >= n_rows // 300


@pytest.mark.parametrize("keys", [[], [5, 5, 5], [None, 1, 2]])
def test_ordered_shards_handle_fewer_keys_than_shards(spark, tmp_path, keys):
    df = spark.createDataFrame([(key, "x") for key in keys], "key long, other string")
    write_ordered_shards(df, str(tmp_path), "key", n_shards=4)
    written_keys = [row["key"] for shard in read_shards(tmp_path) for row in shard]
    assert written_keys == ["" if key is None else str(key) for key in keys]


def test_audit_records_every_line_dropped_during_load(spark, odd_data, tmp_path):
    audit = ingest.curated_malformed_audit(spark, odd_data, str(tmp_path)).toPandas()
    dropped_df = read_table(spark, str(tmp_path), "dropped_lines")
    source_df = read_table(spark, odd_data, "curated_lines")
    n_matched = dropped_df.join(
        source_df, ["file_name", "line_no", "line_text"]
    ).count()
    assert n_matched == dropped_df.count() == (audit.n_lines - audit.n_kept).sum()

    ingest.prepare_curated_history(spark, odd_data, str(tmp_path))
    report_df = read_table(spark, str(tmp_path), "history_load").drop("ordinal")
    assert_rows(
        report_df, [(*column, audit.n_kept.sum()) for column in FEED_TYPES.items()]
    )
    partition_dirs = (tmp_path / "history.parquet").glob("side=*")
    assert sorted(path.name for path in partition_dirs) == ["side=test", "side=train"]
