"""Small test tables covering edge cases. All values, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from playcast.football import (
    ARCHIVE_TYPES,
    CLASSES,
    FEED_COLUMN_RENAMES,
    FEED_TYPES,
    STUDY_FILE_COLUMNS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
}

TEAMS = ["BRV"] * 8 + [
    "JAC",
    "JAX",
    "STL",
    "LA",
    "SD",
    "SDX",
    "WSD",
    "sd",
    "JAC ",
    " SD",
    "",
    None,
]
# These two sort one way by code point and the other way by UTF-16 code unit.
TEAMS += ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{AMERICAN FOOTBALL}"]

TEXTS = [
    None,
    "",
    "NA",
    " padded ",
    'a "fake", then',
    "back\\",
    "two\r\nlines",
    "é" * 20_000,
]
LABELS = [*CLASSES] * 6 + [
    "Pass",
    "field-goal",
    " run",
    "pass ",
    "kickoff",
    "",
    "NA",
    None,
]

CHOICES = {
    "game_id": [2016000100] * 8
    + [2013000100, 2014000000, 2014000100, 2015000000, 2015000001, 2017999999, None]
    + [2018000000, 2018000001, 2018000200, 2018000300, 2018000300],
    "game_date": [datetime.date(2016, 2, 29), datetime.date(2018, 12, 31), None],
    "posteam": TEAMS,
    "defteam": TEAMS,
    "qtr": [None],
    "half_seconds_remaining": [-1, 0, 3600, None, *range(60, 1800, 97)],
    "down": [1, 2, 3, 4] * 4 + [0, 5, 10, None],
    "ydstogo": [10] * 8 + [-1, 0, 3, 4, 5, 7, 8, 9, 50, 51, 99, None],
    "yardline_100": [0, 100, None, *range(1, 99, 5)],
    "play_desc": TEXTS,
    "play_type": LABELS,
    "yards_gained": [-(2**63), 2**63 - 1, 0, 7, None],
    "wind_speed": [0.0, -0.0, 1e-7, 12.5, 20.0, math.nan, None],
    "posteam_timeouts_remaining": [0, 1, 2, 3] * 5 + [-1, None],
    "score_differential": [
        -51,
        -50,
        -15,
        -14,
        -8,
        -7,
        -1,
        0,
        0,
        0,
        1,
        6,
        7,
        8,
        14,
        50,
        77,
        None,
    ],
}

MALFORMED_FIELDS = [
    "NA",
    "",
    "7.0",
    "1e2",
    "12 ",
    " 12",
    "+12",
    "--3",
    '"12"',
    '""',
    " ",
    "007",
]
MALFORMED_FIELDS += [str(2**63), "\N{ARABIC-INDIC DIGIT THREE}", "2015-02-30"]

PROBABILITIES = [
    [0.1, 0.4, 0.1, 0.4],
    [0.25, 0.25, 0.25, 0.25],
    [0.7, 0.1, 0.1, 0.1],
    [0.0, 1.0, 0.0, 0.0],
    [0.1, 0.2, 0.6, 0.11],
] * 4 + [
    None,
    [],
    [0.5, 0.3, 0.2],
    [0.2] * 5,
    [10.0, 40.0, 10.0, 40.0],
    [None, 1.0, 0.0, 0.0],
    [math.nan, 0.5, 0.2, 0.3],
    [-0.1, 0.5, 0.3, 0.3],
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    plays = _generate_plays(rng, 900)
    feed = [_to_feed_record(play) for play in _generate_plays(rng, 300)]
    feed[0]["pos_team"], feed[1]["def_team"] = "NXT", "ORB"
    curated_header = ",".join([*FEED_TYPES][:-1] + ["label"])
    study_header = "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(STUDY_FILE_COLUMNS)

    write_table(output_dir, "plays", ARCHIVE_TYPES, plays)
    _write_lines(
        rng, output_dir, "raw_lines", ",".join(ARCHIVE_TYPES), plays, ARCHIVE_TYPES
    )
    _write_lines(
        rng, output_dir, "study_lines", study_header, plays, STUDY_FILE_COLUMNS
    )
    _write_lines(rng, output_dir, "curated_lines", curated_header, feed, FEED_TYPES)
    write_table(
        output_dir,
        "live_plays",
        {"feed_id": "bigint", "file_no": "bigint", "play_id": "bigint", **FEED_TYPES},
        [
            {**play, "feed_id": index, "file_no": (7, 30, 30, 100, 101, 250)[index % 6]}
            for index, play in enumerate(feed)
        ],
    )
    _write_forecasts(rng, output_dir, feed)
    _write_trees(output_dir)
    return str(output_dir)


def write_empty_tables(output_dir: Path, like: str) -> str:
    """Copy the tables in directory ``like``, dropping all rows but CSV headers and saved trees."""
    for path in Path(like).glob("*.parquet"):
        table = pq.read_table(path)
        if "line_no" in table.column_names:
            table = table.filter(pc.field("line_no") == 1)
        elif path.stem != "saved_trees":
            table = table.slice(0, 0)
        pq.write_table(table, output_dir / path.name)
    return str(output_dir)


def write_table(
    output_dir: Path, name: str, column_types: dict[str, str], rows: list[dict]
) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def _generate_plays(rng: random.Random, count: int) -> list[dict]:
    plays = [
        {
            "play_id": play_id,
            **{name: rng.choice(values) for name, values in CHOICES.items()},
        }
        for play_id in range(count)
    ]
    for play in plays:
        if (
            play["down"] == 4
            and play["play_type"] in CLASSES
            and play["yardline_100"] is not None
        ):
            play["play_type"] = "punt" if play["yardline_100"] > 35 else "field_goal"
    plays += plays[:20] * 2
    rng.shuffle(plays)
    return plays


def _to_feed_record(play: dict) -> dict:
    return {FEED_COLUMN_RENAMES.get(name, name): value for name, value in play.items()}


def _write_lines(
    rng, output_dir: Path, name: str, header: str, rows: list[dict], columns
) -> None:
    def format_field(value) -> str:
        if rng.random() < 0.02:
            return rng.choice(MALFORMED_FIELDS)
        text = "" if value is None else str(value).replace("\r\n", " ")
        if "," in text or '"' in text or rng.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text

    lines = [",".join(format_field(row[column]) for column in columns) for row in rows]
    lines += [
        "",
        "   ",
        "," * (len(columns) - 1),
        header,
        lines[0] + ",",
        lines[1] + ",x",
        "1,2",
    ]
    rng.shuffle(lines)
    lines_by_file = {
        "b.csv": lines[:-40],
        "a b=c%.csv": lines[-40:],
        "only_header.csv": [],
    }
    numbered_lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, records in lines_by_file.items()
        for line_no, text in enumerate([header, *records], start=1)
    ]
    rng.shuffle(numbered_lines)
    write_table(
        output_dir,
        name,
        {
            "line_id": "bigint",
            "file_name": "string",
            "line_no": "bigint",
            "line_text": "string",
        },
        [{"line_id": line_id, **line} for line_id, line in enumerate(numbered_lines)],
    )


def _write_forecasts(rng: random.Random, output_dir: Path, feed: list[dict]) -> None:
    forecasts = [
        {**play, "model_name": model, "probability": rng.choice(PROBABILITIES)}
        for play in feed
        for model in ("erratic", "other")
    ]
    pass_play = {**feed[0], "game_id": 2016000100, "play_type": "pass"}
    forecasts += [
        {**pass_play, "model_name": "perfect", "probability": [0.0, 1.0, 0.0, 0.0]}
    ] * 3
    forecasts += [
        {**pass_play, "model_name": "hopeless", "probability": [0.0, 0.0, 0.0, 1.0]}
    ]
    forecasts += [{**pass_play, "model_name": "broken", "probability": None}]
    column_types = {
        "forecast_id": "bigint",
        "model_name": "string",
        "play_id": "bigint",
        "game_id": "bigint",
        "pos_team": "string",
        "play_type": "string",
        "probability": "array<double>",
    }
    rows = [
        {**forecast, "forecast_id": index} for index, forecast in enumerate(forecasts)
    ]
    write_table(output_dir, "forecasts", column_types, rows)


def _write_trees(output_dir: Path) -> None:
    """Write trees covering leaf roots, boundary thresholds, unreachable branches and tied margins."""
    tree_templates = [
        {"": 0.25},
        {
            "": ("down_4", 0.5),
            "L": -0.5,
            "R": ("yardline_100", 36.0),
            "RL": 1.0,
            "RR": -0.25,
        },
        {"": ("ydstogo", 10.0), "L": 0.25, "R": ("ydstogo", 5.0), "RL": 9.0, "RR": 0.5},
        {"": ("down_2", 7.0), "L": 0.25, "R": ("down_3", 0.5), "RL": 2.0, "RR": 3.0},
        {"": ("score_differential", 70.0), "L": 0.0, "R": 40.0},
    ]
    nodes = []
    for model, n_rounds in (("deep", 12), ("shallow", 1)):
        for tree_index in range(n_rounds * len(CLASSES)):
            for path, node_spec in tree_templates[
                tree_index % len(tree_templates)
            ].items():
                is_leaf = isinstance(node_spec, float)
                feature, threshold = ("leaf", 0.0) if is_leaf else node_spec
                nodes.append(
                    {
                        "node_id": len(nodes),
                        "model_name": model,
                        "round_no": tree_index // len(CLASSES) + 1,
                        "class_index": tree_index % len(CLASSES),
                        "node_path": path,
                        "is_leaf": is_leaf,
                        "feature": feature,
                        "threshold": threshold,
                        "leaf_value": node_spec if is_leaf else 0.0,
                        "gain": 0.0 if is_leaf else 2.0,
                        "cover": 8.0 / (len(path) + 1),
                    }
                )
    dtypes = (
        "bigint",
        "string",
        "int",
        "int",
        "string",
        "boolean",
        "string",
        *["double"] * 4,
    )
    write_table(output_dir, "saved_trees", dict(zip(nodes[0], dtypes)), nodes)
