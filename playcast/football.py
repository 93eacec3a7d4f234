"""Football domain constants: class labels, seasons, team codes, tiers and schemas."""

from playcast.functions.binning import Tier

LABEL = "play_type"
CLASSES = ("field_goal", "pass", "punt", "run")

# A game id has ten digits and starts with the season year. An id ending in six zeros denotes an
# unknown game, so all three bounds are exclusive.
GAME_IDS_PER_SEASON = 1_000_000
HISTORY_START = 2014000000
STUDY_START = 2015000000
HOLDOUT_START = 2018000000

# Maps legacy team codes to their replacements.
TEAM_RENAMES = {"JAC": "JAX", "STL": "LA", "SD": "LAC"}

# Columns describing the game state before a play, and the subset used in charts.
SITUATION_COLUMNS = (
    "half_seconds_remaining",
    "down",
    "ydstogo",
    "yardline_100",
    "score_differential",
    "posteam_timeouts_remaining",
)
NUMERIC_COLUMNS = (
    "half_seconds_remaining",
    "ydstogo",
    "yardline_100",
    "score_differential",
)
DOWNS = (1, 2, 3, 4)

# Tiers for yards to a first down and for the offence's score differential.
DISTANCE_TIERS = (Tier("short", up_to=4), Tier("med", below=8), Tier("long"))
SCORE_TIERS = (
    Tier("down_big", below=-7),
    Tier("down_score", below=0),
    Tier("tied", up_to=0),
    Tier("up_score", up_to=7),
    Tier("up_big"),
)

# Histogram bin edges for the same two columns.
HISTOGRAM_BREAKS = {
    "ydstogo": (0, 3, 8, 50),
    "score_differential": (-50, -14, -7, 0, 7, 14, 50),
}

# Leads and deficits of one and two touchdowns.
SCORE_BUCKET_EDGES = (-14, -7, 7, 14)

# Schema of the full play-by-play archive.
ARCHIVE_TYPES = {
    "play_id": "bigint",
    "game_id": "bigint",
    "game_date": "date",
    "posteam": "string",
    "defteam": "string",
    "qtr": "bigint",
    "half_seconds_remaining": "bigint",
    "down": "bigint",
    "ydstogo": "bigint",
    "yardline_100": "bigint",
    "play_desc": "string",
    "play_type": "string",
    "yards_gained": "bigint",
    "wind_speed": "double",
    "posteam_timeouts_remaining": "bigint",
    "score_differential": "bigint",
}

# Subset of columns exported as input to the study.
STUDY_FILE_COLUMNS = (
    "game_id",
    "play_id",
    "posteam",
    "defteam",
    LABEL,
    *SITUATION_COLUMNS,
)

# Schema shared by the live feed and the curated history.
FEED_TYPES = {
    "game_id": "bigint",
    "pos_team": "string",
    "def_team": "string",
    "yardline_100": "bigint",
    "yds_till_first": "bigint",
    "half_sec_remaining": "bigint",
    "score_differential": "bigint",
    "pos_team_timeouts": "bigint",
    "play_type": "string",
}
FEED_TEAMS = ("pos_team", "def_team")
FEED_FEATURES = tuple(name for name in FEED_TYPES if name not in ("game_id", LABEL))

# Schemas for plays delivered by the live feed and for logged model predictions.
DELIVERY_TYPES = {"feed_id": "bigint", "file_no": "bigint", **FEED_TYPES}
PREDICTION_TYPES = {
    "model_name": "string",
    "play_type": "string",
    "probability": "array<double>",
}

# Maps archive column names to feed column names where they differ.
FEED_COLUMN_RENAMES = {
    "posteam": "pos_team",
    "defteam": "def_team",
    "ydstogo": "yds_till_first",
    "half_seconds_remaining": "half_sec_remaining",
    "posteam_timeouts_remaining": "pos_team_timeouts",
}
