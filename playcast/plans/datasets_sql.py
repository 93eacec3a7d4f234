"""DuckDB subqueries for the datasets defined in :mod:`playcast.plans.datasets`."""

CLASS_LIST = "['field_goal', 'pass', 'punt', 'run']"
IS_CLASS = "play_type IN ('field_goal', 'pass', 'punt', 'run')"
SPLIT_LABEL = "CASE WHEN game_id < 2018000000 THEN 'train' WHEN game_id > 2018000000 THEN 'test' END"

HAS_NUMERIC_FEATURES = """
    half_seconds_remaining IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
    AND score_differential IS NOT NULL AND posteam_timeouts_remaining IS NOT NULL"""

CLASS_COUNTS = """
    count(*) FILTER (play_type = 'field_goal') AS n_field_goal,
    count(*) FILTER (play_type = 'pass') AS n_pass,
    count(*) FILTER (play_type = 'punt') AS n_punt,
    count(*) FILTER (play_type = 'run') AS n_run"""


def normalize_team_code(column: str) -> str:
    return f"""CASE {column}
        WHEN 'JAC' THEN 'JAX' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE {column} END"""


ENRICHED_PLAYS = f"""(
SELECT *, {SPLIT_LABEL} AS side,
       (down = 2)::INT AS down_2, (down = 3)::INT AS down_3, (down = 4)::INT AS down_4,
       CASE WHEN ydstogo <= 4 THEN 'short' WHEN ydstogo BETWEEN 5 AND 7 THEN 'med'
            WHEN ydstogo >= 8 THEN 'long' END AS yds_factor,
       CASE WHEN score_differential < -7 THEN 'down_big'
            WHEN score_differential BETWEEN -7 AND -1 THEN 'down_score'
            WHEN score_differential = 0 THEN 'tied'
            WHEN score_differential BETWEEN 1 AND 7 THEN 'up_score'
            WHEN score_differential > 7 THEN 'up_big' END AS score_factor
FROM plays)"""

SCORABLE_PLAYS = f"(SELECT * FROM {ENRICHED_PLAYS} WHERE down IS NOT NULL AND {HAS_NUMERIC_FEATURES})"
STUDY_ROWS = (
    f"(SELECT * FROM {SCORABLE_PLAYS} WHERE game_id > 2015000000 AND {IS_CLASS})"
)

STUDY_FEATURES = """half_seconds_remaining, down_2, down_3, down_4, ydstogo, yardline_100,
    score_differential, posteam_timeouts_remaining"""
STUDY_FEATURE_NAMES = repr([name.strip() for name in STUDY_FEATURES.split(",")])

HISTORY = f"""(
SELECT play_id, game_id, {SPLIT_LABEL} AS side, play_type,
       {normalize_team_code("posteam")} AS pos_team, {normalize_team_code("defteam")} AS def_team,
       yardline_100, ydstogo AS yds_till_first, half_seconds_remaining AS half_sec_remaining,
       score_differential, posteam_timeouts_remaining AS pos_team_timeouts
FROM plays
WHERE game_id > 2014000000 AND {IS_CLASS} AND {HAS_NUMERIC_FEATURES}
  AND posteam IS NOT NULL AND defteam IS NOT NULL)"""
