"""DuckDB reference queries for the exact results of :mod:`playcast.plans.quality`."""

from playcast.football import ARCHIVE_TYPES
from playcast.plans.datasets_sql import (
    CLASS_LIST,
    HAS_NUMERIC_FEATURES,
    IS_CLASS,
    normalize_team_code,
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct
    FROM plays"""
    for ordinal, (name, data_type) in enumerate(ARCHIVE_TYPES.items(), start=1)
)


def _funnel(funnel_name: str, after_game_id: int, not_null_filter: str) -> str:
    return f"""
    WITH seasons AS (SELECT * FROM plays WHERE game_id > {after_game_id}),
    classes AS (SELECT * FROM seasons WHERE {IS_CLASS}),
    complete AS (SELECT * FROM classes WHERE {HAS_NUMERIC_FEATURES} AND {not_null_filter})
    SELECT '{funnel_name}' AS flow, * FROM (
      SELECT 'raw' AS stage, count(*) AS n_rows FROM plays
      UNION ALL SELECT 'seasons', count(*) FROM seasons
      UNION ALL SELECT 'classes', count(*) FROM classes
      UNION ALL SELECT 'complete', count(*) FROM complete
      UNION ALL SELECT 'train', count(*) FROM complete WHERE game_id < 2018000000
      UNION ALL SELECT 'test', count(*) FROM complete WHERE game_id > 2018000000
      UNION ALL SELECT 'unassigned', count(*) FROM complete WHERE game_id = 2018000000)"""


CLEANING_FUNNEL = f"""
({_funnel("study", 2015000000, "down IS NOT NULL")})
UNION ALL
({_funnel("forest", 2014000000, "posteam IS NOT NULL AND defteam IS NOT NULL")})
"""

PLAY_TYPE_COUNTS = f"""
SELECT play_type, coalesce({IS_CLASS}, false) AS is_requested, count(play_id) AS n_rows
FROM (SELECT play_type, play_id FROM plays UNION ALL SELECT unnest({CLASS_LIST}), NULL)
GROUP BY play_type
"""

TEAM_CODE_REWRITES = f"""
SELECT raw_code, {normalize_team_code("raw_code")} AS current_code,
       count(*) FILTER (on_offence) AS n_offence, count(*) FILTER (NOT on_offence) AS n_defence
FROM (SELECT posteam AS raw_code, true AS on_offence FROM plays
      UNION ALL SELECT defteam, false FROM plays)
WHERE raw_code IS NOT NULL
GROUP BY raw_code
"""

PLAYS_PER_GAME = f"""
SELECT game_id, count(*) AS n_rows, count(DISTINCT play_id) AS n_plays
FROM plays WHERE game_id > 2014000000 AND {IS_CLASS}
GROUP BY game_id
"""

GAMES_PER_SEASON = f"""
SELECT game_id // 1000000 AS season, count(DISTINCT game_id) AS n_games, count(*) AS n_rows,
       count(*) / count(DISTINCT game_id) AS rows_per_game
FROM plays WHERE game_id > 2014000000 AND {IS_CLASS}
GROUP BY season
"""

PLAYS_IN_GAME_ORDER = """
SELECT row_number() OVER (ORDER BY game_id NULLS FIRST, play_id) AS row_no,
       game_id, play_id, posteam, play_type
FROM plays
"""
