"""DuckDB reference queries for the final output of the streams in :mod:`playcast.plans.feeds`."""

from playcast.plans.datasets_sql import (
    CLASS_COUNTS,
    IS_CLASS,
    SCORABLE_PLAYS,
    normalize_team_code,
)
from playcast.plans.forecasts_sql import DECODED
from playcast.plans.ingest_sql import FEED_FIELDS, split_lines
from playcast.plans.saved_models_sql import score_plays

FEED_RECORDS = f"""
SELECT {FEED_FIELDS} FROM {split_lines("curated_lines", trim=False)}
WHERE trim(line_text, ' ') <> ''
"""

FEED_FILE_CHECKS = f"""
WITH known AS (
  SELECT {normalize_team_code("code")} AS team
  FROM (SELECT unnest([posteam, defteam]) AS code FROM plays
        WHERE game_id > 2014000000 AND game_id < 2018000000)
  WHERE code IS NOT NULL)
SELECT file_no, count(*) AS n_rows,
       count(*) FILTER (pos_team IS NULL OR def_team IS NULL OR yardline_100 IS NULL
                        OR yds_till_first IS NULL OR half_sec_remaining IS NULL
                        OR score_differential IS NULL OR pos_team_timeouts IS NULL) AS n_unscorable,
       count(*) FILTER (pos_team IS NOT NULL AND pos_team NOT IN (SELECT team FROM known)
                        OR def_team IS NOT NULL AND def_team NOT IN (SELECT team FROM known))
         AS n_unseen_team,
       count(*) FILTER (play_type IS NULL) AS n_unlabelled,
       count(*) FILTER (NOT {IS_CLASS}) AS n_other_label
FROM live_plays GROUP BY file_no
"""

PLAY_MIX_BY_GAME = f"""
SELECT game_id, pos_team, count(*) AS n_rows, {CLASS_COUNTS},
       count(*) FILTER (play_type IS NULL OR NOT {IS_CLASS}) AS n_other
FROM live_plays WHERE game_id IS NOT NULL AND pos_team IS NOT NULL
GROUP BY game_id, pos_team
"""

RUNNING_ACCURACY = f"""
SELECT model_name, count(*) AS n_seen, count(*) FILTER (is_usable) AS n_usable,
       count(*) FILTER (is_usable AND predicted = play_type) AS n_correct,
       avg((predicted = play_type)::INT) FILTER (is_usable) AS accuracy,
       avg(loss) FILTER (is_usable) AS logloss
FROM {DECODED} GROUP BY model_name
"""

BOOSTED_PREDICTIONS = f"""
SELECT play_id, game_id, predicted, list_max(p) AS confidence
FROM {score_plays(SCORABLE_PLAYS, "shallow")}
"""
