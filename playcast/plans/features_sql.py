"""DuckDB reference queries for the exact results of :mod:`playcast.plans.features`."""

from playcast.plans.datasets_sql import (
    CLASS_LIST,
    ENRICHED_PLAYS,
    HISTORY,
    STUDY_FEATURES,
    STUDY_ROWS,
)

SITUATION_TIERS = f"""
SELECT play_id, ydstogo, score_differential, yds_factor, score_factor FROM {ENRICHED_PLAYS}
"""

SORTED_LEVELS = " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, {factor}::VARCHAR AS level,
           (row_number() OVER (ORDER BY {factor}) - 1)::INT AS code, count(*) AS n
    FROM {STUDY_ROWS} GROUP BY {factor}"""
    for factor in ("play_type", "down", "yds_factor", "score_factor")
)

INDICATORS = f"""
SELECT play_id, play_type, down_2, down_3, down_4,
       (yds_factor = 'med')::INT AS yds_factor_med, (yds_factor = 'short')::INT AS yds_factor_short,
       (score_factor = 'down_score')::INT AS score_factor_down_score,
       (score_factor = 'tied')::INT AS score_factor_tied,
       (score_factor = 'up_big')::INT AS score_factor_up_big,
       (score_factor = 'up_score')::INT AS score_factor_up_score
FROM {STUDY_ROWS}
"""

TRAINING_AND_TEST_PLAYS = f"""
SELECT play_id, side, play_type, {STUDY_FEATURES} FROM {STUDY_ROWS} WHERE side IS NOT NULL
"""

DESIGN_MATRIX = f"""
SELECT play_id, side, (list_position({CLASS_LIST}, play_type) - 1)::DOUBLE AS label,
       [{STUDY_FEATURES}]::DOUBLE[] AS features
FROM {STUDY_ROWS} WHERE side IS NOT NULL
"""

FREQUENCY_CODES = f"""
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1)::INT
         AS code,
       count(*) AS n
FROM (SELECT * FROM {HISTORY} WHERE side = 'train')
UNPIVOT (level FOR column_name IN (pos_team, def_team, play_type))
GROUP BY column_name, level
"""


def _with_vectors(relation: str) -> str:
    return f"""(
    WITH codes AS ({FREQUENCY_CODES}),
    offence AS (SELECT level AS pos_team, code FROM codes WHERE column_name = 'pos_team'),
    defence AS (SELECT level AS def_team, code FROM codes WHERE column_name = 'def_team')
    SELECT records.*,
           [coalesce(offence.code, (SELECT count(*) FROM offence)),
            coalesce(defence.code, (SELECT count(*) FROM defence)),
            yardline_100, yds_till_first, half_sec_remaining,
            len([edge FOR edge IN [-14, -7, 7, 14] IF edge <= score_differential]),
            pos_team_timeouts]::DOUBLE[] AS features
    FROM {relation} AS records LEFT JOIN offence USING (pos_team) LEFT JOIN defence USING (def_team)
    WHERE pos_team IS NOT NULL AND def_team IS NOT NULL AND score_differential IS NOT NULL
      AND list_count(features) = 7)"""


FEED_VECTORS = f"SELECT feed_id, features FROM {_with_vectors('live_plays')}"

SCALED_VECTORS = f"""
WITH vectors AS {_with_vectors(HISTORY)},
slots AS (
  SELECT slot, min(x) AS low, max(x) AS high
  FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS slot
        FROM vectors WHERE side = 'train')
  GROUP BY slot),
ranged AS (
  SELECT *, (SELECT list(low ORDER BY slot) FROM slots) AS low,
         (SELECT list(high ORDER BY slot) FROM slots) AS high
  FROM vectors WHERE side IS NOT NULL)
SELECT play_id, side,
       [CASE WHEN high[i] = low[i] THEN 0.5 ELSE (features[i] - low[i]) / (high[i] - low[i]) END
        FOR i IN range(1, 8)] AS scaled_features
FROM ranged
"""
