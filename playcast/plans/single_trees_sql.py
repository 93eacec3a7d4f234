"""DuckDB SQL equivalent of the root split ranking in :mod:`playcast.plans.single_trees`."""

from playcast.plans.datasets_sql import STUDY_FEATURE_NAMES, STUDY_FEATURES, STUDY_ROWS

ROOT_SPLIT_RANKING = f"""
WITH counts AS (
  SELECT feature, value, play_type, count(*) AS n
  FROM (SELECT * FROM {STUDY_ROWS} WHERE side = 'train')
  UNPIVOT (value FOR feature IN ({STUDY_FEATURES}))
  GROUP BY feature, value, play_type),
thresholds AS (
  SELECT feature, (value + lead(value) OVER (PARTITION BY feature ORDER BY value)) / 2 AS threshold
  FROM counts GROUP BY feature, value),
cells AS (
  SELECT feature, threshold, value < threshold AS is_left, play_type, sum(n) AS n
  FROM thresholds JOIN counts USING (feature) GROUP BY feature, threshold, is_left, play_type),
expected AS (
  SELECT *, sum(n) OVER (PARTITION BY feature, threshold, is_left)
            * sum(n) OVER (PARTITION BY feature, threshold, play_type)
            / sum(n) OVER (PARTITION BY feature, threshold) AS if_independent
  FROM cells),
best AS (
  SELECT feature, threshold, (sum(n) FILTER (is_left))::BIGINT AS n_left,
         (sum(n) FILTER (NOT is_left))::BIGINT AS n_right,
         2 * sum(n * ln(n / if_independent)) AS deviance_saved
  FROM expected GROUP BY feature, threshold
  HAVING n_left >= 5 AND n_right >= 5
  QUALIFY row_number() OVER (PARTITION BY feature
                             ORDER BY round(deviance_saved, 8) DESC, threshold) = 1)
SELECT *, (row_number() OVER (ORDER BY round(deviance_saved, 8) DESC,
                                       list_position({STUDY_FEATURE_NAMES}, feature)))::INT
          AS split_rank
FROM best
"""
