"""DuckDB reference queries for the exact results of :mod:`playcast.plans.exploration`."""

from playcast.plans.datasets_sql import CLASS_COUNTS, STUDY_ROWS

UNPIVOTED_MEASURES = f"""
SELECT play_id, game_id, play_type, down, posteam_timeouts_remaining, stat, value
FROM {STUDY_ROWS}
UNPIVOT (value FOR stat IN (half_seconds_remaining, ydstogo, yardline_100, score_differential))
"""

PLAYS_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY play_id))::INT AS row_no, play_id, game_id, play_type,
       half_seconds_remaining, down, ydstogo, yardline_100, score_differential,
       posteam_timeouts_remaining
FROM {STUDY_ROWS}
QUALIFY row_no <= 6
"""

SUMMARY = f"""
WITH numbers AS (
  SELECT column_name, min(x)::DOUBLE AS "min", quantile_cont(x::DOUBLE, 0.25) AS q1,
         quantile_cont(x::DOUBLE, 0.5) AS median, avg(x) AS mean,
         quantile_cont(x::DOUBLE, 0.75) AS q3, max(x)::DOUBLE AS "max"
  FROM {STUDY_ROWS}
  UNPIVOT (x FOR column_name IN (game_id, half_seconds_remaining, ydstogo, yardline_100,
                                 score_differential, posteam_timeouts_remaining))
  GROUP BY column_name)
SELECT column_name, statistic, value
FROM numbers UNPIVOT (value FOR statistic IN ("min", q1, median, mean, q3, "max"))
UNION ALL SELECT 'play_type', 'count_' || play_type, count(*) FROM {STUDY_ROWS} GROUP BY play_type
UNION ALL SELECT 'down', 'count_' || down, count(*) FROM {STUDY_ROWS} GROUP BY down
"""

CLASS_PROPORTIONS = f"""
SELECT play_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM {STUDY_ROWS} GROUP BY play_type
"""


def _play_mix(keys: str) -> str:
    return f"""
    SELECT {keys}, play_type, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY {keys}) AS share
    FROM {STUDY_ROWS} GROUP BY {keys}, play_type"""


PLAY_MIX_BY_DOWN = _play_mix("down")
PLAY_MIX_BY_TIER = _play_mix("down, yds_factor, score_factor")

PLAY_MIX_BY_YARDS = f"""
SELECT stat, value, {CLASS_COUNTS}
FROM ({UNPIVOTED_MEASURES}) WHERE stat IN ('ydstogo', 'yardline_100')
GROUP BY stat, value
"""

VALUE_COUNTS = f"SELECT stat, value, count(*) AS n FROM ({UNPIVOTED_MEASURES}) GROUP BY stat, value"

HISTOGRAMS = f"""
WITH breaks(stat, edges) AS (
  VALUES ('ydstogo', [0, 3, 8, 50]), ('score_differential', [-50, -14, -7, 0, 7, 14, 50])),
bins AS (
  SELECT stat, edges[1] AS lowest, edges[-1] AS highest,
         unnest(edges[:-2])::BIGINT AS bin_low, unnest(edges[2:])::BIGINT AS bin_high
  FROM breaks),
counted AS (
  SELECT stat, bin_low, bin_high,
         count(*) FILTER (value <= bin_high
                          AND (value > bin_low OR value = lowest AND bin_low = lowest)) AS n,
         count(*) FILTER (value < lowest OR value > highest) AS n_outside
  FROM bins LEFT JOIN ({UNPIVOTED_MEASURES}) USING (stat)
  GROUP BY stat, bin_low, bin_high)
SELECT stat, bin_low, bin_high, n,
       n / (bin_high - bin_low) / nullif(sum(n) OVER (PARTITION BY stat), 0) AS density, n_outside
FROM counted
"""


def _boxplots(keys: str) -> str:
    return f"""
    WITH measures AS ({UNPIVOTED_MEASURES}),
    boxes AS (
      SELECT {keys}, quantile_cont(value::DOUBLE, 0.25) AS q1,
             quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.75) AS q3
      FROM measures GROUP BY {keys}),
    fenced AS (
      SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM measures JOIN boxes USING ({keys}))
    SELECT {keys}, count(*) AS n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY {keys}, q1, median, q3"""


BOXPLOTS_BY_CLASS = _boxplots("stat, play_type")
BOXPLOTS_BY_CLASS_AND_DOWN = _boxplots("stat, play_type, down")
