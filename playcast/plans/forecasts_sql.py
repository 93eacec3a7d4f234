"""DuckDB reference queries for the :mod:`playcast.plans.forecasts` jobs expressible in SQL."""

from playcast.plans.datasets_sql import (
    CLASS_LIST,
    IS_CLASS,
    SPLIT_LABEL,
    normalize_team_code,
)

DECODED = f"""(
WITH checked AS (
  SELECT *, CASE WHEN len(probability) = 4
                  AND len([x FOR x IN probability IF x BETWEEN 0 AND 1]) = 4
                 THEN probability END AS p
  FROM forecasts),
indexed AS (
  SELECT *, CASE list_max(p) WHEN p[4] THEN 3 WHEN p[3] THEN 2 WHEN p[2] THEN 1 WHEN p[1] THEN 0
            END AS predicted_index
  FROM checked)
SELECT *, {SPLIT_LABEL} AS side, {CLASS_LIST}[predicted_index + 1] AS predicted,
       p IS NOT NULL AND {IS_CLASS} AS is_usable,
       -ln(greatest(p[list_position({CLASS_LIST}, play_type)], 1e-15)) AS loss
FROM indexed)"""

VALID_FORECASTS = f"(SELECT * FROM {DECODED} WHERE is_usable)"

DECODED_FORECASTS = f"""
SELECT forecast_id, model_name, p[1] AS p_field_goal, p[2] AS p_pass, p[3] AS p_punt,
       p[4] AS p_run, predicted_index, predicted
FROM {DECODED}
"""

_ACCURACY = """count(*) AS n, count(*) FILTER (predicted = play_type) AS n_correct,
    avg((predicted = play_type)::INT) AS accuracy"""

ACCURACY_BY_SPLIT = f"""
SELECT model_name, side, {_ACCURACY} FROM {VALID_FORECASTS} WHERE side IS NOT NULL GROUP BY model_name, side
"""

ACCURACY_BY_TEAM = f"""
SELECT model_name, {normalize_team_code("pos_team")} AS pos_team, {_ACCURACY}
FROM {VALID_FORECASTS} WHERE pos_team IS NOT NULL GROUP BY 1, 2
"""

LOG_LOSS_BY_SPLIT = f"""
SELECT model_name, side, count(*) AS n, avg(loss) AS logloss
FROM {VALID_FORECASTS} WHERE side IS NOT NULL GROUP BY model_name, side
"""

CONFUSION_MATRICES = f"""
WITH usable AS (SELECT model_name, predicted, play_type AS actual, forecast_id FROM {VALID_FORECASTS}),
cells AS (
  SELECT *, unnest({CLASS_LIST}) AS actual
  FROM (SELECT model_name, unnest({CLASS_LIST}) AS predicted FROM usable GROUP BY model_name))
SELECT model_name, predicted, actual, count(forecast_id) AS n
FROM cells LEFT JOIN usable USING (model_name, predicted, actual)
GROUP BY model_name, predicted, actual
"""

SYMMETRY_TESTS = f"""
WITH pairs AS (
  SELECT model_name, sum(n) AS both_ways, max(n) - min(n) AS imbalance
  FROM ({CONFUSION_MATRICES}) WHERE predicted <> actual
  GROUP BY model_name, least(predicted, actual), greatest(predicted, actual)),
tested AS (
  SELECT model_name, (count(*) FILTER (both_ways = 0))::INT AS n_empty_pairs,
         CASE WHEN min(both_ways) > 0 THEN sum(imbalance ^ 2 / nullif(both_ways, 0)) END
           AS statistic
  FROM pairs GROUP BY model_name)
SELECT model_name, n_empty_pairs, statistic, CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value
FROM (SELECT *, exp(-statistic / 2) * (1 + statistic / 2 + statistic ^ 2 / 8) AS tail FROM tested)
"""

CLASS_STATISTICS = f"""
WITH outcomes AS (
  SELECT model_name, positive AS play_type, count(*) AS n,
         count(*) FILTER (predicted = positive AND play_type = positive) AS tp,
         count(*) FILTER (predicted = positive AND play_type <> positive) AS fp,
         count(*) FILTER (predicted <> positive AND play_type = positive) AS fn,
         count(*) FILTER (predicted <> positive AND play_type <> positive) AS tn
  FROM (SELECT *, unnest({CLASS_LIST}) AS positive FROM {VALID_FORECASTS})
  GROUP BY model_name, positive)
SELECT model_name, play_type, tp, fp, fn, tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (tp + fn) / n AS prevalence,
       tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy
FROM outcomes
"""

PAIRWISE_MCNEMAR_TESTS = f"""
WITH verdicts AS (
  SELECT model_name, play_id, arg_max(predicted = play_type, forecast_id) AS is_right
  FROM {VALID_FORECASTS} WHERE side = 'test' GROUP BY model_name, play_id),
pairs AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
         avg(a.is_right::INT) AS accuracy_a, avg(b.is_right::INT) AS accuracy_b,
         count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
         count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b
  FROM verdicts a JOIN verdicts b ON a.play_id = b.play_id AND a.model_name < b.model_name
  GROUP BY a.model_name, b.model_name),
terms AS (
  SELECT model_a, model_b, n_only_a + n_only_b AS n,
         unnest(range(least(n_only_a, n_only_b) + 1)) AS k
  FROM pairs),
tails AS (
  SELECT model_a, model_b,
         2 * sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))) AS p
  FROM terms GROUP BY model_a, model_b)
SELECT pairs.*, CASE WHEN p < 1e-12 THEN 0 ELSE least(p, 1) END AS p_value
FROM pairs JOIN tails USING (model_a, model_b)
"""
