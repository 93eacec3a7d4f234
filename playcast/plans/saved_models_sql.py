"""DuckDB SQL equivalents of the jobs in :mod:`playcast.plans.saved_models`.

Instead of traversing the trees, these queries derive per-feature bounds for each node from its
ancestors' splits. A play reaches a node if all of its features fall within those bounds.
"""

from playcast.plans.datasets_sql import (
    CLASS_LIST,
    SCORABLE_PLAYS,
    STUDY_FEATURES,
    STUDY_ROWS,
)

_FEATURES = [name.strip() for name in STUDY_FEATURES.split(",")]

_BOUNDS = ", ".join(f"""
    coalesce(max(above.threshold) FILTER (above.feature = '{name}' AND turn = 'R'), '-inf')
      AS low_{name},
    coalesce(min(above.threshold) FILTER (above.feature = '{name}' AND turn = 'L'), 'inf')
      AS high_{name}""" for name in _FEATURES)

# Wrap the bounds in a CASE so they are evaluated as one predicate, not planned as a range join.
_IS_WITHIN_BOUNDS = "CASE WHEN {} THEN true END".format(
    " AND ".join(f"{name} >= low_{name} AND {name} < high_{name}" for name in _FEATURES)
)

_NODE_BOUNDS = f"""(
SELECT node.node_id, node.model_name, node.round_no, node.class_index, node.is_leaf,
       node.leaf_value, {_BOUNDS}
FROM (SELECT *, node_path[step + 1] AS turn
      FROM (SELECT *, unnest(range(length(node_path) + 1)) AS step FROM saved_trees)) AS node
JOIN saved_trees AS above
  ON above.model_name = node.model_name AND above.round_no = node.round_no
 AND above.class_index = node.class_index AND above.node_path = left(node.node_path, step)
GROUP BY ALL)"""


def _node_visits(plays: str, node_filter: str) -> str:
    """Build SQL pairing each distinct play with the nodes it reaches that match ``node_filter``."""
    return f"""(
    SELECT play_id, play_type, side, copies, node_id, model_name, round_no, class_index, leaf_value
    FROM (SELECT play_id, play_type, side, {STUDY_FEATURES}, count(*) AS copies
          FROM {plays} GROUP BY ALL)
    JOIN (SELECT * FROM {_NODE_BOUNDS} WHERE {node_filter}) ON {_IS_WITHIN_BOUNDS})"""


def score_plays(plays: str, model_name: str, n_rounds: int | None = None) -> str:
    """Build SQL that adds the class probability list ``p`` and ``predicted`` to each play."""
    leaf_filter = f"is_leaf AND model_name = '{model_name}'"
    if n_rounds:
        leaf_filter += f" AND round_no <= {n_rounds}"
    return f"""(
    WITH margins AS (
      SELECT play_id, class_index, sum(leaf_value) AS margin
      FROM {_node_visits(plays, leaf_filter)} GROUP BY play_id, class_index),
    weighed AS (
      SELECT play_id, list(exp(margin) ORDER BY class_index) AS weights,
             {CLASS_LIST}[last(class_index ORDER BY margin, class_index) + 1] AS predicted
      FROM margins GROUP BY play_id)
    SELECT *, [weight / list_sum(weights) FOR weight IN weights] AS p
    FROM {plays} JOIN weighed USING (play_id))"""


def _staged_probabilities(plays: str, after: bool) -> str:
    """Build SQL for the probability ``p`` per play and class, after or before each boosting round."""
    return f"""(
    SELECT *, (play_type = {CLASS_LIST}[class_index + 1])::INT AS y,
           weight / sum(weight) OVER (PARTITION BY play_id, model_name, round_no) AS p
    FROM (SELECT *, exp(sum(leaf_value) OVER (PARTITION BY play_id, model_name, class_index
                                              ORDER BY round_no)
                        - {"0" if after else "leaf_value"}) AS weight
          FROM {_node_visits(plays, "is_leaf")}))"""


_PROBABILITIES = "p[1] AS p_field_goal, p[2] AS p_pass, p[3] AS p_punt, p[4] AS p_run"
_TRAINING = f"(SELECT * FROM {STUDY_ROWS} WHERE side = 'train')"
_TEST = f"(SELECT * FROM {STUDY_ROWS} WHERE side = 'test')"

ARCHIVE_SCORES = f"""
SELECT play_id, play_type, {_PROBABILITIES}, predicted FROM {score_plays(SCORABLE_PLAYS, "deep")}
"""

STAGED_SCORES = " UNION ALL ".join(f"""
    SELECT play_id, {n_rounds} AS n_rounds, play_type AS actual, {_PROBABILITIES}, predicted
    FROM {score_plays(_TEST, "deep", n_rounds)}""" for n_rounds in (10, 25, 50))

LOSS_CURVES = f"""
WITH losses AS (
  SELECT model_name, round_no, side, sum(-ln(greatest(p, 1e-15)) * copies) / sum(copies) AS loss
  FROM {_staged_probabilities(STUDY_ROWS, after=True)} WHERE y = 1 GROUP BY model_name, round_no, side),
curves AS (
  SELECT model_name, round_no, max(loss) FILTER (side = 'train') AS train_logloss,
         max(loss) FILTER (side = 'test') AS test_logloss
  FROM (SELECT DISTINCT model_name, round_no FROM saved_trees)
  LEFT JOIN losses USING (model_name, round_no) GROUP BY model_name, round_no),
lowest AS (
  SELECT model_name, round_no FROM curves
  QUALIFY test_logloss <= min(test_logloss) OVER (PARTITION BY model_name) + 1e-10)
SELECT *, round_no IS NOT DISTINCT FROM
          (SELECT min(round_no) FROM lowest WHERE model_name = curves.model_name) AS is_best
FROM curves
"""

NODE_STATISTICS = f"""
WITH sums AS (
  SELECT visit.node_id, sum(visit.copies) AS n_rows, sum(visit.copies * (p - y)) AS gradient,
         sum(visit.copies * 2 * p * (1 - p)) AS cover
  FROM {_node_visits(_TRAINING, "true")} AS visit
  JOIN {_staged_probabilities(_TRAINING, after=False)} USING (play_id, model_name, round_no, class_index)
  GROUP BY visit.node_id),
nodes AS MATERIALIZED (
  SELECT node_id, model_name, round_no, (model_name, round_no, class_index) AS tree, node_path,
         n_rows, sums.cover, gradient ^ 2 / (sums.cover + 1) AS score
  FROM saved_trees LEFT JOIN sums USING (node_id))
SELECT node.node_id, node.model_name, node.round_no, coalesce(node.n_rows, 0)::BIGINT AS n_rows,
       coalesce(node.cover, 0) AS cover, coalesce(l.score + r.score - node.score, 0) AS gain
FROM nodes AS node
LEFT JOIN nodes AS l ON l.tree = node.tree AND l.node_path = node.node_path || 'L'
LEFT JOIN nodes AS r ON r.tree = node.tree AND r.node_path = node.node_path || 'R'
"""

FEATURE_IMPORTANCE = """
SELECT model_name, feature, count(*) AS n_splits,
       sum(gain) / sum(sum(gain)) OVER model AS gain_share,
       sum(cover) / sum(sum(cover)) OVER model AS cover_share,
       count(*) / sum(count(*)) OVER model AS split_share,
       (row_number() OVER (model ORDER BY sum(gain) DESC, feature))::INT AS gain_rank
FROM saved_trees WHERE NOT is_leaf
GROUP BY model_name, feature
WINDOW model AS (PARTITION BY model_name)
"""

SPLITS_BY_NODE_PATH = """
SELECT model_name, node_path, feature, count(*) AS n_splits, sum(gain) AS total_gain,
       (row_number() OVER (PARTITION BY model_name, node_path
                           ORDER BY sum(gain) DESC, feature))::INT AS gain_rank
FROM saved_trees WHERE NOT is_leaf
GROUP BY model_name, node_path, feature
QUALIFY gain_rank <= 5
"""

LEAF_DEPTHS = f"""
SELECT model_name, length(node_path)::INT AS depth, count(*) AS n_leaves, avg(cover) AS mean_cover,
       coalesce(sum(n_rows), 0)::BIGINT AS n_visits
FROM saved_trees
LEFT JOIN (SELECT node_id, sum(copies) AS n_rows FROM {_node_visits(_TRAINING, "is_leaf")}
           GROUP BY node_id) USING (node_id)
WHERE is_leaf
GROUP BY model_name, depth
"""
