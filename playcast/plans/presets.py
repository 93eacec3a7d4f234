"""Model hyperparameter presets and search grids."""

from playcast.football import FEED_FEATURES, FEED_TEAMS, LABEL, SCORE_BUCKET_EDGES
from playcast.models.boosting.settings import BoostingSettings
from playcast.models.decision_tree import TreeSettings, deviance, gini
from playcast.models.folds import Folds
from playcast.models.forest import Encoding, Forest
from playcast.models.tuning import settings_grid

FOLDS = Folds(key="play_id", count=5)

BASELINE_TREE = TreeSettings(deviance, min_leaf_rows=5, min_gain_share=0.01)
PRUNED_TREE = TreeSettings(gini, max_depth=5, min_leaf_rows=2000, leaf_cost=0.001)

GRADIENT_BOOSTING = BoostingSettings(
    n_rounds=50,
    learning_rate=0.05,
    second_order=False,
    max_depth=4,
    max_splits=4,
    min_child_weight=10,
    l2_penalty=0.0,
    row_fraction=0.5,
    max_bins=None,
)
REGULARIZED_BOOSTING = BoostingSettings(
    n_rounds=50, learning_rate=0.1, max_depth=5, min_child_weight=0.8, max_bins=256
)

# The best hyperparameters from an earlier search, and its grid, ordered from simple to complex.
TUNED_BOOSTING = BoostingSettings(
    n_rounds=50,
    learning_rate=0.05,
    max_depth=10,
    min_child_weight=1.0,
    min_gain=0.75,
    max_bins=256,
)
BOOSTING_GRID = settings_grid(
    TUNED_BOOSTING,
    max_depth=(10, 15),
    learning_rate=(0.05, 0.1, 0.5),
    min_gain=(0.5, 0.75),
)

# Hyperparameter search space around REGULARIZED_BOOSTING.
SEARCH_SPACE = {
    "n_rounds": (25, 50),
    "learning_rate": (0.1,),
    "max_depth": (5,),
    "min_gain": (0.0,),
    "min_child_weight": (0.8, 10.0),
    "row_fraction": (0.5, 1.0),
    "feature_fraction": (0.5, 1.0),
}

# Thresholds for classifying a method as fast or accurate.
FAST_THRESHOLD_SECONDS = 20
ACCURACY_THRESHOLD_PERCENT = 65

FEED_ENCODING = Encoding(
    FEED_FEATURES,
    categorical=FEED_TEAMS,
    bucketed={"score_differential": SCORE_BUCKET_EDGES},
)
FOREST = Forest(FEED_ENCODING, LABEL, n_trees=30, max_depth=7, seed=42)
FOREST_DEPTHS = (5, 7, 10)
FOREST_SIZES = (10, 30, 60)
