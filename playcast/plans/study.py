"""End-to-end study jobs that compare tree methods on play prediction accuracy and cost."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.concurrency import concurrently
from playcast.football import CLASSES, GAME_IDS_PER_SEASON, LABEL, SITUATION_COLUMNS
from playcast.functions.probabilities import log_loss
from playcast.models.boosting.estimator import BoostedTrees
from playcast.models.comparison import Comparison, judge, settings_table
from playcast.models.decision_tree import DecisionTree
from playcast.operators.bounds import collect_at_most
from playcast.operators.counting import class_counts
from playcast.operators.prepare import is_complete
from playcast.plans.datasets import (
    STUDY_DESIGN,
    read_archive,
    split_seasons,
    study_split,
    with_study_features,
)
from playcast.plans.ingest import clean_study_files
from playcast.plans.presets import (
    ACCURACY_THRESHOLD_PERCENT,
    BASELINE_TREE,
    FAST_THRESHOLD_SECONDS,
    GRADIENT_BOOSTING,
    PRUNED_TREE,
    REGULARIZED_BOOSTING,
)
from playcast.sources.csv_input import open_csv
from playcast.sources.tables import (
    create_small_dataframe,
    table_path,
    write_table,
    write_tables,
)
from playcast.workspace import new_scratch_path

BOOSTERS = {
    "gradient_boosting": GRADIENT_BOOSTING,
    "regularized_boosting": REGULARIZED_BOOSTING,
}

BACKTEST_SEASONS = 3
MAX_SEASONS = 10_000


def _build_estimators() -> dict[str, Estimator]:
    return {
        "decision_tree": DecisionTree(STUDY_DESIGN, BASELINE_TREE),
        **{
            name: BoostedTrees(STUDY_DESIGN, settings)
            for name, settings in BOOSTERS.items()
        },
    }


def run_study(spark: SparkSession, study_csv: str, output_dir: str) -> DataFrame:
    """Clean the study's CSV files, fit three tree methods, and compare accuracy and training time.

    Writes the cleaned plays, the comparison, and each method's settings, confusion matrix,
    metrics and per-class recall to ``output_dir``.
    """
    cleaned = with_study_features(clean_study_files(open_csv(spark, study_csv)))
    split = split_seasons(write_table(cleaned, output_dir, "study_plays"))
    estimators = _build_estimators()
    study = Comparison.run(estimators, split, STUDY_DESIGN)
    scoreboard = study.scoreboard(FAST_THRESHOLD_SECONDS, ACCURACY_THRESHOLD_PERCENT)
    n_train = F.lit(split.train.count()).cast("long").alias("n_train")
    tables = {
        "comparison": scoreboard.select("method", n_train, *scoreboard.columns[1:]),
        "settings": settings_table(
            spark, {name: estimators[name].settings for name in estimators}
        ),
        **study.report(),
    }
    return write_tables(tables, output_dir)["comparison"]


def study_file_to_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the archived study files."""
    output_dir = output_dir or new_scratch_path(spark, "study")
    return run_study(spark, table_path(data_dir, "study_lines"), output_dir)


def model_recall_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three methods' recall per play type on the held-out season."""
    train, test = study_split(spark, data_dir)
    # These fits aren't timed, so run them concurrently to keep cores busy between passes.
    fit_tasks = {
        name: partial(estimator.fit, train)
        for name, estimator in _build_estimators().items()
    }
    models = concurrently(spark, fit_tasks)
    return judge(models, test, STUDY_DESIGN).recall(LABEL)


def pruned_tree_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the confusion matrices of the interpretable pruned tree and regularized boosting.

    The ``summary`` table contains both accuracies, their difference and the pruned tree's leaf
    count. Also writes each model's per-class recall and other metrics.
    """
    estimators = {
        "pruned": DecisionTree(STUDY_DESIGN, PRUNED_TREE),
        "boosted": BoostedTrees(STUDY_DESIGN, REGULARIZED_BOOSTING),
    }
    study = Comparison.run(estimators, study_split(spark, data_dir), STUDY_DESIGN)

    def pivot_by_method(metric: str) -> list[Column]:
        values = {
            method: F.when(F.col("method") == method, F.col(metric))
            for method in estimators
        }
        return [
            F.max(value).alias(f"{metric}_{method}") for method, value in values.items()
        ]

    summary = study.confusion.totals().agg(*pivot_by_method("accuracy"))
    summary = summary.withColumns(
        {
            "accuracy_lost": F.col("accuracy_boosted") - F.col("accuracy_pruned"),
            "n_leaves": F.lit(study.fits["pruned"].result.n_leaves),
        }
    )
    tables = {"summary": summary, **study.report()}
    report = write_tables(tables, output_dir or new_scratch_path(spark, "pruned-tree"))
    return (
        report["confusion_matrix"]
        .groupBy("predicted", "actual")
        .agg(*pivot_by_method("n"))
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season with a boosted model trained on the three preceding seasons.

    A season is skipped unless all three have plays. Plays from unknown games are excluded.
    """
    game_id = F.col("game_id")
    game_no = F.pmod("game_id", GAME_IDS_PER_SEASON)
    complete = read_archive(spark, data_dir).filter(
        is_complete(SITUATION_COLUMNS) & (game_no > 0)
    )
    plays = STUDY_DESIGN.usable(with_study_features(complete))
    by_season = plays.groupBy(
        F.floor(game_id.cast("decimal(19)") / GAME_IDS_PER_SEASON)
    ).count()
    play_counts = {
        int(season): n
        for season, n in collect_at_most(by_season, MAX_SEASONS, "seasons")
    }

    def filter_seasons(first: int, last: int) -> DataFrame:
        bounds = first * GAME_IDS_PER_SEASON, (last + 1) * GAME_IDS_PER_SEASON
        return plays.filter(game_id.between(*bounds))

    def evaluate_season(season: int, train_seasons: range) -> tuple:
        train = filter_seasons(train_seasons[0], train_seasons[-1])
        model = BoostedTrees(STUDY_DESIGN, REGULARIZED_BOOSTING).fit(train)
        loss = log_loss(F.col("probability"), STUDY_DESIGN.label_code())
        scored = model.transform(filter_seasons(season, season))
        metrics = F.count_if(F.col("predicted") == F.col(LABEL)), F.avg(loss)
        n_correct, logloss, *counts = scored.agg(
            *metrics, *class_counts(LABEL, CLASSES)
        ).first()
        n_train = sum(map(play_counts.get, train_seasons))
        n_test = play_counts[season]
        return (
            season,
            n_train,
            n_test,
            max(counts) / n_test,
            n_correct / n_test,
            logloss,
        )

    train_windows = {
        season: range(season - BACKTEST_SEASONS, season)
        for season in sorted(play_counts)
    }
    backtests = {
        str(season): partial(evaluate_season, season, train_seasons)
        for season, train_seasons in train_windows.items()
        if play_counts.keys() >= set(train_seasons)
    }
    return create_small_dataframe(
        spark,
        list(concurrently(spark, backtests).values()),
        "season bigint, n_train bigint, n_test bigint, "
        "majority_share double, accuracy double, logloss double",
    )
