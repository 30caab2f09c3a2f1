"""Jobs that fit regression trees and random forests on labelled vectors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    inline,
    lit,
    min_by,
    nullif,
    pmod,
    right,
    size,
    sqrt,
    stddev_pop,
    struct,
    translate,
    when,
)

from starcast.functions.arrays import majority_vote
from starcast.functions.errors import accuracy, mse, rmse, squared_error
from starcast.operators.evaluation import with_training_mean
from starcast.operators.joins import LookupTable, join_group_stats
from starcast.operators.rows import explode_variants
from starcast.operators.trees.analysis import find_best_single_splits
from starcast.operators.trees.growth import bootstrap_copies, fit_trees, is_trainable
from starcast.operators.trees.routing import TreeRouter
from starcast.operators.trees.rules import RATING_FOREST, REGRESSION_TREE, TreeSettings
from starcast.plans import inputs
from starcast.sources.line_files import REJECT, LineSource
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionStore, publish_table
from starcast.staging import frees_staging, stage

TUNED_DEPTHS = (2, 5, 10, 20, 30)


def _errors_by_category(predictions: DataFrame, training: DataFrame) -> DataFrame:
    is_test = expr(inputs.IS_TEST)
    label = col("label")
    test_label = when(is_test, label)
    train_label = when(~is_test, label)
    return (
        with_training_mean(predictions, training, "label", ["category"])
        .groupBy("category", "n_train")
        .agg(
            F.count(test_label).alias("n_test"),
            rmse("train_mean", test_label).alias("baseline_rmse"),
            rmse("predicted", train_label).alias("train_rmse"),
            mse("predicted", test_label).alias("mse"),
            rmse("predicted", test_label).alias("rmse"),
        )
        .filter(col("n_test") > 0)
    )


@frees_staging
def tree_rating_rmse(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    trees: TreeSettings = REGRESSION_TREE,
    on_error: str = REJECT,
) -> DataFrame:
    """Fit a regression tree on each category's training LIBSVM files and report its errors."""
    points, rejected = inputs.vector_lines(spark, source, on_error)
    training = points.filter(inputs.IS_TRAIN)
    with VersionStore(spark, output).publish() as version:
        fitted_nodes = fit_trees(training, trees, ["category"])
        nodes = version.write_all(nodes=fitted_nodes, rejected=rejected)["nodes"]
    return _errors_by_category(
        TreeRouter(nodes, ["category"]).predict_mean(points), training
    )


@frees_staging
def forest_rating_rmse(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    trees: TreeSettings = RATING_FOREST,
    on_error: str = REJECT,
) -> DataFrame:
    """Fit a random forest on each category's training LIBSVM files and report its test errors."""
    parsed, rejected = inputs.vector_lines(spark, source, on_error)
    points = parsed.filter(is_trainable(trees))
    training = points.filter(inputs.IS_TRAIN)
    with VersionStore(spark, output).publish() as version:
        nodes = version.write_all(
            nodes=fit_trees(training, trees, ["category"]),
            rejected=rejected,
            outside_classes=parsed.filter(~is_trainable(trees)),
        )["nodes"]
    predictions = TreeRouter(nodes, ["category"]).predict_vote(
        points.filter(inputs.IS_TEST)
    )
    return _errors_by_category(predictions, training).drop("train_rmse")


@frees_staging
def decision_tree_regressor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: TreeSettings = REGRESSION_TREE,
) -> DataFrame:
    """Fit and store a regression tree, and predict a real-valued rating for every test vector."""
    points = inputs.labelled_points(spark, source)
    nodes = publish_table(
        fit_trees(points.filter(inputs.IS_TRAIN), trees), output, "nodes"
    )
    predictions = TreeRouter(nodes).predict_mean(points.filter(inputs.IS_TEST))
    return predictions.select("point_id", "label", "predicted")


@frees_staging
def decision_tree_nodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: TreeSettings = REGRESSION_TREE,
) -> DataFrame:
    """Fit a regression tree and publish its nodes, each with its L/R path from the root."""
    nodes = fit_trees(
        inputs.labelled_points(spark, source).filter(inputs.IS_TRAIN), trees
    )
    node_path = translate(right(F.bin("node_id"), "tree_level"), "01", "LR")
    return publish_table(nodes.withColumn("route", node_path), output, "nodes").select(
        "route",
        "n",
        col("prediction").alias("mean_label"),
        col("impurity").alias("label_variance"),
        "feature",
        "threshold",
        "gain",
    )


@frees_staging
def random_forest_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: TreeSettings = RATING_FOREST,
) -> DataFrame:
    """Fit and store a random forest, and predict a rating class for every test vector."""
    points = inputs.labelled_points(spark, source)
    training = points.filter(inputs.IS_TRAIN)
    with VersionStore(spark, output).publish() as version:
        nodes = version.write_all(
            nodes=fit_trees(training, trees),
            outside_classes=training.filter(~is_trainable(trees)),
        )["nodes"]
    predictions = TreeRouter(nodes).predict_vote(points.filter(inputs.IS_TEST))
    return predictions.select("point_id", "label", col("predicted").cast("int"))


def forest_out_of_bag_error(
    spark: SparkSession, source: str, trees: TreeSettings = RATING_FOREST
) -> DataFrame:
    """Compute the forest's out-of-bag (OOB) error, which requires no test set.

    Each point is scored only by the trees whose bootstrap sample excluded it. ``n`` counts the
    training points with at least one OOB vote, and ``mean_trees`` is their mean number of votes.
    ``baseline_rmse`` is the error of always predicting the mean label.
    """
    training = (
        inputs.labelled_points(spark, source)
        .filter(inputs.IS_TRAIN)
        .filter(is_trainable(trees))
    )
    oob_leaves = expr(
        f"filter(leaves, leaf -> {bootstrap_copies(trees, 'leaf.tree_no')} = 0)"
    )
    return (
        TreeRouter(fit_trees(training, trees))
        .route(training)
        .withColumn("votes", oob_leaves["prediction"])
        .withColumn("predicted", majority_vote(col("votes"))["value"])
        .agg(
            F.count("*").alias("n_train"),
            F.count("predicted").alias("n"),
            avg(nullif(size("votes"), lit(0))).alias("mean_trees"),
            stddev_pop("label").alias("baseline_rmse"),
            mse(actual="label").alias("mse"),
            rmse(actual="label").alias("rmse"),
            accuracy(actual="label").alias("accuracy"),
        )
    )


@frees_staging
def tree_depth_tuning(
    spark: SparkSession,
    source: str,
    folds: int = 3,
    depths: Sequence[int] = TUNED_DEPTHS,
) -> DataFrame:
    """Choose the regression tree's depth by cross-validation, and show how deep trees overfit.

    A shallow tree is a truncated deep tree, so each fold fits only the maximum depth. One more
    tree, indexed as an extra fold, is fitted on the full training set.
    """
    points = inputs.labelled_points(spark, source).filter("label IS NOT NULL")
    is_train = expr(inputs.IS_TRAIN)
    is_full_fit = col("fold") == folds
    is_held_out = pmod("point_id", lit(folds)) == col("fold")
    fold_points = explode_variants(points, fold=range(folds + 1))
    settings = replace(REGRESSION_TREE, max_depth=max(depths))
    nodes = fit_trees(fold_points.filter(is_train & ~is_held_out), settings, ["fold"])

    role = when(is_full_fit, col("split")).when(is_train & is_held_out, "cv")
    scored = TreeRouter(nodes, ["fold"]).route(
        fold_points.withColumn("role", role).filter(role.isNotNull())
    )
    truncated_leaf_id = expr("shiftright(node_id, greatest(n_splits - max_depth, 0))")
    leaf_counts = (
        explode_variants(
            scored.select("fold", "role", "label", inline("leaves")), max_depth=depths
        )
        .groupBy(
            "max_depth", "role", "label", "fold", truncated_leaf_id.alias("node_id")
        )
        .count()
    )
    node_means = nodes.select(
        "fold", "node_id", col("prediction").alias("predicted"), "n"
    )
    leaf_predictions = LookupTable(node_means, ["fold", "node_id"], col("n")).join(
        leaf_counts
    )

    def pooled_rmse(role_name: str) -> Column:
        count = when(col("role") == role_name, col("count"))
        total_squared_error = F.sum(count * squared_error(actual="label"))
        return sqrt(total_squared_error / F.sum(count)).alias(f"{role_name}_rmse")

    depth_grid = explode_variants(spark.range(1).drop("id"), max_depth=depths)
    report = stage(
        leaf_predictions.unionByName(depth_grid, allowMissingColumns=True)
        .groupBy("max_depth")
        .agg(
            F.sum(when(col("role") == "train", col("count")).otherwise(0)).alias(
                "n_train"
            ),
            *map(pooled_rmse, ("cv", "train", "test")),
        )
    )
    sort_key = struct(F.round("cv_rmse", 12), "max_depth")
    best_depth = report.dropna(subset="cv_rmse").agg(
        min_by("max_depth", sort_key).alias("best")
    )
    is_best = col("max_depth").eqNullSafe(col("best"))
    return join_group_stats(report, best_depth, []).select(
        *report.columns, is_best.alias("chosen")
    )


@frees_staging
def feature_split_gains(spark: SparkSession, source: str) -> DataFrame:
    """Score each feature by the variance reduction of its best single split."""
    points = read_table(spark, source, "labelled_points")
    return find_best_single_splits(
        points.filter(inputs.IS_TRAIN).filter("label IS NOT NULL")
    )
