"""Jobs that apply, inspect and prune the stored regression tree and forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, size, struct, transform

from starcast.functions.arrays import array_sum, majority_vote
from starcast.functions.errors import rmse
from starcast.operators.trees.analysis import gini_importance, prune
from starcast.operators.trees.routing import TreeRouter
from starcast.plans import inputs
from starcast.sources.versions import publish_table
from starcast.staging import frees_staging, stage


def _read_labelled_split(spark: SparkSession, source: str, split: str) -> DataFrame:
    return (
        inputs.labelled_points(spark, source).filter(split).filter("label IS NOT NULL")
    )


def saved_tree_predict(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict and store a real-valued rating for every vector with the stored regression tree."""
    router = TreeRouter(inputs.read_tree_nodes(spark, source, "tree", model))
    routed = router.route(inputs.labelled_points(spark, source))
    predictions = routed.select("point_id", inline("leaves")).select(
        "point_id",
        col("node_id").alias("leaf_id"),
        "n_splits",
        col("prediction").alias("predicted"),
    )
    return publish_table(predictions, output, "predictions")


def saved_forest_predict(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict and store a rating class for every vector by majority vote of the stored forest."""
    forest = inputs.read_tree_nodes(spark, source, "forest", model)
    votes = col("leaves.prediction")
    predictions = (
        TreeRouter(forest)
        .predict_vote(inputs.labelled_points(spark, source))
        .select(
            "point_id",
            "predicted",
            "n_votes",
            (array_sum(votes) / size(votes)).alias("mean_vote"),
        )
    )
    return publish_table(predictions, output, "predictions")


def forest_size_curve(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Report test error by number of trees, to help choose the forest size."""
    forest = inputs.read_tree_nodes(spark, source, "forest", model)
    cumulative_predictions = transform(
        "leaves.tree_no",
        lambda tree_no, i: struct(
            tree_no.alias("tree_no"),
            majority_vote(F.slice("votes", 1, i + 1))["value"].alias("predicted"),
        ),
    )
    return (
        TreeRouter(forest)
        .route(_read_labelled_split(spark, source, inputs.IS_TEST))
        .withColumn("votes", col("leaves.prediction"))
        .select("label", inline(cumulative_predictions))
        .groupBy("tree_no")
        .agg(
            count("*").alias("n"),
            rmse(actual="label").alias("rmse"),
            avg((col("predicted") == col("label")).cast("double")).alias("accuracy"),
        )
    )


@frees_staging
def forest_feature_importance(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute the stored forest's Gini feature importance on the current training set."""
    forest = inputs.read_tree_nodes(spark, source, "forest", model)
    return gini_importance(_read_labelled_split(spark, source, inputs.IS_TRAIN), forest)


@frees_staging
def prune_saved_tree(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Prune the stored tree's splits that do not reduce error on the current training set."""
    tree = inputs.read_tree_nodes(spark, source, "tree", model)
    pruned_tree = stage(
        prune(_read_labelled_split(spark, source, inputs.IS_TRAIN), tree)
    )
    publish_table(pruned_tree.select(tree.columns), output, "nodes")
    return pruned_tree.select("node_id", "is_leaf", "n", "own_error", "kept_error")
