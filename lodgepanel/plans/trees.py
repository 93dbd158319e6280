"""Tree and forest jobs: seeded 70/30 holdout per country, one model per country,
holdout errors, tree shape and node table, forest importances.

Fitted models are kept for the lifetime of the application, keyed by data folder and
measure, so predictions, node tables, summaries and importances share one fit.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgepanel.operators import metrics, prepare, trees
from lodgepanel.operators.features import attach_by_unit
from lodgepanel.plans.features import features
from lodgepanel.plans.models import complete_rows, holdout_by_unit, tree_gate
from lodgepanel.workspace import one_listing, source_key, stage_table

_LOCK = threading.Lock()
_MODELS: dict[tuple, dict] = {}


def _split_rows(spark: SparkSession, data_dir: str, y: str):
    """Training and held-out rows, stored once with a folder per country; the predictors."""
    feat = features(spark, data_dir, y)
    xs = prepare.tree_predictors(feat, y)

    def build() -> DataFrame:
        split = holdout_by_unit(spark, data_dir, y).select("unit_id", "row_id", "is_test")
        used = complete_rows(feat, y).select(*dict.fromkeys(["row_id", "unit_id", y, *xs]))
        return attach_by_unit(used, [(split, "row_id")]).where(F.col("is_test").isNotNull())

    rows = stage_table(spark, ("split_rows", source_key(spark, data_dir), y), build, partition_by=(prepare.GROUP,))
    return rows, xs


def _eligible_countries(spark: SparkSession, data_dir: str, y: str) -> list[int]:
    # At most one row per country of the feature table.
    return sorted(r[0] for r in tree_gate(spark, data_dir, y).where("eligible").select("country").collect())


def fitted(spark: SparkSession, data_dir: str, y: str, kind: str) -> tuple[dict, list[str]]:
    """Per-country models of ``kind`` ('tree' or 'forest') and their predictor names."""
    key = (spark.sparkContext.applicationId, source_key(spark, data_dir), y, kind)
    rows, xs = _split_rows(spark, data_dir, y)
    with _LOCK:
        models = _MODELS.get(key)
    if models is None:
        make = (
            (lambda: trees.tree_estimator(**trees.TREE_PARAMS))
            if kind == "tree"
            else (lambda: trees.forest_estimator(**trees.FOREST_PARAMS))
        )
        train = rows.where(~F.col("is_test"))
        models = trees.fit_by_country(train, y, xs, _eligible_countries(spark, data_dir, y), make)
        with _LOCK:
            _MODELS[key] = models
    return models, xs


def predictions(spark: SparkSession, data_dir: str, y: str, kind: str) -> DataFrame:
    """row_id, country, y, prediction on the held-out rows."""
    models, xs = fitted(spark, data_dir, y, kind)
    rows, _ = _split_rows(spark, data_dir, y)
    out = trees.predict_by_country(rows.where(F.col("is_test")), y, xs, models)
    if out is None:
        return spark.createDataFrame([], "row_id long, country int, y double, prediction double")
    return out


@one_listing
def tree_predictions(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Held-out rows scored by their country's depth-5 regression tree."""
    return predictions(spark, data_dir, y, "tree")


@one_listing
def forest_predictions(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Held-out rows scored by their country's 100-tree forest."""
    return predictions(spark, data_dir, y, "forest")


@one_listing
def holdout_errors(spark: SparkSession, data_dir: str, y: str = "tourists", kind: str = "tree") -> DataFrame:
    """Holdout MSE and R squared per country."""
    return metrics.holdout_errors(predictions(spark, data_dir, y, kind))


@one_listing
def tree_nodes(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """One row per node of each country's tree."""
    models, xs = fitted(spark, data_dir, y, "tree")
    return trees.node_table(spark, models, xs)


@one_listing
def tree_summary(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Leaves, depth, rounded holdout MSE and R squared per country, with the settings."""
    nodes = tree_nodes(spark, data_dir, y)
    shape = nodes.groupBy("country").agg(
        F.count_if(F.col("feature").isNull()).cast("int").alias("n_leaves"),
        F.max("depth").cast("int").alias("depth"),
    )
    errs = metrics.rounded_errors(holdout_errors(spark, data_dir, y, "tree"))
    return shape.join(errs.select("country", "mse", "r2"), "country", "left").select(
        "country",
        "n_leaves",
        "depth",
        "mse",
        "r2",
        F.lit(trees.TREE_PARAMS["max_depth"]).alias("max_depth"),
        F.lit(trees.TREE_PARAMS["seed"]).alias("seed"),
    )


@one_listing
def forest_importances(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Normalised impurity importance of every predictor in each country's forest."""
    models, xs = fitted(spark, data_dir, y, "forest")
    return trees.importance_table(spark, models, xs)


@one_listing
def top_forest_features(spark: SparkSession, data_dir: str, y: str = "tourists", k: int = 10) -> DataFrame:
    """The ``k`` most important forest predictors per country."""
    imp = forest_importances(spark, data_dir, y)
    w = Window.partitionBy("country").orderBy(F.desc("importance"), F.asc("variable"))
    return (
        imp.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "variable", "importance")
    )


@one_listing
def forest_summary(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Rounded holdout MSE and R squared per country, with the forest settings."""
    errs = metrics.rounded_errors(holdout_errors(spark, data_dir, y, "forest"))
    return errs.select(
        "country",
        "mse",
        "r2",
        F.lit(trees.FOREST_PARAMS["n_trees"]).alias("n_trees"),
        F.lit(trees.FOREST_PARAMS["max_depth"]).alias("max_depth"),
        F.lit(trees.FOREST_PARAMS["seed"]).alias("seed"),
    )


@one_listing
def tree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both measures: per country the tree's shape, holdout errors and root split."""
    out = None
    for y in ("tourists", "nights"):
        root = tree_nodes(spark, data_dir, y).where(F.col("node_id") == 0).select(
            "country", F.col("feature").alias("root_feature"), F.col("threshold").alias("root_threshold"),
            F.col("n_rows").alias("n_train"),
        )
        errs = holdout_errors(spark, data_dir, y, "tree").select("country", "n_test")
        part = tree_summary(spark, data_dir, y).join(root, "country").join(errs, "country", "left")
        part = part.select(F.lit(y).alias("measure"), "*")
        out = part if out is None else out.unionByName(part)
    return out


@one_listing
def forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both measures: per country the forest's holdout errors and its top ten predictors."""
    out = None
    for y in ("tourists", "nights"):
        top = top_forest_features(spark, data_dir, y).groupBy("country").agg(
            F.array_sort(F.collect_list(F.struct("rank", "variable"))).alias("_top")
        ).select("country", F.transform("_top", lambda s: s["variable"]).alias("top_features"))
        part = forest_summary(spark, data_dir, y).join(top, "country", "left").select(F.lit(y).alias("measure"), "*")
        out = part if out is None else out.unionByName(part)
    return out
