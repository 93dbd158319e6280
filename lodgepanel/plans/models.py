"""Per-country model jobs on a measure's feature table: predictor lists, gates, medians,
seeded splits and folds, LASSO selection, OLS refits, scoring and errors.

The feature table and the small per-country tables derived from it (medians, varying
predictors, selections, coefficients) are written once per application, so the chain
of jobs reads each of them instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.operators import linear, metrics, prepare
from lodgepanel.plans.features import FOLD_SEED, N_FOLDS, features, folded_features
from lodgepanel.workspace import one_listing, source_key, stage_table

SPLIT_SEED = 42
TEST_SHARE = 0.3


def _key(spark: SparkSession, data_dir: str, y: str) -> tuple:
    return (source_key(spark, data_dir), y)


def numeric_predictors(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """(family, variable) for the linear and tree models of measure ``y``."""
    return prepare.predictor_table(spark, features(spark, data_dir, y), y)


def model_rows(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Labelled and complete flags per feature row."""
    return prepare.model_rows(features(spark, data_dir, y), y)


def country_profile(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """The counts that gate model fitting, per country."""
    return prepare.country_profile(features(spark, data_dir, y), y)


def medians(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Exact median of each linear predictor per country over labelled rows."""
    return stage_table(
        spark, ("medians",) + _key(spark, data_dir, y), lambda: prepare.predictor_medians(features(spark, data_dir, y), y)
    )


def approx_medians(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Approximate median of each linear predictor per country over labelled rows."""
    return prepare.predictor_medians(features(spark, data_dir, y), y, exact=False)


def varying(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """(country, variable) still varying after median filling."""
    return stage_table(
        spark,
        ("varying",) + _key(spark, data_dir, y),
        lambda: prepare.varying_predictors(features(spark, data_dir, y), y),
    )


def linear_gate(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """country, eligible, reason for linear models."""
    return prepare.linear_gate(country_profile(spark, data_dir, y), varying(spark, data_dir, y))


def tree_gate(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """country, eligible, reason for trees and forests."""
    return prepare.tree_gate(features(spark, data_dir, y), y)


def _eligible(gate: DataFrame) -> DataFrame:
    # One row per country.
    return F.broadcast(gate.where("eligible").select(prepare.GROUP))


def complete_rows(table: DataFrame, y: str) -> DataFrame:
    """The labelled rows of ``table`` without gaps in the predictors of trees."""
    return table.where(F.col(y).isNotNull() & prepare.all_present(prepare.tree_predictors(table, y)))


@one_listing
def holdout(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """row_id, country, is_test over complete labelled rows of tree-eligible countries."""
    return holdout_by_unit(spark, data_dir, y).drop("unit_id")


def holdout_by_unit(spark: SparkSession, data_dir: str, y: str) -> DataFrame:
    """``holdout`` with the establishment of each row. Written once."""

    def build() -> DataFrame:
        rows = complete_rows(features(spark, data_dir, y), y)
        rows = rows.join(_eligible(tree_gate(spark, data_dir, y)), prepare.GROUP, "left_semi")
        return prepare.holdout_split(rows, TEST_SHARE, SPLIT_SEED, keep=["unit_id"])

    return stage_table(spark, ("holdout",) + _key(spark, data_dir, y), build)


@one_listing
def folds(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """row_id, country, fold over labelled rows of linear-eligible countries."""
    return eligible_rows(spark, data_dir, y, folded_features(spark, data_dir, y)).select("row_id", prepare.GROUP, "fold")


def eligible_rows(spark: SparkSession, data_dir: str, y: str, table: DataFrame) -> DataFrame:
    """The labelled rows of ``table`` in countries that get linear models."""
    return table.where(F.col(y).isNotNull()).join(_eligible(linear_gate(spark, data_dir, y)), prepare.GROUP, "left_semi")


def _lasso_inputs(spark: SparkSession, data_dir: str, y: str):
    xs = prepare.linear_predictors(features(spark, data_dir, y), y)
    labelled = eligible_rows(spark, data_dir, y, folded_features(spark, data_dir, y))
    filled = prepare.median_filled(labelled, y, medians(spark, data_dir, y), xs)
    mask = linear.use_mask(varying(spark, data_dir, y), xs)
    return filled, xs, mask


@one_listing
def lasso_fixed_penalty(spark: SparkSession, data_dir: str, y: str = "tourists", fraction: float = 0.5) -> DataFrame:
    """LASSO coefficients per eligible country at ``fraction`` of the largest penalty."""
    filled, xs, mask = _lasso_inputs(spark, data_dir, y)
    return linear.lasso_at_fraction(linear.moments(filled, xs, y), mask, xs, fraction)


@one_listing
def lasso_selection(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Predictors with a non-zero coefficient at the cross-validated penalty, per country:
    country, variable, coefficient, lambda."""

    def build() -> DataFrame:
        filled, xs, mask = _lasso_inputs(spark, data_dir, y)
        per_fold = linear.moments(filled, xs, y, part="fold")
        fit = linear.lasso_cv(per_fold, mask, xs)
        return fit.where(F.col("variable") != linear.INTERCEPT)

    return stage_table(spark, ("lasso_cv",) + _key(spark, data_dir, y), build)


def _ols_fit(spark: SparkSession, data_dir: str, y: str) -> DataFrame:
    """The per-country OLS fit table, written once."""
    selection = lasso_selection(spark, data_dir, y).select("country", "variable")

    def build() -> DataFrame:
        xs = sorted(r[0] for r in selection.select("variable").distinct().collect())
        return linear.ols_fit(features(spark, data_dir, y), y, selection, xs)

    return stage_table(spark, ("ols_fit",) + _key(spark, data_dir, y), build)


@one_listing
def ols_coefficients(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """OLS estimate, standard error, t and p per country and term."""
    fit = _ols_fit(spark, data_dir, y)
    return stage_table(spark, ("ols_coef",) + _key(spark, data_dir, y), lambda: linear.ols_coefficient_table(fit))


@one_listing
def ols_fit_summary(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Residual quantiles, sigma, R squared, adjusted R squared and F per country."""
    fit = _ols_fit(spark, data_dir, y)
    selection = lasso_selection(spark, data_dir, y).select("country", "variable")
    return stage_table(
        spark,
        ("ols_summary",) + _key(spark, data_dir, y),
        lambda: linear.ols_summary(features(spark, data_dir, y), y, selection, fit),
    )


@one_listing
def linear_predictions(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """Every labelled row of a modelled country scored after median filling."""
    feat = features(spark, data_dir, y)
    coef = ols_coefficients(spark, data_dir, y)
    labelled = feat.where(F.col(y).isNotNull()).join(
        F.broadcast(coef.select("country").distinct()), "country", "left_semi"
    )
    scored = linear.linear_score(labelled, coef, medians(spark, data_dir, y))
    return scored.select("row_id", "country", F.col(y).cast("double").alias("y"), "prediction")


@one_listing
def linear_errors(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """In-sample MAE, RMSE and squared correlation per country."""
    return metrics.linear_errors(linear_predictions(spark, data_dir, y))


@one_listing
def linear_study(spark: SparkSession, data_dir: str, y: str = "tourists") -> DataFrame:
    """The linear study in one table: per country and term the LASSO selection, the OLS
    coefficient with its test, and the country's in-sample errors."""
    coef = ols_coefficients(spark, data_dir, y)
    sel = lasso_selection(spark, data_dir, y).select(
        "country", "variable", F.col("coefficient").alias("lasso_coefficient"), F.col("lambda").alias("lasso_lambda")
    )
    errs = linear_errors(spark, data_dir, y)
    return (
        coef.join(sel, ["country", "variable"], "left")
        .join(errs, "country", "left")
        .select(F.lit(y).alias("measure"), "*")
    )


@one_listing
def linear_study_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear study for tourists and nights."""
    return linear_study(spark, data_dir, "tourists").unionByName(linear_study(spark, data_dir, "nights"))
