"""Preparing a feature table for per-country models.

Predictors are every numeric column left after removing the target, the other measure
and the identifier columns, so unknown extra numeric columns become predictors too.
Per-country tables (medians, varying predictors, gates) have one row per country and
predictor and are small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepanel.operators.quantiles import approx_medians, exact_medians
from lodgepanel.schema import ID_COLUMNS, MEASURES, TREE_EXTRA_PREDICTORS

GROUP = "country"


def linear_predictors(df: DataFrame, y: str) -> list[str]:
    """Numeric columns in table order, without the measures and identifier columns."""
    drop = {y, *MEASURES, *ID_COLUMNS}
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in drop]


def tree_predictors(df: DataFrame, y: str) -> list[str]:
    """The linear predictors plus period, unit_type and country."""
    lin = linear_predictors(df, y)
    extra = [c for c in TREE_EXTRA_PREDICTORS if c in df.columns]
    return [f.name for f in df.schema.fields if f.name in set(lin) | set(extra)]


def predictor_table(spark, df: DataFrame, y: str) -> DataFrame:
    """(family, variable) for the 'linear' and 'tree' model families."""
    rows = [("linear", v) for v in linear_predictors(df, y)] + [("tree", v) for v in tree_predictors(df, y)]
    return spark.createDataFrame(rows, "family string, variable string")


def all_present(cols: Sequence[str]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def model_rows(df: DataFrame, y: str) -> DataFrame:
    """row_id, country and the labelled / complete flags every model fits on."""
    labelled = F.col(y).isNotNull()
    return df.select(
        "row_id",
        GROUP,
        labelled.alias("labelled"),
        (labelled & all_present(linear_predictors(df, y))).alias("complete_linear"),
        (labelled & all_present(tree_predictors(df, y))).alias("complete_tree"),
    )


def country_profile(df: DataFrame, y: str) -> DataFrame:
    """Rows, labelled rows, complete labelled rows and distinct targets per country."""
    labelled = F.col(y).isNotNull()
    return df.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(labelled & all_present(linear_predictors(df, y))).alias("n_complete"),
        F.count_distinct(y).alias("n_distinct_y"),
    )


def predictor_medians(df: DataFrame, y: str, exact: bool = True) -> DataFrame:
    """(country, variable, median) over labelled rows; NULL when a variable has no value."""
    xs = linear_predictors(df, y)
    if exact:
        return exact_medians(df.where(F.col(y).isNotNull()), GROUP, xs)
    return approx_medians(df.where(F.col(y).isNotNull()), GROUP, xs)


def wide_medians(medians: DataFrame, xs: Sequence[str]) -> DataFrame:
    """One row per country with column ``_med_<x>`` per predictor."""
    return medians.groupBy(GROUP).pivot("variable", list(xs)).agg(F.first("median")).select(
        GROUP, *[F.col(x).alias(f"_med_{x}") for x in xs]
    )


def median_filled(df: DataFrame, y: str, medians: DataFrame, xs: Sequence[str] | None = None) -> DataFrame:
    """Each NULL predictor replaced by its country's median (broadcast, one row per country)."""
    xs = list(xs) if xs is not None else linear_predictors(df, y)
    wide = F.broadcast(wide_medians(medians, xs))
    joined = df.join(wide, GROUP, "left")
    return joined.withColumns({x: F.coalesce(F.col(x).cast("double"), F.col(f"_med_{x}")) for x in xs}).drop(
        *[f"_med_{x}" for x in xs]
    )


def varying_predictors(df: DataFrame, y: str) -> DataFrame:
    """(country, variable) whose labelled values are not all equal once gaps are median-filled.

    A median lies between the smallest and the largest value, so filling can't change
    whether those two differ.
    """
    xs = linear_predictors(df, y)
    vary = [F.when(F.min(x) < F.max(x), F.lit(x)) for x in xs]
    found = df.where(F.col(y).isNotNull()).groupBy(GROUP).agg(F.array_compact(F.array(*vary)).alias("_found"))
    return found.select(GROUP, F.explode("_found").alias("variable"))


def linear_gate(profile: DataFrame, varying: DataFrame, min_rows: int = 5, min_distinct: int = 2) -> DataFrame:
    """country, eligible, reason for linear models, checks in order."""
    n_vary = varying.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_nv"))
    j = profile.join(n_vary, GROUP, "left")
    reason = (
        F.when(F.col("n_labelled") < min_rows, F.lit("too_few_rows"))
        .when(F.col("n_distinct_y") < min_distinct, F.lit("constant_target"))
        .when(F.coalesce(F.col("_nv"), F.lit(0)) < 1, F.lit("no_varying_predictor"))
    )
    return j.select(GROUP, reason.isNull().alias("eligible"), reason.alias("reason"))


def tree_gate(df: DataFrame, y: str, min_labelled: int = 10, min_complete: int = 5) -> DataFrame:
    """country, eligible, reason for trees and forests."""
    labelled = F.col(y).isNotNull()
    counts = df.groupBy(GROUP).agg(
        F.count_if(labelled).alias("_nl"),
        F.count_if(labelled & all_present(tree_predictors(df, y))).alias("_nc"),
    )
    reason = F.when(F.col("_nl") < min_labelled, F.lit("too_few_labelled")).when(
        F.col("_nc") < min_complete, F.lit("too_few_complete")
    )
    return counts.select(GROUP, reason.isNull().alias("eligible"), reason.alias("reason"))


def hashed_rank(df: DataFrame, group: str, seed: int, id_col: str = "row_id", buckets_log2: int = 10) -> DataFrame:
    """Adds ``_rank`` (1-based) and ``_n``: position of each row in its group when rows
    are ordered by a seeded hash of ``id_col`` (then ``id_col``).

    The order depends only on seed and id, never on partitioning. Rows are ranked
    inside (group, hash bucket) and offset by the sizes of earlier buckets, so no task
    has to sort a whole group. Hashes don't compress, so they are computed after the shuffle.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    bucketed = df.withColumn("_bucket", F.shiftright(h, 64 - buckets_log2))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wcum = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(group)
    offsets = sizes.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_bn").over(wcum), F.lit(0)).alias("_off"),
        F.sum("_bn").over(wall).alias("_n"),
    )
    # groups x 2**buckets_log2 rows at most.
    ranked = bucketed.repartition(group, "_bucket").withColumn("_h", h).join(F.broadcast(offsets), [group, "_bucket"])
    w = Window.partitionBy(group, "_bucket").orderBy("_h", id_col)
    return ranked.withColumn("_rank", F.col("_off") + F.row_number().over(w)).drop("_h", "_bucket", "_off")


def holdout_split(rows: DataFrame, test_share: float = 0.3, seed: int = 42, keep: Sequence[str] = ()) -> DataFrame:
    """row_id, country, the columns ``keep`` and is_test: exactly ceil(test_share * n) test rows
    per country."""
    ranked = hashed_rank(rows.select("row_id", GROUP, *keep), GROUP, seed)
    n_test = F.ceil(F.col("_n") * F.lit(test_share) - F.lit(1e-9))
    return ranked.select("row_id", GROUP, *keep, (F.col("_rank") <= n_test).alias("is_test"))


def assign_folds(rows: DataFrame, folds: int = 10, seed: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """row_id, country, the columns ``keep`` and fold 1..folds; fold sizes in a country differ
    by at most one."""
    ranked = hashed_rank(rows.select("row_id", GROUP, *keep), GROUP, seed)
    return ranked.select("row_id", GROUP, *keep, (((F.col("_rank") - 1) % folds) + 1).cast("int").alias("fold"))


def n_test_rows(n: int, test_share: float = 0.3) -> int:
    """Held-out rows of a group of ``n`` rows (5, 10, 11 hold out 2, 3, 4)."""
    return math.ceil(n * test_share - 1e-9)
