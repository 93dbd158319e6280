"""Model selection, summaries and imputation errors against values computed without Spark."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lodgepanel.operators import  prepare, quantiles
from lodgepanel.plans import models, trees


def test_exact_medians_of_all_columns(spark):
    random = np.random.default_rng(4)
    made = []
    for k in range(30_000):
        # Ties around the middle, gaps, a column without values and a small group of even size.
        made.append((1 if k > 3 else 2, float(random.normal()), float(k % 3 == 0) if k % 7 else None, None, float(k)))
    table = spark.createDataFrame(made, "g int, a double, b double, c double, d double").repartition(6)
    found = {(r["g"], r["variable"]): r["median"] for r in quantiles.exact_medians(table, "g", ["a", "b", "c", "d"], accuracy=100).collect()}
    for group in (1, 2):
        for k, name in enumerate("abcd", 1):
            values = [row[k] for row in made if row[0] == group and row[k] is not None]
            assert found[group, name] == (np.median(values) if values else None), (group, name)
    plan = quantiles.exact_medians(table, "g", ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_predictor_lists_and_labelled_rows(spark):
    schema = "row_id long, unit_id long, period int, country int, unit_type int, tourists long, nights long, beds int, extra double, name string"
    rows = [(1, 1, 202001, 1, 3, 5, 6, 10, 1.0, "a"), (2, 1, 202001, 1, 3, None, 6, 10, 1.0, "b"), (3, 1, 202001, 1, 3, 5, None, None, 1.0, "c"), (4, 1, 202001, 1, None, 5, 6, 10, 1.0, None)]
    table = spark.createDataFrame(rows, schema)
    assert prepare.linear_predictors(table, "tourists") == ["beds", "extra"]
    assert prepare.tree_predictors(table, "tourists") == ["period", "country", "unit_type", "beds", "extra"]
    marked = {r["row_id"]: tuple(r)[2:] for r in prepare.model_rows(table, "tourists").collect()}
    assert marked == {1: (True, True, True), 2: (False, False, False), 3: (True, False, False), 4: (True, True, False)}


def test_studies_agree_with_their_parts(spark, sf001_dir):
    for kind, study in (("tree", trees.tree_study), ("forest", trees.forest_study)):
        reported = {r["country"]: r for r in study(spark, sf001_dir).where("measure = 'tourists'").collect()}
        scored = trees.predictions(spark, sf001_dir, "tourists", kind).toPandas()
        assert set(reported) == set(scored["country"]) and len(reported)
        for country, own in scored.groupby("country"):
            squares = ((own["y"] - own["prediction"]) ** 2).sum()
            assert reported[country]["mse"] == pytest.approx(squares / len(own), abs=0.0051)
            assert reported[country]["r2"] == pytest.approx(1 - squares / ((own["y"] - own["y"].mean()) ** 2).sum(), abs=0.00051)
    nodes = trees.tree_nodes(spark, sf001_dir, "tourists").toPandas()
    for row in trees.tree_summary(spark, sf001_dir).collect():
        own = nodes[nodes["country"] == row["country"]]
        assert (row["n_leaves"], row["depth"]) == (own["feature"].isna().sum(), own["depth"].max())
        assert row["n_leaves"] == (len(own) + 1) / 2
    study = models.linear_study(spark, sf001_dir).toPandas()
    for country, own in models.linear_predictions(spark, sf001_dir).toPandas().groupby("country"):
        error = own["y"] - own["prediction"]
        reported = study[study["country"] == country].iloc[0]
        assert np.isclose(reported["mae"], error.abs().mean()) and np.isclose(reported["rmse"], np.sqrt((error**2).mean()))
        assert np.isclose(reported["r2_pred"], np.corrcoef(own["y"], own["prediction"])[0, 1] ** 2)
