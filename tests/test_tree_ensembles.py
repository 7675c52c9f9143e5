"""Trees over numbers and categories, on rows made up for the test."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor

from wayledger.operators import tree_ensembles
from wayledger.operators.tree_ensembles import BoostedTreesRegressor, ForestRegressor

COLUMNS = {"numberCols": ["x", "y"], "categoryCols": ["zone_idx", "kind_idx"], "labelCol": "label", "predictionCol": "found"}


def _rows(spark, zones):
    rng, rows = random.Random(5), []
    for i in range(3000):
        x, y, zone, kind = rng.randrange(20), rng.randrange(7), rng.randrange(zones), rng.choice("abc")
        rows.append((i, float(x), float(y), f"Z{zone}" if i % 50 else None, kind, 3.0 * x + (40 if zone == 1 else 0) * (kind == "b") + y * y + rng.random()))
    return spark.createDataFrame(rows, "id int, x double, y double, zone string, kind string, label double").repartition(3, "id")


def _indexer():
    return StringIndexer(inputCols=["zone", "kind"], outputCols=["zone_idx", "kind_idx"], handleInvalid="keep")


def test_boosting_equals_that_over_indicator_columns(spark):
    rows = _rows(spark, 6)
    ours = Pipeline(stages=[_indexer(), BoostedTreesRegressor(**COLUMNS, maxIter=6, maxDepth=4, stepSize=0.1)]).fit(rows)
    vector = [OneHotEncoder(inputCols=["zone_idx", "kind_idx"], outputCols=["zv", "kv"]), VectorAssembler(inputCols=["x", "y", "zv", "kv"], outputCol="features")]
    theirs = Pipeline(stages=[_indexer(), *vector, GBTRegressor(labelCol="label", maxIter=6, maxDepth=4, stepSize=0.1)]).fit(rows)
    both = theirs.transform(ours.transform(rows).drop("zone_idx", "kind_idx")).select("found", "prediction").toPandas()
    assert both.found.nunique() > 50
    assert np.allclose(both.found, both.prediction)


@pytest.mark.parametrize("regressor", [
    BoostedTreesRegressor(**COLUMNS, maxIter=12, maxDepth=4, stepSize=0.3),
    ForestRegressor(**COLUMNS, numTrees=12, maxDepth=9, minInstancesPerNode=2, seed=1),
], ids=["boosted", "forest"])
def test_saved_model_predicts_the_same(spark, tmp_path, regressor):
    rows = _rows(spark, 6)
    model = Pipeline(stages=[_indexer(), regressor]).fit(rows)
    model.write().save(str(tmp_path / "model"))
    found = model.transform(rows).select("id", "label", "found").toPandas().sort_values("id")
    again = PipelineModel.load(str(tmp_path / "model")).transform(rows).select("id", "found").toPandas().sort_values("id")
    assert (found.found.to_numpy() == again.found.to_numpy()).all()
    assert (found.label - found.found).abs().mean() < found.label.std() / 4
    # A value that the fit never saw is like none at all.
    new = spark.createDataFrame([(3.0, 2.0, "new", "b"), (3.0, 2.0, None, "b")], "x double, y double, zone string, kind string")
    assert len({r.found for r in model.transform(new).collect()}) == 1


def test_rows_take_no_more_memory_with_more_values(spark, monkeypatch):
    """Each row is held as one small number for each of its four inputs, with 5 zones and with 200."""
    seen = []

    def no_trees(blocks, inputs, *_):
        seen.append([(bins.shape[0], bins.itemsize) for bins, _ in blocks.collect()])
        return []

    monkeypatch.setattr(tree_ensembles, "grown_trees", no_trees)
    for zones in (5, 200):
        Pipeline(stages=[_indexer(), ForestRegressor(**COLUMNS, numTrees=1, seed=1)]).fit(_rows(spark, zones))
    assert {shape for blocks in seen for shape in blocks} == {(4, 1)}


def test_trees_in_several_passes_are_the_same(spark, monkeypatch):
    rows = _rows(spark, 6)
    forest = Pipeline(stages=[_indexer(), ForestRegressor(**COLUMNS, numTrees=3, maxDepth=4, seed=1)])
    found = forest.fit(rows).transform(rows).orderBy("id").toPandas().found
    monkeypatch.setattr(tree_ensembles, "SUMS_BYTES", 1)
    assert np.allclose(forest.fit(rows).transform(rows).orderBy("id").toPandas().found, found)
