import os

import pytest
from pyspark.sql import functions as F

from wayledger.plans import backtest, feature_importance, training
from wayledger.plans.deliveries import PREPARED_COLUMNS, chronological_split_from, delivery_tables


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training"))
    return training.TrainingRun(spark, os.path.join(data_root, "sf0.01"), out, data_version="test-v1")


def test_candidates_beat_incumbent_on_inner_test_rows(spark, run):
    candidates = {r.model: r for r in run.train().collect()}
    assert set(candidates) == {"linear", "random_forest", "gradient_boosting"}
    inner = chronological_split_from(training.feature_frame(run.parts[0], keep=("predicted_minutes_v1",)), 0.3)
    incumbent_mae = (
        inner.where(F.col("split") == "test")
        .agg(F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes_v1"))))
        .first()[0]
    )
    assert candidates["random_forest"].mae < incumbent_mae
    assert candidates["gradient_boosting"].mae < incumbent_mae
    runs = spark.read.parquet(os.path.join(run.out_dir, "runs"))
    assert runs.count() == 3 and {r.data_version for r in runs.collect()} == {"test-v1"}


class _Fitted(Exception):
    """Ends a job where its first fit begins."""


JOBS = {
    training: lambda rows, out: training.train_candidates_from(rows, out, "v"),
    backtest: backtest.retraining_backtest_from,
    feature_importance: lambda rows, out: feature_importance.importances(rows, "history", out),
}


@pytest.mark.parametrize("module", JOBS, ids=lambda m: m.__name__.split(".")[-1])
def test_partitions_of_a_fit_do_not_grow_with_the_table(spark, sf_small, tmp_path, monkeypatch, module):
    class Pipeline:
        def fit(self, rows):
            raise _Fitted(rows.rdd.glom().map(len).collect())

    monkeypatch.setattr(module, "build_pipeline", lambda regressor: Pipeline())
    monkeypatch.setattr(training, "FIT_ROWS", 20)
    prepared = delivery_tables(spark, sf_small).enriched.select(*PREPARED_COLUMNS).coalesce(1)
    with pytest.raises(_Fitted) as found:
        JOBS[module](prepared, str(tmp_path))
    sizes = found.value.args[0]
    assert sum(sizes) > 80 and max(sizes) < 40
