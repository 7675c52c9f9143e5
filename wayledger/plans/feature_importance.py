"""Shows which inputs of the delivery-time model gained or lost importance lately."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import with_global_position
from wayledger.plans.deliveries import chronological_split_from
from wayledger.plans.training import (
    CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SEED, build_pipeline, candidate_regressors, dealt_evenly, feature_frame,
    history_and_holdout,
)
from wayledger.session import new_output_dir

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
_FITS_SCHEMA = "part string, first_request timestamp_ntz, last_request timestamp_ntz, n_rows long, n_judged long, mae double, model_path string"


def with_exchanged_features(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Each row as it is (``exchanged`` null) and once for each feature with another row's value in it.

    The rows stand in a random circle and each takes the value of the next, so every value is
    used exactly once. One circle serves all features.
    """
    placed = with_global_position(rows, [F.xxhash64(F.lit(seed), "delivery_id")], "place", total_col="n")
    following = placed.select(
        F.pmod(F.col("place") - 1, F.col("n")).alias("place"), F.struct(*FEATURES).alias("next")
    )
    copies = placed.join(following, "place").withColumn("exchanged", F.explode(F.array(F.lit(None), *map(F.lit, FEATURES))))
    kept = [c for c in rows.columns if c not in FEATURES]
    return copies.select(
        "exchanged", *kept, *[F.when(F.col("exchanged") == f, F.col(f"next.{f}")).otherwise(F.col(f)).alias(f) for f in FEATURES]
    )


def importances(part: DataFrame, name: str, out_dir: str, model: str = "gradient_boosting", inner_ratio: float = 0.3) -> dict[str, float | None]:
    """Growth of the mean absolute error, in minutes, when a feature's values are exchanged.

    The model is fitted on the earlier rows of ``part`` and judged on the later ``inner_ratio``.
    The fit is saved, and added to the table ``fits`` of ``out_dir`` with its period, rows and
    error. All importances are null if there are no labelled rows to fit or to judge.
    """
    spark = part.sparkSession
    rows_dir = os.path.join(out_dir, "rows", name)
    chronological_split_from(feature_frame(part), inner_ratio).where(F.col(LABEL).isNotNull()).write.parquet(rows_dir)
    rows = spark.read.parquet(rows_dir)
    known, judged = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test").drop("split")
    period = known.agg(F.min("requested_at"), F.max("requested_at"), F.count("*")).first()
    if not period[2] or judged.isEmpty():
        return dict.fromkeys(FEATURES)
    fitted = build_pipeline(candidate_regressors()[model]).fit(dealt_evenly(known))
    path = os.path.join(out_dir, "models", name)
    fitted.write().save(path)
    errors = fitted.transform(with_exchanged_features(judged)).groupBy("exchanged").agg(
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae"), F.count("*").alias("n")
    )
    # One row for each feature, and one for the rows as they are.
    found = {r.exchanged: r for r in errors.collect()}
    fit = [(name, *period, found[None].n, found[None].mae, path)]
    spark.createDataFrame(fit, _FITS_SCHEMA).write.mode("append").parquet(os.path.join(out_dir, "fits"))
    return {f: found[f].mae - found[None].mae for f in FEATURES}


def _ranks(values: dict[str, float | None]) -> dict[str, int]:
    order = sorted(values, key=lambda f: (values[f] is None, -(values[f] or 0.0), f))
    return {f: rank for rank, f in enumerate(order, 1)}


def feature_importance_shift_from(history: DataFrame, holdout: DataFrame, out_dir: str, model: str = "gradient_boosting") -> DataFrame:
    """Importance and rank of each feature in a model of ``history`` and in one of ``holdout``."""
    before, after = importances(history, "history", out_dir, model), importances(holdout, "holdout", out_dir, model)
    rank_before, rank_after = _ranks(before), _ranks(after)
    return history.sparkSession.createDataFrame(
        [(f, before[f], after[f], rank_before[f], rank_after[f]) for f in FEATURES],
        "feature string, importance_before double, importance_after double, rank_before int, rank_after int",
    )


def feature_importance_shift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the delivery-time model on recent deliveries and show how the inputs' importance moved.

    The step to take when inputs have drifted: it tells whether the model relies on them.
    """
    history, holdout = history_and_holdout(spark, data_dir)
    return feature_importance_shift_from(history, holdout, out_dir or new_output_dir(spark, "feature_importance"))
