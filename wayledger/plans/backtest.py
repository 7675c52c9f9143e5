"""Backtest of refitting: would a delivery-time model have gained from being refitted each quarter?"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.plans.deliveries import PREPARED_COLUMNS, delivery_tables
from wayledger.plans.training import LABEL, build_pipeline, candidate_regressors, dealt_evenly, feature_frame
from wayledger.session import new_output_dir

#: Quarters that the first model, the one never refitted, learns from.
FIRST_QUARTERS = 2
_FITS_SCHEMA = "first_quarter date, last_quarter date, n_rows long, mae double, model_path string"
_RESULT_SCHEMA = "quarter date, n_rows long, incumbent_mae double, retrained_mae double, frozen_mae double"


def retraining_backtest_from(prepared: DataFrame, out_dir: str, model: str = "gradient_boosting") -> DataFrame:
    """Compare, quarter by quarter, a refitted model, one never refitted and the incumbent.

    Each quarter from the third on is predicted by a model fitted on all earlier quarters and
    by that of the first two. Imputed values and encoded categories belong to the fit, so a
    category that appears later is unknown to it. Every fit is added to the table ``fits`` of
    ``out_dir`` with its period, rows, mean error on them and saved pipeline.
    """
    spark = prepared.sparkSession
    frame = feature_frame(prepared.where("requested_at is not null"), keep=("predicted_minutes_v1",))
    rows_dir = os.path.join(out_dir, "rows")
    frame.withColumn("quarter", F.to_date(F.date_trunc("quarter", "requested_at"))).write.partitionBy("quarter").parquet(rows_dir)
    rows = spark.read.parquet(rows_dir)
    # One row for each three months.
    quarters = [r.quarter for r in rows.select("quarter").distinct().orderBy("quarter").collect()]

    def error(prediction: str) -> Column:
        return F.avg(F.abs(F.col(LABEL) - F.col(prediction)))

    def fitted(last: int) -> PipelineModel:
        """The model of all quarters before number ``last``."""
        known = rows.where((F.col("quarter") < quarters[last]) & F.col(LABEL).isNotNull())
        found = build_pipeline(candidate_regressors()[model]).fit(dealt_evenly(known))
        path = os.path.join(out_dir, "models", f"before-{quarters[last]}")
        found.write().overwrite().save(path)
        count, mae = found.transform(known).agg(F.count("*"), error("prediction")).first()
        fit = [(quarters[0], quarters[last - 1], count, mae, path)]
        spark.createDataFrame(fit, _FITS_SCHEMA).write.mode("append").parquet(os.path.join(out_dir, "fits"))
        return found

    results, frozen = [], None
    for number in range(FIRST_QUARTERS, len(quarters)):
        retrained = fitted(number)
        frozen = frozen or retrained
        scored = rows.where((F.col("quarter") == quarters[number]) & F.col(LABEL).isNotNull() & F.col("predicted_minutes_v1").isNotNull())
        measures = retrained.transform(scored).agg(F.count("*"), error("predicted_minutes_v1"), error("prediction")).first()
        if measures[0]:
            results.append((quarters[number], *measures, frozen.transform(scored).agg(error("prediction")).first()[0]))
    return spark.createDataFrame(results, _RESULT_SCHEMA)


def retraining_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The backtest over all prepared deliveries."""
    prepared = delivery_tables(spark, data_dir).enriched.select(*PREPARED_COLUMNS)
    return retraining_backtest_from(prepared, out_dir or new_output_dir(spark, "retraining_backtest"))
