"""Training, selection and batch scoring of delivery-time models with Spark ML.

Candidates share one preprocessing pipeline: numeric features with missing
values imputed from the training data, categorical features indexed, one
indicator for each seen value (an unseen value sets none), then one of three
regressors.  The linear one reads the indicators as a one-hot vector; the trees
ask for single values of the index, which is the same without the vector.  Every fitted pipeline is saved with its preprocessing, a
run record (parameters, metrics, data version) is appended to a runs table,
and the best candidate by validation MAE is staged as the challenger.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.tree_ensembles import BoostedTreesRegressor, ForestRegressor
from wayledger.plans.accuracy import error_metrics
from wayledger.plans.deliveries import chronological_split_from, delivery_tables, prepared_deliveries_from
from wayledger.plans.paired import (
    STAT_COLUMNS, improvement, paired_overall_from, regressed_segments_from,
    segment_paired_stats_from, segment_status_from, verdict_column,
)
from wayledger.session import ensure_checkpoint_dir, new_output_dir
from wayledger.sources.tables import files_version

NUMERIC_FEATURES = [
    "distance_km", "experience_months", "hour_of_day", "raining", "congestion_index",
    "tarred_share_pct", "congestion_index_dropoff", "tarred_share_pct_dropoff",
]
CATEGORICAL_FEATURES = [
    "package_type", "pickup_zone", "vehicle", "dropoff_zone", "home_zone",
    "market_zone_dropoff", "market_zone",
]
LABEL = "actual_minutes"
# Observed times carry rare absurd values (hours instead of minutes).  Models fit
# the logarithm, where such a row pulls no harder than any other.
LOG_LABEL, LOG_PREDICTION = "log_minutes", "log_prediction"
IMPUTED, INDEXED = [f"{c}_imp" for c in NUMERIC_FEATURES], [f"{c}_idx" for c in CATEGORICAL_FEATURES]
SEED = 42
#: A fit reads its rows hundreds of times, a partition in each task.
FIT_ROWS = 100_000


def candidate_regressors() -> dict[str, object]:
    """The three candidates with fixed seeds so runs are repeatable."""
    columns = {"labelCol": LOG_LABEL, "predictionCol": LOG_PREDICTION}
    inputs = {"numberCols": IMPUTED, "categoryCols": INDEXED}
    return {
        "linear": LinearRegression(featuresCol="features", **columns, maxIter=100, regParam=0.01),
        "random_forest": ForestRegressor(**inputs, **columns, numTrees=60, maxDepth=10, minInstancesPerNode=5, seed=SEED),
        "gradient_boosting": BoostedTreesRegressor(**inputs, **columns, maxIter=60, maxDepth=5, stepSize=0.1, seed=SEED),
    }


def feature_frame(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model inputs: typed numeric features, categorical text, label, id and ``keep`` columns."""
    numeric = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES if c != "hour_of_day"}
    numeric["hour_of_day"] = F.hour("requested_at").cast("double")
    categorical = {c: F.col(c).cast("string") for c in CATEGORICAL_FEATURES}
    return df.select("delivery_id", "requested_at", F.col(LABEL).cast("double").alias(LABEL), *keep, *[
        e.alias(n) for n, e in {**numeric, **categorical}.items()
    ])


def build_pipeline(regressor: object) -> Pipeline:
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    vector = [
        # The indexer's last index stands for nulls and unseen values; dropped, it is the all-zero vector.
        OneHotEncoder(inputCols=INDEXED, outputCols=encoded, dropLast=True),
        VectorAssembler(inputCols=IMPUTED + encoded, outputCol="features"),
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, ln(1 + greatest({LABEL}, 0)) AS {LOG_LABEL} FROM __THIS__"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=IMPUTED, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=INDEXED, handleInvalid="keep"),
        *(vector if regressor.hasParam("featuresCol") else []),
        regressor,
        SQLTransformer(statement=f"SELECT *, exp({LOG_PREDICTION}) - 1 AS prediction FROM __THIS__"),
    ]
    return Pipeline(stages=stages)


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in partitions of at most about ``FIT_ROWS``, one or more for every core.

    Rows cut by time lie in a few partitions, which would grow with the table and leave cores
    without work. Tables below ``FIT_ROWS`` stay as they are.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows if count <= FIT_ROWS else rows.repartition(-(-count // (FIT_ROWS * cores)) * cores)


def _params(regressor: object) -> dict[str, str]:
    return {p.name: str(v) for p, v in regressor.extractParamMap().items() if p.name not in ("featuresCol", "labelCol", "predictionCol", "numberCols", "categoryCols")}


def history_and_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """History and holdout parts of the prepared deliveries, split once and checkpointed."""
    ensure_checkpoint_dir(spark)
    prepared = dealt_evenly(prepared_deliveries_from(delivery_tables(spark, data_dir).enriched)).checkpoint(eager=True)
    return prepared.where(F.col("split") == "history"), prepared.where(F.col("split") == "holdout")


def train_candidates_from(
    history: DataFrame, out_dir: str, data_version: str, inner_ratio: float = 0.3
) -> DataFrame:
    spark = history.sparkSession
    features = feature_frame(history)
    inner = chronological_split_from(features, inner_ratio).checkpoint(eager=True)
    # Checkpointed: each fit reads the rows several times, they are dealt once.
    labelled = dealt_evenly(inner.where((F.col("split") == "train") & F.col(LABEL).isNotNull())).checkpoint(eager=True)
    test_rows = inner.where(F.col("split") == "test")
    results = []
    runs = []
    for name, regressor in candidate_regressors().items():
        model = build_pipeline(regressor).fit(labelled)
        model.write().overwrite().save(os.path.join(out_dir, "models", name))
        # Checkpointed: the metrics read the errors several times, the model predicts once.
        errors = model.transform(test_rows).select(F.abs(F.col(LABEL) - F.col("prediction")).alias("ae")).checkpoint(eager=True)
        metrics = error_metrics(errors).first()
        row = (name, metrics["mae"], metrics["rmse"], metrics["median_ae"], metrics["pct_over_10"])
        results.append(row)
        runs.append(
            (
                uuid.uuid4().hex, name, _params(regressor),
                {k: float(metrics[k]) for k in ("mae", "rmse", "median_ae", "pct_over_10") if metrics[k] is not None},
                data_version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            )
        )
    spark.createDataFrame(
        runs,
        "run_id string, model string, params map<string,string>, metrics map<string,double>, "
        "data_version string, logged_at timestamp_ntz",
    ).write.mode("append").parquet(os.path.join(out_dir, "runs"))
    return spark.createDataFrame(
        results, "model string, mae double, rmse double, median_ae double, pct_over_10 double"
    )


def select_best_model_from(candidates: DataFrame, out_dir: str) -> DataFrame:
    """Lowest MAE (ties by name); its saved pipeline becomes the staged challenger."""
    best = candidates.orderBy(F.col("mae").asc_nulls_last(), F.col("model")).limit(1).select("model", "mae")
    name = best.first()["model"]
    PipelineModel.load(os.path.join(out_dir, "models", name)).write().overwrite().save(os.path.join(out_dir, "staged"))
    return best


def score_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(feature_frame(rows)).select("delivery_id", F.col("prediction").alias("predicted_minutes"))


class TrainingRun:
    """One training, selection and scoring cycle writing under ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None, data_version: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_output_dir(spark, "training")
        self.data_version = data_version or data_dir
        self._parts = None
        self._candidates = None
        self._best = None
        self._staged = False

    @property
    def parts(self) -> tuple[DataFrame, DataFrame]:
        if self._parts is None:
            self._parts = history_and_holdout(self.spark, self.data_dir)
        return self._parts

    def train(self) -> DataFrame:
        if self._candidates is None:
            self._candidates = train_candidates_from(self.parts[0], self.out_dir, self.data_version)
        return self._candidates

    def select(self) -> DataFrame:
        if self._best is None:
            self._best = select_best_model_from(self.train(), self.out_dir)
            self._staged = True
        return self._best

    def staged_model(self) -> PipelineModel:
        """The staged challenger of ``out_dir``; trained and staged first if there is none."""
        path = os.path.join(self.out_dir, "staged")
        if not self._staged:
            try:
                return PipelineModel.load(path)
            except (AnalysisException, Py4JJavaError):
                self.select()
        return PipelineModel.load(path)

    def score_holdout(self) -> DataFrame:
        return score_with(self.staged_model(), self.parts[1])


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> TrainingRun:
    """The session's training run for ``data_dir``: one set of fitted candidates
    and one staged challenger shared by selection, scoring and evaluation.
    An explicit ``out_dir`` names its own run (and its staged model)."""
    if out_dir is not None:
        return TrainingRun(spark, data_dir, out_dir)
    key = (spark.sparkContext.applicationId, data_dir, *files_version(spark, data_dir, "deliveries", "riders", "zones"))
    if key not in _RUNS:
        _RUNS[key] = TrainingRun(spark, data_dir)
    return _RUNS[key]


def train_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None, data_version: str | None = None) -> DataFrame:
    """Fit the three candidates on history and report inner-test accuracy."""
    if data_version is not None:
        return TrainingRun(spark, data_dir, out_dir, data_version).train()
    return training_run(spark, data_dir, out_dir).train()


def select_best_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train (once per run), then stage the candidate with the lowest validation MAE."""
    return training_run(spark, data_dir, out_dir).select()


def score_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every holdout delivery with the staged challenger."""
    return training_run(spark, data_dir, out_dir).score_holdout()


def evaluate_challenger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the holdout with the staged model, run the paired test, verdict and segment analysis.

    Writes the segment table and a readable text report next to the model.
    """
    run = training_run(spark, data_dir, out_dir)
    holdout = run.parts[1]
    # Score the holdout rows in place: a delivery may appear on several
    # prepared rows, so joining scores back by id would multiply them.
    scored = run.staged_model().transform(feature_frame(holdout, keep=("predicted_minutes_v1",)))
    pairs = (
        scored.withColumn("challenger_minutes", F.col("prediction"))
        .withColumn("d", improvement(LABEL, "predicted_minutes_v1", "challenger_minutes"))
        .where(F.col("d").isNotNull())
        .select("d", "distance_km", "requested_at", "package_type", F.col("raining").cast("int").alias("raining"), "pickup_zone")
        .checkpoint(eager=True)
    )
    overall = paired_overall_from(pairs).select(*STAT_COLUMNS, verdict_column().alias("verdict"))
    status = segment_status_from(segment_paired_stats_from(pairs))
    status.write.mode("overwrite").parquet(os.path.join(run.out_dir, "segments"))
    segments = spark.read.parquet(os.path.join(run.out_dir, "segments"))
    head = overall.first()
    regressed = regressed_segments_from(segments).collect()
    lines = [
        "Challenger evaluation on the holdout",
        f"pairs: {head['sample_size']}",
        f"mean improvement (min): {head['mean_improvement_minutes']}",
        f"p-value: {head['p_value']}",
        f"95% interval: [{head['ci_lower']}, {head['ci_upper']}]",
        f"verdict: {head['verdict']}",
        f"regressed segments: {len(regressed)}",
        *[f"  {r['dimension']}={r['segment_value']}: n={r['sample_size']}, mean={r['mean_improvement_minutes']}" for r in regressed],
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(run.out_dir, "report")
    )
    return overall.select(
        "sample_size", "mean_improvement_minutes", "p_value", "ci_lower", "ci_upper", "verdict"
    )
