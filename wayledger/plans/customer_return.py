"""Predicts which customers will make a confirmed booking in the next three months.

The model learns from the past: for several earlier cut-off days it sees what was known about
each customer on that day, and who booked in the three months after it. All of these end by the
day of the prediction, so no later booking takes part in the fit or the estimate.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.functions.parsing import status_is
from wayledger.plans.booking_load import loaded
from wayledger.session import new_output_dir

CUTOFF = dt.date(2025, 10, 1)
WINDOW_MONTHS = 3
#: Earlier cut-off days to learn from, three months apart.
PAST_CUTOFFS = 5
#: Days after which a booking counts half, for each of the activity measures.
HALF_LIVES = [30, 90, 365]
CATEGORIES = ["segment", "loyalty_tier", "preferred_channel"]
_MEASURES = [*[f"{kind}_{days}" for kind in ("confirmed", "others") for days in HALF_LIVES], "idle", "tenure", "monthly"]
_FITS_SCHEMA = (
    "model string, params map<string,string>, first_cutoff date, last_cutoff date, cutoff date, n_rows long, "
    "metrics map<string,double>, model_path string"
)


def customer_snapshots(customers: DataFrame, bookings: DataFrame, days: DataFrame) -> DataFrame:
    """What is known about each customer on each ``cutoff`` of ``days``, and whether they ``returned`` after it.

    One row for each customer who signed up before the day, also without bookings. Activity sums
    all earlier bookings, each weighing less the older it is; ``idle`` is the time since the last.
    """
    end = F.add_months("cutoff", WINDOW_MONTHS)
    # A few rows per booking, summed up before anything moves.
    booked_on = F.col("booked_ts").cast("date")
    seen = bookings.select("customer_id", booked_on.alias("booked_on"), status_is(F.col("status"), "confirmed").alias("confirmed"))
    seen = seen.join(F.broadcast(days), F.col("booked_on") < end)
    age = F.datediff("cutoff", "booked_on")
    confirmed = F.coalesce("confirmed", F.lit(False))

    def activity(condition, half_life: int):
        return F.sum(F.when((age > 0) & condition, F.pow(F.lit(0.5), age / half_life)).otherwise(0.0))

    past = seen.groupBy("customer_id", "cutoff").agg(
        *[activity(confirmed, d).alias(f"confirmed_{d}") for d in HALF_LIVES],
        *[activity(~confirmed, d).alias(f"others_{d}") for d in HALF_LIVES],
        F.min(F.when(age > 0, age)).alias("idle"),
        F.count_if(age > 0).alias("n_bookings"),
        F.bool_or((age <= 0) & confirmed).alias("returned"),
    )
    known = customers.select("customer_id", "signed_up_on", *CATEGORIES).join(F.broadcast(days), F.col("signed_up_on") < F.col("cutoff"))
    tenure = F.datediff("cutoff", "signed_up_on")
    scaled = {c: F.log1p(F.coalesce(c, F.lit(0.0))) for c in _MEASURES[: 2 * len(HALF_LIVES)]}
    scaled |= {
        # Without any booking, a customer has been idle since signing up.
        "idle": F.log1p(F.coalesce("idle", tenure).cast("double")),
        "tenure": F.log1p(tenure.cast("double")),
        "monthly": F.log1p(30.0 * F.coalesce("n_bookings", F.lit(0)) / (tenure + 30)),
    }
    return known.join(past, ["customer_id", "cutoff"], "left").select(
        "customer_id", "cutoff", *CATEGORIES, *[value.alias(name) for name, value in scaled.items()],
        F.coalesce("returned", F.lit(False)).alias("returned"),
    )


def _pipeline() -> Pipeline:
    indexed, encoded = [f"{c}_idx" for c in CATEGORIES], [f"{c}_vec" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        # Nulls and values that the fit never saw share the last column, so a category may also be null throughout.
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=_MEASURES + encoded, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.01, maxIter=50),
    ])


def _fit_return_model(past: DataFrame, out_dir: str, cutoff: dt.date) -> PipelineModel | None:
    """Fit on all past cut-off days, and record how well a fit on the earlier ones predicted the last.

    None if there is no customer to learn from.
    """
    labelled = past.withColumn("label", F.col("returned").cast("double"))
    first, last, n_rows = labelled.agg(F.min("cutoff"), F.max("cutoff"), F.count("*")).first()
    if not n_rows:
        return None
    metrics = {"share_returned": labelled.agg(F.avg("label")).first()[0]}
    earlier, latest = labelled.where(F.col("cutoff") < last), labelled.where(F.col("cutoff") == last)
    if first < last and latest.select("label").distinct().count() == 2:
        metrics["auc_last_cutoff"] = BinaryClassificationEvaluator().evaluate(_pipeline().fit(earlier).transform(latest))
    model = _pipeline().fit(labelled)
    path = os.path.join(out_dir, "model")
    model.write().save(path)
    params = {p.name: str(v) for p, v in model.stages[-1].extractParamMap().items()}
    fit = [("logistic_regression", params, first, last, cutoff, n_rows, metrics, path)]
    past.sparkSession.createDataFrame(fit, _FITS_SCHEMA).write.parquet(os.path.join(out_dir, "fits"))
    return model


def customer_return_from(customers: DataFrame, bookings: DataFrame, out_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Probability that each customer returns within three months of ``cutoff``, and whether they did.

    Customers without a sign-up date before that day are left out. The fitted pipeline is saved
    as ``model`` in ``out_dir``, its parameters, period, rows and metrics as ``fits``. With nobody
    to learn from, every probability is one half.
    """
    spark = customers.sparkSession
    start = F.lit(cutoff)
    months = (-WINDOW_MONTHS * F.col("id")).cast("int")
    past_days = spark.range(1, PAST_CUTOFFS + 1).select(F.add_months(start, months).alias("cutoff"))
    rows_dir = os.path.join(out_dir, "snapshots")
    before = bookings.where(F.col("booked_ts") < start)
    customer_snapshots(customers, before, past_days).write.parquet(rows_dir)
    model = _fit_return_model(spark.read.parquet(rows_dir), out_dir, cutoff)
    current = customer_snapshots(customers, bookings, spark.range(1).select(start.alias("cutoff")))
    if model is None:
        return current.select("customer_id", F.lit(0.5).alias("return_probability"), "returned")
    probability = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(current).select("customer_id", probability, "returned")


def predict_customer_return(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Who will book again within three months of ``cutoff``, next to what happened."""
    tables = loaded(spark, data_dir)
    return customer_return_from(tables.customers, tables.bookings, out_dir or new_output_dir(spark, "customer_return"), cutoff)
