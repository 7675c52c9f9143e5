"""Prediction accuracy of the incumbent rule and the shadow-scored challengers.

Segment metrics use one pass for all five dimensions: each row is expanded to
one (dimension, segment_value) pair per non-null dimension and aggregated once,
instead of five separate group-by jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.percentiles import medians, values_at_ranks
from wayledger.plans.deliveries import CLEAN_DELIVERIES_CTE, delivery_tables, holdout_deliveries
from wayledger.sources.tables import RawTables

INCUMBENT_VERSION = "incumbent_v1.4.2"


def incumbent_minutes(distance_km: Column, raining: Column) -> Column:
    """Incumbent rule: 10 + 3.5 km, x1.25 when raining, rounded to 2 decimals (missing -> 0)."""
    base = F.lit(10.0) + F.lit(3.5) * F.coalesce(distance_km, F.lit(0.0))
    wet = F.coalesce(raining, F.lit(0)) == 1
    value = F.when(wet, base * 1.25).otherwise(base)
    return F.round(value.cast("decimal(20,6)"), 2).cast("double")


def distance_bucket(distance_km: Column) -> Column:
    return F.floor(distance_km / 5).cast("double")


def segment_dimensions(df: DataFrame) -> dict[str, Column]:
    """The five evaluation dimensions as segment-value text."""
    return {
        "distance_bucket": distance_bucket(F.col("distance_km")).cast("string"),
        "hour_of_day": F.hour("requested_at").cast("string"),
        "package_type": F.col("package_type"),
        "raining": F.col("raining").cast("string"),
        "pickup_zone": F.col("pickup_zone"),
    }


def explode_segments(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, dimension) with a non-null segment value."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), value.alias("segment_value")) for name, value in segment_dimensions(df).items()]
    )
    return (
        df.select(*keep, F.explode(pairs).alias("_seg"))
        .select(*keep, "_seg.dimension", "_seg.segment_value")
        .where(F.col("segment_value").isNotNull())
    )


def error_metrics(errors: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per group of the absolute errors ``ae``: n_rows, MAE, RMSE, median AE and % of rows with AE > 10.

    The median comes from ranks over all values, so no task holds a whole group.
    """
    ae, n = F.col("ae"), F.count(F.lit(1))
    sums = errors.groupBy(*groups).agg(
        n.alias("n_rows"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(ae * ae)).alias("rmse"),
        (F.lit(100.0) * F.count_if(ae > 10) / n).alias("pct_over_10"),
    )
    middle = medians(errors, groups, "ae", "median_ae").withColumnsRenamed({g: f"_m_{g}" for g in groups})
    same = F.lit(True)  # without groups both sides have one row
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_m_{g}"))
    return sums.join(middle, same, "left").select(*groups, "n_rows", "mae", "rmse", "median_ae", "pct_over_10")


def _abs_error(actual: str = "actual_minutes", predicted: str = "predicted_minutes_v1") -> Column:
    return F.abs(F.col(actual) - F.col(predicted))


def overall_metrics_from(df: DataFrame, actual: str = "actual_minutes", predicted: str = "predicted_minutes_v1") -> DataFrame:
    return error_metrics(df.select(_abs_error(actual, predicted).alias("ae")))


def segment_metrics_from(df: DataFrame) -> DataFrame:
    seg = explode_segments(df.withColumn("ae", _abs_error()), ["ae"])
    return error_metrics(seg, ["dimension", "segment_value"])


def incumbent_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incumbent rule's prediction for each clean delivery."""
    clean = delivery_tables(spark, data_dir).clean
    return clean.select("delivery_id", incumbent_minutes(F.col("distance_km"), F.col("raining")).alias("prediction_minutes"))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, median AE and % over 10 min of the incumbent over all clean deliveries."""
    return overall_metrics_from(delivery_tables(spark, data_dir).clean)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incumbent metrics per segment of the five evaluation dimensions."""
    return segment_metrics_from(delivery_tables(spark, data_dir).clean)


def approx_segment_error_quantiles_from(clean: DataFrame) -> DataFrame:
    """Median and 90th percentile as values of the segment itself, by rank."""
    seg = explode_segments(clean.withColumn("ae", _abs_error()), ["ae"])
    ranks = {
        "approx_median_ae": lambda n: F.floor((n - 1) * 0.5),
        "approx_p90_ae": lambda n: F.floor((n - 1) * 0.9),
    }
    found = values_at_ranks(seg, ["dimension", "segment_value"], "ae", ranks)
    return found.withColumnRenamed("n", "n_values")


def approx_segment_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of incumbent absolute error per segment."""
    return approx_segment_error_quantiles_from(delivery_tables(spark, data_dir).clean)


# ---------------------------------------------------------------- challengers


def latest_scores(shadow: DataFrame, model_version: str | None = None) -> DataFrame:
    """Latest score per (delivery, model): largest scored_at, then largest prediction."""
    if model_version is not None:
        shadow = shadow.where(F.col("model_version") == model_version)
    best = F.max(F.struct("scored_at", "predicted_minutes")).alias("_b")
    return shadow.groupBy("delivery_id", "model_version").agg(best).select(
        "delivery_id", "model_version", F.col("_b.predicted_minutes").alias("predicted_minutes")
    )


def model_comparison_metrics_from(clean: DataFrame, shadow: DataFrame) -> DataFrame:
    holdout = holdout_deliveries(clean).select("delivery_id", "actual_minutes", "predicted_minutes_v1")
    incumbent = holdout.where(F.col("predicted_minutes_v1").isNotNull()).select(
        F.lit(INCUMBENT_VERSION).alias("model_version"), "actual_minutes",
        F.col("predicted_minutes_v1").alias("predicted_minutes"),
    )
    challengers = (
        latest_scores(shadow)
        .where(F.col("predicted_minutes").isNotNull())
        .join(holdout.select("delivery_id", "actual_minutes"), "delivery_id")
        .select("model_version", "actual_minutes", "predicted_minutes")
    )
    both = incumbent.unionByName(challengers)
    errors = both.select("model_version", _abs_error("actual_minutes", "predicted_minutes").alias("ae"))
    return error_metrics(errors, ["model_version"])


def model_comparison_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incumbent and each shadow challenger measured on the same holdout deliveries."""
    raw = RawTables(spark, data_dir)
    return model_comparison_metrics_from(delivery_tables(spark, data_dir).clean, raw.shadow_scores)


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

_METRICS_SQL = """count(*) AS n_rows, avg(ae) AS mae, sqrt(avg(ae * ae)) AS rmse, median(ae) AS median_ae,
       100.0 * count(*) FILTER (WHERE ae > 10) / count(*) AS pct_over_10"""

INCUMBENT_PREDICTION_SQL = CLEAN_DELIVERIES_CTE + """
SELECT delivery_id,
       CAST(round(CAST((10 + 3.5 * coalesce(distance_km, 0)) * CASE WHEN coalesce(raining, 0) = 1 THEN 1.25 ELSE 1 END
                       AS DECIMAL(20,6)), 2) AS DOUBLE) AS prediction_minutes
FROM clean
"""
OVERALL_METRICS_SQL = CLEAN_DELIVERIES_CTE + f"""
SELECT {_METRICS_SQL} FROM (SELECT abs(actual_minutes - predicted_minutes_v1) AS ae FROM clean)
"""
_SEGMENTS_SQL = """
, seg AS (
  SELECT 'distance_bucket' AS dimension, CAST(CAST(floor(distance_km / 5) AS DOUBLE) AS VARCHAR) AS segment_value, ae FROM e
  UNION ALL SELECT 'hour_of_day', CAST(hour(requested_at) AS VARCHAR), ae FROM e
  UNION ALL SELECT 'package_type', package_type, ae FROM e
  UNION ALL SELECT 'raining', CAST(raining AS VARCHAR), ae FROM e
  UNION ALL SELECT 'pickup_zone', pickup_zone, ae FROM e
)
"""
SEGMENT_METRICS_SQL = CLEAN_DELIVERIES_CTE + """
, e AS (SELECT *, abs(actual_minutes - predicted_minutes_v1) AS ae FROM clean)
""" + _SEGMENTS_SQL + f"""
SELECT dimension, segment_value, {_METRICS_SQL}
FROM seg WHERE segment_value IS NOT NULL GROUP BY dimension, segment_value
"""
MODEL_COMPARISON_METRICS_SQL = CLEAN_DELIVERIES_CTE + f"""
, holdout AS (SELECT * FROM split WHERE split = 'test')
, latest AS (
  SELECT delivery_id, model_version, predicted_minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, model_version
                                 ORDER BY scored_at DESC, predicted_minutes DESC NULLS LAST) AS rn
    FROM shadow_scores) WHERE rn = 1
)
, pairs AS (
  SELECT 'incumbent_v1.4.2' AS model_version, abs(actual_minutes - predicted_minutes_v1) AS ae
  FROM holdout WHERE predicted_minutes_v1 IS NOT NULL
  UNION ALL
  SELECT l.model_version, abs(h.actual_minutes - l.predicted_minutes)
  FROM holdout h JOIN latest l ON h.delivery_id = l.delivery_id WHERE l.predicted_minutes IS NOT NULL
)
SELECT model_version, {_METRICS_SQL} FROM pairs GROUP BY model_version
"""
