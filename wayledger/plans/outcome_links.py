"""Finds the request behind each logged outcome.

Outcome records name no request, so their distance, hour and rain are unknown. Both records hold
the model version and the prediction, though, and an outcome follows its request within hours.

All requests that may belong to an outcome are counted and compared without pairing them up:
requests and outcomes are put into one order of time per model version and prediction, where
running counts tell how many requests lie in an outcome's period and where the last run of equal
values began. A very common prediction is split by time, so no task holds all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayledger.plans.service_log import PARSED_LOG_CTE, outcome_records_of, parsed_log, routing_records

#: Longest time from a request to its outcome, in seconds.
LONGEST_WAIT = 10_800
REQUEST_VALUES = ["distance_km", "hour_of_day", "raining"]
_BEGIN, _REQUEST, _END = 0, 1, 2  # order of records of one moment


def linked_outcomes(log: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """Each outcome with the number of requests it may belong to and the values they all share.

    A candidate has the outcome's model version and prediction and was made at most
    ``longest_wait`` seconds before it. A value is null if the candidates differ in it, if one of
    them lacks it, or without candidates. Null versions, predictions and times match nothing.
    """
    period = F.floor(F.col("event_ts") / longest_wait)
    requests = routing_records(log).dropna(subset=["model_version", "prediction_minutes", "event_ts"]).select(
        "model_version", F.col("prediction_minutes").alias("prediction"), F.col("event_ts").alias("at"),
        F.lit(_REQUEST).alias("kind"), *REQUEST_VALUES,
        # An outcome's candidates lie in its own period or in the one before.
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    outcomes = outcome_records_of(log).select(
        "line_no", "absolute_error", "model_version", F.col("predicted_minutes").alias("prediction"),
        # Outcomes without a time match nothing; they are spread over periods that no request has.
        F.coalesce(period, -1 - F.pmod("line_no", F.lit(1024))).alias("period"),
        F.explode(F.array(
            F.struct((F.col("event_ts") - longest_wait).alias("at"), F.lit(_BEGIN).alias("kind")),
            F.struct(F.col("event_ts").alias("at"), F.lit(_END).alias("kind")),
        )).alias("edge"),
    ).select("*", "edge.*").drop("edge")

    in_time = Window.partitionBy("model_version", "prediction", "period").orderBy("at", "kind")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    is_request = F.col("kind") == _REQUEST
    rows = outcomes.unionByName(requests, allowMissingColumns=True).withColumn("n", F.count_if(is_request).over(so_far))
    for c in REQUEST_VALUES:
        # In a struct, a request without the value still counts as one.
        held = F.when(is_request, F.struct(F.col(c).alias("v")))
        rows = rows.withColumns({f"_{c}": F.last(held, True).over(so_far), f"_{c}_before": F.last(held, True).over(before)})
    for c in REQUEST_VALUES:
        begins = is_request & ~F.col(f"_{c}").eqNullSafe(F.col(f"_{c}_before"))
        rows = rows.withColumn(f"_{c}_since", F.max(F.when(begins, F.col("n"))).over(so_far))

    ends = F.struct("n", *[F.struct(F.col(f"_{c}.v").alias("v"), F.col(f"_{c}_since").alias("since")).alias(c) for c in REQUEST_VALUES])
    linked = rows.where(~is_request).groupBy("line_no").agg(
        F.first("model_version").alias("model_version"),
        F.first("absolute_error").alias("absolute_error"),
        F.max(F.when(F.col("kind") == _BEGIN, F.col("n"))).alias("earlier"),
        F.first(F.when(F.col("kind") == _END, ends), True).alias("end"),
    )
    candidates = F.col("end.n") - F.col("earlier")
    shared = [
        F.when((candidates > 0) & (F.col(f"end.{c}.since") <= F.col("earlier") + 1), F.col(f"end.{c}.v")).alias(c)
        for c in REQUEST_VALUES
    ]
    return linked.select("line_no", "model_version", "absolute_error", candidates.alias("candidates"), *shared)


def link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of the service log with distance, hour and rain of the request behind them."""
    return linked_outcomes(parsed_log(spark, data_dir))


LINK_OUTCOMES_SQL = PARSED_LOG_CTE + """
SELECT g.line_no, any_value(g.model_version) AS model_version, any_value(g.absolute_error) AS absolute_error,
       count(r.line_no) AS candidates,
       CASE WHEN count(r.distance_km) = count(r.line_no) AND min(r.distance_km) = max(r.distance_km)
            THEN min(r.distance_km) END AS distance_km,
       CASE WHEN count(r.hour_of_day) = count(r.line_no) AND min(r.hour_of_day) = max(r.hour_of_day)
            THEN min(r.hour_of_day) END AS hour_of_day,
       CASE WHEN count(r.raining) = count(r.line_no) AND min(r.raining) = max(r.raining) THEN min(r.raining) END AS raining
FROM g LEFT JOIN r ON r.model_version = g.model_version AND r.prediction_minutes = g.predicted_minutes
  AND r.event_ts BETWEEN g.event_ts - 10800 AND g.event_ts
GROUP BY g.line_no
"""
