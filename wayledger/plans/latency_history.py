"""Daily latency summaries from which percentiles over any span of days are answered.

A summary is a quantile sketch of one model's day. Sketches merge, so a month's percentiles
come from thirty small rows, and the log itself can be archived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.plans.service_log import parsed_log, routing_records
from wayledger.session import new_output_dir

#: Sketch size: its rank error stays far below one percent.
SKETCH_SIZE = 2_000
#: Wanted is the value at position floor(n * p), counted from 0. The sketch gives the one before
#: it when n * p is whole, hence the hair more.
PROBABILITIES = {"p50": 0.50 + 2e-6, "p95": 0.95 + 2e-6, "p99": 0.99 + 2e-6}


def daily_latency(log: DataFrame) -> DataFrame:
    """One summary for each model and day: rows and a sketch of their latencies."""
    rows = routing_records(log).where("event_ts is not null").select(
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
        F.floor(F.col("event_ts") / 86400).alias("day"),
        F.coalesce("latency_ms", F.lit(0.0)).alias("latency_ms"),
    )
    return rows.groupBy("model_version", "day").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("latency_ms", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def latency_over_days(summaries: DataFrame, span: int = 7) -> DataFrame:
    """For each model and day the percentiles of that day and the ``span - 1`` days before it."""
    days = summaries.select("model_version", "day")
    covered = summaries.select("model_version", F.explode(F.sequence("day", F.col("day") + span - 1)).alias("day"), "n", "sketch")
    merged = covered.join(days, ["model_version", "day"]).groupBy("model_version", "day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    percentiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PROBABILITIES.items()]
    return merged.select("model_version", "day", "n", *percentiles)


def latency_history(spark: SparkSession, data_dir: str, span: int = 7, out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries of the service log, and answer every span of days from them."""
    path = os.path.join(out_dir or new_output_dir(spark, "latency_history"), "days")
    daily_latency(parsed_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return latency_over_days(spark.read.parquet(path), span)
