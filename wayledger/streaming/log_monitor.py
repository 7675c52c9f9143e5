"""Streaming dashboard: per-model traffic counts and approximate latency percentiles.

A streaming aggregation keeps, per model version, the decision count and a
quantile sketch of latency in the state store (bounded per model, whatever the
traffic).  After every micro-batch the complete aggregate is written -- with
shares computed over all models -- as the batch's snapshot of the dashboard.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.plans.service_log import parse_log_lines
from wayledger.session import new_output_dir
from wayledger.streaming.common import run_available, stream_table, table_source, write_batch_partition

SKETCH_ACCURACY = 10_000
# The sketch answers rank ceil(p * n) - 1; the dashboard reports rank
# floor(p * n).  They differ only when p * n is whole, so each probability is
# raised by a hair: exact for small models, within the sketch error for large.
PERCENTILES = [0.5 + 1e-9, 0.95 + 1e-9, 0.99 + 1e-9]
DASHBOARD_COLUMNS = ["model_version", "predictions", "share_pct", "latency_p50", "latency_p95", "latency_p99"]


def log_monitor_stream(log_lines: DataFrame, out_dir: str):
    """Attach the dashboard aggregation and its snapshot sink to a stream of log lines."""
    routing = parse_log_lines(log_lines).where(F.col("kind") == "routing").select(
        F.coalesce(F.col("model_version"), F.lit("unknown")).alias("model_version"),
        F.coalesce(F.col("latency_ms"), F.lit(0.0)).alias("latency_ms"),
    )
    current = routing.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.percentile_approx("latency_ms", PERCENTILES, SKETCH_ACCURACY).alias("_q"),
    )
    snapshots = os.path.join(out_dir, "snapshots")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete aggregate has one row per model: the share is over a tiny table.
        total = batch.agg(F.sum("predictions").alias("_t"))
        board = batch.crossJoin(F.broadcast(total)).select(
            "model_version", "predictions",
            (F.lit(100.0) * F.col("predictions") / F.col("_t")).alias("share_pct"),
            F.col("_q")[0].alias("latency_p50"), F.col("_q")[1].alias("latency_p95"),
            F.col("_q")[2].alias("latency_p99"),
        )
        write_batch_partition(board, snapshots, batch_id)

    return (
        current.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    snaps = spark.read.parquet(os.path.join(out_dir, "snapshots"))
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id").select(*DASHBOARD_COLUMNS)


def stream_log_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, text: bool = False
) -> DataFrame:
    """Run the dashboard over the service-log stream until caught up; return the latest snapshot.

    With ``text``, ``source`` is a folder that log files arrive in, as the service wrote them.
    """
    target = out_dir or new_output_dir(spark, "stream_log_monitor")
    if text:
        lines = spark.readStream.text(source).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    else:
        lines = stream_table(spark, source or table_source(data_dir, "service_log"), "service_log")
    run_available(log_monitor_stream(lines, target))
    return latest_snapshot(spark, target)
