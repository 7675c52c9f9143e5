"""Streaming rollback watch over the service log.

Each micro-batch's new outcomes get their places in ``line_no`` order, one verdict each, by
the same distributed steps as the batch ``rollback_alerts``, so the result equals it whatever
the split into micro-batches. From one micro-batch to the next only the last 100 outcomes
and their places are carried over. Verdicts and carried outcomes go to partitions named after
the batch id, overwritten on replay, so a restart neither loses nor repeats a verdict.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayledger.operators.ordering import with_global_position
from wayledger.plans.service_log import CHALLENGER_VERSION, ROLLBACK_WINDOW, parse_log_lines, rollback_verdicts
from wayledger.session import new_output_dir
from wayledger.streaming.common import run_available, stream_table, table_source, write_batch_partition

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("records_so_far", T.LongType()),
        T.StructField("mae_last_100", T.DoubleType()),
        T.StructField("rollback_triggered", T.BooleanType()),
        T.StructField("message", T.StringType()),
    ]
)
CARRIED_SCHEMA = "line_no long, absolute_error double, _pos long, batch_id int"


def rollback_stream(log_lines: DataFrame, out_dir: str):
    """Attach the rollback watch and its ``foreachBatch`` sink to a stream of log lines."""
    alerts_dir = os.path.join(out_dir, "alerts")
    carried_dir = os.path.join(out_dir, "carried")
    outcomes = parse_log_lines(log_lines).where(
        (F.col("kind") == "ground_truth")
        & (F.col("model_version") == CHALLENGER_VERSION)
        & F.col("absolute_error").isNotNull()
    ).select("line_no", "absolute_error")

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = with_global_position(batch, [F.col("line_no").asc()], pos_col="_pos")
        seen = 0
        if batch_id:
            carried = batch.sparkSession.read.schema(CARRIED_SCHEMA).parquet(carried_dir)
            carried = carried.where(F.col("batch_id") == batch_id - 1).drop("batch_id")
            seen = carried.agg(F.coalesce(F.max("_pos") + 1, F.lit(0))).first()[0]
            placed = placed.withColumn("_pos", F.col("_pos") + seen).unionByName(carried)
        verdicts = rollback_verdicts(placed).where(F.col("records_so_far") > seen)
        write_batch_partition(verdicts, alerts_dir, batch_id)
        write_batch_partition(placed.orderBy(F.col("_pos").desc()).limit(ROLLBACK_WINDOW), carried_dir, batch_id)

    return (
        outcomes.writeStream.outputMode("append")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )


def stream_rollback_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Run the rollback watch over the service-log stream until caught up; return the alerts."""
    target = out_dir or new_output_dir(spark, "stream_rollback_monitor")
    lines = stream_table(spark, source or table_source(data_dir, "service_log"), "service_log")
    run_available(rollback_stream(lines, target))
    return spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(target, "alerts")).select(*ALERT_SCHEMA.names)
