"""Streaming routing: one decision per new delivery, appended as requests arrive.

The ids decided so far are stored in hash buckets. Each micro-batch is reduced to the
row with the smallest ``line_no`` of each ``delivery_id``; rows whose id an earlier
micro-batch decided are dropped, and the rest are cleaned, routed and
written -- with their audit lines -- into a partition named after the batch
id, overwritten on replay, so a restart resumes from the checkpoint without
losing or repeating a decision.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.plans.accuracy import latest_scores
from wayledger.plans.deliveries import clean_deliveries_from, dedupe_deliveries_from
from wayledger.plans.routing import CHALLENGER_VERSION, DECISION_COLUMNS, decide, routing_audit_lines
from wayledger.session import new_output_dir
from wayledger.sources.tables import RawTables
from wayledger.streaming.common import run_available, stream_table, table_source, write_batch_partition
from wayledger.streaming.seen_ids import SeenIds

DECISION_SCHEMA = (
    "delivery_id string, routed_to_challenger boolean, model_version string, prediction_minutes double, routing_reason string"
)


def route_stream(
    spark: SparkSession,
    requests: DataFrame,
    shadow_scores: DataFrame,
    out_dir: str,
    breaker_open: bool = False,
    challenger_available: bool = True,
):
    """Attach the routing ``foreachBatch`` sink to a stream of raw delivery rows."""
    decisions_dir = os.path.join(out_dir, "decisions")
    audit_dir = os.path.join(out_dir, "audit")
    scores = latest_scores(shadow_scores, CHALLENGER_VERSION)
    seen = SeenIds(spark, os.path.join(out_dir, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = dedupe_deliveries_from(batch).persist()
        fresh = clean_deliveries_from(seen.unseen(first, "delivery_id", batch_id))
        requests_now = fresh.select("delivery_id", "requested_at", "distance_km", "raining")
        decisions = decide(requests_now, scores, breaker_open, challenger_available)
        write_batch_partition(decisions, decisions_dir, batch_id)
        written = spark.read.schema(f"{DECISION_SCHEMA}, batch_id int").parquet(decisions_dir)
        written = written.where(F.col("batch_id") == batch_id).drop("batch_id")
        seen.add(written, "delivery_id", batch_id)
        write_batch_partition(routing_audit_lines(written, requests_now), audit_dir, batch_id, fmt="text")
        first.unpersist()

    return (
        requests.writeStream.outputMode("append")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )


def stream_route_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Route the delivery stream until caught up; return the decision table."""
    target = out_dir or new_output_dir(spark, "stream_route_requests")
    requests = stream_table(spark, source or table_source(data_dir, "deliveries"), "deliveries")
    run_available(route_stream(spark, requests, RawTables(spark, data_dir).shadow_scores, target))
    return spark.read.schema(DECISION_SCHEMA).parquet(os.path.join(target, "decisions")).select(*DECISION_COLUMNS)
