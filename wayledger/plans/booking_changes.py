"""Finds what the insert-only load ignored: later rows of a booking that changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.plans.booking_load import loaded

COMPARED = ["amount_xaf", "booked_ts", "channel", "customer_id", "route_id", "seats", "status", "travel_ts"]


def missed_changes_from(checked: DataFrame) -> DataFrame:
    """Bookings whose latest valid row differs from the loaded one, the first valid row.

    ``checked`` holds all received rows, parsed, with the rules that each fails (``reasons``).
    Both versions come from one aggregation. Nulls are equal to each other and differ from
    every value; a change that was later reversed is none.
    """
    parsed = {"amount_xaf": "amount", "booked_ts": "booked", "travel_ts": "travel"}
    version = F.struct("load_batch", "line_no", *[F.col(parsed.get(c, c)).alias(c) for c in COMPARED])
    both = checked.where(F.size("reasons") == 0).groupBy("booking_id").agg(
        F.min(version).alias("loaded"), F.max(version).alias("latest")
    )
    changed = [F.when(~F.col(f"loaded.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in COMPARED]
    return both.withColumn("changed_columns", F.array_compact(F.array(*changed))).where(F.size("changed_columns") > 0).select(
        "booking_id",
        F.col("loaded.load_batch").alias("loaded_batch"),
        F.col("latest.load_batch").alias("latest_batch"),
        "changed_columns",
        F.col("loaded.status").alias("loaded_status"),
        F.col("latest.status").alias("latest_status"),
        F.col("loaded.amount_xaf").alias("loaded_amount_xaf"),
        F.col("latest.amount_xaf").alias("latest_amount_xaf"),
    )


def missed_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded bookings that a later file row changed, such as cancellations."""
    return missed_changes_from(loaded(spark, data_dir).checked_bookings)
