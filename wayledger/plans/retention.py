"""Sign-up-month cohort retention, computed two independent ways.

``cohort_retention`` is the primary plan: distinct (customer, month offset) of
confirmed bookings, pivoted to offsets 1..6, joined to cohort sizes.  It avoids
six ``count(distinct ...)`` aggregates (which Spark expands into one copy of
the data per distinct expression).

``validate_retention`` recomputes the matrix by another route -- a per
customer bitmask of retained offsets aggregated with ``bit_or`` and summed per
cohort -- compares every cell with the primary plan, fails on any difference,
and writes the matrix as one CSV file with a header row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.functions.parsing import status_is
from wayledger.plans.booking_load import LOADED_TABLES_SQL as _L
from wayledger.plans.booking_load import LoadedTables, loaded
from wayledger.session import new_output_dir

OFFSETS = range(1, 7)


class RetentionMismatchError(AssertionError):
    """The two retention computations disagree."""


def _cohorts(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("signed_up_on").isNotNull()).select(
        "customer_id", F.trunc("signed_up_on", "MM").alias("cohort_month")
    )


def _offset(cohort_month, booked_ts):
    # Calendar months between the two month starts: Sep 30 -> Oct 2 is 1.
    month = F.trunc(booked_ts.cast("date"), "MM")
    return (
        (F.year(month) - F.year(cohort_month)) * 12 + (F.month(month) - F.month(cohort_month))
    )


def cohort_retention_from(tables: LoadedTables) -> DataFrame:
    cohorts = _cohorts(tables.customers)
    # One row per (customer, booking month) before the join: a customer with a
    # large share of all bookings shrinks to at most one row per month.
    confirmed = (
        tables.bookings.where(F.col("booked_ts").isNotNull() & status_is(F.col("status"), "confirmed"))
        .select("customer_id", F.trunc(F.col("booked_ts").cast("date"), "MM").alias("booked_month"))
        .distinct()
    )
    hits = (
        confirmed.join(cohorts, "customer_id")
        .select("customer_id", "cohort_month", _offset(F.col("cohort_month"), F.col("booked_month")).alias("k"))
        .where(F.col("k").between(1, 6))
        .distinct()
    )
    pivoted = hits.groupBy("cohort_month").pivot("k", list(OFFSETS)).agg(F.count(F.lit(1)))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("month_0_cohort"))
    out = sizes.join(pivoted, "cohort_month", "left")
    return out.select(
        "cohort_month",
        "month_0_cohort",
        *[F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"month_{k}_retention") for k in OFFSETS],
    ).orderBy("cohort_month")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes and confirmed-booking retention at month offsets 1..6."""
    return cohort_retention_from(loaded(spark, data_dir))


def retention_by_bitmask(tables: LoadedTables) -> DataFrame:
    """Second route: one bitmask of retained offsets per customer, then sums per cohort."""
    cohorts = _cohorts(tables.customers)
    # Months with a confirmed booking per customer (bounded per customer).
    months = (
        tables.bookings.where(F.lower(F.trim("status")) == "confirmed")
        .select("customer_id", F.date_trunc("month", "booked_ts").alias("booked_ts"))
        .where(F.col("booked_ts").isNotNull())
        .distinct()
    )
    per_customer = (
        cohorts.join(months, "customer_id", "left")
        .withColumn("k", _offset(F.col("cohort_month"), F.col("booked_ts")))
        .withColumn(
            "bit",
            F.when(F.col("k").between(1, 6), F.expr("shiftleft(1, k)")).otherwise(F.lit(0)),
        )
        .groupBy("customer_id", "cohort_month")
        .agg(F.bit_or("bit").alias("mask"))
    )
    return per_customer.groupBy(F.col("cohort_month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[
            F.sum((F.shiftright("mask", k) % 2)).cast("long").alias(f"month_{k}")
            for k in OFFSETS
        ],
    ).orderBy("signup_month")


def validate_retention_from(tables: LoadedTables, out_dir: str | None = None) -> DataFrame:
    primary = cohort_retention_from(tables)
    second = retention_by_bitmask(tables)
    aligned = primary.select(
        F.col("cohort_month").alias("signup_month"),
        F.col("month_0_cohort").alias("cohort_size"),
        *[F.col(f"month_{k}_retention").alias(f"month_{k}") for k in OFFSETS],
    )
    differing = aligned.exceptAll(second).union(second.exceptAll(aligned))
    if differing.limit(1).count() > 0:
        raise RetentionMismatchError("retention matrices differ between the two computations")
    if out_dir is not None:
        # The matrix has one row per sign-up month: a single CSV part is small.
        second.coalesce(1).write.mode("overwrite").option("header", True).csv(out_dir)
    return second


def validate_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute retention independently, fail on any difference, write it as one CSV file."""
    target = out_dir or os.path.join(new_output_dir(spark, "validate_retention"), "retention_matrix")
    validate_retention_from(loaded(spark, data_dir), target)
    return spark.read.option("header", True).schema(
        "signup_month date, cohort_size bigint, month_1 bigint, month_2 bigint, month_3 bigint, "
        "month_4 bigint, month_5 bigint, month_6 bigint"
    ).csv(target).orderBy("signup_month")


# ---------------------------------------------------------------- SQL cross-check (DuckDB)


COHORT_RETENTION_SQL = _L + """
, cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', signed_up_on) AS DATE) AS cohort_month
  FROM loaded_customers WHERE signed_up_on IS NOT NULL
), hits AS (
  SELECT DISTINCT c.cohort_month, c.customer_id,
         (year(b.booked_ts) - year(c.cohort_month)) * 12 + month(b.booked_ts) - month(c.cohort_month) AS k
  FROM cohorts c JOIN loaded_bookings b ON b.customer_id = c.customer_id
  WHERE b.booked_ts IS NOT NULL AND lower(trim(b.status)) = 'confirmed'
)
SELECT c.cohort_month, count(DISTINCT c.customer_id) AS month_0_cohort,
""" + ",\n".join(
    f"  (SELECT count(*) FROM hits h WHERE h.cohort_month = c.cohort_month AND h.k = {k}) AS month_{k}_retention"
    for k in OFFSETS
) + """
FROM cohorts c GROUP BY c.cohort_month
"""
