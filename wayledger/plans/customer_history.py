"""Customer attributes over time, which the insert-only load does not keep.

Layout under ``history_dir``::

    versions/run=<r>/      versions that start in the batches of one run
    batches/run=<r>/       numbers of those batches
    runs/<n>.<b>.<r>       marker of the n-th run, whose first batch is b; written last

A run takes all batches that are not in the history yet, in one pass. Nothing is rewritten:
a version's end is the start of the next one, found when the table is read.

A batch may arrive after higher-numbered ones. The history from that batch on is then no longer
right, so the run derives it anew, and readers ignore what earlier runs wrote for those batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import rank_within_groups, with_previous_in_group
from wayledger.plans.booking_load import CUSTOMER_COLUMNS, LOADED_TABLES_SQL, customers_checked
from wayledger.session import new_output_dir
from wayledger.sources.commits import commit, committed
from wayledger.sources.tables import RawTables

ATTRIBUTES = CUSTOMER_COLUMNS[1:]
_VERSIONS_SCHEMA = (
    "customer_id string, version int, load_batch int, home_city string, signed_up_on date, "
    "segment string, loyalty_tier string, preferred_channel string"
)


def _runs(spark: SparkSession, history_dir: str) -> list[tuple[int, int, str]]:
    """Number, first batch and name of each finished run: one for each time that batches arrived."""
    names = (name.split(".") for name in committed(spark, os.path.join(history_dir, "runs")))
    return sorted((int(number), int(first), run) for number, first, run in names)


def _visible(spark: SparkSession, history_dir: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """What the runs wrote, without the batches that a later run derived anew or from ``before`` on."""
    found = spark.createDataFrame([], schema)
    limit = before
    for _, first, run in reversed(_runs(spark, history_dir)):
        written = spark.read.schema(schema).parquet(os.path.join(history_dir, table, f"run={run}"))
        found = found.unionByName(written if limit is None else written.where(F.col("load_batch") < limit))
        limit = first if limit is None else min(first, limit)
    return found


def new_versions(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Versions that start in ``rows``, numbered on from the last ``known`` one of each customer.

    A row starts a version if it is its customer's first or differs from the row before it, by
    batch and line. Nulls equal each other and differ from any value. No customer's rows are
    gathered in one task.
    """
    attributes = F.struct(*ATTRIBUTES).alias("attributes")
    latest = known.groupBy("customer_id").agg(F.max(F.struct("version", attributes)).alias("latest"))
    latest = latest.select("customer_id", "latest.*")
    # The known version stands before all new rows, as nulls come first.
    before = [F.lit(None).cast("int").alias("load_batch"), F.lit(None).cast("long").alias("line_no")]
    carried = latest.select("customer_id", *before, "attributes")
    received = rows.select("customer_id", "load_batch", "line_no", attributes)
    order = [F.col("load_batch").asc_nulls_first(), F.col("line_no").asc_nulls_first()]
    compared = with_previous_in_group(received.unionByName(carried), "customer_id", order, ["attributes"])
    started = compared.where(F.col("load_batch").isNotNull() & ~F.col("attributes").eqNullSafe(F.col("prev_attributes")))
    numbered = rank_within_groups(started.drop("prev_attributes"), "customer_id", order, "number")
    last = latest.select(F.col("customer_id").alias("_known_id"), F.col("version").alias("_known_version"))
    version = (F.col("number") + F.coalesce("_known_version", F.lit(0))).cast("int")
    return numbered.join(last, F.col("customer_id").eqNullSafe(F.col("_known_id")), "left").select(
        "customer_id", version.alias("version"), "load_batch", "attributes.*"
    )


def extend_history(raw_customers: DataFrame, history_dir: str, last_batch: int | None = None) -> list[int]:
    """Add the batches of ``raw_customers`` that the history lacks; return their numbers.

    Batches above ``last_batch`` wait. A batch that is in the history adds nothing. If a late
    batch comes in, ``raw_customers`` must also hold the later batches that are in already.
    """
    spark = raw_customers.sparkSession
    taken = {r.load_batch for r in _visible(spark, history_dir, "batches", "load_batch int").collect()}
    # Batch numbers: one for each monthly delivery.
    present = {r.load_batch for r in raw_customers.select("load_batch").distinct().collect() if r.load_batch is not None}
    waiting = sorted(b for b in present - taken if last_batch is None or b <= last_batch)
    if not waiting:
        return []
    again = {b for b in taken if b > waiting[0]}
    if again - present:
        raise ValueError(f"Batch {waiting[0]} came late; batches {sorted(again - present)} are needed again.")
    batches = sorted(again.union(waiting))
    received = customers_checked(raw_customers.where(F.col("load_batch").isin(batches))).where(F.size("reasons") == 0)
    rows = received.withColumn("signed_up_on", F.col("signed"))
    known = _visible(spark, history_dir, "versions", _VERSIONS_SCHEMA, before=waiting[0])
    run = uuid.uuid4().hex
    new_versions(rows, known).write.parquet(os.path.join(history_dir, "versions", f"run={run}"))
    spark.createDataFrame([(b,) for b in batches], "load_batch int").write.parquet(os.path.join(history_dir, "batches", f"run={run}"))
    commit(spark, os.path.join(history_dir, "runs"), f"{len(_runs(spark, history_dir))}.{waiting[0]}.{run}")
    return waiting


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """One row for each version of a customer, with the batches that started and replaced it."""
    versions = _visible(spark, history_dir, "versions", _VERSIONS_SCHEMA)
    following = versions.select(
        F.col("customer_id").alias("_id"), (F.col("version") - 1).alias("_replaced"), F.col("load_batch").alias("valid_to_batch")
    )
    same = F.col("customer_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_replaced"))
    return versions.join(following, same, "left").select(
        "customer_id", "version", F.col("load_batch").alias("valid_from_batch"), "valid_to_batch", *ATTRIBUTES
    )


def customer_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every customer's attributes over time, after adding the batches that the history lacks.

    Shows, for example, which tier a customer had when a past booking was made. Rows that fail
    a table constraint and placeholders don't appear.
    """
    target = history_dir or new_output_dir(spark, "customer_history")
    extend_history(RawTables(spark, data_dir).customers, target)
    return read_history(spark, target)


# The same history as one DuckDB query over the raw tables.
CUSTOMER_HISTORY_SQL = LOADED_TABLES_SQL + """
, compared AS (
  SELECT *, row_number() OVER w AS place, lag(attributes) OVER w AS before
  FROM (SELECT *, [home_city, CAST(signed_up_on AS VARCHAR), segment, loyalty_tier, preferred_channel] AS attributes
        FROM c_events WHERE kind = 0)
  WINDOW w AS (PARTITION BY customer_id ORDER BY load_batch, line_no)
), started AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY place) AS version
  FROM compared WHERE place = 1 OR attributes IS DISTINCT FROM before
)
SELECT customer_id, version, load_batch AS valid_from_batch,
       lead(load_batch) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to_batch,
       home_city, signed_up_on, segment, loyalty_tier, preferred_channel
FROM started
"""
