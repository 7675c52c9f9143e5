"""Batch-by-batch publication of the booking-side load.

Layout under ``warehouse_dir``::

    routes/run=<r>/                         loaded routes, written by the first run
    customers/run=<r>/load_batch=<b>/       customers inserted by batch b (incl. placeholders)
    bookings/run=<r>/load_batch=<b>/        bookings inserted by batch b
    checked/<table>/run=<r>/                received rows with every rule that they fail
    audit/run=<r>/                          row accounting of each batch
    published/<b>.<r>.<routes run>          marker of batch b, written last

A run takes all batches that wait, reads their raw rows once and writes what they insert.
It then publishes them one by one in ascending order: a batch's marker makes its rows of all
three tables visible together, the first marker the routes as well. After a stop, the next run
starts at the first batch without a marker; what an unfinished run wrote stays invisible.

Rows are inserted if no published row has their key, whatever its batch number, so a batch
that arrives late adds nothing that is loaded already. Rows never change once published. One
run works on a warehouse folder at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayledger.plans.booking_load import (
    BOOKING_COLUMNS,
    CUSTOMER_COLUMNS,
    ROUTE_COLUMNS,
    LoadedTables,
    bookings_checked,
    customers_checked,
    load_batch_audit_from,
    load_bookings_from,
    load_customers_from,
    load_routes_from,
    quarantine_routes_from,
)
from wayledger.session import new_output_dir
from wayledger.sources.commits import commit, committed
from wayledger.sources.tables import RawTables

KEYS = {"routes": "route_id", "customers": "customer_id", "bookings": "booking_id"}
_TYPES = {
    "distance_km": "int", "base_fare_xaf": "decimal(18,2)", "daily_departures": "int", "signed_up_on": "date",
    "booked_ts": "timestamp_ntz", "travel_ts": "timestamp_ntz", "seats": "int", "amount_xaf": "decimal(18,2)",
    "is_placeholder": "boolean", "load_batch": "int",
}
_COLUMNS = {
    "routes": ROUTE_COLUMNS,
    "customers": [*CUSTOMER_COLUMNS, "is_placeholder", "load_batch"],
    "bookings": [*BOOKING_COLUMNS, "load_batch"],
}


def _markers(spark: SparkSession, warehouse_dir: str) -> list[tuple[int, str, str]]:
    """Batch, run and routes run of each published batch: one short name for each delivery."""
    names = (name.split(".") for name in committed(spark, os.path.join(warehouse_dir, "published")))
    return sorted((int(batch), run, routes) for batch, run, routes in names)


def published_batches(spark: SparkSession, warehouse_dir: str) -> list[int]:
    return [batch for batch, _, _ in _markers(spark, warehouse_dir)]


def _read(spark: SparkSession, warehouse_dir: str, table: str, runs: set[str]) -> DataFrame:
    """A table as written by the given runs; the schema is given, as a run may have inserted nothing."""
    schema = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in [*_COLUMNS[table], "run"])
    root = os.path.join(warehouse_dir, table)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[os.path.join(root, f"run={r}") for r in sorted(runs)])


def published_tables(spark: SparkSession, warehouse_dir: str, last_batch: int | None = None) -> dict[str, DataFrame]:
    """Routes, customers and bookings as readers see them, up to ``last_batch`` if given."""
    markers = [m for m in _markers(spark, warehouse_dir) if last_batch is None or m[0] <= last_batch]
    batch_of_run = F.concat_ws(".", "load_batch", "run")
    visible = batch_of_run.isin([f"{batch}.{run}" for batch, run, _ in markers])
    tables = {"routes": _read(spark, warehouse_dir, "routes", {routes for _, _, routes in markers})}
    for table in ("customers", "bookings"):
        tables[table] = _read(spark, warehouse_dir, table, {run for _, run, _ in markers}).where(visible)
    return {table: df.select(*_COLUMNS[table]) for table, df in tables.items()}


def published_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Row accounting of every published batch."""
    markers = _markers(spark, warehouse_dir)
    audit = spark.read.parquet(os.path.join(warehouse_dir, "audit"))
    return audit.where(F.concat_ws(".", "load_batch", "run").isin([f"{b}.{r}" for b, r, _ in markers])).drop("run")


class _WaitingBatches(LoadedTables):
    """What the batches of one run add to the published tables, each step written before the next reads it."""

    def __init__(self, raw: RawTables, waiting: DataFrame, warehouse_dir: str, run: str, routes_run: str):
        super().__init__(raw)
        self.waiting, self.warehouse_dir, self.run = waiting, warehouse_dir, run
        self.known = published_tables(raw.spark, warehouse_dir)
        if routes_run == run:
            self._write(load_routes_from(raw.routes), "routes")
            self._write(quarantine_routes_from(raw.routes), "checked/routes")
        self._routes = _read(raw.spark, warehouse_dir, "routes", {routes_run}).select(*ROUTE_COLUMNS)
        self.checked = {
            "bookings": self._write(bookings_checked(self._own(raw.bookings), self._routes), "checked/bookings"),
            "customers": self._write(customers_checked(self._own(raw.customers)), "checked/customers"),
        }
        self._bookings = self._insert("bookings", load_bookings_from(raw.bookings, self._routes, self.checked_bookings))
        received = self.checked["customers"].select(*raw.customers.columns)
        self._customers = self._insert("customers", load_customers_from(received, None, self._routes, self.checked_bookings))
        self.raw = _Received(raw, received)
        self._write(load_batch_audit_from(self), "audit")

    def _own(self, raw: DataFrame) -> DataFrame:
        return raw.join(F.broadcast(self.waiting), "load_batch", "left_semi")

    def _write(self, df: DataFrame, table: str, *partitions: str) -> DataFrame:
        path = os.path.join(self.warehouse_dir, table, f"run={self.run}")
        df.write.partitionBy(*partitions).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _insert(self, table: str, rows: DataFrame) -> DataFrame:
        new = rows.join(self.known[table].select(KEYS[table]), KEYS[table], "left_anti")
        return self._write(new.hint("rebalance", "load_batch"), table, "load_batch")

    @property
    def checked_bookings(self) -> DataFrame:
        return self.checked["bookings"]


class _Received(RawTables):
    """Raw tables of which the customers are those that one run received."""

    def __init__(self, raw: RawTables, customers: DataFrame):
        super().__init__(raw.spark, raw.data_dir, raw.fmt)
        self.customers = customers


def run_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    batches: list[int] | None = None,
    stop_after: int | None = None,
    last_batch: int | None = None,
) -> list[int]:
    """Load the batches that wait, in ascending order; return those published now.

    ``batches`` names the batches to load (default: all in the raw files), ``last_batch`` the
    last of them, and ``stop_after`` ends the run after that many, as an operator would when
    loading a backlog in slices.
    """
    raw = RawTables(spark, raw_dir)
    markers = _markers(spark, warehouse_dir)
    if batches is None:
        present = raw.customers.select("load_batch").union(raw.bookings.select("load_batch")).distinct()
        # Batch numbers: one row per monthly delivery.
        batches = [r.load_batch for r in present.collect() if r.load_batch is not None]
    done = {batch for batch, _, _ in markers}
    waiting = sorted(b for b in set(batches) - done if last_batch is None or b <= last_batch)[:stop_after]
    if not waiting:
        return []
    run = uuid.uuid4().hex
    routes_run = markers[0][2] if markers else run
    numbers = spark.createDataFrame([(b,) for b in waiting], T.StructType([T.StructField("load_batch", T.IntegerType())]))
    _WaitingBatches(raw, numbers, warehouse_dir, run, routes_run)
    for batch in waiting:
        commit(spark, os.path.join(warehouse_dir, "published"), f"{batch}.{run}.{routes_run}")
    return waiting


def published_load_state(spark: SparkSession, data_dir: str, last_batch: int = 20, warehouse_dir: str | None = None) -> DataFrame:
    """The three booking tables as readers see them once ``last_batch`` is published, in one listing.

    Loads what is missing up to that batch first. Shows what a report saw on the day of a
    given delivery.
    """
    target = warehouse_dir or new_output_dir(spark, "published_load")
    run_load(spark, data_dir, target, last_batch=last_batch)
    tables = published_tables(spark, target, last_batch)
    columns = ["load_batch", *BOOKING_COLUMNS, *CUSTOMER_COLUMNS[1:], "is_placeholder", *ROUTE_COLUMNS[1:]]

    def listed(table: str, df: DataFrame) -> DataFrame:
        own = [(F.col(c) if c in df.columns else F.lit(None)).cast(_TYPES.get(c, "string")).alias(c) for c in columns]
        return df.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), *own)

    routes, customers, bookings = (listed(table, tables[table]) for table in KEYS)
    return routes.unionByName(customers).unionByName(bookings)


def main(argv: list[str] | None = None) -> None:
    """``python -m wayledger.plans.load_job RAW_DIR WAREHOUSE_DIR [--max-batches N]``"""
    import argparse

    from wayledger.session import build_session

    parser = argparse.ArgumentParser(description="Publish the booking-side load batch by batch.")
    parser.add_argument("raw_dir")
    parser.add_argument("warehouse_dir")
    parser.add_argument("--max-batches", type=int, default=None, help="stop after this many new batches")
    args = parser.parse_args(argv)
    spark = build_session()
    published = run_load(spark, args.raw_dir, args.warehouse_dir, stop_after=args.max_batches)
    print(f"published batches: {published or 'none (already up to date)'}")


if __name__ == "__main__":
    main()
