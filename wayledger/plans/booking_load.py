"""Validation and insert-if-absent load of the booking-side tables.

Load semantics (monthly batches, ascending ``load_batch``, rows by ``line_no``):

* a row failing a table constraint is quarantined with every rule it fails;
* a valid row is inserted only when its key is not loaded yet -- existing rows
  are never updated;
* after a batch's customer rows, every customer of that batch's accepted
  bookings that is still unknown gets a placeholder ('UNKNOWN' attributes, no
  sign-up date), so revenue history is never lost.

Because inserts never update, the final state of any prefix of batches is
"the first valid row per key in (load_batch, kind, line_no) order".  The
functions here compute that state in one aggregation per table; the
batch-by-batch job that publishes it incrementally lives in ``load_job``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.functions.parsing import parse_money, with_timestamp
from wayledger.operators.relational import failed_rules, keep_first
from wayledger.session import new_output_dir
from wayledger.sources.tables import RawTables, files_version

ROUTE_COLUMNS = [
    "route_id", "agency", "origin_city", "destination_city", "distance_km",
    "base_fare_xaf", "vehicle_class", "daily_departures",
]
CUSTOMER_COLUMNS = [
    "customer_id", "home_city", "signed_up_on", "segment", "loyalty_tier", "preferred_channel",
]
BOOKING_COLUMNS = [
    "booking_id", "customer_id", "route_id", "booked_ts", "travel_ts", "seats",
    "amount_xaf", "channel", "status",
]
PLACEHOLDER_TEXT = "UNKNOWN"


def _longer(col: str, limit: int):
    return F.length(F.col(col)) > limit


# ---------------------------------------------------------------- routes


def route_rules(raw_routes: DataFrame) -> DataFrame:
    """Raw routes with the parsed fare and one boolean column per constraint."""
    fare, fare_bad = parse_money(F.col("base_fare_xaf"))
    return raw_routes.withColumns({"fare": fare, "fare_bad": fare_bad})


def _route_load_rules(df: DataFrame) -> dict:
    return {
        "length_route_id": _longer("route_id", 6),
        "not_null_agency": F.col("agency").isNull(),
        "length_agency": _longer("agency", 30),
        "length_origin_city": _longer("origin_city", 20),
        "length_destination_city": _longer("destination_city", 20),
        "length_vehicle_class": _longer("vehicle_class", 10),
        "check_distance_km": F.col("distance_km") <= 0,
        "check_base_fare_xaf": F.col("fare") < 0,
        "check_daily_departures": F.col("daily_departures") < 0,
        "check_different_cities": F.col("origin_city") == F.col("destination_city"),
        "bad_base_fare_xaf": F.col("fare_bad"),
    }


def routes_checked(raw_routes: DataFrame) -> DataFrame:
    """Every raw route row with ``reasons`` (sorted failed rules, empty when valid)."""
    df = route_rules(raw_routes)
    return df.withColumn("reasons", failed_rules(_route_load_rules(df)))


def load_routes_from(raw_routes: DataFrame) -> DataFrame:
    """The routes table: first valid row per route_id in line_no order, text as given."""
    valid = routes_checked(raw_routes).where(F.size("reasons") == 0)
    valid = valid.select(
        "route_id", "line_no", *[c for c in ROUTE_COLUMNS if c not in ("route_id", "base_fare_xaf")],
        F.col("fare").alias("base_fare_xaf"),
    )
    return keep_first(valid, ["route_id"], ["line_no"]).select(*ROUTE_COLUMNS)


def quarantine_routes_from(raw_routes: DataFrame) -> DataFrame:
    return routes_checked(raw_routes).where(F.size("reasons") > 0).select(
        "line_no", "route_id", "reasons"
    )


# ---------------------------------------------------------------- bookings


def booking_rules(raw_bookings: DataFrame) -> DataFrame:
    """Raw bookings with parsed times and amount plus their bad-text flags."""
    amount, amount_bad = parse_money(F.col("amount_xaf"))
    df = with_timestamp(raw_bookings, "booked_ts", "booked", "booked_bad")
    df = with_timestamp(df, "travel_ts", "travel", "travel_bad")
    return df.withColumns({"amount": amount, "amount_bad": amount_bad})


def bookings_checked(raw_bookings: DataFrame, loaded_routes: DataFrame) -> DataFrame:
    """Every raw booking row with ``reasons`` for the load (route must be a loaded route).

    ``loaded_routes`` may carry a broadcast hint (see ``LoadedTables.routes``);
    without one the planner chooses the join by its own size estimate.
    """
    known = loaded_routes.select("route_id").withColumn("_route_known", F.lit(True))
    df = booking_rules(raw_bookings).join(known, "route_id", "left")
    rules = {
        "length_booking_id": _longer("booking_id", 9),
        "not_null_customer_id": F.col("customer_id").isNull(),
        "length_customer_id": _longer("customer_id", 8),
        "fk_route_id": F.col("_route_known").isNull(),
        "bad_booked_ts": F.col("booked_bad"),
        "bad_travel_ts": F.col("travel_bad"),
        "bad_amount_xaf": F.col("amount_bad"),
        "check_amount_xaf": F.col("amount") < 0,
        "check_seats": F.col("seats") <= 0,
        "length_channel": _longer("channel", 15),
        "length_status": _longer("status", 10),
    }
    return df.withColumn("reasons", failed_rules(rules)).drop("_route_known")


def _valid_bookings(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).select(
        "booking_id", "customer_id", "route_id",
        F.col("booked").alias("booked_ts"), F.col("travel").alias("travel_ts"),
        "seats", F.col("amount").alias("amount_xaf"), "channel", "status",
        "load_batch", "line_no",
    )


def load_bookings_from(
    raw_bookings: DataFrame, loaded_routes: DataFrame, checked: DataFrame | None = None
) -> DataFrame:
    """The bookings table: first valid row per booking_id by (load_batch, line_no).

    ``checked`` (optional) is ``bookings_checked`` already computed, e.g. read
    back from a written copy.
    """
    if checked is None:
        checked = bookings_checked(raw_bookings, loaded_routes)
    valid = _valid_bookings(checked)
    first = keep_first(valid, ["booking_id"], ["load_batch", "line_no"])
    return first.select(*BOOKING_COLUMNS, "load_batch")


def quarantine_bookings_from(raw_bookings: DataFrame, loaded_routes: DataFrame) -> DataFrame:
    return bookings_checked(raw_bookings, loaded_routes).where(F.size("reasons") > 0).select(
        "line_no", "booking_id", "load_batch", "reasons"
    )


# ---------------------------------------------------------------- customers


def customers_checked(raw_customers: DataFrame) -> DataFrame:
    df = with_timestamp(raw_customers, "signed_up_on", "signed", "signed_bad")
    df = df.withColumn("signed", F.to_date("signed"))
    rules = {
        "length_customer_id": _longer("customer_id", 8),
        "length_home_city": _longer("home_city", 10),
        "length_segment": _longer("segment", 20),
        "length_loyalty_tier": _longer("loyalty_tier", 10),
        "length_preferred_channel": _longer("preferred_channel", 15),
        "bad_signed_up_on": F.col("signed_bad"),
    }
    return df.withColumn("reasons", failed_rules(rules))


def _customer_events(raw_customers: DataFrame, valid_bookings: DataFrame) -> DataFrame:
    """Candidate inserts: valid customer rows (kind 0) and placeholders (kind 1)."""
    real = customers_checked(raw_customers).where(F.size("reasons") == 0).select(
        "customer_id", "load_batch", F.lit(0).alias("kind"), "line_no",
        "home_city", F.col("signed").alias("signed_up_on"), "segment", "loyalty_tier",
        "preferred_channel",
    )
    placeholder = (
        valid_bookings.select("customer_id", "load_batch").distinct().select(
            "customer_id", "load_batch", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("line_no"),
            F.lit(PLACEHOLDER_TEXT).alias("home_city"), F.lit(None).cast("date").alias("signed_up_on"),
            F.lit(PLACEHOLDER_TEXT).alias("segment"), F.lit(PLACEHOLDER_TEXT).alias("loyalty_tier"),
            F.lit(PLACEHOLDER_TEXT).alias("preferred_channel"),
        )
    )
    return real.unionByName(placeholder)


def load_customers_from(
    raw_customers: DataFrame,
    raw_bookings: DataFrame,
    loaded_routes: DataFrame,
    checked_bookings: DataFrame | None = None,
) -> DataFrame:
    """The customers table with ``is_placeholder`` and the inserting ``load_batch``."""
    if checked_bookings is None:
        checked_bookings = bookings_checked(raw_bookings, loaded_routes)
    valid_bookings = _valid_bookings(checked_bookings)
    events = _customer_events(raw_customers, valid_bookings)
    first = keep_first(events, ["customer_id"], ["load_batch", "kind", "line_no"])
    return first.select(
        *CUSTOMER_COLUMNS, (F.col("kind") == 1).alias("is_placeholder"), "load_batch"
    )


# ---------------------------------------------------------------- bundle


class LoadedTables:
    """Routes, customers and bookings as the load leaves them (lazy DataFrames)."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.by_time: str | None = None  # path of the bookings clustered by time
        self._routes = None
        self._bookings = None
        self._customers = None

    @property
    def routes(self) -> DataFrame:
        if self._routes is None:
            self._routes = load_routes_from(self.raw.routes)
        return self._routes

    @property
    def checked_bookings(self) -> DataFrame:
        """Every raw booking row, parsed, with the rules it fails."""
        return bookings_checked(self.raw.bookings, self.routes)

    @property
    def bookings(self) -> DataFrame:
        if self._bookings is None:
            self._bookings = load_bookings_from(self.raw.bookings, self.routes, self.checked_bookings)
        return self._bookings

    @property
    def customers(self) -> DataFrame:
        if self._customers is None:
            self._customers = load_customers_from(
                self.raw.customers, self.raw.bookings, self.routes, self.checked_bookings
            )
        return self._customers


class PublishedTables(LoadedTables):
    """Loaded tables written once to the shared folder and read back.

    Queries then scan Parquet (with column pruning and filter pushdown) instead
    of re-running parsing, validation and de-duplication each time, and the
    written copy cuts the load lineage.
    """

    def __init__(self, raw: RawTables, folder: str):
        super().__init__(raw)
        self.folder = folder
        self._written: dict[str, DataFrame] = {}

    def _publish(self, name: str, compute) -> DataFrame:
        if name not in self._written:
            path = os.path.join(self.folder, name)
            compute().write.mode("overwrite").parquet(path)
            self._written[name] = self.raw.spark.read.parquet(path)
        return self._written[name]

    @property
    def routes(self) -> DataFrame:
        if self._routes is None:
            table = self._publish("routes", lambda: load_routes_from(self.raw.routes))
            self._routes = table
        return self._routes

    @property
    def checked_bookings(self) -> DataFrame:
        # Parsed once and written: the loads, the quarantine and the audit read it.
        return self._publish("checked_bookings", lambda: bookings_checked(self.raw.bookings, self.routes))

    @property
    def bookings(self) -> DataFrame:
        return self._publish(
            "bookings", lambda: load_bookings_from(self.raw.bookings, self.routes, self.checked_bookings)
        )

    @property
    def customers(self) -> DataFrame:
        return self._publish(
            "customers",
            lambda: load_customers_from(self.raw.customers, self.raw.bookings, self.routes, self.checked_bookings),
        )


_PUBLISHED: dict[tuple[str, str], tuple[tuple, PublishedTables]] = {}


def loaded(spark: SparkSession, data_dir: str) -> LoadedTables:
    """The loaded tables of ``data_dir``, published to the shared folder once for each state of the raw files."""
    key, version = (spark.sparkContext.applicationId, data_dir), files_version(spark, data_dir, "customers", "routes", "bookings")
    if key not in _PUBLISHED or _PUBLISHED[key][0] != version:
        _PUBLISHED[key] = version, PublishedTables(RawTables(spark, data_dir), new_output_dir(spark, "loaded_tables"))
    return _PUBLISHED[key][1]


def forget_loaded(spark: SparkSession, data_dir: str) -> None:
    """Drop the published copy so the next ``loaded`` call rebuilds it from the raw files."""
    _PUBLISHED.pop((spark.sparkContext.applicationId, data_dir), None)


# ---------------------------------------------------------------- reports


def constraint_report_from(
    raw_customers: DataFrame,
    raw_routes: DataFrame,
    raw_bookings: DataFrame,
    parsed_bookings: DataFrame | None = None,
) -> DataFrame:
    """Per raw table and constraint, how many raw rows violate it (zeros included).

    Foreign keys are checked against the raw parent tables (any row at all);
    ``duplicate_key`` counts rows whose key already appeared on an earlier row.
    """
    cust = customers_checked(raw_customers)
    cust_rules = {
        "length_customer_id": _longer("customer_id", 8),
        "length_home_city": _longer("home_city", 10),
        "length_segment": _longer("segment", 20),
        "length_loyalty_tier": _longer("loyalty_tier", 10),
        "length_preferred_channel": _longer("preferred_channel", 15),
        "bad_signed_up_on": F.col("signed_bad"),
    }
    routes = route_rules(raw_routes)
    route_rules_ = _route_load_rules(routes)

    cust_ids = raw_customers.select("customer_id").distinct().withColumn("_c_known", F.lit(True))
    route_ids = raw_routes.select("route_id").distinct().withColumn("_r_known", F.lit(True))
    parsed = parsed_bookings if parsed_bookings is not None else booking_rules(raw_bookings)
    book = parsed.join(cust_ids, "customer_id", "left").join(route_ids, "route_id", "left")
    book_rules = {
        "length_booking_id": _longer("booking_id", 9),
        "not_null_customer_id": F.col("customer_id").isNull(),
        "length_customer_id": _longer("customer_id", 8),
        "length_channel": _longer("channel", 15),
        "length_status": _longer("status", 10),
        "fk_customer_id": F.col("customer_id").isNotNull() & F.col("_c_known").isNull(),
        "fk_route_id": F.col("route_id").isNotNull() & F.col("_r_known").isNull(),
        "check_seats": F.col("seats") <= 0,
        "check_amount_xaf": F.col("amount") < 0,
        "bad_booked_ts": F.col("booked_bad"),
        "bad_travel_ts": F.col("travel_bad"),
        "bad_amount_xaf": F.col("amount_bad"),
    }

    def counted(table: str, df: DataFrame, rules: dict, key: str) -> DataFrame:
        aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()]
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("duplicate_key"))
        names = list(rules) + ["duplicate_key"]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        return wide.selectExpr(
            f"'{table}' as table_name", f"stack({len(names)}, {stack}) as (rule, violations)"
        )

    return (
        counted("customers", cust, cust_rules, "customer_id")
        .unionByName(counted("routes", routes, route_rules_, "route_id"))
        .unionByName(counted("bookings", book, book_rules, "booking_id"))
        .select("table_name", "rule", F.col("violations").cast("long"))
    )


def load_batch_audit_from(tables: LoadedTables) -> DataFrame:
    """Per (table, batch): rows received, inserted, quarantined, ignored and placeholders."""
    raw = tables.raw
    checked_b = tables.checked_bookings
    checked_c = customers_checked(raw.customers)

    def received(df: DataFrame) -> DataFrame:
        return df.groupBy("load_batch").agg(
            F.count(F.lit(1)).alias("rows_received"),
            F.count_if(F.size("reasons") > 0).alias("rows_quarantined"),
        )

    b_ins = tables.bookings.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows_inserted"))
    c_ins = tables.customers.groupBy("load_batch").agg(
        F.count_if(~F.col("is_placeholder")).alias("rows_inserted"),
        F.count_if(F.col("is_placeholder")).alias("placeholders"),
    )

    def assemble(name: str, rec: DataFrame, ins: DataFrame) -> DataFrame:
        joined = rec.join(ins, "load_batch", "left")
        if "placeholders" not in ins.columns:
            joined = joined.withColumn("placeholders", F.lit(0).cast("long"))
        inserted = F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long")
        return joined.select(
            F.lit(name).alias("table_name"), "load_batch",
            F.col("rows_received").cast("long"), inserted.alias("rows_inserted"),
            F.col("rows_quarantined").cast("long"),
            (F.col("rows_received") - F.col("rows_quarantined") - inserted).cast("long").alias("rows_ignored"),
            F.coalesce(F.col("placeholders"), F.lit(0)).cast("long").alias("placeholders"),
        )

    return assemble("customers", received(checked_c), c_ins).unionByName(
        assemble("bookings", received(checked_b), b_ins)
    )


# ---------------------------------------------------------------- queries


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes table: validated, first valid row per route_id."""
    return loaded(spark, data_dir).routes


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers table with placeholders for unknown booking customers."""
    return loaded(spark, data_dir).customers


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings table: parsed, validated, insert-if-absent by (load_batch, line_no)."""
    return loaded(spark, data_dir).bookings


def quarantine_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking rows the load rejects, each with every failed rule."""
    return loaded(spark, data_dir).checked_bookings.where(F.size("reasons") > 0).select(
        "line_no", "booking_id", "load_batch", "reasons"
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per raw booking-side table and constraint."""
    tables = loaded(spark, data_dir)
    raw = tables.raw
    # The checked bookings carry every parsed value and bad-text flag.
    parsed = tables.checked_bookings.drop("reasons")
    return constraint_report_from(raw.customers, raw.routes, raw.bookings, parsed)


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting per load batch for customers and bookings."""
    return load_batch_audit_from(loaded(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked and travel times of each raw booking row, with unparseable-text flags."""
    checked = booking_rules(RawTables(spark, data_dir).bookings)
    return checked.select(
        "line_no", "booking_id", F.col("booked").alias("booked_ts"), F.col("travel").alias("travel_ts"),
        F.col("booked_bad").alias("bad_booked_ts"), F.col("travel_bad").alias("bad_travel_ts"),
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount of each raw booking row as decimal XAF, with an unparseable-text flag."""
    checked = booking_rules(RawTables(spark, data_dir).bookings)
    return checked.select(
        "line_no", "booking_id", F.col("amount").alias("amount_xaf"), F.col("amount_bad").alias("bad_amount")
    )


def quarantine_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw route rows the routes load rejects, each with every failed rule."""
    return quarantine_routes_from(RawTables(spark, data_dir).routes)


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows the customers load rejects, each with every failed rule."""
    checked = customers_checked(RawTables(spark, data_dir).customers)
    return checked.where(F.size("reasons") > 0).select("line_no", "customer_id", "load_batch", "reasons")


# ---------------------------------------------------------------- SQL cross-check
#
# The same load written as one DuckDB query over the raw tables (registered as
# views under their own names).  It shares no code with the Spark plan above,
# so tests can compare the two engines row for row.

_SQL_ISO = [
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
]
_SQL_SLASH = [
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", ""),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", " %H:%M"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}", " %H:%M:%S"),
]


def sql_text_timestamp(col: str) -> str:
    """DuckDB expression reading mixed timestamp text (the same rule as ``with_timestamp``)."""
    t = f"trim({col})"
    arms = [
        f"WHEN {t} IS NULL OR {t} = '' THEN NULL",
        f"WHEN regexp_full_match({t}, '[0-9]+') THEN CASE WHEN length(ltrim({t}, '0')) <= 13 "
        f"AND CAST({t} AS BIGINT) <= 9223372036854 THEN TIMESTAMP '1970-01-01' + to_seconds(CAST({t} AS BIGINT)) END",
    ]
    arms += [f"WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({t}, '{fmt}')" for rx, fmt in _SQL_ISO]
    arms += [
        f"WHEN regexp_full_match({t}, '{rx}') THEN coalesce(try_strptime({t}, '%m/%d/%Y{tail}'), "
        f"try_strptime({t}, '%d/%m/%Y{tail}'))"
        for rx, tail in _SQL_SLASH
    ]
    return "CASE " + " ".join(arms) + " END"


def sql_text_timestamp_bad(col: str) -> str:
    return f"(trim({col}) IS NOT NULL AND trim({col}) <> '' AND ({sql_text_timestamp(col)}) IS NULL)"


def sql_money(col: str) -> str:
    kept = f"regexp_replace({col}, '[^0-9.-]', '', 'g')"
    return (
        f"CASE WHEN {col} IS NULL OR {kept} = '' THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN regexp_full_match({kept}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({kept} AS DECIMAL(18,2)) END"
    )


def sql_money_bad(col: str) -> str:
    return f"({col} IS NOT NULL AND ({sql_money(col)}) IS NULL)"


LOADED_TABLES_SQL = f"""
WITH r AS (
  SELECT *, {sql_money('base_fare_xaf')} AS fare, {sql_money_bad('base_fare_xaf')} AS fare_bad FROM routes
), r_valid AS (
  SELECT * FROM r
  WHERE agency IS NOT NULL AND NOT fare_bad
    AND coalesce(length(route_id) <= 6, TRUE) AND coalesce(length(agency) <= 30, TRUE)
    AND coalesce(length(origin_city) <= 20, TRUE) AND coalesce(length(destination_city) <= 20, TRUE)
    AND coalesce(length(vehicle_class) <= 10, TRUE) AND coalesce(distance_km > 0, TRUE)
    AND coalesce(fare >= 0, TRUE) AND coalesce(daily_departures >= 0, TRUE)
    AND coalesce(origin_city <> destination_city, TRUE)
), loaded_routes AS (
  SELECT route_id, agency, origin_city, destination_city, distance_km, fare AS base_fare_xaf,
         vehicle_class, daily_departures
  FROM (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY line_no) AS rn FROM r_valid)
  WHERE rn = 1
), b AS (
  SELECT *, {sql_text_timestamp('booked_ts')} AS booked, {sql_text_timestamp_bad('booked_ts')} AS booked_bad,
         {sql_text_timestamp('travel_ts')} AS travel, {sql_text_timestamp_bad('travel_ts')} AS travel_bad,
         {sql_money('amount_xaf')} AS amount, {sql_money_bad('amount_xaf')} AS amount_bad
  FROM bookings
), b_valid AS (
  SELECT * FROM b
  WHERE customer_id IS NOT NULL AND NOT booked_bad AND NOT travel_bad AND NOT amount_bad
    AND route_id IN (SELECT route_id FROM loaded_routes)
    AND coalesce(length(booking_id) <= 9, TRUE) AND coalesce(length(customer_id) <= 8, TRUE)
    AND coalesce(amount >= 0, TRUE) AND coalesce(seats > 0, TRUE)
    AND coalesce(length(channel) <= 15, TRUE) AND coalesce(length(status) <= 10, TRUE)
), loaded_bookings AS (
  SELECT booking_id, customer_id, route_id, booked AS booked_ts, travel AS travel_ts, seats,
         amount AS amount_xaf, channel, status, load_batch
  FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY load_batch, line_no) AS rn FROM b_valid)
  WHERE rn = 1
), c AS (
  SELECT *, CAST({sql_text_timestamp('signed_up_on')} AS DATE) AS signed,
         {sql_text_timestamp_bad('signed_up_on')} AS signed_bad
  FROM customers
), c_events AS (
  SELECT customer_id, load_batch, 0 AS kind, line_no, home_city, signed AS signed_up_on, segment,
         loyalty_tier, preferred_channel
  FROM c
  WHERE NOT signed_bad AND coalesce(length(customer_id) <= 8, TRUE) AND coalesce(length(home_city) <= 10, TRUE)
    AND coalesce(length(segment) <= 20, TRUE) AND coalesce(length(loyalty_tier) <= 10, TRUE)
    AND coalesce(length(preferred_channel) <= 15, TRUE)
  UNION ALL
  SELECT DISTINCT customer_id, load_batch, 1, 0, 'UNKNOWN', CAST(NULL AS DATE), 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'
  FROM b_valid
), loaded_customers AS (
  SELECT customer_id, home_city, signed_up_on, segment, loyalty_tier, preferred_channel,
         kind = 1 AS is_placeholder, load_batch
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_batch, kind, line_no) AS rn
        FROM c_events)
  WHERE rn = 1
)
"""

LOAD_ROUTES_SQL = LOADED_TABLES_SQL + "SELECT * FROM loaded_routes"
LOAD_BOOKINGS_SQL = LOADED_TABLES_SQL + "SELECT * FROM loaded_bookings"
LOAD_CUSTOMERS_SQL = LOADED_TABLES_SQL + "SELECT * FROM loaded_customers"
PARSE_TIMESTAMPS_SQL = LOADED_TABLES_SQL + (
    "SELECT line_no, booking_id, booked AS booked_ts, travel AS travel_ts, booked_bad AS bad_booked_ts, "
    "travel_bad AS bad_travel_ts FROM b"
)
PARSE_AMOUNTS_SQL = LOADED_TABLES_SQL + (
    "SELECT line_no, booking_id, amount AS amount_xaf, amount_bad AS bad_amount FROM b"
)


def _sql_reasons(rules: list[tuple[str, str]]) -> str:
    arms = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    # list_distinct drops the NULL arms; names are unique.
    return f"list_sort(list_distinct([{arms}]))"


_SQL_ROUTE_RULES = [
    ("length_route_id", "length(route_id) > 6"),
    ("not_null_agency", "agency IS NULL"),
    ("length_agency", "length(agency) > 30"),
    ("length_origin_city", "length(origin_city) > 20"),
    ("length_destination_city", "length(destination_city) > 20"),
    ("length_vehicle_class", "length(vehicle_class) > 10"),
    ("check_distance_km", "distance_km <= 0"),
    ("check_base_fare_xaf", "fare < 0"),
    ("check_daily_departures", "daily_departures < 0"),
    ("check_different_cities", "origin_city = destination_city"),
    ("bad_base_fare_xaf", "fare_bad"),
]
_SQL_CUSTOMER_RULES = [
    ("length_customer_id", "length(customer_id) > 8"),
    ("length_home_city", "length(home_city) > 10"),
    ("length_segment", "length(segment) > 20"),
    ("length_loyalty_tier", "length(loyalty_tier) > 10"),
    ("length_preferred_channel", "length(preferred_channel) > 15"),
    ("bad_signed_up_on", "signed_bad"),
]
_SQL_BOOKING_TEXT_RULES = [
    ("length_booking_id", "length(booking_id) > 9"),
    ("not_null_customer_id", "customer_id IS NULL"),
    ("length_customer_id", "length(customer_id) > 8"),
    ("length_channel", "length(channel) > 15"),
    ("length_status", "length(status) > 10"),
    ("check_seats", "seats <= 0"),
    ("check_amount_xaf", "amount < 0"),
    ("bad_booked_ts", "booked_bad"),
    ("bad_travel_ts", "travel_bad"),
    ("bad_amount_xaf", "amount_bad"),
]

QUARANTINE_BOOKINGS_SQL = LOADED_TABLES_SQL + f"""
SELECT * FROM (
  SELECT line_no, booking_id, load_batch, {_sql_reasons(_SQL_BOOKING_TEXT_RULES + [
      ("fk_route_id", "route_id IS NULL OR route_id NOT IN (SELECT route_id FROM loaded_routes)")])} AS reasons
  FROM b) WHERE len(reasons) > 0
"""
QUARANTINE_ROUTES_SQL = LOADED_TABLES_SQL + f"""
SELECT * FROM (SELECT line_no, route_id, {_sql_reasons(_SQL_ROUTE_RULES)} AS reasons FROM r) WHERE len(reasons) > 0
"""
QUARANTINE_CUSTOMERS_SQL = LOADED_TABLES_SQL + f"""
SELECT * FROM (SELECT line_no, customer_id, load_batch, {_sql_reasons(_SQL_CUSTOMER_RULES)} AS reasons FROM c)
WHERE len(reasons) > 0
"""
LOAD_BATCH_AUDIT_SQL = LOADED_TABLES_SQL + """
SELECT 'customers' AS table_name, r.load_batch, r.n AS rows_received, coalesce(i.n, 0) AS rows_inserted,
       r.n - coalesce(v.n, 0) AS rows_quarantined, coalesce(v.n, 0) - coalesce(i.n, 0) AS rows_ignored,
       coalesce(p.n, 0) AS placeholders
FROM (SELECT load_batch, count(*) AS n FROM customers GROUP BY 1) r
LEFT JOIN (SELECT load_batch, count(*) AS n FROM c_events WHERE kind = 0 GROUP BY 1) v USING (load_batch)
LEFT JOIN (SELECT load_batch, count(*) AS n FROM loaded_customers WHERE NOT is_placeholder GROUP BY 1) i USING (load_batch)
LEFT JOIN (SELECT load_batch, count(*) AS n FROM loaded_customers WHERE is_placeholder GROUP BY 1) p USING (load_batch)
UNION ALL
SELECT 'bookings', r.load_batch, r.n, coalesce(i.n, 0), r.n - coalesce(v.n, 0), coalesce(v.n, 0) - coalesce(i.n, 0), 0
FROM (SELECT load_batch, count(*) AS n FROM bookings GROUP BY 1) r
LEFT JOIN (SELECT load_batch, count(*) AS n FROM b_valid GROUP BY 1) v USING (load_batch)
LEFT JOIN (SELECT load_batch, count(*) AS n FROM loaded_bookings GROUP BY 1) i USING (load_batch)
"""


def _sql_counts(table: str, source: str, rules: list[tuple[str, str]], key: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {source}"
        for name, cond in rules
    ]
    parts.append(
        f"SELECT '{table}', 'duplicate_key', count(*) - count(DISTINCT {key}) FROM {source}"
    )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REPORT_SQL = LOADED_TABLES_SQL + "\n" + "\nUNION ALL\n".join(
    [
        _sql_counts("customers", "c", _SQL_CUSTOMER_RULES, "customer_id"),
        _sql_counts("routes", "r", _SQL_ROUTE_RULES, "route_id"),
        _sql_counts(
            "bookings", "b",
            _SQL_BOOKING_TEXT_RULES + [
                ("fk_customer_id", "customer_id IS NOT NULL AND NOT EXISTS "
                                   "(SELECT 1 FROM customers k WHERE k.customer_id = b.customer_id)"),
                ("fk_route_id", "route_id IS NOT NULL AND NOT EXISTS "
                                "(SELECT 1 FROM routes k WHERE k.route_id = b.route_id)"),
            ],
            "booking_id",
        ),
    ]
)
