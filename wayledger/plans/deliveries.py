"""Delivery preparation: dedupe, clean, enrich, and split by time.

* duplicates are resolved per exact ``delivery_id`` keeping the smallest
  ``line_no`` (one aggregation, no sort of whole key groups);
* riders and zones are dimension tables joined after a size check;
* the chronological split numbers rows in time order with a range-partitioned
  sort and per-partition offsets -- never a single-partition window.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.functions.parsing import truthy_flag, with_timestamp
from wayledger.plans.booking_load import sql_text_timestamp as _sql_ts
from wayledger.operators.ordering import with_global_position
from wayledger.operators.relational import keep_first
from wayledger.session import new_output_dir
from wayledger.sources.tables import RAW_SCHEMAS, RawTables, files_version

CLEAN_DELIVERY_COLUMNS = [
    "delivery_id", "requested_at", "rider_id", "pickup_zone", "dropoff_zone", "distance_km",
    "package_type", "raining", "actual_minutes", "predicted_minutes_v1", "model_version",
]
ENRICHED_COLUMNS = CLEAN_DELIVERY_COLUMNS + [
    "joined_on", "vehicle", "experience_months", "home_zone", "zone", "congestion_index",
    "tarred_share_pct", "market_zone", "congestion_index_dropoff", "tarred_share_pct_dropoff",
    "market_zone_dropoff",
]
PREPARED_COLUMNS = [
    "delivery_id", "requested_at", "rider_id", "pickup_zone", "dropoff_zone", "distance_km",
    "package_type", "raining", "actual_minutes", "predicted_minutes_v1", "experience_months",
    "vehicle", "home_zone", "congestion_index", "tarred_share_pct", "market_zone",
    "congestion_index_dropoff", "tarred_share_pct_dropoff", "market_zone_dropoff",
]


def time_order(ts: str = "requested_at", key: str = "delivery_id") -> list[Column]:
    """The order every split uses: time ascending, undated last, then id."""
    return [F.col(ts).asc_nulls_last(), F.col(key).asc()]


# ---------------------------------------------------------------- cleaning


def dedupe_deliveries_from(raw: DataFrame) -> DataFrame:
    return keep_first(raw, ["delivery_id"], ["line_no"]).select(*RAW_SCHEMAS["deliveries"].fieldNames())


def clean_deliveries_from(raw: DataFrame) -> DataFrame:
    deduped = dedupe_deliveries_from(raw).withColumnRenamed("requested_at", "_requested_text")
    parsed = with_timestamp(deduped, "_requested_text", "requested_at")
    return parsed.withColumn("raining", truthy_flag(F.col("raining"))).select(*CLEAN_DELIVERY_COLUMNS)


def clean_riders_from(raw: DataFrame) -> DataFrame:
    parsed = with_timestamp(raw.withColumnRenamed("joined_on", "_joined_text"), "_joined_text", "joined_on")
    return parsed.select("line_no", "rider_id", "joined_on", "vehicle", "experience_months", "home_zone")


def clean_zones_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        "zone", "congestion_index", F.col("tarred_share_pct").cast("double").alias("tarred_share_pct"),
        truthy_flag(F.col("market_zone")).alias("market_zone"),
    )


def enrich_deliveries_from(clean: DataFrame, riders: DataFrame, zones: DataFrame) -> DataFrame:
    """Left joins: riders on rider_id, zones on pickup, zones again on drop-off (suffix _dropoff)."""
    rider_cols = riders.select("rider_id", "joined_on", "vehicle", "experience_months", "home_zone")
    pickup = zones.select("zone", "congestion_index", "tarred_share_pct", "market_zone")
    dropoff = zones.select(
        F.col("zone").alias("_dropoff_zone_key"),
        F.col("congestion_index").alias("congestion_index_dropoff"),
        F.col("tarred_share_pct").alias("tarred_share_pct_dropoff"),
        F.col("market_zone").alias("market_zone_dropoff"),
    )
    out = (
        clean.join(rider_cols, "rider_id", "left")
        .join(pickup, F.col("pickup_zone") == F.col("zone"), "left")
        .join(dropoff, F.col("dropoff_zone") == F.col("_dropoff_zone_key"), "left")
    )
    return out.select(*ENRICHED_COLUMNS)


class DeliveryTables:
    """Cleaned delivery-side tables of one data folder (lazy DataFrames)."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @property
    def clean(self) -> DataFrame:
        return clean_deliveries_from(self.raw.deliveries)

    @property
    def riders(self) -> DataFrame:
        return clean_riders_from(self.raw.riders)

    @property
    def zones(self) -> DataFrame:
        return clean_zones_from(self.raw.zones)

    @property
    def enriched(self) -> DataFrame:
        return enrich_deliveries_from(self.clean, self.riders, self.zones)


class PublishedDeliveryTables(DeliveryTables):
    """Cleaned delivery tables written once to the shared folder and read back."""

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
    def clean(self) -> DataFrame:
        return self._publish("clean_deliveries", lambda: clean_deliveries_from(self.raw.deliveries))

    @property
    def riders(self) -> DataFrame:
        return self._publish("clean_riders", lambda: clean_riders_from(self.raw.riders))

    @property
    def zones(self) -> DataFrame:
        return self._publish("clean_zones", lambda: clean_zones_from(self.raw.zones))


_PUBLISHED: dict[tuple[str, str], tuple[tuple, PublishedDeliveryTables]] = {}


def delivery_tables(spark: SparkSession, data_dir: str) -> DeliveryTables:
    """Cleaned delivery tables of ``data_dir``, published to the shared folder once for each state of the raw files."""
    key, version = (spark.sparkContext.applicationId, data_dir), files_version(spark, data_dir, "deliveries", "riders", "zones")
    if key not in _PUBLISHED or _PUBLISHED[key][0] != version:
        tables = PublishedDeliveryTables(RawTables(spark, data_dir), new_output_dir(spark, "clean_tables"))
        _PUBLISHED[key] = version, tables
    return _PUBLISHED[key][1]


def forget_delivery_tables(spark: SparkSession, data_dir: str) -> None:
    """Drop the published copy so the next call rebuilds it from the raw files."""
    _PUBLISHED.pop((spark.sparkContext.applicationId, data_dir), None)


# ---------------------------------------------------------------- split


def chronological_split_from(
    df: DataFrame, ratio: float = 0.2, first: str = "train", rest: str = "test"
) -> DataFrame:
    """Label the first ``floor(n * (1 - ratio))`` rows in time order ``first``, the rest ``rest``."""
    placed = with_global_position(df, time_order(), pos_col="_pos", total_col="_n")
    cut = F.floor(F.col("_n") * F.lit(1.0 - ratio))
    return placed.withColumn("split", F.when(F.col("_pos") < cut, F.lit(first)).otherwise(F.lit(rest))).drop(
        "_pos", "_n"
    )


def holdout_deliveries(clean: DataFrame, ratio: float = 0.2) -> DataFrame:
    """Clean deliveries in the later ``ratio`` share by time."""
    return chronological_split_from(clean, ratio).where(F.col("split") == "test").drop("split")


# ---------------------------------------------------------------- queries


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per exact delivery_id, the first in file order."""
    return dedupe_deliveries_from(RawTables(spark, data_dir).deliveries)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated deliveries with parsed request time and a 0/1 rain flag."""
    return delivery_tables(spark, data_dir).clean


def clean_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider rows with a parsed joining time (repeats kept)."""
    return delivery_tables(spark, data_dir).riders


def clean_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows with the market-zone flag as 0/1."""
    return delivery_tables(spark, data_dir).zones


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries with rider, pickup-zone and drop-off-zone attributes."""
    return delivery_tables(spark, data_dir).enriched


def chronological_split(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    """Clean deliveries labelled 'train' (earlier) or 'test' (later) by time."""
    clean = delivery_tables(spark, data_dir).clean
    return chronological_split_from(clean, ratio).select("delivery_id", "requested_at", "split")


def prepared_deliveries_from(enriched: DataFrame, ratio: float = 0.2) -> DataFrame:
    return chronological_split_from(enriched, ratio, "history", "holdout").select(*PREPARED_COLUMNS, "split")


def prepare_delivery_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole preparation job: clean, enrich and split; write history and holdout with header.

    The split is computed once and checkpointed so both outputs (and the
    returned frame) come from the same row numbering.
    """
    from wayledger.session import ensure_checkpoint_dir

    target = out_dir or new_output_dir(spark, "prepare_delivery_data")
    ensure_checkpoint_dir(spark)
    prepared = prepared_deliveries_from(delivery_tables(spark, data_dir).enriched).checkpoint(eager=True)
    for part in ("history", "holdout"):
        (
            prepared.where(F.col("split") == part)
            .drop("split")
            .write.mode("overwrite")
            .option("header", True)
            .csv(os.path.join(target, part))
        )
    return prepared


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)




def sql_flag(col: str) -> str:
    """DuckDB form of the yes/no flag rule."""
    return (
        f"CASE WHEN upper({col}) IN ('TRUE', 'YES', '1') THEN 1 "
        f"WHEN upper({col}) IN ('FALSE', 'NO', '0') THEN 0 END"
    )


CLEAN_DELIVERIES_CTE = f"""
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS rn FROM deliveries) WHERE rn = 1
), clean AS (
  SELECT delivery_id, {_sql_ts('requested_at')} AS requested_at, rider_id, pickup_zone, dropoff_zone,
         distance_km, package_type, {sql_flag('raining')} AS raining, actual_minutes, predicted_minutes_v1,
         model_version
  FROM dd
), clean_riders AS (
  SELECT line_no, rider_id, {_sql_ts('joined_on')} AS joined_on, vehicle, experience_months, home_zone
  FROM riders
), clean_zones AS (
  SELECT zone, congestion_index, CAST(tarred_share_pct AS DOUBLE) AS tarred_share_pct,
         {sql_flag('market_zone')} AS market_zone
  FROM zones
), enriched AS (
  SELECT c.*, r.joined_on, r.vehicle, r.experience_months, r.home_zone, p.zone, p.congestion_index,
         p.tarred_share_pct, p.market_zone, q.congestion_index AS congestion_index_dropoff,
         q.tarred_share_pct AS tarred_share_pct_dropoff, q.market_zone AS market_zone_dropoff
  FROM clean c
  LEFT JOIN clean_riders r ON c.rider_id = r.rider_id
  LEFT JOIN clean_zones p ON c.pickup_zone = p.zone
  LEFT JOIN clean_zones q ON c.dropoff_zone = q.zone
), split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY requested_at ASC NULLS LAST, delivery_id) - 1
                      < floor(count(*) OVER () * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM clean
)
"""

DEDUPE_DELIVERIES_SQL = CLEAN_DELIVERIES_CTE + "SELECT * FROM dd"
CLEAN_DELIVERIES_SQL = CLEAN_DELIVERIES_CTE + "SELECT * FROM clean"
CLEAN_RIDERS_SQL = CLEAN_DELIVERIES_CTE + "SELECT * FROM clean_riders"
CLEAN_ZONES_SQL = CLEAN_DELIVERIES_CTE + "SELECT * FROM clean_zones"
ENRICH_DELIVERIES_SQL = CLEAN_DELIVERIES_CTE + "SELECT * FROM enriched"
CHRONOLOGICAL_SPLIT_SQL = CLEAN_DELIVERIES_CTE + "SELECT delivery_id, requested_at, split FROM split"
