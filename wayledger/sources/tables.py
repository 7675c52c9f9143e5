"""Raw table readers with declared schemas.

Raw files arrive as delivered: text wherever the source carries text, nothing
cleaned.  Declaring the schema avoids an inference pass over the data and makes
a changed upstream file fail loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("home_city", S), ("signed_up_on", S), ("segment", S),
        ("loyalty_tier", S), ("preferred_channel", S), ("load_batch", I), ("line_no", L),
    ),
    "routes": _schema(
        ("route_id", S), ("agency", S), ("origin_city", S), ("destination_city", S),
        ("distance_km", I), ("base_fare_xaf", S), ("vehicle_class", S),
        ("daily_departures", I), ("line_no", L),
    ),
    "bookings": _schema(
        ("booking_id", S), ("customer_id", S), ("route_id", S), ("booked_ts", S),
        ("travel_ts", S), ("seats", I), ("amount_xaf", S), ("channel", S), ("status", S),
        ("load_batch", I), ("line_no", L),
    ),
    "zones": _schema(
        ("zone", S), ("congestion_index", D), ("tarred_share_pct", I), ("market_zone", S),
    ),
    "riders": _schema(
        ("rider_id", S), ("joined_on", S), ("vehicle", S), ("experience_months", I),
        ("home_zone", S), ("line_no", L),
    ),
    "deliveries": _schema(
        ("delivery_id", S), ("requested_at", S), ("rider_id", S), ("pickup_zone", S),
        ("dropoff_zone", S), ("distance_km", D), ("package_type", S), ("raining", S),
        ("actual_minutes", D), ("predicted_minutes_v1", D), ("model_version", S),
        ("line_no", L),
    ),
    "shadow_scores": _schema(
        ("delivery_id", S), ("model_version", S), ("predicted_minutes", D),
        ("scored_at", T.TimestampNTZType()),
    ),
    "service_log": _schema(("line_no", L), ("line", S)),
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table (``parquet`` or ``csv`` with header) with its declared schema."""
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(table_path(data_dir, name, "csv"))
    return reader.parquet(table_path(data_dir, name, fmt))


def files_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """What tells one delivery of these raw tables from another: number, size, age and names of the files.

    Only the file listing is read.
    """
    files = spark.read.format("binaryFile").load([table_path(data_dir, n) for n in names])
    each = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.bit_xor(each)).first())


class RawTables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name, self.fmt)
        raise AttributeError(name)
