"""Shared pieces of the streaming jobs: sources, run-to-completion, batch-partitioned sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.sources.tables import RAW_SCHEMAS


def stream_table(spark: SparkSession, source: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table ``name`` found at ``source``.

    ``source`` is a landing folder or a path pattern (``.../deliveries.parquet*``
    picks up a delivered file and any later parts named after it).  Each
    micro-batch takes all new files, or at most ``files_per_trigger`` if given.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def table_source(data_dir: str, name: str) -> str:
    """Path pattern matching the delivered file of ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def run_available(query_builder) -> None:
    """Start a ``DataStreamWriter`` with an available-now trigger and wait for it."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_partition(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of ``root``.

    The partition is overwritten, so a batch replayed after a failure replaces
    its own earlier attempt instead of adding rows twice.
    """
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
    writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "text":
        writer.text(root)
    else:
        writer.parquet(root)
