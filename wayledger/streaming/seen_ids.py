"""The ids that a stream has met so far, stored in hash buckets.

Each micro-batch adds one segment of ids. Whenever ``fan_in`` segments of one size are
complete they are merged into one of the next size, so a look-up reads few segments and an id
is rewritten a logarithmic number of times. Of these segments a look-up reads only the buckets
that its own ids fall into.

Segments are named after the micro-batches they cover and a look-up reads only earlier ones,
so a micro-batch that is replayed after a failure sees and writes what it did the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256
SEEN_SCHEMA = "id string, segment string, bucket int"


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class SeenIds:
    """Ids of micro-batches 0, 1, 2 ..., kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 16) -> None:
        self.spark, self.folder, self.fan_in = spark, folder, fan_in

    def segments(self, batches: int) -> list[str]:
        """Names of the fewest segments that hold the ids of the first ``batches`` micro-batches."""
        level, names, start = 0, [], 0
        while self.fan_in ** (level + 1) <= batches:
            level += 1
        for lower in range(level, -1, -1):
            while start + self.fan_in**lower <= batches:
                names.append(f"{lower}-{start}")
                start += self.fan_in**lower
        return names

    def _read(self, names: list[str]) -> DataFrame:
        paths = [f"{self.folder}/segment={name}" for name in names]
        return self.spark.read.schema(SEEN_SCHEMA).option("basePath", self.folder).parquet(*paths)

    def _write(self, ids: DataFrame, name: str) -> None:
        # Rebalancing gives each bucket few files and splits one that is too large for a task.
        rows = ids.select("id", "bucket").hint("rebalance", "bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/segment={name}")

    def unseen(self, rows: DataFrame, key: str, batch_id: int) -> DataFrame:
        """The ``rows`` whose ``key`` no micro-batch before ``batch_id`` added; a null key is a key too."""
        if not batch_id:
            return rows
        own = rows.select(F.col(key).alias("own")).distinct()
        buckets = [r[0] for r in own.select(_bucket(F.col("own"))).distinct().collect()]  # 256 numbers at most
        seen = self._read(self.segments(batch_id)).where(F.col("bucket").isin(buckets))
        # The stored ids are thinned out by the few new ones first, so they need no shuffle while those can be broadcast.
        known = seen.join(own, F.col("id").eqNullSafe(F.col("own")), "left_semi").select(F.col("id").alias("_known"))
        return rows.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")

    def add(self, ids: DataFrame, key: str, batch_id: int) -> None:
        """Store the ids that micro-batch ``batch_id`` was the first to bring."""
        self._write(ids.select(F.col(key).alias("id"), _bucket(F.col(key)).alias("bucket")), f"0-{batch_id}")
        done, level, size = batch_id + 1, 0, 1
        while done % (size * self.fan_in) == 0:
            first = done - size * self.fan_in
            merged = self._read([f"{level}-{start}" for start in range(first, done, size)])
            level, size = level + 1, size * self.fan_in
            self._write(merged, f"{level}-{first}")
