"""Helpers shared by the corpus operators: row identity, stored intermediates, streaming groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.session import new_output_dir

#: Bits that choose a key's place in a bitmap of keys: two megabytes.
_BITMAP_BITS = 24
#: Stands for a null document id inside the operators; sorts before every real id.
NULL_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text with null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> list[Column]:
    """``_id`` and ``_th``: what tells documents apart, ids that repeat with other texts included.

    Rows equal in both are one document received more than once.
    """
    return [
        F.coalesce(F.col("doc_id"), F.lit(NULL_ID)).alias("_id"),
        F.xxhash64(text_or_empty()).alias("_th"),
    ]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the files.

    Later steps then survive lost executors without running the work before them again,
    and values that depend on partition numbers stay as they were first computed.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    copy.stored_at = path
    return copy


def discard(copy: DataFrame) -> None:
    """Delete the files that ``stored`` wrote for this very DataFrame, once nothing reads them any more."""
    spark = copy.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(copy.stored_at)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def with_keys_of(df: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose keys may occur in ``others``: all that do, and few that don't.

    A bitmap of fixed size tells them apart, so that a join that follows need not shuffle the
    whole of ``df``. The more keys there are, the more other rows stay.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _BITMAP_BITS)
    words = others.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toPandas()
    bitmap = np.zeros(2 ** (_BITMAP_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    held = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def may_occur(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(held.value[at >> 6] >> (at & 63) & 1 == 1)

    return df.where(may_occur(place))


class HashOf(dict):
    """Word to 64-bit hash, the same in every process; the words seen so far are remembered."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.LIMIT:
            self[word] = value
        return value


def runs_of_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` into one table per key, holding one key's rows at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i, value in enumerate(values):
            if value != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def on_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` under a name that says what it takes."""
    return df.mapInArrow(work, schema)
