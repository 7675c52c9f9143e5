"""Exact duplicates by content-defined chunk recipes.

Texts are cut where their own content says so, so equal passages give equal chunks wherever
they stand. Every distinct chunk moves once, to prove that its identifier stands for it
alone. Documents are then compared by their recipes, the ordered lists of these identifiers:
however long a text is and however often it occurs, it never moves as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table, stored, text_or_empty

#: Bytes of a chunk: at least, on average past the least, and at most.
LEAST, USUAL, MOST = 1024, 2048, 16384
#: Bytes of an identifier at first, and the most that the hash function gives.
_ID_BYTES, _ID_MOST = 8, 64
#: Bytes before a cut that decide about it.
_WINDOW = 16
#: Parts that the rows of one recipe are dealt to.
_SALTS = 256


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions at which content ends a chunk: those whose last 16 bytes hash to a multiple of ``USUAL``."""
    if len(data) < _WINDOW:
        return np.zeros(0, np.int64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    with np.errstate(over="ignore"):
        mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.flatnonzero(mixed >> np.uint64(32) < np.uint64(2**32 // USUAL)) + _WINDOW


def chunks(column: pa.Array) -> Iterator[list[memoryview]]:
    """The chunks of each text of a binary column, in order; an empty text has none."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    data = memoryview(column.buffers()[2] or b"")[begin:end]
    cuts = cut_points(np.frombuffer(data, np.uint8))
    offsets = (offsets - begin).tolist()
    firsts = np.searchsorted(cuts, offsets).tolist()
    for i in range(len(column)):
        start, stop, found = offsets[i], offsets[i + 1], []
        # A cut within the first bytes of a text would depend on the text before it.
        for cut in [*cuts[firsts[i] : firsts[i + 1]].tolist(), stop]:
            while cut - start > MOST:
                found.append(data[start : start + MOST])
                start += MOST
            if cut - start >= LEAST or (cut == stop and cut > start):
                found.append(data[start:cut])
                start = cut
        yield found


def _identifier(chunk: memoryview, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch whose rows hold some megabytes of text, or one text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + 4_000_000, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _dictionary(size: int):
    """Distinct chunks of each piece of a task with their identifiers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = {bytes(c) for text in chunks(part.column("text")) for c in text}
                ids = [_identifier(c, size) for c in found]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(found, pa.binary())], names=["id", "chunk"])

    return work


def _recipes(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                recipes, digests = [], []
                for text in chunks(part.column("text")):
                    whole = hashlib.sha256()
                    for chunk in text:
                        whole.update(chunk)
                    recipes.append(b"".join(_identifier(c, size) for c in text))
                    digests.append(whole.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(digests)], names=["doc_id", "recipe", "text_sha256"]
                )

    return work


def verified_size(texts: DataFrame, size: int = _ID_BYTES) -> int:
    """Bytes that identifiers need so that each stands for one chunk only.

    The distinct chunks are compared byte by byte. Should two share an identifier, all get
    longer ones, which are compared again.
    """
    while True:
        distinct = on_arrow(texts.select("text"), _dictionary(size), "id binary, chunk binary").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return size
        if size == _ID_MOST:
            raise ValueError("Two chunks share the longest identifier.")
        size = min(2 * size, _ID_MOST)


def exact_duplicates(docs: DataFrame, id_bytes: int = _ID_BYTES) -> DataFrame:
    """Group the documents whose texts are the same, byte by byte; of each group one row stays.

    Returns one row per row of ``docs``: ``doc_id``; ``keep_id``, the largest ``doc_id`` of
    the group; ``group_size`` in rows; ``kept``, true for one row of each group, which has that
    id; and ``text_sha256``. Null texts are empty, and empty texts are equal. A null id counts
    as the smallest; of rows that repeat the largest id, one is kept. Other columns are
    ignored. No documents: no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    size = verified_size(texts, id_bytes)
    rows = on_arrow(texts, _recipes(size), "doc_id long, recipe binary, text_sha256 string")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "chunk-recipes")

    # A recipe may belong to a third of all rows. Its rows are counted, and meet the result,
    # in many parts; only one row for each part comes together.
    salt = F.pmod(F.xxhash64("row"), F.lit(_SALTS)).alias("salt")
    last = F.max(F.struct("doc_id", "row"))
    parts = rows.groupBy("recipe", salt).agg(last.alias("last"), F.count("*").alias("rows"))
    whole = parts.groupBy("recipe").agg(F.max("last").alias("keep"), F.sum("rows").alias("group_size"))
    groups = parts.select("recipe", "salt").join(whole, "recipe")
    return rows.select("*", salt).join(groups, ["recipe", "salt"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the group of equal texts that it belongs to, and whether it stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
