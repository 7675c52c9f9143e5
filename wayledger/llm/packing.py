"""Packs token streams of documents into training sequences of one fixed length.

Bounded-space online packing: each task keeps a fixed number of open windows, puts every
piece where it leaves the least room, and closes the fullest window when none has room.
What is still open at the end of a task is merged with the leftovers of other tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table, stored, text_or_empty
from wayledger.llm.token_ids import encoded_rows, tokenizer_file

SEQUENCE_LENGTH = 4096
END_ID = 2
OPEN_WINDOWS = 64
#: Leftover ids that one merging task takes.
_MERGE_TOKENS = 8_000_000
#: First number of the sequences made by merging, above those of the packing tasks.
_MERGED = 1 << 62

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
    " ids binary, leftover boolean"
)
_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary()), ("leftover", pa.bool_())]
)


class _Rows:
    """Collects pieces and hands them on as record batches of bounded size."""

    def __init__(self, keep_ids: bool) -> None:
        self.keep_ids, self.rows, self.held = keep_ids, [], 0

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int, sequence: int, offset: int, leftover=False) -> None:
        raw = ids.astype("<u4").tobytes()
        kept = raw if self.keep_ids or leftover else None
        self.rows.append((doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, sequence, offset, kept, leftover))
        self.held += len(kept or b"")

    def take(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if self.rows and (len(self.rows) >= least or self.held > 1 << 22):
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows, strict=True), _SCHEMA.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)
            self.rows, self.held = [], 0


def _pack(tokenizer_path: str, end_id: int, length: int, windows: int, keep_ids: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(keep_ids)
        number = TaskContext.get().partitionId() << 33
        room: list[tuple[int, int]] = []  # (free ids, window), ascending
        held: dict[int, list] = {}

        def close(window: int, leftover: bool) -> None:
            offset = 0
            for doc_id, start, ids, doc_tokens in held.pop(window):
                out.add(doc_id, start, ids, doc_tokens, window, offset, leftover)
                offset += len(ids)

        for doc_id, own in encoded_rows(batches, tokenizer_path):
            ids = np.append(own, np.uint32(end_id))
            full = len(ids) // length * length
            for start in range(0, full, length):  # fills sequences of its own
                out.add(doc_id, start, ids[start : start + length], len(ids), number, 0)
                number += 1
            if rest := len(ids) - full:
                at = bisect_left(room, (rest, -1))
                if at == len(room):
                    if len(room) == windows:
                        close(room.pop(0)[1], leftover=False)  # the fullest
                    free, window = length, number
                    held[window] = []
                    number += 1
                else:
                    free, window = room.pop(at)
                held[window].append((doc_id, full, ids[full:].copy(), len(ids)))
                if free == rest:
                    close(window, leftover=False)
                else:
                    insort(room, (free - rest, window))
            yield from out.take(20_000)
        for _, window in room:
            close(window, leftover=True)
        yield from out.take()

    return work


def _merge(length: int, keep_ids: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(keep_ids)
        number, filled = _MERGED + (TaskContext.get().partitionId() << 33), 0
        for batch in batches:
            for row in batch.to_pylist():
                ids, start = np.frombuffer(row["ids"], "<u4"), row["start"]
                while len(ids):
                    part, ids = ids[: length - filled], ids[length - filled :]
                    out.add(row["doc_id"], start, part, row["doc_tokens"], number, filled)
                    start, filled = start + len(part), filled + len(part)
                    if filled == length:
                        number, filled = number + 1, 0
                yield from out.take(20_000)
        yield from out.take()

    return work


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = END_ID,
    length: int = SEQUENCE_LENGTH,
    windows: int = OPEN_WINDOWS,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence, without
    gaps from 0) and, with ``keep_ids``, ``ids`` (little-endian unsigned 32-bit integers).
    Each id, the end id that closes a document included, lies in exactly one piece.

    Only documents longer than a sequence are cut, and leftovers when they are merged; the
    merged sequences are full but for one in each merging task. A null or empty text
    becomes its end id alone; repeated rows are packed as often as they come; other columns
    are ignored. No documents: no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    packed = stored(on_arrow(texts, _pack(tokenizer_path, end_id, length, windows, keep_ids), PIECES), "packed-pieces")
    left = packed.where("leftover")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    spread = left.repartition(1 + tokens // _MERGE_TOKENS, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    merged = on_arrow(spread, _merge(length, keep_ids), PIECES)
    pieces = packed.where("not leftover").unionByName(merged).drop("leftover")
    return pieces if keep_ids else pieces.drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 4096 ids and return where each piece lies."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False)
