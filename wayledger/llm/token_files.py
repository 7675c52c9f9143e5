"""Token ids of a corpus in Arrow files that training jobs read at random without copying.

Documents lie one after another in ascending ``doc_id`` order, each closed by an end id.
A file holds record batches of equal-length sequences: ``ids`` and ``mask`` are
fixed-size lists, so sequence *k* starts at byte *k x size* of a memory-mapped buffer. The
mask is false on the padding that fills up a file's last sequence. A second small file
beside it, ``*.docs.arrow``, tells where each document starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table, stored, text_or_empty
from wayledger.llm.token_ids import encoded_rows, encoder, tokenizer_file
from wayledger.session import new_output_dir

END_ID = 0
SEQUENCE_LENGTH = 2048
_BATCH = 256  # sequences in a record batch
_FILE_COLUMNS = "file string, part long, docs long, tokens long"


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri) if "://" in uri else (pyarrow.fs.LocalFileSystem(), uri)


def _list_array(values: np.ndarray, size: int) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), size)


class SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them batch by batch."""

    def __init__(self, sink, id_type: np.dtype, length: int) -> None:
        self.length, self.id_type = length, id_type
        kind = pa.from_numpy_dtype(id_type)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.id_type))
        self.waiting += len(ids)
        if self.waiting >= _BATCH * self.length:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, self.id_type)
        # Readers find a sequence by its number, so all record batches but the last are full.
        size = _BATCH * self.length
        fit = len(ids) // size * size if whole else len(ids)
        ids, rest = ids[:fit], ids[fit:]
        pad = -len(ids) % self.length
        mask = np.arange(len(ids) + pad) < len(ids)
        ids = np.concatenate([ids, np.zeros(pad, self.id_type)])
        for at in range(0, len(ids), size):
            part = slice(at, at + size)
            columns = [_list_array(ids[part], self.length), _list_array(mask[part], self.length)]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.held, self.waiting = [rest], len(rest)

    def close(self) -> None:
        self._write(whole=False)
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write the ids of all documents to Arrow files in ``folder``; return one row per file.

    ``folder`` must be storage that all executors share. Columns: ``file``, ``part`` (files
    in ascending ``doc_id`` order), ``docs``, ``tokens``. A null text counts as empty and
    holds only the end id; null ids come first, repeated ids lie side by side by text;
    other columns are ignored. No documents: no files.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = np.dtype("<u2") if max(encoder(tokenizer_path).vocabulary, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        task = TaskContext.get()
        store, root = _open_folder(folder)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        ids_of, starts, total, writer = [], [], 0, None
        for doc_id, own in encoded_rows(batches, tokenizer_path):
            if writer is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(f"{root}/{name}.arrow")
                writer = SequenceWriter(sink, id_type, length)
            ids = np.append(own, np.uint32(end_id))
            ids_of.append(doc_id)
            starts.append(total)
            total += len(ids)
            writer.add(ids)
        if writer is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"doc_id": pa.array(ids_of, pa.int64()), "start": pa.array(starts, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.docs.arrow") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "part": pa.array([task.partitionId()], pa.int64()), "docs": pa.array([len(starts)], pa.int64()), "tokens": pa.array([total], pa.int64())}
        )

    ordered = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # Stored at once: the files are written by exactly one run of each task.
    return stored(on_arrow(ordered, work, _FILE_COLUMNS), "token-files-list")


class TokenFile:
    """Random access to one file; a local file is memory-mapped and its ids are never copied."""

    def __init__(self, folder: str, name: str) -> None:
        store, root = _open_folder(folder)

        def opened(path: str) -> pa.ipc.RecordBatchFileReader:
            local = isinstance(store, pyarrow.fs.LocalFileSystem)
            return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))

        self.reader = opened(f"{root}/{name}.arrow")
        self.length = self.reader.schema.field("ids").type.list_size
        self.index = opened(f"{root}/{name}.docs.arrow").read_all()
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def _batch(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            column = self.reader.get_batch(number).column(0)
            self._last = (number, column.flatten().to_numpy(zero_copy_only=True))
        return self._last[1]

    def ids(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Views of the ids from ``start`` to ``end`` of the file's token stream."""
        size = self.length * _BATCH
        for number in range(start // size, -(-end // size)):
            yield self._batch(number)[max(0, start - number * size) : end - number * size]


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read token files back: per document its place in the whole stream, length and checksum.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id), ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``file``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                starts = file.index["start"].to_numpy()
                ends = np.append(starts[1:], row["tokens"])
                sums = np.zeros(len(starts), np.int64)
                for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
                    crc = 0
                    for ids in file.ids(start, end):
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    sums[i] = crc
                yield pa.RecordBatch.from_arrays(
                    [
                        file.index["doc_id"].combine_chunks(),
                        pa.array(starts + row["before"]),
                        pa.array(ends - starts),
                        pa.array(sums),
                        pa.array([row["file"]] * len(starts)),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "file"],
                )

    # One row per file: the running sum is over as many rows as there are files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "part")
    return on_arrow(spread, work, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into Arrow token files and return each document's place and checksum."""
    folder = new_output_dir(spark, "token-files")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files, folder)
