"""Token ids as Arrow stream files of equal-length sequences.

A file is an Arrow IPC stream of uncompressed batches with two columns, ``ids`` and
``mask``: fixed-size lists of ``length`` ids and of ``length`` booleans.  Every sequence
takes the same number of bytes, so a reader maps a file into memory and finds sequence k
by arithmetic, without copying.  Texts follow each other in the order of their ids; only the
last sequence of a file is padded, and its mask says where.

The index names for each text its file, its place there and its place among all ids.

Null and empty texts hold the end id alone.  Rows with equal ids are ordered by their
texts; null ids come first.  An empty table gives no files and an empty index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir, workers_can_import
from .tables import lean, stored
from .tokens import encoder

SEQUENCES_IN_BATCH = 1024


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class SequenceWriter:
    """Writes ids that come text by text as sequences of one length."""

    def __init__(self, uri: str, length: int, id_type: np.dtype):
        self.length, self.pending, self.held, self.type = length, [], 0, id_type
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        store, path = open_store(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = store.open_output_stream(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.pending.append(ids.astype(self.type))
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_IN_BATCH:
            self._flush(self.length * SEQUENCES_IN_BATCH)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self.pending)
        while len(ids) >= size > 0:
            self._batch(ids[:size], size)
            ids = ids[size:]
        self.pending, self.held = [ids], len(ids)

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.stream.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.pending)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.stream.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the file's id ``start`` on; a view where one batch holds them."""
        parts = []
        for batch in self.batches:
            values = batch.column(0).flatten().to_numpy()
            if start < len(values) and count:
                parts.append(values[start:start + count])
                count -= len(parts[-1])
            start = max(0, start - len(values))
            if not count:
                break
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Write all texts under ``folder``; return the index: ``doc_id, file, at, start, n_tokens``.

    ``at`` counts ids from the file's begin, ``start`` from that of the first text.  Files of
    attempts that were lost aren't in the index.
    """
    workers_can_import(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, at = encoder(tokenizer), None, 0
        kind = np.dtype(np.uint16 if max(encode.size, end_id + 1) <= 1 << 16 else np.uint32)
        index = []
        for batch in batches:
            if out is None:
                uri = f"{folder}/{uuid.uuid4().hex}.arrows"
                out = SequenceWriter(uri, length, kind)
            counts = []
            for ids in encode.encode(batch.column(1)):
                out.add(np.append(ids, np.uint32(end_id)))
                counts.append(len(ids) + 1)
            count = np.array(counts, np.int64)
            # The index is handed on only when the file is complete.
            index.append(pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([uri] * len(batch)), batch.column(2),
                 pa.array(at + np.cumsum(count) - count), pa.array(count)], ["doc_id", "file", "part", "at", "n_tokens"]))
            at += int(count.sum())
        if out is not None:
            out.close()
        yield from index

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    index = stored(ordered.mapInArrow(
        lean(write), f"doc_id {kind}, file string, part int, at bigint, n_tokens bigint"), "token-index")
    # One row for each file: its place is the sum of the files before it.
    sizes = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "at", (F.col("before") + F.col("at")).alias("start"),
                                            "n_tokens")


def read_tokens(index: DataFrame) -> DataFrame:
    """The index with ``ids_crc32``, the checksum of each text's ids (unsigned 32 bits) read from its file."""
    workers_can_import(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, at, count in zip(*(batch.column(k).to_pylist() for k in (1, 2, 4))):
                if uri != name:
                    name, file = uri, SequenceFile(uri)
                sums.append(crc32(file.ids(at, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    names = index.columns
    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(
        lean(read), f"doc_id {kind}, file string, at bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_checksums(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Write the files to the shared scratch folder and read every text back from them."""
    folder = scratch_dir(docs.sparkSession, "token-files")
    return read_tokens(write_token_files(docs, tokenizer, folder, length, end_id))
