"""Token ids as files of equal-length sequences that can be read in place.

A file is an Arrow IPC stream of record batches of ``BATCH_SEQUENCES`` rows with two fixed-size-list columns:
``ids`` (unsigned 16-bit where the vocabulary fits, else 32-bit) and ``mask`` (true for ids, false for the
padding that ends a file).  Lists of one fixed size have no offsets, so a memory-mapped file gives sequence i
without copying or decoding anything before it.  Documents run on from one sequence into the next.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.llm.encoding import worker_encoder

BATCH_SEQUENCES = 256
INDEX_SCHEMA = "doc_id long, file string, file_offset long, n_tokens long"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True), path) if isinstance(system, fs.LocalFileSystem) else (system, path)


class TokenFileWriter:
    """Writes one file, batch by batch."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        system, path = _file_system(path)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.out = system.open_output_stream(path)
        self.stream = pa.ipc.new_stream(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= BATCH_SEQUENCES * self.length:
            self._write(self.n_waiting // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.waiting)
        size = sequences * self.length
        flat, self.waiting = ids[:size], [ids[size:]]
        self.n_waiting = len(ids) - len(flat)
        mask = np.arange(size) < len(flat)
        flat = np.pad(flat, (0, size - len(flat)))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (flat, mask)]
        self.stream.write_table(pa.Table.from_arrays(columns, schema=self.schema), max_chunksize=BATCH_SEQUENCES)

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // self.length))
        self.stream.close()
        self.out.close()


class TokenFile:
    """Random access to the sequences and ids of one file, without copies where the file system maps files."""

    def __init__(self, path: str):
        system, path = _file_system(path)
        self.batches = list(pa.ipc.open_stream(system.open_input_file(path)))
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else 1

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self.batches)

    def _column(self, batch: int, name: str) -> np.ndarray:
        return self.batches[batch].column(name).flatten().to_numpy(zero_copy_only=name == "ids")

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``i``."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        part = slice(row * self.length, (row + 1) * self.length)
        return self._column(batch, "ids")[part], self._column(batch, "mask")[part]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, across sequences."""
        size, parts = BATCH_SEQUENCES * self.length, []
        for batch in range(start // size, -(-stop // size)):
            parts.append(self._column(batch, "ids")[max(0, start - batch * size):stop - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint16)])


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str, end_id: int, length: int = 2048,
                      file_tokens: int = 1 << 26, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending order of ids to ``folder``.

    Returns the stored index: one row per document with its file, its first id's place there and its number
    of ids.  ``folder`` must be one that all executors share.  Empty and null texts have the end id alone;
    rows that repeat an id stand in the order of their texts; rows without an id come first.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = worker_encoder(tokenizer.value), None
        dtype = np.dtype(np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if writer is None:
                    # A task that runs again writes new files; the index names those of the attempt that counted.
                    path = f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
                    writer = TokenFileWriter(path, length, dtype)
                ids = np.frombuffer(encoder.encode([text])[0] + end, np.uint32)
                rows.append((doc_id, path, writer.n_tokens, len(ids)))
                writer.add(ids)
                if writer.n_tokens >= file_tokens:
                    writer.close()
                    writer = None
            yield pd.DataFrame(rows, columns=["doc_id", "file", "file_offset", "n_tokens"]).astype({"doc_id": "Int64"})
        if writer:
            writer.close()

    ordered = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every document back from the files: its place among all ids, its length and a checksum of its ids.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, rows in batch.groupby("file"):
                tokens = TokenFile(path)
                sums = [zlib.crc32(tokens.tokens(a, a + n).astype("<u4")) for a, n in zip(rows["file_offset"], rows["n_tokens"], strict=True)]
                out.append(pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "start": rows["file_start"] + rows["file_offset"],
                                         "n_tokens": rows["n_tokens"], "ids_crc32": sums}))
            if out:
                yield pd.concat(out)

    placed = index.join(files, "file").repartition("file")
    return placed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
