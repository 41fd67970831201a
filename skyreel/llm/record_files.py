"""Token ids in framed binary record files, with an offset index for reading them in any order.

A record file is a sequence of frames, all integers little-endian:

    payload length (8 bytes) | masked CRC-32 of those 8 bytes (4 bytes) | payload | its masked CRC-32 (4 bytes)

The payload is one byte with the width of an id in bytes (2 or 4), then the ids. The checksums are
masked (rotated and shifted) so that checksums of data that itself holds checksums stay meaningful.
The index is a Parquet table with one row per record: doc_id, file, part, offset, n_tokens and
start_in_file, the number of ids before the record in its file. Spark commits it after all files
are complete, and it names only files of successful tasks; files of lost tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyreel.llm.encoding import encoder

INDEX_SCHEMA = "doc_id long, file string, part int, offset long, n_tokens long, start_in_file long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray, width: int) -> bytes:
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload)))
    )


def read_frame(file) -> np.ndarray:
    """The ids of the record at the file's position; ValueError if a checksum doesn't fit."""
    head = file.read(12)
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    length = struct.unpack("<Q", head[:8])[0]
    body = file.read(length + 4)
    if len(body) < length + 4 or masked_crc(body[:length]) != struct.unpack("<I", body[length:])[0]:
        raise ValueError("damaged record")
    return np.frombuffer(body, f"<u{body[0]}", offset=1, count=(length - 1) // body[0]).astype("<u4")


def open_folder(uri: str):
    """The file system and path of a folder given as a path or a URI such as hdfs://... ."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), add ``end_id`` and write record files.

    Records stand in ascending doc_id order (nulls first) within and across files. A null or empty
    text gives a record of the end id alone, repeated rows a record each, an empty table no
    record. ``folder`` must be new and on storage that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        width = 2 if max(encode.vocabulary_size - 1, end_id) < 1 << 16 else 4
        files, root = open_folder(folder)
        part, offset, start = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        files.create_dir(f"{root}/records", recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        with files.open_output_stream(f"{root}/records/{name}", buffer_size=1 << 20) as out:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode(t.as_py() for t in batch.column(1))):
                    record = frame(np.frombuffer(ids + end, "<u4"), width)
                    out.write(record)
                    rows.append((doc_id, name, part, offset, len(ids) // 4 + 1, start))
                    offset += len(record)
                    start += len(ids) // 4 + 1
                yield index_batch(rows)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder.rstrip('/')}/index")


def write_sequences(pieces: DataFrame, folder: str, id_type: str = "<u4") -> None:
    """Write packed sequences as record files, one record for each sequence.

    ``pieces`` has sequence_id, offset and ids, numbers of the numpy type ``id_type`` (``<u2`` or ``<u4``).
    The index has the sequence's number as doc_id. ``folder`` must be new and on storage that all
    executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        part, offset, start = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        files.create_dir(f"{root}/records", recursive=True)
        rows = ((i.as_py(), ids.as_py()) for batch in batches for i, ids in zip(*batch.columns))
        with files.open_output_stream(f"{root}/records/{name}", buffer_size=1 << 20) as out:
            index = []
            for sequence, group in groupby(rows, key=itemgetter(0)):
                ids = np.frombuffer(b"".join(own for _, own in group), id_type)
                record = frame(ids, ids.itemsize)
                out.write(record)
                index.append((sequence, name, part, offset, len(ids), start))
                offset += len(record)
                start += len(ids)
            yield index_batch(index)

    gathered = pieces.select("sequence_id", "offset", "ids").repartition("sequence_id")
    in_place = gathered.sortWithinPartitions("sequence_id", "offset").select("sequence_id", "ids")
    in_place.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder.rstrip('/')}/index")


def index_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "file", "part", "offset", "n_tokens", "start_in_file"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with ``start``, the number of ids before each record in all files."""
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "part").withColumn("start", F.col("file_start") + F.col("start_in_file"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name, in any number and order: doc_id, start, ids (binary).

    ids holds little-endian unsigned 32-bit integers. Each task reads whole files' rows together
    and seeks to every record's offset.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, file = None, None
        for batch in batches:
            doc_ids, starts, ids, size = [], [], [], 0
            for doc_id, start, wanted, offset in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != name:
                    if file:
                        file.close()
                    name, file = wanted, files.open_input_file(f"{root}/records/{wanted}")
                file.seek(offset)
                doc_ids.append(doc_id)
                starts.append(start)
                ids.append(read_frame(file).tobytes())
                size += len(ids[-1])
                if size > 1 << 24:
                    yield records_batch(doc_ids, starts, ids)
                    doc_ids, starts, ids, size = [], [], [], 0
            yield records_batch(doc_ids, starts, ids)

    files = index.select("file").distinct().count()
    rows = index.select("doc_id", "start", "file", "offset").repartition(max(files, 1), "file")
    return rows.sortWithinPartitions("file", "offset").mapInArrow(read, "doc_id long, start long, ids binary")


def records_batch(doc_ids: list, starts: list, ids: list) -> pa.RecordBatch:
    arrays = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "ids"])
