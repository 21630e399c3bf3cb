"""Store token ids as length-delimited binary records, with an index for random access.

Records use TFRecord framing. All integers are little-endian, and checksums are masked CRC-32C::

    frame     length: u64, checksum of the length: u32, payload, checksum of the payload: u32
    payload   doc_id: i64, has_doc_id: u8, bytes per token id: u8, token ids

    <folder>/records/part-0000007.tfrecord
    <folder>/index/    Parquet, one row per record: file_no, offset, length, doc_id, n_tokens, token offset in the file
    <folder>/files/    Parquet, one row per file: file_no, global token offset. Written last, so it marks completion
"""

import os
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from trailhouse.llm.arrays import (
    between,
    counts_to_offsets,
    chunk_by_size,
    find_run_offsets,
)
from trailhouse.llm.checksums import Crc32c
from trailhouse.llm.encoding import Encoder
from trailhouse.llm.tasks import (
    BATCH_BYTES,
    CHUNK_BYTES,
    Columns,
    map_partitions,
    chunk_texts,
    sanitized_text,
)
from trailhouse.sources.storage import Location

_HEADER_FORMAT = "<q?B"
_PAYLOAD = slice(12, -4)

_INDEX_SCHEMA = "file_no int, offset long, length long, doc_id long, n_tokens long, start_in_file long"
_FILES_SCHEMA = "file_no int, file_start long"
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(
    docs: DataFrame, folder: Location, tokenizer_file: str, end_id: int
) -> None:
    """Write one record per row to the new ``folder``: the token ids of its full text, followed by ``end_id``.

    Records are sorted by ``doc_id`` within and across files, nulls first. Rows with duplicate ids are all written,
    ordered by a hash of their text. Null or empty text is encoded as just ``end_id``.

    The texts are range-partitioned by id in one shuffle, and each task streams its partition to a temporary file that
    is renamed once complete. A retried task writes the same bytes. ``folder`` needs a URI scheme that PyArrow supports.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    (folder / "records").create_folder()
    tokenizer = folder.spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_file = partial(_write_file, folder.arrow_uri, tokenizer, end_id)
    index_df = map_partitions(
        sorted_df.withColumn("text", sanitized_text()), write_file, _INDEX_SCHEMA
    )
    index_df.write.parquet((folder / "index").path)

    files_df = (
        _table(folder, "index", _INDEX_SCHEMA)
        .groupBy("file_no")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    # This unpartitioned window processes only one row per file.
    file_start = F.sum("tokens").over(Window.orderBy("file_no")) - col("tokens")
    files_df.select("file_no", file_start.alias("file_start")).write.parquet(
        (folder / "files").path
    )


def read_index(folder: Location) -> DataFrame:
    """Return each record's ``doc_id``, ``n_tokens``, ``start`` (global token offset) and file location."""
    joined_df = _table(folder, "index", _INDEX_SCHEMA).join(
        _table(folder, "files", _FILES_SCHEMA), "file_no"
    )
    start = (col("file_start") + col("start_in_file")).alias("start")
    return joined_df.select("doc_id", start, "n_tokens", "file_no", "offset", "length")


def read_records(
    folder: Location, index_df: DataFrame | None = None, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records listed in ``index_df`` (all by default) as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, with one unsigned 32-bit integer per token id. Records are returned in file order, or in a
    reproducible random order if ``shuffle_seed`` is set; only the index is shuffled. Corrupt data raises
    :class:`CorruptRecord`.
    """
    index_df = (read_index(folder) if index_df is None else index_df).select(
        "file_no", "offset", "length", "start"
    )
    sort_keys = (
        [col("start")]
        if shuffle_seed is None
        else [xxhash64("start", lit(shuffle_seed)), col("start")]
    )
    # Spark would otherwise size the partitions from the index, which is far smaller than the data each task reads.
    num_partitions = max(1, (folder / "records").count("*.tfrecord"))
    sorted_df = index_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_partitions(sorted_df, partial(_read, folder.arrow_uri), _RECORDS_SCHEMA)


def _table(folder: Location, name: str, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet((folder / name).path)


def _file_path(root: str, file_no: int) -> str:
    return f"{root}/records/part-{file_no:07d}.tfrecord"


def _frame_records(payloads: Sequence[bytes], crc: Crc32c) -> list[bytes]:
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return [
        b"".join(parts)
        for parts in zip(lengths, crc.masked(lengths), payloads, crc.masked(payloads))
    ]


def _get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the encoder, cached on the broadcast value so a worker reuses its word cache across a job's tasks."""
    if "encoder" not in tokenizer.value:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _write_file(
    uri: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # The encoder looks up each distinct word once per chunk, so larger chunks are more efficient.
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_texts(batch["text"], BATCH_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = _get_encoder(tokenizer)
    crc = Crc32c()
    file_no = TaskContext.get().partitionId()
    eos_bytes = np.array(end_id, encoder.id_type).tobytes()
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/records/_draft-{uuid.uuid4().hex}"
    tokens_written = 0
    with fs.open_output_stream(temp_path, compression=None) as output:
        for chunk in chain([first_chunk], chunks):
            doc_ids, encoded = chunk["doc_id"].to_pylist(), encoder(chunk["text"])
            headers = [
                struct.pack(
                    _HEADER_FORMAT, doc_id or 0, doc_id is not None, len(eos_bytes)
                )
                for doc_id in doc_ids
            ]
            frames = _frame_records(
                [
                    header + token_ids + eos_bytes
                    for header, token_ids in zip(headers, encoded)
                ],
                crc,
            )
            offsets = output.tell() + counts_to_offsets(
                [len(frame) for frame in frames]
            )
            starts = tokens_written + counts_to_offsets(
                [len(token_ids) // len(eos_bytes) + 1 for token_ids in encoded]
            )
            output.write(b"".join(frames))
            tokens_written = starts[-1]
            yield [file_no] * len(chunk), offsets[:-1], np.diff(
                offsets
            ), doc_ids, np.diff(starts), starts[:-1]
    fs.move(temp_path, _file_path(root, file_no))


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(uri)
    crc = Crc32c()
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_by_size(batch["length"].to_numpy(), CHUNK_BYTES)
    ):
        file_nos, offsets, lengths = (
            chunk[column].to_numpy() for column in ("file_no", "offset", "length")
        )
        frames = []
        # Fetch contiguous records in a file with a single range read.
        for run in between(
            find_run_offsets(file_nos, offsets - counts_to_offsets(lengths)[:-1])
        ):
            with fs.open_input_file(_file_path(root, file_nos[run.start])) as file:
                data = file.read_at(lengths[run].sum(), offsets[run.start])
            frames += [
                data[frame_slice]
                for frame_slice in between(counts_to_offsets(lengths[run]))
            ]
        payloads = [frame[_PAYLOAD] for frame in frames]
        for frame, expected_frame, file_no, offset in zip(
            frames, _frame_records(payloads, crc), file_nos, offsets
        ):
            if frame != expected_frame:
                raise CorruptRecord(
                    f"the record at byte {offset} of {_file_path(root, file_no)} is damaged"
                )
        doc_ids, sequences = zip(*map(_parse_payload, payloads))
        yield doc_ids, chunk["start"], [len(seq) for seq in sequences], [
            seq.tobytes() for seq in sequences
        ]


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_doc_id else None, token_ids.astype("<u4")
