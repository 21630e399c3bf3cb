"""Write, list and read raw JSON files on the executors.

Files are stored at ``<folder>/athlete_id=<n>/<file id>-<file name>``, so files with the same name do not overwrite
each other. In a DataFrame, each file is a row of ``file_id, athlete_id, file_name, content``.
"""

import itertools
import math
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Literal

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    unhex,
    when,
    zeroifnull,
)

from trailhouse.schemas import RAW_FILES
from trailhouse.sources import json_arrays
from trailhouse.sources.feeds import checkpoint_folder
from trailhouse.sources.listings import (
    Listing,
    materialize_listing,
    list_files,
    stream_listing,
)
from trailhouse.sources.scratch import materialize
from trailhouse.sources.sizes import estimated_bytes
from trailhouse.sources.storage import Location, glob_as_regex
from trailhouse.sources.tables import create_empty_df

PART_BYTES = 2 * 2**20

_FILES_PER_TASK = 2000
_BYTES_PER_TASK = 32 * 2**20
_PATH_PATTERN = r"/athlete_id=(-?\d+)/(?:(-?\d+)-)?(.+)"
_SAFE_NAME_PATTERN = r"^[\w ()-]{1,200}\.json\z"

# Executors need PyArrow but not this package: the nested functions they run and json_arrays are pickled by value.
cloudpickle.register_pickle_by_value(json_arrays)


def write_files(files: DataFrame, folder: Location) -> int:
    """Write one UTF-8 file per row, skipping existing files, and return the number written."""
    return write_file_parts(files.withColumn("part_no", lit(1)), folder, files.count())


def write_file_parts(
    parts_df: DataFrame, folder: Location, files: int, preference: Sequence[Column] = ()
) -> int:
    """Like :func:`write_files`, but concatenate each file's parts in ``part_no`` order. ``files`` is the file count.

    A file's parts are deduplicated on ``part_no``, keeping the first in ``preference`` order. Parts are streamed to
    storage sequentially, so a whole file is never held in memory.
    """
    num_tasks = _get_task_count(folder, files, estimated_bytes(parts_df))
    repartitioned_df = parts_df.select("*", _relative_path()).repartition(
        max(1, min(num_tasks, files)), "path"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("path", "part_no", *preference)
    return _write(sorted_df.select("path", "part_no", "content"), folder)


def read_files(
    folder: Location,
    if_missing: Literal["error", "empty"] = "error",
    names: str = "*",
    in_parts: bool = False,
) -> DataFrame:
    """Read the non-empty files under ``folder`` whose names end in the glob ``names``; see :func:`find_empty_files`.

    ``file_id`` defaults to 0 for a file without an id prefix, as does ``athlete_id`` outside an athlete's folder.

    Files larger than ``PART_BYTES`` are streamed rather than loaded whole, and JSON arrays are split into smaller arrays
    that are repartitioned across all cores. With ``in_parts``, each part is a row with its offset in ``elements_before``
    (null for small files). Otherwise, only the first part of each file is returned.
    """
    if if_missing not in ("error", "empty"):
        raise ValueError(f"if_missing must be 'error' or 'empty', not {if_missing!r}")
    if not folder.exists():
        if if_missing == "error":
            raise FileNotFoundError(f"the raw folder {folder.path} does not exist")
        return create_empty_df(
            folder.spark,
            RAW_FILES | ({"elements_before": "bigint"} if in_parts else {}),
        )
    matches_glob = substring_index("path", "/", -1).rlike(
        glob_as_regex(folder.spark, f"*{names}")
    )
    return _with_contents(
        materialize_listing(list_files(folder).filter(matches_glob), materialize),
        folder,
        in_parts,
    )


def stream_files(
    folder: Location,
    files_per_batch: int | None = None,
    in_parts: bool = False,
    home: Location | None = None,
) -> DataFrame:
    """Like :func:`read_files`, but as a stream that emits each file once, with all its parts in one micro-batch.

    Only files that exist now are included; call again for later arrivals. Manifests are stored with the checkpoint
    under ``home``. Streams without a ``home`` share manifests in ``folder`` and must not start concurrently.
    """
    manifest_root = manifest_folder(home) if home else folder / "_listed"
    return _with_contents(
        stream_listing(folder, manifest_root, files_per_batch), folder, in_parts
    )


def manifest_folder(home: Location) -> Location:
    """Return the manifest folder of the stream at ``home``. It is inside the checkpoint, so they share a lifetime."""
    return checkpoint_folder(home) / "listed"


def find_empty_files(folder: Location) -> DataFrame | None:
    """Return the zero-byte files, which this module's readers skip, or None if there are none."""
    empty_files_df = list_files(folder).filter(col("length") == 0)
    return (
        materialize(
            empty_files_df.select(
                *_file_identity_columns(folder), lit("").alias("content")
            )
        )
        if empty_files_df.count()
        else None
    )


def _with_contents(listing: Listing, folder: Location, in_parts: bool) -> DataFrame:
    part_bytes = min(
        PART_BYTES, int(folder.spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    ignore_missing = (
        folder.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
    )
    uri = folder.arrow_uri
    schema = pa.schema(
        {"path": "string", "content": "binary", "elements_before": "int64"}
    )

    def read_parts(stream, length):
        if length <= part_bytes:
            return [(None, stream.read())]
        return json_arrays.split_array(
            iter(partial(stream.read, part_bytes), b""), part_bytes
        )

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                stream = fs.open_input_file(root + file["path"])
            except FileNotFoundError:
                if ignore_missing:
                    continue
                raise
            with stream:
                for elements_before, part in read_parts(stream, file["length"]):
                    rows.append(
                        {
                            "path": file["path"],
                            "content": part,
                            "elements_before": elements_before,
                        }
                    )
                    buffered_bytes += len(part)
                    if buffered_bytes >= part_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_contents(condition: Column) -> DataFrame:
        repartitioned_df = listing.rows.filter(condition).repartition(
            _get_task_count(folder, listing.files, listing.bytes), "path"
        )
        return repartitioned_df.mapInArrow(
            read_partition, "path string, content binary, elements_before bigint"
        )

    small_files_df = read_contents(col("length").between(1, part_bytes))
    parts_df = read_contents(col("length") > part_bytes)
    num_partitions = max(
        _get_default_parallelism(folder),
        int(folder.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    contents_df = small_files_df.unionByName(
        parts_df.repartition(num_partitions, "path", "elements_before")
    )
    result_df = contents_df.select(
        *_file_identity_columns(folder),
        col("content").cast("string"),
        "elements_before",
    )
    return (
        result_df
        if in_parts
        else result_df.filter(zeroifnull("elements_before") == 0).select(*RAW_FILES)
    )


def _relative_path() -> Column:
    """Build a file's relative path. Names come from the data, so hex-encode any that are too long or risk path traversal."""
    name = col("file_name")
    encoded_name = concat(lit("~"), regexp_replace(F.hex(name), "(.{200})", "$1/~"))
    stored_name = when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(encoded_name)
    return format_string(
        "athlete_id=%d/%d-%s", "athlete_id", "file_id", stored_name
    ).alias("path")


def _file_identity_columns(folder: Location) -> list[Column]:
    """Extract ``file_id``, ``athlete_id`` and ``file_name`` for the file at ``path`` under ``folder``."""
    file_uri = concat(lit(folder.uri), "path")
    athlete_id, file_id, stored_name = (
        regexp_extract(file_uri, _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    name = (
        when(
            stored_name.startswith("~"),
            unhex(translate(stored_name, "/~", "")).cast("string"),
        )
        .when(file_id != "", stored_name)
        .otherwise(substring_index("path", "/", -1))
    )
    return [
        zeroifnull(file_id.try_cast("bigint")).alias("file_id"),
        zeroifnull(athlete_id.try_cast("bigint")).alias("athlete_id"),
        name.alias("file_name"),
    ]


def _get_task_count(folder: Location, files: int, total_bytes: int) -> int:
    """Return the task count: at least one per core even for small inputs, since file open overhead dominates."""
    return math.ceil(
        max(
            _get_default_parallelism(folder),
            files / _FILES_PER_TASK,
            total_bytes / _BYTES_PER_TASK,
        )
    )


def _get_default_parallelism(folder: Location) -> int:
    return folder.spark.sparkContext.defaultParallelism


def _write(parts_df: DataFrame, folder: Location) -> int:
    """Write sorted rows of ``path, part_no, content`` and return the number of files created."""
    (folder / "_drafts").create_folder()
    uri = folder.arrow_uri

    def write_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        files_written, last_folder = 0, None
        for path, file_parts in itertools.groupby(
            rows, key=lambda row: f"{root}/{row['path']}"
        ):
            if fs.get_file_info(path).type != FileType.NotFound:
                continue
            if last_folder != path.rpartition("/")[0]:
                last_folder = path.rpartition("/")[0]
                fs.create_dir(last_folder)
            temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
            output = fs.open_output_stream(temp_path, compression=None)
            try:
                with output:
                    for _, versions in itertools.groupby(
                        file_parts, key=lambda row: row["part_no"]
                    ):
                        output.write((next(versions)["content"] or "").encode())
                    if output.tell() == 0:
                        # Spark's readers would skip a zero-byte file.
                        output.write(b"\n")
                fs.move(temp_path, path)
            except BaseException:
                fs.delete_file(temp_path)
                raise
            files_written += 1
        yield pa.record_batch({"written": [files_written]})

    return sum(
        count
        for (count,) in parts_df.mapInArrow(write_partition, "written bigint").collect()
    )
