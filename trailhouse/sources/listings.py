"""Distributed file listing: the executors build and store a ``path, length`` table of a folder's files.

Spark's file sources hold an entry for every file on the driver, and a raw folder has millions of files. Paths here
are relative to the listed folder and start with a slash.
"""

import math
import re
import uuid
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from trailhouse.schemas import to_ddl
from trailhouse.sources.feeds import Feed
from trailhouse.sources.scratch import Materializer, workspace
from trailhouse.sources.storage import Location

FILES_PER_LIST = 10_000

_LISTING_SCHEMA = {"path": "string", "length": "bigint"}
# Matches names that Spark's readers ignore, at any level of the path.
_HIDDEN_PATH_PATTERN = re.compile(r"/\.|/_[^/=]*(/|\Z)|\._COPYING_(/|\Z)")


class Listing(NamedTuple):
    """Rows of ``path, length``, with the approximate number of files and bytes to read per batch."""

    rows: DataFrame
    files: int
    bytes: int


def list_files(folder: Location) -> DataFrame:
    """Recursively list the non-hidden files under ``folder``, distributing its subfolders across all cores."""
    uri = folder.arrow_uri
    hidden_pattern = _HIDDEN_PATH_PATTERN
    rows_per_batch = FILES_PER_LIST
    schema = pa.schema({"path": pa.string(), "length": pa.int64()})

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry, marked by a null length, with the folder's contents."""
        file_types = (
            [FileType.File] if recursive else [FileType.File, FileType.Directory]
        )

        def list_partition(batches):
            fs, root = FileSystem.from_uri(uri)
            rows = []
            for batch in batches:
                yield batch.drop_null()
                for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
                    selector = FileSelector(
                        root + path, allow_not_found=True, recursive=recursive
                    )
                    for entry in fs.get_file_info(selector):
                        if entry.type in file_types and not hidden_pattern.search(
                            rel_path := entry.path.removeprefix(root)
                        ):
                            rows.append(
                                {
                                    "path": rel_path,
                                    "length": entry.size if entry.is_file else None,
                                }
                            )
                        if len(rows) == rows_per_batch:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

        return entries_df.mapInArrow(
            lambda batches: (batch.cast(schema) for batch in list_partition(batches)),
            to_ddl(_LISTING_SCHEMA),
        )

    root_df = folder.spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS length"
    )
    children_df = expand_folders(root_df, recursive=False)
    repartitioned_df = children_df.repartition(
        folder.spark.sparkContext.defaultParallelism, "path"
    )
    return expand_folders(repartitioned_df, recursive=True)


def materialize_listing(files_df: DataFrame, materializer: Materializer) -> Listing:
    """Materialize a listing so that retried tasks see the same files, even if new ones have arrived."""
    metrics = Observation()
    listing_df = materializer(
        files_df.observe(
            metrics,
            count("*").alias("files"),
            zeroifnull(F.sum("length")).alias("bytes"),
        )
    )
    return Listing(listing_df, **metrics.get)


def stream_listing(
    folder: Location, manifest_root: Location, files_per_batch: int | None = None
) -> Listing:
    """Return a streaming listing that emits each file currently in ``folder`` once.

    Files not yet recorded under ``manifest_root`` are written to new manifests there. The stream reads the manifests,
    so the driver tracks only those. Files that an interrupted call did not record are picked up by the next call;
    the manifests it did write keep the size set by its own ``files_per_batch``.
    """
    manifest_feed = Feed(manifest_root, _LISTING_SCHEMA)
    manifests_per_batch = (
        math.ceil(files_per_batch / FILES_PER_LIST) if files_per_batch else None
    )
    files_per_manifest = (
        files_per_batch // manifests_per_batch if files_per_batch else FILES_PER_LIST
    )
    files_df = list_files(folder)
    if manifest_root.names():
        # Use a sort-merge join: a broadcast would collect every known path on the driver.
        files_df = files_df.join(
            manifest_feed.read().hint("merge"), "path", "left_anti"
        )
    with workspace(folder.spark) as materializer:
        new_listing = materialize_listing(files_df, materializer)
        if new_listing.files:
            manifest_df = (
                _repartition_into_manifests(new_listing, files_per_manifest)
                if files_per_batch
                else new_listing.rows.hint("rebalance")
            )
            manifest_df.write.option("maxRecordsPerFile", files_per_manifest).parquet(
                (manifest_root / uuid.uuid4().hex).path
            )
    batch_file_count = min(new_listing.files, files_per_batch or new_listing.files)
    return Listing(
        manifest_feed.stream(manifests_per_batch),
        batch_file_count,
        new_listing.bytes * batch_file_count // max(new_listing.files, 1),
    )


def _repartition_into_manifests(listing: Listing, files_per_manifest: int) -> DataFrame:
    """Repartition so at most one manifest is partial. Batches are sized by manifest count, so more would add batches."""
    num_buckets = math.ceil(listing.files / FILES_PER_LIST)
    bucketed_df = listing.rows.withColumn(
        "slice", pmod(xxhash64("path"), lit(num_buckets)).cast("int")
    )
    bucket_sizes = dict(bucketed_df.groupBy("slice").count().collect())
    bucket_offsets = lit(
        list(
            accumulate(
                (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)),
                initial=0,
            )
        )
    )
    row_index = (
        get(bucket_offsets, "slice")
        + row_number().over(Window.partitionBy("slice").orderBy("path"))
        - 1
    )
    return (
        bucketed_df.withColumn("list", floor(row_index / files_per_manifest))
        .repartition(num_buckets, "list")
        .select(*_LISTING_SCHEMA)
    )
