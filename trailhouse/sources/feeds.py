"""Incremental file ingestion with Structured Streaming, so that each file is read once."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trailhouse.schemas import Schema, to_ddl
from trailhouse.session import limit_listing_parallelism
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import Batch

# By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A landing folder for files that share a schema. Names that start with an underscore are ignored."""

    folder: Location
    schema: Schema
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the files currently in the folder as a batch DataFrame."""
        reader = self.folder.spark.read.format(self.file_format).schema(
            to_ddl(self.schema)
        )
        with limit_listing_parallelism(self.folder.spark):
            return reader.load(self.folder.path, recursiveFileLookup=True)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream. Without ``files_per_batch``, all new files go into one micro-batch."""
        if not self.folder.exists():
            self.folder.create_folder()
        reader = self.folder.spark.readStream.format(self.file_format).schema(
            to_ddl(self.schema)
        )
        reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        with limit_listing_parallelism(self.folder.spark):
            return reader.load(self.folder.path)


def checkpoint_folder(stream_root: Location) -> Location:
    """Return the checkpoint location that :func:`consume` uses for the stream at ``stream_root``."""
    return stream_root / "checkpoint"


def consume(
    stream_df: DataFrame,
    stream_root: Location,
    process_batch: Callable[[DataFrame, Batch], object],
) -> None:
    """Call ``process_batch`` on each micro-batch of data that has arrived since the last call, then return.

    The checkpoint is stored under ``stream_root``. An interrupted batch is replayed with the same rows and batch
    id, so ``process_batch`` must pass its :class:`Batch` to every write to stay idempotent.
    """
    # The query id is tied to the checkpoint. If the checkpoint is lost, the new batch 0 is not mistaken for a replay.
    query_id: Future[str] = Future()
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, Batch(query_id.result(), batch_id))
    )
    with limit_listing_parallelism(stream_root.spark):
        query = (
            writer.option("checkpointLocation", checkpoint_folder(stream_root).path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query_id.set_result(query.id)
            query.awaitTermination()
        finally:
            query.stop()
