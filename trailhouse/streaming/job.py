"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame

from trailhouse.plans.lake import Lake
from trailhouse.sources.feeds import consume
from trailhouse.sources.tables import Batch

ACTIVITY_FEED = "activity_snapshots"
GEAR_FEED = "gear_snapshots"


class StreamJob(ABC):
    """Incrementally updates a table from a lake's feeds. Checkpoints and state are stored in the lake under ``name``.

    ``reads`` maps each feed to the columns that the job requires.
    """

    name: ClassVar[str]
    reads: ClassVar[dict[str, list[str]]] = {}

    def __init__(self, lake: Lake):
        self.lake = lake
        self.home = lake.streams / self.name

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all data that has arrived since the last call, then return. Uses one batch if no limit is given."""
        consume(self.source(files_per_batch), self.home, self.take)

    def feed(self, table: str, files_per_batch: int | None) -> DataFrame:
        """Return one of the lake's feeds as a streaming DataFrame with the columns listed in ``reads``."""
        return (
            self.lake.feeds.feed(table)
            .stream(files_per_batch)
            .select(*self.reads[table])
        )

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame that the job consumes."""

    @abstractmethod
    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. Must be idempotent, even when replayed after a failure at any point."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table for the batches processed so far."""
