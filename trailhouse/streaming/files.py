"""Streaming ingestion of raw activity files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from trailhouse.operators.joins import union_all
from trailhouse.plans.lake import Lake
from trailhouse.schemas import RAW_FILES
from trailhouse.session import run_concurrently
from trailhouse.sources import documents
from trailhouse.sources.raw_files import find_empty_files, manifest_folder, stream_files
from trailhouse.sources.scratch import workspace
from trailhouse.sources.tables import Batch, KeyedTable, Table
from trailhouse.streaming.job import StreamJob
from trailhouse.streaming.ledger import DeduplicationStore


class FileIngestion(StreamJob):
    """Ingests each raw activity file once, as it arrives, and maintains ingestion metrics per athlete.

    Parsed elements are appended to ``elements`` and rejected files to ``unusable_files``.
    """

    name = "file_intake"

    COUNTS = ["files_loaded", "files_rejected", "elements", "activities"]
    SCHEMA = {
        "athlete_id": "bigint",
        **dict.fromkeys(COUNTS, "bigint"),
        "latest_snapshot_at": "timestamp_ntz",
    }
    UNUSABLE = {**RAW_FILES, "reason": "string"}

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.elements = Table(self.home / "elements")
        self.unusable_files = Table(self.home / "unusable_files")
        self._seen = DeduplicationStore(self.home / "seen", bucket_by="athlete_id")
        self._figures = KeyedTable(self.home / "figures", self._add_up)

    def catch_up(self, files_per_batch: int | None = None) -> None:
        super().catch_up(files_per_batch)
        if (empty_files_df := find_empty_files(self.lake.raw_activities)) is not None:
            rejected_df = documents.inspect_activity_files(empty_files_df).select(
                *self.UNUSABLE
            )
            self.unusable_files.append(
                rejected_df.subtract(self.unusable_files.read(if_missing=self.UNUSABLE))
            )

    def source(self, files_per_batch: int | None) -> DataFrame:
        has_ingested_files = any(
            table.exists() for table in (self.elements, self._figures)
        )
        if has_ingested_files and not manifest_folder(self.home).exists():
            raise FileNotFoundError(
                f"the intake at {self.home.path} has no list of the files it has taken, and would count them again; "
                "move that folder aside to rebuild it from the raw files"
            )
        return stream_files(
            self.lake.raw_activities, files_per_batch, in_parts=True, home=self.home
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        with workspace(batch_df.sparkSession) as materialize:
            parsed_df = documents.parse_activity_files(batch_df, materialize)
            elements_df = parsed_df.dropna(subset="element_no").drop(
                "reason", "content"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.elements.append(elements_df, batch),
                lambda: self.unusable_files.append(
                    parsed_df.dropna(subset="reason").select(*self.UNUSABLE), batch
                ),
                lambda: self._count(parsed_df, batch),
            )

    def read(self) -> DataFrame:
        rejected_df = self.unusable_files.read(self.UNUSABLE).select(
            "athlete_id", lit(1).alias("files_rejected")
        )
        return self._add_up(
            union_all([self._figures.read(if_missing=self.SCHEMA), rejected_df])
        )

    def _count(self, parsed_df: DataFrame, batch: Batch) -> None:
        is_valid = col("reason").isNull()
        is_element = col("element_no").isNotNull()
        is_first_in_file = ~is_element | (col("element_no") == 1)
        file_metrics_df = parsed_df.groupBy("athlete_id").agg(
            count_if(is_valid & is_first_in_file).alias("files_loaded"),
            lit(0).alias("files_rejected"),
            count_if(is_element).alias("elements"),
            F.max(when(is_valid, col("snapshot_at"))).alias("latest_snapshot_at"),
        )
        new_df = self._seen.admit(
            parsed_df.select("athlete_id", "activity_id").dropna(), batch
        )
        activity_counts_df = new_df.groupBy("athlete_id").agg(
            count("*").alias("activities")
        )
        self._figures.upsert(union_all([file_metrics_df, activity_counts_df]), batch)

    def _add_up(self, metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("athlete_id").agg(
            *[zeroifnull(F.sum(column)).alias(column) for column in self.COUNTS],
            F.max("latest_snapshot_at").alias("latest_snapshot_at"),
        )
