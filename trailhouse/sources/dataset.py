"""An input dataset: a folder with one ``<table>.parquet`` file or folder per source table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailhouse import schemas
from trailhouse.reporting import Reporting
from trailhouse.sources.feeds import Feed
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import create_empty_df

REPORTING_DATE_SETTING = "spark.trailhouse.reportingDate"
DEFAULT_REPORTING_DATE = "2026-02-28"

TABLES = {
    "activity_snapshots": schemas.ACTIVITY_RECORDS,
    "staged_activities": schemas.STG_ACTIVITIES,
    "gear_snapshots": schemas.GEAR_RECORDS,
    "activity_files": schemas.RAW_FILES,
    "gear_files": schemas.RAW_FILES,
    "api_responses": schemas.API_RESPONSES,
    "coach_requests": schemas.COACH_REQUESTS,
    "step_runs": schemas.STEP_RUNS,
    "step_dependencies": schemas.STEP_DEPENDENCIES,
    "sport_categories": schemas.SPORT_CATEGORIES,
    "sport_terms": schemas.SPORT_TERMS,
}


class Dataset:
    """Reads the source tables in a folder with their declared schemas, e.g. ``data["gear_snapshots"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[table_name])).parquet(
            self._location(table_name).path
        )

    def __contains__(self, table_name: str) -> bool:
        return self._location(table_name).exists()

    def or_empty(self, table_name: str) -> DataFrame:
        """The table, or no rows if it does not exist yet."""
        return (
            self[table_name]
            if table_name in self
            else create_empty_df(self.spark, TABLES[table_name])
        )

    def feed(self, table_name: str) -> Feed:
        """Return the table as a file source that can be read incrementally."""
        return Feed(self._location(table_name), TABLES[table_name])

    @property
    def reporting(self) -> Reporting:
        """The default reporting calendar, as of the session's ``spark.trailhouse.reportingDate``."""
        return Reporting(
            date.fromisoformat(
                self.spark.conf.get(REPORTING_DATE_SETTING, DEFAULT_REPORTING_DATE)
            )
        )

    def _location(self, table_name: str) -> Location:
        return self.folder / f"{table_name}.parquet"
