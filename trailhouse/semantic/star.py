"""Star schema tables for the semantic model, either read from a lake or derived on the fly from a dataset."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from trailhouse.plans import gold, silver_gears
from trailhouse.plans.lake import Lake
from trailhouse.plans.sports import with_sport_category
from trailhouse.reporting import Reporting
from trailhouse.session import run_concurrently
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.scratch import materialize_if_large


class Star(Protocol):
    """Interface to the fact and dimension tables of the star schema."""

    def activities(self, with_category: bool = True) -> DataFrame:
        """Return the activity fact table. ``sport_category`` may be omitted if ``with_category`` is false."""

    def wear(self) -> DataFrame:
        """Return the gear fact table."""

    def readings(self) -> DataFrame:
        """Return the first and last odometer readings per gear and day."""

    def snapshots(self) -> DataFrame:
        """Return the snapshot dimension."""

    def gears(self) -> DataFrame:
        """Return the gear dimension."""

    def calendar(self) -> DataFrame:
        """Return the calendar dimension."""


@dataclass(frozen=True)
class PublishedStar:
    """A star schema backed by a lake's gold tables."""

    lake: Lake

    def activities(self, with_category: bool = True) -> DataFrame:
        return self.lake.fct_activities.read()

    def wear(self) -> DataFrame:
        return self.lake.fct_gears.read()

    def readings(self) -> DataFrame:
        return self.lake.gear_days.read()

    def snapshots(self) -> DataFrame:
        return self.lake.dim_snapshot.read()

    def gears(self) -> DataFrame:
        return self.lake.dim_gears.read()

    def calendar(self) -> DataFrame:
        return self.lake.dim_calendar.read()


@dataclass(frozen=True)
class DerivedStar:
    """A star schema computed as views over a dataset's staged activities and gear snapshots."""

    data: Dataset

    def activities(self, with_category: bool = True) -> DataFrame:
        df = gold.with_activity_snapshot(
            gold.with_metrics(self.data["staged_activities"]), self.data.reporting.month
        )
        return (
            with_sport_category(df, self.data["sport_categories"])
            if with_category
            else df
        )

    def wear(self) -> DataFrame:
        return gold.gear_fact(self._states)

    def readings(self) -> DataFrame:
        return silver_gears.odometer_days(self._readings())

    def snapshots(self) -> DataFrame:
        return gold.snapshot_dimension(
            self.activities(with_category=False), self.wear()
        )

    def gears(self) -> DataFrame:
        return silver_gears.latest_descriptions(self._readings())

    def calendar(self) -> DataFrame:
        return gold.calendar_dimension(self.data.spark, self.data.reporting)

    def publish(self, lake: Lake, reporting: Reporting | None = None) -> PublishedStar:
        """Write the tables to ``lake`` so that multiple queries can reuse them without recomputation."""
        dataset, reporting = self.data, reporting or self.data.reporting
        staged_df = dataset["staged_activities"]
        categories_df = dataset["sport_categories"]
        run_concurrently(
            lake.spark,
            lambda: gold.publish_activity_fact(
                lake, staged_df, categories_df, reporting.month
            ),
            lambda: gold.publish_gear_fact(lake, self._states),
            lambda: lake.gear_days.publish(self.readings()),
            lambda: gold.publish_gear_dimension(lake, self.gears()),
            lambda: gold.publish_calendar(lake, reporting),
        )
        gold.publish_snapshot_dimension(lake)
        return PublishedStar(lake)

    @cached_property
    def _states(self) -> DataFrame:
        return materialize_if_large(silver_gears.wear_states(self._readings()))

    def _readings(self) -> DataFrame:
        return silver_gears.readings_from_records(self.data["gear_snapshots"])
