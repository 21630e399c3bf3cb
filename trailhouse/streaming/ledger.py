"""Exact deduplication across batches, no matter how late the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from trailhouse.functions.dates import epoch_days
from trailhouse.operators.joins import filter_to_matching_days
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import Batch, KeyedTable


class DeduplicationStore:
    """Stores the distinct rows seen in a stream so far. Keep the rows narrow, with few columns besides the keys.

    With ``dated_by`` the day of that column is stored too, and a batch is compared only with rows from the same
    days. With ``bucket_by`` it is compared only with the buckets that its values in that column hash to.
    """

    def __init__(
        self,
        location: Location,
        dated_by: str | None = None,
        bucket_by: str | None = None,
    ):
        self._dated_by = dated_by
        # Only unseen rows are appended, so `combine` is a no-op; KeyedTable still compacts the many small writes.
        self._table = KeyedTable(location, lambda df: df, bucket_by)

    def admit(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Store and return the distinct rows not seen in any earlier batch. A replay returns the same rows."""
        if not self._table.has_taken(batch):
            self._table.append(self._with_day(self._unseen(df)), batch)
        version = self._table.version().number
        return self._table.read_appended(version - 1, version).select(*df.columns)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows, pruned to the days or buckets that could match a row in ``df``."""
        if self._table.bucket_by:
            return self._table.read_buckets(self._table.buckets_of(df), dict(df.dtypes))
        stored_df = self._table.read()
        return (
            filter_to_matching_days(stored_df, self._with_day(df), "day").drop("day")
            if self._dated_by
            else stored_df
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("day", epoch_days(self._dated_by)) if self._dated_by else df
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct new rows. Unlike an anti-join, aggregating collapses duplicates before the shuffle."""
        if not self._table.exists():
            return df.distinct()
        union_df = df.withColumn("is_new", lit(True)).unionByName(
            self.around(df).withColumn("is_new", lit(False))
        )
        return (
            union_df.groupBy(*df.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
