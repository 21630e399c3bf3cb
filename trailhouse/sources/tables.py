"""Versioned tables with atomic commits, so readers never see a partial write.

Spark cannot overwrite a plain Parquet folder that it is reading, and a failed overwrite loses the table. So
every write goes to a new folder, and a small numbered version file then lists the folders that make up the
table::

    <table>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Committed files are never modified or deleted. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
)

from trailhouse.schemas import Schema, to_ddl
from trailhouse.session import limit_listing_parallelism
from trailhouse.sources.checks import Check, has_schema
from trailhouse.sources.scratch import workspace
from trailhouse.sources.sizes import with_join_hint
from trailhouse.sources.storage import Location

log = logging.getLogger(__name__)

Metrics = dict[str, int]

BUCKETS_SETTING = "spark.trailhouse.buckets"

_BUCKET = "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
}


class Batch(NamedTuple):
    """A batch's source and sequence number. Tables record the last one committed per source to detect replays."""

    source: str
    number: int


@dataclass(frozen=True)
class Version:
    """The content of a version file. Number 0 is a table that does not exist yet."""

    number: int = 0
    schema: Schema = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    published_rows: int = 0
    appended_rows: int = 0
    buckets: int = 0


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(dtype).alias(name) for name, dtype in schema.items()])
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as rules. Unlike a parallelized list, it has a size estimate."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    constants = from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(constants))


class Table:
    """A versioned table. Partition columns must be numbers or dates.

    With ``bucket_by`` it is hash-partitioned on that column instead, so that operations on a subset of keys skip the
    other buckets. The first write fixes the bucket count: ``spark.trailhouse.buckets``, or one per core by default.

    With a ``database``, every new version is also registered in that catalog database as a view named after the table.
    Any session can read the view, without this package.
    """

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        bucket_by: str | None = None,
        database: str | None = None,
    ):
        self.location = location
        self.partition_by = [_BUCKET] if bucket_by else list(partition_by)
        self.file_format = file_format
        self.bucket_by = bucket_by
        self.database = database

    @property
    def name(self) -> str:
        return self.location.name

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of the given version, by default the latest."""
        if number is None:
            number = self._newest_number()
        return (
            Version(**json.loads(self._version_file(number).read_text()))
            if number
            else Version()
        )

    def exists(self) -> bool:
        return self._newest_number() > 0

    def has_taken(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed to the table."""
        return self.version().progress.get(batch.source, -1) >= batch.number

    def partitions(self) -> set[str]:
        """Return the values of the first partition column as strings. Reads only metadata."""
        return {_parse_partition_value(folder) for folder in self.version().folders}

    def read(self, if_missing: Schema | None = None) -> DataFrame:
        """Read a snapshot of the current version; later writes do not change the result.

        A missing table raises an error, unless ``if_missing`` gives the schema of an empty DataFrame to return.
        """
        current = self.version()
        if current.number:
            return self._read(current.folders, current.schema)
        if if_missing is None:
            raise FileNotFoundError(
                f"no table has been published at {self.location.path}"
            )
        return create_empty_df(self.location.spark, if_missing)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the buckets that the keys in ``df`` hash to."""
        return [
            bucket
            for (bucket,) in self._placed(df).select(_BUCKET).distinct().collect()
        ]

    def read_buckets(self, buckets: Collection[int], if_missing: Schema) -> DataFrame:
        """Read the given buckets. All others are pruned before file listing."""
        current = self.version()
        bucket_ids = set(map(str, buckets))
        folders = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) in bucket_ids
        ]
        return self._read(folders, current.schema or if_missing)

    def read_appended(self, after: int, until: int) -> DataFrame:
        """Read the rows written after version ``after``, up to and including version ``until``."""
        old_folders = set(self.version(after).folders)
        end_version = self.version(until)
        return self._read(
            [folder for folder in end_version.folders if folder not in old_folders],
            end_version.schema,
        )

    def unread_by(self, consumer: "Table") -> tuple[DataFrame, Batch]:
        """Return the appended rows that ``consumer`` has not yet processed, and the batch to commit them under."""
        batch = Batch(self.name, self.version().number)
        return (
            self.read_appended(
                consumer.version().progress.get(self.name, 0), batch.number
            ),
            batch,
        )

    def publish(
        self,
        df: DataFrame,
        checks: Sequence[Check] = (),
        figures: Mapping[str, Column] | None = None,
        batch: Batch | None = None,
    ) -> Metrics:
        """Overwrite the table's data and schema; ``df`` may be derived from the table itself.

        ``checks`` run on the written files, and if one fails the previous version stays current. Returns the
        ``rows`` count and the aggregate metrics in ``figures``, all observed during the write. Columns whose names
        begin with an underscore are available to the metrics but are not stored.
        """
        base = self.version()
        folders, metrics = self._write(self._dealt(df), checks, figures)
        self._commit(
            base, _stored_schema(df), folders, batch, published_rows=metrics["rows"]
        )
        return metrics

    def append(self, df: DataFrame, batch: Batch | None = None) -> Metrics:
        """Append rows matching the table's schema, creating the table if needed. Skips an already committed batch."""
        if batch and self.has_taken(batch):
            return {"rows": 0}
        base = self.version()
        if not base.number:
            return self.publish(df, batch=batch)
        has_schema(base.schema)(df)
        folders, metrics = self._write(self._dealt(df))
        appended_rows = base.appended_rows + metrics["rows"]
        self._commit(
            base,
            base.schema,
            base.folders + folders,
            batch,
            base.published_rows,
            appended_rows,
        )
        return metrics

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[object],
        carried: DataFrame | None = None,
        checks: Sequence[Check] = (),
        batch: Batch | None = None,
    ) -> Metrics:
        """Overwrite the given top-level partitions with ``df``, emptying those that receive no rows.

        ``carried`` holds existing rows to retain from those partitions. They are rewritten without a shuffle. The
        files of all other partitions are left untouched.
        """
        base = self.version()
        has_schema(base.schema)(df)
        target_partitions = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        output_df = (
            self._dealt(df)
            if carried is None
            else self._dealt(df).unionByName(self._placed(carried))
        )
        folders, metrics = self._write(output_df, checks)
        if (
            unexpected_partitions := {
                _parse_partition_value(folder) for folder in folders
            }
            - target_partitions
        ):
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in target_partitions
        ]
        self._commit(
            base,
            base.schema,
            retained_folders + folders,
            batch,
            max(base.published_rows, metrics["rows"]),
        )
        return metrics

    def superseded_folders(self) -> list[str]:
        """List data folders that the latest version does not reference. They may be deleted while no job is running."""
        current = self.version()
        all_folders = (
            self._data.glob(f"write=*/{_BUCKET}=*")
            if current.buckets
            else self._leaves("write=*")
        )
        return [
            (self._data / folder).path
            for folder in sorted(set(all_folders) - set(current.folders))
        ]

    def serve(self) -> None:
        """Atomically point the view in ``database`` at the latest version. Every commit does this automatically."""
        current = self.version()
        columns = ", ".join(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in current.schema.items()
        )
        sources = []
        for write_id, folders in groupby(current.folders, _parse_write_id):
            sources.append(
                f"{self.file_format}.`{unquote((self._data / write_id).uri)}`"
            )
            if self.partition_by:
                values = ", ".join(
                    f"'{_parse_partition_value(folder)}'" for folder in folders
                )
                sources[
                    -1
                ] += f" WHERE coalesce(string(`{self.partition_by[0]}`), '{_NULL_PARTITION}') IN ({values})"
        empty_source = f"(SELECT {', '.join(f'NULL AS `{name}`' for name in current.schema)}) WHERE false"
        statement = " UNION ALL ".join(
            f"SELECT {columns} FROM {source}" for source in sources or [empty_source]
        )
        spark = self.location.spark
        view = f"`{self.database}`.`{self.name}`"
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {statement}"
        )

    @cached_property
    def _buckets(self) -> int:
        spark = self.location.spark
        configured_buckets = int(
            spark.conf.get(BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        return self.version().buckets or configured_buckets

    @property
    def _data(self) -> Location:
        return self.location / "data"

    def _newest_number(self) -> int:
        return int(
            ((self.location / "versions").last("*.json") or "0").removesuffix(".json")
        )

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _leaves(self, write_glob: str) -> list[str]:
        """List the leaf data folders of the writes matching ``write_glob``: one per write and partition."""
        return self._data.glob(
            "/".join([write_glob, *(f"{column}=*" for column in self.partition_by)])
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        # Cast to string so that equal keys get the same hash regardless of their data types.
        return df.withColumn(
            _BUCKET,
            pmod(xxhash64(col(self.bucket_by).cast("string")), lit(self._buckets)),
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each partition gets few files. Unlike ``repartition``, this splits skewed partitions."""
        return (
            self._placed(df).hint("rebalance", *self.partition_by)
            if self.partition_by
            else df
        )

    def _read(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        reader = reader.schema(to_ddl({**schema, "write": "string"})).option(
            "basePath", self._data.path
        )
        with limit_listing_parallelism(spark):
            return reader.load(
                [(self._data / folder).path for folder in folders]
            ).select(*schema)

    def _write(
        self,
        df: DataFrame,
        checks: Sequence[Check] = (),
        figures: Mapping[str, Column] | None = None,
    ) -> tuple[list[str], Metrics]:
        write_id = f"write={uuid.uuid4().hex}"
        observation = Observation()
        aggregates = [
            metric.alias(name)
            for name, metric in {"rows": count("*"), **(figures or {})}.items()
        ]
        writer = df.observe(observation, *aggregates).select(*_stored_schema(df)).write
        writer = writer.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*self.partition_by).save((self._data / write_id).path)
        folders = self._leaves(write_id)
        if checks:
            written_df = self._read(
                folders, _stored_schema(df.drop(_BUCKET) if self.bucket_by else df)
            )
            for check in checks:
                check(written_df)
        metrics = observation.get
        log.info("%s: wrote %s", self.name, metrics)
        return folders if metrics["rows"] else [], metrics

    def _commit(
        self,
        base: Version,
        schema: Schema,
        folders: list[str],
        batch: Batch | None = None,
        published_rows: int = 0,
        appended_rows: int = 0,
    ) -> None:
        progress = base.progress | ({batch.source: batch.number} if batch else {})
        num_buckets = self._buckets if self.bucket_by else 0
        version = Version(
            base.number + 1,
            schema,
            folders,
            progress,
            published_rows,
            appended_rows,
            num_buckets,
        )
        self._version_file(version.number).create_text(
            json.dumps(asdict(version), indent=1)
        )
        if self.database:
            self.serve()


class KeyedTable(Table):
    """A merge-on-read table that exposes one row per key.

    ``combine`` reduces a DataFrame to one row per key, such as the latest record or the sum, and must give the same
    result regardless of how the rows are split across writes.
    """

    MAX_UNMERGED_WRITES = 64

    def __init__(
        self,
        location: Location,
        combine: Callable[[DataFrame], DataFrame],
        bucket_by: str | None = None,
    ):
        super().__init__(location, bucket_by=bucket_by)
        self.combine = combine

    def read(self, if_missing: Schema | None = None) -> DataFrame:
        current = self.version()
        if not current.number:
            return super().read(if_missing)
        stored_df = self._read(current.folders, current.schema)
        return self.combine(stored_df) if current.appended_rows else stored_df

    def read_keys(self, keys_df: DataFrame, if_missing: Schema) -> DataFrame:
        """Read the rows matching ``keys_df`` on some or all key columns. Only the matching rows are combined."""
        stored_df = (
            self.read_buckets(self.buckets_of(keys_df), if_missing)
            if self.bucket_by
            else super().read(if_missing)
        )
        return self.combine(
            stored_df.join(keys_df, keys_df.columns, "left_semi").select(
                *stored_df.columns
            )
        )

    def merge(
        self,
        updates_df: DataFrame,
        checks: Sequence[Check] = (),
        batch: Batch | None = None,
    ) -> Metrics:
        """Upsert into a table bucketed by its key using copy-on-write, and return the table's row count.

        Only the affected buckets are rewritten, and only their rows that match an update are shuffled.
        """
        if not self.exists():
            return self.publish(self.combine(updates_df), checks, batch=batch)
        self.compact()
        with workspace(self.location.spark) as materialize:
            keys_df, observation = (
                self._placed(updates_df.select(self.bucket_by).distinct()),
                Observation(),
            )
            keys_df = with_join_hint(
                materialize(
                    keys_df.observe(
                        observation, collect_set(_BUCKET).alias("buckets")
                    ).drop(_BUCKET)
                )
            )
            buckets = observation.get["buckets"]
            stored_df = self.read_buckets(buckets, dict(updates_df.dtypes))
            matched_df, unmatched_df = (
                stored_df.join(keys_df, self.bucket_by, how)
                for how in ("left_semi", "left_anti")
            )
            self.replace_partitions(
                self.combine(updates_df.unionByName(matched_df)),
                buckets,
                unmatched_df,
                checks,
                batch,
            )
        return {"rows": self.read().count()}

    def upsert(self, updates_df: DataFrame, batch: Batch | None = None) -> Metrics:
        """Upsert by appending only the updates, and return their row count. Skips an already committed batch."""
        return self.append(self.combine(updates_df), batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> Metrics:
        """:meth:`upsert` rows that are already unique by key. They are merged with the existing rows on read.

        The table is compacted only when pending updates exceed twice its size or span too many writes.
        """
        current = self.version()
        num_writes = len(set(map(_parse_write_id, current.folders)))
        if (
            current.appended_rows > 2 * current.published_rows
            or num_writes > self.MAX_UNMERGED_WRITES
        ):
            self.compact()
        return super().append(df, batch)

    def compact(self) -> None:
        """Rewrite the table with its appended updates merged in, if there are any."""
        if self.version().appended_rows:
            self.publish(self.read())


def _stored_schema(df: DataFrame) -> Schema:
    return {column: dtype for column, dtype in df.dtypes if not column.startswith("_")}


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[1].partition("=")[2]
