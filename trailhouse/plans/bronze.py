"""Bronze layer: land raw API responses unchanged and exactly once."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    btrim,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    max_by,
    struct,
    substring,
    to_date,
    when,
)

from trailhouse.functions.dates import epoch_days, epoch_micros, run_stamp
from trailhouse.operators.joins import lookup, filter_to_matching_days
from trailhouse.sources import documents
from trailhouse.sources.raw_files import write_file_parts, write_files
from trailhouse.sources.scratch import materialize
from trailhouse.sources.sizes import repartition_across_cores
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import Table

log = logging.getLogger(__name__)

RUN_KEYS = ["athlete_id", "run_at"]

_JSON_WHITE_SPACE = " \t\r\n"


def paging_outcomes(responses: DataFrame) -> DataFrame:
    """Determine for each run whether pagination returned the full history.

    Pages are read from 1 up to the ``stop_page``, the first one that is missing, invalid or empty. Only an empty
    page confirms that the history is complete; a run that stops for any other reason is marked 'failed'.
    """
    page_no = col("page_no")
    element_count = col("elements")
    # Map non-page calls to page 0 so that runs without pages also get an outcome. Only HTTP 200 pages are parsed.
    calls = responses.select(
        *RUN_KEYS,
        when(page_no >= 1, page_no).otherwise(0).alias("page_no"),
        "response_no",
        when((page_no >= 1) & (col("http_status") == 200), col("body")).alias("body"),
    )
    parsed = documents.with_parsed_document(
        repartition_across_cores(calls), "body", documents.array_of(documents.ANY_VALUE)
    )
    pages = parsed.groupBy(*RUN_KEYS, "page_no").agg(
        max_by(array_size("document"), "response_no").alias("elements")
    )

    # The window holds only two numbers per page of a run, which is negligible next to the run's single output file.
    preceding_pages = (
        Window.partitionBy(*RUN_KEYS)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reached = col("is_reached")
    is_complete = col("landed")
    return (
        pages.withColumn(
            "is_reached",
            count_if(element_count > 0).over(preceding_pages) == page_no - 1,
        )
        .groupBy(*RUN_KEYS)
        .agg(
            (count_if(is_reached & (element_count > 0)) + 1)
            .cast("int")
            .alias("stop_page"),
            bool_or(is_reached & (element_count == 0)).alias("landed"),
            F.sum(when(is_reached, element_count)).alias("elements"),
        )
        .select(
            *RUN_KEYS,
            when(is_complete, "landed").otherwise("failed").alias("outcome"),
            "stop_page",
            when(is_complete, documents.activity_file_name(col("run_at"))).alias(
                "file_name"
            ),
            when(is_complete, element_count).alias("activity_count"),
        )
    )


def land_activity_pages(responses: DataFrame, output_dir: Location) -> DataFrame:
    """Write one JSON array per complete run to ``output_dir``, and return :func:`paging_outcomes`.

    Pages are concatenated as raw text, so every element is preserved byte for byte.
    """
    observation = Observation()
    metrics = [count("*").alias("all"), count("file_name").alias("landed")]
    outcomes = materialize(paging_outcomes(responses).observe(observation, *metrics))
    # This table may be broadcast. File names would dominate its size, so they are derived after the join.
    complete_runs = outcomes.filter(col("outcome") == "landed").select(
        *RUN_KEYS, "stop_page"
    )
    page_no = col("page_no")
    ok_responses = responses.filter((page_no >= 1) & (col("http_status") == 200))
    pages = lookup(
        ok_responses, complete_runs, RUN_KEYS, spread_by=["response_no"]
    ).filter(page_no <= col("stop_page"))

    body = btrim("body", lit(_JSON_WHITE_SPACE))
    elements = substring(body, 2, length(body) - 2)
    prefix = when(page_no == 1, "[").when(page_no < col("stop_page"), ",").otherwise("")
    content = concat(prefix, when(page_no < col("stop_page"), elements).otherwise("]"))
    file_name = documents.activity_file_name(col("run_at"))
    parts = _with_file_id(pages).withColumns(
        {"file_name": file_name, "part_no": page_no, "content": content}
    )
    files_written = write_file_parts(
        parts, output_dir, observation.get["landed"], preference=[desc("response_no")]
    )
    log.info(
        "landed %d new activity files; %d runs failed",
        files_written,
        observation.get["all"] - observation.get["landed"],
    )
    return outcomes


def land_gear_calls(responses: DataFrame, output_dir: Location) -> DataFrame:
    """Write one file per gear and run whose latest response is an HTTP 200 JSON object; return each call's outcome."""
    calls = (
        responses.filter(col("gear_id") != "")
        .groupBy(*RUN_KEYS, "gear_id")
        .agg(
            max_by(struct("http_status", "body"), "response_no").alias("last"),
            count_distinct("response_no").alias("attempts"),
        )
        .select(*RUN_KEYS, "gear_id", "last.*", "attempts")
    )
    is_valid = col("http_status").eqNullSafe(200) & col("document").isNotNull()
    failures = Observation()
    parsed = documents.with_parsed_document(calls, "body", documents.GEAR)
    outcomes = materialize(
        parsed.observe(failures, count_if(~is_valid).alias("calls")).select(
            *RUN_KEYS,
            "gear_id",
            "http_status",
            is_valid.alias("landed"),
            when(
                is_valid, documents.gear_file_name(col("gear_id"), col("run_at"))
            ).alias("file_name"),
            "attempts",
            col("body").alias("content"),
        )
    )
    files_written = write_files(_with_file_id(outcomes.filter("landed")), output_dir)
    log.info(
        "landed %d new gear files; %d calls failed",
        files_written,
        failures.get["calls"],
    )
    return outcomes.drop("content")


def gears_to_refresh(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the gear ids to fetch from the API: those referenced by new records or previously staged activities."""
    gear_refs = records.select(
        "athlete_id", "gear_id", lit(True).alias("is_new")
    ).union(staged.select("athlete_id", "gear_id", lit(False)))
    return (
        gear_refs.filter(col("gear_id") != "")
        .groupBy("athlete_id", "gear_id")
        .agg(
            bool_or("is_new").alias("in_batch"),
            bool_or(~col("is_new")).alias("in_staged"),
        )
    )


def land_records(records: DataFrame, table: Table, keys: Sequence[str]) -> int:
    """Append the records whose key is not yet in the table, including duplicates, and return the appended row count.

    Each record is stored with its ``run_day``, so an incoming batch is only compared against the days it contains.
    """
    incoming = records.withColumn("run_day", epoch_days("snapshot_at"))
    if table.exists():
        existing = filter_to_matching_days(table.read(), incoming, "run_day")
        # The overlap is usually small. Materializing gives it a known size, so Spark can broadcast it; if it is
        # large, both sides of the join are plain shuffles, whose skewed partitions Spark splits.
        existing_keys = (
            existing.select(*keys)
            .distinct()
            .join(incoming.select(*keys).distinct(), list(keys), "left_semi")
        )
        incoming = incoming.join(
            materialize(existing_keys), list(keys), "left_anti"
        ).select(*incoming.columns)
    return table.append(incoming)["rows"]


def archive_batches(records: DataFrame, archive: Table) -> int:
    """Append each daily batch that is not yet in the JSON archive, and return the appended row count.

    A batch is all records that landed on one date, so only pass dates that have ended. If a date is already archived
    with a different record count, raise ``ValueError`` without appending anything.
    """
    batches = records.withColumns(
        {
            "run_stamp": run_stamp(col("snapshot_at")),
            "batch_date": to_date("landed_at"),
            "run_date": to_date("snapshot_at"),
        }
    )
    batch_date = col("batch_date").cast("string")
    archived_dates = archive.partitions()
    if not archived_dates:
        return archive.append(batches)["rows"]
    # Safe to collect: there is only one row per calendar date.
    incoming_counts = dict(batches.groupBy(batch_date).count().collect())
    overlapping_dates = sorted(archived_dates & incoming_counts.keys())
    for date, archived_count in (
        archive.read()
        .filter(batch_date.isin(overlapping_dates))
        .groupBy(batch_date)
        .count()
        .collect()
    ):
        if archived_count != incoming_counts[date]:
            raise ValueError(
                f"the batch of {date} is archived with {archived_count} records, but has {incoming_counts[date]} now"
            )
    return (
        archive.append(batches.filter(~batch_date.isin(overlapping_dates)))["rows"]
        if incoming_counts.keys() - archived_dates
        else 0
    )


def archive_manifest(archived: DataFrame) -> DataFrame:
    """Return the record, run and activity counts for each archive partition."""
    return archived.groupBy("batch_date", "run_date").agg(
        count("*").alias("records"),
        count_distinct("record_no").alias("distinct_records"),
        count_distinct("athlete_id", "snapshot_at").alias("runs"),
        count_distinct("id").alias("activities"),
    )


def _with_file_id(calls: DataFrame) -> DataFrame:
    """Add ``file_id``, the run time in epoch microseconds, which orders runs by arrival even within one second."""
    return calls.withColumn("file_id", epoch_micros(col("run_at")))
