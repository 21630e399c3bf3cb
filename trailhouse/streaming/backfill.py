"""Backfill a streaming job from historical records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trailhouse.functions.dates import epoch_micros
from trailhouse.session import run_concurrently
from trailhouse.sources.dataset import Dataset
from trailhouse.streaming.job import StreamJob

_STAGING_FOLDER = "_waiting"


def backfill(job: StreamJob, history: Dataset, num_batches: int) -> DataFrame:
    """Run the job over all of ``history`` in roughly ``num_batches`` batches, and return its output table.

    The records are copied to the lake's feeds in arrival order, and the job is restarted for each batch, as it is
    when it runs on a schedule. To stream a folder in place, use it as the lake's feeds and call ``catch_up``.
    """
    if num_batches < 1:
        raise ValueError(f"a backfill needs at least one batch, not {num_batches}")
    run_concurrently(
        history.spark,
        *[
            partial(_stage_batches, job, history, table, num_batches)
            for table in job.reads
        ],
    )
    folders = [job.lake.feeds.feed(table).folder for table in job.reads]
    for batch_number in range(num_batches):
        for folder in folders:
            staged_batch = folder / _STAGING_FOLDER / f"delivery={batch_number}"
            if staged_batch.exists():
                staged_batch.move_to(folder / f"backfill-{batch_number}")
        job.catch_up()
    return job.read()


def _stage_batches(
    job: StreamJob, history: Dataset, table: str, deliveries: int
) -> None:
    """Stage a table in a single write, as batches of roughly equal size, in a folder hidden from its feed.

    Records with the same arrival time go to the same batch.
    """
    records_df = history[table]
    arrival_micros = epoch_micros(col("landed_at"))
    quantiles = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        records_df.select(arrival_micros.alias("arrival")).approxQuantile(
            "arrival", quantiles, 0.01
        )
        if quantiles
        else []
    )
    batch_number = sum(
        ((arrival_micros > bound).cast("int") for bound in bounds), lit(0)
    )
    staging = job.lake.feeds.feed(table).folder / _STAGING_FOLDER
    records_df.select(
        *job.reads[table], batch_number.alias("delivery")
    ).write.partitionBy("delivery").parquet(staging.path)
