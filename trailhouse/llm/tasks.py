"""Run vectorised code inside Spark tasks, in chunks small enough to keep worker memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailhouse.llm.arrays import chunk_by_size, find_run_offsets

CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The values of each output column, in schema order.
Columns = Sequence[Iterable]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def apply_text_udf(
    func: Callable[..., Columns], output_schema: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of complete texts, returning a struct column with ``output_schema``.

    The first of ``input_cols`` is the text column, which defaults to :func:`sanitized_text`.
    """
    _limit_batch_bytes(SparkSession.active())
    schema = _arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in chunk_texts(columns[0]):
                yield _record_batch(
                    func(*(column[rows] for column in columns)), schema
                ).to_struct_array()

    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return arrow_udf(process_batches, output_schema).asNondeterministic()(
        *(input_cols or [sanitized_text()])
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated only once."""
    nested_df = df.select(struct("*").alias("row"), struct_col.alias("fields"))
    field_names = {name.lower() for name in nested_df.schema["fields"].dataType.names}
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*passthrough_cols, "fields.*")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the resulting rows."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        output_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[..., Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func(batch, group_offsets)`` to batches of complete groups, each group sorted by ``order_by``.

    Unlike ``applyInArrow``, this passes thousands of small groups per call. Keys must be non-null integers, and the
    caller must ensure that no group is large.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))
            pending = [batch[group_offsets[-2] :]]
            if len(group_offsets) > 2:
                yield from func(batch[: group_offsets[-2]], group_offsets[:-1])
        for batch in pending:
            yield from func(batch, find_run_offsets(batch[keys[0]].to_numpy()))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        output_schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches and return the resulting rows."""
    _limit_batch_bytes(df.sparkSession)
    schema = _arrow_schema(output_schema)
    return df.mapInArrow(
        lambda batches: (_record_batch(result, schema) for result in func(batches)),
        output_schema,
    )


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since both the JVM and Python hold each batch in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
