"""Validate and parse raw activity and gear JSON documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    forall,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from trailhouse.functions.dates import parse_run_stamp, run_stamp
from trailhouse.functions.json_values import cast_or_null
from trailhouse.operators.ranking import earliest_per_key
from trailhouse.schemas import ACTIVITY_FIELDS, GEAR_FIELDS, RAW_FILES, Field
from trailhouse.sources.scratch import Materializer
from trailhouse.sources.sizes import with_join_hint

# Raw file name patterns; the capture group is the run timestamp.
ACTIVITY_FILE_NAME = r"^activities_full_history_(\d{8}_\d{6})\.json\z"
ACTIVITY_FILE_GLOB = "activities_full_history_*.json"
GEAR_FILE_NAME = r"(?s)^gear_.*_(\d{8}_\d{6})\.json\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NOT_WHITE_SPACE = r"[^ \t\r\n]"


class JsonSchema(NamedTuple):
    """The Spark SQL type of a JSON document, and an example document with one ``%s`` string placeholder."""

    type: str
    example: str


def object_of(fields: Sequence[Field]) -> JsonSchema:
    """Build an object schema that reads ``fields`` as variants and ignores all other fields."""
    fields_ddl = ", ".join(f"`{field.source}`: variant" for field in fields)
    return JsonSchema(f"struct<{fields_ddl}>", f'{{"{fields[0].source}":"%s"}}')


def array_of(element: JsonSchema) -> JsonSchema:
    return JsonSchema(f"array<{element.type}>", f"[{element.example}]")


ANY_VALUE = JsonSchema("string", '"%s"')
ANY_OBJECT = JsonSchema("map<string, variant>", '{"any":"%s"}')
ACTIVITY = object_of(ACTIVITY_FIELDS)
GEAR = object_of(GEAR_FIELDS)


def activity_file_name(run_at: Column) -> Column:
    return format_string("activities_full_history_%s.json", run_stamp(run_at))


def gear_file_name(gear_id: Column, run_at: Column) -> Column:
    return format_string("gear_%s_%s.json", gear_id, run_stamp(run_at))


def with_parsed_document(df: DataFrame, json_col: str, schema: JsonSchema) -> DataFrame:
    """Parse ``json_col`` into ``document``, which is null unless the text is exactly one JSON value matching ``schema``.

    JSON allows duplicate object keys, but Spark variants reject them by default, so this enables them for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Exploding a single-element array stops Catalyst from inlining the parse into every downstream filter.
    parsed_df = df.withColumn(
        "_pair", explode(array(_parse_with_sentinel(col(json_col), schema)))
    )
    document = when(
        _has_valid_sentinel(col("_pair"), col(json_col), schema), get("_pair", 0)
    )
    return parsed_df.withColumn("document", document).drop("_pair")


def inspect_activity_files(
    files: DataFrame, element: JsonSchema = ACTIVITY
) -> DataFrame:
    """Add each file's ``snapshot_at``, parsed ``document`` and rejection ``reason`` (null for a valid file)."""
    parsed_df = with_parsed_document(files, "content", array_of(element))
    return _validate_files(
        parsed_df, ACTIVITY_FILE_NAME, forall("document", lambda item: item.isNotNull())
    )


def inspect_gear_files(files: DataFrame) -> DataFrame:
    """Validate gear files like :func:`inspect_activity_files`, and also reject those without a gear id."""
    validated_df = _validate_files(
        with_parsed_document(files, "content", GEAR),
        GEAR_FILE_NAME,
        col("document").isNotNull(),
    )
    no_id_reason = when(
        coalesce(cast_or_null(col("document.id"), "string"), lit("")) == "", "no_id"
    )
    return validated_df.withColumn("reason", coalesce("reason", no_id_reason))


def explode_activity_elements(validated_df: DataFrame) -> DataFrame:
    """Explode valid activity files into one row per array ``element``, with a 1-based ``element_no``."""
    valid_df = validated_df.filter(col("reason").isNull())
    elements_df = valid_df.select(
        "file_id",
        "athlete_id",
        "snapshot_at",
        posexplode("document").alias("index", "element"),
    )
    return elements_df.select(
        "file_id",
        (col("index") + 1).alias("element_no"),
        "athlete_id",
        "snapshot_at",
        "element",
    )


def parse_activity_files(
    parts_df: DataFrame,
    materializer: Materializer,
    fields: Sequence[Field] = ACTIVITY_FIELDS,
) -> DataFrame:
    """Parse and validate activity file parts in a single pass, and materialize the result.

    Each element produces a row of typed ``fields`` with its ``element_no``; an element without an id retains its JSON
    in ``content``. A file without elements produces one row with a null ``element_no``, which for an invalid file also
    has its ``reason`` and ``content``. One invalid part rejects the whole file, and only that part's content is reported.
    """
    is_valid = col("reason").isNull()
    elements_before = col("elements_before")
    validated_df = inspect_activity_files(parts_df, object_of(fields)).withColumns(
        {
            "content": when(~is_valid, col("content")),
            "document": when(is_valid, col("document")),
        }
    )
    lineage_cols = [*RAW_FILES, "snapshot_at", "reason", "elements_before"]
    elements_df = validated_df.select(
        *lineage_cols, posexplode_outer("document").alias("index", "element")
    )
    element_no = (
        (zeroifnull(elements_before) + col("index") + 1).cast("int").alias("element_no")
    )
    records_df = elements_df.select(
        *lineage_cols, "element", element_no, *typed_columns("element", fields)
    )
    no_id_json = when(col("activity_id").isNull(), to_json("element"))
    records_df = records_df.withColumn("content", coalesce("content", no_id_json)).drop(
        "element"
    )

    error_metrics = Observation()
    parsed_df = materializer(
        records_df.hint("rebalance").observe(
            error_metrics,
            count_if(~is_valid & elements_before.isNotNull()).alias("parts"),
        )
    )
    if error_metrics.get["parts"]:
        file_keys = ["file_id", "athlete_id", "file_name"]
        invalid_df = earliest_per_key(
            parsed_df.filter(~is_valid), file_keys, ["reason", "elements_before"]
        )
        parsed_df = parsed_df.join(
            with_join_hint(materializer(invalid_df.select(*file_keys))),
            file_keys,
            "left_anti",
        ).unionByName(invalid_df)
    return parsed_df.drop("elements_before")


def typed_columns(document_col: str, fields: Sequence[Field]) -> list[Column]:
    """Extract ``fields`` from a parsed object, cast to their declared types and aliased to their column names."""
    return [
        cast_or_null(col(document_col)[field.source], field.type).alias(field.column)
        for field in fields
    ]


def _validate_files(
    parsed_df: DataFrame, name_pattern: str, matches_schema: Column
) -> DataFrame:
    content = col("content")
    is_json = _has_valid_sentinel(
        _parse_with_sentinel(content, ANY_VALUE), content, ANY_VALUE
    )
    reason = (
        when(col("snapshot_at").isNull(), "bad_name")
        .when(content.isNull() | ~content.rlike(_NOT_WHITE_SPACE), "empty")
        .when(~is_valid_utf8(content), "bad_json")
        .when(matches_schema, None)
        .when(is_json, "wrong_shape")
        .otherwise("bad_json")
    )
    snapshot_at = parse_run_stamp(regexp_extract("file_name", name_pattern, 1))
    return parsed_df.withColumn("snapshot_at", snapshot_at).withColumn("reason", reason)


def _parse_with_sentinel(text: Column, schema: JsonSchema) -> Column:
    """Parse ``[<text>, <sentinel>]`` so that trailing content can be detected.

    ``from_json`` stops after the first value and would accept ``[] trailing garbage``. The sentinel is a document
    built from the text's hash; it parses as the second of two elements only if the text is a single JSON value.
    """
    pair = concat(lit("["), text, lit(","), _build_sentinel(text, schema), lit("]"))
    return from_json(pair, array_of(schema).type, _STRICT_JSON)


def _has_valid_sentinel(pair: Column, text: Column, schema: JsonSchema) -> Column:
    return (array_size(pair) == 2) & (
        to_json(F.slice(pair, 2, 1)) == _build_sentinel(text, array_of(schema))
    )


def _build_sentinel(text: Column, schema: JsonSchema) -> Column:
    return format_string(schema.example, xxhash64(text))
