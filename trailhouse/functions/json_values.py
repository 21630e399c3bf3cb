"""Strict casting of JSON values, which are parsed as variants to preserve their JSON type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from trailhouse.functions.dates import parse_api_time

_INTEGER_PATTERN = r"^-?\d+\z"
# Matches serialized JSON: any finite number, or a quoted number in plain decimal notation.
_NUMBER_PATTERN = r'^(-?\d|"-?\d+(\.\d+)?"\z)'

# Maps Spark's non-numeric variant types to JSON type names.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null' (also for missing values)."""
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    json_types = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    return coalesce(try_element_at(json_types, variant_type), lit("number"))


def is_absent(value: Column) -> Column:
    """Return whether the value is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def cast_or_null(value: Column, target_type: str) -> Column:
    """Cast the value to ``target_type``, returning null if it is incompatible.

    Strings containing a plain number, ``true`` or ``false`` can be cast to the matching type. Nothing else is coerced
    or truncated: 12.5 is not an integer, ``true`` is not a number and 7 is not a string.
    """
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    match target_type:
        case "string":
            return when(variant_type == "STRING", text)
        case "timestamp_ntz":
            return parse_api_time(text)
        case "boolean":
            return when(text.isin("true", "false"), text == "true")
        case "int" | "bigint":
            is_integer = (variant_type == "BIGINT") | (
                (variant_type == "STRING") & text.rlike(_INTEGER_PATTERN)
            )
            return when(is_integer, value.try_cast(target_type))
        case "double":
            return when(
                to_json(value).rlike(_NUMBER_PATTERN), value.try_cast(target_type)
            )
    raise ValueError(f"JSON values cannot be read as {target_type}")
