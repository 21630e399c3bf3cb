"""Schema definitions for the data lake tables, each as ``{column: Spark SQL type}``."""

from typing import NamedTuple

Schema = dict[str, str]


class Field(NamedTuple):
    """Mapping from an API source field to its silver column name and type."""

    source: str
    column: str
    type: str


# API-to-silver field mappings for activities.
ACTIVITY_FIELDS = (
    Field("id", "activity_id", "bigint"),
    Field("external_id", "external_id", "string"),
    Field("start_date_local", "start_date_time", "timestamp_ntz"),
    Field("timezone", "timezone", "string"),
    Field("name", "activity_name", "string"),
    Field("sport_type", "sport_type", "string"),
    Field("distance", "distance_m", "double"),
    Field("moving_time", "moving_time_s", "int"),
    Field("elapsed_time", "elapsed_time_s", "int"),
    Field("total_elevation_gain", "elevation_gain_m", "double"),
    Field("average_speed", "avg_speed_ms", "double"),
    Field("average_heartrate", "avg_heart_rate", "double"),
    Field("max_heartrate", "max_heart_rate", "double"),
    Field("average_watts", "avg_power", "double"),
    Field("commute", "is_commute", "boolean"),
    Field("gear_id", "gear_id", "string"),
    Field("device_name", "device", "string"),
    Field("workout_type", "workout_type", "int"),
)

# API-to-silver field mappings for gear (shoes and bikes).
GEAR_FIELDS = (
    Field("id", "gear_id", "string"),
    Field("brand_name", "brand", "string"),
    Field("model_name", "model", "string"),
    Field("name", "gear_name", "string"),
    Field("primary", "is_primary", "boolean"),
    Field("retired", "is_retired", "boolean"),
    Field("distance", "distance_m", "double"),
    Field("weight", "weight_kg", "double"),
)

ACTIVITY_RECORDS: Schema = {
    "record_no": "bigint",
    "athlete_id": "bigint",
    "snapshot_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    **{field.source: field.type for field in ACTIVITY_FIELDS},
    "start_date_local": "string",
}

GEAR_RECORDS: Schema = {
    "gear_id": "string",
    "athlete_id": "bigint",
    "snapshot_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "brand_name": "string",
    "model_name": "string",
    "name": "string",
    "is_primary": "boolean",
    "retired": "boolean",
    "distance": "double",
    "weight": "double",
}

RAW_FILES: Schema = {
    "file_id": "bigint",
    "athlete_id": "bigint",
    "file_name": "string",
    "content": "string",
}

API_RESPONSES: Schema = {
    "response_no": "bigint",
    "athlete_id": "bigint",
    "run_at": "timestamp_ntz",
    "page_no": "int",
    "gear_id": "string",
    "http_status": "int",
    "body": "string",
}

COACH_REQUESTS: Schema = {
    "request_id": "bigint",
    "athlete_id": "bigint",
    "asked_at": "timestamp_ntz",
    "term": "string",
    "real_only": "boolean",
    "from_date": "date",
    "to_date": "date",
}

STEP_RUNS: Schema = {
    "log_no": "bigint",
    "run_id": "bigint",
    "graph_name": "string",
    "step_name": "string",
    "status": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "error_text": "string",
}

STEP_DEPENDENCIES: Schema = {
    "graph_name": "string",
    "step_name": "string",
    "needs_step": "string",
}
SPORT_CATEGORIES: Schema = {"sport_type": "string", "sport_category": "string"}
SPORT_TERMS: Schema = {"term": "string", "sport_category": "string"}

STG_ACTIVITIES: Schema = {
    "activity_id": "bigint",
    "athlete_id": "bigint",
    **{field.column: field.type for field in ACTIVITY_FIELDS},
    "last_updated": "timestamp_ntz",
}

DIM_GEARS: Schema = {
    "gear_id": "string",
    "brand": "string",
    "model": "string",
    "gear_name": "string",
    "is_primary": "boolean",
    "is_retired": "boolean",
}

STG_GEARS: Schema = {
    "file_id": "bigint",
    **DIM_GEARS,
    "distance_km": "double",
    "weight_kg": "double",
    "ingested_at": "timestamp_ntz",
}

FCT_ACTIVITIES: Schema = {
    "snapshot_id": "string",
    "snapshot_activity_key": "string",
    "activity_id": "bigint",
    "snapshot_type": "string",
    "snapshot_month_key": "int",
    "activity_date": "date",
    "activity_name": "string",
    "sport_type": "string",
    "sport_category": "string",
    "is_commute": "boolean",
    "distance_km": "double",
    "moving_time_min": "double",
    "elevation_gain_m": "double",
    "vam_mh": "double",
    "avg_heart_rate": "double",
    "max_heart_rate": "double",
    "avg_power": "double",
    "gear_id": "string",
    "device": "string",
    "athlete_id": "bigint",
}

FCT_GEARS: Schema = {
    "snapshot_id": "string",
    "gear_id": "string",
    "ingested_at": "timestamp_ntz",
    "ingested_date": "date",
    "snapshot_type": "string",
    "snapshot_month_key": "int",
    "distance_km": "double",
    "weight_kg": "double",
}

DIM_SNAPSHOT: Schema = {
    "snapshot_month_key": "int",
    "snapshot_type": "string",
    "snapshot_id": "string",
    "snapshot_label": "string",
}

DIM_CALENDAR: Schema = {
    "date": "date",
    "year": "int",
    "month_number": "int",
    "month_name": "string",
    "quarter": "string",
    "quarter_year": "string",
    "quarter_key": "int",
    "month_year": "string",
    "month_key": "int",
    "week_number": "int",
    "week_year": "string",
    "week_key": "int",
    "day_of_week_number": "int",
    "day_name": "string",
    "is_weekend": "boolean",
    "is_current_month": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())
