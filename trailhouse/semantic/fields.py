"""Fields for grouping and filtering, named ``<table>.<column>``, and filter propagation rules."""

from dataclasses import dataclass

from trailhouse import schemas
from trailhouse.semantic.measures import FIELD_COUNTS, FIELD_SUMS

# Maps each measure source table to the tables whose fields can filter it. Filters propagate from a dimension to
# the facts that reference it, never from a fact to a dimension or between facts.
REACHABLE_TABLES = {
    "activities": {"activities", "athlete", "gear", "calendar", "snapshot"},
    "wear": {"wear", "gear", "calendar", "snapshot"},
    "readings": {"gear", "calendar"},
    "gear": {"gear"},
    "snapshot": {"snapshot"},
}

# Time grains available for trends, coarsest first.
GRAINS = {
    "Year": "calendar.year",
    "Quarter": "calendar.quarter_year",
    "Month": "calendar.month_year",
    "Week": "calendar.week_year",
    "Date": "calendar.date",
}

_COLUMNS = {
    "activities": schemas.FCT_ACTIVITIES,
    "wear": schemas.FCT_GEARS,
    "athlete": {"athlete_id": "bigint"},
    "gear": schemas.DIM_GEARS,
    "calendar": schemas.DIM_CALENDAR,
    "snapshot": schemas.DIM_SNAPSHOT,
}

# Maps label columns to their sort keys.
_SORT_KEYS = {
    "quarter_year": "quarter_key",
    "month_year": "month_key",
    "week_year": "week_key",
}

# Key columns are hidden: foreign keys are exposed through their dimension, and sort keys are returned with their label.
_DIMENSION_KEYS = {"gear_id", "snapshot_id", "snapshot_type", "snapshot_month_key"}
_HIDDEN = {
    "activities": _DIMENSION_KEYS
    | {"activity_id", "snapshot_activity_key", "athlete_id"},
    "wear": _DIMENSION_KEYS | {"ingested_at"},
    "calendar": set(_SORT_KEYS.values()),
}


@dataclass(frozen=True)
class Field:
    """A column of a fact or dimension table in the star schema."""

    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    @property
    def is_visible(self) -> bool:
        return self.column not in _HIDDEN.get(self.table, ())

    @property
    def is_dimension(self) -> bool:
        return self.table not in ("activities", "wear")

    @property
    def default_summary(self) -> str:
        return (
            "sum"
            if self.name in FIELD_SUMS
            else "count" if self.name in FIELD_COUNTS else "none"
        )

    @property
    def columns(self) -> list[str]:
        """The output columns when grouping by this field: its sort key, if any, then the column itself."""
        return (
            [_SORT_KEYS[self.column], self.column]
            if self.column in _SORT_KEYS
            else [self.column]
        )


FIELDS = {
    f"{table}.{column}": Field(table, column)
    for table, columns in _COLUMNS.items()
    for column in columns
}


def find_field(name: str) -> Field:
    """Look up a field by name, raising ``ValueError`` if it is unknown or hidden."""
    if name not in FIELDS:
        visible_names = ", ".join(
            field.name for field in FIELDS.values() if field.is_visible
        )
        raise ValueError(f"unknown field {name!r}; choose from {visible_names}")
    if not FIELDS[name].is_visible:
        raise ValueError(f"the field {name!r} is a hidden key")
    return FIELDS[name]
