"""Query the star schema with any combination of measures, grouping fields and filters.

Only the dimensions that a query references are joined, always with a left join. A fact row without a matching
dimension row is assigned to the unknown member, whose labels are '(unknown)' and whose numeric attributes are 0.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from trailhouse.functions.dates import date_key, month_key
from trailhouse.functions.text import UNKNOWN, or_unknown
from trailhouse.operators.joins import lookup, union_all
from trailhouse.plans.gold import snapshot_label
from trailhouse.schemas import DIM_GEARS
from trailhouse.semantic.fields import GRAINS, REACHABLE_TABLES, Field, find_field
from trailhouse.semantic.measures import (
    Measure,
    find_measure,
    last_reading_per_gear,
    subtotal,
    wear_per_gear,
    with_daily_wear,
    with_partial_aggregates,
)
from trailhouse.semantic.star import Star

Measures = Sequence[str] | Mapping[str, str]
Condition = Callable[[Column], Column] | Collection[object] | object
Filters = Mapping[str, Condition]

_DATE_COLUMN = {
    "activities": "activity_date",
    "wear": "ingested_date",
    "readings": "reading_date",
}
_ROW_KEY = {
    "activities": ["activity_id"],
    "wear": ["gear_id", "ingested_at"],
    "readings": ["gear_id"],
}
_PERIOD = ["position", "grain", "period_key", "period_label"]


def query(
    star: Star,
    measures: Measures,
    by: Sequence[str] = (),
    where: Filters | None = None,
    include_empty: bool = False,
) -> DataFrame:
    """Group by the ``by`` fields and return one column per measure, with its ``unit`` in the column metadata.

    ``measures`` lists names, or maps output columns to names. ``where`` maps fields to a value, a list of
    values or a function of the column. Fields and filters apply only to related tables, so a calendar
    filter does not affect the gear count. Each table is aggregated before the results are combined, avoiding
    fact-to-fact joins. ``include_empty`` also returns the members of a single dimension that have no fact rows.
    """
    resolved_measures = _resolve_measures(measures)
    fields = [find_field(name) for name in by]
    filters = _resolve_filters(where)
    group_cols = _field_columns(fields)
    if len({*group_cols, *resolved_measures}) < len(group_cols) + len(
        resolved_measures
    ):
        raise ValueError(
            f"the result's columns must have distinct names: {[*group_cols, *resolved_measures]}"
        )

    full_grain_dfs, coarser_dfs = [], []
    for table, table_measures in _group_measures_by_table(resolved_measures).items():
        reachable_fields = [
            field for field in fields if field.table in REACHABLE_TABLES[table]
        ]
        result_df = _aggregate(star, table, table_measures, reachable_fields, filters)
        (full_grain_dfs if reachable_fields == fields else coarser_dfs).append(
            result_df
        )
    if include_empty:
        full_grain_dfs.append(_get_dimension_members(star, fields, filters))
    if not full_grain_dfs:
        full_grain_dfs.append(_get_groups_with_facts(star, fields, filters))

    return _finalize_result(
        reduce(
            _join_coarser_measures,
            coarser_dfs,
            _null_safe_full_outer_join(full_grain_dfs, group_cols),
        ),
        group_cols,
        resolved_measures,
    )


def top(
    star: Star,
    measures: Measures,
    by: Sequence[str],
    k: int,
    where: Filters | None = None,
) -> DataFrame:
    """Return the top ``k`` groups of :func:`query` by the first measure, descending. Grouping fields break ties."""
    result_df = query(star, measures, by, where)
    first_measure = next(iter(_resolve_measures(measures)))
    return result_df.orderBy(desc(first_measure), *result_df.columns).limit(k)


def aggregate_by_period(
    star: Star,
    measures: Measures,
    grain: str | None = None,
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Aggregate measures by period at the given grain, or at all five, in chronological order.

    Each fact table is scanned once and reduced to daily rows, from which every grain is computed.
    """
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    resolved_measures = _resolve_measures(measures)
    fields = [find_field(name) for name in by]
    if _uses_table(fields, "calendar"):
        raise ValueError(
            "a trend is split by its periods already, and by no further field of the calendar"
        )

    group_cols = _field_columns(fields)
    daily_fields = [find_field("calendar.date"), *fields]
    periods = [
        _period_struct(position, name)
        for position, name in enumerate(GRAINS)
        if grain in (None, name)
    ]
    aggregated_dfs = []
    for table, table_measures in _group_measures_by_table(resolved_measures).items():
        if any(field.table not in REACHABLE_TABLES[table] for field in daily_fields):
            raise ValueError(
                f"{', '.join(table_measures)} cannot be split by {', '.join(field.name for field in daily_fields)}"
            )
        needs_gear = any(measure.needs_gear for measure in table_measures.values())
        daily_df = _prepare_measure_input(
            star, table, daily_fields, _resolve_filters(where), needs_gear
        )
        if table == "activities" and not needs_gear:
            daily_df = subtotal(daily_df, ["date", *group_cols])
        spread_by = [
            column for column in daily_df.columns if column in (*group_cols, "gear_id")
        ]
        periods_df = lookup(daily_df, star.calendar(), ["date"], spread_by).select(
            "*", inline(array(*periods))
        )
        if table == "readings":
            periods_df = last_reading_per_gear(periods_df, [*_PERIOD, *group_cols])
        aggregated_dfs.append(
            periods_df.groupBy(*_PERIOD, *group_cols).agg(
                *_measure_columns(table_measures)
            )
        )
    result_df = _finalize_result(
        _null_safe_full_outer_join(aggregated_dfs, [*_PERIOD, *group_cols]),
        [*_PERIOD, *group_cols],
        resolved_measures,
    )
    return result_df.orderBy("position", "period_key", *group_cols).drop("position")


def flatten(star: Star, fields: Sequence[str]) -> DataFrame:
    """Denormalize to one row per activity with its ID and the given fields. Matched gears keep null attributes."""
    resolved_fields = [find_field(name) for name in fields]
    if any(
        field.table not in REACHABLE_TABLES["activities"] for field in resolved_fields
    ):
        raise ValueError("fields of the wear log do not describe an activity")
    df = _fact_with_periods(star, "activities", resolved_fields)
    if _uses_table(resolved_fields, "gear"):
        string_cols = [
            field.column
            for field in resolved_fields
            if field.table == "gear" and DIM_GEARS[field.column] == "string"
        ]
        filled_cols = {
            name: when(col("known_gear_id").isNull(), UNKNOWN).otherwise(col(name))
            for name in string_cols
        }
        base_fact_df = star.activities(with_category=False)
        df = _join_gear_dimension(
            star, df, resolved_fields, spread_by=["activity_id"], like=base_fact_df
        ).withColumns(filled_cols)
    filled_df = _fill_unknown_members(
        df, [field for field in resolved_fields if field.table != "gear"]
    )
    return filled_df.select("activity_id", *[field.column for field in resolved_fields])


def _group_measures_by_table(
    measures: Mapping[str, Measure],
) -> dict[str, dict[str, Measure]]:
    tables = dict.fromkeys(measure.table for measure in measures.values())
    return {
        table: {
            column: measure
            for column, measure in measures.items()
            if measure.table == table
        }
        for table in tables
    }


def _finalize_result(
    result: DataFrame, group_cols: list[str], measures: Mapping[str, Measure]
) -> DataFrame:
    count_cols = [column for column, measure in measures.items() if measure.is_count]
    measure_cols = [
        col(column).alias(column, metadata={"unit": measure.unit})
        for column, measure in measures.items()
    ]
    return result.fillna(0, count_cols).select(*group_cols, *measure_cols)


def _aggregate(
    star: Star,
    table: str,
    measures: Mapping[str, Measure],
    fields: list[Field],
    filters: Mapping[Field, Column],
) -> DataFrame:
    needs_gear = any(measure.needs_gear for measure in measures.values())
    return (
        _prepare_measure_input(star, table, fields, filters, needs_gear)
        .groupBy(*_field_columns(fields))
        .agg(*_measure_columns(measures))
    )


def _prepare_measure_input(
    star: Star,
    table: str,
    fields: list[Field],
    filters: Mapping[Field, Column],
    needs_gear: bool = False,
) -> DataFrame:
    """Return the table's filtered rows with the grouping fields and the input columns for its measures."""
    filters = {
        field: condition
        for field, condition in filters.items()
        if field.table in REACHABLE_TABLES[table]
    }
    if table not in _ROW_KEY:
        return _fill_unknown_members(
            _apply_filters(_get_dimension(star, table), filters, {table}), fields
        )

    referenced_fields = [*fields, *filters]
    fact_df = _apply_filters(
        _fact_with_periods(star, table, referenced_fields),
        filters,
        REACHABLE_TABLES[table] - {"gear"},
    )
    needs_gear_join = needs_gear or _uses_table(referenced_fields, "gear")
    # The gear dimension grows with the data and gear_id can be heavily skewed, so pre-aggregate before joining.
    non_gear_cols = _field_columns([field for field in fields if field.table != "gear"])
    if table == "wear":
        df = wear_per_gear(fact_df, non_gear_cols)
    elif table == "readings":
        df = last_reading_per_gear(fact_df, non_gear_cols)
    else:
        df = (
            subtotal(with_partial_aggregates(fact_df), [*non_gear_cols, "gear_id"])
            if needs_gear_join
            else with_partial_aggregates(fact_df)
        )
    if needs_gear_join:
        # Grouping by period bounds the row count per gear; only other fields can reintroduce skew.
        high_cardinality_cols = _field_columns(
            [field for field in fields if field.table in (table, "athlete")]
        )
        df = _apply_filters(
            _join_gear_dimension(
                star,
                df,
                referenced_fields,
                spread_by=high_cardinality_cols,
                like=fact_df,
            ),
            filters,
            {"gear"},
        )
    return _fill_unknown_members(df, fields)


def _fact_with_periods(star: Star, table: str, fields: list[Field]) -> DataFrame:
    """Return the fact table with the calendar and snapshot columns that ``fields`` require."""
    with_category = any(field.column == "sport_category" for field in fields)
    if table == "readings":
        df = with_daily_wear(star.readings()).withColumn(
            "snapshot_month_key", month_key("reading_date")
        )
    else:
        df = star.activities(with_category) if table == "activities" else star.wear()
    if _uses_table(fields, "snapshot"):
        # Snapshot columns are denormalized onto the facts, avoiding a join. Undated activities have a type but no member.
        snapshot_type = when(col("snapshot_id").isNotNull(), col("snapshot_type"))
        df = df.withColumns(
            {"snapshot_label": snapshot_label(), "snapshot_type": snapshot_type}
        )
    if _uses_table(fields, "calendar"):
        # The month is redundant as a join key, but lets a calendar filter prune the fact's partitions.
        join_keys = {
            _DATE_COLUMN[table]: col("date"),
            "snapshot_month_key": col("month_key"),
        }
        df = lookup(
            df, star.calendar().withColumns(join_keys), list(join_keys), _ROW_KEY[table]
        )
    return df


def _join_gear_dimension(
    star: Star,
    df: DataFrame,
    fields: list[Field],
    spread_by: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Left join the gear columns in ``fields``, setting ``gear_id`` to null for unmatched rows."""
    attributes = sorted(
        {field.column for field in fields if field.table == "gear"} - {"gear_id"}
    )
    gears_df = star.gears().select(
        "gear_id", col("gear_id").alias("known_gear_id"), *attributes
    )
    return lookup(df, gears_df, ["gear_id"], spread_by, like).withColumn(
        "gear_id", col("known_gear_id")
    )


def _get_dimension_members(
    star: Star, fields: list[Field], filters: Mapping[Field, Column]
) -> DataFrame:
    """Return the distinct groups of one filtered dimension, including those with no fact rows."""
    tables = {field.table for field in fields}
    if tables not in ({"gear"}, {"calendar"}, {"snapshot"}):
        raise ValueError(
            "include_empty needs fields of one dimension alone: gear, calendar or snapshot"
        )
    members_df = _get_dimension(star, *tables)
    if tables == {"snapshot"}:
        # Include the unknown member if any activity is undated.
        undated_df = star.activities(with_category=False).filter(
            col("snapshot_month_key").isNull()
        )
        members_df = union_all([members_df, undated_df.select("snapshot_month_key")])
    return (
        _fill_unknown_members(_apply_filters(members_df, filters, tables), fields)
        .select(*_field_columns(fields))
        .distinct()
    )


def _get_dimension(star: Star, table: str) -> DataFrame:
    return {"gear": star.gears, "calendar": star.calendar, "snapshot": star.snapshots}[
        table
    ]()


def _get_groups_with_facts(
    star: Star, fields: list[Field], filters: Mapping[Field, Column]
) -> DataFrame:
    for table, reachable_tables in REACHABLE_TABLES.items():
        if all(field.table in reachable_tables for field in fields):
            return (
                _prepare_measure_input(star, table, fields, filters)
                .select(*_field_columns(fields))
                .distinct()
            )
    raise ValueError(f"no fact relates the fields {[field.name for field in fields]}")


def _null_safe_full_outer_join(dfs: list[DataFrame], join_keys: list[str]) -> DataFrame:
    """Perform a null-safe full outer join on ``join_keys`` using a union and an aggregation."""
    if len(dfs) == 1:
        return dfs[0]
    unioned_df = union_all(dfs)
    agg_exprs = [
        F.max(column).alias(column)
        for column in unioned_df.columns
        if column not in join_keys
    ]
    return unioned_df.groupBy(*join_keys).agg(*agg_exprs)


def _join_coarser_measures(result: DataFrame, coarser: DataFrame) -> DataFrame:
    """Join coarser-grained measures on the shared grouping columns, repeating them in every matching row."""
    shared_cols = [column for column in coarser.columns if column in result.columns]
    if not shared_cols:
        return result.withColumns(
            {column: coarser.select(column).scalar() for column in coarser.columns}
        )
    join_key = struct(*shared_cols)
    lookup_df = coarser.withColumn("_group", join_key).drop(*shared_cols)
    return lookup(
        result.withColumn("_group", join_key),
        lookup_df,
        ["_group"],
        spread_by=result.columns,
    ).drop("_group")


def _period_struct(position: int, grain: str) -> Column:
    field = find_field(GRAINS[grain])
    key = date_key("date") if field.column == "date" else col(field.columns[0])
    return struct(
        lit(position).alias("position"),
        lit(grain).alias("grain"),
        zeroifnull(key).alias("period_key"),
        or_unknown(col(field.column).cast("string")).alias("period_label"),
    )


def _fill_unknown_members(df: DataFrame, fields: list[Field]) -> DataFrame:
    dimension_cols = _field_columns([field for field in fields if field.is_dimension])
    return (
        df.fillna(UNKNOWN, dimension_cols).fillna(0, dimension_cols)
        if dimension_cols
        else df
    )


def _apply_filters(
    df: DataFrame, filters: Mapping[Field, Column], tables: set[str]
) -> DataFrame:
    for field, condition in filters.items():
        if field.table in tables:
            df = df.filter(condition)
    return df


def _resolve_measures(measures: Measures) -> dict[str, Measure]:
    names_by_column = (
        measures
        if isinstance(measures, Mapping)
        else {name.replace(".", "_"): name for name in measures}
    )
    if not names_by_column:
        raise ValueError("ask for at least one measure")
    return {column: find_measure(name) for column, name in names_by_column.items()}


def _resolve_filters(where: Filters | None) -> dict[Field, Column]:
    conditions = {
        find_field(name): condition for name, condition in (where or {}).items()
    }
    return {
        field: _build_predicate(col(field.column), condition)
        for field, condition in conditions.items()
    }


def _build_predicate(column: Column, condition: Condition) -> Column:
    if callable(condition):
        return condition(column)
    if isinstance(condition, list | tuple | set | frozenset):
        return column.isin(list(condition))
    return column.isNull() if condition is None else column == lit(condition)


def _measure_columns(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.value().alias(column, metadata={"unit": measure.unit})
        for column, measure in measures.items()
    ]


def _field_columns(fields: Sequence[Field]) -> list[str]:
    return [column for field in fields for column in field.columns]


def _uses_table(fields: Sequence[Field], table: str) -> bool:
    return any(field.table == table for field in fields)
