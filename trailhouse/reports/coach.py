"""Queries for the coaching assistant: sport term filtering and batch request processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from trailhouse.functions.sums import RetractableSum
from trailhouse.functions.text import normalize_text
from trailhouse.operators.joins import flag_members, lookup
from trailhouse.operators.series import range_sums
from trailhouse.plans.gold import with_metrics
from trailhouse.plans.sports import OTHERS, VIRTUAL_RIDE, is_real

ALL_SPORTS = "All"

# Sentinel epoch days outside the valid date range. Undated activities sort first.
_UNDATED = -(2**40)
_NO_END = 2**40


def filter_by_sport_term(
    categorized: DataFrame, terms: DataFrame, term: str
) -> DataFrame:
    """Return activities in the category that ``term`` maps to, ignoring case. An unknown term matches no rows."""
    term_categories = terms.filter(col("term") == normalize_text(lit(term))).select(
        "sport_category"
    )
    matching = flag_members(
        categorized, term_categories, "is_meant", spread_by=["activity_id"]
    ).filter("is_meant")
    return with_metrics(matching).select(
        "activity_id",
        "athlete_id",
        "activity_date",
        "activity_name",
        "sport_type",
        "sport_category",
        "distance_km",
    )


def answer_requests(
    requests: DataFrame, terms: DataFrame, staged: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the count, total distance and moving time of the athlete's activities matching each request.

    Active accounts have many requests and many activities, so this avoids a many-to-many join. Each activity belongs
    to exactly one of its athlete's time series: its sport category or virtual rides. Each request is exploded into
    one date range per series it covers, so only the requests are replicated.
    """
    term = coalesce(normalize_text("term"), lit(""))
    category = col("sport_category")
    any_sport = col("term") == ""
    resolved = lookup(
        requests.withColumn("term", term), terms, ["term"], spread_by=["request_id"]
    )
    resolved = resolved.withColumn(
        "sport_category", when(any_sport, ALL_SPORTS).otherwise(category)
    )

    # The category rules are small enough to collect to the driver. Virtual rides use a null series key.
    rules = dict(categories.collect())
    allow_virtual = ~col("real_only").eqNullSafe(True) & (
        any_sport | (category == rules.get(VIRTUAL_RIDE, OTHERS))
    )
    series_keys = when(any_sport, lit(sorted({*rules.values(), OTHERS}))).otherwise(
        array(category)
    )
    first_day = unix_date("from_date")
    last_day = unix_date("to_date")
    ranges = resolved.filter(category.isNotNull()).select(
        "request_id",
        "athlete_id",
        explode(
            when(allow_virtual, array_append(series_keys, None)).otherwise(series_keys)
        ).alias("series"),
        coalesce(
            first_day, when(last_day.isNull(), _UNDATED).otherwise(_UNDATED + 1)
        ).alias("start"),
        coalesce(last_day + 1, lit(_NO_END)).alias("stop"),
    )

    distance = RetractableSum("distance_km")
    time = RetractableSum("moving_time_min")
    measures = {
        "activities": lit(1),
        **distance.parts(col("distance_km")),
        **time.parts(col("moving_time_min")),
    }
    sport = col("sport_type")
    mapped = coalesce(
        *[when(sport == sport_type, name) for sport_type, name in rules.items()],
        lit(OTHERS)
    )
    epoch_day = coalesce(unix_date("activity_date"), lit(_UNDATED))
    series_key = when(is_real(sport), mapped)
    points = with_metrics(staged).withColumns(
        {"series": series_key, "position": epoch_day, **measures}
    )
    totals = range_sums(
        points, ranges, ["athlete_id", "series"], "request_id", list(measures)
    )
    return resolved.join(totals, "request_id", "left").select(
        "request_id",
        "athlete_id",
        "sport_category",
        zeroifnull("activities").alias("activities"),
        distance.value,
        time.value,
    )
