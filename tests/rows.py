"""Row factories for tests. ``day`` is a day of February 2026; omitted columns are null."""

import json
from datetime import date, datetime, timedelta

from trailhouse.reporting import Reporting

REPORTING = Reporting(date(2026, 2, 28))


def timestamp_for_day(day: float) -> datetime:
    """Convert a day number to a timestamp. Day 0 is midnight on 31 January, and day 1.5 is noon on 1 February."""
    return datetime(2026, 1, 31) + timedelta(days=day)


def make_staged_activity(
    activity_id: int, start: datetime | None = None, **overrides: object
) -> dict:
    return {
        "activity_id": activity_id,
        "athlete_id": 1,
        "start_date_time": start,
        "last_updated": timestamp_for_day(10),
    } | overrides


def make_activity_record(
    record_no: int,
    activity_id: int | None,
    day: float,
    start: datetime | None = None,
    **overrides,
) -> dict:
    metadata = {
        "record_no": record_no,
        "athlete_id": 1,
        "snapshot_at": timestamp_for_day(day),
        "landed_at": timestamp_for_day(day),
    }
    return (
        metadata
        | {
            "id": activity_id,
            "start_date_local": start and f"{start:%Y-%m-%dT%H:%M:%SZ}",
        }
        | overrides
    )


def make_gear_snapshot(
    gear_id: str, day: float, distance_km: float | None, **overrides: object
) -> dict:
    metadata = {
        "athlete_id": 1,
        "snapshot_at": timestamp_for_day(day),
        "landed_at": timestamp_for_day(day),
    }
    return (
        metadata
        | {"gear_id": gear_id, "distance": distance_km and distance_km * 1000.0}
        | overrides
    )


def make_activity_file(
    file_id: int, day: float, elements: object, **overrides: object
) -> dict:
    file_name = f"activities_full_history_{timestamp_for_day(day):%Y%m%d_%H%M%S}.json"
    return {
        "file_id": file_id,
        "athlete_id": 1,
        "file_name": file_name,
        "content": json.dumps(elements, indent=2),
    } | overrides


def make_gear_file(file_id: int, day: float, gear: object, **overrides: object) -> dict:
    file_name = f"gear_any_{timestamp_for_day(day):%Y%m%d_%H%M%S}.json"
    return {
        "file_id": file_id,
        "athlete_id": 1,
        "file_name": file_name,
        "content": json.dumps(gear, indent=2),
    } | overrides


def make_api_responses(*responses: dict) -> list[dict]:
    """Build sequentially numbered API responses, defaulting to HTTP 200 for athlete 1's run on day 1."""
    defaults = {"athlete_id": 1, "run_at": timestamp_for_day(1), "http_status": 200}
    return [
        defaults | {"response_no": i} | response for i, response in enumerate(responses)
    ]
