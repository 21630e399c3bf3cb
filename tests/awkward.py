"""Generate a small dataset of edge cases. All data is synthetic, including the intentionally malformed JSON.

Keys are skewed: one athlete ID, one gear ID and one activity ID each account for about a third of their tables' rows.
Values fall on rounding, calendar and daylight saving boundaries, and every nullable column contains many nulls.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_dataset
from trailhouse.plans.sports import DEFAULT_CATEGORIES
from trailhouse.schemas import ACTIVITY_FIELDS
from trailhouse.sources.dataset import TABLES

ATHLETE_IDS = [1, 1, 1, 2, 3, 4, -5, 2**62]
GEAR_IDS = ["g1"] * 6 + [
    "g2",
    "g3",
    "g4",
    "g5",
    "g6",
    "b1",
    "b2",
    "b3",
    "b4",
    "G1",
    "g1 ",
    "x/../y",
    "bé",
]
SPORT_TYPES = ["Run"] * 4 + [
    "Ride",
    "Ride",
    "VirtualRide",
    "EBikeRide",
    "Swim",
    "Yoga",
    "Golf",
    " run",
    "RIDE",
    "",
    None,
]
TEXTS = [
    "Morning",
    "morning",
    "",
    " ",
    None,
    'two\nlines, "quoted" \\',
    "é",
    "é",
    "朝 🚲",
    "(unknown)",
]
DISTANCES_M = [
    None,
    0.0,
    -1005.0,
    4.0,
    5.0,
    1005.0,
    2345.0,
    9800.0,
    9900.0,
    10000.0,
    10100.5,
    42195.0,
    3e12,
]
DURATIONS_S = [None, 0, -1, 1, 30, 1800, 3596, 3600, 7182, 2**31 - 1]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 12, 30, 8),
    datetime(2025, 2, 8, 8),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 31, 23, 59, 59),
    datetime(2026, 2, 1),
    datetime(2026, 2, 28, 23, 59, 59),
    datetime(2026, 12, 31, 23, 59),
]
RUN_TIMES = [*TIMESTAMPS[6:11], datetime(2025, 3, 9, 2, 30, 0, 250)]
MISTYPED_VALUES = [
    "n/a",
    "12,5",
    "3600",
    "-7",
    "12.5",
    "",
    " 1",
    "true",
    "TRUE",
    True,
    12.5,
    2**31,
    [1],
    {"a": 1},
    None,
]
INVALID_JSON = [None, "", " \n", "[", "[] x", "[]]", "{}{}", "<html>"]
MALFORMED_PAYLOADS = [
    *INVALID_JSON,
    "null",
    "7",
    '"[]"',
    "[1]",
    "[{}, null]",
    "[[]]",
    "{}",
    "[]",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> Path:
    generator = _EdgeCaseGenerator(random.Random(seed))
    write_dataset(
        output_dir, **{table: getattr(generator, table)() for table in TABLES}
    )
    return output_dir


def write_empty_dataset(output_dir: Path) -> Path:
    write_dataset(output_dir, **dict.fromkeys(TABLES, ()))
    return output_dir


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def staged_activities(self) -> list[dict]:
        rows = []
        for activity_id in range(1, 401):
            payload = self._payload(activity_id)
            row = {field.column: payload[field.source] for field in ACTIVITY_FIELDS}
            start_time = self.pick([None, *[self._moment()] * 15])
            metadata = {
                "athlete_id": self.pick(ATHLETE_IDS),
                "last_updated": self.pick(RUN_TIMES),
            }
            rows.append(row | metadata | {"start_date_time": start_time})
        minimal_fields = {"athlete_id": 1, "last_updated": RUN_TIMES[0]}
        return [
            *rows,
            {"activity_id": 1000, **minimal_fields},
            {"activity_id": 1001, "activity_name": "", **minimal_fields},
        ]

    def activity_snapshots(self) -> list[dict]:
        rows = []
        for record_no in range(500):
            activity_id = self.pick(
                [7, 7, 7, None, *self.chance.sample(range(370, 430), 5)]
            )
            payload = self._payload(activity_id)
            if rows and self.chance.random() < 0.4:
                payload = self.pick(rows) | self.pick(
                    [{}, {"name": self.pick(TEXTS)}, {"commute": None}]
                )
            metadata = {"record_no": record_no, "athlete_id": self.pick(ATHLETE_IDS)}
            rows.append(payload | metadata | self._run(self.pick(RUN_TIMES)))
        rows += [
            {"id": key, "record_no": key, "athlete_id": 1, **self._run(RUN_TIMES[0])}
            for key in (1000, 1001)
        ]
        return self._with_copies(rows)

    def gear_snapshots(self) -> list[dict]:
        rows = {}
        for _ in range(400):
            gear_id = self.pick([*GEAR_IDS, ""])
            snapshot_at = self.pick(
                [self._moment(), self._moment(), self.pick(RUN_TIMES)]
            )
            rows[gear_id, snapshot_at] = {
                "gear_id": gear_id,
                "athlete_id": self.pick([*ATHLETE_IDS, 99]),
                **self._run(snapshot_at),
                "brand_name": self.pick(["Acme"] * 6 + ["acme", None]),
                "name": self.pick(["Blue"] * 12 + TEXTS),
                "retired": self.pick([True, True, False, False, None]),
                "distance": self.pick(
                    [
                        None,
                        0.0,
                        -4.0,
                        1005.0,
                        1014.0,
                        499999.9,
                        5e5,
                        5e5,
                        1.7e6,
                        1e4 * len(rows),
                    ]
                ),
                "weight": self.pick([None, None, None, 9.5]),
            }
        return self._with_copies(list(rows.values()))

    def activity_files(self) -> list[dict]:
        def make_content() -> str:
            ids = [
                7,
                8,
                9,
                "9",
                "009",
                None,
                "x",
                2**63,
                -3,
                self.chance.randrange(100),
            ]
            records = [
                self._damaged(self._payload(self.pick(ids)))
                for _ in range(self.pick([1, 5]))
            ]
            return json.dumps(records + self.pick([[], [{}]]), indent=2)

        return self._files("activities_full_history", make_content)

    def gear_files(self) -> list[dict]:
        simple_name_files = self._files("gear_g1", self._gear_document)
        return simple_name_files + self._files(
            "gear_a_é/\n" + "x" * 300, self._gear_document, first_id=100
        )

    def api_responses(self) -> list[dict]:
        rows = []
        for athlete_id in sorted(set(ATHLETE_IDS)):
            for run_at in RUN_TIMES:
                run_key = {"athlete_id": athlete_id, "run_at": run_at}
                pages = [
                    json.dumps([self._payload(page), 1, None]) + "\n"
                    for page in range(self.pick([0, 1, 1, 4]))
                ]
                responses = [
                    {"page_no": page_no, "body": body}
                    for page_no, body in enumerate([*pages, " [ ] "], 1)
                ]
                responses += [
                    {
                        "page_no": self.pick([None, 0, -1, 1, 2, 9, 2**31 - 1]),
                        "body": "[{}]",
                    }
                ]
                responses += [
                    {
                        "gear_id": self.pick([*GEAR_IDS, ""]),
                        "body": self._gear_document(),
                    }
                    for _ in range(3)
                ]
                for response in responses:
                    faults = [
                        {"http_status": 429},
                        {"http_status": None},
                        {"body": self.pick(MALFORMED_PAYLOADS)},
                    ]
                    fault = self.pick([{}] * 14 + faults)
                    if self.chance.random() > 0.05:
                        rows.append(
                            {
                                "response_no": len(rows),
                                "http_status": 200,
                                **run_key,
                                **response,
                                **fault,
                            }
                        )
        rows.append(
            {"response_no": len(rows), "athlete_id": 77, "run_at": RUN_TIMES[0]}
        )
        return self._with_copies(rows)

    def coach_requests(self) -> list[dict]:
        dates = (
            [None] * 6
            + [timestamp.date() for timestamp in TIMESTAMPS]
            + [date(9999, 12, 31)]
        )
        return [
            {
                "request_id": request_id,
                "athlete_id": self.pick([*ATHLETE_IDS, 404]),
                "asked_at": TIMESTAMPS[-2],
                "term": self.pick(
                    [
                        None,
                        "",
                        "  ",
                        "\t",
                        "jog",
                        " JOG ",
                        "BÉCANE",
                        "becane",
                        "misc",
                        "everything",
                    ]
                ),
                "real_only": self.pick([True, False, None]),
                "from_date": self.pick(dates),
                "to_date": self.pick(dates),
            }
            for request_id in range(300)
        ]

    def step_runs(self) -> list[dict]:
        rows = []
        for log_no in range(400):
            started_at = self.pick(TIMESTAMPS[6:9]) + timedelta(
                seconds=self.pick([0, 60, -3000])
            )
            duration_s = self.pick([None, -5, 0, 0.000001, 60, 60, 12.75, 4000, log_no])
            rows.append(
                {
                    "log_no": log_no,
                    "run_id": self.pick(
                        [0, self.chance.randrange(12), self.chance.randrange(12)]
                    ),
                    "graph_name": self.pick(["chain", "chain", "loop", "unknown"]),
                    "step_name": self.pick("aabbccddZ"),
                    "status": self.pick(
                        ["Succeeded"] * 20 + ["Failed", "succeeded", "InProgress", None]
                    ),
                    "started_at": started_at,
                    "ended_at": (
                        None
                        if duration_s is None
                        else started_at + timedelta(seconds=duration_s)
                    ),
                }
            )
        return self._with_copies(rows)

    def step_dependencies(self) -> list[tuple]:
        chain_edges = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("d", "Z")]
        cycle_edges = [("a", "c"), ("b", "a"), ("c", "b"), ("c", "a")]
        return [("chain", *edge) for edge in chain_edges] + [
            ("loop", *edge) for edge in cycle_edges
        ]

    def sport_categories(self) -> list[tuple]:
        default_rows = [
            (sport, category)
            for category, sports in DEFAULT_CATEGORIES.items()
            for sport in sports
        ]
        return [*default_rows, ("Golf", "Others"), ("ride ", "Biking")]

    def sport_terms(self) -> list[tuple]:
        return [
            ("jog", "Running"),
            ("bécane", "Cycling"),
            ("misc", "Others"),
            ("everything", "All"),
        ]

    def _moment(self) -> datetime:
        days = self.pick([0, 0, 0, 1, 2, -7, -28])
        seconds = self.pick([0, 0, 1, 119, 120, 121, 240, 3600])
        return self.pick(TIMESTAMPS) + timedelta(days, seconds)

    def _run(self, snapshot_at: datetime) -> dict:
        delay = timedelta(seconds=self.pick([0, 3600, 3600.000001, 9e5, 4e7]))
        return {"snapshot_at": snapshot_at, "landed_at": snapshot_at + delay}

    def _payload(self, activity_id: object) -> dict:
        start_time = f"{self._moment():%Y-%m-%dT%H:%M:%SZ}"
        out_of_range_times = ["2025-02-30T07:00:00Z", "2025-03-09T24:00:00Z"]
        invalid_times = [
            None,
            "",
            *out_of_range_times,
            "2025-3-9T07:00:00Z",
            start_time[:-1],
            f"{start_time}\n",
        ]
        return {
            "id": activity_id,
            "external_id": self.pick(TEXTS),
            "start_date_local": self.pick([start_time] * 20 + invalid_times),
            "timezone": self.pick(TEXTS),
            "name": self.pick(TEXTS),
            "sport_type": self.pick(SPORT_TYPES),
            "distance": self.pick(DISTANCES_M),
            "moving_time": self.pick(DURATIONS_S),
            "elapsed_time": self.pick(DURATIONS_S),
            "total_elevation_gain": self.pick([None, 0.0, 0.5, -2.5, 100.0, 812.4]),
            "average_speed": self.pick([None, 0.0, 2.75, 2.99, 3.0, 10.0]),
            "average_heartrate": self.pick([None, 0.0, 140.5, 151.0]),
            "max_heartrate": self.pick([None, 180.0]),
            "average_watts": self.pick([None, -1.0, 150.0, 222.2, 1e9]),
            "commute": self.pick([True, False, None]),
            "gear_id": self.pick([*GEAR_IDS, "", None, "lost"]),
            "device_name": self.pick(TEXTS),
            "workout_type": self.pick([None, 1]),
        }

    def _gear_document(self) -> str:
        name = self.pick(TEXTS)
        distance = self.pick(DISTANCES_M[:7])
        gear = {
            "name": name,
            "primary": True,
            "retired": "false",
            "distance": distance,
            "weight": 9,
        }
        return json.dumps(
            self._damaged(gear) | {"id": self.pick([*GEAR_IDS, "", None, 5])},
            ensure_ascii=False,
        )

    def _damaged(self, document: dict) -> dict:
        mistyped_fields = {
            field: self.pick(MISTYPED_VALUES)
            for field in self.chance.sample([*document, "extra", "ID"], 2)
        }
        dropped_field = self.pick(list(document))
        return {
            field: value
            for field, value in (document | mistyped_fields).items()
            if field != dropped_field
        }

    def _files(self, prefix: str, make_content, first_id: int = 0) -> list[dict]:
        valid_names = [f"{prefix}_{run_at:%Y%m%d_%H%M%S}.json" for run_at in RUN_TIMES]
        invalid_names = [
            f"{prefix}_20250230_070000.json",
            f"{valid_names[0]}\n",
            valid_names[0].upper(),
        ]
        invalid_names += ["../up.json", "_hidden", "", "a (1).json"]
        return [
            {
                "file_id": file_id,
                "athlete_id": self.pick(ATHLETE_IDS),
                "file_name": self.pick(valid_names * 6 + invalid_names),
                "content": (
                    self.pick(MALFORMED_PAYLOADS)
                    if file_id % 3 == 0
                    else make_content()
                ),
            }
            for file_id in range(first_id, first_id + 75)
        ]

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.chance.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        self.chance.shuffle(rows)
        return rows
