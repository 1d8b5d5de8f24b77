"""A small snapshot that is dense with edge cases: ties, boundary values, nulls, duplicates, malformed text and unknown ids.

All data is synthetic, including the deliberately corrupted payloads and documents.
"""

import json
import math
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from scaletrend.sources.snapshot import SNAPSHOT_CLOCK

NOW = SNAPSHOT_CLOCK.now
TODAY = SNAPSHOT_CLOCK.today
LISTED_SUBJECT_IDS = [
    "",
    "a",
    "A",
    "a ",
    "ä",
    "家",
    "😀",
    "ｚ",
    "a_1",
    *(f"s{n}" for n in range(15)),
]
WRITER_IDS = [*LISTED_SUBJECT_IDS[:-2], "unlisted"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>busy</html>",
    '{"totalAverage":null}',
    '{"totalAverage":7}',
    '{"totalAverage":{}}',
    '{"totalAverage":[{"weight":80000}]}',
    '{"totalaverage":{"weight":80000}}',
    '{"totalAverage":{"weight":80000}',
    '{"totalAverage":{"weight":80000}} trailing',
    '{"weight":80000,"totalAverage":{"nested":{"weight":80000}}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    measurements = [
        row
        for subject_id in WRITER_IDS
        for row in _random_measurements(rng, subject_id)
    ]
    pending_tables = {
        "summary_feed": [
            row
            for subject_id in WRITER_IDS
            for row in _random_summary_rows(rng, subject_id)
        ],
        "group_feed": [
            _random_group_response(rng, subject_id, seq)
            for subject_id in WRITER_IDS
            for seq in _random_sequence_numbers(rng)
        ],
        "manual_entries": [
            _random_manual_entry(rng, subject_id, seq)
            for subject_id in WRITER_IDS
            for seq in _random_sequence_numbers(rng, 14)
        ],
        "raw_documents": _random_documents(rng, measurements),
        "view_requests": [
            _random_view_request(rng, request_id) for request_id in range(300)
        ],
    }
    return {
        "subjects": [
            _random_subject(rng, subject_id) for subject_id in LISTED_SUBJECT_IDS
        ],
        "measurements": measurements,
        "sync_markers": [
            {
                "subject_id": subject_id,
                "source": source,
                "last_date": rng.choice([None, *_random_recent_days(rng, 4)]),
            }
            for subject_id in [*LISTED_SUBJECT_IDS, "unlisted"]
            for source in rng.sample(["summary", "group", "Group"], 2)
        ],
        **{
            name: rows + rng.sample(rows, len(rows) // 5)
            for name, rows in pending_tables.items()
        },
    }


def _random_recent_days(rng: Random, num_days: int) -> list[date]:
    """Return distinct dates around today, occasionally on the boundary of the initial sync window."""
    offsets = [*range(-6, 3), -28, -300, -301, -333, -334]
    return [TODAY + timedelta(days=offset) for offset in rng.sample(offsets, num_days)]


def _random_timestamp(rng: Random, day: date) -> datetime:
    """Return a timestamp on ``day``, often exactly on a day, session or cache run boundary or at the snapshot time."""
    seconds = rng.choice(
        [
            0,
            600,
            1200,
            1801,
            4 * 3600,
            5 * 3600,
            61200,
            62400,
            63000,
            63600,
            64800,
            64801,
            86399,
        ]
    )
    return datetime.combine(day, time(), UTC) + timedelta(seconds=seconds)


def _random_sequence_numbers(rng: Random, max_count: int = 6) -> list[int]:
    return rng.sample([*range(-1, 15), 2**40], rng.randint(0, max_count))


def _random_subject(rng: Random, subject_id: str) -> dict:
    start = TODAY + timedelta(days=rng.choice([-150, -100, -100, -60, -20, 0, 5]))
    return {
        "subject_id": subject_id,
        "competition_id": rng.choice(["open", "open", "Open", "pair", "trio", ""]),
        "is_anchor": rng.random() < 0.35,
        "start_weight": rng.choice([None, None, None, 80.0, 80.0, 81.25, 0.0]),
        "start_date": start,
        "end_date": start + timedelta(days=rng.choice([-1, 0, 10, 60, 95, 154, 154])),
        "monthly_rate": rng.choice([0.015, 0.015, 0.015, 0.0, -0.005]),
    }


def _random_measurements(rng: Random, subject_id: str) -> list[dict]:
    history = [
        TODAY - timedelta(days=days_ago)
        for days_ago in rng.sample(range(160), rng.choice([1, 3, 20, 90, 150]))
    ]
    days = history + [
        day
        for day in _random_recent_days(rng, rng.choice([0, 8]))
        for _ in range(rng.randint(1, 4))
    ]
    edge_case_rate = rng.choice([0.05] * 8 + [1.0])
    is_flat = rng.random() < 0.2
    rows = {}
    for day in days:
        weight = (
            80.0
            if is_flat
            else round(80 + 0.03 * (TODAY - day).days + rng.gauss(0, 0.4), 2)
        )
        if rng.random() < 0.15:
            weight = rng.choice([80.0, 78.12, 55.5])
        source = rng.choice(["summary", "summary", "group", "manual", "Summary", None])
        doc_id = f"{day}{rng.choice(['', '', '_1', '_1', '_2', '_3', '_4', '_6', '_03', '_', '_x', '_2_3'])}"
        rows[doc_id] = {
            "subject_id": subject_id,
            "doc_id": doc_id,
            "date": (
                day
                if rng.random() < 0.93
                else rng.choice([None, *_random_recent_days(rng, 1)])
            ),
            "weight": (
                rng.choice(EDGE_CASE_NUMBERS[: 4 if edge_case_rate == 1 else 5])
                if rng.random() < edge_case_rate
                else weight
            ),
            "body_fat": (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.3
                else round(rng.uniform(20, 30), 1)
            ),
            "source": source,
            "ingested_at": rng.choice(
                [None, _random_timestamp(rng, day), _random_timestamp(rng, TODAY)]
            ),
            "entry_seq": rng.randrange(100) if source == "manual" else None,
        }
    return list(rows.values())


def _random_summary_rows(rng: Random, subject_id: str) -> list[dict]:
    def random_payload() -> str | None:
        if rng.random() < 0.35:
            return rng.choice(EDGE_CASE_PAYLOADS)
        averages = {
            "bodyFat": rng.choice([None, 21, 24.35, "24.3", True]),
            "weight": rng.choice(
                [80000, 80000.0, 80004, 78125, 78165, 1, -500, 0, "80000", None, True]
            ),
        }
        return json.dumps({"totalAverage": averages}, indent=rng.choice([None, 1]))

    return [
        {
            "subject_id": subject_id,
            "fetch_seq": seq,
            "date": day,
            "payload": random_payload(),
        }
        for seq in _random_sequence_numbers(rng)
        for day in _random_recent_days(rng, rng.randint(1, 7))
    ]


def _random_group_response(rng: Random, subject_id: str, fetch_seq: int) -> dict:
    def random_measure() -> dict | None:
        fields = {
            "type": rng.choice([1, 1, 1, 6, 6, 11, None]),
            "value": rng.choice([80000, 78120, 79001, 305, 0, None]),
            "unit": rng.choice([-3, -3, -3, -1, 0, None]),
        }
        return fields if rng.random() < 0.95 else None

    def random_group() -> dict | None:
        fields = {
            "date": (
                int(_random_timestamp(rng, *_random_recent_days(rng, 1)).timestamp())
                if rng.random() < 0.95
                else None
            ),
            "measures": (
                [random_measure() for _ in range(rng.randint(0, 5))]
                if rng.random() < 0.95
                else None
            ),
        }
        return fields if rng.random() < 0.95 else None

    groups = (
        [random_group() for _ in range(rng.choice([0, 1, 12]))]
        if rng.random() < 0.9
        else None
    )
    return {"subject_id": subject_id, "fetch_seq": fetch_seq, "measuregrps": groups}


def _random_manual_entry(rng: Random, subject_id: str, entry_seq: int) -> dict:
    return {
        "subject_id": subject_id,
        "entry_seq": entry_seq,
        "date": rng.choice([None, *_random_recent_days(rng, 2)]),
        "weight": rng.choice(
            [30.0, 200.0, 80.125, 80.135, 80.0] * 3
            + [29.999, 200.001, *EDGE_CASE_NUMBERS]
        ),
        "body_fat": rng.choice(
            [None, 0.0, 0.04, 0.05, 30.25, 100.0] * 3
            + [-0.01, 100.01, *EDGE_CASE_NUMBERS]
        ),
    }


def _random_documents(rng: Random, measurements: list[dict]) -> list[dict]:
    def random_body() -> str | None:
        timestamps = [
            "2025-11-02T01:30:00",
            "2025-11-02T01:30:00.5",
            "2025-11-02T01:30:00.1234567",
            "2025-02-30T01:00:00",
        ]
        fields = {
            "date": rng.choice(
                [
                    *map(str, _random_recent_days(rng, 12)),
                    "2025-02-30",
                    "2025-11-3",
                    " 2025-11-03",
                    20251103,
                ]
            ),
            "weight": rng.choice([80, 79.125, "80", None, [80], 1e2]),
            "bodyFat": rng.choice([22.5, None, False]),
            "scraped_at": rng.choice([None, None, "", 5, *timestamps]),
            "entryTime": rng.choice([None, "2025-11-02 01:30:00", *timestamps]),
            "Weight": 1,
            "é": {"weight": 2},
        }
        text = json.dumps(
            dict(rng.sample(list(fields.items()), rng.choice([0, 4, 6, 6, 7]))),
            ensure_ascii=False,
        )
        return (
            text
            if rng.random() < 0.85
            else rng.choice([None, text[:-1], f"[{text}]", f"{text}{text}"])
        )

    keys = {
        (row["subject_id"], row["doc_id"] + rng.choice(["", "9"]))
        for row in rng.sample(measurements, 200)
    }
    return [
        {"subject_id": subject_id, "doc_id": doc_id, "body": random_body()}
        for subject_id, doc_id in sorted(keys)
    ]


def _random_view_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "subject_id": rng.choice([*LISTED_SUBJECT_IDS[1:], "unlisted", "unheard of"]),
        "requested_at": _random_timestamp(
            rng, rng.choice([TODAY, *_random_recent_days(rng, 1)])
        ),
        "time_range": rng.choice(
            [None, "last_14_days", "last_30_days", "goal_period", "Last_14_days", ""]
        ),
        "trend_type": rng.choice([None, "linear", "linear", "lowess", "linear "]),
        "show_trends": rng.choice([None, True, False]),
        "force_refresh": rng.random() < 0.5,
    }
