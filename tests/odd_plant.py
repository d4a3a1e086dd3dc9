"""Synthetic source tables for tests. Low-cardinality values make ties, duplicates and nulls common."""

import json
import random
from datetime import date, datetime, timedelta

NAN = float("nan")

ZONES = [
    "Zone-A",
    "Chemical Storage",
    "Upper Deck",
    "Dock 4, North",
    "第二倉庫",
    "😀 Bay",
    "ｚone",
    "No Gas",
]
_ZONE_VALUES = [*ZONES, *ZONES[:3], "zone-a", "", None]
_WORKERS = ["W1", "W2", "W3", "w1", "Unknown", "", None]

# The timestamps span midnight and a daylight saving gap in the test session's time zone.
_MIDNIGHT = datetime(2025, 3, 9)
_TIMES = [
    _MIDNIGHT + timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-1500, -30, -10, 0, 10, 20, 30, 110, 120, 130, 150, 160, 180)
    for micros in (0, 1)
]
_DATES = [
    None,
    *(date(2025, 6, 1) + timedelta(days=days) for days in (-40, -1, 0, 10, 11)),
]

_MEASURES = {
    "temperature": [0.0, 30.25, 45.0, 45.01, 50.0, 50.01, 55.0, 55.01, None, NAN],
    "gas_level": [-3.0, 4.996, 55.0, 55.01, 70.0, 70.01, 900.5, None, NAN],
    "vibration": [0.494, 2.0, 5.5, 5.51, 7.0, 7.01, None, NAN],
    "pressure": [0.5, 4.0, 7.0, 7.01, 8.0, 8.01, None, NAN],
    "noise_level": [44.0, 60.0, 85.0, 85.01, 90.0, 90.01, None, NAN],
}
_BADGE_VALUES = {
    "ppe_status": ["OK", "OK", "ok", "OK ", "No Mask", None],
    "risk_zone": ["Normal", "High-Risk", "high-risk", None],
    "entry_status": ["Allowed", "Allowed", "Restricted", None],
}
_PERMIT_STATUSES = ["Valid", "Valid", "valid", "Expired", "Suspended", None]
_PERMIT_VALUES = {
    "worker_id": _WORKERS,
    "zone_id": _ZONE_VALUES,
    "allowed_task": ['Check the "north" valve,\nthen report', " padded ", None],
    "valid_from": [None, *_TIMES[:16]],
    "valid_to": [None, *_TIMES[10:]],
    "permit_status": _PERMIT_STATUSES,
}
_MACHINE_STATUSES = ["Running", "Stopped", None]
_MAINTENANCE_STATUSES = ["OK", "OK", "OK", "Due Soon", "overdue", "Overdue", None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        id_column: str,
        count: int,
        choices: dict[str, list],
        with_duplicates: bool = True,
    ) -> list[dict]:
        ids = rng.sample(range(3 * count), count)
        records = [
            {id_column: f"P{row_id}" if id_column == "permit_id" else 2**60 + row_id}
            | {name: rng.choice(values) for name, values in choices.items()}
            for row_id in ids
        ]
        records += rng.choices(records, k=count // 8) if with_duplicates else []
        return rng.sample(records, len(records))

    join_key_values = {"ts": [*_TIMES, None], "zone_id": _ZONE_VALUES}
    readings = generate_rows(
        "reading_id",
        500,
        {
            **join_key_values,
            **_MEASURES,
            "machine_status": _MACHINE_STATUSES,
            "risk_label": ["Low", "Low", "Medium", "High", "Critical", "high", None],
            "received_at": _TIMES,
        },
    )
    position_values = {
        "latitude": [41.3, 41.3005, 41.301, 41.31, 95.0, NAN, None],
        "longitude": [-29.8, -29.8005, NAN, None],
    }
    payload_values = {
        "zone_id": _ZONE_VALUES,
        **_BADGE_VALUES,
        "permit_status": _PERMIT_STATUSES,
        "gas_level": [70, "70.5", "x", None],
    }
    payloads = [
        json.dumps(
            {
                name: rng.choice(values)
                for name, values in payload_values.items()
                if rng.random() < 0.7
            }
        )
        for _ in range(80)
    ]
    return {
        "sensor_data": [
            row | {"gas_level": None} if row["zone_id"] == "No Gas" else row
            for row in readings
        ],
        "worker_location": generate_rows(
            "ping_id",
            450,
            {
                **join_key_values,
                "worker_id": _WORKERS,
                "worker_name": ['Jo "J", Å', None],
                **position_values,
                **_BADGE_VALUES,
                "received_at": _TIMES,
            },
        ),
        "maintenance_logs": generate_rows(
            "log_id",
            60,
            {
                "machine_id": [None, *(f"M{number}" for number in range(25))],
                "zone_id": _ZONE_VALUES[1:],
                "last_maintenance_date": _DATES,
                "next_due_date": _DATES,
                "fault_history_count": [-1, 0, 3, 400, None],
                "maintenance_status": _MAINTENANCE_STATUSES,
            },
        ),
        "work_permits": generate_rows("permit_id", 160, _PERMIT_VALUES),
        "permit_updates": generate_rows(
            "update_id",
            300,
            {
                "permit_id": [None, *(f"P{number}" for number in range(20))],
                "change_type": ["issue", "amend", "amend", "revoke", "Amend"],
                "changed_at": _TIMES,
                **_PERMIT_VALUES,
                "received_at": _TIMES,
            },
        ),
        "incident_logs": generate_rows(
            "incident_id",
            120,
            {
                "ts": [
                    None,
                    *_TIMES,
                    *(ts + timedelta(seconds=90) for ts in _TIMES),
                    _MIDNIGHT - timedelta(days=9),
                ],
                "zone_id": _ZONE_VALUES,
                "severity": ["Low", "High", "Critical", None],
                "action_taken": ['Said "stop",\r\nthen left', None],
            },
        ),
        "risk_requests": generate_rows(
            "request_id",
            150,
            {
                "requested_at": _TIMES,
                "zone_id": [*_ZONE_VALUES, "Never Seen"],
                **_MEASURES,
                "machine_status": _MACHINE_STATUSES,
                **_BADGE_VALUES,
                "fault_history_count": [0.0, 2.0, 5.0, NAN, None],
                "maintenance_status": _MAINTENANCE_STATUSES,
                "permit_status": _PERMIT_STATUSES,
            },
            with_duplicates=False,
        ),
        "gateway_messages": generate_rows(
            "message_id",
            150,
            {
                "topic": ["plant"],
                "payload": [*payloads, None, "[]", "{"],
                "received_at": _TIMES,
            },
        ),
        "plant_zones": [
            {
                "zone_id": zone,
                "unit_name": f"Unit {index % 3}",
                "latitude": 41.3 + 0.0005 * (index // 2),
                "longitude": -29.8,
                "radius_m": 30.0 + 10 * index,
            }
            for index, zone in enumerate([*ZONES, "Out Of Use"])
        ],
    }
