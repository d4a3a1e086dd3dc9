"""Declared schemas of the plant's tables, and constants shared by all jobs."""

MEASURES = ("temperature", "gas_level", "vibration", "pressure", "noise_level")

# Risk levels in code point order, the sort order used by every report that lists them.
LEVELS = ("Critical", "High", "Low", "Medium")

HIGH_RISK_ZONES = ("Zone-A", "Furnace Area", "Chemical Storage")

UNKNOWN_WORKER = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"

# A reading or ping is on time if it arrives within this many minutes of its event time.
ARRIVAL_TOLERANCE_MINUTES = 10

_MEASURE_TYPES = dict.fromkeys(MEASURES, "double")

_PERMIT_COLUMN_TYPES = {
    "worker_id": "string",
    "zone_id": "string",
    "allowed_task": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "permit_status": "string",
}

# Column types of every source table. The first column is the ID: rows with the same ID are duplicates.
TABLE_SCHEMAS = {
    "sensor_data": {
        "reading_id": "bigint",
        "ts": "timestamp_ntz",
        "zone_id": "string",
        **_MEASURE_TYPES,
        "machine_status": "string",
        "risk_label": "string",
        "received_at": "timestamp_ntz",
    },
    "worker_location": {
        "ping_id": "bigint",
        "ts": "timestamp_ntz",
        "worker_id": "string",
        "worker_name": "string",
        "zone_id": "string",
        "latitude": "double",
        "longitude": "double",
        "ppe_status": "string",
        "risk_zone": "string",
        "entry_status": "string",
        "received_at": "timestamp_ntz",
    },
    "maintenance_logs": {
        "log_id": "bigint",
        "machine_id": "string",
        "zone_id": "string",
        "last_maintenance_date": "date",
        "next_due_date": "date",
        "fault_history_count": "int",
        "maintenance_status": "string",
    },
    "work_permits": {"permit_id": "string", **_PERMIT_COLUMN_TYPES},
    "permit_updates": {
        "update_id": "bigint",
        "permit_id": "string",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **_PERMIT_COLUMN_TYPES,
        "received_at": "timestamp_ntz",
    },
    "incident_logs": {
        "incident_id": "bigint",
        "ts": "timestamp_ntz",
        "zone_id": "string",
        "incident_type": "string",
        "severity": "string",
        "action_taken": "string",
    },
    "risk_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "zone_id": "string",
        **_MEASURE_TYPES,
        "machine_status": "string",
        "ppe_status": "string",
        "risk_zone": "string",
        "entry_status": "string",
        "fault_history_count": "double",
        "maintenance_status": "string",
        "permit_status": "string",
    },
    "gateway_messages": {
        "message_id": "bigint",
        "topic": "string",
        "payload": "string",
        "received_at": "timestamp_ntz",
    },
    "sensor_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "plant_zones": {
        "zone_id": "string",
        "unit_name": "string",
        "latitude": "double",
        "longitude": "double",
        "radius_m": "double",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column types to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
