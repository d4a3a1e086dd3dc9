"""Tests for parsing logger lines and gateway messages, loading CSV files and validating sources."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from hazardline.functions.messages import parse_messages, score_messages
from hazardline.functions.sensor_lines import HEADER, LINE_FIELDS, parse_sensor_lines
from hazardline.plans import ingest
from hazardline.schemas import MEASURES, TABLE_SCHEMAS, SchemaError
from hazardline.sources.csv_files import read_source_csv
from hazardline.sources.tables import Sources
from tests.odd_plant import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_records,
    collect_tuples,
    write_tables,
)

TIMESTAMP = "2025-05-04 10:00:00"


def make_csv_line(time=TIMESTAMP, zone="Zone-A", number="1", end="Running,Low"):
    return f"{time},{zone},{number},2,3,4,5,{end}"


# Synthetic lines and payloads, many of them intentionally malformed.
CSV_LINES = {
    "accepted": [
        make_csv_line(),
        make_csv_line(time=f"{TIMESTAMP}.1"),
        make_csv_line(time=""),
        make_csv_line(time="2024-02-29 23:59:59.999999"),
        make_csv_line(zone='"Dock 4, North"'),
        make_csv_line(zone='"' + '""' * 20_000 + '"'),
        *(
            make_csv_line(number=text)
            for text in ("", '""', "NaN", '"NaN"', "-1.5e+3", "+.5", "7.", '"8"')
        ),
        ",,,,,,,,",
    ],
    "bad_field_count": [
        " ",
        "~#" * 50_000,
        make_csv_line(end="Running"),
        make_csv_line(end="Running,Low,"),
        make_csv_line(zone="Dock 4, North"),
    ],
    "bad_time": [
        *(
            make_csv_line(time=text)
            for text in (
                "2025-02-29 10:00:00",
                "2025-05-04 24:00:00",
                "2025-05-04 10:00:60",
            )
        ),
        *(
            make_csv_line(time=text)
            for text in (
                "2025-05-04",
                "2025-05-04T10:00:00",
                "2025-5-4 10:00:00",
                "NaN",
            )
        ),
        *(
            make_csv_line(time=text)
            for text in (
                f" {TIMESTAMP}",
                f"{TIMESTAMP}.",
                f"{TIMESTAMP}.1234567",
                f"{TIMESTAMP}Z",
                f"{TIMESTAMP}\n",
            )
        ),
        make_csv_line(time="soon", number="ERR"),
    ],
    "bad_number": [
        make_csv_line(number=text)
        for text in (
            " 1",
            "1 ",
            "nan",
            "Infinity",
            "1d",
            "0x10",
            "3.2.1",
            "1e",
            ".",
            "١",
        )
    ],
}

ACCEPTED_PAYLOADS = {
    "{}": 10,
    ' {\n"gas_level" : 70.5 } ': 35,
    '{"gas_level": "70.5"}': 35,
    '{"gas_level": 7.1e1}': 35,
    '{"gas_level": 1e999}': 35,
    '{"gas_level": null}': 10,
    '{"Gas_Level": 99, "device": {"gas_level": 99}, "end": []}': 10,
    '{"ppe_status": null, "permit_status": null, "entry_status": null}': 42,
    '{"ppe_status": "\\u004fK", "gas_\\u006cevel": 56}': 22,
}
REJECTED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{",
        '{"gas_level": 1',
        "{'gas_level': 1}",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"end":"1"}]',
        '{"gas_level": 1,}',
        '{"gas_level": 01}',
        '{"other": NaN}',
    ),
    *(
        f'{{"gas_level": {text}}}'
        for text in ('""', '"4,5"', '"NaN"', '"Infinity"', '" 1"', "true", "[1]", "{}")
    ),
    *(r'{"gas_level": "\"Infinity\""}', r'{"gas_level": "\u0022-Infinity\u0022"}'),
]


def logger_lines(spark, lines):
    return create_df(
        spark,
        "sensor_file_lines",
        [(index, "logger.csv", index + 1, line) for index, line in enumerate(lines)],
    )


@pytest.mark.parametrize("status", CSV_LINES)
def test_line_status(spark, status):
    parsed_rows = collect_records(
        parse_sensor_lines(logger_lines(spark, CSV_LINES[status]))
    )
    assert [row["status"] for row in parsed_rows] == [status] * len(CSV_LINES[status])
    assert status == "accepted" or {
        row[name] for row in parsed_rows for name in LINE_FIELDS
    } == {None}


def test_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    line = f'"{TIMESTAMP}.25","Dock ""4"", North",NaN,,1e1,-0.5,"7", Running ,NaN'
    parsed_df = parse_sensor_lines(logger_lines(spark, [line])).select(*LINE_FIELDS)
    expected_ts = datetime(2025, 5, 4, 10, 0, 0, 250_000)
    assert collect_tuples(parsed_df) == [
        (
            expected_ts,
            'Dock "4", North',
            None,
            None,
            10.0,
            -0.5,
            7.0,
            " Running ",
            "NaN",
        )
    ]


def test_line_ingest_keeps_duplicates_quarantines_malformed_lines_and_is_idempotent(
    spark, workspace
):
    lines_df = logger_lines(
        spark, [HEADER, make_csv_line(), make_csv_line(), "", "junk", HEADER]
    )
    for _ in range(2):
        result_df = ingest.ingest_sensor_lines(lines_df, workspace)
    assert_same_rows(
        result_df.select("line_id", "status"),
        [(1, "accepted"), (2, "accepted"), (4, "bad_field_count")],
    )
    quarantine_df = spark.read.parquet(
        f"{workspace.release('logger_lines').folder()}/outcome=quarantine"
    )
    actual_df = quarantine_df.select("file_name", "line_no", "line_text", "status")
    assert collect_tuples(actual_df) == [("logger.csv", 5, "junk", "bad_field_count")]


def test_accepts_only_single_json_object_payloads_with_numeric_measures(spark):
    expected = ACCEPTED_PAYLOADS | dict.fromkeys(REJECTED_PAYLOADS)
    messages_df = create_df(
        spark, {"message_id": "bigint", "payload": "string"}, enumerate(expected)
    )
    scored_rows = collect_records(score_messages(parse_messages(messages_df)))
    assert {row["payload"]: row["risk_score"] for row in scored_rows} == expected
    assert all(
        row["accepted"] == (row["payload"] in ACCEPTED_PAYLOADS) for row in scored_rows
    )


def test_quarantined_messages_are_deduplicated(spark, workspace):
    messages_df = create_df(
        spark,
        {"message_id": "bigint", "payload": "string"},
        [(1, "{}"), (2, "{"), (2, "{")],
    )
    ingest.ingest_messages(messages_df, workspace)
    quarantine_df = spark.read.parquet(
        f"{workspace.release('messages').folder()}/outcome=quarantine"
    )
    assert collect_tuples(quarantine_df.select("message_id", "payload")) == [(2, "{")]


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def test_csv_round_trip_is_lossless_except_for_nan_and_empty_strings(
    spark, workspace, tmp_path
):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        " ",
        "\ttab\t",
        "a\0b",
        "﻿x",
        "NaN",
        "null",
    ]
    tables = generate_edge_case_tables()
    tables["work_permits"] += [
        {"permit_id": text, "allowed_task": text, "permit_status": text}
        for text in texts
    ]
    tables["incident_logs"] += [
        {
            "incident_id": 2**63 - 1,
            "ts": datetime(1, 1, 1),
            "action_taken": "long, " * 40_000,
        }
    ]
    tables["sensor_data"] += [
        {
            "reading_id": -1,
            "temperature": math.inf,
            "gas_level": -math.inf,
            "pressure": 5e-324,
        }
    ]
    ingest.export_csv(
        Sources(spark, write_tables(tmp_path / "raw", **tables)), str(tmp_path / "csv")
    )
    loaded_sources = ingest.load_csv(str(tmp_path / "csv"), workspace)
    loaded_sources.check(*ingest.CSV_TABLES)

    expected_profile = []
    for table in ingest.CSV_TABLES:
        source_rows = [
            [row.get(name) for name in TABLE_SCHEMAS[table]] for row in tables[table]
        ]
        expected_rows = [
            tuple(None if is_missing(value) or value == "" else value for value in row)
            for row in source_rows
        ]
        assert Counter(collect_tuples(loaded_sources.read(table))) == Counter(
            expected_rows
        )
        for (name, dtype), values in zip(
            TABLE_SCHEMAS[table].items(), zip(*expected_rows)
        ):
            non_nulls = [value for value in values if value is not None]
            total_length = sum(map(len, non_nulls)) if dtype == "string" else None
            expected_profile.append(
                (
                    table,
                    name,
                    len(values),
                    len(values) - len(non_nulls),
                    len(set(non_nulls)),
                    total_length,
                )
            )
    assert_same_rows(ingest.profile_columns(loaded_sources), expected_profile)


def test_csv_round_trip_handles_empty_tables(empty, workspace, tmp_path):
    ingest.export_csv(empty, str(tmp_path / "csv"))
    profile = collect_records(
        ingest.profile_columns(ingest.load_csv(str(tmp_path / "csv"), workspace))
    )
    assert [row["row_count"] for row in profile] == [0] * sum(
        len(TABLE_SCHEMAS[table]) for table in ingest.CSV_TABLES
    )


def test_csv_without_id_column_requires_add_ids(spark, tmp_path):
    header = "zone_id,timestamp,incident_type,severity,action_taken\r\n"
    csv_text = header + "Zone-A,2025-05-10 08:00:00,Leak,High,Vented\r\n" * 2
    (tmp_path / "incident_logs.csv").write_bytes(csv_text.encode())
    with pytest.raises(SchemaError, match="incident_id"):
        read_source_csv(spark, str(tmp_path), "incident_logs")
    rows = collect_tuples(
        read_source_csv(spark, str(tmp_path), "incident_logs", add_ids=True)
    )
    assert [row[1:] for row in rows] == [
        (timestamp_at(0), "Zone-A", "Leak", "High", "Vented")
    ] * 2
    assert rows[0][0] != rows[1][0]


def test_parses_third_party_number_formats_and_rejects_invalid_values(spark, tmp_path):
    def write_and_read_column(table, column, texts):
        lines = [
            ",".join(text if name == column else "" for name in TABLE_SCHEMAS[table])
            for text in texts
        ]
        (tmp_path / f"{table}.csv").write_text(
            "\n".join([",".join(TABLE_SCHEMAS[table]), *lines])
        )
        return [
            row[column]
            for row in collect_records(read_source_csv(spark, str(tmp_path), table))
        ]

    assert write_and_read_column(
        "sensor_data", "gas_level", ["nan", "NaN", "", "inf", "1e1"]
    ) == [None, None, None, math.inf, 10.0]
    assert write_and_read_column(
        "maintenance_logs", "fault_history_count", ["3.0", "-1", "100", ""]
    ) == [3, -1, 100, None]
    with pytest.raises(Exception, match="fault_history_count holds no int: 3.5"):
        write_and_read_column("maintenance_logs", "fault_history_count", ["3.5"])


def test_missing_csv_file_fails_the_load_and_publishes_nothing(workspace, tmp_path):
    with pytest.raises(FileNotFoundError, match="sensor_data"):
        ingest.load_csv(str(tmp_path), workspace)
    assert not workspace.release("sources").exists()


def test_source_check_reports_all_schema_errors_and_missing_tables(spark, tmp_path):
    pq.write_table(
        create_arrow_table({"zone_id": "int", "unit_name": "string"}, []),
        tmp_path / "plant_zones.parquet",
    )
    with pytest.raises(
        SchemaError, match="zone_id is int, expected string; latitude is missing"
    ):
        Sources(spark, str(tmp_path)).check("plant_zones")
    with pytest.raises(FileNotFoundError, match="sensor_data"):
        Sources(spark, str(tmp_path)).check("sensor_data")


def test_quality_report_matches_row_by_row_counts(odd, workspace):
    tables = generate_edge_case_tables()
    known_zones = {zone["zone_id"] for zone in tables["plant_zones"]}
    reading_keys = {
        (row["ts"], row["zone_id"])
        for row in tables["sensor_data"]
        if None not in (row["ts"], row["zone_id"])
    }

    def make_later_than_check(left_col, right_col, tolerance=timedelta(0)):
        return (
            lambda row: None not in (row[left_col], row[right_col])
            and row[left_col] - row[right_col] > tolerance
        )

    zone_checks = {
        "missing_zone": lambda row: row["zone_id"] is None,
        "unknown_zone": lambda row: row["zone_id"] not in {*known_zones, None},
    }
    time_checks = {"missing_time": lambda row: row["ts"] is None}
    feed_checks = (
        zone_checks
        | time_checks
        | {"late": make_later_than_check("received_at", "ts", timedelta(minutes=10))}
    )
    checks_by_table = {
        "sensor_data": feed_checks
        | {
            "missing_measure": lambda row: any(
                is_missing(row[name]) for name in MEASURES
            )
        },
        "worker_location": feed_checks
        | {"no_reading": lambda row: (row["ts"], row["zone_id"]) not in reading_keys},
        "maintenance_logs": zone_checks
        | {
            "reversed_dates": make_later_than_check(
                "last_maintenance_date", "next_due_date"
            )
        },
        "work_permits": zone_checks
        | {"reversed_dates": make_later_than_check("valid_from", "valid_to")},
        "incident_logs": zone_checks | time_checks,
    }
    expected = []
    for table, checks in checks_by_table.items():
        rows = tables[table]
        expected.append(
            (
                table,
                "repeated_row",
                len(rows) - len({repr(row) for row in rows}),
                len(rows),
            )
        )
        expected += [
            (table, name, sum(map(fails_check, rows)), len(rows))
            for name, fails_check in checks.items()
        ]
    assert len(expected) == 24
    assert_same_rows(ingest.validate_sources(odd, workspace), expected)
