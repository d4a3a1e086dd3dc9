"""Validation and parsing of offline logger CSV lines into typed sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.schemas import MEASURES, TABLE_SCHEMAS

LINE_FIELDS = ("ts", "zone_id", *MEASURES, "machine_status", "risk_label")
HEADER = ",".join(LINE_FIELDS)

# Valid logger formats. Spark's casts alone would also accept padded strings, date-only values and "Infinity".
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)

# Matches a field and its trailing comma. Group 1 captures a quoted field's contents, group 2 an unquoted field.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^,]*+)),'

_SPLIT_LINE_EXPR = f"""
    IF(contains(line_text, '"'),
       zip_with(regexp_extract_all(concat(line_text, ','), r'{_FIELD_PATTERN}', 1),
                regexp_extract_all(concat(line_text, ','), r'{_FIELD_PATTERN}', 2),
                (quoted, bare) -> concat(replace(quoted, '""', '"'), bare)),
       split(line_text, ','))
"""


def parse_sensor_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into nine typed columns and a ``status``, dropping headers and empty lines.

    The status is the first match among bad_field_count, bad_time, bad_number and accepted. Empty fields and NaN
    measures are valid and parse as null. All parsed fields are null for rejected lines.
    """
    raw_fields_df = (
        lines_df.filter(~F.col("line_text").isin("", HEADER))
        .withColumn("_fields", F.expr(_SPLIT_LINE_EXPR))
        .selectExpr(
            "*",
            *(
                f"{_field_text_expr(index, name)} AS {name}"
                for index, name in enumerate(LINE_FIELDS)
            ),
        )
    )
    bad_number_expr = " OR ".join(
        rf"{name} NOT RLIKE r'\A{DECIMAL_NUMBER}\z'" for name in MEASURES
    )
    status_expr = rf"""
        CASE WHEN size(_fields) != {len(LINE_FIELDS)} THEN 'bad_field_count'
             WHEN ts NOT RLIKE r'\A{_TIMESTAMP_PATTERN}\z' THEN 'bad_time'
             WHEN ts IS NOT NULL AND try_cast(ts AS TIMESTAMP_NTZ) IS NULL THEN 'bad_time'
             WHEN {bad_number_expr} THEN 'bad_number'
             ELSE 'accepted' END
    """
    types = TABLE_SCHEMAS["sensor_data"]
    casts = {
        name: F.expr(
            f"IF(status = 'accepted', try_cast({name} AS {types[name]}), NULL)"
        )
        for name in LINE_FIELDS
    }
    return (
        raw_fields_df.withColumn("status", F.expr(status_expr))
        .withColumns(casts)
        .drop("_fields")
    )


def _field_text_expr(index: int, name: str) -> str:
    null_values = "'', 'NaN'" if name in MEASURES else "''"
    return f"IF(get(_fields, {index}) IN ({null_values}), NULL, get(_fields, {index}))"
