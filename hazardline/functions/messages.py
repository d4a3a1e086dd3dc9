"""Parse semi-structured JSON messages from the zone gateways into inputs for the risk rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.functions.rules import INPUT_DEFAULTS, with_reasons, with_score
from hazardline.functions.sensor_lines import DECIMAL_NUMBER
from hazardline.schemas import MEASURES, UNKNOWN_ZONE

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON parser renders a number that overflows a double as this string, quotes included.
_OVERFLOW_PATTERN = '"-?Infinity"'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``accepted`` and one column for each rule input to rows with a JSON ``payload``.

    A missing key takes its default, whereas a JSON null stays null. A payload is accepted if it is a single
    well-formed object whose measures are null, numbers or quoted decimal numbers. Spark's JSON parser rejects
    payloads nested 1,000 levels deep.
    """
    extracted_df = messages.withColumn(
        "_fields", _parse_top_level_fields("payload")
    ).selectExpr(
        "*",
        *(
            f"IF(map_contains_key(_fields, '{name}'), _fields['{name}'], '{default}') AS {name}"
            for name, default in INPUT_DEFAULTS.items()
        ),
    )
    return extracted_df.withColumns(
        {
            "accepted": F.expr(
                " AND ".join(["_fields IS NOT NULL", *map(_is_numeric, MEASURES)])
            ),
            "zone_id": F.coalesce("zone_id", F.lit(UNKNOWN_ZONE)),
            **{
                name: F.expr(f"""try_cast(btrim({name}, '"') AS DOUBLE)""")
                for name in MEASURES
            },
        }
    ).drop("_fields")


def score_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the zone, score, level and reasons of each parsed message. These are null for rejected messages."""
    result_columns = ("zone_id", "risk_score", "risk_level", "reasons")
    return with_reasons(with_score(parsed_df)).selectExpr(
        "message_id",
        "payload",
        "accepted",
        *(f"IF(accepted, {name}, NULL) AS {name}" for name in result_columns),
    )


def _is_numeric(name: str) -> str:
    """Build a null-or-numeric SQL predicate. A string can also match the overflow pattern, so re-parse it as a double."""
    is_overflow = rf"{name} RLIKE r'\A{_OVERFLOW_PATTERN}\z' AND from_json(payload, '{name} double').{name} IS NOT NULL"
    return rf"({name} IS NULL OR {name} RLIKE r'\A(?:{DECIMAL_NUMBER})\z' OR {is_overflow})"


def _parse_top_level_fields(payload: str) -> Column:
    """Parse the payload into a map of strings, or null unless the payload is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the payload is parsed
    as the first element of an array whose second element must be a sentinel derived from the payload's hash.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"end":'), sentinel, F.lit("}]"))
    parsed = F.array(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    )
    validated = F.transform(
        parsed,
        lambda values: F.when(
            (F.size(values) == 2) & (F.get(values, 1)["end"] == sentinel),
            F.get(values, 0),
        ),
    )
    # Exploding a single-element array stops predicate pushdown from duplicating the parse in every filter condition.
    return F.explode(validated)
