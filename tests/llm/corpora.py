"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row",
    "block",
    "words",
    "lines",
    "kept",
    "rank",
    "count",
    "size",
    "spans",
    "start",
    "copies",
    "slot",
    "key",
    "feature",
    "domain",
    "score",
    "n_tokens",
    "component_id",
    "remainder",
    "position",
    "odd.name",
)

_SCHEMA = pa.schema(
    zip(
        DOCUMENT_COLUMNS,
        [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
    )
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdeéfghiklmnoöprstu"
) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        + ("." if i % 9 == 8 or i == num_words - 1 else "")
        for i in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping or (doc_id, text[, lang, source]) tuples."""
    padded_rows = [
        (*row, "en", "web")[:4]
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    records = [
        dict(zip(DOCUMENT_COLUMNS, (*row, None if row[1] is None else len(row[1]))))
        for row in padded_rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records or [{}], _SCHEMA))
    return df if records else df.limit(0)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, duplicate texts and rows, and an id conflict."""
    passage = generate_text(1, 60)
    return [
        (-5, generate_text(2, 80), "en", "web"),
        (0, None, "en", "web"),
        (1, "", None, None),
        (2, " \t\r\n\x0b\x0c ", "de", "web"),
        (3, "one", "de", None),
        (4, generate_text(3, 12_000), None, "books"),
        (5, f"{generate_text(4, 70)}\n{passage}", "en", "web"),
        (6, f"{passage}\n\n{generate_text(5, 90)}", "en", "books"),
        *[(7, generate_text(6, 50), "en", "web")] * 3,
        (8, generate_text(7, 50), "de", "web"),
        (9, generate_text(7, 50), "de", "web"),
        (10, "a " + generate_text(8, 40), "en", "web"),
        (10, "b " + generate_text(9, 40), "en", "web"),
        (11, "x" * 3000, "en", "web"),
        (12, "naïve 日本語 😀\x00 it's <|endoftext|>    end.\r\n12 345", "de", "web"),
        (2**40, generate_text(10, 30), "en", "web"),
        (None, generate_text(11, 40), "en", "web"),
        (None, None, None, None),
    ]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id, in ascending order, to its lexicographically smallest text. Null text counts as empty."""
    pairs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted(dict(reversed(pairs)).items()))
