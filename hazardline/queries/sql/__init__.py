"""Reference SQL (DuckDB dialect) that the tests use to verify the query results.

The statements favour clarity and read the raw tables by name. ``@name`` expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def list_query_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    return expand_query_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_query_references(sql: str) -> str:
    return re.sub(r"@(\w+)", lambda match: f"(\n{statement(match[1])})", sql)
