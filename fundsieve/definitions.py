"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The statements live in the ``sql`` directory next to each job's code. They favour clarity over
scalability, and the tests compare job output against them. A ``-- uses: a, b`` directive includes
other statements as CTEs named after their files. The SQL files exist only in the source tree and
are not shipped in the built package.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_statements())


def build_definition_query(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_sql_statements()[cte_name]
        for dependencies in _USES_DIRECTIVE.findall(statement):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, statement)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
