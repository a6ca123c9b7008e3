"""Reference SQL for each job's expected output, which the tests run in DuckDB.

Each package keeps its statements in a ``sql`` folder. A statement can declare dependencies on
others in a ``-- uses:`` line; these are prepended as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def expected_sql(name: str, *other_roots: Path) -> str:
    """Build a self-contained query for the statement ``name``, found in this package or ``other_roots``."""
    files = _find_sql_files(other_roots)
    sql_by_name: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_statement(dependency)
        sql_by_name.setdefault(statement_name, sql)

    load_statement(name)
    ctes = ",\n".join(
        f"{statement_name} AS (\n{sql})" for statement_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names(*other_roots: Path) -> set[str]:
    return set(_find_sql_files(other_roots))


def _find_sql_files(other_roots: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *other_roots)
        for path in root.glob("*/sql/*.sql")
    }
