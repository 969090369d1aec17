"""Reference SQL, in the DuckDB dialect, that defines each query's expected result.

The SQL is written for clarity rather than scale, and expects each table as a view of the same name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the SQL definition for ``name`` with all placeholders expanded."""
    return expand(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the SQL definition of that name."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql_definition(match[1])}", sql
    )
