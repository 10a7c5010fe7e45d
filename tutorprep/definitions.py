"""Reference SQL definitions of the queries, in the DuckDB dialect.

The tests validate the Spark jobs against these definitions. Each is stored in the ``sql``
directory of its query's package, reads input tables by name, and can include another definition
as ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )


def load_definition(name: str) -> str:
    """Return the fully expanded SQL statement for a query."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))
