"""Reference DuckDB SQL for cross-checking each query's results on a second engine.

The statements live in the ``sql`` folder of each query's package and read the input tables by name.
They are written for clarity rather than scale. ``@name`` expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_duckdb_sql(name: str) -> bool:
    return name in _SQL_PATHS


def load_duckdb_sql(name: str) -> str:
    """Load the named statement, recursively inlining ``@name`` references as subqueries."""
    sql = _SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_duckdb_sql(match[1])})", sql)
