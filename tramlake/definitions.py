"""Reference SQL definitions of the job outputs, stored in each package's ``sql`` directory.

The queries run on DuckDB against views named after the source tables. They are written for clarity
rather than scale, and serve as documentation and as an independent check of the Spark jobs. A
``{name}`` placeholder expands to the named definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``{name}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )
