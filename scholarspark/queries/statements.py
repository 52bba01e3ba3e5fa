"""Reference SQL statements for cross-checking query results with DuckDB."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_statement_names() -> list[str]:
    """Return the names of all query statements and the shared subqueries they include."""
    return list(_SQL_FILES)


def render_statement(name: str) -> str:
    """Render ``<name>.sql``, recursively replacing each ``${other}`` with that statement as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
