"""DuckDB reference queries for validating job results on a sample of the landed tables.

Each query is named after its job and stored in the `sql` directory next to it. `{{name}}` inlines another query.
The queries favour obvious correctness over performance.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_query_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load_query(name: str) -> str:
    """Load the named query and expand its placeholders. The SQL expects views named after the landed tables."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{load_query(match[1])})",
        path.read_text(encoding="utf-8"),
    )
