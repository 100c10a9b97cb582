"""DuckDB reference queries used to independently verify job output.

Each query is stored in the ``sql`` directory next to its job and reads the input tables as views.
A ``{{name}}`` placeholder expands to the contents of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def render_sql(name: str) -> str:
    """Return the named query with all placeholders expanded recursively."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
