"""Simple DuckDB SQL reference implementations used to test the queries.

Statements reference the input tables by name. ``{{name}}`` is a placeholder for the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding its placeholders into subqueries."""
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
