"""Reference SQL definitions of job results, in DuckDB's dialect, over views named after the inputs.

The queries favour clarity over scalability, and the tests compare each job's output against them.
``{{name}}`` expands to the subquery in ``name.sql``, and ``{{name of rows}}`` expands to that
subquery with ``rows`` substituted for ``{input}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: of (\w+))?\}\}")


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    [sql_path] = Path(__file__).parent.glob(f"*/{name}.sql")

    def expand_include(match: re.Match[str]) -> str:
        statement = load_definition(match[1])
        return (
            f"(\n{statement.replace('{input}', match[2]) if match[2] else statement})"
        )

    return _INCLUDE_PATTERN.sub(expand_include, sql_path.read_text())


def has_definition(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return any(Path(__file__).parent.glob(f"*/{name}.sql"))
