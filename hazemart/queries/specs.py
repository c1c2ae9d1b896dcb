"""DuckDB reference SQL that specifies each query's result independently of the Spark code.

Statements read each table through a view of the same name. In a SQL file, ``{{name}}`` expands to
the statement in ``name.sql``, and ``{{name(x)}}`` to that file's expression with ``x`` substituted
for ``@x``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def load_spec_sql(name: str) -> str:
    """Load the reference SQL for the named query, with all includes expanded."""
    return expand_includes(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in ``sql``."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_spec_sql(match[1]).replace('@x', f'({match[2]})')})", sql
    )
