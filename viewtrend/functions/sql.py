"""Small helpers to write Spark SQL expression text.

Expressions with many branches (the code map, label choices, per-type sums) are built as one
SQL expression string and handed to ``F.expr``: Catalyst parses it into the same expression
tree the Column API would build, with one call into the JVM instead of dozens.
"""

from __future__ import annotations

import datetime as dt


def ref(name: str) -> str:
    """A column reference; ``a.b`` refers to field ``b`` of struct or alias ``a``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def lit(value: str | int | dt.date | None) -> str:
    """A typed SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(name: str, values) -> str:
    return f"{ref(name)} IN ({', '.join(lit(v) for v in values)})"
