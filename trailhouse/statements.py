"""Reference implementations of the queries in DuckDB SQL, which tests use to validate Spark's results.

A query's SQL is in ``sql/<name>.sql`` next to its module. It may use the source tables and the views defined in
``plans/sql/views.sql``. The statements assume the default reporting date and calendar.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS = Path(__file__).parent / "plans" / "sql" / "views.sql"
_VIEW = re.compile(r"^CREATE VIEW (\w+) AS\n(.*?);$", re.DOTALL | re.MULTILINE)


def build_sql_statement(query: Callable) -> str | None:
    """Build a SELECT equivalent to ``query``, with its views inlined as CTEs. Return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes: list[str] = []
    for name, body in reversed(_VIEW.findall(_VIEWS.read_text(encoding="utf-8"))):
        if re.search(rf"\b{name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
