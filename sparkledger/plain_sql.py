"""Load the reference SQL that defines each job's expected result.

The queries target DuckDB, read views named after the tables, assume the default job parameters and
are not optimized for scale. A file starting with `-- uses: a, b` can query those files' results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Return the named file as a self-contained query, with its dependencies inlined as CTEs."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    first_line, _, body = sql.partition("\n")
    dependencies = first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
