"""DuckDB reference queries for validating plan results independently of Spark.

`sql/<plan>.sql` is a query over the dataset's tables. A first line such as `-- uses: timed_readings`
includes the named queries from `sql/steps/` as CTEs, and `@name` expands to the contents of
`sql/expressions/<name>.sql`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _load_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: _load_sql(f"expressions/{match[1]}").rstrip(), sql
    )


def _resolve_step_dependencies(sql: str) -> dict[str, str]:
    """Return the SQL of every step that `sql` transitively depends on, in topological order."""
    first_line = sql.partition("\n")[0]
    steps: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in re.findall(r"\w+", first_line.removeprefix(_USES_DIRECTIVE)):
            step_sql = _load_sql(f"steps/{name}")
            steps |= _resolve_step_dependencies(step_sql) | {name: step_sql}
    return steps


def load(name: str) -> str:
    """Return the plan's reference query as a single statement, with its dependencies as CTEs."""
    sql = _load_sql(name)
    ctes = ",\n".join(
        f"{step_name} AS MATERIALIZED (\n{step_sql})"
        for step_name, step_sql in _resolve_step_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
