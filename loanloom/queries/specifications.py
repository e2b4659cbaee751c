"""Reference DuckDB SQL that specifies each query's expected result, written independently of its Spark plan.

The statements favour clarity over scalability: they use the self-joins and global windows that the plans avoid.
Tests compare each query with its reference statement. A ``-- uses: a, b`` line declares dependencies on other
statements, which are included as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files("loanloom.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, statements)
    statements[name] = sql


def build_specification(name: str) -> str:
    """Build a self-contained SQL statement over the input tables for the named query."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_specification(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()
