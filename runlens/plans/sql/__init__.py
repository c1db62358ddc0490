"""Independent DuckDB SQL reference implementations that the tests compare job results against.

Each file contains one SELECT and is named after its result. It can reference the input tables by name, as well
as the other files listed on its ``-- uses:`` line.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Combine a SQL file and its transitive dependencies as CTEs in one statement over the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency_name in line.split(", "):
            dependencies |= _collect_dependencies(dependency_name)
    return dependencies | {name: sql}
