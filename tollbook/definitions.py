"""Reference definitions in DuckDB SQL, used to validate job results on single-machine datasets.

Each statement lives in `sql/<name>.sql` next to the code it describes and reads the input tables
as views. A `-- uses: <name>, ...` line declares other statements that it also reads as views.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: re.sub(r"^--.*\n", "", sql, flags=re.MULTILINE)}


def build_definition_query(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies inlined as CTEs."""
    ctes = (
        f"{view} AS (\n{sql})" for view, sql in _load_with_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
