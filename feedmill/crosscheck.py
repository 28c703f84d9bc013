"""Reference DuckDB SQL for independently verifying the results of the named queries.

Each statement is stored in a package's ``sql`` folder, named after what it computes, and reads the
``raw_<feed>`` and ``landed_<feed>`` tables. A ``-- uses: a, b`` line declares its dependencies on
other statements.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def statement(name: str) -> str:
    """Build a self-contained query with all transitive dependencies included as CTEs."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = sql_files[current].read_text(encoding="utf-8")
        declarations = re.findall(
            r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE
        )
        dependencies[current] = [
            dep for line in declarations for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
