"""Reference DuckDB SQL for the exact (non-approximate) queries, independent of the Spark code.

Each file in `sql/` defines the relation of the same name in terms of the landed feeds and the
other files. The tests run these statements and compare the results with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Build a self-contained statement for each SQL file, with its dependencies as CTEs."""
    files = [
        path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    ]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in sorted(files)
    }

    def resolve_dependencies(name: str) -> list[str]:
        inputs = [
            relation
            for relation in _RELATION_PATTERN.findall(sql_by_name[name])
            if relation in sql_by_name
        ]
        return [
            *dict.fromkeys(
                dependency
                for relation in inputs
                for dependency in resolve_dependencies(relation)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{relation} AS MATERIALIZED (\n{sql_by_name[relation]})"
            for relation in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
