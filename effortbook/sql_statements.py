"""Reference SQL that defines the expected result of each model and query.

Each package stores its statements in a `sql` directory, one file per result, written in the DuckDB
dialect for the default reporting date. They favour readability over performance, and the tests
validate the Spark jobs against them. A statement references another by using its file name as a
table name.
"""

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*folders: Path) -> dict[str, str]:
    """Load the statements under `folders`, keyed by name, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for folder in folders or [LIBRARY_FOLDER]
        for path in sorted(folder.glob("*/sql/*.sql"))
    }

    def collect_ctes(name: str, ctes: dict[str, str]) -> dict[str, str]:
        for table in _TABLE_NAME_PATTERN.findall(sql_by_name[name]):
            if table in sql_by_name and table not in ctes:
                collect_ctes(table, ctes)
        ctes[name] = f"{name} AS (\n{sql_by_name[name]}\n)"
        return ctes

    return {
        name: "WITH "
        + ",\n".join(collect_ctes(name, {}).values())
        + f"\nSELECT * FROM {name}"
        for name in sql_by_name
    }
