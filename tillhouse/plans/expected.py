"""Expected results for each query, defined as plain DuckDB SQL over the input tables.

The statements are in each layer's ``sql`` folder and are written for clarity, not for scale; the tests compare the
Spark jobs' output against them. A ``-- uses: a, b`` line declares the other statements that a file depends on.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_expected_sql(name: str, files: Mapping[str, Path] = SQL_FILES) -> str:
    """Build the SQL for the statement ``name``, including its dependencies as common table expressions."""
    statements = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if dependency not in statements:
                add_with_dependencies(dependency)
        statements[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
