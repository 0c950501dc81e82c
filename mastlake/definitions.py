"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to check results.

Each file in a package's `sql` folder defines one relation over the raw tables, named after the
file. A line `-- uses: a, b as c` declares its dependencies on other definitions; `as` aliases a
dependency so that it replaces a raw table in all subsequent definitions.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def read_definitions(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Recursively load the SQL definitions under `folder` (default: this library), keyed by name."""
    return {
        file.stem: file.read_text(encoding="utf-8") for file in folder.rglob("*.sql")
    }


def build_statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained SQL statement for the definition `name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition_name: str, alias: str | None = None) -> None:
        for dependencies in re.findall(
            r"^-- uses: (.+)$", definitions[definition_name], re.MULTILINE
        ):
            for dependency in dependencies.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or definition_name, definitions[definition_name])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
