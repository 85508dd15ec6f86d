"""Brute-force reference queries in DuckDB SQL, used to validate the Spark jobs.

Each query is stored in the `sql` folder next to its job. A query declares its dependencies on
other queries in a first line of the form `-- uses: first, second`.
"""

import re
from functools import cache
from importlib import resources


@cache
def stated_results() -> dict[str, str]:
    """Return the SQL text of each reference query, keyed by result name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("perivox.plans", "perivox.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }


def get_reference_sql(name: str) -> str:
    """Build a self-contained query for `name` over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = stated_results()[cte_name]
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"\A-- uses:(.*)", sql))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
