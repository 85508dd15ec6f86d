"""Brute-force reference queries in DuckDB SQL, used to validate query results."""

from importlib import resources


def build_query(name: str) -> str:
    """Return the named, self-contained reference query over the text tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
