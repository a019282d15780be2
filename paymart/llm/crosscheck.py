"""Reference SQL for cross-checking the corpus queries with DuckDB, to the extent that SQL can express them."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the query in `sql/<name>.sql`, which reads from the `documents` view."""
    return (files("paymart.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
