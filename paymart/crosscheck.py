"""Reference SQL for validating query results against DuckDB.

Each package keeps its statements in `sql/<name>.sql`. They read the input tables as views of the same names and
share no code with the Spark jobs. A `${name}` placeholder expands to the statement with that name.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "reports", "quality", "analytics", "streaming")


def statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    for package in _PACKAGES:
        sql_file = files("paymart") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_sql_references(sql_file.read_text(encoding="utf-8"))
    raise LookupError(f"there is no statement named {name}")


def expand_sql_references(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the SQL statement it references."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{statement(match[1])}", sql)
