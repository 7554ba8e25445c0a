"""Reference implementations of the queries in plain SQL for DuckDB.

`sql/NAME.sql` defines the expected result of query NAME over the dataset's tables, favouring
simplicity over performance. A `${part}` placeholder expands to the subquery in
`sql/shared/part.sql`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with its shared subqueries expanded."""
    return expand_subqueries((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `${part}` placeholder in `sql` with the corresponding shared subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement('shared/' + match[1])})", sql
    )
