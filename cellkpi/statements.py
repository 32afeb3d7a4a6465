"""Reference SQL statements for the jobs' results, in DuckDB's dialect.

Each ``NAME.sql`` file is stored next to the job it describes and is used to cross-check that job
on small datasets. An ``${other}`` placeholder expands to the statement of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the named statement, recursively expanding placeholders into subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
