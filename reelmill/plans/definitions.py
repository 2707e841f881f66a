"""Independent DuckDB SQL reference queries that define each job's expected output from the input tables."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def expand_sql(statement: str, *folders: Path) -> str:
    """Recursively expand each `{{name}}` into a subquery read from `name.sql`, found anywhere under `folders`."""
    sql_files = {
        path.stem: path for folder in folders for path in folder.rglob("*.sql")
    }
    num_replacements = 1
    while num_replacements:
        statement, num_replacements = re.subn(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{sql_files[match[1]].read_text('utf-8')})",
            statement,
        )
    return statement


def sql_definitions(*folders: Path) -> dict[str, str]:
    """Return one fully expanded statement per `<job>.sql` file. Files under `parts/` are only used as subqueries."""
    job_files = [path for folder in folders for path in sorted(folder.glob("*.sql"))]
    return {
        path.stem: expand_sql(path.read_text("utf-8"), *folders) for path in job_files
    }
