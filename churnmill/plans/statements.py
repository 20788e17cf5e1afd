"""List and load the plans' SQL statements."""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"
INCLUDE_PATTERN = re.compile(r"\{(\w+)\}")


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in SQL_FOLDER.iterdir()
        if entry.is_file()
    )


def load_plan_sql(name: str) -> str:
    """Load a plan's SQL query, which reads from views named after the source tables.

    Each ``{name}`` placeholder is recursively expanded into a subquery from a shared file or another plan's file.
    """
    shared_path = SQL_FOLDER / "shared" / f"{name}.sql"
    template = (
        shared_path if shared_path.is_file() else SQL_FOLDER / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return INCLUDE_PATTERN.sub(lambda match: f"(\n{load_plan_sql(match[1])})", template)
