"""Helpers for safely formatting identifiers, string literals and schemas in SQL statements."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)
