"""Compare a batch's schema with the stored table's schema before writing. Columns are matched by name."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructType

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class ColumnComparison(NamedTuple):
    """A column's stored and incoming types. A type is None if the column is missing from that schema."""

    column_name: str
    stored_type: str | None
    incoming_type: str | None

    @property
    def difference(self) -> str:
        if self.stored_type is None:
            return "added"
        if self.incoming_type is None:
            return "missing"
        return "same" if self.stored_type == self.incoming_type else "retyped"


def compare_schemas(stored: StructType, incoming: StructType) -> list[ColumnComparison]:
    """Return one comparison per column in either schema, stored columns first. Nullability is ignored."""
    stored_types, incoming_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (stored, incoming)
    )
    names = stored_types | incoming_types
    return [
        ColumnComparison(name, stored_types.get(name), incoming_types.get(name))
        for name in names
    ]


def schema_report(stored: StructType, batch_df: DataFrame) -> DataFrame:
    """Report each column's types, their `difference`, and the number of rows incompatible with the stored type.

    Only columns whose type changed are scanned.
    """
    entries = [
        struct(
            *(
                lit(value).cast("string").alias(field)
                for field, value in column._asdict().items()
            ),
            lit(column.difference).alias("difference"),
            count_if(_is_incompatible(column, stored, batch_df.schema)).alias(
                "unfit_rows"
            ),
        )
        for column in compare_schemas(stored, batch_df.schema)
    ]
    return batch_df.agg(array(*entries).alias("entries")).select(inline("entries"))


def _is_incompatible(
    column: ColumnComparison, stored: StructType, incoming: StructType
) -> Column:
    """Flag values that are incompatible with the stored type.

    Among numeric and string types, a value is compatible if it can be cast. Any other type change flags
    every non-null value.
    """
    if column.difference != "retyped":
        return lit(False)
    name = column.column_name
    value = col(name)
    if column.stored_type in INTEGER_BITS and isinstance(
        incoming[name].dataType, NumericType
    ):
        # Use a range check: each failed cast costs an exception, and nearly all fail once IDs overflow the type.
        limit = 2 ** (INTEGER_BITS[column.stored_type] - 1)
        return ~value.between(-limit, limit - 1)
    if all(
        isinstance(schema[name].dataType, NumericType | StringType)
        for schema in (stored, incoming)
    ):
        return value.isNotNull() & value.try_cast(column.stored_type).isNull()
    return value.isNotNull()
