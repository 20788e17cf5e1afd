"""Create DataFrames from small driver-side datasets."""

from collections.abc import Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, data: Sequence[Mapping[str, Any]] | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a Spark DataFrame with the given schema from records or a pandas DataFrame.

    Missing record fields become null. So does NaN in a pandas DataFrame: pandas uses it for missing
    values, while Spark would treat it as greater than any other number. The data is transferred with
    Arrow, so reading it does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    if isinstance(data, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(
            data, to_arrow_schema(spark_schema), preserve_index=False
        )
    else:
        arrow_table = pa.Table.from_pylist(list(data), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
