"""Reading tables kept as one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Parquet keeps the scan columnar: later projections and filters are pushed
    into the scan by the optimizer, so callers select only what they use.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
