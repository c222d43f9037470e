"""Writers shared by the jobs.

Every writer returns a DataFrame read back from what was written, so a job
that continues from its output works from stored files instead of recomputing
the whole lineage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.session import path_write_mode


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table with ``df``.

    ``target`` is either a catalog table name or a storage path (anything with
    a ``/``). A catalog table's contents are replaced as a whole. A path is
    only replaced when it lies in a run folder of this process; any other
    existing path is left alone and the write fails.
    """
    spark = df.sparkSession
    if "/" in target:
        writer = df.write.mode(path_write_mode(target))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return spark.read.parquet(target)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)
    return spark.read.table(target)


def append_table(df: DataFrame, target: str) -> DataFrame:
    """Append ``df`` to a table given by path or catalog name."""
    spark = df.sparkSession
    if "/" in target:
        df.write.mode("append").parquet(target)
        return spark.read.parquet(target)
    df.write.mode("append").saveAsTable(target)
    return spark.read.table(target)


def read_if_stored(spark: SparkSession, target: str) -> DataFrame | None:
    """A table given by path or catalog name, or None where nothing is stored yet."""
    try:
        return spark.read.parquet(target) if "/" in target else spark.read.table(target)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            return None
        raise


def drop_and_create(df: DataFrame, target: str) -> DataFrame:
    """Drop ``target`` if it exists, then create it from ``df``.

    Paths are rewritten in full; catalog tables are dropped first so that a
    changed schema never meets the old one.
    """
    spark = df.sparkSession
    if "/" in target:
        return replace_table(df, target)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    df.write.saveAsTable(target)
    return spark.read.table(target)


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file with a header row and no index column.

    Only for outputs bounded by the schema (such as one row per column and
    market): the rows are gathered into a single partition to give one file.
    """
    df.coalesce(1).write.mode(path_write_mode(path)).option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)
