"""Running sums along an order, also where one key holds most of all rows.

Rows are dealt out by ranges of key and order, so a hot key is spread over
many tasks. Each (key, range) is summed on its own; what the key's earlier
ranges add comes from a table with one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.sinks import replace_table

#: Number of the range that a row lies in.
RANGE = "__range"


def ranged(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``rows``, stored, with their range of ``keys`` and ``order``. Every row of
    an earlier range comes before every row of a later one."""
    dealt = rows.repartitionByRange(*map(F.col, keys), *order).withColumn(RANGE, F.spark_partition_id())
    return replace_table(dealt, f"{new_run_dir(rows.sparkSession, 'ordered')}/ranges")


def running_sums(rows: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column],
                 beside: DataFrame | None = None) -> DataFrame:
    """Rows of ``ranged`` with two sums for each of ``values``: ``<name>`` over
    the key's earlier rows and ``<name>_total`` over all of them.

    ``keys`` are never NULL. ``beside`` has one row for each key; its other
    columns reach the key's rows without a join on the key alone, and
    ``order`` may use them where it keeps the order of the ranges.
    """
    spot = [*keys, RANGE]
    rows = rows.withColumns({f"__{name}": value for name, value in values.items()})
    sums = rows.groupBy(*spot).agg(*[F.sum(f"__{name}").alias(f"__{name}") for name in values])
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*spot, *[
        c for name in values for c in (F.sum(f"__{name}").over(earlier).alias(f"__{name}_before"),
                                       F.sum(f"__{name}").over(whole).alias(f"{name}_total"))])
    if beside is not None:
        carried = carried.join(beside, keys)
    local = Window.partitionBy(*spot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return rows.join(carried, spot).withColumns({
        name: F.coalesce(F.sum(f"__{name}").over(local), zero) + F.coalesce(f"__{name}_before", zero)
        for name in values}).drop(*[c for name in values for c in (f"__{name}", f"__{name}_before")])
