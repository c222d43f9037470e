"""Running numbers within a group without gathering the group in one task.

A window partitioned by a key puts every row of that key in one task; when
one key (a user, a chat session) holds a large share of all rows, that task
holds it all. Here a key's rows are split further into time buckets (rows of
one key within one hour by default): the window runs per (key, bucket), and
whatever crosses bucket edges (how many rows came before, the previous row's
time) comes from a per-(key, bucket) summary table, which has one row per
bucket and so stays small however large the key is.

The bucket must not decrease along the order: it is derived from the first
ordering column (a timestamp), so every row of an earlier bucket sorts before
every row of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "hour"


def time_bucket(ts: Column, unit: str = DEFAULT_BUCKET) -> Column:
    """The start of the ``unit`` (hour, day, ...) holding ``ts``."""
    return F.date_trunc(unit, ts.cast("timestamp"))


def row_numbers(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... per key in ``order``.

    Equivalent to ``row_number()`` over a window partitioned by ``keys``,
    computed per (key, bucket) plus the row count of the key's earlier buckets.
    """
    b = df.select("*", bucket.alias("_bucket"))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = b.select("*", F.row_number().over(local).alias("_local"))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_at_{c}") for c in [*keys, "_bucket"]],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Rows whose key or bucket is NULL are numbered too.
    same = [numbered[c].eqNullSafe(offsets[f"_at_{c}"]) for c in [*keys, "_bucket"]]
    return (numbered.join(offsets, same)
            .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name)))
