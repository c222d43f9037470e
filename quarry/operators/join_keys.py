"""Which columns of different tables hold the same values, and so may join them.

Every table is read once. Its values are counted by column, and each distinct
value then knows the set of columns that hold it. Few such sets occur, however
many values there are, so all pairs of columns are compared through the sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Texts of this length and more are compared by their SHA-256 digest, which is as long.
DIGEST_LENGTH = 64


def _values(name: str, table: DataFrame) -> DataFrame | None:
    """One row for each value of the table's text and whole-number columns."""
    held = []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            value = F.when(F.length(value) < DIGEST_LENGTH, value).otherwise(F.sha2(value, 256))
        elif not isinstance(field.dataType, (T.IntegerType, T.LongType)):
            continue
        held.append(F.struct(
            F.struct(F.lit(name).alias("table"), F.lit(field.name).alias("column")).alias("place"),
            F.lit(isinstance(field.dataType, T.StringType)).alias("is_text"), value.cast("string").alias("value")))
    return table.select(F.inline(F.array(*held))).where("value is not null") if held else None


def join_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each ordered pair of columns of different tables that share a value.

    ``from_values`` counts the distinct values of the first column, ``shared``
    those that the second also holds, and ``containment`` is their ratio.
    ``to_unique`` tells whether no value of the second column occurs in two
    rows. NULL is no value, the empty text is one. Texts are compared exactly,
    whole numbers by value, and a text never equals a number.
    """
    values = [v for name, table in tables.items() if (v := _values(name, table)) is not None]
    counted = (reduce(DataFrame.unionAll, values).groupBy("is_text", "value", "place")
               .agg((F.count(F.lit(1)) > 1).alias("repeated")))
    sets = (counted.groupBy("is_text", "value").agg(F.array_sort(F.collect_list(F.struct("place", "repeated"))).alias("held"))
            .groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("n", "held", F.explode("held").alias("from")).select("n", "from", F.explode("held").alias("to"))
             .groupBy(F.col("from.place").alias("from"), F.col("to.place").alias("to"))
             .agg(F.sum("n").alias("shared"), F.max("to.repeated").alias("repeated")))
    # A column paired with itself has all of its values.
    itself = F.col("from") == F.col("to")
    return (pairs.withColumns({
                "from_values": F.max(F.when(itself, F.col("shared"))).over(Window.partitionBy("from")),
                "to_unique": ~F.max(F.when(itself, F.col("repeated"))).over(Window.partitionBy("to"))})
            .where("from.table <> to.table")
            .select(F.col("from.table").alias("from_table"), F.col("from.column").alias("from_column"),
                    F.col("to.table").alias("to_table"), F.col("to.column").alias("to_column"), "from_values", "shared",
                    (F.col("shared") / F.col("from_values")).alias("containment"), "to_unique"))
