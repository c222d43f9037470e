"""A table of bits that tells most rows without a partner apart before a join.

Keys set bits of a table of fixed size, which is sent everywhere. A row whose
bit is clear has no partner for sure, so it need not be shuffled to find out;
the others still need the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the table, 8 MB.
BITS = 1 << 26


def possibly_in(keys: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among those of ``keys``, which has the same type."""
    slot = F.pmod(F.xxhash64(column), F.lit(BITS))
    words = (keys.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros(BITS // 64, dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    sent = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def possible(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((sent.value[at >> 6] >> (at & 63)) & 1 == 1)

    return possible(slot)
