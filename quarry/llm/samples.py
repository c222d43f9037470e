"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows, or all where there are fewer, picked by a hash of
    ``key``, so that a rerun gives the same rows."""
    slot = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    return rows.where(slot < int((1 << 30) * min(1.0, size / max(rows.count(), 1))))


def sample_texts(rows: DataFrame, text: str, group: str, size: int) -> DataFrame:
    """``text`` and ``group`` of about ``size`` distinct texts for each value of
    ``group``, or of nearly all where there are fewer. Copies of a text count once."""
    sizes = rows.groupBy(group).agg(F.approx_count_distinct(text).alias("__texts"))
    slot = F.pmod(F.xxhash64(text, F.lit("sample")), F.lit(1 << 30))
    return (rows.select(text, group).join(F.broadcast(sizes), group)
            .where((F.col("__texts") <= size) | (slot < (1 << 30) * size / F.col("__texts")))
            .select(text, group).distinct())


def held_out(key: Column) -> Column:
    """The fifth of all rows, by checksum of the id, that no classifier learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
