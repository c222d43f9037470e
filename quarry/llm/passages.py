"""Passages that documents share, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where a text is cut, so the
cuts depend on the words around them alone and an insertion moves only the
chunks it touches. Chunks are compared by digest across all documents; a run
of repeated chunks is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.bits import possibly_in
from quarry.llm.hashing import Rolling, mix, text_slices
from quarry.session import ship_package, stored

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_BYTE = mix(np.arange(301, 557, dtype=np.uint64))


def cut_points(data: np.ndarray, offsets: np.ndarray, average: int, least: int) -> np.ndarray:
    """Chunk starts and the final end for the texts laid end to end in ``data``.

    The gear hash ``h = (h << 1) + gear[byte]`` is kept in 16 bits, so only the
    last 16 bytes count; it is summed by doubling the window. A cut is made
    where the hash is low, unless another low hash lies less than ``least``
    bytes before, and never inside a character. Where that leaves a long chunk,
    as in a phrase repeated over and over, hashes four times as high also cut.
    The first 16 bytes of a text, where the hash still covers the text before,
    have no cut.
    """
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint16(width)

    def cuts(limit: int, least: int) -> np.ndarray:
        low = np.flatnonzero(h < limit) + 1
        low = low[low < len(data)]
        low = low[low - offsets[np.searchsorted(offsets, low, side="right") - 1] >= 16]
        low = low[np.diff(low, prepend=-least) >= least]
        return low[(data[low] & 0xC0) != 0x80]

    found = np.unique(np.concatenate([cuts(65536 // average, least), offsets]))
    more = cuts(4 * 65536 // average, 1)
    chunk = np.searchsorted(found, more, side="right") - 1
    return np.unique(np.concatenate([found, more[np.diff(found, append=len(data))[chunk] > 8 * average]]))


def _chunks(batches: Iterator[pa.RecordBatch], average: int, least: int) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    for batch in batches:
        ids = batch.column(0)
        for row, data, offsets in text_slices(batch.column(1)):
            cuts = cut_points(data, offsets, average, least)
            starts, ends = cuts[:-1], cuts[1:]
            owner = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(owner + row)),
                pa.array(rolling.spans(_BYTE[data], starts, ends).view(np.int64)),
                pa.array((starts - offsets[owner]).astype(np.int32)),
                pa.array((ends - offsets[owner]).astype(np.int32))], ["id", "digest", "start", "end"])


def repeated_passages(docs: DataFrame, min_bytes: int = 100, average_chunk: int = 24, min_chunk: int = 8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that another document with a smaller id already holds.

    Returns one row for each passage: the id, ``start`` and ``end`` in bytes of
    the UTF-8 text, and ``kept_in``, the document that keeps most of it. Every
    chunk stays in the smallest id that has it, so removing all passages loses
    no content. Runs shorter than ``min_bytes`` (common phrases and short
    lines) are left alone. A passage loses up to a chunk at either end.

    NULL and empty texts, rows without an id and repeats inside one document
    give no passage. Rows that share an id count as one document.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    chunks = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .where("id is not null and text <> ''")
              .mapInArrow(lambda batches: _chunks(batches, average_chunk, min_chunk),
                          f"id {kind}, digest long, start int, end int"))
    shared = (chunks.groupBy("digest").agg(F.min("id").alias("kept_in"), F.max("id").alias("last"))
              .where("kept_in < last").drop("last"))
    order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (chunks.join(shared, "digest").where("kept_in < id")
            .withColumn("new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                      F.mode("kept_in", True).alias("kept_in"))
            .where(F.col("end") - F.col("start") >= min_bytes)
            .select(F.col("id").alias(id_column), "start", "end", "kept_in"))


def remove_passages(docs: DataFrame, passages: DataFrame,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the given byte ranges cut out of the text; all rows and
    columns stay, and a text that is repeated as a whole becomes empty."""
    cuts = stored(passages.groupBy(id_column).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__cuts")))
    raw = F.col(text_column).cast("binary")
    n = F.size("__cuts")

    def piece(i):
        begin = F.when(i == 0, 0).otherwise(F.element_at("__cuts", F.greatest(i, F.lit(1)))["end"])
        end = F.when(i == n, F.length(raw)).otherwise(F.element_at("__cuts", F.least(i + 1, n))["start"])
        return raw.substr(begin + 1, end - begin).cast("string")

    cut = F.array_join(F.transform(F.sequence(F.lit(0), n), piece), "")
    text = F.when(F.col("__cuts").isNull(), F.col(text_column)).otherwise(cut)
    # Most texts stay whole and need not be shuffled.
    possible = possibly_in(cuts, id_column)
    touched = docs.where(possible).join(cuts, id_column, "left").withColumn(text_column, text).select(*docs.columns)
    return docs.where(~F.coalesce(possible, F.lit(False))).unionByName(touched)
