"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed places of a short stretch and ignores the
others, so a replaced word spoils only the seeds that look at it. A seed that a
document and a benchmark item share gives their alignment; on it every word of
the item is compared with the document's word there, and equal words count
where they lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import Rolling, Words, combine, text_slices
from quarry.session import ship_package, stored

#: Thirteen equal words in a stretch of 18 always leave one of these seeds whole;
#: in a stretch of 20, as used below, 999 in 1,000 ways to replace words do.
MASKS = ((0, 1, 3, 4, 6, 8), (0, 1, 2, 5, 7, 8), (0, 2, 3, 5, 6, 7), (0, 1, 2, 3), (0, 1, 3, 6), (0, 2, 5, 6))
LEAST_WORDS = 9
STRETCH = 20
FILTER_BITS = 22


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), ((seeds >> np.uint64(FILTER_BITS)) & low).astype(np.int64)


def _bits(known: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(known, dtype=np.uint8)).view(bool)


def _seeds(batches: Iterator[pa.RecordBatch], known: bytes | None) -> Iterator[pa.RecordBatch]:
    """Seed hashes with their word positions. With ``known``, a fixed-size bit
    table, only seeds that may be in the benchmark are kept."""
    bits = None if known is None else _bits(known)
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets, rolling)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
            for m, mask in enumerate(MASKS):
                n = max(0, len(words.hashes) - max(mask))
                seeds = combine(words.hashes, mask, n, seed=m + 1)
                whole = owner[:n] == owner[max(mask):]
                if bits is not None:
                    one, two = _slots(seeds)
                    whole &= bits[one] & bits[two]
                at = np.flatnonzero(whole)
                held = owner[at]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(held + row)), pa.array(seeds[at].view(np.int64)),
                    pa.array((at - words.bounds[held]).astype(np.int32))], ["id", "seed", "at"])


def _word_lists(batches: Iterator[pa.RecordBatch], known: bytes | None) -> Iterator[pa.RecordBatch]:
    """The word hashes of each text. With ``known``, a bit table of id hashes,
    only texts whose id may be in it are kept."""
    bits = None if known is None else _bits(known)
    rolling = Rolling()
    for batch in batches:
        if bits is not None:
            one, two = _slots(batch.column(2).to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(bits[one] & bits[two]))
        for row, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets, rolling)
            lists = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(lists)), lists], ["id", "words"])


def _bit_table(items: DataFrame) -> bytes:
    """The hashes in column ``seed`` as a bit table of 2**22 bits, whatever their number."""
    slots = F.array(F.expr(f"seed & {(1 << FILTER_BITS) - 1}"),
                    F.expr(f"shiftrightunsigned(seed, {FILTER_BITS}) & {(1 << FILTER_BITS) - 1}"))
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    found = items.select(F.explode(slots.cast("array<int>"))).distinct().toArrow()
    bits[found.column(0).to_numpy()] = True
    return np.packbits(bits).tobytes()


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8,
                 id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    A pair counts when, on one alignment, at least ``min_words`` words (or
    ``min_share`` of a shorter item) within 20 successive words of the item
    equal the document's words; words replaced in between do not matter. A long
    item needs no more than a short one, and equal words strewn over it by
    chance don't add up. Returns both ids, ``matched_words`` (all equal words
    of the best alignment) and ``item_words``, one row for each pair.

    NULL and empty texts, items under nine words and rows without an id match
    nothing. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def mapped(table: DataFrame, key: str, text: str, function, columns: str, known=None) -> DataFrame:
        kind = table.schema[key].dataType.simpleString()
        return (table.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(key).alias("hash"))
                .where("id is not null")
                .mapInArrow(lambda batches: function(batches, None if known is None else known.value),
                            f"id {kind}, {columns}"))

    seed_type, list_type = "seed long, at int", "words array<long>"
    item_lists = (mapped(benchmark, item_column, item_text, _word_lists, list_type)
                  .where(F.size("words") >= LEAST_WORDS).toDF("item", "item_list"))
    items = mapped(benchmark, item_column, item_text, _seeds, seed_type)
    known = spark.sparkContext.broadcast(_bit_table(items))
    hits = mapped(docs, id_column, text_column, _seeds, seed_type, known).withColumnRenamed("at", "doc_at")
    aligned = stored(hits.join(items.withColumnRenamed("id", "item"), "seed")
                     .select("id", "item", (F.col("doc_at") - F.col("at")).alias("shift")).distinct())
    hit = spark.sparkContext.broadcast(_bit_table(aligned.select(F.xxhash64("id").alias("seed")).distinct()))
    texts = mapped(docs, id_column, text_column, _word_lists, list_type, hit)
    places = F.filter(F.sequence(F.lit(0), F.size("item_list") - 1),
                      lambda i: F.get("item_list", i) == F.get("words", i + F.col("shift")))
    least = F.least(F.lit(min_words), F.ceil(F.size("item_list") * min_share)).cast("int")
    dense = F.exists("places", lambda place: F.size(F.filter(
        "places", lambda other: other.between(place, place + STRETCH - 1))) >= F.col("least"))
    return (aligned.join(item_lists, "item").join(texts, "id")
            .select("id", "item", F.size("item_list").alias("n_words"), places.alias("places"), least.alias("least"))
            .where((F.size("places") >= F.col("least")) & dense)
            .groupBy("id", "item").agg(F.max(F.size("places")).alias("matched_words"), F.max("n_words").alias("item_words"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "matched_words", "item_words"))
