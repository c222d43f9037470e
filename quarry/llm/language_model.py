"""Scoring of texts by cross-entropy difference between two language models.

A target model (texts of the kind wanted) and a background model (all texts)
count words and word pairs over one vocabulary with the same smoothing. Each
word of a document has a loss under both; the mean difference says how much
more the document resembles the target than the corpus does.

A text is read as a ring: a boundary stands before its first and after its last
word, so every word is predicted once and predicts once. With ``c`` for counts
and ``S`` for the smoothing, ``word`` after ``before`` has the likelihood
``(c(before, word) + S * share(word)) / (c(before) + S)``.

All words and pairs of all texts count, in tables of fixed size that hashes
point into. So both models fit beside every task, and each document is scored
where it is read, however large the corpus is. Pairs that share a cell add up;
what a cell holds of others on average is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bits import possibly_in
from quarry.llm.hashing import Rolling, Words, mix, text_slices
from quarry.session import ship_package

SMOOTHING = 20.0
#: Cells of the tables of words and of pairs. Two models take 40 MB.
WORD_CELLS, PAIR_CELLS = 1 << 20, 1 << 22
#: Bytes of text worked off at a time; hashing them takes over 30 times as much memory.
SLICE = 1 << 19
#: Rows in one batch that leaves Python.
BATCH = 1 << 16


def _ring(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of every word, of the one before it and of the pair, with a boundary
    (cell 0) for each text that has words, and how many belong to each text."""
    n = np.diff(words.bounds)
    sizes = n + (n > 0)
    ends = np.cumsum(sizes)
    first, last = (ends - sizes)[n > 0], ends[n > 0] - 1
    hashes = np.zeros(int(sizes.sum()), dtype=np.uint64)
    inside = np.ones(len(hashes), dtype=bool)
    inside[first] = False
    hashes[inside] = words.hashes
    cells = np.where(inside, 1 + hashes % np.uint64(WORD_CELLS - 1), np.uint64(0)).astype(np.int64)
    after = np.arange(-1, len(hashes) - 1)
    after[first] = last
    pairs = mix(hashes[after] * np.uint64(0x9E3779B97F4A7C15) + hashes) % np.uint64(PAIR_CELLS)
    return cells, cells[after], pairs.astype(np.int64), sizes


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts use each cell."""
    rolling = Rolling()
    total = np.zeros(WORD_CELLS + PAIR_CELLS, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0), SLICE):
            cells, _, pairs, _ = _ring(Words(data, offsets, rolling))
            used, n = np.unique(np.concatenate([cells, WORD_CELLS + pairs]), return_counts=True)
            total[used] += n
    used = np.flatnonzero(total)
    for start in range(0, len(used), BATCH):
        part = used[start:start + BATCH]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["cell", "n"])


def _model(texts: DataFrame) -> np.ndarray:
    """Counts of all cells over all texts."""
    counts = (texts.select("text").mapInArrow(_counts, "cell int, n long").groupBy("cell")
              .agg(F.sum("n").cast("float").alias("n")).toArrow())
    table = np.zeros(WORD_CELLS + PAIR_CELLS, dtype=np.float32)
    table[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    return table


def _losses(counts: np.ndarray, cells: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Loss of every word under the model with these counts."""
    total = counts[:WORD_CELLS].sum(dtype=np.float64)
    share = (counts[cells] + 1.0) / (total + WORD_CELLS)
    held = counts[WORD_CELLS + pairs].astype(np.float64)
    held = np.maximum(held - (total - held) / PAIR_CELLS, 0)
    return np.log(counts[before] + SMOOTHING) - np.log(np.minimum(held, counts[before]) + SMOOTHING * share)


def _scores(batches: Iterator[pa.RecordBatch], models) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1), SLICE):
            words = Words(data, offsets, rolling)
            *ring, sizes = _ring(words)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            means = [np.bincount(owner, _losses(m, *ring), len(sizes)) / np.maximum(sizes, 1) for m in models.value]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(np.diff(words.bounds)),
                 *[pa.array(m, mask=sizes == 0) for m in (*means, means[0] - means[1])]],
                ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Losses of every document under a target and a background model.

    ``target_ids`` has one column, the ids of the documents to learn the target
    from; the background learns from all.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``target_loss``, ``background_loss`` and ``score``, their difference for each
    word (lower: more like the target). Texts that are NULL or without words
    have NULL losses. Without target documents the target model is uniform.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = target_ids.select(F.col(target_ids.columns[0]).cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    # Texts that are not wanted need not be shuffled.
    wanted = docs.select("doc_id", "text").where(possibly_in(ids, "doc_id")).join(ids, "doc_id", "left_semi")
    tables = np.stack([_model(wanted), _model(docs)])
    # A plain array: executors need nothing of this package to read it.
    models = spark.sparkContext.broadcast(tables)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scores(batches, models),
        f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")
