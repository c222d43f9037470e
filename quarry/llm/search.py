"""Exact BM25 top-k search over sharded inverted indexes.

Word statistics are counted over all documents. Every shard estimates the
scores of its documents for many queries at once, in single precision. Those
that may reach the k-th best score found before are scored exactly. A share of
the documents is searched first, so that the shards of the others return few
hits. All hits are merged by score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.hashing import Rolling, Words, text_slices
from quarry.session import ship_package, stored

K1, B = 1.2, 0.75
#: Words that a larger share of the texts hold are scored by a matrix product, the most common first.
COMMON, MOST_COMMON = 1 / 16, 1024
#: Largest relative error of a sum of that many products in single precision, with room to spare.
ROUNDING = 1e-4
#: Queries scored at a time.
QUERIES = 64
#: Query words sent to the executors at a time.
QUERY_WORDS = 8_000_000
#: One in so many documents is searched first.
FIRST_SHARE = 8


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word hash and count of each distinct word of each text."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    hashes = words.hashes.view(np.int64)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch hold each word; the row without a word has the
    number of texts and of all their words."""
    rolling = Rolling()
    for batch in batches:
        held, total = [], 0
        for _, data, offsets in text_slices(batch.column(0)):
            words = Words(data, offsets, rolling)
            held.append(_distinct_words(words)[1])
            total += len(words.hashes)
        found, counts = np.unique(np.concatenate(held or [np.zeros(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array([*found.tolist(), None], pa.int64()), pa.array(np.append(counts, batch.num_rows)),
            pa.array(np.append(np.zeros(len(found), np.int64), total))], ["word", "texts", "words"])


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            owner, hashes, _ = _distinct_words(Words(data, offsets, rolling))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(hashes)],
                                             ["query_id", "word"])


class Shard:
    """An index of some texts, restricted to the words ``vocabulary``.

    What a word adds to a text's score does not depend on the query. Words that
    many texts hold are kept as a matrix, so that one product scores all texts
    for many queries; the others are kept as lists of the texts that hold them.
    """

    def __init__(self, column: pa.Array, vocabulary: np.ndarray, rarity: np.ndarray, mean_length: float) -> None:
        rolling, parts, sizes = Rolling(), [], []
        for _, data, offsets in text_slices(column):
            words = Words(data, offsets, rolling)
            owner, hashes, counts = _distinct_words(words)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            at, count = at[known].astype(np.int32), counts[known].astype(np.float32)
            length = np.diff(words.bounds)[owner[known]]
            impact = count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))
            parts.append((at, impact * rarity[at]))
            sizes.append(np.bincount(owner[known], minlength=len(offsets) - 1))
        self.n = len(column)
        #: Words of each text in ascending order, and what they add to its score.
        self.word, self.gain = (np.concatenate(p) for p in zip(*parts, strict=True))
        sizes = np.concatenate(sizes)
        self.of_text = np.append(0, np.cumsum(sizes))
        text = np.repeat(np.arange(self.n, dtype=np.int32), sizes)
        texts = np.bincount(self.word, minlength=len(vocabulary))
        common = np.flatnonzero(texts > self.n * COMMON)
        self.common = common[np.argsort(-texts[common], kind="stable")[:MOST_COMMON]]
        #: Row of each word in the matrix, -1 for words kept as lists.
        self.row = np.full(len(vocabulary), -1, np.int32)
        self.row[self.common] = np.arange(len(self.common))
        row = self.row[self.word]
        dense = row >= 0
        self.matrix = np.zeros((len(self.common), self.n), np.float32)
        self.matrix[row[dense], text[dense]] = self.gain[dense]
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(self.word[rare], kind="stable")]
        self.listed, self.listed_gain = text[rare], self.gain[rare].astype(np.float32)
        texts[self.common] = 0
        self.of_word = np.append(0, np.cumsum(texts))

    def estimates(self, queries: list[np.ndarray]) -> np.ndarray:
        """Scores of all texts for some queries, at most ``ROUNDING`` off."""
        asked = np.zeros((len(queries), len(self.common)), np.float32)
        for i, words in enumerate(queries):
            row = self.row[words]
            asked[i, row[row >= 0]] = 1
        scores = asked @ self.matrix
        for i, words in enumerate(queries):
            at = _ranges(self.of_word[words], self.of_word[words + 1])
            if len(at):
                scores[i] += np.bincount(self.listed[at], self.listed_gain[at], self.n)
        return scores

    def scores(self, texts: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of ``texts`` for the query whose words ``asked`` marks."""
        at = _ranges(self.of_text[texts], self.of_text[texts + 1])
        owner = np.repeat(np.arange(len(texts)), self.of_text[texts + 1] - self.of_text[texts])
        return np.bincount(owner, self.gain[at] * asked[self.word[at]], len(texts))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    sizes = ends - starts
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


def _search(batches: Iterator[pa.RecordBatch], shared, mean_length: float, k: int) -> Iterator[pa.RecordBatch]:
    """The texts of each batch that can be among the best ``k`` of a query.

    A text whose score is below the ``k``-th best found before cannot."""
    query_ids, bounds, places, vocabulary, rarity, least = shared.value
    best = np.repeat(least[:, None], k, axis=1)
    asked = np.zeros(len(vocabulary), dtype=bool)
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = Shard(batch.column(1), vocabulary, rarity, mean_length)
        ids = batch.column(0)
        keys = ids.to_numpy(zero_copy_only=False)
        queries, rows, scores, ends = [], [], [], [0]
        for first in range(0, len(query_ids), QUERIES):
            words = [places[a:b] for a, b in zip(bounds[first:first + QUERIES], bounds[first + 1:first + QUERIES + 1], strict=False)]
            estimates = shard.estimates(words)
            floor = np.maximum(best[first:first + QUERIES].min(axis=1) * (1 - ROUNDING), 1e-30).astype(np.float32)
            promising = estimates >= floor[:, None]
            for i in np.flatnonzero(promising.any(axis=1)):
                found = np.flatnonzero(promising[i])
                if len(found) > k:
                    near = estimates[i, found]
                    found = found[near >= np.partition(near, -k)[-k] * (1 - 2 * ROUNDING)]
                asked[words[i]] = True
                score = shard.scores(found, asked)
                asked[words[i]] = False
                q = first + i
                order = np.lexsort((keys[found], -score))[:k]
                order = order[score[order] >= best[q].min()]
                if len(order):
                    best[q] = np.sort(np.append(best[q], score[order]))[-k:]
                    queries.append(query_ids[q])
                    rows.append(found[order])
                    scores.append(score[order])
                    ends.append(ends[-1] + len(order))
        if queries:
            hits = pa.StructArray.from_arrays([pa.array(-np.concatenate(scores)), ids.take(pa.array(np.concatenate(rows)))],
                                              ["minus_score", "id"])
            yield pa.RecordBatch.from_arrays([pa.array(queries), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)],
                                             ["query_id", "hits"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``query_id`` and ``text``
    (all distinct words of a query count once). Returns ``query_id``, ``rank``
    from 1, ``doc_id`` and ``score``; equal scores are ranked by id. Documents
    without a word of the query are never returned, so queries without text
    have no row. Rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind, query_kind = (t.schema[0].dataType.simpleString() for t in (docs, queries.select("query_id")))
    statistics = stored(docs.select("text").mapInArrow(_statistics, "word long, texts long, words long")
                        .groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")))
    total = statistics.where("word is null").first()
    empty = spark.createDataFrame([], f"query_id {query_kind}, rank int, doc_id {kind}, score double")
    if total is None or not total.words:
        return empty
    rarity = F.log(1 + (total.texts - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    asked = stored(queries.select("query_id", "text").where("query_id is not null")
                   .mapInArrow(_query_words, f"query_id {query_kind}, word long").distinct()
                   .join(statistics, "word").select("query_id", "word", rarity.alias("weight")))
    schema = f"query_id {query_kind}, hits array<struct<minus_score: double, id: {kind}>>"
    # The best of a fixed share of the documents bound the hits among the rest.
    early = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0
    first_docs = docs.where(early).coalesce(spark.sparkContext.defaultParallelism)
    blocks = -(-asked.count() // QUERY_WORDS)
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        known = part.select("word", "weight").distinct().orderBy("word").toArrow()
        if not known.num_rows:
            continue
        vocabulary, weights = (c.to_numpy() for c in known.columns)
        part = part.groupBy("query_id").agg(F.array_sort(F.collect_list("word")).alias("words")).orderBy("query_id").toArrow()
        ids, words = part["query_id"].to_numpy(), part["words"].combine_chunks()
        places = np.searchsorted(vocabulary, words.flatten().to_numpy()).astype(np.int32)
        bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy()))

        def hits(docs: DataFrame, least: np.ndarray, asked=(ids, bounds, places, vocabulary, weights)) -> DataFrame:
            shared = spark.sparkContext.broadcast((*asked, least))
            mean_length = total.words / total.texts
            return (docs.mapInArrow(lambda batches: _search(batches, shared, mean_length, k), schema)
                    .select("query_id", F.inline("hits")))

        first = stored(_ranked(hits(first_docs, np.zeros(len(ids))), k))
        last = first.where(F.col("rank") == k).select("query_id", "minus_score").toArrow()
        least = np.zeros(len(ids))
        least[np.searchsorted(ids, last["query_id"].to_numpy())] = -last["minus_score"].to_numpy()
        both = first.drop("rank").union(hits(docs.where(~early), least))
        found = both if found is None else found.union(both)
    if found is None:
        return empty
    return _ranked(found, k).select("query_id", "rank", F.col("id").alias("doc_id"), (-F.col("minus_score")).alias("score"))


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy("minus_score", "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
