"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature after the other, and add up to
one lookup table for each feature; then the pairs that explain most of the rest
get tables of their own. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import Rolling, Words, text_slices
from quarry.llm.samples import held_out, sample_rows
from quarry.session import ship_package

FEATURES = ("words", "word_length", "letters", "capitals", "digits", "signs", "bare_signs", "signed_ends",
            "repeats", "distinct", "line_words")
BINS = 32
PAIR_BINS = 8


def text_features(data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a slice."""
    words = Words(data, offsets, rolling)
    n = np.diff(words.bounds)
    many = np.maximum(n, 1)
    size = np.maximum(np.diff(offsets), 1)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    capital = (data >= 65) & (data <= 90)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    sign = (data > 32) & (data < 127) & ~letter & ~digit
    letters = per_text(letter, offsets)
    inside = np.concatenate([[0], np.cumsum(letter)])
    bare = inside[words.ends] == inside[words.starts]
    owner = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(owner), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    low = np.uint64((1 << 24) - 1)
    held = np.unique((words.hashes & ~low) | owner.astype(np.uint64)) & low
    distinct = np.bincount(held.astype(np.int64), minlength=len(n))
    return np.stack([
        np.log1p(n), per_text(words.ends - words.starts, words.bounds) / many, letters / size,
        per_text(capital, offsets) / np.maximum(letters, 1), per_text(digit, offsets) / size,
        per_text(sign, offsets) / size, per_text(bare, words.bounds) / many,
        per_text(sign[words.ends - 1], words.bounds) / many, per_text(again, words.bounds) / many,
        distinct / many, n / (1 + per_text(data == 10, offsets))], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a score is the logistic of their sum."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.pair_edges[a], x[:, a]), np.searchsorted(self.pair_edges[b], x[:, b])]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, ridge: float = 5.0) -> np.ndarray:
    """Values of a shallow tree over ordered bins."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    value = np.full(len(gradient), g[-1] / (h[-1] + ridge))
    if depth and len(gradient) > 1:
        left = g[:-1] ** 2 / (h[:-1] + ridge)
        right = (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
        cut = int(np.argmax(left + right)) + 1
        if (left + right)[cut - 1] > g[-1] ** 2 / (h[-1] + ridge):
            value = np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1, ridge),
                                    _tree(gradient[cut:], weight[cut:], depth - 1, ridge)])
    return value


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, n_pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Fit on rows of features and 0/1 labels. With one label only, every score
    is close to that label."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [_edges(x[:, f], BINS) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    pair_edges = [_edges(x[:, f], PAIR_BINS) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    places = [np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]
    coarse = [np.searchsorted(e, x[:, f]) for f, e in enumerate(pair_edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), np.log(share / (1 - share)))
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, tables, [], pair_edges, [])

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds if len(x) else 0):
        for place, table in zip(places, tables, strict=True):
            g, h = slopes()
            step = rate * _tree(np.bincount(place, g, len(table)), np.bincount(place, h, len(table)))
            table += step
            total += step[place]

    def grid(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        return np.bincount(coarse[a] * shape[1] + coarse[b], values, shape[0] * shape[1]).reshape(shape)

    if len(x):
        g, h = slopes()
        gain = {(a, b): (grid(a, b, g) ** 2 / (grid(a, b, h) + 5.0)).sum()
                for a, b in combinations(range(x.shape[1]), 2)}
        model.pairs = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
        model.pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            g, h = slopes()
            gs, hs = grid(a, b, g), grid(a, b, h)
            # A tree with one cut on the first feature and one on the second below each side.
            rows = _tree(gs.sum(axis=1), hs.sum(axis=1), 1)
            upper = rows == rows[0]
            step = np.zeros_like(table)
            for side in (upper, ~upper):
                if side.any():
                    step[side] = _tree(gs[side].sum(axis=0), hs[side].sum(axis=0), 1)
            table += rate * step
            total += rate * step[coarse[a], coarse[b]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            x = text_features(data, offsets, rolling)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), *map(pa.array, x.T)],
                                             ["label", *FEATURES])


def _scores(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            score = model.score(text_features(data, offsets, rolling))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(score)), pa.array(score)],
                                             ["id", "score"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20000) -> AdditiveModel:
    """Learn ``labels.quality`` from about ``max_labels`` labelled documents
    that are not held out. NULL labels are left out."""
    ship_package(docs.sparkSession)
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("quality").cast("double").alias("label"))
    chosen = sample_rows(known, F.col("doc_id"), max_labels)
    rows = (docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id").select("label", "text")
            .mapInArrow(_features, "label double, " + ", ".join(f"{f} double" for f in FEATURES)))
    table = rows.orderBy(*FEATURES, "label").toArrow()
    return fit_additive(np.stack([c.to_numpy() for c in table.columns[1:]], axis=1), table.column(0).to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: better) and
    ``predicted`` for every document. NULL texts count as empty.

    Repeated rows are scored one by one. Rows without an id are scored and count
    as not held out. A model learned without labels gives all texts one score.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        lambda batches: _scores(batches, model), f"id {kind}, score double")
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
