"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of three letters; each letter
skipped in between lowers the weight, so an insult with letters or signs put in
stays close to the plain one. Landmark words span the kernel's feature space
(Nyström). Because gaps are bounded, the machine's weights over all landmarks
collapse into one table over subsequences, and a word's score is a sum of
lookups.

Labels stand for whole texts while few of their sentences insult. Training
therefore goes back and forth: each text is represented by its most insulting
words under the current machine, which is then fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import Rolling, Words, mix, text_slices
from quarry.llm.samples import held_out, sample_rows
from quarry.session import ship_package

#: Places of the three letters, and the weight of the subsequence.
DECAY = 0.6
SUBSEQUENCES = (((0, 1, 2), 1.0), ((0, 1, 3), DECAY), ((0, 2, 3), DECAY),
                ((0, 1, 4), DECAY ** 2), ((0, 2, 4), DECAY ** 2), ((0, 3, 4), DECAY ** 2))
TABLE_BITS = 18
TOP = 3


class Letters:
    """The texts of a slice as words of letters.

    Signs and digits inside a word are skipped, A-Z lower-cased, and runs of
    single letters ("i d i o t") read as one word. The first and last letter of
    a word differ from the same letter inside.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> None:
        words = Words(data, offsets, rolling)
        is_letter = (data >= 128) | (((data | 32) >= 97) & ((data | 32) <= 122))
        seen = np.concatenate([[0], np.cumsum(is_letter)])
        n = seen[words.ends] - seen[words.starts]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
        goes_on = np.zeros(len(n), dtype=bool)
        goes_on[1:] = (n[1:] == 1) & (n[:-1] == 1) & (owner[1:] == owner[:-1])
        group = np.cumsum(~goes_on) - 1
        self.owner = owner[~goes_on]
        self.n_texts = len(offsets) - 1
        self.word = np.repeat(group.astype(np.int32), n)
        code = np.where(data < 128, data | 32, data)[is_letter].astype(np.uint16)
        edge = np.ones(len(code) + 1, dtype=bool)
        edge[1:-1] = self.word[1:] != self.word[:-1]
        self.code = code + np.uint16(256) * edge[:-1] + np.uint16(512) * edge[1:]

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Word number and table entry of each subsequence, with its weight."""
        for places, weight in SUBSEQUENCES:
            n = max(0, len(self.code) - places[2])
            at = np.flatnonzero(self.word[:n] == self.word[places[2]:])
            a, b, c = (self.code[at + p].astype(np.uint64) for p in places)
            entry = mix((a << np.uint64(20)) | (b << np.uint64(10)) | c) >> np.uint64(64 - TABLE_BITS)
            yield self.word[at], entry.astype(np.int64), weight

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Kernel-normalised score of each word."""
        total, norm = np.zeros(len(self.owner)), np.zeros(len(self.owner))
        for word, entry, weight in self.features():
            total += np.bincount(word, table[entry], len(total)) * weight
            norm += np.bincount(word, minlength=len(total)) * weight ** 2
        return total / np.sqrt(np.maximum(norm, 1))


def _summary(letters: Letters, scores: np.ndarray) -> np.ndarray:
    """What decides about a text: its highest word scores, and how many words
    lie on the insulting side."""
    out = np.zeros((letters.n_texts, TOP + 2))
    if len(scores):
        order = np.lexsort((-scores, letters.owner))
        owner, ranked = letters.owner[order], scores[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        out[:, :TOP] = -2.0
        for k in range(TOP):
            out[owner[place == k], k] = ranked[place == k]
        count = np.bincount(letters.owner, scores > 0, letters.n_texts)
        out[:, TOP] = np.log1p(count)
        out[:, TOP + 1] = np.log1p(np.bincount(letters.owner, minlength=letters.n_texts))
    return np.maximum(out, -2.0)


@dataclass
class ToxicityModel:
    """Weights over subsequences, the machine's offset, and the calibration of
    text summaries to a probability."""

    table: np.ndarray
    offset: float
    calibration: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> np.ndarray:
        letters = Letters(data, offsets, rolling)
        return _probability(_summary(letters, letters.scores(self.table) + self.offset), self.calibration)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def _newton(x: np.ndarray, slopes, ridge: float, steps: int = 25) -> np.ndarray:
    """Minimise a smooth convex loss with a ridge on all weights but the first."""
    x = np.column_stack([np.ones(len(x)), x])
    keep = np.eye(x.shape[1]) * ridge
    keep[0, 0] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        g, h = slopes(x @ w)
        w -= np.linalg.solve((x * h[:, None]).T @ x + keep, x.T @ g + keep @ w)
    return w


def _fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Support vector machine with squared hinge loss and balanced classes."""
    sign = np.where(y, 1.0, -1.0)
    weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)) * len(y)

    def slopes(f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = (sign * f < 1) * weight
        return inside * (f - sign), inside

    return _newton(x, slopes, ridge=1.0)


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, landmarks: int = 256, rounds: int = 3) -> ToxicityModel:
    """Fit on texts and 0/1 labels: the machine on the even rows, the
    calibration on the odd ones. Without rows of both labels every text gets
    about the share of toxic rows."""
    rolling = Rolling()
    slices = [(row, Letters(data, offsets, rolling)) for row, data, offsets in text_slices(texts, 1 << 19)]
    toxic = toxic.astype(bool)
    table, offset = np.zeros(1 << TABLE_BITS), 0.0
    machine = np.arange(len(toxic)) % 2 == 0
    if (toxic & machine).any() and (~toxic & machine).any():
        table, offset = _alternate(slices, toxic, machine, landmarks, rounds)
    x = np.concatenate([_summary(w, w.scores(table) + offset) for _, w in slices] or [np.zeros((0, TOP + 2))])

    def slopes(f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        return p - toxic[~machine], np.maximum(p * (1 - p), 1e-4)

    return ToxicityModel(table, offset, _newton(x[~machine], slopes, ridge=0.1))


def _alternate(slices: list, toxic: np.ndarray, machine: np.ndarray, landmarks: int,
               rounds: int) -> tuple[np.ndarray, float]:
    # Distinct words, their vectors, and in which texts they stand.
    word_id, text_id, entries = [], [], []
    for row, letters in slices:
        key = np.zeros(len(letters.owner), dtype=np.uint64)
        for word, entry, weight in letters.features():
            np.add.at(key, word, mix(entry.astype(np.uint64) + np.uint64(int(1000 * weight) << 20)))
        word_id.append(key)
        text_id.append(letters.owner + row)
    keys, inverse = np.unique(np.concatenate(word_id), return_inverse=True)
    texts = np.concatenate(text_id)
    used = machine[texts] & (keys[inverse] != 0)
    pairs = np.unique(inverse[used] * np.int64(len(toxic)) + texts[used])
    word, text = pairs // len(toxic), pairs % len(toxic)
    bad = np.bincount(word, toxic[text], len(keys))
    good = np.bincount(word, ~toxic[text], len(keys))
    rate = toxic[machine].mean()
    # How far a word's share of toxic texts exceeds the expected one, in standard deviations.
    score = (bad - rate * (bad + good)) / np.sqrt(rate * (1 - rate) * (bad + good) + 1)

    first = np.zeros(len(keys), dtype=np.int64)
    first[inverse[::-1]] = np.arange(len(inverse))[::-1]
    starts = np.cumsum([0] + [len(k) for k in word_id])

    def vectors(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, table entry and value of the normalised vectors of some words."""
        rows, entries, values = [], [], []
        at = first[chosen]
        for (_, letters), begin, end in zip(slices, starts[:-1], starts[1:], strict=True):
            here = np.flatnonzero((at >= begin) & (at < end))
            number = np.full(end - begin, -1)
            number[at[here] - begin] = here
            norm = np.zeros(len(chosen))
            found = []
            for w, entry, weight in letters.features():
                r = number[w]
                found.append((r[r >= 0], entry[r >= 0], weight))
                norm += np.bincount(r[r >= 0], minlength=len(chosen)) * weight ** 2
            for r, entry, weight in found:
                rows.append(r)
                entries.append(entry)
                values.append(weight / np.sqrt(np.maximum(norm[r], 1)))
        return np.concatenate(rows), np.concatenate(entries), np.concatenate(values)

    spread = np.argsort(mix(keys.copy()))[:landmarks // 2]
    marks = np.unique(np.concatenate([np.argsort(-score, kind="stable")[:landmarks // 2], spread]))
    r, e, v = vectors(marks)
    # Only subsequences of landmarks matter; all others share the last, empty column.
    used_entries = np.unique(e)
    column = np.full(1 << TABLE_BITS, len(used_entries))
    column[used_entries] = np.arange(len(used_entries))
    basis = np.zeros((len(marks), len(used_entries) + 1))
    np.add.at(basis, (r, column[e]), v)
    values, directions = np.linalg.eigh(basis @ basis.T)
    sound = values > 1e-3
    root = directions[:, sound] / np.sqrt(values[sound])

    table, offset = np.zeros(1 << TABLE_BITS), 0.0
    for _ in range(rounds):
        order = np.lexsort((-score[word], text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        top = order[place < TOP]
        chosen, where = np.unique(word[top], return_inverse=True)
        r, e, v = vectors(chosen)
        kernel = np.zeros((len(chosen), len(marks)))
        for k in range(len(marks)):
            kernel[:, k] = np.bincount(r, basis[k, column[e]] * v, len(chosen))
        fitted = _fit_machine((kernel @ root)[where], toxic[text[top]])
        table = ((root @ fitted[1:]) @ basis)[column]
        offset = fitted[0]
        scores = np.concatenate([letters.scores(table) for _, letters in slices]) + offset
        score = scores[first]
    return table, offset


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_labels: int = 4000) -> ToxicityModel:
    """Learn ``labels.toxic`` from about ``max_labels`` labelled documents that
    are not held out. NULL labels are left out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = sample_rows(known, F.col("doc_id"), max_labels)
    sample = (docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id")
              .orderBy(F.xxhash64("text"), "toxic").select("text", "toxic").toArrow())
    return fit_toxicity(sample.column(0), sample.column(1).to_numpy())


def _scores(batches: Iterator[pa.RecordBatch], parts) -> Iterator[pa.RecordBatch]:
    scorer, rolling = ToxicityModel(*parts.value), Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            score = scorer.score(data, offsets, rolling)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(score)), pa.array(score)],
                                             ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: more likely toxic)
    and ``predicted`` for every document. NULL texts count as empty.

    Repeated rows are scored one by one. Rows without an id are scored and count
    as not held out. A model learned without labels gives all texts one score.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast((model.table, model.offset, model.calibration))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        lambda batches: _scores(batches, sent), f"id {kind}, score double")
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
