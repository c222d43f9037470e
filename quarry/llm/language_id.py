"""Language identification by fusing independent evidence in one posterior.

The text gives a likelihood for each language from byte trigrams. The language
declared in the markup counts as far as such declarations prove right over the
whole table. The prior comes from the host, smoothed towards its address
suffix and that towards all rows; these counts are grouped sums of what the
texts alone say, without the row itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import text_slices
from quarry.llm.samples import sample_texts
from quarry.session import ship_package, stored

TABLE_BITS = 15
#: Trigrams after which further text adds little: neighbours are not independent.
EVIDENCE = 60.0
HOST_WEIGHT = 5.0


@dataclass
class TextModel:
    """Log-likelihood of each hashed byte trigram under each language."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that ends at each byte; digits, signs and white space
    count as one separator, and ASCII letters are lower-cased."""
    code = np.arange(256, dtype=np.uint32)
    code[:128] = 32
    code[97:123] = np.arange(97, 123)
    code[65:91] = np.arange(97, 123)
    c = code[data]
    h = c.copy()
    h[1:] += c[:-1] * np.uint32(257)
    h[2:] += c[:-2] * np.uint32(66049)
    return (h * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def fit_text_model(docs: DataFrame, per_language: int = 1000,
                   text_column: str = "text", language_column: str = "lang") -> TextModel:
    """Fit on about ``per_language`` distinct texts of every language that any row has."""
    rows = docs.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    sample = (sample_texts(rows, text_column, language_column, per_language)
              .orderBy(language_column, F.xxhash64(text_column)).toArrow())
    names = sample.column(1).to_pylist()
    languages = sorted(set(names))
    counts = np.full((len(languages), 1 << TABLE_BITS), 0.05)
    for row, data, offsets in text_slices(sample.column(0)):
        grams = _trigrams(data)
        for i in range(len(offsets) - 1):
            counts[languages.index(names[row + i])] += np.bincount(
                grams[offsets[i]:offsets[i + 1]], minlength=1 << TABLE_BITS)
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _text_evidence(batches: Iterator[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            grams = _trigrams(data)
            letters = (data >= 128) | ((data | 32) - np.uint8(97) < 26)
            seen = np.concatenate([[0], np.cumsum(letters)])
            n = np.diff(seen[offsets])
            scores = []
            for weights in model.weights:
                sums = np.concatenate([[0.0], np.cumsum(np.where(letters, weights[grams], 0), dtype=np.float64)])
                scores.append(np.diff(sums[offsets]) / np.maximum(n, 1) * (n / (1 + n / EVIDENCE)))
            text = np.stack(scores, axis=1)
            share = _softmax(text) * (n > 0)[:, None]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(scores)).cast(pa.list_(pa.float64()))
                     for x in (text, share)]
            yield pa.RecordBatch.from_arrays(
                [c.slice(row, len(n)) for c in batch.columns[1:]] + [pa.array(n > 0), *lists],
                [*batch.schema.names[1:], "known", "text", "share"])


def _softmax(logs: np.ndarray) -> np.ndarray:
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix; NULL lists are zeros."""
    known = np.asarray(column.is_valid())
    out = np.zeros((len(column), width))
    out[known] = np.asarray(column.flatten()).reshape(-1, width)
    return out


def _fused(batches: Iterator[pa.RecordBatch], languages: list[str], base: np.ndarray,
           min_confidence: float) -> Iterator[pa.RecordBatch]:
    k = len(languages)
    for batch in batches:
        text, share, known = _matrix(batch["text"], k), _matrix(batch["share"], k), np.asarray(batch["known"])

        def smoothed(name: str, parent: np.ndarray) -> np.ndarray:
            counts = _matrix(batch[name], k)
            counts -= share * np.asarray(batch[name].is_valid())[:, None]
            counts = np.maximum(counts, 0)
            return (counts + HOST_WEIGHT * parent) / (counts.sum(axis=1, keepdims=True) + HOST_WEIGHT)

        prior = smoothed("by_host", smoothed("by_suffix", base[None, :]))
        final = _softmax(text + np.log(prior) + np.log(smoothed("by_declared", base[None, :]) / base))
        best = final.max(axis=1)
        names = pa.array(languages, pa.string()).take(pa.array(final.argmax(axis=1)))
        place = batch.schema.names.index("text")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:place], names, pa.array(best), pa.array(known & (best >= min_confidence))],
            [*batch.schema.names[:place], "language", "confidence", "accepted"])


def identify_languages(rows: DataFrame, model: TextModel, text: Column, keys: list[str],
                       host: Column | None = None, suffix: Column | None = None,
                       declared: Column | None = None, min_confidence: float = 0.6) -> DataFrame:
    """The columns ``keys`` of ``rows`` with ``language``, ``confidence`` and ``accepted``.

    A NULL text is empty. Missing host,
    suffix or declaration adds no evidence. A text without letters has the
    language of its other evidence but is never accepted; others are accepted
    from ``min_confidence`` on. Ties go to the first language by name. Every row
    stays. A model without languages accepts none, with NULL as language.
    """
    if not model.languages:
        return rows.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(False).alias("accepted"))
    ship_package(rows.sparkSession)
    none = F.lit(None).cast("string")
    keyed = rows.select(text.alias("__text"), *[F.col(c) for c in keys],
                        *[F.lower(none if c is None else c).alias(name) for name, c in
                          (("__host", host), ("__suffix", suffix), ("__declared", declared))])
    k = len(model.languages)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema[1:])
    scored = stored(keyed.mapInArrow(lambda batches: _text_evidence(batches, model),
                                     f"{schema}, known boolean, text array<double>, share array<double>"))

    def counts(key: str, name: str) -> DataFrame:
        return (scored.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.array(*[F.sum(F.col("share")[i]) for i in range(k)]).alias(name)))

    total = scored.agg(F.array(*[F.coalesce(F.sum(F.col("share")[i]), F.lit(0.0)) for i in range(k)])).first()[0]
    base = (np.array(total) + 1) / (sum(total) + k)
    joined = (scored.join(counts("__host", "by_host"), "__host", "left")
              .join(counts("__suffix", "by_suffix"), "__suffix", "left")
              .join(counts("__declared", "by_declared"), "__declared", "left")
              .select(*keys, "text", "share", "known", "by_host", "by_suffix", "by_declared"))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keys)
    return joined.mapInArrow(lambda batches: _fused(batches, model.languages, base, min_confidence),
                             f"{kept}, language string, confidence double, accepted boolean")
