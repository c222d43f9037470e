"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A long text is halved until its parts are short, the parts are encoded in
parallel, and neighbours are joined pair by pair. Around each join a window is
encoded anew and grown until one of its tokens on either side is also a token
of that side. Every pair of neighbouring tokens then comes from one valid
encoding, which makes the joined encoding the one of the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from quarry.session import ship_package

#: How byte-level BPE of this family splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BYTES = 1 << 14
WINDOW = 64
#: Bytes beside a cut or a window's edge whose split may differ from the whole text's.
MARGIN = 16
THREADS = 4
#: Rows turned into Python objects at a time.
ROWS = 256


def read_definition(path: str) -> dict:
    """A ``tokenizers`` JSON file as byte strings and ids. The file must hold a
    plain byte-level BPE whose merges are in the order of their ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"]
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if (model["type"], split["type"]) != ("BPE", "ByteLevel") or split["add_prefix_space"] or spec["normalizer"] \
            or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level BPE with merges in the order of their ids")
    # Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return {"name": path, "pat_str": SPLIT, "mergeable_ranks": ranks, "special_tokens": special}


class Encoder:
    """Encodes and decodes with one definition."""

    def __init__(self, definition: dict) -> None:
        self._bpe = tiktoken.Encoding(**definition)
        sizes = np.zeros(self._bpe.max_token_value + 1, dtype=np.int64)
        for token, i in definition["mergeable_ranks"].items():
            sizes[i] = len(token)
        for token, i in definition["special_tokens"].items():
            sizes[i] = len(token.encode())
        self._sizes = sizes

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode(text, allowed_special="all"), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) * 4 <= PART_BYTES:
            return self._plain(text)
        data = text.encode()
        if len(data) <= PART_BYTES:
            return self._plain(text)
        cuts = [0]
        while len(data) - cuts[-1] > PART_BYTES:
            cuts.append(_character_start(data, cuts[-1] + PART_BYTES))
        cuts.append(len(data))
        parts = self._bpe.encode_batch([data[a:b].decode() for a, b in zip(cuts, cuts[1:])],
                                       num_threads=THREADS, allowed_special="all")
        level = [(a, b, np.array(ids, dtype=np.uint32)) for a, b, ids in zip(cuts, cuts[1:], parts)]
        while len(level) > 1:
            joined = [self._join(data, *level[i], *level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2:]
        return level[0][2]

    def _join(self, data: bytes, first: int, cut: int, left: np.ndarray,
              _: int, last: int, right: np.ndarray) -> tuple[int, int, np.ndarray]:
        left_ends = first + np.cumsum(self._sizes[left])
        right_ends = cut + np.cumsum(self._sizes[right])
        reach = WINDOW
        while True:
            begin, end = max(first, cut - reach), min(last, cut + reach)
            begin, end = _character_start(data, begin), _character_start(data, end)
            middle = self._plain(data[begin:end].decode())
            ends = begin + np.cumsum(self._sizes[middle])
            a = (0, 0) if begin == first else self._shared(left, left_ends, middle, ends, begin, cut)
            b = (len(right), len(middle)) if end == last else self._shared(right, right_ends, middle, ends, cut, end)
            if a and b:
                return first, last, np.concatenate([left[:a[0]], middle[a[1]:b[1]], right[b[0]:]])
            reach *= 2

    def _shared(self, side: np.ndarray, side_ends: np.ndarray, middle: np.ndarray, ends: np.ndarray,
                low: int, high: int) -> tuple[int, int] | None:
        """Places in both of a token that both have at the same bytes, clear of
        the edges ``low`` and ``high``."""
        _, i, j = np.intersect1d(side_ends, ends, assume_unique=True, return_indices=True)
        same = (side[i] == middle[j]) & (ends[j] <= high - MARGIN) & (ends[j] - self._sizes[middle[j]] >= low + MARGIN)
        found = np.flatnonzero(same)
        return (int(i[found[0]]), int(j[found[0]])) if len(found) else None

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


def _character_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            yield batch.slice(row, ROWS)


def _encoded(batches: Iterator[pa.RecordBatch], definition, place: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for batch in _pieces(batches):
        ids = [encoder.encode(text or "") for text in batch.column(place).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
             pa.array([len(i) for i in ids], pa.int32())], [*batch.schema.names, "token_ids", "n_tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], definition, place: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for batch in _pieces(batches):
        texts = [None if ids is None else encoder.decode(np.frombuffer(ids, dtype="<u4"))
                 for ids in batch.column(place).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         [*batch.schema.names, "decoded"])


def encode_texts(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids`` (unsigned 32-bit integers, little-endian)
    and ``n_tokens``. Special tokens written out in a text get their ids. NULL
    counts as empty; every row stays, with its other columns. Existing columns
    named like the new ones are replaced."""
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    docs = docs.drop("token_ids", "n_tokens")
    place = docs.columns.index(text_column)
    schema = StructType([*docs.schema]).add("token_ids", BinaryType()).add("n_tokens", IntegerType())
    return docs.mapInArrow(lambda batches: _encoded(batches, definition, place), schema).drop(text_column)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; NULL where the ids are NULL."""
    ship_package(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("token_ids")
    schema = StructType([*encoded.schema]).add("decoded", StringType())
    return encoded.mapInArrow(lambda batches: _decoded(batches, definition, place), schema)
