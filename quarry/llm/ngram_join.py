"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

1. Every text becomes its set of shingle hashes. Equal sets are one class and
   are worked on once.
2. Min-hash bands bring classes that could be similar into one neighbourhood.
   The number of bands follows from the threshold, so that a pair at the
   threshold is missed with a probability of 1e-12.
3. Inside a neighbourhood a T-occurrence search over inverted lists finds the
   partners of each set exactly: the short lists are merged, the long ones are
   only probed for what the merge left (DivideSkip). Large neighbourhoods are
   cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.hashing import Rolling, Words, mix, shingle_sets, text_slices
from quarry.session import ship_package, stored

ROWS_PER_BAND = 4
MISS = 1e-12
BLOCK = 512
#: A binary probe costs about as much as merging this many list entries.
PROBE = 32


def band_count(percent: int) -> int:
    similarity = percent / 100
    if similarity >= 1:
        return 1
    return math.ceil(math.log(MISS) / math.log1p(-similarity ** ROWS_PER_BAND))


def _signatures(batches: Iterator[pa.RecordBatch], width: int, bands: int) -> Iterator[pa.RecordBatch]:
    rolling = Rolling()
    seeds = mix(np.arange(1, 2 * ROWS_PER_BAND * bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    flips, factors = seeds[::2], seeds[1::2] | np.uint64(1)
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            sets = list(shingle_sets(Words(data, offsets, rolling), width))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((len(filled), bands), dtype=np.uint64)
            digest = np.zeros(len(sets), dtype=np.uint64)
            if len(filled):
                tokens = np.concatenate([sets[i] for i in filled])
                starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                digest[filled] = _digests(tokens, starts, sizes[filled])
                for k in range(bands * ROWS_PER_BAND):
                    least = np.minimum.reduceat((tokens ^ flips[k]) * factors[k], starts)
                    keys[:, k // ROWS_PER_BAND] = mix(keys[:, k // ROWS_PER_BAND] ^ least) + np.uint64(k)
            ends = np.zeros(len(sets) + 1, dtype=np.int32)
            np.cumsum((sizes > 0) * bands, out=ends[1:])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(sets)), pa.array(sizes),
                pa.array(digest.view(np.int64), mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                ["id", "n_shingles", "digest", "bands"])


def _digests(tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set of shingles laid end to end in ``tokens``."""
    return mix(np.add.reduceat(mix(tokens), starts) + sizes.astype(np.uint64))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, for rows whose text is the one that
    ``digest`` stands for; another text may have the same id."""
    rolling = Rolling()
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            sets = list(shingle_sets(Words(data, offsets, rolling), width))
            told = batch.column("digest").slice(row, len(sets)).to_numpy().view(np.uint64)
            same = pa.array([len(s) > 0 and _digests(s, np.zeros(1, np.int64), np.array([len(s)]))[0] == d
                             for s, d in zip(sets, told, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [c.slice(row, len(sets)) for c in batch.columns[1:]] + [pa.array([s.tobytes() for s in sets], pa.binary())],
                batch.schema.names[1:] + ["tokens"]).filter(same)


class InvertedLists:
    """Shingle -> the sets that hold it, for sets held in memory."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(self.n), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.keys, self.first, self.lengths = np.unique(tokens[order], return_index=True, return_counts=True)
        self.owners = owners[order]
        self.places = np.repeat(np.arange(len(self.keys)), self.lengths) * self.n + self.owners

    def partners(self, query: np.ndarray, percent: int, after: int = -1) -> np.ndarray:
        """The sets numbered above ``after`` with
        ``100 * intersection >= percent * union`` against ``query``."""
        size = len(query)
        least = -(-percent * size // 100)
        need = max(1, -(-percent * (size + least) // (100 + percent)))
        at = np.searchsorted(self.keys, query)
        at[at == len(self.keys)] = 0
        lists = at[self.keys[at] == query]
        if len(lists) < need:
            return lists[:0]
        lists = lists[np.argsort(-self.lengths[lists], kind="stable")]
        lengths = self.lengths[lists]
        # Put the longest lists aside. What is left holds at most
        # merged / (need - aside) sets often enough; each is probed in every
        # list put aside.
        aside = np.arange(need)
        merged = lengths.sum() - np.concatenate([[0], np.cumsum(lengths[:need - 1])])
        n_long = int(np.argmin(merged + PROBE * aside * merged / (need - aside)))
        short, long = lists[n_long:], lists[:n_long]
        lengths = self.lengths[short]
        ends = np.cumsum(lengths)
        entries = np.arange(ends[-1]) + np.repeat(self.first[short] - ends + lengths, lengths)
        counts = np.bincount(self.owners[entries], minlength=self.n)
        found = np.flatnonzero(counts >= need - n_long)
        found = found[found > after]
        shared = counts[found]
        if n_long and len(found):
            wanted = long[:, None] * self.n + found[None, :]
            place = np.searchsorted(self.places, wanted)
            place[place == len(self.places)] = 0
            shared = shared + (self.places[place] == wanted).sum(axis=0)
        return found[100 * shared >= percent * (size + self.sizes[found] - shared)]


def _block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the two blocks of a pair (or inside one block), as one
    row for each set: a linked set standing for its group (``near``), and the
    number of documents it is linked with."""
    block = block.drop_duplicates("digest").sort_values("part", kind="stable")
    part = block["part"].to_numpy()
    sets = [np.frombuffer(t, dtype=np.uint64) for t in block["tokens"]]
    weight = block["copies"].to_numpy()
    ids, digests = block["id"].to_numpy(), block["digest"].to_numpy()
    inside = part[0] == part[-1]
    if inside and block["left"].iloc[0] != block["right"].iloc[0]:
        sets = []
    split = 0 if inside else int(np.searchsorted(part, part[-1]))
    group, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    if len(sets) > 1:
        index = InvertedLists(sets[split:])
        for q in range(len(sets) if inside else split):
            found = index.partners(sets[q], percent, q if inside else -1) + split
            if len(found):
                links[q] += weight[found].sum()
                links[found] += weight[q]
                near = group[found]
                if (near != group[q]).any():
                    joined = np.unique(np.append(near, group[q]))
                    group[np.isin(group, joined)] = joined[0]
    told = links > 0
    near = group[told]
    return pd.DataFrame({"id": ids[told], "digest": digests[told], "near_id": ids[near], "near_digest": digests[near],
                         "links": links[told]})


def ngram_join(docs: DataFrame, width: int = 5, percent: int = 80,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by shingle similarity.

    Two documents are linked when ``100 * intersection >= percent * union`` for
    their sets of runs of ``width`` words. Returns one row for each input row:
    the id, ``n_shingles``, ``component_id`` (smallest id reachable by links,
    itself included) and ``n_links`` (documents linked directly).

    A text with fewer than ``width`` words is one shingle. NULL and empty texts
    have no shingles and are linked with nothing; a row without an id has no
    component unless an equal text has one. Repeated ids are kept as rows and
    share a component only where their texts are linked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands = band_count(percent)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(
        lambda batches: _signatures(batches, width, bands),
        f"id {kind}, n_shingles long, digest long, bands array<long>"))
    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    classes = stored(classes)

    banded = classes.where("id is not null").select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("centre"), F.max("digest").alias("other"))
    nearby = connected_components(
        banded.join(shared.where("centre <> other"), "band").select("digest", "centre"))
    sized = nearby.join(nearby.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "component")
    members = sized.withColumnRenamed("node", "digest").join(classes.select("digest", "id", "copies"), "digest")

    parted = (texts.join(members.hint("shuffle_hash"), "id")
              .select("text", "id", "digest", "copies", "component", "parts")
              .mapInArrow(lambda batches: _sets(batches, width),
                          f"id {kind}, digest long, copies long, component long, parts long, tokens binary")
              .withColumn("part", F.expr("pmod(xxhash64(digest), parts)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
              .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")))
    links = stored(parted.groupBy("component", "left", "right").applyInPandas(
        lambda block: _block_links(block, percent),
        f"id {kind}, digest long, near_id {kind}, near_digest long, links long"))

    # Texts are told apart by digest, and the id comes first in their order.
    groups = connected_components(links.select(
        F.struct("id", "digest").alias("text"), F.struct(F.col("near_id").alias("id"), F.col("near_digest").alias("digest"))
        .alias("near"))).select(F.col("node.digest").alias("digest"), F.col("component.id").alias("component"))
    counted = links.groupBy("digest").agg(F.sum("links").alias("links"))
    placed = (classes.select("digest", "id", "copies").join(groups, "digest", "left").join(counted, "digest", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "n_shingles", "digest").join(placed, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))
