"""The trie of conversation prefixes: which openings conversations share.

Every prefix gets a digest. A count-min sketch of all digests is small enough
to be sent everywhere; where it counts a prefix once, no other conversation
has it, and its node is complete where it stands. Only prefixes that may be
shared are grouped across the cluster, by digest and exactly.

Sums over subtrees need no walk along the tree. Each node belongs to the
smallest conversation that holds it, so every conversation owns one stretch of
its own path, down to its end. What a conversation adds to a node above
follows from where that stretch begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import RANGE, ranged, running_sums
from quarry.session import new_run_dir, ship_package
from quarry.sources.sinks import replace_table

#: Rows of the sketch, and its counters in each. A counter is one bit, set from
#: the second prefix on, so the sketch takes 24 MB. More prefixes than counters
#: make it prove less, and more prefixes are grouped; results stay the same.
DEPTH, COUNTERS = 3, 1 << 26

#: Conversations that end at a node are listed in runs of so many ids.
IDS_PER_RUN = 1000

NO_IDS = hashlib.sha256(b"").hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    adds the ``conv_id`` of those that may have no turns. Turns are ordered by
    ``turn``, NULL first, and equal numbers by a digest of role and text. NULL
    roles and texts are empty ones; repeated rows are turns of their own; rows
    without ``conv_id`` belong to no conversation. Without conversations there
    are no nodes. Other columns are ignored.

    Returns ``conv_id`` (the smallest that starts so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (characters of the subtree's
    last turns that need not be stored again for each conversation) and
    ``ends_sha256`` (of the ids of conversations that end here, ascending).
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "prefix_trie")
    prefixes = replace_table(_prefixes(turns, conversations), f"{folder}/prefixes")
    alone = _proof_of_one(prefixes.where("depth > 0"))
    screened = replace_table(prefixes.select(
        "*", ((F.col("depth") > 0) & alone(F.col("node"))).alias("alone"),
        ((F.col("depth") > 1) & alone(F.col("parent"))).alias("parent_alone")), f"{folder}/screened")
    single, shared = screened.where("alone"), screened.where("not alone")

    nodes = replace_table(_grouped(single, shared), f"{folder}/nodes")
    ends = F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS)
    tails = single.select("conv_id", "depth", "parent", "parent_alone", F.lit(1).cast("long").alias("n_convs"),
                          (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"),
                          F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                          ends.alias("ends_sha256"))
    exact = (nodes.join(_ends(shared), "node", "left").fillna(NO_IDS, "ends_sha256")
             .select(*tails.columns))
    known = "parent_alone or depth = 0"
    own = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    found = _with_parents(tails.where(f"not ({known})").union(exact.where(f"not ({known})")), nodes)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (tails.where(known).union(exact.where(known)).select("*", own).select(*columns)
            .union(found.select(*columns)))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation at every depth: digests of the ``node`` and its
    ``parent``, characters ``before`` the last turn and ``chars_total`` in all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
        F.char_length(text).cast("long").alias("chars"))
    key, order = ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("content")]
    placed = running_sums(ranged(known, key, order), key, order, {"place": F.lit(1)})
    # Digests of turns hold their place and add up: a sum stands for one sequence.
    # 96 bits of up to a thousand million turns fit into a decimal.
    digest = (F.xxhash64("place", "content").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)")
              + F.shiftrightunsigned(F.xxhash64("content", "place"), 32))
    summed = running_sums(placed.withColumn("turn_digest", digest), key, [F.col("place")],
                          {"parent": F.col("turn_digest"), "before": F.col("chars")})
    wide = "decimal(38,0)"
    rows = summed.select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.col("place_total").alias("n_turns"),
        (F.col("parent") + F.col("turn_digest")).cast(wide).alias("node"), F.col("parent").cast(wide).alias("parent"),
        "before", F.col("before_total").alias("chars_total"))
    zero = F.lit(0).cast("long")
    top = [F.lit(0).cast(wide).alias("node"), F.lit(None).cast(wide).alias("parent"), zero.alias("before")]
    roots = rows.where("depth = 1").select("conv_id", zero.alias("depth"), "n_turns", *top, "chars_total")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        roots = roots.union(ids.join(known.select("conv_id"), "conv_id", "left_anti")
                            .select("conv_id", zero.alias("depth"), zero.alias("n_turns"), *top, zero.alias("chars_total")))
    return rows.union(roots)


def _cells(node: Column) -> list[Column]:
    """The counter of a digest in each row of the sketch, numbered throughout."""
    return [F.pmod(F.xxhash64(node, F.lit(r)), F.lit(COUNTERS)) + r * COUNTERS for r in range(DEPTH)]


def _proof_of_one(prefixes: DataFrame):
    """A test whether the count-min estimate of a digest is one."""
    counted = prefixes.select(F.explode(F.array(*_cells(F.col("node")))).alias("cell")).groupBy("cell").count()
    words = (counted.where("count > 1").groupBy(F.expr("cell div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")).toArrow())
    sketch = np.zeros(DEPTH * COUNTERS // 64, dtype=np.int64)
    sketch[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = prefixes.sparkSession.sparkContext.broadcast(sketch)

    @F.pandas_udf("boolean")
    def once(*cells: pd.Series) -> pd.Series:
        free = [(sent.value[c.to_numpy() >> 6] >> (c.to_numpy() & 63)) & 1 == 0 for c in cells]
        return pd.Series(np.logical_or.reduce(free))

    return lambda node: once(*[F.coalesce(c, F.lit(0)) for c in _cells(node)])


def _grouped(single: DataFrame, shared: DataFrame) -> DataFrame:
    """Exact counts of all prefixes that may be shared."""
    owned = shared.groupBy("node").agg(*[f(c).alias(c) for f, c in (
        (F.min, "conv_id"), (F.min, "depth"), (F.min, "before"), (F.max, "n_turns"))])
    stretch = ["conv_id", "depth", "before", (F.col("depth") == F.col("n_turns")).cast("long").alias("leaf")]
    owners = owned.select(*stretch).union(single.select(*stretch)).groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"), F.min("before").alias("own_before"), F.max("leaf").alias("leaf"))
    repeated = F.coalesce("own_before", "chars_total") - F.col("before")
    first = F.min(F.struct("conv_id", "n_turns"))
    return (shared.join(owners, "conv_id", "left").groupBy("node").agg(
        first.alias("first"), *[F.min(c).alias(c) for c in ("depth", "parent", "parent_alone")],
        F.count("*").alias("n_convs"), F.count_if(F.col("own_depth") == F.col("depth") + 1).alias("branches"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest(repeated, F.lit(0))).alias("saved_tokens"))
        .withColumn("conv_id", F.col("first.conv_id"))
        # The owner's own next turn is a child too.
        .withColumn("n_children", F.col("branches") + (F.col("first.n_turns") > F.col("depth")).cast("long"))
        .drop("first", "branches"))


def _with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """``children`` with their parent's ``parent_conv_id``. Parents of more than a
    thousandth of all nodes, a thousand at most, are sent to the children."""
    many = max(children.count() // 1000, 1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    others = parents.where(F.col("n_children") <= many).drop("n_children")
    return children.join(large, "parent").unionByName(children.join(others, "parent"))


def _ends(shared: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes where conversations end. Ids are joined to
    runs by number first; a node's digest then goes over its runs one by one."""
    runs = (shared.where("depth = n_turns").groupBy("node", F.expr(f"conv_id div {IDS_PER_RUN}").alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key == node:
                    running.update(f",{ids}".encode())
                    continue
                if running:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids.encode())
            yield packed(done)
        if running:
            yield packed([(node, running.hexdigest())])

    def packed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.decimal128(38, 0)),
                                           "ends_sha256": pa.array([d for _, d in done], pa.string())})

    return (runs.repartition("node").sortWithinPartitions("node", "run")
            .mapInArrow(digests, "node decimal(38,0), ends_sha256 string"))
