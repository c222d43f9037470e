"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of one more. Three nodes in a row have one parent. Conditional
aggregates spread the children of a parent over three columns: joined, they
hash to the parent; without a node's own column they are its siblings.

``LEVELS`` levels are built at a time within blocks of neighbouring leaves, so
a large group is spread over many tasks, and a proof's upper part, which whole
blocks share, joins the rows last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ordering import RANGE, ranged, running_sums
from quarry.session import new_run_dir
from quarry.sources.sinks import replace_table

FANOUT = 3
LEVELS = 6


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hex. Each value counts as its length in bytes, a colon
    and its text, or as ``-`` where it is NULL, so no two rows are spelled alike."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns]), 256)


def merkle_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows``, which have a digest ``leaf``, with their place in the manifest.

    Adds ``subroot`` (of the row's group), ``root`` and ``path``: for each
    level from the leaf up the digests ``left`` and ``right`` of the row among
    the children of its parent, joined. In a group, rows ascend by ``order``,
    NULL first, and rows with the same value by ``leaf``; groups ascend by
    name, NULL first. Repeated rows are leaves of their own. A table without
    rows has no manifest. Other columns stay, but for earlier ones of these names.
    """
    spark = rows.sparkSession
    # The prefix keeps the order of names, and NULL comes before all of them.
    named = rows.drop("subroot", "root", "path").withColumn(
        "__tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")))
    folder = new_run_dir(spark, "manifest")
    leaves = _placed(replace_table(named, f"{folder}/leaves"), ["__tree"], [F.col(order), F.col("leaf")])
    return _climb(leaves, _groups, folder).drop("__tree")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; equals the manifest's
    root only where the leaf is the one that the manifest was made of."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _placed(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows with their ``__place`` in their tree, from 0, and its number of leaves."""
    placed = running_sums(ranged(rows, keys, order), keys, order, {"__place": F.lit(1)})
    return placed.withColumnRenamed("__place_total", "__size").drop(RANGE)


def _groups(tops: DataFrame) -> DataFrame:
    """Path and root of each group's subroot."""
    named = tops.select(F.col("__tree").alias("__group"), F.lit("").alias("__tree"), "leaf")
    end = [F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("leaf").alias("root")]
    placed = _placed(named, ["__tree"], [F.col("__group")])
    upper = _climb(placed, lambda top: top.select("__tree", F.col("leaf").alias("subroot"), *end),
                   new_run_dir(tops.sparkSession, "manifest"))
    return upper.select(F.col("__group").alias("__tree"), F.col("leaf").alias("subroot"), "root", "path")


def _climb(nodes: DataFrame, above, folder: str, step: int = 0) -> DataFrame:
    """``nodes`` with ``path``, ``subroot`` and ``root``.

    ``above`` gives these for the tops of the trees, once each tree is down to
    one node.
    """
    climbed = _block_paths(nodes)
    tops = replace_table(climbed.groupBy("__tree", "__block").agg(
        F.max("__top").alias("leaf"), F.max("__left").alias("__size")), f"{folder}/level{step}")
    if tops.where("__size > 1").isEmpty():
        upper = above(tops).withColumn("__block", F.lit(0).cast("long"))
    else:
        upper = _climb(tops.withColumnRenamed("__block", "__place"), above, folder, step + 1)
        upper = upper.withColumnRenamed("__place", "__block")
    upper = replace_table(upper.select("__tree", "__block", F.col("path").alias("__upper"), "subroot", "root"),
                          f"{folder}/upper{step}")
    return (climbed.join(upper, ["__tree", "__block"])
            .withColumn("path", F.concat("__path", "__upper"))
            .drop("__block", "__top", "__left", "__path", "__upper", "__size"))


def _block_paths(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``__block``, the digest at its ``__top``, the number of
    blocks ``__left`` in the tree and the ``__path`` up to there."""
    parents = [f"__p{k}" for k in range(1, LEVELS + 1)]
    rows = nodes.withColumns({p: F.expr(f"__place div {FANOUT ** (k + 1)}") for k, p in enumerate(parents)})
    rows = rows.withColumnRenamed(parents[-1], "__block").repartition("__tree", "__block")
    places = ["__place", *parents[:-1], "__block"]
    rows = rows.withColumns({"__top": F.col("leaf"), "__left": F.col("__size")})
    for k in range(LEVELS):
        # Keys go from the block down, so that one sort serves all levels.
        family = Window.partitionBy("__tree", *reversed(places[k + 1:]))
        slot, grows = F.col(places[k]) % FANOUT, F.col("__left") > 1
        rows = rows.withColumns({f"__s{s}": F.coalesce(F.max(F.when(slot == s, F.col("__top"))).over(family), F.lit(""))
                                 for s in range(FANOUT)})
        others = [[F.when(own(slot, s), F.col(f"__s{s}")).otherwise("") for s in range(FANOUT)]
                  for own in (lambda a, s: a > s, lambda a, s: a < s)]
        rows = rows.withColumns({
            f"__step{k}": F.when(grows, F.struct(F.concat(*others[0]).alias("left"), F.concat(*others[1]).alias("right"))),
            "__top": F.when(grows, F.sha2(F.concat(*[f"__s{s}" for s in range(FANOUT)]), 256)).otherwise(F.col("__top")),
            "__left": F.ceil(F.col("__left") / FANOUT)})
    steps = [f"__step{k}" for k in range(LEVELS)]
    return (rows.withColumn("__path", F.array_compact(F.array(*steps)))
            .drop(*steps, *places[:-1][1:], *[f"__s{s}" for s in range(FANOUT)]))
