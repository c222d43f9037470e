"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _stars(links: DataFrame, toward_larger: bool) -> DataFrame:
    """Reattach each node's neighbours to the smallest node around it: the
    larger neighbours, or else the smaller ones and the node itself."""
    if toward_larger:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    else:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    joined = around.join(least, "node")
    if toward_larger:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.least("least", "node").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns).

    ``component`` is the smallest id reachable over links. Each round moves
    neighbours to a smaller centre and stores the links, until only stars are
    left and nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Links with a NULL end and links of a node to itself are
    ignored.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while True:
        links = stored(_stars(_stars(links, True), False))
        now = links.select(mark).first()[0]
        if now == before:
            break
        before = now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
