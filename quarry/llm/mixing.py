"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents fall into classes of
nearly equal length, and each class into a number of copies: as many whole
copies as every document can have, and a sample of fixed size that gets one
more. The sample holds the documents whose random odds, divided by their odds
of inclusion, are lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import ranged, running_sums
from quarry.session import new_run_dir
from quarry.sources.sinks import replace_table

WORD = r"[^\x20\x09-\x0D]+"

#: Classes for each doubling of the length: lengths in one differ by 9 % at most.
CLASSES_PER_DOUBLING = 8


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    The mix has as many words as all documents together. Sources, in the order
    of their names with NULL last, weigh ``weights`` in turn and share them by
    weight, but none gets more than ``max_copies`` times its own words; the
    others share the excess.

    Returns one row for each row of ``documents`` (``doc_id``, ``source``,
    ``text``): ``doc_id``, ``size`` in words, ``source_size``, ``target`` (its
    source's) and ``taken``, which is ``size`` times 0 to ``max_copies``. NULL
    and empty texts have no words and nothing is taken from them. The same
    rows give the same result; repeated rows are drawn one by one.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    # The prefix keeps the order of names, and NULL comes after all of them.
    rows = replace_table(documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit(">")).alias("source"), size.alias("size"),
        F.floor(F.log2(F.greatest(size, F.lit(1))) * CLASSES_PER_DOUBLING).cast("int").alias("class"),
        draw.alias("draw")), f"{new_run_dir(spark, 'mixing')}/sizes")
    classes = rows.groupBy("source", "class").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.reverse(F.array_sort(F.collect_list(F.struct("class", "docs", "words")))).alias("classes"))
    plan = (_with_targets(sources, weights, max_copies)
            .select("source", "source_size", "target", F.inline(_copies(max_copies)))
            .withColumn("whole", F.floor(F.col("copies") / F.col("docs")))
            .withColumn("more", F.col("copies") - F.col("whole") * F.col("docs")))
    keys = ["source", "class"]
    pareto = _odds(F.col("draw")) / _odds(F.col("more") / F.col("docs"))
    placed = running_sums(ranged(rows, keys, [F.col("draw"), F.col("doc_id")]), keys, [pareto, F.col("doc_id")],
                          {"rank": F.lit(1)}, plan)
    copies = F.col("whole") + (F.col("rank") < F.col("more")).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def _odds(chance: Column) -> Column:
    return F.nullif(chance, F.lit(0.0)) / (1 - chance)


def _with_targets(sources: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """``sources`` with their ``target``: shares by weight, raised for the others
    as long as any source's share is above its limit."""
    place = running_sums(ranged(sources, [], [F.col("source")]), [], [F.col("source")], {"place": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_copies)
    weighed = replace_table(place.withColumn("weight", weight),
                            f"{new_run_dir(sources.sparkSession, 'mixing')}/sources")
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = limit < share * F.col("weight")
        now = weighed.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            return weighed.withColumn("target", F.least(limit, share * F.col("weight")))
        full, share = now[0], (words - (now[1] or 0.0)) / now[2]


def _copies(max_copies: int) -> Column:
    """Copies that each class of a source gives, longest documents first.

    Every class gets its share of the words still missing, rounded up or down
    at random, but so that the shorter documents can make up for the rest.
    """
    def give(state: Column, c: Column) -> Column:
        missing, rest, mean = state["missing"], state["rest"] - c["words"], c["words"] / c["docs"]
        wish = c["docs"] * missing / state["rest"]
        chance = F.pmod(F.xxhash64("source", c["class"]), F.lit(1000)) / 1000
        copies = F.least(F.greatest(F.floor(wish + chance), F.ceil((missing - max_copies * rest) / mean)),
                         F.round(missing / mean))
        copies = F.when(c["words"] > 0, F.greatest(F.least(copies, max_copies * c["docs"]), F.lit(0))).otherwise(0)
        copies = copies.cast("long")
        given = F.struct(c["class"].alias("class"), c["docs"].alias("docs"), copies.alias("copies"))
        return F.struct((missing - copies * mean).alias("missing"), rest.alias("rest"),
                        F.concat(state["given"], F.array(given)).alias("given"))

    start = F.struct(F.col("target").alias("missing"), F.col("source_size").alias("rest"),
                     F.array().cast("array<struct<class:int,docs:bigint,copies:bigint>>").alias("given"))
    return F.aggregate("classes", start, give, lambda state: state["given"])
