"""Subtitle cues: splitting long cues, clock-time formatting, lyric context and
SRT documents.

Cues are ``clip_id, seq, start_s, end_s, text`` with ``seq`` the position in
the clip from 0. Everything here is a built-in expression or a window over a
clip's cues; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_unicode, words

MAX_WORDS = 7
MIN_SECONDS = 3.0
CHUNK_WORDS = 5


def split_cues(cues: DataFrame, max_words: int = MAX_WORDS, min_seconds: float = MIN_SECONDS,
               chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Split cues with more than ``max_words`` words lasting more than
    ``min_seconds`` into chunks of ``chunk_words`` words that share the cue's
    time span equally. Other cues pass unchanged (white space kept).

    Repeated (clip_id, seq) rows count once. Output ``seq`` renumbers the
    clip's cues from 0; ``src_seq`` keeps the original position.
    """
    c = cues.dropDuplicates(["clip_id", "seq"]).select("*", words(F.col("text")).alias("_words"))
    w = F.col("_words")
    n = F.size(w)
    d = F.col("end_s") - F.col("start_s")
    m = F.ceil(n / chunk_words)
    t = d / m
    split = F.col("text").isNotNull() & (n > max_words) & (d > min_seconds)
    pieces = F.transform(F.sequence(F.lit(0), (m - 1).cast("int")), lambda j: F.struct(
        j.alias("part"),
        (F.col("start_s") + j * t).alias("start_s"),
        (F.col("start_s") + (j + 1) * t).alias("end_s"),
        F.array_join(F.slice(w, j * chunk_words + 1, chunk_words), " ").alias("text")))
    whole = F.array(F.struct(F.lit(0).alias("part"), F.col("start_s"), F.col("end_s"), F.col("text")))
    exploded = c.select("clip_id", F.col("seq").alias("src_seq"),
                        F.inline(F.when(split, pieces).otherwise(whole)))
    order = Window.partitionBy("clip_id").orderBy("src_seq", "part")
    return exploded.select("clip_id", (F.row_number().over(order) - 1).cast("int").alias("seq"),
                           "src_seq", "start_s", "end_s", "text")


def srt_time(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS,mmm``; milliseconds truncated, hours not wrapped."""
    h = F.floor(seconds / 3600)
    m = F.floor((seconds % 3600) / 60)
    s = seconds % 60
    ms = ((s - F.floor(s)) * 1000).cast("long")
    return F.format_string("%02d:%02d:%02d,%03d", h, m, F.floor(s), ms)


def timestamps(split: DataFrame) -> DataFrame:
    return split.select("clip_id", "seq", srt_time(F.col("start_s")).alias("start_srt"),
                        srt_time(F.col("end_s")).alias("end_srt"))


def context(split: DataFrame) -> DataFrame:
    """Previous / Current / Next text block for each cue (a NULL text is written None)."""
    w = Window.partitionBy("clip_id").orderBy("seq")
    text = F.coalesce(F.col("text"), F.lit("None"))

    def side(label: str, exists: Column, value: Column) -> Column:
        return F.when(exists, F.concat(F.lit(label), F.coalesce(value, F.lit("None")), F.lit("\n"))).otherwise("")

    prev_seq, next_seq = F.lag("seq").over(w), F.lead("seq").over(w)
    return split.select(
        "clip_id", "seq",
        F.concat(side("Previous: ", prev_seq.isNotNull(), F.lag("text").over(w)),
                 F.lit("Current: "), text, F.lit("\n"),
                 side("Next: ", next_seq.isNotNull(), F.lead("text").over(w))).alias("context"))


def srt_documents(split: DataFrame) -> DataFrame:
    """One SRT document per clip: numbered blocks of time range and text.

    A clip's document is the output row itself, so its cues are gathered
    into that row; a clip's cue count is bounded by its duration.
    """
    block = F.concat((F.col("seq") + 1).cast("string"), F.lit("\n"),
                     srt_time(F.col("start_s")), F.lit(" --> "), srt_time(F.col("end_s")), F.lit("\n"),
                     F.coalesce(F.col("text"), F.lit("None")), F.lit("\n\n"))
    g = split.select("clip_id", "seq", block.alias("block")).groupBy("clip_id").agg(
        F.count(F.lit(1)).cast("int").alias("cue_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "block"))), lambda x: x["block"]),
                     "").alias("srt"))
    return g.select("clip_id", "cue_count", "srt")


# Spans are joined within so many seconds first, then across these stretches,
# so a clip with very many cues is not joined in one task.
STRETCH_S = 600


def _islands(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (``from_s``, ``to_s``) of each key joined where they touch or overlap."""
    order = Window.partitionBy(*keys).orderBy("from_s", "to_s")
    reach = F.max("to_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("from_s") > reach).cast("int"), F.lit(1))
    return (spans.withColumn("_new", begins).withColumn("_island", F.sum("_new").over(order))
            .groupBy(*keys, "_island").agg(F.min("from_s").alias("from_s"), F.max("to_s").alias("to_s")).drop("_island"))


def coverage(clips: DataFrame, cues: DataFrame) -> DataFrame:
    """How well cues cover their clip's audio.

    ``clips`` has ``clip_id`` and ``duration_s`` (NULL where unknown), ``cues``
    ``clip_id, seq, start_s, end_s, text``; rows with one clip and ``seq`` are
    copies. Every clip found on either side gets a row. Cues with text cover the
    time from start to end within the audio, overlaps once; ``longest_gap_s`` is
    the longest stretch left, ``overrun_s`` how far the last cue ends after the
    audio. Without a duration these, and the share covered, are NULL.
    """
    cues = cues.dropDuplicates(["clip_id", "seq"]).withColumn(
        "_spoken", F.coalesce(F.length(strip_unicode("text")) > 0, F.lit(False)))
    counts = cues.groupBy("clip_id").agg(F.count(F.lit(1)).alias("cues"), F.count_if("_spoken").alias("spoken"),
                                         F.max("end_s").alias("last_end"))
    spans = (cues.where("_spoken and end_s > start_s").join(clips, "clip_id", "left")
             .select("clip_id", F.greatest("start_s", F.lit(0.0)).alias("from_s"), F.least("end_s", "duration_s").alias("to_s"))
             .where("to_s > from_s").withColumn("_stretch", F.floor(F.col("from_s") / STRETCH_S)))
    islands = _islands(_islands(spans, ["clip_id", "_stretch"]).drop("_stretch"), ["clip_id"])
    earlier = F.lag("to_s", 1, 0.0).over(Window.partitionBy("clip_id").orderBy("from_s"))
    covered = (islands.withColumn("_gap", F.col("from_s") - earlier).groupBy("clip_id")
               .agg(F.sum(F.col("to_s") - F.col("from_s")).alias("_covered"), F.max("_gap").alias("_gap"),
                    F.max("to_s").alias("_covered_to")))
    zero, long = F.lit(0.0), F.col("duration_s")
    known = long.isNotNull()
    return (clips.join(counts, "clip_id", "full_outer").join(covered, "clip_id", "left")
            .withColumn("covered_s", F.coalesce("_covered", zero))
            .select("clip_id", "duration_s", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cues", "spoken")],
                    "covered_s", F.try_divide("covered_s", "duration_s").alias("coverage"),
                    F.when(known, F.greatest("_gap", long - F.coalesce("_covered_to", zero), zero)).alias("longest_gap_s"),
                    F.when(known, F.greatest(F.col("last_end") - long, zero)).alias("overrun_s")))
