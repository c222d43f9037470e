"""Sessions over an arriving event stream.

Event time drives the sessions, not arrival: ``withWatermark`` bounds how
late an event may arrive, delivered copies are dropped by (event id, event
time) within the watermark, and ``session_window`` with a 30-minute gap
merges events whose gap is at most 30 minutes. In append mode a session is
emitted once, after the watermark passes its end, and is never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sessions import DEFAULT_GAP


def closed_sessions(events: DataFrame, lateness: str = "4 days", gap: str = DEFAULT_GAP,
                    user: str = "user_id", ts: str = "ts", event_id: str = "event_id") -> DataFrame:
    """A streaming DataFrame of closed sessions: ``user_id, session_start, session_end, events``.

    The watermark needs a zoned timestamp, so event time is read as a UTC
    ``timestamp`` and reported back without a zone.
    """
    e = (events.select(F.col(user).alias("user_id"), F.col(event_id).alias("event_id"),
                       F.col(ts).cast("timestamp").alias("_t"))
         .withWatermark("_t", lateness)
         .dropDuplicates(["event_id", "_t"]))
    g = e.groupBy("user_id", F.session_window("_t", gap).alias("w")).agg(
        F.min("_t").alias("s"), F.max("_t").alias("e"), F.count(F.lit(1)).alias("events"))
    return g.select("user_id", F.col("s").cast("timestamp_ntz").alias("session_start"),
                    F.col("e").cast("timestamp_ntz").alias("session_end"), "events")
