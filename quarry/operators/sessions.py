"""Sessions over event streams: a session continues while the gap between a
user's consecutive events is at most the timeout (30 minutes by default).

Plan shape: events are ordered within (user, hour) partitions, never within
a whole user, so one very active user does not end up in a single task.
Delivered copies of an event (same ``event_id``) sort next to each other in
that order and are removed there instead of in a separate shuffle on the
event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.numbering import DEFAULT_BUCKET, time_bucket
from quarry.session import stored

DEFAULT_GAP = "30 minutes"


def _gap_exceeded(ts: Column, prev_ts: Column, gap: str) -> Column:
    return prev_ts.isNull() | (ts > prev_ts + F.expr(f"INTERVAL {gap}"))


def sessionize(events: DataFrame, user: str = "user_id", ts: str = "ts", event_id: str = "event_id",
               gap: str = DEFAULT_GAP, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Number each user's sessions from 1, in event-time order (``ts`` then ``event_id``).

    An event continues the session when it comes at most ``gap`` after the
    previous event (exactly ``gap`` continues); later events open the next
    session. Copies of an event id are kept once. All input columns are kept,
    plus ``session_no``.

    The previous event and the running session count are found per (user,
    time bucket), so a user with a very large share of all events is spread
    over many tasks. What crosses a bucket edge comes from a per-(user,
    bucket) summary: the last event time of the previous bucket, and how many
    sessions opened in earlier buckets.
    """
    cols = events.columns
    b = events.select("*", time_bucket(F.col(ts), bucket).alias("_bucket"))
    local = Window.partitionBy(user, "_bucket").orderBy(F.col(ts), F.col(event_id))
    last = b.groupBy(user, "_bucket").agg(F.max(ts).alias("_last"))
    edges = last.select(user, "_bucket",
                        F.lag("_last").over(Window.partitionBy(user).orderBy("_bucket")).alias("_prev_last"))
    with_prev = (b.select("*", F.lag(ts).over(local).alias("_lag_ts"), F.lag(event_id).over(local).alias("_lag_id"))
                 .join(edges, [user, "_bucket"]))
    prev_ts = F.coalesce(F.col("_lag_ts"), F.col("_prev_last"))
    flagged = with_prev.select(
        *cols, "_bucket",
        F.when(_gap_exceeded(F.col(ts), prev_ts, gap), 1).otherwise(0).alias("_opens"),
        (F.col("_lag_id").isNotNull() & (F.col("_lag_id") == F.col(event_id))).alias("_copy"))
    # Two consumers read the flagged events (per-bucket counts and the final
    # numbering); they are stored once rather than sorted twice.
    distinct = stored(flagged.where(~F.col("_copy")))
    opened = distinct.groupBy(user, "_bucket").agg(F.sum("_opens").alias("_o"))
    earlier = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = opened.select(user, "_bucket", F.coalesce(F.sum("_o").over(earlier), F.lit(0)).alias("_offset"))
    running = F.sum("_opens").over(local.rowsBetween(Window.unboundedPreceding, 0))
    return (distinct.select("*", running.alias("_run")).join(offsets, [user, "_bucket"])
            .select(*cols, (F.col("_offset") + F.col("_run")).cast("int").alias("session_no")))


def session_summary(sessions: DataFrame, user: str = "user_id", ts: str = "ts",
                    event_type: str = "event_type") -> DataFrame:
    """One row per user session: first and last event time, length in seconds,
    number of events and of payment events."""
    return (sessions.groupBy(user, "session_no")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.lower(F.col(event_type)) == "payment", 1)).alias("payments"))
            .select(user, "session_no", "session_start", "session_end",
                    (F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / 1e6)
                    .alias("duration_s"),
                    "events", "payments"))
