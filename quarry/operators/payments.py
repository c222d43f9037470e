"""What was known about a user when each payment was made: training data for
fraud models that holds nothing from later on.

A payment enters a user's history once it has happened and arrived, and leaves
a window of time when it gets too old. Both are changes to running sums, so all
windows come from one pass over a user's changes in order of time. The sums run
within (user, hour) and start from what earlier hours left, so one very active
user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.numbering import time_bucket
from quarry.session import stored

#: Amounts are summed as decimals, so that what leaves a window cancels exactly.
AMOUNT = "decimal(28,6)"
TICK = "INTERVAL '0.000001' SECOND"
SUMS = ["payments_1h", "payments_24h", "payments_30d", "declined_24h", "amount_30d", "amounts_30d"]


def _known() -> Column:
    """The first moment that has the payment in its past: happened before, and arrived."""
    return F.greatest("ingest_ts", F.col("ts") + F.expr(TICK))


def _changes() -> Column:
    """The question a payment asks at its time, and its changes to later sums."""
    ts = F.col("ts")
    known = _known()
    amount = F.col("amount").cast(AMOUNT)
    of_window = {1: {"payments_1h": F.lit(1)},
                 24: {"payments_24h": F.lit(1), "declined_24h": (F.col("txn_status") == "declined").cast("int")},
                 720: {"payments_30d": F.lit(1), "amount_30d": amount, "amounts_30d": amount.isNotNull().cast("int")}}
    payment = F.struct("event_id", "ts", "is_fraud", "merchant_category")

    def change(at: Column, sums: dict[str, Column], asks: bool = False, enters: bool = False) -> Column:
        return F.struct(
            at.alias("at"), F.lit(asks).alias("asks"), F.when(F.lit(asks), payment).alias("payment"),
            F.when(F.lit(enters), ts).alias("latest"),
            *[F.coalesce(sums.get(s, F.lit(0)), F.lit(0)).cast(AMOUNT if s == "amount_30d" else "long").alias(s) for s in SUMS])

    enter, leave = {}, []
    for hours, sums in of_window.items():
        last = ts + F.expr(f"INTERVAL {hours} HOURS")
        in_time = known <= last  # else it is too old for the window when it arrives
        enter |= {name: F.when(in_time, value) for name, value in sums.items()}
        leave.append(change(F.when(in_time, last + F.expr(TICK)), {name: -value for name, value in sums.items()}))
    return F.filter(F.array(change(ts, {}, asks=True), change(known, enter, enters=True), *leave),
                    lambda c: c["at"].isNotNull())


def history_features(payments: DataFrame) -> DataFrame:
    """One row for each payment with what was known about its user at its time.

    ``payments`` has one row per ``event_id`` with ``user_id``, ``ts``,
    ``ingest_ts``, ``amount``, ``txn_status``, ``merchant_category`` and
    ``is_fraud``. Another payment is known when it happened before and had
    arrived. Counts cover the last hour, day and 30 days, limits included;
    ``avg_amount_30d`` and ``since_last_s`` are NULL without a payment to take
    them from. ``new_category`` is true when no known payment, however old, has
    the same category; NULL is a category. Users and times are never NULL.
    """
    payments = stored(payments)
    changes = payments.select("user_id", F.inline(_changes())).withColumn("hour", time_bucket(F.col("at")))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("user_id", "hour").agg(F.max("latest").alias("latest"), *[F.sum(s).alias(s) for s in SUMS])
    before = hours.select("user_id", "hour", F.max("latest").over(earlier).alias("latest_before"),
                          *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in SUMS])
    # Changes at the very time of a question come first: limits are included.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("user_id", "hour", "asks", "payment", F.max("latest").over(so_far).alias("latest"),
                             *[F.sum(s).over(so_far).alias(s) for s in SUMS]).where("asks")
    first = payments.groupBy("user_id", "merchant_category").agg(
        F.min(_known()).alias("category_known"))
    rows = running.join(before, ["user_id", "hour"]).select(
        "user_id", "payment.*", F.greatest("latest", "latest_before").alias("latest"),
        *[(F.col(s) + F.col(f"{s}_before")).alias(s) for s in SUMS])
    same = (rows.user_id == first.user_id) & rows.merchant_category.eqNullSafe(first.merchant_category)
    return rows.join(first, same).select(
        "event_id", rows.user_id, "ts", "is_fraud", "payments_1h", "payments_24h", "payments_30d", "declined_24h",
        F.try_divide(F.col("amount_30d").cast("double"), F.col("amounts_30d")).alias("avg_amount_30d"),
        (F.expr("timestampdiff(MICROSECOND, latest, ts)") / 1e6).alias("since_last_s"),
        (F.col("category_known") > F.col("ts")).alias("new_category"))
