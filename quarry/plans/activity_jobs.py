"""Jobs over the raw user activity stream: sessions and dataset insights.

The stream is delivered at least once, so rows repeating an ``event_id`` are
copies and count once. Where a job only needs payments, the filter runs
before de-duplication (copies are exact, so this is equivalent) and is
pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import churn, insights, payments, sessions
from quarry.operators.memory import embed
from quarry.session import new_run_dir
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table

ACTIVITY = "user_activity"

#: Events that a task of the exact profile removes copies from and counts, about.
EVENTS_PER_TASK = 250_000


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACTIVITY)


def distinct_events(spark: SparkSession, tables_dir: str, per_task: int | None = None) -> DataFrame:
    """Activity with delivered copies removed (one row per ``event_id``).

    With ``per_task``, a task gets about that many events at most: larger tables
    are dealt to more tasks.
    """
    events = activity(spark, tables_dir)
    if per_task:
        tasks = max(spark.sparkContext.defaultParallelism, -(-events.count() // per_task))
        events = events.repartition(tasks, "event_id")
    return events.dropDuplicates(["event_id"])


def payment_events(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Payment events (event type compared lower-cased), one row per ``event_id``."""
    cols = list(dict.fromkeys(["event_id"] + columns))
    return (activity(spark, tables_dir)
            .where(F.lower(F.col("event_type")) == "payment")
            .select(*cols).dropDuplicates(["event_id"]))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event with its user's session number (30-minute gap rule)."""
    events = activity(spark, tables_dir).select("event_id", "user_id", "ts")
    return sessions.sessionize(events).select("event_id", "user_id", "ts", "session_no")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user session with start, end, length and event counts."""
    events = activity(spark, tables_dir).select("event_id", "user_id", "ts", "event_type")
    return sessions.session_summary(sessions.sessionize(events))


def eda_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every activity column."""
    return insights.profile(distinct_events(spark, tables_dir, EVENTS_PER_TASK))


def eda_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile with approximate distinct counts and quartiles."""
    return insights.profile_approx(distinct_events(spark, tables_dir))


def eda_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of payment amount by transaction status within each merchant category."""
    pay = payment_events(spark, tables_dir, ["merchant_category", "txn_status", "amount"])
    return insights.contribution(pay, "merchant_category", "txn_status", "amount")


def eda_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, row shares and lift between cross-border use and verification result."""
    pay = payment_events(spark, tables_dir, ["cross_border", "verification"])
    return insights.association(pay, "cross_border", "verification")


INSIGHT_DIMENSIONS = ["merchant_category", "currency", "txn_status", "verification", "device", "cross_border"]


def eda_top_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dimension values whose mean payment amount deviates most, by z-score."""
    pay = payment_events(spark, tables_dir, INSIGHT_DIMENSIONS + ["amount"])
    return insights.top_insights(pay, INSIGHT_DIMENSIONS, "amount", k=10)


def eda_datadocs(spark: SparkSession, tables_dir: str, embedder: Callable[[list[str]], list],
                 target: str | None = None) -> DataFrame:
    """What profile, breakdowns and top insights say about the activity, as
    documents with vectors for questions to search. Replaces earlier documents.

    ``embedder`` turns a list of texts into a list of vectors.
    """
    docs = [
        eda_profile(spark, tables_dir).select(
            F.lit("profile").alias("kind"), F.array("column_name").alias("subject"), F.col("summary").alias("text")),
        insights.described(eda_contribution(spark, tables_dir), "contribution", ["merchant_category", "txn_status"],
                           "Payments in merchant category %s with status %s: %s payments, total amount %s, "
                           "share of the category's amount %s", ["events", "total", "share"]),
        insights.described(eda_association(spark, tables_dir), "association", ["cross_border", "verification"],
                           "Payments with cross-border use %s and verification %s: %s payments, share %s of that "
                           "cross-border use, lift %s", ["n_ab", "row_share", "lift"]),
        insights.described(eda_top_insights(spark, tables_dir), "insight", ["dimension", "value"],
                           "Payments whose %s is %s stand out: %s payments, mean amount %s, z-score %s",
                           ["n", "group_mean", "z"])]
    return replace_table(embed(reduce(DataFrame.unionAll, docs), embedder, "text"),
                         target or f"{new_run_dir(spark, 'eda_datadocs')}/documents")


def churn_scores(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2026, 6, 1),
                 model_path: str | None = None) -> DataFrame:
    """Every user's risk of no event in the 30 days from the cut-off on, and
    whether that came true. The model, learned from earlier periods, is saved."""
    run = new_run_dir(spark, "churn_scores")
    days = replace_table(churn.user_days(activity(spark, tables_dir)), f"{run}/user_days")
    return churn.score_churn(days, cutoff, churn.fit_churn(days, cutoff, model_path or f"{run}/model"))


def payment_decline_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily decline rate by merchant category and cross-border flag, with the
    days that depart from the four weeks before."""
    groups = ["merchant_category", "cross_border"]
    pay = payment_events(spark, tables_dir, ["ts", "txn_status", *groups]).where("txn_status is not null")
    days = insights.rate_monitor(pay.withColumn("day", F.to_date("ts")), "day", groups, F.col("txn_status") == "declined")
    return days.select("day", *groups, F.col("events").alias("payments"), F.col("hits").alias("declined"),
                       F.col("rate").alias("decline_rate"), F.col("base_events").alias("base_payments"), "base_rate",
                       "z", "unusual")


def payment_history_features(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Training table for payment fraud models: what was known about the user
    when each payment was made. Replaces the table's earlier contents."""
    pay = payment_events(spark, tables_dir, ["user_id", "ts", "ingest_ts", "amount", "txn_status", "merchant_category",
                                             "is_fraud"])
    return replace_table(payments.history_features(pay),
                         target or f"{new_run_dir(spark, 'payment_history_features')}/features")


def payment_fraud_hypotheses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The ten combinations of payment attributes whose fraud rate simpler
    combinations explain least, stored as a table."""
    attributes = ["merchant_category", "cross_border", "verification", "currency", "device"]
    pay = payment_events(spark, tables_dir, ["is_fraud", *attributes]).where("is_fraud is not null")
    found = insights.surprising_rates(pay, attributes, F.col("is_fraud") == 1)
    return replace_table(found.select("rank", "conditions", F.col("events").alias("payments"), F.col("hits").alias("frauds"),
                                      F.col("rate").alias("fraud_rate"), "expected_rate", "z"),
                         target or f"{new_run_dir(spark, 'payment_fraud_hypotheses')}/hypotheses")
