"""The risk that a user goes silent, learned from earlier periods.

A user's history up to a cut-off day gives the features; whether any event
follows within the horizon gives the label. The model learns from cut-offs at
least one horizon before the one to be scored, so nothing from that day on
can shape a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 30
WINDOWS = (7, 14, 30, 60)


def user_days(events: DataFrame) -> DataFrame:
    """Events of each user and day (``user_id``, ``day``, ``events``); copies of
    an ``event_id`` count once."""
    return (events.select("event_id", "user_id", F.to_date("ts").alias("day")).dropDuplicates(["event_id"])
            .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("events")))


def histories(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Features of every user at every cut-off before which the user had an event,
    and ``churned``: no event from the cut-off up to the end of the horizon."""
    at = days.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    ago = F.datediff("cutoff", "day")
    recent = at.withColumn("ago", ago).where(ago > -HORIZON)
    before = F.col("ago") > 0
    seen = recent.groupBy("user_id", "cutoff").agg(
        F.min(F.when(before, F.col("ago"))).alias("last"), F.max(F.when(before, F.col("ago"))).alias("first"),
        F.count_if(before).alias("days"), (F.count_if(~before) == 0).alias("churned"),
        *[c for w in WINDOWS for c in (F.count_if(before & (F.col("ago") <= w)).alias(f"days_{w}"),
                                       F.sum(F.when(before & (F.col("ago") <= w), F.col("events"))).alias(f"events_{w}"))])
    logs = {c: F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double"))
            for c in ["last", "first", "days", *[f"{kind}_{w}" for w in WINDOWS for kind in ("days", "events")]]}
    usual_gap = (F.col("first") - F.col("last")) / F.greatest(F.col("days") - 1, F.lit(1))
    return seen.where("last is not null").select(
        "user_id", "cutoff", "churned", F.log1p(F.col("last") / (usual_gap + 1)).alias("overdue"),
        *[value.alias(name) for name, value in logs.items()])


def fit_churn(days: DataFrame, cutoff: dt.date, path: str, periods: int = 2) -> PipelineModel | None:
    """Fit and save a model on up to ``periods`` cut-offs, one horizon apart, of
    which the last ends where ``cutoff`` begins. None without earlier events."""
    earlier = [cutoff - dt.timedelta(days=HORIZON * (i + 1)) for i in range(periods)]
    known = histories(days.where(F.col("day") < F.lit(cutoff)), earlier)
    train = known.withColumn("label", F.col("churned").cast("double"))
    if train.isEmpty():
        return None
    columns = [c for c in known.columns if c not in ("user_id", "cutoff", "churned")]
    stages = [VectorAssembler(inputCols=columns, outputCol="features"), LogisticRegression(regParam=0.01, tol=1e-7)]
    Pipeline(stages=stages).fit(train).write().save(path)
    return PipelineModel.load(path)


def score_churn(days: DataFrame, cutoff: dt.date, model: PipelineModel | None) -> DataFrame:
    """``user_id``, ``score`` (0 to 1, 0.5 without a model) and ``churned`` of
    every user with an event before the cut-off."""
    users = histories(days, [cutoff])
    if model is None:
        return users.select("user_id", F.lit(0.5).alias("score"), "churned")
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"), "churned")
