import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators.churn import fit_churn, histories, score_churn, user_days
from quarry.plans.activity_jobs import churn_scores
from quarry.session import new_run_dir

CUTOFF = dt.date(2026, 6, 1)


def test_scores_tell_leavers_from_stayers(spark, data_root):
    rows = churn_scores(spark, f"{data_root}/sf0.1").withColumn("label", F.col("churned").cast("double"))
    assert rows.count() >= 1000 and rows.where("score is null or score < 0 or score > 1").count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(rows) > 0.65


def test_later_events_and_copies_change_no_score(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/user_activity.parquet")
    scores = []
    for version in (events, events.where("ts < '2026-06-01'").union(events.where("event_id % 3 = 0 and ts < '2026-06-01'"))):
        days = user_days(version.repartition(5))
        model = fit_churn(days, CUTOFF, f"{new_run_dir(spark, 'test')}/model")
        scores.append({r.user_id: r.score for r in score_churn(days, CUTOFF, model).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_labels_and_features_at_a_cutoff(spark):
    times = {"a": ["2026-05-31 23:59:59", "2026-05-01 00:00:00", "2026-06-30 23:59:59"], "b": ["2026-05-20 00:00:00"],
             "c": ["2026-06-01 00:00:00"], "d": ["2026-03-01 00:00:00", "2026-07-01 00:00:00"]}
    events = spark.createDataFrame([(i, u, t) for u, ts in times.items() for i, t in enumerate(ts, ord(u) * 10)],
                                   "event_id long, user_id string, ts string").withColumn("ts", F.to_timestamp_ntz("ts"))
    found = {r.user_id: r for r in histories(user_days(events), [CUTOFF]).select(
        "user_id", "churned", *[F.round(F.expm1(c)).cast("int").alias(c) for c in ("last", "first", "days_30", "events_60")]).collect()}
    assert {u: tuple(r)[1:] for u, r in found.items()} == {
        "a": (False, 1, 31, 1, 2), "b": (True, 12, 12, 1, 1), "d": (True, 92, 92, 0, 0)}


def test_without_earlier_events(spark):
    events = spark.createDataFrame([], "event_id long, user_id string, ts timestamp_ntz")
    assert fit_churn(user_days(events), CUTOFF, "unused") is None
    assert score_churn(user_days(events), CUTOFF, None).count() == 0
