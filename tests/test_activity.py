import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import insights, sessions
from quarry.plans import activity_jobs


def ts(h, m, s=0, us=0):
    return dt.datetime(2026, 1, 1, h, m, s, us)


def test_session_gap_is_inclusive_and_copies_count_once(spark):
    rows = [(1, "u", ts(0, 0)), (2, "u", ts(0, 30)), (2, "u", ts(0, 30)),
            (3, "u", ts(1, 0, 0, 1)), (4, "v", ts(0, 10))]
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, ts timestamp_ntz")
    got = {r.event_id: r.session_no for r in sessions.sessionize(df).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1}


def test_session_order_uses_event_time_not_arrival(spark):
    rows = [(10, "u", ts(2, 0)), (11, "u", ts(0, 0)), (12, "u", ts(0, 20))]
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, ts timestamp_ntz")
    got = {r.event_id: r.session_no for r in sessions.sessionize(df).collect()}
    assert got == {11: 1, 12: 1, 10: 2}


def test_session_summary_counts(spark):
    rows = [(1, "u", ts(0, 0), "login"), (2, "u", ts(0, 10), "PAYMENT"), (2, "u", ts(0, 10), "PAYMENT")]
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, ts timestamp_ntz, event_type string")
    r = sessions.session_summary(sessions.sessionize(df)).collect()[0]
    assert (r.events, r.payments, r.duration_s) == (2, 1, 600.0)


def nearest_rank(values, p):
    import math
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


@pytest.mark.parametrize("values", [[1, 2, 3, 4], [5], [3, 1, 2], [1, 1, 1, 2, 9, 9, 10, 4]])
def test_profile_quartiles_are_nearest_rank(spark, values):
    df = spark.createDataFrame([(v, str(v)) for v in values] + [(None, None)], "x bigint, t string")
    rows = {r.column_name: r for r in insights.profile(df).collect()}
    x = rows["x"]
    assert (x.q1, x.median, x.q3) == tuple(float(nearest_rank(values, p)) for p in (0.25, 0.5, 0.75))
    assert x.nulls == 1 and x.distinct_values == len(set(values))
    assert rows["t"].q1 is None and rows["t"].distinct_values == len(set(values))
    assert x.completeness == pytest.approx(len(values) / (len(values) + 1))


def test_profile_approx_is_close(spark):
    df = spark.range(0, 5000).select((F.col("id") % 1000).alias("x"))
    exact = insights.profile(df).collect()[0]
    approx = insights.profile_approx(df).collect()[0]
    assert abs(approx.distinct_values - exact.distinct_values) <= 0.05 * exact.distinct_values
    assert abs(approx.median - exact.median) <= 0.01 * 1000
    assert (approx.rows, approx.nulls, approx.mean) == (exact.rows, exact.nulls, exact.mean)


def test_contribution_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("a", None, None), (None, "x", 0.0)],
                               "o string, i string, m double")
    rows = insights.contribution(df, "o", "i", "m").collect()
    a = [r for r in rows if r.o == "a"]
    assert sum(r.share for r in a if r.share is not None) == pytest.approx(1.0)
    assert [r.share for r in rows if r.o is None] == [None]


def test_association_lift(spark):
    df = spark.createDataFrame([(True, "p"), (True, "p"), (False, "f"), (None, "p")], "a boolean, b string")
    rows = {(r.a, r.b): r for r in insights.association(df, "a", "b").collect()}
    assert rows[(True, "p")].lift == pytest.approx(2 * 4 / (2 * 3))
    assert rows[(None, "p")].row_share == 1.0


def test_bucketed_sessions_match_a_plain_window(spark):
    import random
    from pyspark.sql import Window
    rnd = random.Random(4)
    rows, eid = [], 0
    for user, n in (("hot", 400), ("a", 30), ("b", 5)):
        t = dt.datetime(2026, 1, 1)
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 10, 29, 30, 31, 59, 61, 200]),
                              microseconds=rnd.choice([0, 0, 1]))
            eid += 1
            rows.append((eid, user, t))
            if rnd.random() < 0.05:
                rows.append((eid, user, t))
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, ts timestamp_ntz")
    got = {r.event_id: r.session_no for r in sessions.sessionize(df).collect()}
    w = Window.partitionBy("user_id").orderBy("ts", "event_id")
    plain = (df.dropDuplicates(["event_id"])
             .select("*", F.lag("ts").over(w).alias("p"))
             .select("*", F.when(F.col("p").isNull() | (F.col("ts") > F.col("p") + F.expr("INTERVAL 30 minutes")), 1)
                     .otherwise(0).alias("o"))
             .select("event_id", F.sum("o").over(w).alias("s")))
    want = {r.event_id: r.s for r in plain.collect()}
    assert got == want


def test_row_numbers_match_row_number(spark):
    from pyspark.sql import Window
    from quarry.operators.numbering import row_numbers, time_bucket
    rows = [(k, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=7 * i), i % 3) for k in ("x", "y") for i in range(50)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, tie int")
    got = row_numbers(df, ["k"], [F.col("t"), F.col("tie")], time_bucket(F.col("t")), "n")
    w = Window.partitionBy("k").orderBy("t", "tie")
    want = df.select("*", F.row_number().over(w).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_bucketed_quantiles_match_brute_force(spark):
    import math
    import random
    rnd = random.Random(9)
    cols = {"spread": [rnd.uniform(-1e6, 1e6) for _ in range(3000)],
            "heavy": [7.0] * 2000 + [rnd.choice([1.0, 2.0, 9.0]) for _ in range(999)],
            "tiny": [3.5]}
    rows = [(c, v, 1) for c, vs in cols.items() for v in vs]
    counts = (spark.createDataFrame(rows, "column_name string, num double, n long")
              .groupBy("column_name", "num").agg(F.sum("n").alias("n")))
    wanted = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}
    got = {r.column_name: r for r in insights.nearest_rank_quantiles(counts, wanted, buckets=8, max_sorted=20).collect()}
    for c, vs in cols.items():
        s = sorted(vs)
        for name, (num, den) in wanted.items():
            assert got[c][name] == s[math.ceil(num * len(s) / den) - 1], (c, name)


def test_quantiles_sort_few_values_at_a_time(spark, monkeypatch):
    ranged = []
    monkeypatch.setattr(insights, "stored", lambda df: ranged.append(df.localCheckpoint()) or ranged[-1])
    counts = spark.range(10_000).selectExpr("'x' AS column_name", "CAST(id AS double) AS num", "1L AS n")
    found = insights.nearest_rank_quantiles(counts, {"median": (1, 2)}, buckets=2, max_sorted=1000).collect()
    assert [tuple(r) for r in found] == [("x", 4999.0)]
    sizes = [r["count"] for r in ranged[0].groupBy("_part").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 2000


def test_copies_of_events_are_removed_in_small_tasks(spark, sf_tiny):
    events = activity_jobs.distinct_events(spark, sf_tiny, per_task=20)
    sizes = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == activity_jobs.activity(spark, sf_tiny).select("event_id").distinct().count()
    assert max(sizes) < 60


def test_findings_become_documents_for_search(spark, sf_tiny):
    got = activity_jobs.eda_datadocs(spark, sf_tiny, lambda texts: [[float(len(t))] for t in texts]).collect()
    jobs = {"profile": activity_jobs.eda_profile, "contribution": activity_jobs.eda_contribution,
            "association": activity_jobs.eda_association, "insight": activity_jobs.eda_top_insights}
    counts = {kind: sum(r.kind == kind for r in got) for kind in jobs}
    assert counts == {kind: job(spark, sf_tiny).count() for kind, job in jobs.items()}
    assert len({(r.kind, tuple(r.subject)) for r in got}) == len(got)
    assert all(name in r.text for r in got for name in r.subject if name is not None)
    assert all(list(r.embedding) == [len(r.text)] for r in got)
    assert {r.subject[0] for r in got if r.kind == "association"} >= {"true", "false"}
