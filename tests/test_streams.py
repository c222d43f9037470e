import datetime as dt

from quarry.plans import stream_jobs
from quarry.session import new_run_dir
from quarry.streaming import memory_sink, sessions, topics

T0 = dt.datetime(2026, 1, 1)
STORE_SCHEMA = "id bigint, session_id string, user_id string, message string, embedding array<float>, timestamp timestamp_ntz"


def records(spark, rows):
    return spark.createDataFrame(rows, topics.RECORD_SCHEMA)


def test_consume_resumes_without_loss_or_repeat(spark):
    run = new_run_dir(spark, "test_consume")
    src = f"{run}/topic"
    # Made-up broker records, including invalid UTF-8 and a NULL key.
    records(spark, [(b"s1", b'{"m": 1}', "t", 0, 0, T0), (None, b"bad \xff", "t", 1, 0, T0)]).write.parquet(src)
    stream = topics.as_text(topics.read_topic(spark, src))
    topics.run_to_sink(stream, f"{run}/out", f"{run}/ckpt")
    records(spark, [(b"s1", b'{"m": 1}', "t", 0, 1, T0)]).write.mode("append").parquet(src)
    stream = topics.as_text(topics.read_topic(spark, src))
    topics.run_to_sink(stream, f"{run}/out", f"{run}/ckpt")
    got = sorted((r.partition, r.offset, r.key, r.value) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [(0, 0, "s1", '{"m": 1}'), (0, 1, "s1", '{"m": 1}'), (1, 0, None, "bad �")]


def test_consume_reads_a_table_of_several_files(spark):
    run = new_run_dir(spark, "test_consume_folder")
    # Made-up broker records.
    sent = records(spark, [(None, b"a", "t", 0, i, T0) for i in range(4)])
    sent.repartition(2).write.parquet(f"{run}/topic_messages.parquet")
    assert sorted(r.offset for r in stream_jobs.stream_consume(spark, run).collect()) == [0, 1, 2, 3]


def test_produce_reads_a_table_of_several_files(spark):
    run = new_run_dir(spark, "test_produce_folder")
    # Made-up chat questions; a second step repeats its question.
    turns = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (1, "b")], "step_no int, user_question string")
    turns.repartition(2).write.parquet(f"{run}/agent_turns.parquet")
    got = stream_jobs.stream_produce(spark, run).collect()
    assert sorted((r.key, bytes(r.value), r.topic) for r in got) == [
        (None, b"a", "test-topic"), (None, b"b", "test-topic"), (None, b"b", "test-topic")]


def test_dedup_insert_job_resumes(spark, sf_tiny):
    run = new_run_dir(spark, "test_dedup_resume")
    first, second = (sorted(map(tuple, stream_jobs.stream_dedup_insert(spark, sf_tiny, run, lambda texts: [[1.0]] * len(texts))
                                .collect()), key=repr) for _ in range(2))
    assert first and first == second
    assert memory_sink.inserted(spark, f"{run}/memory_store").where("embedding is null").count() == 0


def test_stream_sessions_close_and_match_batch(spark):
    run = new_run_dir(spark, "test_stream_sessions")
    src = f"{run}/events"
    schema = "event_id bigint, user_id string, ts timestamp_ntz"
    rows = [(1, "u", T0), (2, "u", T0 + dt.timedelta(minutes=30)), (2, "u", T0 + dt.timedelta(minutes=30)),
            (3, "u", T0 + dt.timedelta(minutes=60, microseconds=1))]
    spark.createDataFrame(rows, schema).write.parquet(src)
    out, ckpt = f"{run}/out", f"{run}/ckpt"
    topics.run_to_sink(sessions.closed_sessions(spark.readStream.schema(schema).parquet(src), "1 hour"), out, ckpt)
    spark.createDataFrame([(9, "v", T0 + dt.timedelta(days=2))], schema).write.mode("append").parquet(src)
    topics.run_to_sink(sessions.closed_sessions(spark.readStream.schema(schema).parquet(src), "1 hour"), out, ckpt)
    got = sorted((r.user_id, r.session_start, r.events) for r in spark.read.parquet(out).collect())
    assert got == [("u", T0, 2), ("u", T0 + dt.timedelta(minutes=60, microseconds=1), 1)]
