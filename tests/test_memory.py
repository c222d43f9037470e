import datetime as dt
import struct
import tempfile

import numpy as np
from pyspark.sql import functions as F
from quarry.operators import memory as mem
from quarry.plans import memory_jobs

T0 = dt.datetime(2026, 1, 1)
STORE_SCHEMA = "id bigint, session_id string, user_id string, message string, embedding array<float>, timestamp timestamp_ntz"
TURN_SCHEMA = ("turn_id bigint, question_id bigint, session_id string, user_id string, asked_at timestamp_ntz, "
               "step_no int, user_question string, question_embedding array<float>, next_route string, "
               "answer string, question string, task string, image_str string")


def turn(tid, qid, session, step, text, vec=None, route="FINISH", answer=None, question=None, task=None,
         image=None, user="u1", minutes=0):
    return (tid, qid, session, user, T0 + dt.timedelta(minutes=minutes), step, text, vec, route, answer,
            question, task, image)


def test_recall_boundaries(spark):
    store = spark.createDataFrame([
        (1, "s", "u", "same", [1.0, 0.0], T0), (2, "s", "u", "edge", [1.0, 0.25], T0),
        (3, "s", "u", "longer", [2.0, 0.0], T0), (4, "s", "u", "none", None, T0),
        (5, "other", "u", "elsewhere", [1.0, 0.0], T0)], STORE_SCHEMA)
    q = spark.createDataFrame([turn(10, 1, "s", 1, "q", [1.0, 0.0])], TURN_SCHEMA)
    kept = {r.memory_id: r.distance for r in mem.recall(q, store).collect()}
    assert kept == {1: 0.0, 2: 0.25}
    scored = {r.memory_id: (r.rank, r.similarity, r.kept) for r in mem.recall_scored(q, store).collect()}
    assert scored == {1: (1, 1.0, True), 2: (2, 0.75, True), 3: (3, 0.0, False), 4: (4, 0.0, False)}
    cos = {r.memory_id for r in mem.recall(q, store, metric="cosine").collect()}
    assert cos == {1, 2, 3}


def test_dedup_insert_trims_and_is_idempotent(spark):
    store = spark.createDataFrame([(1, "s", "u1", "stored", [0.0], T0)], STORE_SCHEMA)
    # Made-up chat questions with white-space and case variants.
    turns = spark.createDataFrame([
        turn(1, 1, "s", 1, "hi", minutes=1), turn(2, 2, "s", 1, " hi\n", minutes=2),
        turn(3, 3, "s", 1, "Hi", minutes=3), turn(4, 4, "s", 1, "　stored ", minutes=4),
        turn(5, 5, "s", 1, "hi", user=None, minutes=5)], TURN_SCHEMA)
    ins = mem.dedup_insert(turns, store).collect()
    got = sorted((r.user_id, r.message, r.timestamp) for r in ins)
    assert got == [("anonymous", "hi", T0 + dt.timedelta(minutes=5)),
                   ("u1", "Hi", T0 + dt.timedelta(minutes=3)), ("u1", "hi", T0 + dt.timedelta(minutes=1))]
    assert len({r.id for r in ins}) == 3 and min(r.id for r in ins) > 1
    after = store.unionByName(spark.createDataFrame(ins, STORE_SCHEMA))
    assert mem.dedup_insert(turns, after).count() == 0


def test_compact_keeps_earliest(spark):
    store = spark.createDataFrame([(3, "s", "u", "hi", None, T0), (2, "s", "u", " hi ", None, T0),
                                   (4, "s", "u", "Hi", None, T0), (5, "s", "v", "hi", None, T0)], STORE_SCHEMA)
    assert sorted((r.id, r.message) for r in mem.compact_store(store).collect()) == [(2, " hi "), (4, "Hi"), (5, "hi")]


def test_episode_log_last_n_and_history(spark):
    turns = spark.createDataFrame(
        [turn(i, 100 + i // 2, "s", 1 + i % 2, f"q{i}", route=r, answer="a", question="qq", task="t", minutes=i)
         for i, r in zip(range(4), ["retriever", "FINISH", "QUESTION", "coder"])], TURN_SCHEMA)
    log = mem.episode_log(turns).orderBy("seq").collect()
    assert [(r.seq, r.role, r.message) for r in log] == [
        (1, "user", "q0"), (2, "metaagent", "t"), (3, "user", "q1"), (4, "metaagent", "a"),
        (5, "user", "q2"), (6, "metaagent", "qq"), (7, "user", "q3"), (8, "metaagent", "t")]
    last = mem.last_events(turns, 5).orderBy("pos").collect()
    assert [(r.pos, r.seq) for r in last] == [(1, 4), (2, 5), (3, 6), (4, 7), (5, 8)]
    q = turns.where("step_no = 1")
    hist = {r.turn_id: r.episodic_trace for r in mem.history_blocks(q, mem.episode_log(turns)).collect()}
    assert hist[0] == "None"
    assert hist[2] == "user: q0\nmetaagent: t\nuser: q1\nmetaagent: a"


def test_exchange_fills_plot(spark):
    turns = spark.createDataFrame([
        turn(1, 7, "s", 1, "q", route="coder", task="t", minutes=0),
        turn(2, 7, "s", 2, "q", route="FINISH", answer="see [ENCODED_PLOT_HERE] and [ENCODED_PLOT_HERE]",
             image="IMG", minutes=1),
        turn(3, 8, "s", 2, "q2", route="FINISH", answer="x [ENCODED_PLOT_HERE]", minutes=5)], TURN_SCHEMA)
    rows = {r.question_id: r for r in mem.exchanges(turns).collect()}
    assert rows[7].agent_response == "see IMG and IMG" and rows[7].timestamp == T0
    assert rows[8].agent_response == "x " and rows[8].user_message == "q2"


def test_chat_batch_joins_exchange_with_context(spark):
    from pathlib import Path

    from quarry.session import new_run_dir
    folder = Path(new_run_dir(spark, "test_chat_batch"))
    # Made-up chat data: one stored message and a two-step question.
    spark.createDataFrame([(1, "s", "u1", "stored hi", [1.0, 0.0], T0)], STORE_SCHEMA) \
        .write.parquet(str(folder / "memory_store.parquet"))
    spark.createDataFrame([
        turn(10, 7, "s", 1, " hi ", [1.0, 0.1], route="coder", task="t", minutes=1),
        turn(11, 7, "s", 2, " hi ", [1.0, 0.1], route="FINISH", answer="done", minutes=2),
        turn(12, 8, "s", 2, "orphan", None, route="QUESTION", question="which?", minutes=3)], TURN_SCHEMA) \
        .write.parquet(str(folder / "agent_turns.parquet"))
    rows = {r.question_id: r for r in memory_jobs.chat_turn_memory(spark, str(folder)).collect()}
    assert rows[7].agent_response == "done" and rows[7].semantic_block == "stored hi"
    assert rows[7].episodic_trace == "None"
    assert rows[8].semantic_block is None and rows[8].agent_response == "which?"


def test_list_search_recall_against_exact(spark, sf_small):
    got = {(r.turn_id, r.memory_id): r.similarity for r in memory_jobs.memory_ivf_search(spark, sf_small).collect()}
    q = memory_jobs.questions(spark, sf_small).where(F.col("question_embedding").isNotNull())
    s = memory_jobs.store(spark, sf_small).where(F.col("embedding").isNotNull())
    exact = mem.recall_candidates(q, s, 5, "cosine").where(F.col("distance").isNotNull()).collect()
    want = {(r.turn_id, r.memory_id): 1 - r.distance for r in exact}
    hits = [k for k in want if k in got]
    assert len(hits) >= 0.9 * len(want)
    [largest] = s.groupBy("session_id").count().orderBy(F.desc("count")).limit(1).collect()
    asked = {r.turn_id for r in q.where(F.col("session_id") == largest.session_id).collect()}
    there = [k for k in want if k[0] in asked]
    assert there and sum(k in got for k in there) >= 0.9 * len(there)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in hits)


def test_vector_text_round_trips_on_the_store(spark, sf_small):
    texts = {r.id: (r.vector_text, r.dims) for r in memory_jobs.memory_vector_text(spark, sf_small).collect()}
    for r in memory_jobs.store(spark, sf_small).select("id", "embedding").collect():
        text, dims = texts[r.id]
        if r.embedding is None:
            assert text is None and dims is None
            continue
        back = np.array([float(x) for x in text[1:-1].split(",")], dtype=np.float32)
        assert dims == len(r.embedding) and np.array_equal(back, np.array(r.embedding, dtype=np.float32))


def test_dedup_insert_rerun_adds_nothing_on_the_tables(spark, sf_small):
    store = memory_jobs.store(spark, sf_small)
    turns = memory_jobs.turns(spark, sf_small)
    inserted = spark.createDataFrame(mem.dedup_insert(turns, store).collect(), store.schema)
    assert inserted.count() > 0
    ids = [r.id for r in inserted.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > store.agg(F.max("id")).first()[0]
    assert mem.dedup_insert(turns, store.unionByName(inserted)).count() == 0


def test_second_batch_of_episodes_continues_the_numbers(spark, tmp_path):
    turns = [turn(1, 1, "s", 1, "q1", answer="a1"), turn(2, 2, None, 1, "q2", answer="a2")]
    spark.createDataFrame(turns, TURN_SCHEMA).write.parquet(f"{tmp_path}/agent_turns.parquet")
    log = f"{tmp_path}/log"
    first, second = (sorted((r.session_id or "", r.seq) for r in
                            memory_jobs.memory_episode_log(spark, str(tmp_path), log).collect()) for _ in range(2))
    assert first == [("", 1), ("", 2), ("s", 1), ("s", 2)]
    assert second == [("", 3), ("", 4), ("s", 3), ("s", 4)]
    assert spark.read.parquet(log).count() == 8


def test_inserts_build_on_the_target_store(spark, tmp_path):
    spark.createDataFrame([(1, "s", "u1", "known", [1.0], T0)], STORE_SCHEMA).write.parquet(f"{tmp_path}/memory_store.parquet")
    # Made-up chat questions, one of them stored before.
    spark.createDataFrame([turn(1, 1, "s", 1, "known"), turn(2, 2, "s", 1, "longer question")], TURN_SCHEMA) \
        .write.parquet(f"{tmp_path}/agent_turns.parquet")
    target = f"{tmp_path}/target"
    first, second = (memory_jobs.memory_dedup_insert(spark, str(tmp_path), target, lambda texts: [[float(len(t))] for t in texts])
                     .collect() for _ in range(2))
    assert [(r.message, r.embedding) for r in first] == [("longer question", [15.0])] and second == []
    assert spark.read.parquet(target).count() == 2
    assert memory_jobs.memory_append(spark, str(tmp_path), target).count() == 4


def test_compacted_store_at_a_new_path(spark, sf_tiny):
    target = f"{tempfile.mkdtemp(prefix='run-')}/store"
    rows = memory_jobs.memory_store_compact(spark, sf_tiny, target)
    assert rows.count() == spark.read.parquet(target).count() > 0
