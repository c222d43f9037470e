"""Conversation memory: the semantic store of chat messages with vectors, the
episodic log of routed chat steps, and the text blocks built from both.

Semantic store rows are ``id, session_id, user_id, message, embedding,
timestamp``. Routed chat steps (``agent_turns``) carry the question, the
route chosen by the planner and the route's text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_unicode
from quarry.operators.numbering import row_numbers, time_bucket
from quarry.operators.vectors import nearest

ANONYMOUS = "anonymous"
PLOT_PLACEHOLDER = "[ENCODED_PLOT_HERE]"
STORE_COLUMNS = ["id", "session_id", "user_id", "message", "embedding", "timestamp"]


def routed_reply(route: Column) -> Column:
    """The text a route selects: the answer on FINISH, the question on QUESTION,
    the task on any other route (routes compare exactly)."""
    return (F.when(route == "FINISH", F.col("answer"))
            .when(route == "QUESTION", F.col("question"))
            .otherwise(F.col("task")))


# ---------------------------------------------------------------- episodes

def episode_events(turns: DataFrame) -> DataFrame:
    """Two events per routed step: the user's question, then the route's reply.

    Columns ``session_id, asked_at, step_no, turn_id, ord, role, message``;
    ``ord`` orders the two events of one step (user first).
    """
    return turns.select(
        "session_id", "asked_at", "step_no", "turn_id",
        F.inline(F.array(
            F.struct(F.lit(0).alias("ord"), F.lit("user").alias("role"), F.col("user_question").alias("message")),
            F.struct(F.lit(1).alias("ord"), F.lit("metaagent").alias("role"),
                     routed_reply(F.col("next_route")).alias("message")))))


def _event_order(descending: bool = False) -> list[Column]:
    cols = ["asked_at", "step_no", "turn_id", "ord"]
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def episode_log(turns: DataFrame) -> DataFrame:
    """Episode events numbered per session from 1 (``seq``), in order of
    ``asked_at``, ``step_no``, ``turn_id``, user event first.

    Numbers are assigned per (session, hour of ``asked_at``) plus the count
    of the session's earlier hours, so a very long session is not numbered
    in a single task.
    """
    numbered = row_numbers(episode_events(turns), ["session_id"], _event_order(),
                           time_bucket(F.col("asked_at")), "_seq")
    return numbered.select("session_id", F.col("_seq").cast("bigint").alias("seq"), "role", "message", "turn_id")


def continue_log(events: DataFrame, log: DataFrame) -> DataFrame:
    """``events`` with ``seq`` counted on from each session's last number in the stored ``log``."""
    last = log.groupBy(F.col("session_id").alias("_session")).agg(F.max("seq").alias("_last"))
    return (events.join(last, events["session_id"].eqNullSafe(last["_session"]), "left")
            .withColumn("seq", F.col("seq") + F.coalesce("_last", F.lit(0)))
            .select(*events.columns))


def last_events(turns: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` episode events of each session, numbered ``pos`` from the oldest.

    ``seq`` is derived without numbering whole sessions: it is the session's
    event count minus the event's rank from the end, plus one. The count is a
    partial aggregate and the rank from the end is a per-session top-n, which
    Spark limits inside each task before the shuffle, so a very long session
    never has to be gathered in one place.
    """
    events = episode_events(turns)
    counts = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("_total"))
    w_desc = Window.partitionBy("session_id").orderBy(*_event_order(descending=True))
    tail = events.select("*", F.row_number().over(w_desc).alias("_from_end")).where(F.col("_from_end") <= n)
    with_seq = tail.join(counts, "session_id").select(
        "session_id", (F.col("_total") - F.col("_from_end") + 1).cast("bigint").alias("seq"), "role", "message")
    w_pos = Window.partitionBy("session_id").orderBy("seq")
    return with_seq.select("session_id", F.row_number().over(w_pos).cast("int").alias("pos"), "seq", "role", "message")


def session_digest(turns: DataFrame, n: int = 5) -> DataFrame:
    """One row per session: how many questions it had and how they ended, its
    first and last time, and the last ``n`` messages of the user and the agent.

    A question ends as its last step (by ``step_no``, ``asked_at``,
    ``turn_id``) is routed: ``FINISH`` answers it, ``QUESTION`` asks back, any
    other route leaves it unfinished. Messages are limited to ``n`` per session
    and role inside each task, before they are shuffled.
    """
    last = F.max_by("next_route", F.struct("step_no", "asked_at", "turn_id"))
    route = F.col("route")
    ends = (turns.groupBy("session_id", "question_id")
            .agg(last.alias("route"), F.min("asked_at").alias("first_at"), F.max("asked_at").alias("last_at"))
            .groupBy("session_id").agg(
                F.count(F.lit(1)).alias("questions"), F.count_if(route == "FINISH").alias("answered"),
                F.count_if(route == "QUESTION").alias("asked_back"),
                F.count_if(~F.coalesce(route.isin("FINISH", "QUESTION"), F.lit(False))).alias("unfinished"),
                F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    recent = Window.partitionBy("session_id", "role").orderBy(*_event_order(descending=True))
    tail = episode_events(turns).withColumn("_from_end", F.row_number().over(recent)).where(F.col("_from_end") <= n)

    def messages(role: str) -> Column:
        # Structs keep NULL messages in the list.
        said = F.collect_list(F.when(F.col("role") == role, F.struct((-F.col("_from_end")).alias("at"), "message")))
        return F.transform(F.array_sort(said), lambda m: m["message"])

    talk = tail.groupBy("session_id").agg(messages("user").alias("last_user"), messages("metaagent").alias("last_agent"))
    return ends.join(talk, "session_id")


def exchanges(turns: DataFrame) -> DataFrame:
    """One row per question: when it was asked, the question and the final reply.

    The first step (lowest ``step_no``) gives the time and question; the last
    step (highest ``step_no``, then latest ``asked_at``) gives the reply, with
    the plot placeholder replaced by the step's plot text (or removed).
    """
    first = F.struct("step_no", "asked_at", "turn_id")
    last = F.struct("step_no", "asked_at", "turn_id")
    reply = F.replace(routed_reply(F.col("next_route")), F.lit(PLOT_PLACEHOLDER),
                      F.coalesce(F.col("image_str"), F.lit("")))
    g = turns.groupBy("question_id").agg(
        F.min_by(F.struct("session_id", "asked_at", "user_question"), first).alias("f"),
        F.max_by(reply, last).alias("agent_response"))
    return g.select("question_id", F.col("f.session_id").alias("session_id"),
                    F.col("f.asked_at").alias("timestamp"), F.col("f.user_question").alias("user_message"),
                    "agent_response")


# ---------------------------------------------------------------- semantic store

def new_ids(df: DataFrame, store: DataFrame) -> Column:
    """Ids above every stored id, unique within the batch.

    ``monotonically_increasing_id`` is unique per row and fixed by the input
    partitioning; the store's largest id is a scalar subquery.
    """
    top = store.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return top + 1 + F.monotonically_increasing_id()


def questions_as_memories(turns: DataFrame) -> DataFrame:
    """Routed steps as store rows without ids: the question as given."""
    return turns.select("session_id", F.coalesce("user_id", F.lit(ANONYMOUS)).alias("user_id"),
                        F.col("user_question").alias("message"),
                        F.col("question_embedding").alias("embedding"), F.col("asked_at").alias("timestamp"))


def embed(rows: DataFrame, embedder, text_col: str = "message", out_col: str = "embedding") -> DataFrame:
    """Add vectors from ``embedder``, a function from a list of texts to a
    list of vectors, called once per Arrow batch on the executors."""
    from quarry.session import ship_package
    ship_package(rows.sparkSession)

    @F.pandas_udf("array<float>")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series(list(embedder(texts.tolist())))

    return rows.withColumn(out_col, vectors(F.col(text_col)))


def append_all(turns: DataFrame, store: DataFrame) -> DataFrame:
    """New store rows for every routed step, with no duplicate check."""
    rows = questions_as_memories(turns)
    return rows.select(new_ids(rows, store).alias("id"), *STORE_COLUMNS[1:])


def dedup_candidates(turns: DataFrame) -> DataFrame:
    """The first routed step (by ``asked_at``, ``step_no``, ``turn_id``) per
    session, user and trimmed question."""
    rows = turns.select("session_id", F.coalesce("user_id", F.lit(ANONYMOUS)).alias("user_id"),
                        strip_unicode(F.col("user_question")).alias("message"),
                        F.col("question_embedding").alias("embedding"), F.col("asked_at").alias("timestamp"),
                        "step_no", "turn_id")
    first = rows.groupBy("session_id", "user_id", "message").agg(
        F.min_by(F.struct("embedding", "timestamp"), F.struct("timestamp", "step_no", "turn_id")).alias("f"))
    return first.select("session_id", "user_id", "message", F.col("f.embedding").alias("embedding"),
                        F.col("f.timestamp").alias("timestamp"))


KEYS = ["session_id", "user_id", "message"]


def unseen(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Candidates whose (session, user, message) key is not in the store.

    The store grows without bound while a batch is usually small, so the store
    is first cut down to the batch's keys; Spark sends these to every executor
    where their size in bytes allows it and shuffles otherwise.
    """
    known = store.select(*KEYS).join(candidates.select(*KEYS), KEYS, "left_semi")
    return candidates.join(known, KEYS, "left_anti")


def dedup_insert(turns: DataFrame, store: DataFrame) -> DataFrame:
    """Rows to add to the store: questions whose session, user and trimmed text
    are not stored yet (stored text compared as stored), first occurrence only."""
    fresh = unseen(dedup_candidates(turns), store)
    return fresh.select(new_ids(fresh, store).alias("id"), *STORE_COLUMNS[1:])


def compact_store(store: DataFrame) -> DataFrame:
    """Keep the earliest row (smallest id) per session, user and trimmed message."""
    g = store.groupBy("session_id", "user_id", strip_unicode(F.col("message")).alias("_key")).agg(
        F.min_by(F.struct(*STORE_COLUMNS), F.col("id")).alias("r"))
    return g.select("r.*")


# ---------------------------------------------------------------- recall

def recall_candidates(questions: DataFrame, store: DataFrame, k: int = 5, metric: str = "l2") -> DataFrame:
    """The ``k`` nearest stored messages of the question's session:
    ``turn_id, rank, memory_id, message, distance``."""
    q = questions.select(F.col("turn_id").alias("qid"), F.col("question_embedding").alias("vec"), "session_id")
    it = store.select(F.col("id").alias("iid"), F.col("embedding").alias("vec"), "session_id")
    top = nearest(q, it, k, metric, group=["session_id"])
    messages = store.select(F.col("id").alias("iid"), "message")
    return (top.join(messages, "iid")
            .select(F.col("qid").alias("turn_id"), "rank", F.col("iid").alias("memory_id"), "message", "distance"))


def recall(questions: DataFrame, store: DataFrame, k: int = 5, min_score: float = 0.75,
           metric: str = "l2") -> DataFrame:
    """Recalled messages: the ``k`` nearest, kept when the distance is at most ``1 - min_score``."""
    return recall_candidates(questions, store, k, metric).where(F.col("distance") <= 1 - min_score)


def recall_scored(questions: DataFrame, store: DataFrame, k: int = 5, min_score: float = 0.75) -> DataFrame:
    """The ``k`` nearest with similarity ``1 - distance`` (0 when unknown) and a kept flag."""
    c = recall_candidates(questions, store, k)
    sim = F.coalesce(1 - F.col("distance"), F.lit(0.0))
    return c.select("turn_id", "rank", "memory_id", "message", sim.alias("similarity"),
                    (sim >= min_score).alias("kept"))


def semantic_blocks(questions: DataFrame, store: DataFrame, k: int = 5, min_score: float = 0.75) -> DataFrame:
    """Per question, the recalled messages in rank order joined by newlines ('None' when none)."""
    kept = recall(questions, store, k, min_score)
    blocks = kept.groupBy("turn_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "message"))),
                                 lambda x: F.coalesce(x["message"], F.lit("None"))), "\n").alias("semantic_block"))
    return (questions.select("turn_id").join(blocks, "turn_id", "left")
            .select("turn_id", F.coalesce("semantic_block", F.lit("None")).alias("semantic_block")))


def history_blocks(questions: DataFrame, log: DataFrame, n: int = 5) -> DataFrame:
    """Per question, the ``n`` episode events before its own user event,
    oldest first, as ``role: message`` lines ('None' when none).

    Sequence numbers are dense per session, so the events wanted are exactly
    ``seq - n .. seq - 1``: an equi-join on (session, seq), with no range join.
    """
    own = (log.where(F.col("role") == "user")
           .select("turn_id", "session_id", F.col("seq").alias("_own")))
    earlier = F.when(F.col("_own") > 1, F.sequence(F.greatest(F.col("_own") - n, F.lit(1)), F.col("_own") - 1))
    wanted = (questions.select("turn_id").join(own, "turn_id")
              .select("turn_id", "session_id", F.explode(earlier).alias("seq")))
    lines = (wanted.join(log.select("session_id", "seq", "role", "message"), ["session_id", "seq"])
             .select("turn_id", "seq", F.concat(F.col("role"), F.lit(": "),
                                                 F.coalesce(F.col("message"), F.lit("None"))).alias("line")))
    blocks = lines.groupBy("turn_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "line"))), lambda x: x["line"]),
                     "\n").alias("episodic_trace"))
    return (questions.select("turn_id", "session_id").join(blocks, "turn_id", "left")
            .select("turn_id", "session_id", F.coalesce("episodic_trace", F.lit("None")).alias("episodic_trace")))
