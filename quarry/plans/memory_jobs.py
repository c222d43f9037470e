"""Memory jobs over the semantic store (``memory_store``) and the routed chat
steps (``agent_turns``).

Jobs that save rows take the name or path of the ``target`` store and append to
it, so a later run builds on what earlier runs saved. A target that holds nothing
yet starts from the given store; without a target the run has a store of its own.
Results that later steps must not see change (such as inserted rows before
they are appended) are written and read back first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import memory as mem
from quarry.operators.vectors import nearest, vector_text
from quarry.session import new_run_dir, stored
from quarry.sources.sinks import append_table, read_if_stored, replace_table
from quarry.sources.tables import read_table

STORE = "memory_store"
TURNS = "agent_turns"


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE)


def turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TURNS)


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first step of each chat question: the turn recall and history are built for."""
    return turns(spark, tables_dir).where(F.col("step_no") == 1)


def memory_episode_log(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Two episode events per routed step, numbered per session, appended to the episode log.

    Numbers go on from those in ``log`` where it already holds events. Returns
    the appended rows.
    """
    events = mem.episode_log(turns(spark, tables_dir))
    held = read_if_stored(spark, log) if log else None
    if held is not None:
        events = mem.continue_log(events, held)
    events = stored(events)
    append_table(events, log or f"{new_run_dir(spark, 'memory_episode_log')}/episode_log")
    return events


def memory_last_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five episode events of each session, oldest first."""
    return mem.last_events(turns(spark, tables_dir), 5)


def chat_session_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat session in one row, for whoever takes it over."""
    return mem.session_digest(read_table(spark, tables_dir, TURNS))


def memory_exchange_log(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """One exchange per question with its final reply, appended to the exchange log."""
    rows = mem.exchanges(turns(spark, tables_dir))
    return append_table(rows, log or f"{new_run_dir(spark, 'memory_exchange_log')}/exchange_log")


def memory_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest stored messages of the question's session within Euclidean distance 0.25."""
    return mem.recall(questions(spark, tables_dir), store(spark, tables_dir))


def memory_recall_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored messages of each question's session, scored and flagged."""
    return mem.recall_scored(questions(spark, tables_dir), store(spark, tables_dir))


def memory_recall_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recall of ``memory_recall`` by cosine distance."""
    return mem.recall(questions(spark, tables_dir), store(spark, tables_dir), metric="cosine")


def memory_vector_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored vector as ``[a,b,...]`` text, with its length."""
    s = store(spark, tables_dir)
    return s.select("id", vector_text(F.col("embedding")).alias("vector_text"),
                    F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int").alias("dims"))


def _target_store(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """The rows of the store at ``target``, which starts from the given store."""
    held = read_if_stored(spark, target)
    return held if held is not None else append_table(store(spark, tables_dir).select(*mem.STORE_COLUMNS), target)


def memory_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every routed question appended to the store with a fresh id; returns the whole store."""
    target = target or f"{new_run_dir(spark, 'memory_append')}/memory_store"
    held = _target_store(spark, tables_dir, target)
    return append_table(stored(mem.append_all(turns(spark, tables_dir), held)), target)


def memory_dedup_insert(spark: SparkSession, tables_dir: str, target: str | None = None, embedder=None) -> DataFrame:
    """Questions not yet stored for their session and user, appended to the store.

    Returns the inserted rows. Running it again on the same ``target`` inserts
    nothing. With an ``embedder`` (texts to vectors) the inserted messages get
    their vectors from it instead of the question's own.
    """
    target = target or f"{new_run_dir(spark, 'memory_dedup_insert')}/memory_store"
    fresh = mem.dedup_insert(turns(spark, tables_dir), _target_store(spark, tables_dir, target))
    inserted = stored(mem.embed(fresh, embedder) if embedder else fresh)
    append_table(inserted, target)
    return inserted


def memory_store_compact(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The store without repeated saves, replacing the stored table.

    The stored table at ``target``, or the given store where nothing is stored
    there yet, is read, compacted into the checkpoint folder, then replaced by
    the compacted rows; a table cannot be overwritten while it is being read.
    A storage path from outside this run is never deleted, so to replace an
    existing store in place, name it as a catalog table.
    """
    if target is None:
        target = f"{new_run_dir(spark, 'memory_store_compact')}/memory_store"
    held = read_if_stored(spark, target)
    return replace_table(stored(mem.compact_store(store(spark, tables_dir) if held is None else held)), target)


def memory_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalled messages and recent history for each chat question."""
    q = questions(spark, tables_dir)
    semantic = mem.semantic_blocks(q, store(spark, tables_dir))
    history = mem.history_blocks(q, mem.episode_log(turns(spark, tables_dir)))
    return history.join(semantic, "turn_id").select("turn_id", "session_id", "semantic_block", "episodic_trace")


def eda_search_docs(spark: SparkSession, tables_dir: str, k: int = 5, min_score: float = 0.75) -> DataFrame:
    """Closest stored documents across all sessions for each question, and
    whether any lies within the distance limit."""
    q = questions(spark, tables_dir).select(F.col("turn_id").alias("qid"),
                                            F.col("question_embedding").alias("vec"))
    docs = (store(spark, tables_dir).where(F.col("embedding").isNotNull())
            .select(F.col("id").alias("iid"), F.col("embedding").alias("vec")))
    top = nearest(q.where(F.col("vec").isNotNull()), docs, k, "l2")
    agg = top.groupBy("qid").agg(
        F.min("distance").alias("best_distance"),
        F.array_sort(F.collect_list(F.when(F.col("distance") <= 1 - min_score, F.struct("rank", "iid"))))
         .alias("_kept"))
    out = q.join(agg, "qid", "left").select(
        F.col("qid").alias("turn_id"),
        F.coalesce(F.transform("_kept", lambda x: x["iid"]), F.array().cast("array<bigint>")).alias("doc_ids"),
        "best_distance")
    return out.select("turn_id", "doc_ids", (F.size("doc_ids") > 0).alias("answered"), "best_distance")


def chat_turn_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The memory side of a chat batch.

    Recall and history are computed and stored against the state before the
    batch; then deduplicated questions are appended to the store, episode
    events to the episode log and exchanges to the exchange log. Returns
    each question's exchange with its recall and history blocks.
    """
    run = new_run_dir(spark, "chat_turn_memory")
    store_path = f"{run}/memory_store"
    t = turns(spark, tables_dir)
    q = t.where(F.col("step_no") == 1)
    before = _target_store(spark, tables_dir, store_path)
    context = replace_table(
        mem.history_blocks(q, mem.episode_log(t)).join(mem.semantic_blocks(q, before), "turn_id"),
        f"{run}/context")
    inserted = replace_table(mem.dedup_insert(t, before), f"{run}/inserted")
    exchange = replace_table(mem.exchanges(t), f"{run}/exchanges")
    append_table(inserted, store_path)
    append_table(mem.episode_log(t), f"{run}/episode_log")
    append_table(exchange, f"{run}/exchange_log")
    step_one = q.select("question_id", "turn_id")
    return (exchange.join(step_one, "question_id", "left").join(context.drop("session_id"), "turn_id", "left")
            .select("question_id", "session_id", "timestamp", "user_message", "agent_response",
                    "semantic_block", "episodic_trace"))


def _build_index(spark: SparkSession, tables_dir: str, run: str, n_lists: int = 100):
    from quarry.operators import ivf
    members, centroids = ivf.build_lists(ivf.unit_vectors(store(spark, tables_dir)), n_lists=n_lists)
    members = replace_table(members, f"{run}/list_members")
    replace_table(ivf.centroid_table(members), f"{run}/centroids")
    return members, centroids


def memory_vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 inverted lists of the vector index: each stored vector's list,
    its cosine to the list centroid, and the centroid. The centroids are also
    stored as their own table for search jobs."""
    members, _ = _build_index(spark, tables_dir, new_run_dir(spark, "memory_vector_clusters"))
    return members


def memory_ivf_search(spark: SparkSession, tables_dir: str, probes: int | None = None,
                      centroids_table: str | None = None, members_table: str | None = None) -> DataFrame:
    """Approximate cosine top-5 per question through the inverted lists.

    Reads stored lists when given, otherwise builds them first.
    """
    import numpy as np

    from quarry.operators import ivf
    if centroids_table and members_table:
        members = spark.read.parquet(members_table)
        rows = spark.read.parquet(centroids_table).orderBy("list_id").collect()
        centroids = np.array([r["centroid"] for r in rows], dtype=np.float64)
    else:
        members, centroids = _build_index(spark, tables_dir, new_run_dir(spark, "memory_ivf_search"))
    q = (questions(spark, tables_dir).where(F.col("question_embedding").isNotNull())
         .select(F.col("turn_id").alias("qid"), F.col("question_embedding").alias("vec"), "session_id"))
    items = (store(spark, tables_dir).where(F.col("embedding").isNotNull())
             .select(F.col("id").alias("iid"), F.col("embedding").alias("vec"), "session_id"))
    found = ivf.search(q, items, members, centroids, k=5, probes=probes or ivf.PROBES)
    return found.select(F.col("qid").alias("turn_id"), "rank", F.col("iid").alias("memory_id"), "similarity")
