"""Streaming jobs. Tables of the folder stand in for arriving data: each is
read with the file stream source, so a job sees every row present now and,
run again with the same checkpoint, only rows added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.batches import read_batches
from quarry.sources.tables import read_table, table_path
from quarry.streaming import memory_sink, sessions, topics

TOPIC_TABLE = "topic_messages"
TURNS = "agent_turns"
STORE = "memory_store"
ACTIVITY = "user_activity"
QUESTION_TOPIC = "test-topic"


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder read as a stream, with the schema of the stored table.

    The table is one file or a folder of files. A stream accepts a single file
    only through a pattern, so its name is given as one.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def stream_consume(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Topic records from the earliest offset as text, written to an output
    folder with offsets kept in a checkpoint."""
    run = run or new_run_dir(spark, "stream_consume")
    records = topics.as_text(table_stream(spark, tables_dir, TOPIC_TABLE))
    topics.run_to_sink(records, f"{run}/records", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/records")


def stream_produce(spark: SparkSession, tables_dir: str, run: str | None = None, fmt: str = "parquet",
                   broker: str | None = None) -> DataFrame:
    """Each new chat question published as a keyless record to ``test-topic``.

    With ``fmt="kafka"`` the records go to the broker at ``broker``; otherwise
    a folder of record files stands in for the topic.
    """
    run = run or new_run_dir(spark, "stream_produce")
    questions = table_stream(spark, tables_dir, TURNS).where(F.col("step_no") == 1)
    records = topics.as_records(questions, QUESTION_TOPIC, value_col="user_question")
    if fmt == "kafka":
        topics.run_to_sink(records, broker, f"{run}/checkpoint", fmt="kafka")
        return records
    topics.run_to_sink(records, f"{run}/topic", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/topic")


def stream_dedup_insert(spark: SparkSession, tables_dir: str, run: str | None = None, embedder=None) -> DataFrame:
    """Arriving chat messages stored into memory unless already stored for
    their session and user; unreadable records are quarantined.

    A second call with the same ``run`` folder goes on where the first stopped.
    """
    run = run or new_run_dir(spark, "stream_dedup_insert")
    store = f"{run}/memory_store"
    memory_sink.seed_store(read_table(spark, tables_dir, STORE), store)
    records = table_stream(spark, tables_dir, TOPIC_TABLE)
    memory_sink.run(records, store, f"{run}/quarantine", f"{run}/checkpoint", embedder=embedder)
    return memory_sink.inserted(spark, store).select("session_id", "user_id", "message", "timestamp")


def memory_vector_backfill(spark: SparkSession, tables_dir: str, embedder, run: str | None = None) -> DataFrame:
    """The memory store, arrived messages included, after every message without
    a vector got one from ``embedder`` (texts to vectors)."""
    run = run or new_run_dir(spark, "memory_vector_backfill")
    stream_dedup_insert(spark, tables_dir, run)
    memory_sink.fill_vectors(spark, f"{run}/memory_store", embedder)
    return read_batches(spark, f"{run}/memory_store").select(*memory_sink.INSERTED_COLUMNS)


def session_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                   lateness: str = "4 days", max_files_per_trigger: int | None = 1,
                   state_partitions: int | None = None) -> DataFrame:
    """Sessionize activity files arriving in ``source_dir``; closed sessions
    are appended to ``output``. Returns everything emitted so far. Files are
    taken ``max_files_per_trigger`` at a time, or all at once where that is None.

    ``state_partitions`` sets how many partitions hold the stream's state; it
    is fixed when the query first starts and kept in its checkpoint, so it
    should follow the expected number of active users, not the batch size.
    Events of one session are merged within each task before they are shuffled,
    so a very active user sends sessions and not events. The Spark session's own
    settings are restored once the query has started.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(source_dir)
    settings = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        topics.run_to_sink(sessions.closed_sessions(events, lateness), output, checkpoint)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    return spark.read.parquet(output)
