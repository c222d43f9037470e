"""Arriving chat messages stored into semantic memory without duplicates.

Each micro-batch is handled by ``foreachBatch``:

1. values are checked: valid UTF-8 JSON objects with text ``session_id`` and
   ``message``; anything else goes to the quarantine with its partition,
   offset and raw value;
2. messages are keyed by session, user (``anonymous`` when missing) and the
   message trimmed of Unicode white space, keeping the first record in
   (timestamp, partition, offset) order;
3. keys already in the store are dropped by an anti join; the rest get new
   ids and are written as a batch of the store.

The store is a table of batches (``quarry.sources.batches``); the rows it
starts from are batch -1. A batch only reads earlier ones, and a finished batch
is not written again, so one replayed after a failure inserts nothing twice,
also where the broken attempt had already written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_unicode
from quarry.operators.memory import ANONYMOUS, KEYS, embed, unseen
from quarry.sources.batches import finished_batches, read_batches, write_batch

INSERTED_COLUMNS = ["id", "session_id", "user_id", "message", "embedding", "timestamp"]


def _text_field(v, name: str):
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Records with parsed fields and a validity flag."""
    text = F.col("value").cast("string")
    v = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    parsed = records.select("partition", "offset", "timestamp", "value", v.alias("v"))
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    session = _text_field(F.col("v"), "session_id")
    message = _text_field(F.col("v"), "message")
    user = F.try_variant_get(F.col("v"), "$.user_id", "string")
    return parsed.select(
        "partition", "offset", "timestamp", "value",
        (is_object & session.isNotNull() & message.isNotNull()).alias("valid"),
        session.alias("session_id"), F.coalesce(user, F.lit(ANONYMOUS)).alias("user_id"),
        strip_unicode(message).alias("message"))


def new_messages(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """First record per key among valid records, minus keys already stored
    (looked up as in ``quarry.operators.memory.unseen``)."""
    first = (parsed.where("valid").groupBy(*KEYS)
             .agg(F.min_by("timestamp", F.struct("timestamp", "partition", "offset")).alias("timestamp")))
    return unseen(first, stored)


def batch_writer(store: str, quarantine: str, embedder=None):
    """The ``foreachBatch`` function for a store folder and a quarantine folder.

    New messages get vectors from ``embedder`` (texts to vectors) where one is
    given, so that recall finds them; otherwise their vectors are NULL.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = finished_batches(spark, store)
        if batch_id in done:
            return
        parsed = parse_messages(batch).persist()
        if batch_id not in finished_batches(spark, quarantine):
            write_batch(parsed.where(~F.col("valid")).select("partition", "offset", "value"), quarantine, batch_id)
        stored = read_batches(spark, store, [b for b in done if b < batch_id])
        fresh = new_messages(parsed, stored)
        top = stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        rows = fresh.select((top + 1 + F.monotonically_increasing_id()).alias("id"), "session_id", "user_id",
                            "message", F.lit(None).cast("array<float>").alias("embedding"), "timestamp")
        write_batch(embed(rows, embedder) if embedder else rows, store, batch_id)
        parsed.unpersist()
    return write


def seed_store(store_rows: DataFrame, store: str) -> None:
    """Write the rows the store starts from, unless an earlier run has done so."""
    if -1 not in finished_batches(store_rows.sparkSession, store):
        write_batch(store_rows.select(*INSERTED_COLUMNS), store, -1)


def fill_vectors(spark: SparkSession, store: str, embedder) -> list[int]:
    """Give every stored message without a vector one from ``embedder``.

    Only these messages are embedded, and only batches that hold one are
    written again; rows with a vector stay as they are. Empty messages keep
    NULL. Returns the batches that changed: none where nothing was missing.
    """
    missing = F.col("embedding").isNull() & (F.length("message") > 0)
    touched = [r.batch_id for r in read_batches(spark, store).where(missing).select("batch_id").distinct().collect()]
    for batch_id in sorted(touched):
        rows = read_batches(spark, store, [batch_id]).select(*INSERTED_COLUMNS)
        kept = rows.where(~F.coalesce(missing, F.lit(False)))
        write_batch(kept.unionByName(embed(rows.where(missing), embedder)), store, batch_id)
    return touched


def run(records: DataFrame, store: str, quarantine: str, checkpoint: str, available_now: bool = True, embedder=None):
    """Start the insert stream; returns the streaming query."""
    writer = (records.writeStream.foreachBatch(batch_writer(store, quarantine, embedder))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def inserted(spark: SparkSession, store: str) -> DataFrame:
    """Rows the stream added to the store."""
    return read_batches(spark, store).where("batch_id >= 0").drop("batch_id")
