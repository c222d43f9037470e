"""Broker topics as Structured Streaming sources and sinks.

With a Kafka connector on the classpath the real broker is used
(``format="kafka"``). Where there is none, a folder of Parquet files with
Kafka's record columns (``key, value, topic, partition, offset, timestamp``)
stands in for the topic: the file source replays every existing file first,
which is reading from the earliest offset, and the checkpoint records which
files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp_ntz")


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", topic: str | None = None,
               options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic records, starting at the earliest offset.

    ``fmt="kafka"`` reads the broker at ``source`` (bootstrap servers) for
    ``topic``; any file format reads the record files in the folder ``source``.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def as_text(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8; invalid bytes become U+FFFD."""
    def text(c: str):
        return F.make_valid_utf8(F.col(c).cast("string"))
    return records.select("topic", "partition", "offset", "timestamp",
                          text("key").alias("key"), text("value").alias("value"))


def as_records(values: DataFrame, topic: str, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Rows as broker records: UTF-8 bytes, a NULL key unless one is given."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return values.select(key.alias("key"), F.col(value_col).cast("binary").alias("value"),
                         F.lit(topic).alias("topic"))


def run_to_sink(stream: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
                options: dict[str, str] | None = None, available_now: bool = True):
    """Start ``stream`` into ``output`` with its progress in ``checkpoint``.

    The file sink commits each micro-batch in its own metadata log and the
    checkpoint records the source offsets, so a restarted query resumes
    where it stopped and no record is written twice. With ``available_now``
    the call returns once everything currently available is written.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if fmt == "kafka":
        writer = writer.format("kafka").option("kafka.bootstrap.servers", output)
    else:
        writer = writer.format(fmt).option("path", output)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
