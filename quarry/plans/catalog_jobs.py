"""Jobs over all tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.join_keys import join_keys
from quarry.sources.tables import read_table

TABLES = ["cust_profile_src", "cust_profile_trg", "segment_defs", "user_activity", "memory_store", "agent_turns",
          "json_docs", "audio_clips", "subtitle_cues", "scrape_results", "merchant_pages", "topic_messages",
          "segment_catalog"]


def dataset_join_keys(spark: SparkSession, tables_dir: str, tables: list[str] = TABLES) -> DataFrame:
    """How tables connect: the values that columns of different tables share."""
    return join_keys({name: read_table(spark, tables_dir, name) for name in tables})
