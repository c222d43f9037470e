"""JSON profiling jobs: uploaded JSON files and the JSON ``props`` column of
the activity stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import jsonprofile as jp
from quarry.plans.activity_jobs import activity
from quarry.session import new_run_dir
from quarry.sources.files import read_documents
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table

DOCUMENTS = "json_docs"


def walked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.walk_documents(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "body"))


def json_path_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each leaf path of each parseable document with the type found there."""
    return jp.path_types(walked_documents(spark, tables_dir))


def json_root_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root kind, record count and first three records of each parseable document."""
    return jp.root_summary(walked_documents(spark, tables_dir))


def json_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: records, sorted paths, nesting flag, or the reason it cannot be profiled."""
    return jp.profile_report(walked_documents(spark, tables_dir))


def json_structural_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths missing from some documents or carrying several types.

    The path rows are stored once and read back, so the documents are walked
    a single time although two aggregates read the rows.
    """
    stored = replace_table(json_path_types(spark, tables_dir),
                           f"{new_run_dir(spark, 'json_structural_issues')}/path_types")
    return jp.structural_issues(stored)


def activity_props_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths, counts and types of the activity ``props`` JSON per event type."""
    events = (activity(spark, tables_dir).select("event_id", "event_type", "props")
              .dropDuplicates(["event_id"])
              .select(F.lower("event_type").alias("event_type"), "props"))
    return jp.props_structure(events)


def json_dataset_onboard(spark: SparkSession, folder: str, glob: str = "*.json", doc_id: Column | None = None,
                         run: str | None = None) -> DataFrame:
    """How completely the records of uploaded JSON files are filled, field by field.

    Every file of ``folder`` is read whole; ``doc_id`` derives its id from
    ``file_name``, otherwise it is a hash of the path. Stores under ``run`` the
    ``records``, this report as ``fields``, and ``rejected``: files without a
    row in it, with the reason.
    """
    run = run or new_run_dir(spark, "json_dataset_onboard")
    files = read_documents(spark, folder, glob)
    split = replace_table(jp.split_records(files.withColumn("doc_id", doc_id) if doc_id is not None else files),
                          f"{run}/records")
    fields = replace_table(jp.completeness(split), f"{run}/fields")
    without = split.where("pos = 0").join(fields.select("doc_id"), "doc_id", "left_anti")
    replace_table(without.select("doc_id", F.coalesce("error", F.lit("no fields")).alias("reason")), f"{run}/rejected")
    return fields
