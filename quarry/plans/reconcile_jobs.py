"""Reconciliation jobs over a folder of tables.

Each job reads the source and target copies of the customer profile, builds
one lazy plan (scan, per-key partial aggregate, one join, aggregate per
market) and stores its results under a fresh run folder in the shared
checkpoint area (or under the tables given).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import reconcile as rc
from quarry.plans.activity_jobs import distinct_events
from quarry.session import new_run_dir
from quarry.sources.sinks import drop_and_create, replace_table, write_csv_report, read_csv_report
from quarry.sources.tables import read_table

SOURCE = "cust_profile_src"
TARGET = "cust_profile_trg"
KEY = "cust_ref_id"
MARKET = "cust_mkt_cd"

REPORT_SCHEMA = rc.STATS_SCHEMA + ", count_alert double, zero_alert double, mean_alert double"


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, SOURCE), read_table(spark, tables_dir, TARGET)


def recon_report(spark: SparkSession, tables_dir: str, stats_table: str | None = None,
                 report_table: str | None = None) -> DataFrame:
    """Drift report between the source and target profiles.

    Writes the statistics without alerts as an intermediate table, then the
    final report with alerts, replacing any earlier contents of both.
    Raises ``NoSharedColumnError`` when no column is shared.
    """
    src, trg = _sides(spark, tables_dir)
    specs = rc.specs_by_type(src, trg)
    run = None
    if stats_table is None or report_table is None:
        run = new_run_dir(spark, "recon_report")
    stats = rc.column_stats(src, trg, KEY, KEY, MARKET, specs)
    stored = replace_table(stats, stats_table or f"{run}/recon_stats")
    return replace_table(rc.drift_alerts(stored), report_table or f"{run}/recon_report")


def recon_report_zero_fill(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The single-task revision: same statistics, zero-filled count and zero
    alerts, written as one CSV report with a header row."""
    src, trg = _sides(spark, tables_dir)
    stats = rc.column_stats(src, trg, KEY, KEY, MARKET, rc.specs_by_type(src, trg))
    path = csv_path or f"{new_run_dir(spark, 'recon_report_zero_fill')}/report_csv"
    write_csv_report(rc.drift_alerts(stats, zero_fill=True), path)
    return read_csv_report(spark, path, REPORT_SCHEMA)


def recon_report_by_name(spark: SparkSession, tables_dir: str, result_table: str | None = None) -> DataFrame:
    """Variant that matches columns by name alone and guesses their class from the name.

    Numeric values are read as doubles from numbers or numeric text. The
    result table is dropped and recreated.
    """
    src, trg = _sides(spark, tables_dir)
    stats = rc.column_stats(src, trg, KEY, KEY, MARKET, rc.specs_by_name(src, trg), parse_text=True)
    target = result_table or f"{new_run_dir(spark, 'recon_report_by_name')}/recon_by_name"
    return drop_and_create(stats, target)


def recon_match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns that the target has with the same name and type."""
    src, trg = _sides(spark, tables_dir)
    return rc.match_columns(spark, src, trg)


def recon_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the keys of both sides pair up, one row per side."""
    src, trg = _sides(spark, tables_dir)
    return rc.key_coverage(src.select(KEY), trg.select(KEY), KEY, KEY)


def recon_repair(spark: SparkSession, tables_dir: str, corrected_table: str | None = None) -> DataFrame:
    """What to insert, delete or correct in the target, one row per customer.

    Also writes the corrected target, which has each source key once. Run on
    that table, the job finds nothing to change.
    """
    run = new_run_dir(spark, "recon_repair")
    compared = replace_table(rc.compare_rows(*_sides(spark, tables_dir), KEY, "last_upd_ts"), f"{run}/compared")
    replace_table(compared.where("corrected is not null").select("corrected.*"), corrected_table or f"{run}/corrected")
    return compared.where("action is not null").select(KEY, "action", "target_rows", "changed")


HOURS = 7 * 24


def hour_of_week(at: Column) -> Column:
    """0 for the first hour of Monday to 167 for the last one of Sunday."""
    return F.weekday(at) * 24 + F.hour(at)


def recon_feature_skew(spark: SparkSession, tables_dir: str, report_table: str | None = None) -> DataFrame:
    """Drift between user features built by event time and by arrival time.

    For each hour of the week a user has the number of events and the largest
    payment, in whole units. Events that arrive in another hour than they
    happened make the two versions differ. The features stay in long form, one
    row per user and hour, so their number does not widen the plan.
    """
    events = distinct_events(spark, tables_dir).select(
        "user_id", F.when(F.lower("event_type") == "payment", F.floor("amount")).alias("amount"),
        F.explode(F.array(F.struct(F.lit("src").alias("side"), hour_of_week(F.col("ts")).alias("hour")),
                          F.struct(F.lit("trg").alias("side"), hour_of_week(F.col("ingest_ts")).alias("hour")))).alias("at"))
    sides = ["src", "trg"]
    hourly = replace_table(events.groupBy("user_id", F.col("at.hour").alias("hour")).agg(*[
        c for s in sides for c in (F.count_if(F.col("at.side") == s).alias(f"events_{s}"),
                                   F.max(F.when(F.col("at.side") == s, F.col("amount"))).alias(f"top_{s}"))]),
        f"{new_run_dir(spark, 'recon_feature_skew')}/hourly")
    features = {"events": F.lit(0), "top": F.lit(None).cast("int")}

    def named(feature: str, **columns: Column) -> Column:
        return F.struct(F.format_string(f"{feature}_%03d", F.col("hour")).alias("variable"),
                        *[c.alias(name) for name, c in columns.items()])

    pairs = hourly.select(F.inline(F.array(*[
        named(f, **{s: F.col(f"{f}_{s}") for s in sides}) for f in features])))
    variables = spark.range(HOURS).withColumnRenamed("id", "hour").select(
        F.inline(F.array(*[named(f, absent=absent) for f, absent in features.items()])))
    stats = rc.long_stats(pairs, variables, hourly.select("user_id").distinct().count())
    return replace_table(rc.drift_alerts(stats), report_table or f"{new_run_dir(spark, 'recon_feature_skew')}/report")
