import pytest
from pyspark.sql import functions as F

from quarry.operators import reconcile as rc
from quarry.plans import reconcile_jobs as rj
from quarry.session import new_run_dir
from quarry.plans.oracles import oracle_sql
from tests.compare import rows_of_spark, rows_of_duckdb, first_difference

SRC_SCHEMA = "id bigint, market string, amt double, tier string"
TRG_SCHEMA = "id bigint, amt double, tier string"

# Hand-built sides: a zero, NULLs, a NULL market, a missing and an extra key.
SRC_ROWS = [(1, "US", 10.0, "a"), (2, "US", 0.0, None), (3, "FR", None, "b"),
            (4, None, -6.0, "c"), (5, "US", 7.0, "d")]
TRG_ROWS = [(1, 12.0, "a"), (2, None, "x"), (3, 0.0, "b"), (4, -2.0, None), (6, 1.0, "z")]


def small_report(spark, zero_fill=False):
    src = spark.createDataFrame(SRC_ROWS, SRC_SCHEMA)
    trg = spark.createDataFrame(TRG_ROWS, TRG_SCHEMA)
    stats = rc.column_stats(src, trg, "id", "id", "market", rc.specs_by_type(src, trg))
    return {(r.variable, r.mkt): r for r in rc.drift_alerts(stats, zero_fill).collect()}


def test_hand_derived_report(spark):
    rep = small_report(spark)
    assert set(rep) == {(v, m) for v in ("id", "amt", "tier") for m in ("US", "INTL")}
    amt_us = rep[("amt", "US")]
    assert (amt_us.tot_cnt, amt_us.src_count, amt_us.trg_count) == (2, 2, 1)
    assert (amt_us.src_zero_count, amt_us.trg_zero_count) == (1, 0)
    assert (amt_us.src_mean, amt_us.trg_mean) == (5.0, 12.0)
    assert amt_us.count_alert == pytest.approx(1 / 3)
    assert amt_us.zero_alert == 1.0
    assert amt_us.mean_alert == pytest.approx(7 / 17)
    amt_intl = rep[("amt", "INTL")]
    assert (amt_intl.src_mean, amt_intl.trg_mean) == (-6.0, -1.0)
    assert amt_intl.mean_alert == pytest.approx(-5 / 7)
    tier_us = rep[("tier", "US")]
    assert (tier_us.src_count, tier_us.trg_count, tier_us.src_zero_count, tier_us.src_mean) == (1, 2, None, None)
    assert rep[("id", "US")].zero_alert is None
    assert rep[("id", "INTL")].src_mean == 3.5


def test_zero_fill_alerts(spark):
    rep = small_report(spark, zero_fill=True)
    assert rep[("id", "US")].zero_alert == 0.0
    assert rep[("tier", "US")].zero_alert is None


def test_repeated_keys_multiply(spark):
    src = spark.createDataFrame([(1, "US", 1.0), (None, "US", 5.0)], "id bigint, market string, v double")
    trg = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, None), (None, 1.0)], "id bigint, v double")
    stats = rc.column_stats(src, trg, "id", "id", "market", rc.specs_by_type(src, trg)).collect()
    v = [r for r in stats if r.variable == "v"][0]
    assert (v.tot_cnt, v.src_count, v.trg_count, v.src_mean, v.trg_mean) == (3, 3, 2, 1.0, 3.0)


def test_no_shared_column_fails(spark):
    src = spark.createDataFrame([(1, "US")], "a bigint, market string")
    trg = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(rc.NoSharedColumnError):
        rc.column_stats(src, trg, "a", "a", "market", rc.specs_by_type(src, trg))


def test_self_reconciliation_has_no_drift(spark, sf_tiny):
    df = spark.read.parquet(f"{sf_tiny}/cust_profile_src.parquet")
    stats = rc.drift_alerts(rc.column_stats(df, df, "cust_ref_id", "cust_ref_id", "cust_mkt_cd",
                                            rc.specs_by_type(df, df)))
    bad = stats.where((F.col("count_alert") != 0) | (F.col("zero_alert") != 0) | (F.col("mean_alert") != 0))
    assert bad.count() == 0


def test_by_name_classes_and_parsing(spark):
    src = spark.createDataFrame([(1, "US", " 42 ", 1)], "cust_id bigint, m string, pref_val string, paid_flag bigint")
    trg = spark.createDataFrame([(1, "n/a", 0)], "cust_id bigint, pref_val string, paid_flag bigint")
    specs = {s.name: s.data_type for s in rc.specs_by_name(src, trg)}
    assert specs == {"cust_id": "NUMERIC", "pref_val": "NUMERIC", "paid_flag": "NUMERIC"}
    rows = {r.variable: r for r in rc.column_stats(src, trg, "cust_id", "cust_id", "m",
                                                    rc.specs_by_name(src, trg), parse_text=True).collect()}
    assert rows["pref_val"].src_mean == 42.0 and rows["pref_val"].trg_mean is None
    assert rows["pref_val"].trg_count == 1
    assert rows["paid_flag"].trg_zero_count == 1


def test_report_matches_sql(spark, sf_small):
    got = rows_of_spark(rj.recon_report(spark, sf_small))
    want = rows_of_duckdb(oracle_sql()["recon_report"], sf_small, ["cust_profile_src", "cust_profile_trg"])
    assert len(got) == len(want)
    assert got == want, first_difference(got, want)


def test_key_coverage(spark, sf_small):
    rows = {r.side: r for r in rj.recon_key_coverage(spark, sf_small).collect()}
    assert rows["src"].pairs == rows["trg"].pairs
    assert rows["src"].rows == spark.read.parquet(f"{sf_small}/cust_profile_src.parquet").count()


def test_match_columns_skip_type_changes(spark, sf_small):
    names = [r.column_name for r in rj.recon_match_columns(spark, sf_small).collect()]
    assert "txn_cnt" not in names and "open_dt" not in names and names[0] == "cust_ref_id"


def test_report_job_writes_stats_then_report(spark, sf_tiny):
    from quarry.session import new_run_dir
    run = new_run_dir(spark, "test_recon_tables")
    report = rj.recon_report(spark, sf_tiny, f"{run}/stats", f"{run}/report")
    stats = spark.read.parquet(f"{run}/stats")
    assert stats.count() == report.count() > 0
    assert "count_alert" not in stats.columns and "count_alert" in report.columns


def test_outside_paths_are_never_replaced(spark):
    import os
    import tempfile

    from quarry.sources.sinks import replace_table
    outside = tempfile.mkdtemp(prefix="quarry-outside-")
    keep = os.path.join(outside, "keep.txt")
    with open(keep, "w") as fh:
        fh.write("not ours")
    with pytest.raises(Exception):
        replace_table(spark.range(3), outside)
    assert open(keep).read() == "not ours"


def test_repair_of_hand_built_sides(spark):
    schema = "id bigint, amt double, tier string, n {}, at int, {}"
    src = spark.createDataFrame([(1, 1.0, None, 7, 1, "s"), (2, 2.0, "a", 8, 1, "s"), (3, None, "b", 9, 1, "s"),
                                 (4, 4.0, "c", 1, 1, "s"), (6, 6.0, "d", 2, 1, "s")], schema.format("int", "a string"))
    trg = spark.createDataFrame([(1, 1.0, None, "x", 5, "t"), (2, 2.0, "A", "x", 5, "t"), (3, None, "b", "x", 5, "t"),
                                 (3, None, "b", "y", 6, "u"), (4, 4.0, "c", "x", 5, "t"), (4, None, "c", "x", 5, "t"),
                                 (5, 5.0, "e", "x", 5, "t"), (None, 5.0, "e", "x", 5, "t")],
                                schema.format("string", "b string"))
    compared = rc.compare_rows(src, trg, "id", "at")
    found = {r.id: (r.action, r.target_rows, r.changed) for r in compared.where("action is not null").collect()}
    assert found == {2: ("update", 1, ["tier"]), 3: ("update", 2, []), 4: ("update", 2, ["amt"]), 5: ("delete", 1, []),
                     None: ("delete", 1, []), 6: ("insert", 0, [])}
    corrected = compared.where("corrected is not null").select("corrected.*")
    assert corrected.schema.simpleString() == trg.schema.simpleString()
    assert sorted(tuple(r) for r in corrected.collect())[2:] == [
        (3, None, "b", "y", 6, "u"), (4, 4.0, "c", "x", 5, "t"), (6, 6.0, "d", "2", 1, None)]
    assert rc.compare_rows(src, corrected, "id", "at").where("action is not null").count() == 0
    assert rc.compare_rows(src, src, "id", "at").where("action is not null").count() == 0


def test_repaired_target_needs_no_repair(spark, sf_small):
    fixed = f"{new_run_dir(spark, 'test')}/fixed"
    assert rj.recon_repair(spark, sf_small, fixed).count() > 0
    src, _ = rj._sides(spark, sf_small)
    again = rc.compare_rows(src, spark.read.parquet(fixed), "cust_ref_id", "last_upd_ts")
    assert again.count() == src.count() and again.where("action is not null").count() == 0


def test_long_stats_count_left_out_rows(spark):
    pairs = spark.createDataFrame([("a", 2, 0), ("a", 0, 1), ("b", 4, None)], "variable string, src int, trg int")
    variables = spark.createDataFrame([("a", 0), ("b", None), ("c", None), ("d", 0)], "variable string, absent int")
    got = {r[0]: tuple(r)[1:] for r in rc.long_stats(pairs, variables, 10).collect()}
    assert got == {"a": (10, 10, 10, 9, 9, 0.2, 0.1), "b": (10, 1, 0, 0, 0, 4.0, None), "c": (10, 0, 0, 0, 0, None, None),
                   "d": (10, 10, 10, 10, 10, 0.0, 0.0)}
