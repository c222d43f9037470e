"""Column-by-column reconciliation of two keyed tables.

The report answers "which columns drifted between these two copies of a
table, per market?". Rows pair on key equality (NULL keys never pair and
repeated keys multiply), and for every shared column each side's non-null
count, zero count and mean over the pairs is compared.

Plan shape. Instead of joining raw rows (a key repeated n times on one side
and m on the other would emit n*m rows, and one hot key can hold a third of a
table), each side is first aggregated per key. The partial aggregate runs
before the shuffle, so a hot key collapses to one row per task. The two
per-key tables are unique on the key and join one to one; pair statistics are
then sums of per-key products (``src_nonnull * trg_rows`` and so on). The
final aggregate per market is one row per market, and ``inline`` turns that
wide row into one row per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import text_to_double

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

# Name fragments that mark a column as numeric when matching by name alone.
NUMERIC_NAME_HINTS = ("amt", "cnt", "id", "score", "val")

STATS_SCHEMA = ("variable string, data_type string, mkt string, tot_cnt bigint, "
                "src_count bigint, trg_count bigint, src_zero_count bigint, "
                "trg_zero_count bigint, src_mean double, trg_mean double")


class NoSharedColumnError(ValueError):
    """Raised when the two tables have no column to compare."""


@dataclass(frozen=True)
class ColumnSpec:
    """One compared column: its name, the type label reported, and whether it is numeric."""
    name: str
    data_type: str
    numeric: bool


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def shared_columns(src: T.StructType, trg: T.StructType) -> list[tuple[str, T.DataType, int]]:
    """Source columns whose name (exact) and type also occur in the target, in source order.

    Returns ``(name, type, position)`` with 1-based positions in the source.
    """
    trg_types = {f.name: f.dataType for f in trg.fields}
    return [(f.name, f.dataType, i + 1) for i, f in enumerate(src.fields)
            if f.name in trg_types and trg_types[f.name] == f.dataType]


def match_columns(spark: SparkSession, src: DataFrame, trg: DataFrame) -> DataFrame:
    """The column listing of the source restricted to columns the target shares.

    Only the two schemas are read; no row is scanned.
    """
    rows = [(name, dtype.simpleString(), pos) for name, dtype, pos in shared_columns(src.schema, trg.schema)]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int")


def specs_by_type(src: DataFrame, trg: DataFrame) -> list[ColumnSpec]:
    """Columns matched on name and type; numeric when the type is an integer or floating type."""
    cols = shared_columns(src.schema, trg.schema)
    return [ColumnSpec(name, dtype.simpleString(), is_numeric(dtype)) for name, dtype, _ in cols]


def specs_by_name(src: DataFrame, trg: DataFrame) -> list[ColumnSpec]:
    """Columns matched on name alone, classed by name: numeric when the lower-cased
    name contains one of ``NUMERIC_NAME_HINTS``."""
    trg_names = set(trg.columns)
    out = []
    for name in src.columns:
        if name in trg_names:
            numeric = any(h in name.lower() for h in NUMERIC_NAME_HINTS)
            out.append(ColumnSpec(name, "NUMERIC" if numeric else "CATEGORICAL", numeric))
    return out


def market_bucket(market: Column, home: str = "US") -> Column:
    """``home`` when the market equals it exactly (case and spaces count), else ``INTL``.

    A NULL market is ``INTL``.
    """
    return F.when(market == F.lit(home), F.lit(home)).otherwise(F.lit("INTL"))


def _as_double(dtype: T.DataType, col: Column) -> Column:
    """A value read as a double: numbers are cast, text is parsed, anything else is NULL."""
    if isinstance(dtype, (T.NumericType,)):
        return col.cast("double")
    if isinstance(dtype, T.StringType):
        return text_to_double(col)
    return F.lit(None).cast("double")


def _per_key(df: DataFrame, key: str, specs: list[ColumnSpec], parse_text: bool,
             buckets: list[tuple[str, Column]], prefix: str) -> DataFrame:
    """Per key: row count, and per column the non-null count, zero count, sum
    and count of values read as doubles, split by bucket.

    Buckets are conditions (such as the market bucket of a source row); one
    set of counters is kept per bucket, so grouping stays on the key alone and
    the following join on the key needs no further shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for b, cond in buckets:
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"{prefix}n_{b}"))
        for i, s in enumerate(specs):
            c = F.when(cond, F.col(s.name))
            aggs.append(F.count(c).alias(f"{prefix}c{i}_{b}"))
            if s.numeric:
                v = _as_double(types[s.name], c) if parse_text else c.cast("double")
                aggs.append(F.count(F.when(v == 0, F.lit(1))).alias(f"{prefix}z{i}_{b}"))
                aggs.append(F.sum(v).alias(f"{prefix}s{i}_{b}"))
                if parse_text:
                    aggs.append(F.count(v).alias(f"{prefix}v{i}_{b}"))
    return (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_k"))
              .agg(*aggs))


def column_stats(src: DataFrame, trg: DataFrame, src_key: str, trg_key: str, market: str,
                 specs: list[ColumnSpec], parse_text: bool = False, home: str = "US") -> DataFrame:
    """Per compared column and market bucket: pair count, non-null counts,
    zero counts and means on both sides.

    Zero counts and means are only filled for numeric columns. With
    ``parse_text`` values are read as doubles where they are numbers or
    numeric text (matching by name can pair a number with text). Only market
    buckets that occur among the pairs give rows.
    """
    if not specs:
        raise NoSharedColumnError("the source and target tables share no column to compare")
    names = list(dict.fromkeys([s.name for s in specs]))
    src_sel = src.select(*dict.fromkeys(names + [src_key]), F.col(market).alias("_mkt_raw"))
    trg_sel = trg.select(*dict.fromkeys(names + [trg_key]))
    bucket = market_bucket(F.col("_mkt_raw"), home)
    markets = [home, "INTL"]
    s = _per_key(src_sel, src_key, specs, parse_text,
                 [(m, bucket == F.lit(m)) for m in markets], "s_")
    t = _per_key(trg_sel, trg_key, specs, parse_text, [("all", F.lit(True))], "t_")
    pairs = s.join(t, "_k")

    tn = F.col("t_n_all")
    # Text may hold values that are no numbers; elsewhere every value is one.
    v = "v" if parse_text else "c"
    aggs = []
    for m in markets:
        sn = F.col(f"s_n_{m}")
        aggs.append(F.sum(sn * tn).alias(f"tot_{m}"))
        for i, spec in enumerate(specs):
            aggs += [F.sum(F.col(f"s_c{i}_{m}") * tn).alias(f"src_count{i}_{m}"),
                     F.sum(F.col(f"t_c{i}_all") * sn).alias(f"trg_count{i}_{m}")]
            if spec.numeric:
                aggs += [F.sum(F.col(f"s_z{i}_{m}") * tn).alias(f"src_zero{i}_{m}"),
                         F.sum(F.col(f"t_z{i}_all") * sn).alias(f"trg_zero{i}_{m}"),
                         F.sum(F.col(f"s_s{i}_{m}") * tn).alias(f"src_sum{i}_{m}"),
                         F.sum(F.col(f"t_s{i}_all") * sn).alias(f"trg_sum{i}_{m}"),
                         F.sum(F.col(f"s_{v}{i}_{m}") * tn).alias(f"src_vals{i}_{m}"),
                         F.sum(F.col(f"t_{v}{i}_all") * sn).alias(f"trg_vals{i}_{m}")]
    wide = pairs.agg(*aggs)

    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    rows = []
    for m in markets:
        for i, spec in enumerate(specs):
            if spec.numeric:
                zero = [F.col(f"src_zero{i}_{m}"), F.col(f"trg_zero{i}_{m}")]
                mean = [F.try_divide(F.col(f"src_sum{i}_{m}"), F.col(f"src_vals{i}_{m}")),
                        F.try_divide(F.col(f"trg_sum{i}_{m}"), F.col(f"trg_vals{i}_{m}"))]
            else:
                zero, mean = [null_long, null_long], [null_double, null_double]
            rows.append(F.struct(
                F.lit(spec.name).alias("variable"), F.lit(spec.data_type).alias("data_type"),
                F.lit(m).alias("mkt"), F.col(f"tot_{m}").cast("bigint").alias("tot_cnt"),
                F.col(f"src_count{i}_{m}").cast("bigint").alias("src_count"),
                F.col(f"trg_count{i}_{m}").cast("bigint").alias("trg_count"),
                zero[0].cast("bigint").alias("src_zero_count"),
                zero[1].cast("bigint").alias("trg_zero_count"),
                mean[0].cast("double").alias("src_mean"), mean[1].cast("double").alias("trg_mean")))
    return wide.select(F.inline(F.array(*rows))).where(F.col("tot_cnt") > 0)


def drift_alerts(stats: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Add ``count_alert``, ``zero_alert`` and ``mean_alert`` to column statistics.

    ``count_alert`` is signed, the zero alert uses the absolute difference, and
    the mean alert divides by the signed sum of means. Each is NULL when its
    denominator is 0 or NULL; with ``zero_fill`` a zero denominator of the
    count and zero alerts is replaced by 1, so those alerts are 0 there.
    """
    sc, tc = F.col("src_count"), F.col("trg_count")
    sz, tz = F.col("src_zero_count"), F.col("trg_zero_count")
    sm, tm = F.col("src_mean"), F.col("trg_mean")

    def ratio(num: Column, den: Column, fill: bool) -> Column:
        if fill:
            den = F.when(den == 0, F.lit(1)).otherwise(den)
        return F.try_divide(num.cast("double"), den.cast("double"))

    return stats.select(
        "*",
        ratio(sc - tc, sc + tc, zero_fill).alias("count_alert"),
        ratio(F.abs(sz - tz), sz + tz, zero_fill).alias("zero_alert"),
        ratio(F.abs(sm - tm), sm + tm, False).alias("mean_alert"),
    )


def key_coverage(src: DataFrame, trg: DataFrame, src_key: str, trg_key: str) -> DataFrame:
    """How the two sides' keys pair up: rows, NULL keys, distinct, repeated and
    unmatched keys per side, and the number of pairs an inner join would give.

    Each side is counted per key first (the partial aggregate collapses hot
    keys), then the two per-key tables are joined with a full outer join.
    """
    s = src.groupBy(F.col(src_key).alias("k")).agg(F.count(F.lit(1)).alias("s_n"))
    t = trg.groupBy(F.col(trg_key).alias("k")).agg(F.count(F.lit(1)).alias("t_n"))
    j = (s.withColumn("s_k", F.col("k")).join(t.withColumn("t_k", F.col("k")),
                                              s.k == t.k, "full_outer"))
    sn, tn, sk, tk = F.col("s_n"), F.col("t_n"), F.col("s_k"), F.col("t_k")

    def side(name: str, n: Column, k: Column, other_n: Column) -> list[Column]:
        return [
            F.coalesce(F.sum(n), F.lit(0)).alias(f"{name}_rows"),
            F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).alias(f"{name}_null"),
            F.count(F.when(k.isNotNull(), n)).alias(f"{name}_distinct"),
            F.count(F.when(k.isNotNull() & (n > 1), n)).alias(f"{name}_repeated"),
            F.count(F.when(k.isNotNull() & other_n.isNull(), n)).alias(f"{name}_unmatched"),
        ]

    agg = j.agg(*side("src", sn, sk, tn), *side("trg", tn, tk, sn),
                F.coalesce(F.sum(sn * tn), F.lit(0)).alias("pairs"))

    def row(name: str) -> Column:
        return F.struct(F.lit(name).alias("side"),
                        F.col(f"{name}_rows").cast("bigint").alias("rows"),
                        F.col(f"{name}_null").cast("bigint").alias("null_keys"),
                        F.col(f"{name}_distinct").cast("bigint").alias("distinct_keys"),
                        F.col(f"{name}_repeated").cast("bigint").alias("repeated_keys"),
                        F.col(f"{name}_unmatched").cast("bigint").alias("unmatched_keys"),
                        F.col("pairs").cast("bigint").alias("pairs"))

    return agg.select(F.inline(F.array(row("src"), row("trg"))))


def long_stats(pairs: DataFrame, variables: DataFrame, tot_cnt: int) -> DataFrame:
    """Column statistics of two wide tables kept in long form, for any number of columns.

    ``pairs`` has one row for each pair of table rows and variable: ``variable``
    and the numbers ``src`` and ``trg``. Rows may be left out where both sides
    have the variable's ``absent`` value (0 or NULL). ``variables`` lists all
    variables with it, and ``tot_cnt`` is the number of pairs. Every variable
    gets a row, also where it is NULL throughout.
    """
    sides = ["src", "trg"]
    seen = pairs.groupBy("variable").agg(F.count(F.lit(1)).alias("seen"), *[
        c for s in sides for c in (F.count(s).alias(f"{s}_seen"), F.count_if(F.col(s) == 0).alias(f"{s}_zero"),
                                   F.sum(F.col(s).cast("double")).alias(f"{s}_sum"))])
    filled = variables.join(F.broadcast(seen), "variable", "left").fillna(0, seen.columns[1:])
    left_out = F.when(F.col("absent") == 0, tot_cnt - F.col("seen")).otherwise(0)
    counts = {f"{s}_count": F.col(f"{s}_seen") + left_out for s in sides}
    zeros = {f"{s}_zero_count": F.col(f"{s}_zero") + left_out for s in sides}
    means = {f"{s}_mean": F.try_divide(f"{s}_sum", f"{s}_count") for s in sides}
    return filled.withColumns(counts | zeros).select(
        "variable", F.lit(tot_cnt).cast("bigint").alias("tot_cnt"), *counts, *zeros,
        *[mean.alias(name) for name, mean in means.items()])


def compare_rows(src: DataFrame, trg: DataFrame, key: str, updated: str) -> DataFrame:
    """Source and target row by row: what to change, and the row that is right.

    Compared are the columns that both sides have with the same name and type,
    except ``key`` and ``updated`` (when a system last wrote the row). NULL
    equals NULL and differs from every value.

    Returns one row per key: ``action`` (``insert``, ``delete``, ``update`` or
    NULL where nothing is to be done), ``target_rows``, ``changed`` (compared
    columns in which a target row differs from the source) and ``corrected``
    (the target row as it should be, NULL for a delete). A corrected row has
    the source's values in the compared columns and keeps the rest of the
    target's latest row; an inserted row takes all that the source has, in the
    target's types. Of source rows with one key the latest counts, and target
    rows without a key are deleted.
    """
    names = [name for name, _, _ in shared_columns(src.schema, trg.schema) if name not in (key, updated)]

    def latest(df: DataFrame) -> Column:
        return F.max(F.struct(F.col(updated).alias("__at"), *df.columns))

    # A key's target rows agree with a value where their least and greatest do and none or all are NULL.
    target = trg.groupBy(F.col(key).alias("_t")).agg(
        latest(trg).alias("trg"), F.count(F.lit(1)).alias("target_rows"),
        *[c for i, n in enumerate(names) for c in (F.min(n).alias(f"lo{i}"), F.max(n).alias(f"hi{i}"), F.count(n).alias(f"n{i}"))])
    source = src.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_s")).agg(latest(src).alias("src"))
    differs = [~(F.col(f"src.{n}").eqNullSafe(F.col(f"lo{i}")) & F.col(f"src.{n}").eqNullSafe(F.col(f"hi{i}"))
                 & F.col(f"n{i}").isin(F.lit(0), F.col("target_rows"))) for i, n in enumerate(names)]
    both = F.col("src").isNotNull() & F.col("trg").isNotNull()
    changed = F.when(both, F.array_sort(F.array_compact(F.array(*[F.when(d, F.lit(n)) for d, n in zip(differs, names)]))))
    row = F.struct(*[
        F.when(F.col("trg").isNull() | F.lit(f.name in (key, *names)),
               F.col(f"src.{f.name}").cast(f.dataType) if f.name in src.columns else F.lit(None))
        .otherwise(F.col(f"trg.{f.name}")).alias(f.name) for f in trg.schema.fields])
    none = F.array().cast("array<string>")
    return (source.join(target, source["_s"] == target["_t"], "full_outer")
            .withColumn("changed", F.coalesce(changed, none))
            .select(F.coalesce("_s", "_t").alias(key),
                    F.when(F.col("trg").isNull(), "insert").when(F.col("src").isNull(), "delete")
                    .when((F.size("changed") > 0) | (F.col("target_rows") > 1), "update").alias("action"),
                    F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"), "changed",
                    F.when(F.col("src").isNotNull(), row).alias("corrected")))
