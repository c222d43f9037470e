"""Dataset insights: column profiles, contributions, associations and the
dimension values that stand out.

Every operator is a grouped aggregate whose partial step runs before the
shuffle; windows only run over already aggregated (small) results.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import stored

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _summary() -> Column:
    return F.format_string(
        "%s (%s): %d rows, %.1f%% complete, %d distinct values",
        F.col("column_name"), F.col("data_type"), F.col("rows"),
        F.coalesce(F.col("completeness"), F.lit(0.0)) * 100, F.col("distinct_values"))


def _basic_stats(df: DataFrame, numeric: list[str]) -> DataFrame:
    """One row per column: rows, nulls, and min, max and mean for numeric columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if f.name in numeric:
            d = c.cast("double")
            aggs += [F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}"), F.avg(d).alias(f"_avg{i}")]
    wide = df.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(df.schema.fields):
        num = f.name in numeric
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i).alias("position"),
            F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            (F.col(f"_min{i}") if num else none).alias("min_value"),
            (F.col(f"_max{i}") if num else none).alias("max_value"),
            (F.col(f"_avg{i}") if num else none).alias("mean")))
    return wide.select(F.inline(F.array(*rows)))


def profile(df: DataFrame) -> DataFrame:
    """Exact per-column profile: nulls, distinct values, completeness, and for
    numeric columns range, mean and nearest-rank quartiles.

    Values are turned into (column, value) pairs and counted per distinct
    value, so a value repeated across the table crosses the shuffle once per
    task. Quartiles are exact; ``nearest_rank_quantiles`` finds them without
    sorting a whole column in one place.
    """
    numeric = _numeric_columns(df)
    pairs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        num = f.name in numeric
        # Whole and decimal numbers also keep their exact text: large neighbours
        # are one and the same double.
        inexact = isinstance(f.dataType, T.FractionalType) and not isinstance(f.dataType, T.DecimalType)
        pairs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            (F.lit(None).cast("string") if num and inexact else c.cast("string")).alias("txt"),
            (c.cast("double") if num else F.lit(None).cast("double")).alias("num"),
            c.isNull().alias("is_null")))
    # Several aggregates read the per-value counts; storing them once (in the
    # shared checkpoint folder) keeps the input from being scanned and
    # shuffled again for each of them.
    counts = (df.select(F.inline(F.array(*pairs)))
              .groupBy("column_name", "txt", "num", "is_null").agg(F.count(F.lit(1)).alias("n")))
    counts = stored(counts)

    distinct = (counts.groupBy("column_name")
                .agg(F.count(F.when(~F.col("is_null"), 1)).alias("distinct_values")))

    quartiles = nearest_rank_quantiles(counts.where(F.col("num").isNotNull()).select("column_name", "num", "n"),
                                       {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)})

    basic = _basic_stats(df, numeric)
    out = (basic.join(distinct, "column_name", "left").join(quartiles, "column_name", "left")
           .select("column_name", "data_type", "position", "rows", "nulls",
                   F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                   F.try_divide((F.col("rows") - F.col("nulls")).cast("double"), F.col("rows")).alias("completeness"),
                   "min_value", "max_value", "mean", "q1", "median", "q3"))
    return out.select(*[c for c in out.columns if c != "position"], _summary().alias("summary"))


def nearest_rank_quantiles(counts: DataFrame, wanted: dict[str, tuple[int, int]], buckets: int = 16,
                           max_sorted: int = 250_000) -> DataFrame:
    """Exact nearest-rank quantiles per column from distinct-value counts.

    ``counts`` holds ``column_name, num, n`` (a value and how often it occurs).
    The quantile num/den is the smallest value whose running count reaches
    ceil(num/den * total).

    No column is sorted as a whole. The values are dealt by range to ``buckets``
    parts, or more where a part would hold over about ``max_sorted`` of them. The
    sums of the parts tell which one holds a wanted rank, and only its values
    are sorted.
    """
    parts = max(buckets, -(-counts.count() // max_sorted))
    ranged = stored(counts.repartitionByRange(parts, "column_name", "num").withColumn("_part", F.spark_partition_id()))
    column = Window.partitionBy("column_name")
    upto = column.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    sums = (ranged.groupBy("column_name", "_part").agg(F.sum("n").alias("_n"))
            .select("column_name", "_part", F.sum("_n").over(column).alias("_total"),
                    F.sum("_n").over(upto).alias("_end"), (F.sum("_n").over(upto) - F.col("_n")).alias("_before")))
    ranks = F.inline(F.array(*[
        F.struct(F.lit(name).alias("_q"), F.floor((F.col("_total") * num + (den - 1)) / den).alias("_rank"))
        for name, (num, den) in wanted.items()]))
    targets = (sums.select("column_name", "_part", "_before", "_end", ranks)
               .where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_end"))))
    w = Window.partitionBy("column_name", "_q").orderBy("num").rowsBetween(Window.unboundedPreceding, 0)
    found = (ranged.join(F.broadcast(targets), ["column_name", "_part"])
             .select("column_name", "_q", "num", "_rank", (F.col("_before") + F.sum("n").over(w)).alias("_cum"))
             .where(F.col("_cum") >= F.col("_rank")).groupBy("column_name", "_q").agg(F.min("num").alias("v")))
    return found.groupBy("column_name").pivot("_q", list(wanted)).agg(F.first("v"))


def profile_approx(df: DataFrame, relative_sd: float = 0.01, accuracy: int = 1000) -> DataFrame:
    """The profile of ``profile`` in one pass, with approximate distinct counts
    (HyperLogLog++) and quartiles (Greenwald-Khanna sketches).

    Rows, nulls, completeness, range and mean stay exact. Every aggregate has a
    partial step, so no sort and no per-value shuffle happens.
    """
    numeric = _numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.approx_count_distinct(c, relative_sd).alias(f"_nd{i}")]
        if f.name in numeric:
            d = c.cast("double")
            aggs += [F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}"), F.avg(d).alias(f"_avg{i}"),
                     F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")]
    wide = df.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(df.schema.fields):
        num = f.name in numeric
        q = F.col(f"_q{i}") if num else None
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_nd{i}").cast("bigint").alias("distinct_values"),
            F.try_divide(F.col(f"_nn{i}").cast("double"), F.col("_rows")).alias("completeness"),
            (F.col(f"_min{i}") if num else none).alias("min_value"),
            (F.col(f"_max{i}") if num else none).alias("max_value"),
            (F.col(f"_avg{i}") if num else none).alias("mean"),
            (q[0] if num else none).alias("q1"), (q[1] if num else none).alias("median"),
            (q[2] if num else none).alias("q3")))
    out = wide.select(F.inline(F.array(*rows)))
    return out.select("*", _summary().alias("summary"))


def contribution(df: DataFrame, outer: str, inner: str, measure: str) -> DataFrame:
    """Share of a measure by ``inner`` within each ``outer`` value.

    NULL is a group value on either dimension. ``total`` sums non-NULL
    measures (0 when none); ``share`` is NULL when the outer total is 0.
    """
    g = (df.groupBy(outer, inner)
         .agg(F.count(F.lit(1)).alias("events"),
              F.coalesce(F.sum(measure), F.lit(0.0)).cast("double").alias("total")))
    outer_total = F.sum("total").over(Window.partitionBy(outer))
    return g.select(outer, inner, "events", "total", F.try_divide(F.col("total"), outer_total).alias("share"))


def association(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts, row shares and lift for two categorical columns (NULL is a value)."""
    g = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_ab"))
    n_a = F.sum("n_ab").over(Window.partitionBy(a))
    n_b = F.sum("n_ab").over(Window.partitionBy(b))
    n = F.sum("n_ab").over(Window.partitionBy())
    return g.select(a, b, "n_ab",
                    (F.col("n_ab") / n_a).alias("row_share"),
                    (F.col("n_ab").cast("double") * n / (n_a.cast("double") * n_b)).alias("lift"))


def top_insights(df: DataFrame, dims: list[str], measure: str, k: int = 10) -> DataFrame:
    """The ``k`` dimension values whose mean ``measure`` deviates most from the
    overall mean, by z = (group mean - overall mean) / (s / sqrt(n)).

    ``s`` is the overall sample standard deviation. Dimension values are
    compared as text; NULL is a group of its own. Ties are broken by
    dimension, then value ascending with NULL first.
    """
    rows = df.where(F.col(measure).isNotNull())
    long = rows.select(F.col(measure).cast("double").alias("_m"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])))
    groups = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"),
                                                   F.avg("_m").alias("group_mean"))
    overall = rows.agg(F.avg(F.col(measure).cast("double")).alias("mu"),
                       F.stddev_samp(F.col(measure).cast("double")).alias("s"))
    z = F.try_divide(F.col("group_mean") - overall.select("mu").scalar(),
                     overall.select("s").scalar() / F.sqrt(F.col("n")))
    scored = groups.select("dimension", "value", "n", "group_mean", z.alias("z"))
    top = scored.orderBy(F.abs("z").desc_nulls_last(), F.col("dimension").asc(),
                         F.col("value").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.abs("z").desc_nulls_last(), F.col("dimension").asc(), F.col("value").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dimension", "value", "n", "group_mean", "z")


def rate_monitor(events: DataFrame, day: str, groups: list[str], hit: Column, base_days: int = 28,
                 limit: float = 3.29) -> DataFrame:
    """Daily share of events that are a ``hit``, against the days before.

    One row per day and combination of ``groups`` with an event; NULL is a
    value of its own. ``base_events`` and ``base_rate`` pool the ``base_days``
    calendar days before the day, which may be absent. ``z`` is the rate's
    distance from the base rate in standard errors, NULL where the base rate is
    NULL, 0 or 1; beyond ``limit`` a day is ``unusual``.
    """
    daily = events.groupBy(day, *groups).agg(F.count(F.lit(1)).alias("events"), F.count_if(hit).alias("hits"))
    before = Window.partitionBy(*groups).orderBy(F.unix_date(day)).rangeBetween(-base_days, -1)
    rate, base = F.col("hits") / F.col("events"), F.col("base_rate")
    spread = F.sqrt(base * (1 - base) / F.col("events"))
    return (daily.withColumns({"rate": rate, "base_events": F.coalesce(F.sum("events").over(before), F.lit(0)),
                               "base_rate": F.try_divide(F.sum("hits").over(before), F.sum("events").over(before))})
            .withColumn("z", F.try_divide(F.col("rate") - base, spread))
            .withColumn("unusual", F.coalesce(F.abs("z") > limit, F.lit(False))))


def surprising_rates(events: DataFrame, attributes: list[str], hit: Column, conditions: int = 3,
                     least: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` combinations of attribute values whose share of ``hit`` events
    departs most from what simpler combinations let expect.

    A combination sets one to ``conditions`` attributes to a value each; NULL is
    a value. Its expected rate is the closest (the higher on a tie) among the
    combinations with one condition less, which for a single condition are all
    events. ``z`` is the distance in standard errors, 0 where the expected rate
    is 0 or 1. Combinations of fewer than ``least`` events only serve as
    expectations. Ties are broken by the sorted condition texts.

    Events are first counted by all attributes at once, so the combinations are
    formed from those counts and not from the events.
    """
    text = {a: F.coalesce(F.concat(F.lit(f"{a}="), F.col(a).cast("string")), F.lit(a)) for a in attributes}
    chosen = [F.array_sort(F.array(*[text[a] for a in names])) if names else F.array().cast("array<string>")
              for n in range(conditions + 1) for names in combinations(attributes, n)]
    cells = events.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits"))
    rates = (cells.select("n", "hits", F.explode(F.array(*chosen)).alias("conditions"))
             .groupBy("conditions").agg(F.sum("n").alias("events"), F.sum("hits").alias("hits"))
             .withColumn("rate", F.col("hits") / F.col("events")))
    simpler = F.transform("conditions", lambda dropped: F.filter("conditions", lambda c: c != dropped))
    wider = rates.select(F.col("conditions").alias("simpler"), F.col("rate").alias("wider_rate"))
    closest = F.min_by("wider_rate", F.struct(F.abs(F.col("rate") - F.col("wider_rate")), -F.col("wider_rate")))
    expected = F.col("expected_rate")
    z = (F.col("rate") - expected) / F.sqrt(expected * (1 - expected) / F.col("events"))
    scored = (rates.where(F.col("events") >= least).withColumn("simpler", F.explode(simpler)).join(wider, "simpler")
              .groupBy("conditions", "events", "hits", "rate").agg(closest.alias("expected_rate"))
              .withColumn("z", F.when(expected.isin(0.0, 1.0), 0.0).otherwise(z)))
    order = [F.abs("z").desc(), F.col("conditions")]
    return scored.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "conditions", "events", "hits", "rate",
        "expected_rate", "z")


def described(rows: DataFrame, kind: str, names: list[str], template: str, figures: list[str]) -> DataFrame:
    """Each row as a document: ``kind``, ``subject`` (the values of ``names`` as
    text, NULL kept) and ``text``, the template filled with names and figures.
    A NULL name reads as "no value", a NULL figure as "unknown"."""
    subject = [F.col(n).cast("string") for n in names]
    shown = [F.coalesce(c, F.lit("no value")) for c in subject]
    values = [F.coalesce(F.round(f, 4).cast("string"), F.lit("unknown")) for f in figures]
    return rows.select(F.lit(kind).alias("kind"), F.array(*subject).alias("subject"),
                       F.format_string(template, *shown, *values).alias("text"))
