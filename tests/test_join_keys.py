"""Shared values of columns, against plain sets."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.operators.join_keys import join_keys
from quarry.plans.catalog_jobs import TABLES, dataset_join_keys


def plain_keys(columns):
    """``columns``: values by (table, column)."""
    counts = {place: Counter(v for v in values if v is not None) for place, values in columns.items()}
    return {(*a, *b, len(x), shared, shared / len(x), max(y.values()) == 1)
            for a, x in counts.items() for b, y in counts.items()
            if a[0] != b[0] and (shared := len(x.keys() & y.keys()))}


def test_odd_values(spark):
    long = "x" * 100
    rows = {"a": ("k int, t string, f double", [(1, "1", 1.0), (2, "", 2.0), (None, None, None), (2, long, 3.0)]),
            "b": ("k bigint, `t.t` string", [(1, " 1"), (2, ""), (3, long), (4, long + "y")]),
            "c": ("t string", []), "d": ("f double", [(1.0,)])}
    got = join_keys({name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}).collect()
    columns = {("a", "k"): [1, 2, None, 2], ("a", "t"): ["1", "", None, long], ("b", "k"): [1, 2, 3, 4],
               ("b", "t.t"): [" 1", "", long, long + "y"]}
    assert len(got) == 4 and {tuple(r) for r in got} == plain_keys(columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_tables(spark, data_root, scale):
    columns = {}
    for name in TABLES:
        table = pq.read_table(f"{data_root}/{scale}/{name}.parquet")
        for field in table.schema:
            if str(field.type) in ("string", "large_string", "int32", "int64"):
                columns[name, field.name] = table.column(field.name).to_pylist()
    got = dataset_join_keys(spark, f"{data_root}/{scale}").collect()
    want = plain_keys(columns)
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
