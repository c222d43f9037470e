import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import jsonprofile as jp
from quarry.plans import json_jobs
from quarry.session import new_run_dir

# Small made-up documents covering nesting, mixed types, empty containers,
# scalar roots, dotted keys, repeated keys and broken text.
DOCS = [
    (1, '{"a": 1, "b": {"c": 1.5}}'),
    (2, '[{"x": 1}, {"x": "s"}, {"x": null}, {"y": 2}]'),
    (3, '{"e": [], "o": {}}'),
    (4, '{"k": 69}'),
    (5, '7'),
    (6, '{"a": 1, "a": "again", "d.e": true}'),
    (7, '{"cut": [1, 2'),
    (8, '{"n": NaN}'),
    (9, '{"ünï": [[], [1e3]]}'),
]


@pytest.fixture(scope="module")
def walked(spark):
    return jp.walk_documents(spark.createDataFrame(DOCS, "doc_id bigint, body string")).cache()


def test_path_types(walked):
    got = {(r.doc_id, r.path): r.type for r in jp.path_types(walked).collect()}
    assert got == {(1, "a"): "int", (1, "b.c"): "float", (2, "[].x"): "NoneType", (3, "e[]"): "empty_list",
                   (4, "k"): "int", (5, ""): "int", (6, "a"): "str", (6, "d.e"): "bool",
                   (9, "ünï[][]"): "float"}


def test_profile_report(walked):
    rows = {r.doc_id: r for r in jp.profile_report(walked).collect()}
    assert (rows[1].records, rows[1].paths, rows[1].has_nested) == (2, ["a", "b.c"], True)
    assert (rows[2].records, rows[2].path_count, rows[2].has_nested) == (4, 1, True)
    assert (rows[3].records, rows[3].paths, rows[3].has_nested) == (2, ["e[]"], True)
    assert (rows[4].records, rows[4].has_nested) == (1, False)
    assert (rows[5].records, rows[5].paths, rows[5].error) == (None, None, "unsupported root")
    assert rows[6].has_nested is True and rows[6].records == 2
    assert rows[7].error == "invalid json" and rows[8].error == "invalid json"


def test_root_summary(walked):
    rows = {r.doc_id: r for r in jp.root_summary(walked).collect()}
    assert rows[2].samples == ['{"x":1}', '{"x":"s"}', '{"x":null}'] and rows[2].root_kind == "array"
    assert rows[5].root_kind == "scalar" and rows[5].samples is None
    assert rows[9].samples == ['[[],[1000.0]]']
    assert 7 not in rows


def test_structural_issues(walked):
    rows = {r.path: r for r in jp.structural_issues(jp.path_types(walked)).collect()}
    assert rows["a"].docs == 2 and rows["a"].types == ["int", "str"] and rows["a"].issue == "missing,mixed_types"
    assert rows["a"].missing_docs == 7 - 2


def brute_force_props(rows):
    import json
    out = {}
    for et, text in rows:
        key = (et, None)
        ev, unparsed = out.get(key, (0, 0))
        ok = True
        try:
            doc = jp.parse(text) if text is not None else None
        except (ValueError, json.JSONDecodeError):
            ok = False
        if text is None:
            ok = False
        out[key] = (ev + 1, unparsed + (0 if ok else 1))
        if ok:
            for p, t in jp.leaf_types(doc).items():
                n, types = out.get((et, p), (0, set()))
                out[(et, p)] = (n + 1, types | {t})
    return out


def test_props_structure_matches_brute_force(spark):
    # Made-up event payloads, including a cut-off and a NULL one.
    rows = [("login", '{"k": 1}'), ("login", '{"k": "x"}'), ("login", None), ("chat", '{"m": [1, {"z": 2}]}'),
            ("chat", '{"m": [1'), ("chat", '"just text"')]
    df = spark.createDataFrame(rows, "event_type string, props string").repartition(3)
    want = brute_force_props(rows)
    got = jp.props_structure(df).collect()
    assert len(got) == len(want)
    for r in got:
        if r.path is None:
            assert (r.events, r.unparsed, r.types) == (*want[(r.event_type, None)], [])
        else:
            assert (r.events, set(r.types), r.unparsed) == (*want[(r.event_type, r.path)], None)


def test_paths_and_issues_match_a_local_walk(spark, sf_small):
    import json as _json

    import pyarrow.parquet as pq

    from quarry.plans import json_jobs
    table = pq.read_table(f"{sf_small}/json_docs.parquet", columns=["doc_id", "body"]).to_pylist()
    want = {}
    for row in table:
        try:
            doc = _json.loads(row["body"], parse_constant=jp._reject_constant)
        except (ValueError, TypeError):
            continue
        for p, t in jp.leaf_types(doc).items():
            want[(row["doc_id"], p)] = t
    got = {(r.doc_id, r.path): r.type for r in json_jobs.json_path_types(spark, sf_small).collect()}
    assert got == want
    docs = {d for d, _ in want}
    per_path = {}
    for (d, p), t in want.items():
        per_path.setdefault(p, (set(), set()))
        per_path[p][0].add(d)
        per_path[p][1].add(t)
    expected = {p: (len(ds), sorted(ts)) for p, (ds, ts) in per_path.items() if len(ds) < len(docs) or len(ts) > 1}
    issues = {r.path: (r.docs, r.types) for r in json_jobs.json_structural_issues(spark, sf_small).collect()}
    assert issues == expected


def test_onboarded_files_equal_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(jp, "RECORDS_PER_BATCH", 7)
    long = [{"a": i if i % 3 else None, "b": {"c d": [i, "x", None]}, "e": []} for i in range(50)]
    bodies = {1: json.dumps(long), 2: '{"x": 1, "x": {"é.f": 2.5}, "y": [true, [null]]}', 3: "[1, ", 4: "7", 5: "[]", 6: '[{}, [[]]]',
              7: '[{"k": NaN}]', 8: '["\\ud83d", null]'}
    run = new_run_dir(spark, "test_onboard")
    spark.createDataFrame(list(bodies.items()), "doc_id long, body string").repartition("doc_id").write.partitionBy(
        "doc_id").text(f"{run}/files")
    number = F.regexp_extract("file_name", r"doc_id=(\d+)", 1).cast("long")
    got = {(r.doc_id, r.path): tuple(r)[2:] for r in json_jobs.json_dataset_onboard(
        spark, f"{run}/files", "*.txt", number, f"{run}/out").collect()}
    assert got == {
        (1, "a"): (50, 33, 0.66, 50, ["NoneType", "int"]), (1, "b.c d[]"): (50, 50, 1.0, 150, ["NoneType", "int", "str"]),
        (2, "é.f"): (2, 1, 0.5, 1, ["float"]), (2, "[]"): (2, 1, 0.5, 1, ["bool"]), (2, "[][]"): (2, 0, 0.0, 1, ["NoneType"]),
        (8, ""): (2, 1, 0.5, 2, ["NoneType", "str"])}
    reasons = {r.doc_id: r.reason for r in spark.read.parquet(f"{run}/out/rejected").collect()}
    assert reasons == {3: "invalid json", 4: "unsupported root", 5: "no records", 6: "no fields", 7: "invalid json"}
    assert spark.read.parquet(f"{run}/out/records").where("error is null").count() == 56
