"""JSON structure profiling: leaf paths and their types, root summaries,
per-document reports and structural issues across a corpus.

Documents nest arbitrarily, which no fixed Spark schema can describe, so
each document is walked once by a small Python function inside
``mapInPandas``; everything after the walk (sorting, grouping, counting
documents per path) is ordinary Spark aggregation.

Walk rules: object keys extend the prefix with ``.`` (no dot at the root),
arrays append ``[]`` and visit only their first three elements, an empty
array records ``empty_list``, an empty object records nothing, and any other
value records its Python type name (``str``, ``int``, ``float``, ``bool``,
``NoneType``). When a path is recorded twice, the last visit wins.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import well_formed
from quarry.session import ship_package

ARRAY_VISIT = 3

WALK_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("parsed", T.BooleanType()),
    T.StructField("root_kind", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("samples", T.ArrayType(T.StringType())),
    T.StructField("paths", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))),
])

PROPS_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("unparsed", T.LongType()),
])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse(text: str):
    """Strict JSON (no NaN or Infinity); a repeated key keeps its last value."""
    return json.loads(text, parse_constant=_reject_constant)


def compact(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def leaf_types(doc) -> dict[str, str]:
    """Path to type of every leaf, in first-visit order, last visit winning."""
    out: dict[str, str] = {}
    stack = [(doc, "")]
    # An explicit stack in reverse child order visits in document order
    # without recursion limits.
    while stack:
        value, prefix = stack.pop()
        if isinstance(value, dict):
            for k, v in reversed(list(value.items())):
                stack.append((v, f"{prefix}.{k}" if prefix else k))
        elif isinstance(value, list):
            if not value:
                out[prefix + "[]"] = "empty_list"
            for item in reversed(value[:ARRAY_VISIT]):
                stack.append((item, prefix + "[]"))
        else:
            out[prefix] = type(value).__name__
    return out


def walk_document(text: str | None) -> tuple:
    """``(parsed, root_kind, records, samples, paths)`` for one document."""
    try:
        doc = parse(text)
    except (ValueError, TypeError, RecursionError):
        return False, None, None, None, None
    if isinstance(doc, dict):
        kind, records, samples = "object", len(doc), [compact(v) for v in list(doc.values())[:3]]
    elif isinstance(doc, list):
        kind, records, samples = "array", len(doc), [compact(v) for v in doc[:3]]
    else:
        kind, records, samples = "scalar", None, None
    paths = [{"path": p, "type": t} for p, t in leaf_types(doc).items()]
    return True, kind, records, samples, paths


def _walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [well_formed(walk_document(b)) for b in pdf["body"]]
        out = pd.DataFrame(rows, columns=WALK_SCHEMA.names[1:])
        out.insert(0, "doc_id", pdf["doc_id"].values)
        out["records"] = out["records"].astype("Int64")
        yield out


def walk_documents(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """One row per document with its parse status, root kind, record count,
    first three records and leaf paths."""
    ship_package(docs.sparkSession)
    src = docs.select(F.col(id_col).alias("doc_id"), F.col(body_col).alias("body"))
    return src.mapInPandas(_walk_batches, WALK_SCHEMA)


def path_types(walked: DataFrame) -> DataFrame:
    return walked.where("parsed").select("doc_id", F.inline("paths"))


def root_summary(walked: DataFrame) -> DataFrame:
    return walked.where("parsed").select("doc_id", "root_kind", "records", "samples")


def profile_report(walked: DataFrame) -> DataFrame:
    """Per document: records, sorted distinct paths, nesting flag, or an error."""
    ok = F.col("parsed") & (F.col("root_kind") != "scalar")
    paths = F.array_sort(F.transform("paths", lambda p: p["path"]))
    nested = F.exists(paths, lambda p: p.contains("[]") | p.contains("."))
    return walked.select(
        "doc_id",
        F.when(ok, F.col("records")).alias("records"),
        F.when(ok, F.size(paths)).alias("path_count"),
        F.when(ok, paths).alias("paths"),
        F.when(ok, nested).alias("has_nested"),
        F.when(~F.col("parsed"), F.lit("invalid json"))
         .when(F.col("root_kind") == "scalar", F.lit("unsupported root")).alias("error"))


def structural_issues(types: DataFrame) -> DataFrame:
    """Paths missing from some documents or carrying more than one type.

    The document count is a scalar subquery over the same path rows, so no
    cross join is needed.
    """
    n_docs = types.agg(F.count_distinct("doc_id")).scalar()
    per_path = types.groupBy("path").agg(F.count_distinct("doc_id").alias("docs"),
                                         F.array_sort(F.collect_set("type")).alias("types"))
    missing = F.col("docs") < n_docs
    mixed = F.size("types") > 1
    return (per_path.where(missing | mixed)
            .select("path", "docs", (n_docs - F.col("docs")).alias("missing_docs"), "types",
                    F.concat_ws(",", F.when(missing, F.lit("missing")), F.when(mixed, F.lit("mixed_types")))
                    .alias("issue")))


def _props_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths: Counter = Counter()
        events: Counter = Counter()
        unparsed: Counter = Counter()
        for et, text in zip(pdf["event_type"], pdf["props"]):
            events[et] += 1
            if text is None:
                unparsed[et] += 1
                continue
            try:
                doc = parse(text)
            except (ValueError, TypeError, RecursionError):
                unparsed[et] += 1
                continue
            for p, t in leaf_types(doc).items():
                paths[(et, p, t)] += 1
        rows = [(et, p, t, n, None) for (et, p, t), n in paths.items()]
        rows += [(et, None, None, n, unparsed.get(et, 0)) for et, n in events.items()]
        yield pd.DataFrame(rows, columns=PROPS_SCHEMA.names).astype({"events": "Int64", "unparsed": "Int64"})


def props_structure(events: DataFrame, type_col: str = "event_type", json_col: str = "props") -> DataFrame:
    """Paths of a JSON column per event type, with event counts and types, plus
    one row per type (path NULL) counting its events and unparsable values.

    Each task counts its own (type, path, leaf type) combinations before the
    shuffle, so only partial counts cross the network.
    """
    ship_package(events.sparkSession)
    src = events.select(F.col(type_col).alias("event_type"), F.col(json_col).alias("props"))
    partial = src.mapInPandas(_props_batches, PROPS_SCHEMA)
    return (partial.groupBy("event_type", "path")
            .agg(F.sum("events").alias("events"),
                 F.array_sort(F.collect_set("type")).alias("types"),
                 F.sum("unparsed").alias("unparsed"))
            .select("event_type", "path", F.col("events").cast("bigint"), "types",
                    F.when(F.col("path").isNull(), F.col("unparsed")).cast("bigint").alias("unparsed")))


# ---------------------------------------------------------------- records

#: A file's records leave Python in batches of so many.
RECORDS_PER_BATCH = 1000

RECORD_SCHEMA = "doc_id long, records long, pos long, record string, error string"
LEAF_SCHEMA = "doc_id long, records long, path string, type string, leaves long, filled long"


def split_records(docs: DataFrame) -> DataFrame:
    """Every record of every file (``doc_id``, ``body``) as JSON text.

    Records are the elements of an array root or the values of an object root;
    ``records`` is their number and ``pos`` counts them from 0. A file without
    records has one row with the reason in ``error``.
    """
    ship_package(docs.sparkSession)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for doc_id, body in zip(pdf["doc_id"], pdf["body"]):
                yield from batched(doc_id, body)

    def batched(doc_id: int, body: str | None) -> Iterator[pd.DataFrame]:
        try:
            doc = parse(body)
        except (ValueError, TypeError, RecursionError):
            doc, error = [], "invalid json"
        else:
            error = None if isinstance(doc, (dict, list)) else "unsupported root"
        found = [] if error else list(doc.values()) if isinstance(doc, dict) else doc
        if not found:
            found, count, error = [None], 0, error or "no records"
        else:
            count = len(found)
        for start in range(0, len(found), RECORDS_PER_BATCH):
            part = found[start:start + RECORDS_PER_BATCH]
            yield pd.DataFrame({"doc_id": doc_id, "records": count, "pos": range(start, start + len(part)),
                                "record": [None if error else compact(well_formed(r)) for r in part], "error": error})

    return docs.select("doc_id", "body").mapInPandas(split, RECORD_SCHEMA)


def record_leaves(record) -> Iterator[tuple[str, str]]:
    """Path and type of every leaf of a record; every element of an array is visited."""
    stack = [(record, "")]
    while stack:
        value, path = stack.pop()
        if isinstance(value, dict):
            stack += [(v, f"{path}.{k}" if path else k) for k, v in value.items()]
        elif isinstance(value, list):
            stack += [(v, f"{path}[]") for v in value]
        else:
            yield path, type(value).__name__


def completeness(records: DataFrame) -> DataFrame:
    """Per file and leaf path, in how many of its records it is filled.

    ``records`` comes from ``split_records``. Each task counts its own records
    before the shuffle, so a file with very many is counted by many tasks.
    """
    ship_package(records.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            leaves, filled = Counter(), Counter()
            for doc_id, size, text in zip(pdf["doc_id"], pdf["records"], pdf["record"]):
                found = Counter(record_leaves(json.loads(text)))
                leaves.update({(doc_id, size, *leaf): n for leaf, n in found.items()})
                filled.update({(doc_id, size, path) for path, kind in found if kind != "NoneType"})
            rows = [(*leaf, n, 0) for leaf, n in leaves.items()] + [(*where, None, 0, n) for where, n in filled.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "records", "path", "type", "leaves", "filled"])

    counted = records.where("error is null").select("doc_id", "records", "record").mapInPandas(count, LEAF_SCHEMA)
    return (counted.groupBy("doc_id", "path")
            .agg(F.max("records").alias("records"), F.sum("filled").alias("filled"), F.sum("leaves").alias("leaves"),
                 F.array_sort(F.collect_set("type")).alias("types"))
            .select("doc_id", "path", "records", "filled", (F.col("filled") / F.col("records")).alias("completeness"),
                    "leaves", "types"))
